"""Recorded responses as a provider: collection runs without a call to an API.

Used to build a store anew from what the providers once answered, for example
after the rules of validation changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmoslake.operators.archive import attach_body
from atmoslake.operators.responses import RESPONSE_KEYS, first_landed
from atmoslake.schemas import RESPONSES
from atmoslake.session import stored
from atmoslake.sources.fetch import Provider

PLACE_NAMES = ["city", "state", "country"]


def recorded_provider(responses: DataFrame) -> Provider:
    """A provider that answers attempt k at a request with the k-th recorded response.

    Responses are matched on run, feed and location and taken in the order of
    their fetch (then request id); copies of one count once.  Where none is
    left, the answer is a failed transport: no status and no body.  Answers
    keep the recorded times and carry the place names of the request.

    Requests are matched on narrow rows, which stand for their place names by a
    hash.  Only then are the bodies of the chosen responses joined to them, so
    that each body moves once for an attempt, and last the few distinct names.
    """
    narrow = responses.select(*RESPONSE_KEYS, F.col("body").isNull().alias("body_missing"), F.xxhash64("body").alias("body_digest"))
    order = Window.partitionBy("run_id", "feed", "location_id").orderBy("fetched_at", "request_id")
    ranked = first_landed(narrow).withColumn("attempt", F.row_number().over(order))
    recorded = stored(ranked.select(F.col("request_id").alias("recorded_id"), "run_id", "feed", "location_id", "fetched_at", "landed_at",
                                    "status", "attempt", "body_digest"), "recorded")

    def answer(requests: DataFrame) -> DataFrame:
        first, last = requests.agg(F.min("attempt"), F.max("attempt")).first()
        # As JSON, a missing state differs from a missing country.
        named = requests.withColumn("named", F.xxhash64(F.to_json(F.struct(*PLACE_NAMES))))
        names = stored(named.select("named", *PLACE_NAMES).distinct(), "place-names")
        matched = stored(named.select("request_id", "run_id", "feed", "location_id", "attempt", "named")
                         .join(recorded.where(F.col("attempt").between(first, last)), ["run_id", "feed", "location_id", "attempt"], "left"), "matched")
        # Stored by themselves, so that Spark knows when they are few and sends them to the bodies.
        chosen = stored(matched.where("recorded_id is not null").withColumnsRenamed({"request_id": "asked_id", "recorded_id": "request_id"}), "chosen")
        answered = attach_body(chosen, responses, "asked_id").drop("request_id").withColumnRenamed("asked_id", "request_id")
        now = F.localtimestamp()
        failed = matched.where("recorded_id is null").withColumns({"fetched_at": now, "landed_at": now, "body": F.lit(None).cast("string")})
        return answered.unionByName(failed, allowMissingColumns=True).join(names, "named").select(*RESPONSES.fieldNames())

    return answer
