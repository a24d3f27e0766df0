"""The hourly collection as one job: plan, fetch, land, ingest.

``collect_runs`` does the hour, or many hours at once, with batch jobs: every
answer is landed in the warehouse before anything reads it, failed requests
are tried again, and the answers go into the observation tables.  Its request
ids follow from run, attempt, feed and location, so a run that is repeated,
finished or not, asks only what has no landed answer and stores nothing twice.

``run_hourly_collection`` lands into a folder that a stream ingests instead.
Its requests are planned from the catalog, fetched on executors, landed
once, and the landing folder is then ingested incrementally, so a rerun of
the same hour fetches again (new responses, with request ids of their own)
but never ingests a response twice.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.operators import responses as rs
from atmoslake.operators.catalog import catalog_rejects, plan_requests
from atmoslake.plans.ingest import store_responses
from atmoslake.schemas import RESPONSES
from atmoslake.session import stored
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.sources import fetch
from atmoslake.streaming.ingest import run_incremental_ingest


REQUESTS = "requests"
LANDED = "landed_responses"
#: Stages at which the provider gave no answer worth keeping, so that the request is sent again.
RETRIED = ("transport", "decode")


def plan_places(locations: DataFrame) -> DataFrame:
    """What one run asks: the catalog's requests, with state and country."""
    return plan_requests(locations).join(locations.select("location_id", "state", "country"), "location_id")


def for_each_run(places: DataFrame, runs: DataFrame) -> DataFrame:
    """Every row of ``places`` once for each run id.

    The few places are dealt out first, so that all tasks take part.  Rows come in
    the order of places, whose names then take little room when written or moved.
    """
    dealt_out = places.repartition(places.sparkSession.sparkContext.defaultParallelism, "feed", "location_id")
    return dealt_out.crossJoin(runs.select("run_id").distinct())


def plan_runs(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Every request of every run: the catalog's requests, once for each run id."""
    return for_each_run(plan_places(locations), runs)


def land_answers(requests: DataFrame, provider: fetch.Provider, warehouse: Warehouse) -> DataFrame:
    """Ask those requests that have no landed answer yet, and land the answers in one step.

    Returns the landed answers to all of them.  A landed file holds only few
    runs, so the range of run ids lets Spark skip those of other hours.  If
    none was answered before, the answers are the new files and need no join,
    which would move every body.
    """
    warehouse.create_if_absent(LANDED, RESPONSES)
    least, most = requests.agg(F.min("run_id"), F.max("run_id")).first()

    def landed() -> DataFrame:
        return warehouse.read(LANDED).where(F.col("run_id").between(least, most))

    since = warehouse.version()
    # Ids alone are compared, so that the requests, with their URLs, need not move.
    answered = stored(requests.select("request_id").join(landed(), "request_id", "left_semi"), "answered")
    if answered.isEmpty() and not requests.isEmpty():
        folder = warehouse.commit(appended={LANDED: provider(requests)}, since=since)[LANDED]
        return warehouse.spark.read.schema(RESPONSES).parquet(folder)
    unasked = stored(requests.join(answered, "request_id", "left_anti"), "requests")
    if not unasked.isEmpty():
        warehouse.commit(appended={LANDED: provider(unasked)}, since=since)
    return landed().join(requests.select("request_id"), "request_id", "left_semi")


def collect_runs(runs: DataFrame, locations: DataFrame, provider: fetch.Provider, warehouse: Warehouse,
                 attempts: int = 2) -> DataFrame:
    """Collect the given runs (any table with a ``run_id``) from catalog to stored observations.

    Returns per run, feed and planned location the attempts made and what the
    ingest made of the last answer.  Requests and refused catalog rows are
    stored too.

    Answers name their run, feed and location.  What else a request holds comes
    from the catalog, which is small, so requests and answers need no join.
    """
    places = stored(plan_places(locations), "places")
    planned = stored(for_each_run(places, runs), "planned")
    listed = warehouse.read(REQUESTS).select("run_id").distinct() if warehouse.has(REQUESTS) else runs.select("run_id").limit(0)
    warehouse.commit(appended={REQUESTS: planned.join(listed, "run_id", "left_anti")},
                     replaced={"catalog_rejects": catalog_rejects(locations)})
    place, keys = ["feed", "location_id"], ["run_id", "feed", "location_id"]
    # Each request has one answer, unless the catalog lists a location twice.
    copies = not places.groupBy(*place).count().where("count > 1").isEmpty()
    unanswered = F.coalesce(F.col("stage").isin(*RETRIED), F.lit(False))
    results, asked = None, planned
    for attempt in range(1, attempts + 1):
        asked = (asked.withColumn("attempt", F.lit(attempt))
                 .withColumn("request_id", F.xxhash64("run_id", "attempt", "feed", "location_id")))
        if asked.isEmpty():
            break
        outcomes = rs.ingest_outcomes(store_responses(land_answers(asked, provider, warehouse), warehouse, copies), "run_id", "location_id")
        answered = stored(outcomes.select(*keys, F.lit(attempt).alias("attempts"), "outcome", "stage", "reason"), "answered")
        results = answered if results is None else results.where(~unanswered).unionByName(answered)
        asked = answered.where(unanswered).select(*keys).join(places, place).select(*planned.columns)
    if results is None:
        results = planned.selectExpr(*keys, "0 AS attempts", *[f"CAST(NULL AS STRING) AS {c}" for c in ("outcome", "stage", "reason")])
    return results.join(places.select(*place, "city"), place).select(*keys, "city", "attempts", "outcome", "stage", "reason")


def run_hourly_collection(locations: DataFrame, run_id: str, landing_path: str, warehouse: Warehouse,
                          checkpoint: str, transport: fetch.Transport | None = None,
                          partitions: int | None = None, min_interval: float = 0.0) -> None:
    """Collect one run and fold everything landed so far into the warehouse."""
    spark = locations.sparkSession
    responses = fetch.fetch_responses(plan_requests(locations), locations, run_id,
                                      transport=transport, partitions=partitions,
                                      min_interval=min_interval, attempt=uuid.uuid4().hex)
    fetch.land(responses, f"{landing_path.rstrip('/')}/run={quote(run_id, safe='')}")
    run_incremental_ingest(spark, f"{landing_path.rstrip('/')}/run=*", warehouse, checkpoint)
