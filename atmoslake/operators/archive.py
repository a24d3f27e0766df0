"""The latest-payload archive: the newest accepted body per feed and city.

A poll that passes the provider gate replaces the archive entry for its feed
and city; a refused or missing poll never removes or replaces one.  Entries
are named ``<feed>_data_<city>``, so two locations sharing a city name share
an entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmoslake.functions.payload import archive_name
from atmoslake.operators.responses import classify, first_landed, past_gate
from atmoslake.session import stored

ARCHIVE_COLUMNS = ["name", "feed", "city", "written_at", "body"]


def attach_body(chosen: DataFrame, responses: DataFrame, *keys: str) -> DataFrame:
    """Add the landed body of each chosen copy (matched on request, landing and body digest).

    Identical copies are then reduced to one.  That goes by all columns of the
    match, which say no more than ``request_id`` but are what the join has
    dealt the rows out by: by ``request_id`` alone, every body would move again.
    ``keys`` name columns that tell apart rows for which one copy was chosen.
    """
    c = chosen.alias("c")
    r = responses.select("request_id", "landed_at", "body").alias("r")
    joined = c.join(r, (F.col("c.request_id") == F.col("r.request_id"))
                    & (F.col("c.landed_at") == F.col("r.landed_at"))
                    & (F.col("c.body_digest") == F.xxhash64("r.body")), "inner")
    return (joined.select("c.*", F.col("r.body").alias("body"))
            .dropDuplicates(["request_id", "landed_at", "body_digest", *keys]).drop("body_digest"))


def accepted_requests(responses: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Distinct requests past the gate (earliest-landed copy), without bodies.

    ``classified`` may pass in the already classified distinct requests
    (``responses.outcomes``) to avoid parsing the bodies again.
    """
    if classified is None:
        classified = first_landed(classify(responses))
    return past_gate(classified)


def latest_payload(responses: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Per feed and city, the newest response past the gate, body byte for byte.

    Newest means greatest ``fetched_at``, then greater ``request_id``.  The
    winners are picked on narrow rows: a top-1 per group, which Spark limits
    inside each map task before the shuffle, so a city holding a large share
    of the responses sends at most one row per task.  The winners (one row per feed and city)
    are then stored, so that their true size is known when their bodies are
    fetched, and Spark broadcasts them instead of shuffling every body.
    """
    order = Window.partitionBy("feed", "city").orderBy(F.col("fetched_at").desc(),
                                                       F.col("request_id").desc())
    winners = (accepted_requests(responses, classified)
               .withColumn("_rank", F.row_number().over(order))
               .filter(F.col("_rank") == 1)
               .select("feed", "city", "request_id", "fetched_at", "landed_at", "body_digest"))
    return attach_body(stored(winners, "latest-requests"), responses).select("feed", "city", "request_id", "fetched_at", "body")


def latest_entries(latest: DataFrame) -> DataFrame:
    """Archive entries for a set of latest payloads."""
    return latest.select(archive_name(F.col("feed"), F.col("city")).alias("name"), "feed", "city",
                         F.col("fetched_at").alias("written_at"), "body")


def current_entries(archive: DataFrame) -> DataFrame:
    """One entry per name: greatest ``written_at``, ties broken by the greater body."""
    order = Window.partitionBy("name").orderBy(F.col("written_at").desc(), F.col("body").desc())
    return (archive.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1).select(*ARCHIVE_COLUMNS))


def merge_archive(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: an incoming entry wins unless the existing one is strictly newer."""
    old = current_entries(existing).alias("old")
    new = current_entries(incoming).alias("new")
    joined = old.join(new, F.col("old.name") == F.col("new.name"), "full_outer")
    take_new = F.col("new.name").isNotNull() & (
        F.col("old.name").isNull() | (F.col("new.written_at") >= F.col("old.written_at")))
    return joined.select(*[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                           for c in ARCHIVE_COLUMNS])


def raw_archive(payload_snapshots: DataFrame, responses: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """The archive after merging this data's newest accepted payloads into it.

    ``classified`` may pass in those requests that count, already classified.
    """
    return merge_archive(payload_snapshots.select(*ARCHIVE_COLUMNS),
                         latest_entries(latest_payload(responses, classified)))


def stale_archive_entries(archive_entries: DataFrame, runs: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Archive entries whose payload is more than ``max_age_hours`` older than the
    newest collection run's hour: locations the providers stopped answering.

    The newest run hour is a single value (a scalar subquery), so every entry
    is compared without a join.
    """
    newest = runs.agg(F.max("logical_hour")).scalar()
    hour = 3_600_000_000
    behind = F.timestamp_diff("MICROSECOND", F.col("written_at"), newest)
    return (archive_entries.filter(behind > max_age_hours * hour)
            .select("name", "feed", "city", "written_at", F.floor(behind / F.lit(hour)).cast("bigint").alias("hours_behind")))


def payload_lookup(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run, feed and catalog location: the accepted responses of that run.

    The city comes from the catalog, not from the response.
    """
    catalog = locations.select("location_id", F.col("city").alias("catalog_city"))
    accepted = accepted_requests(responses).join(catalog, "location_id", "inner")
    return (attach_body(accepted, responses)
            .select("run_id", "feed", "location_id", F.col("catalog_city").alias("city"),
                    "request_id", "fetched_at", "body"))


def export_archive_files(archive_entries: DataFrame, path: str) -> None:
    """Write each archive entry's body as its own text file under
    ``path/feed=<feed>/city=<city>/``, the one-file-per-city form of the archive.

    Partitions are overwritten dynamically: an entry that changed replaces
    its file, and entries not in ``archive_entries`` keep theirs.  Bodies
    are written as they are; read them back with ``read_archive_files``.
    """
    (archive_entries.select("body", "feed", "city")
     .repartition("feed", "city")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("lineSep", "\n")
     .partitionBy("feed", "city").text(path))


def read_archive_files(spark, path: str) -> DataFrame:
    """Read exported archive files back: one row per file, the whole text as ``body``.

    A body spanning several lines is kept whole (the text writer adds one
    line break at the end, which is removed).
    """
    files = spark.read.text(path, wholetext=True)
    body = F.expr("substring(value, 1, length(value) - 1)")
    return files.select("feed", "city", body.alias("body"))
