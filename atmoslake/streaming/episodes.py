"""Pollution episodes from the landing stream: stretches of readings above a limit.

The state is a table of stretches.  A stretch is a series of one location's
readings, in order of time, that are all above the limit or all not; only the
first kind is an episode.  New readings mostly extend the last stretch or
start the next one.  A late reading may lie inside a stretch, which is then
built anew from its readings and may end up longer, split or joined to its
neighbours.  Only stretches near new readings are looked at, and each trigger
writes only what changed: new and changed episodes, and those to withdraw.

Readings are kept by day, so that a stretch finds its own without a scan of
the history.  Readings of one location and day are merged first and the days
afterwards, so that no task holds all readings of a busy location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmoslake.session import stored
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.streaming.changes import ChangeTable
from atmoslake.streaming.ingest import new_outcomes
from atmoslake.streaming.landing import response_stream, run_to_completion

LIMIT = 100
LOG = "episode_request_log"
READINGS = "episode_readings"
STRETCHES = "pollution_stretches"
STRETCH = ("location_id long, started_at timestamp_ntz, ended_at timestamp_ntz, readings long, peak_aqi int, "
           "above boolean, ongoing boolean")


def stretches_of(warehouse: Warehouse) -> ChangeTable:
    return ChangeTable(warehouse, STRETCHES, ["location_id", "started_at"], STRETCH)


def join_neighbours(parts: DataFrame, *keys: str) -> DataFrame:
    """Merge parts that follow each other within ``keys`` and are all above the limit, or all not."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    turns = parts.withColumn("turn", F.when(F.col("above") == F.lag("above").over(order), 0).otherwise(1))
    return (turns.withColumn("series", F.sum("turn").over(order)).groupBy(*keys, "series")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings"),
                 F.max("peak_aqi").alias("peak_aqi"), F.first("above").alias("above")).drop("series"))


def stretches(parts: DataFrame) -> DataFrame:
    """All stretches that the parts of each location form; the last one of a location is ongoing."""
    by_day = join_neighbours(parts.withColumn("day", F.to_date("started_at")), "location_id", "day").drop("day")
    last = F.lead("started_at").over(Window.partitionBy("location_id").orderBy("started_at")).isNull()
    return join_neighbours(by_day, "location_id").withColumn("ongoing", last)


def single_readings(readings: DataFrame) -> DataFrame:
    """Each moment of a location as a part of its own, with its highest AQI."""
    return (readings.groupBy("location_id", F.col("timestamp").alias("started_at")).agg(F.max("aqi").alias("peak_aqi"))
            .select("*", F.col("started_at").alias("ended_at"), F.lit(1).cast("long").alias("readings"),
                    (F.col("peak_aqi") > LIMIT).alias("above")))


def readings_within(warehouse: Warehouse, batch_id: int, opened: DataFrame) -> DataFrame | None:
    """Earlier readings that lie in the given stretches."""
    first, last = opened.agg(F.to_date(F.min("started_at")), F.to_date(F.max("ended_at"))).first()
    earlier = warehouse.read_batches(READINGS, before=batch_id) if first else None
    if earlier is None:
        return None
    r, o = earlier.where(F.col("day").between(first, last)).alias("r"), opened.alias("o")
    inside = (F.col("r.location_id") == F.col("o.location_id")) & F.col("r.timestamp").between(F.col("o.started_at"), F.col("o.ended_at"))
    return r.join(o, inside, "left_semi").select("location_id", "timestamp", "aqi")


def update_stretches(new: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Bring the stretches up to date with new readings (location_id, timestamp, aqi)."""
    state = stretches_of(warehouse)
    days = new.groupBy("location_id", F.to_date("timestamp").alias("day")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    starts = days.groupBy("location_id").agg(F.min("first").alias("since"))
    # From the last stretch that ended before the new readings on; those before it can't change.
    known = state.read(batch_id).join(starts, "location_id")
    untouched = F.max(F.when(F.col("ended_at") < F.col("since"), F.col("ended_at"))).over(Window.partitionBy("location_id"))
    near = stored(known.withColumn("from", untouched).where("`from` is null or ended_at >= `from`").drop("from", "since"), "near-stretches")

    n, d = near.alias("n"), days.alias("d")
    overlap = (F.col("n.location_id") == F.col("d.location_id")) & (F.col("n.started_at") <= F.col("d.last")) & (F.col("n.ended_at") >= F.col("d.first"))
    opened = stored(n.join(d, overlap, "left_semi"), "opened-stretches")
    earlier = readings_within(warehouse, batch_id, opened)
    parts = single_readings(new if earlier is None else new.unionByName(earlier))
    closed = near.join(opened, ["location_id", "started_at"], "left_anti").drop("ongoing")
    found = stored(stretches(parts.unionByName(closed)), "stretches")
    state.write(batch_id, found.join(near, near.columns, "left_anti"), near.join(found, state.keys, "left_anti"))


def merge_micro_batch(batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    new = (new_outcomes(batch.where("feed = 'air_quality'"), warehouse, LOG, batch_id)
           .select("request_id", "location_id", F.col("fetched_at").alias("timestamp"), "aqi"))
    readings = new.where("aqi is not null").drop("request_id")
    warehouse.write_batch(READINGS, readings.withColumn("day", F.to_date("timestamp")), batch_id, partition_by=("day",))
    if not readings.isEmpty():
        update_stretches(readings, batch_id, warehouse)
    warehouse.write_batch(LOG, new.select("request_id"), batch_id)


def run_episode_stream(spark: SparkSession, landing_path: str, warehouse: Warehouse, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Fold everything landed since the last run into the episodes, then stop."""
    for name in (LOG, READINGS, STRETCHES):
        warehouse.mark_stream_owned(name)
    writer = response_stream(spark, landing_path, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, batch_id: merge_micro_batch(batch, batch_id, warehouse))
    run_to_completion(writer, checkpoint)


def _published(rows: DataFrame) -> DataFrame:
    return rows.select("location_id", "started_at", "ended_at", "readings", "peak_aqi", "ongoing")


def episodes(warehouse: Warehouse) -> DataFrame:
    """All episodes as they stand."""
    return _published(stretches_of(warehouse).read().where("above"))


def episode_alerts(warehouse: Warehouse, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """What one trigger changed: new and changed episodes, and the keys of those to withdraw."""
    table = stretches_of(warehouse)
    before = table.read(batch_id).where("above")
    now = table.read(batch_id + 1).where("above")
    return (_published(now.join(before, now.columns, "left_anti")), before.join(now, table.keys, "left_anti").select(*table.keys))
