"""Keep the latest-payload archive current from the landing stream.

Each micro-batch's newest accepted payload per feed and city is upserted into
the archive: per entry name the payload fetched last wins, an incoming
payload wins over a stored entry of the same time, and between incoming
payloads of the same time the greater request id wins.  A late landing of an
old response therefore never overwrites a newer entry, and a copy landed
twice changes nothing.

Each micro-batch writes only the entries it renews, and from time to time the
whole archive (see ``changes``), so neither its work nor the storage follows the
length of the history.  A replayed micro-batch rewrites its own entries, and an
interrupted trigger leaves the archive as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoslake.operators import archive
from atmoslake.schemas import PAYLOAD_SNAPSHOTS
from atmoslake.session import stored
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.streaming.changes import ChangeTable
from atmoslake.streaming.landing import response_stream, run_to_completion

SEED = "archive_seed"
ENTRIES = "archive_entries"


def entries_of(warehouse: Warehouse) -> ChangeTable:
    return ChangeTable(warehouse, ENTRIES, ["name"], "name string, feed string, city string, written_at timestamp_ntz, body string, request_id long")


def renewed(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Those incoming entries (with their request ids) that win over the current entry of their name, if any."""
    old, new = current.select("name", "written_at", "request_id").alias("old"), incoming.alias("new")
    # An entry without a request id is older than any request of the same time.
    loses = (F.col("old.written_at") > F.col("new.written_at")) | (
        (F.col("old.written_at") == F.col("new.written_at")) & (F.col("old.request_id") > F.col("new.request_id")))
    return new.join(old, (F.col("old.name") == F.col("new.name")) & loses, "left_anti")


def merge_micro_batch(batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    entries = entries_of(warehouse)
    latest = archive.latest_payload(batch)
    incoming = archive.latest_entries(latest).join(latest.select("feed", "city", "request_id"), ["feed", "city"])
    if batch_id:
        entries.write(batch_id, renewed(entries.read(batch_id, ["name", "written_at", "request_id"]), incoming))
        return
    # The first micro-batch also takes over the archive that the stream starts from.
    seed = warehouse.read(SEED).select(*archive.ARCHIVE_COLUMNS).withColumn("request_id", F.lit(None).cast("long"))
    changed = stored(renewed(seed, incoming).select(*seed.columns), "renewed-entries")
    entries.write(0, seed.join(changed, "name", "left_anti").select(*seed.columns).unionByName(changed))


def run_archive_stream(spark: SparkSession, landing_path: str, warehouse: Warehouse,
                       checkpoint: str, starting_archive: DataFrame | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Merge everything landed since the last run into the archive, then stop.

    ``starting_archive`` seeds the archive the first time.
    """
    if not warehouse.exists(SEED):
        if starting_archive is None:
            warehouse.create_if_absent(SEED, PAYLOAD_SNAPSHOTS)
        else:
            warehouse.replace(SEED, archive.current_entries(starting_archive.select(*archive.ARCHIVE_COLUMNS)))
    warehouse.mark_stream_owned(ENTRIES)
    writer = response_stream(spark, landing_path, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, batch_id: merge_micro_batch(batch, batch_id, warehouse))
    run_to_completion(writer, checkpoint)


def current_archive(warehouse: Warehouse) -> DataFrame:
    """The archive as it stands (the seed before any micro-batch)."""
    entries = entries_of(warehouse)
    return (entries.read() if entries.batches() else warehouse.read(SEED)).select(*archive.ARCHIVE_COLUMNS)
