"""A folder of named Parquet tables that jobs append to and replace.

A table is a list of folders of Parquet files, and a commit record says which.
Every change writes new folders first and then publishes one record, which
names the folders of all tables.  So

* an append writes only its new rows: the record adds their folder to the
  table's list, and stored files are neither copied nor touched;
* changes to several tables appear together or not at all, wherever a job
  stops; what it had written is in no record, and running it again is safe;
* a job may replace a table that it is reading, as readers keep the folders
  that they started with;
* of two jobs that change the same tables from the same record, the second is
  refused (``CommitConflict``) and can be run again.

Tables that a streaming query writes lie in their own folder, one partition
for each micro-batch, outside the records.  ``append`` refuses them: rows added
beside a stream's files would be invisible to readers of that stream.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atmoslake.session import file_names, file_state, path_exists, publish_text, read_text, remove, touch
from atmoslake.sources.tables import table_path

STREAM_OWNER_MARKER = "_stream_owner"
COMMITS = "_commits"
FILES = "files"


class StreamOwnedTableError(RuntimeError):
    """A batch append was aimed at a folder written by a streaming sink."""


class CommitConflict(RuntimeError):
    """Another job changed the warehouse since this one read it."""


def _gathered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows of a partition brought together, so that it is written as few files and not as one from every task.

    Spark splits a partition that is too large for one task.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        """``base`` may name a folder of stored tables.  They are part of this
        warehouse where they lie; changes to them are kept here."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Commit records.

    def version(self) -> int:
        """The number of the newest commit record; 0 before the first."""
        names = file_names(self.spark, f"{self.root}/{COMMITS}")
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)

    def _record(self, version: int) -> str:
        return f"{self.root}/{COMMITS}/{version:012d}.json"

    def _committed(self, version: int) -> dict[str, list[str]]:
        return json.loads(read_text(self.spark, self._record(version))) if version else {}

    def _folders(self, name: str, committed: dict[str, list[str]]) -> list[str]:
        """Where the files of a table lie; none if there is no such table."""
        if name in committed:
            return committed[name]
        if path_exists(self.spark, self.path(name)):
            return [self.path(name)]
        stored = self.base and table_path(self.base, name)
        return [stored] if stored and path_exists(self.spark, stored) else []

    def _write(self, name: str, df: DataFrame) -> str:
        """Write the rows of one change to a new folder, which no record names yet."""
        folder = f"{self.root}/{FILES}/{name}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder, compression="zstd")
        return folder

    def commit(self, appended: dict[str, DataFrame] | None = None, replaced: dict[str, DataFrame] | None = None,
               since: int | None = None) -> dict[str, str]:
        """Append to some tables and replace others, all in one step.  Returns each table's new folder.

        The frames are written as concurrent Spark jobs.  Nothing changes for
        readers until all are written.  ``since`` is the version that the
        frames were computed from: if there is a newer one, the change is
        refused.  Without it, rows are added to whatever is newest.
        """
        appended, replaced = appended or {}, replaced or {}
        for name in appended:
            if self.is_stream_owned(name):
                raise StreamOwnedTableError(f"table {name!r} is written by a streaming query; batch appends are refused")
        # Appended rows take the columns of the table, in its order.
        frames = {name: df.select(*self.read(name).columns) if self.has(name) else df for name, df in appended.items()} | replaced
        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            jobs = {name: pool.submit(self._write, name, df) for name, df in frames.items()}
        failed = [job.exception() for job in jobs.values() if job.exception()]
        if failed:
            for job in jobs.values():
                if not job.exception():
                    remove(self.spark, job.result())
            raise failed[0]
        folders = {name: job.result() for name, job in jobs.items()}
        self._publish({n: folders[n] for n in appended}, {n: folders[n] for n in replaced}, since)
        return folders

    def _publish(self, appended: dict[str, str], replaced: dict[str, str], since: int | None) -> None:
        while True:
            version = self.version()
            if since is not None and version != since:
                raise CommitConflict(f"the warehouse went from version {since} to {version} meanwhile; run the job again")
            tables = self._committed(version)
            tables |= {name: [*self._folders(name, tables), folder] for name, folder in appended.items()}
            tables |= {name: [folder] for name, folder in replaced.items()}
            if publish_text(self.spark, self._record(version + 1), json.dumps(tables)):
                return

    # Batch tables.

    def exists(self, name: str) -> bool:
        """Whether this warehouse holds files of its own for the table."""
        return name in self._committed(self.version()) or path_exists(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Whether the table can be read, here or from the stored tables."""
        return bool(self._folders(name, self._committed(self.version())))

    def read(self, name: str) -> DataFrame:
        return self.read_together(name)[0]

    def read_together(self, *names: str) -> list[DataFrame]:
        """Several tables as one commit left them, so that they fit together."""
        committed = self._committed(self.version())
        return [self.spark.read.parquet(*(self._folders(name, committed) or [self.path(name)])) for name in names]

    def parts(self, *names: str) -> list[dict[str, str]]:
        """Per table, where its parts lie, by an id that changes when their files do.

        A part that this warehouse wrote never changes; its folder is named by its id.
        """
        committed = self._committed(self.version())
        own = f"{self.root}/{FILES}/"
        return [{f.rsplit("/", 1)[1] if f.startswith(own) else file_state(self.spark, f): f for f in self._folders(name, committed)}
                for name in names]

    def create_if_absent(self, name: str, schema: StructType | str) -> bool:
        """Create an empty table; an existing table is left untouched.

        Returns True when the table was created.
        """
        if self.has(name):
            return False
        self.commit(replaced={name: self.spark.createDataFrame([], schema)})
        return True

    def append(self, name: str, df: DataFrame) -> None:
        self.commit(appended={name: df})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return self.replace_all({name: df})[name]

    def replace_all(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace all given tables in one step.  Returns them, read back."""
        self.commit(replaced=frames)
        return dict(zip(frames, self.read_together(*frames)))

    def import_tables(self, data_dir: str, names: list[str]) -> None:
        """Take stored tables into this warehouse under the same names; their files stay where they are."""
        self._publish({}, {name: table_path(data_dir, name) for name in names}, None)

    # Tables written by streaming queries.

    def is_stream_owned(self, name: str) -> bool:
        folder = self.path(name)
        return (path_exists(self.spark, f"{folder}/_spark_metadata")
                or path_exists(self.spark, f"{folder}/{STREAM_OWNER_MARKER}"))

    def mark_stream_owned(self, name: str) -> None:
        """Record that a streaming query writes this table, so batch appends are refused."""
        touch(self.spark, f"{self.path(name)}/{STREAM_OWNER_MARKER}")

    def write_batch(self, name: str, df: DataFrame, batch_id: int,
                    partition_by: tuple[str, ...] = ()) -> None:
        """Write one micro-batch's rows as partition ``batch_id`` of a stream-owned table.

        The partitions are overwritten, so a micro-batch replayed after a
        failure replaces its earlier, possibly partial, output instead of
        adding to it.  ``partition_by`` adds outer partition columns that
        later reads can prune on.
        """
        if not partition_by:
            # Written as the partition's folder, as Spark would sort rows that it has to deal out to partitions.
            df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}", compression="zstd")
            return
        (_gathered(df, partition_by).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").parquet(self.path(name)))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: tuple[str, ...]) -> None:
        """Replace only the partitions of ``name`` that ``df`` has rows for.

        ``df`` is written as a staged table first, so it may be computed from
        the table it replaces.
        """
        staged = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(staged)
        (_gathered(self.spark.read.parquet(staged), partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(self.path(name)))
        remove(self.spark, staged)

    def read_batches(self, name: str, before: int | None = None, latest: bool = False) -> DataFrame | None:
        """Rows of a stream-owned table, optionally only from earlier micro-batches.

        With ``latest`` only the newest such micro-batch's partition is read
        (its id comes from the partition listing, not from the data).
        """
        if not path_exists(self.spark, self.path(name)):
            return None
        try:
            df = self.spark.read.parquet(self.path(name))
        except Exception as error:
            if "UNABLE_TO_INFER_SCHEMA" in str(error):
                return None
            raise
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        if latest:
            newest = df.agg(F.max("batch_id")).first()[0]
            if newest is None:
                return None
            df = df.filter(F.col("batch_id") == newest)
        return df.drop("batch_id")
