"""A keyed table that a stream keeps as small changes.

Each micro-batch writes only the rows it changed and the keys it removed, as
its own partition.  Every ``merge_every``-th micro-batch writes the whole table
instead, so a reader needs that version and the few changes after it.
A micro-batch that is replayed after a failure replaces its own partition.

Partitions before the last whole version serve nobody any more; storage rules
for the folder can expire them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.session import file_names
from atmoslake.sinks.warehouse import Warehouse


class ChangeTable:
    def __init__(self, warehouse: Warehouse, name: str, keys: list[str], schema: str, merge_every: int = 24):
        self.warehouse, self.name, self.keys, self.merge_every = warehouse, name, keys, merge_every
        self.schema = warehouse.spark.createDataFrame([], schema).schema

    def changes(self, first: int, before: int) -> DataFrame:
        """Rows as the micro-batches from ``first`` up to ``before`` wrote them, with ``batch_id`` and ``removed``."""
        spark = self.warehouse.spark
        if not self.batches():
            return spark.createDataFrame([], self.schema).withColumns({"removed": F.lit(False), "batch_id": F.lit(0).cast("long")})
        rows = spark.read.parquet(self.warehouse.path(self.name))
        return rows.where((F.col("batch_id") >= first) & (F.col("batch_id") < before))

    def batches(self) -> list[int]:
        """The micro-batches that have written, from the names of their folders."""
        names = file_names(self.warehouse.spark, self.warehouse.path(self.name))
        return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))

    def read(self, before: int | None = None, columns: list[str] | None = None) -> DataFrame:
        """The table after the last micro-batch, or as it stood before a given one; all columns or only some."""
        if before is None:
            before = max(self.batches(), default=-1) + 1
        whole = max(before - 1, 0) // self.merge_every * self.merge_every
        names = columns or self.schema.fieldNames()
        others = [c for c in names if c not in self.keys]
        newest = self.changes(whole, before).groupBy(*self.keys).agg(F.max_by(F.struct("removed", *others), "batch_id").alias("row"))
        return newest.where("not row.removed").select(*[f"row.{c}" if c in others else c for c in names])

    def write(self, batch_id: int, changed: DataFrame, removed: DataFrame | None = None) -> None:
        """Store the rows that micro-batch ``batch_id`` adds or replaces, and the keys it removes."""
        rows = changed.select(*self.schema.fieldNames())
        if batch_id and batch_id % self.merge_every == 0:
            gone = rows.select(*self.keys) if removed is None else rows.select(*self.keys).union(removed.select(*self.keys))
            rows = self.read(batch_id).join(gone, self.keys, "left_anti").unionByName(rows)
        rows = rows.withColumn("removed", F.lit(False))
        if removed is not None and batch_id % self.merge_every:
            rows = rows.unionByName(removed.select(*self.keys).withColumn("removed", F.lit(True)), allowMissingColumns=True)
        self.warehouse.write_batch(self.name, rows, batch_id)
