"""Writing result tables to a database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from atmoslake.session import checkpoint_root


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000,
               column_types: str | None = None) -> None:
    """Write ``df`` to ``table``; rows are sent in batches of ``batch_size``.

    Credentials belong in ``properties`` (taken from the environment by the
    caller), never in the URL.  ``column_types`` sets the created table's
    column types, for example ``"city VARCHAR(50)"``.
    """
    writer = (df.write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a result table.  The frame is checkpointed first, so it may be
    computed from the very table it replaces."""
    checkpoint_root(df.sparkSession)
    write_jdbc(df.checkpoint(eager=True), url, table, mode="overwrite", properties=properties)
