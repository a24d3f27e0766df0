"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from atmoslake.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df as Parquet under the shared checkpoint folder and read it back.

    What follows starts from the files, so the loss of an executor costs only
    the tasks it was running.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(columns: Iterable[str], name: str) -> str:
    """`name`, lengthened until no column has it (column names ignore case)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
