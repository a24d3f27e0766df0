"""Readers for the stored tables: Parquet folders, JDBC tables and JDBC queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; its schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(data_dir, name))


class TableSet:
    """The stored tables of one deployment, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def register_views(self, *names: str) -> None:
        """Expose the named tables to ``spark.sql`` under their own names."""
        for name in names:
            read_table(self.spark, self.data_dir, name).createOrReplaceTempView(name)


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None) -> DataFrame:
    """Scan a whole JDBC table.

    Timestamps are read without a time zone so ``timestamp`` keeps its
    TIMESTAMP_NTZ type.  With a numeric or date partition column and bounds
    the scan is split into ``num_partitions`` parallel range reads instead of
    one task.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def jdbc_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Load the result of a SQL query run by the database itself.

    Useful to push an aggregate down to the database, which the plain table
    scan cannot do.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("query", query)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
