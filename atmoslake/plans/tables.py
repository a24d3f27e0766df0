"""Creation of the observation tables, and an inventory of stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoslake.schemas import OBSERVATION_TABLES
from atmoslake.sinks.warehouse import Warehouse

CREATE_TABLES_SQL = """
WITH cols(table_name, column_name, data_type, position) AS (VALUES
  ('weather_data', 'city', 'string', 1), ('weather_data', 'timestamp', 'timestamp_ntz', 2),
  ('weather_data', 'temperature', 'double', 3), ('weather_data', 'humidity', 'int', 4),
  ('weather_data', 'pressure', 'int', 5), ('weather_data', 'weather_description', 'string', 6),
  ('air_quality_data', 'city', 'string', 1), ('air_quality_data', 'timestamp', 'timestamp_ntz', 2),
  ('air_quality_data', 'aqi', 'int', 3), ('air_quality_data', 'main_pollutant', 'string', 4),
  ('air_quality_data', 'concentration', 'double', 5)),
counts AS (SELECT 'weather_data' AS table_name, COUNT(*) AS rows_kept FROM weather_data
           UNION ALL SELECT 'air_quality_data', COUNT(*) FROM air_quality_data)
SELECT c.table_name, c.column_name, c.data_type, CAST(c.position AS INTEGER) AS position, n.rows_kept
FROM cols c JOIN counts n USING (table_name)
"""


def create_tables(warehouse: Warehouse) -> DataFrame:
    """Create both observation tables if absent; existing tables keep their rows.

    Returns one row per table and column with the table's row count.
    """
    rows = []
    for name, schema in OBSERVATION_TABLES.items():
        warehouse.create_if_absent(name, schema)
        table = warehouse.read(name)
        kept = table.count()
        for position, field in enumerate(table.schema.fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), position, kept))
    spark: SparkSession = warehouse.spark
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int, rows_kept bigint")


def inventory(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """One row per table and column: its place and type, the table's rows, and how many have a value there."""

    def columns_of(name: str, table: DataFrame) -> DataFrame:
        rows = F.count(F.lit(1)).alias("table_rows")
        counted = table.agg(rows, *[F.count(c).alias(f"filled_{i}") for i, c in enumerate(table.columns, 1)])
        fields = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                           F.lit(f.dataType.simpleString()).alias("data_type"), "table_rows",
                           F.col(f"filled_{i}").alias("filled_rows"))
                  for i, f in enumerate(table.schema.fields, 1)]
        return counted.select(F.lit(name).alias("table_name"), F.inline(F.array(*fields)))

    return reduce(DataFrame.unionByName, [columns_of(n, t) for n, t in zip(names, warehouse.read_together(*names))])
