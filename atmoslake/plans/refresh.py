"""Daily refresh of the two per-city mean tables, the charts built from them, and repair of the histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.operators import history, means, reports
from atmoslake.schemas import MEAN_PARTS, OBSERVATION_TABLES
from atmoslake.session import stored
from atmoslake.sinks.warehouse import Warehouse


PARTS_TABLE = "mean_parts"


def part_sums(warehouse: Warehouse, parts: dict[str, str], result_table: str, column: str) -> DataFrame:
    """Per part of an observation table and city, the sum and count behind the mean."""
    # Parts that the warehouse wrote are known by their folder's name; any other file belongs to the stored table.
    own = {part: folder for part, folder in parts.items() if folder.endswith(f"/{part}")}
    part = F.lit(next((part for part in parts if part not in own), None))
    if own:
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        part = F.when(folder.isin(list(own)), folder).otherwise(part)
    rows = warehouse.spark.read.parquet(*parts.values()).select(part.alias("part"), "city", column)
    return (rows.groupBy("part", "city").agg(F.sum(column).cast("double").alias("total"), F.count(column).alias("n"))
            .select("part", F.lit(result_table).alias("result_table"), "city", "total", "n"))


def refresh_averages(warehouse: Warehouse) -> DataFrame:
    """Bring both mean tables up to date with the whole history, and replace them in one step.

    Sums and counts are kept for each part of the histories, so a refresh
    reads only parts that were added or replaced since the last one.  A refresh
    that stops on the way leaves both tables as they were.
    """
    warehouse.create_if_absent(PARTS_TABLE, MEAN_PARTS)
    since = warehouse.version()
    kept = warehouse.read(PARTS_TABLE)
    done = {r["part"] for r in kept.select("part").distinct().collect()}
    weather, air = warehouse.parts("weather_data", "air_quality_data")
    new = [part_sums(warehouse, unread, result, column)
           for parts, result, column in ((weather, "avg_temperature", "temperature"), (air, "avg_aqi", "aqi"))
           if (unread := {part: folder for part, folder in parts.items() if part not in done})]
    # Parts without rows have no sums and are looked at again, which costs nothing.
    sums = stored(reduce(DataFrame.unionByName, new, kept.where(F.col("part").isin([*weather, *air]))), "mean-parts")
    totals = sums.groupBy("result_table", "city").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))

    def mean(name: str) -> DataFrame:
        return totals.where(F.col("result_table") == name).select("city", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias(name))

    names = ("avg_temperature", "avg_aqi")
    warehouse.commit(replaced={name: mean(name) for name in names} | ({PARTS_TABLE: sums} if new else {}), since=since)
    return means.result_rows(*warehouse.read_together(*names))


def daily_report(warehouse: Warehouse) -> DataFrame:
    """Refresh both mean tables, then build and store the three chart tables from the new means.

    Returns the stored charts, one row per chart and city.
    """
    refresh_averages(warehouse)
    temperatures, aqis = warehouse.read_together("avg_temperature", "avg_aqi")
    charts = warehouse.replace_all({
        "temperature_bars": reports.temperature_bars(temperatures),
        "aqi_bars": reports.aqi_bars(aqis),
        "scatter_points": reports.scatter_points(means.temperature_vs_aqi(temperatures, aqis)),
    })
    return (charts["temperature_bars"].selectExpr("'temperature_bars' AS chart", "city", "value AS temperature", "CAST(NULL AS DOUBLE) AS aqi")
            .union(charts["aqi_bars"].selectExpr("'aqi_bars'", "city", "NULL", "value"))
            .union(charts["scatter_points"].selectExpr("'scatter_points'", "series", "x", "y")))


def clean_history(warehouse: Warehouse, locations: DataFrame) -> DataFrame:
    """Replace both histories by their cleaned rows; returns these with the number of old rows each stands for.

    Both are replaced in one step, unless another job changed them meanwhile.
    """
    since = warehouse.version()
    cleaned = {name: stored(history.cleaned_history(warehouse.read(name), locations), f"cleaned-{name}")
               for name in OBSERVATION_TABLES}
    warehouse.commit(replaced={name: rows.drop("copies") for name, rows in cleaned.items()}, since=since)
    weather, air = (rows.withColumn("table_name", F.lit(name)) for name, rows in cleaned.items())
    columns = dict.fromkeys(["table_name", *weather.columns, *air.columns])
    return weather.unionByName(air, allowMissingColumns=True).select(*[c for c in columns if c != "copies"], "copies")
