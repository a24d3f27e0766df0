"""Chart tables and previews of the stored tables.

Charts themselves are drawn elsewhere; these are the tables behind them, so
a dashboard or notebook reads a small result instead of whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15

TEMPERATURE_BARS_SQL = "SELECT city, avg_temperature AS value, 'K' AS unit FROM avg_temperature"

TEMPERATURE_BARS_CELSIUS_SQL = (
    "SELECT city, avg_temperature - 273.15 AS value, '°C' AS unit FROM avg_temperature")

AQI_BARS_SQL = "SELECT city, AVG(avg_aqi) AS value FROM avg_aqi WHERE city IS NOT NULL GROUP BY city"

SCATTER_POINTS_SQL = """
SELECT t.avg_temperature AS x, a.avg_aqi AS y, t.city AS series
FROM avg_temperature t JOIN avg_aqi a ON t.city IS NOT DISTINCT FROM a.city
WHERE t.avg_temperature IS NOT NULL AND a.avg_aqi IS NOT NULL
"""

#: The charts of a daily report, from the means of the whole histories.
DAILY_REPORT_SQL = """
WITH t AS (SELECT city, AVG(temperature) AS temperature FROM weather_data GROUP BY city),
a AS (SELECT city, AVG(aqi) AS aqi FROM air_quality_data GROUP BY city)
SELECT 'temperature_bars' AS chart, city, temperature, NULL AS aqi FROM t
UNION ALL SELECT 'aqi_bars', city, NULL, aqi FROM a WHERE city IS NOT NULL
UNION ALL SELECT 'scatter_points', t.city, temperature, aqi FROM t JOIN a ON t.city IS NOT DISTINCT FROM a.city
WHERE temperature IS NOT NULL AND aqi IS NOT NULL
"""


def temperature_bars(avg_temperature_df: DataFrame, celsius: bool = False) -> DataFrame:
    """One bar per stored mean-temperature row, with its unit named.

    Temperatures are stored in kelvin; ``celsius=True`` converts them.
    """
    value = F.col("avg_temperature")
    if celsius:
        return avg_temperature_df.select("city", (value - F.lit(KELVIN_OFFSET)).alias("value"),
                                         F.lit("°C").alias("unit"))
    return avg_temperature_df.select("city", value.alias("value"), F.lit("K").alias("unit"))


def aqi_bars(avg_aqi_df: DataFrame) -> DataFrame:
    """One bar per city; a city stored more than once is averaged, as a bar chart does."""
    return (avg_aqi_df.filter(F.col("city").isNotNull()).groupBy("city")
            .agg(F.avg("avg_aqi").alias("value")))


def scatter_points(joined: DataFrame) -> DataFrame:
    """Temperature against AQI, one point per joined row, one series per city."""
    return (joined.filter(F.col("avg_temperature").isNotNull() & F.col("avg_aqi").isNotNull())
            .select(F.col("avg_temperature").alias("x"), F.col("avg_aqi").alias("y"),
                    F.col("city").alias("series")))


def preview(df: DataFrame, name: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of a table in a fixed order, as JSON text.

    Ordering by every column makes the preview repeatable; Spark evaluates
    it as a top-k, keeping ``rows`` rows per task.
    """
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(rows)
    return ordered.select(F.lit(name).alias("table_name"),
                          F.to_json(F.struct(*df.columns)).alias("row"))


def result_preview(avg_temperature_df: DataFrame, avg_aqi_df: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of each mean table, for a console check after a refresh."""
    return table_preview({"avg_temperature": avg_temperature_df, "avg_aqi": avg_aqi_df}, rows)


def table_preview(tables: dict[str, DataFrame], rows: int = 5) -> DataFrame:
    """Previews of several tables stacked into one frame."""
    return reduce(DataFrame.unionByName, [preview(df, name, rows) for name, df in tables.items()])
