"""Per-city means and the tables built from them.

All means weight every row equally and ignore NULL values; a group whose
values are all NULL gets NULL.  Aggregations run as partial (map-side)
plus final hash aggregates, so a city holding a large share of the rows
never lands whole in one task: only a sum and a count per city and task
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoslake.functions.time import truncate

# The daily refresh as SQL over the observation tables (used to check the
# DataFrame version below, which computes the same rows).
REFRESH_AVERAGES_SQL = """
SELECT 'avg_temperature' AS result_table, city, AVG(temperature) AS value
FROM weather_data GROUP BY city
UNION ALL
SELECT 'avg_aqi' AS result_table, city, AVG(CAST(aqi AS DOUBLE)) AS value
FROM air_quality_data GROUP BY city
"""

# Over views named weather and air_quality: the mean of each feed per city, side by side.
MEANS_SIDE_BY_SIDE_SQL = """
SELECT t.city, t.avg_temperature, a.avg_aqi
FROM (SELECT city, AVG(temperature) AS avg_temperature FROM weather GROUP BY city) t
JOIN (SELECT city, AVG(aqi) AS avg_aqi FROM air_quality GROUP BY city) a ON t.city = a.city
"""

# The same query over the stored tables.
STORED_MEANS_SIDE_BY_SIDE_SQL = """
WITH weather AS (SELECT * FROM weather_data), air_quality AS (SELECT * FROM air_quality_data)
""" + MEANS_SIDE_BY_SIDE_SQL

TEMPERATURE_VS_AQI_SQL = """
SELECT t.city AS city, t.avg_temperature, a.avg_aqi
FROM avg_temperature t JOIN avg_aqi a ON t.city IS NOT DISTINCT FROM a.city
"""

DAILY_CITY_MEANS_SQL = """
WITH w AS (SELECT city, CAST(timestamp AS DATE) AS day, AVG(temperature) AS avg_temperature,
                  COUNT(*) AS weather_rows
           FROM weather_data WHERE city IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
a AS (SELECT city, CAST(timestamp AS DATE) AS day, AVG(CAST(aqi AS DOUBLE)) AS avg_aqi, COUNT(*) AS aqi_rows
      FROM air_quality_data WHERE city IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(w.city, a.city) AS city, COALESCE(w.day, a.day) AS day, w.avg_temperature,
       COALESCE(w.weather_rows, 0) AS weather_rows, a.avg_aqi, COALESCE(a.aqi_rows, 0) AS aqi_rows
FROM w FULL OUTER JOIN a ON w.city = a.city AND w.day = a.day
"""

HOURLY_PAIRED_READINGS_SQL = """
WITH w AS (SELECT city, date_trunc('hour', timestamp) AS hour, AVG(temperature) AS avg_temperature,
                  COUNT(*) AS weather_rows
           FROM weather_data WHERE city IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
a AS (SELECT city, date_trunc('hour', timestamp) AS hour, AVG(CAST(aqi AS DOUBLE)) AS avg_aqi,
             COUNT(*) AS aqi_rows
      FROM air_quality_data WHERE city IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)
SELECT w.city, w.hour, w.avg_temperature, w.weather_rows, a.avg_aqi, a.aqi_rows
FROM w JOIN a ON w.city = a.city AND w.hour = a.hour
"""

STALE_MEANS_CHECK_SQL = """
WITH stored AS (
  SELECT 'avg_temperature' AS result_table, city, COUNT(*) AS stored_rows, MIN(avg_temperature) AS v
  FROM avg_temperature GROUP BY city
  UNION ALL
  SELECT 'avg_aqi', city, COUNT(*), MIN(avg_aqi) FROM avg_aqi GROUP BY city),
fresh AS (
  SELECT 'avg_temperature' AS result_table, city, AVG(temperature) AS fresh_value FROM weather_data GROUP BY city
  UNION ALL
  SELECT 'avg_aqi', city, AVG(CAST(aqi AS DOUBLE)) FROM air_quality_data GROUP BY city)
SELECT COALESCE(s.result_table, f.result_table) AS result_table,
       CASE WHEN s.result_table IS NOT NULL THEN s.city ELSE f.city END AS city,
       COALESCE(s.stored_rows, 0) AS stored_rows, f.fresh_value,
       CASE WHEN s.result_table IS NULL THEN 'missing'
            WHEN f.result_table IS NULL THEN 'extra'
            WHEN s.stored_rows > 1 THEN 'repeated'
            WHEN (s.v IS NULL) <> (f.fresh_value IS NULL) THEN 'stale'
            WHEN abs(s.v - f.fresh_value) > 1e-9 * greatest(abs(s.v), abs(f.fresh_value)) THEN 'stale'
            ELSE 'current' END AS status
FROM stored s FULL OUTER JOIN fresh f
  ON s.result_table = f.result_table AND s.city IS NOT DISTINCT FROM f.city
"""

_CITY_PAIRS_SQL = """
WITH t AS (SELECT city, AVG(temperature) AS x FROM weather_data WHERE city IS NOT NULL GROUP BY city),
a AS (SELECT city, AVG(CAST(aqi AS DOUBLE)) AS y FROM air_quality_data WHERE city IS NOT NULL GROUP BY city),
p AS (SELECT x, y FROM t JOIN a ON t.city = a.city WHERE x IS NOT NULL AND y IS NOT NULL)
"""

TEMPERATURE_AQI_CORRELATION_SQL = _CITY_PAIRS_SQL + """
SELECT COUNT(*) AS cities,
       CASE WHEN COUNT(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(y, x) END AS pearson
FROM p
"""

TEMPERATURE_AQI_TREND_SQL = _CITY_PAIRS_SQL + """
SELECT COUNT(*) AS cities,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r_squared
FROM p
"""


def avg_temperature(weather_data: DataFrame) -> DataFrame:
    """``avg_temperature(city, avg_temperature)``; a NULL city is its own group."""
    return weather_data.groupBy("city").agg(F.avg("temperature").alias("avg_temperature"))


def avg_aqi(air_quality_data: DataFrame) -> DataFrame:
    """``avg_aqi(city, avg_aqi)``; a NULL city is its own group."""
    return air_quality_data.groupBy("city").agg(F.avg("aqi").alias("avg_aqi"))


def result_rows(avg_temperature_df: DataFrame, avg_aqi_df: DataFrame) -> DataFrame:
    """Both result tables as ``(result_table, city, value)`` rows."""
    return (avg_temperature_df.select(F.lit("avg_temperature").alias("result_table"), "city",
                                      F.col("avg_temperature").alias("value"))
            .unionByName(avg_aqi_df.select(F.lit("avg_aqi").alias("result_table"), "city",
                                           F.col("avg_aqi").alias("value"))))


def means_with_sql(weather_data: DataFrame, air_quality_data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two means written as SQL over session views named ``weather`` and
    ``air_quality``, for teams that keep their logic in SQL.  Catalyst plans
    them exactly like ``avg_temperature`` and ``avg_aqi``."""
    return (answer_sql(weather_data, air_quality_data, "SELECT city, AVG(temperature) AS avg_temperature FROM weather GROUP BY city"),
            answer_sql(weather_data, air_quality_data, "SELECT city, AVG(aqi) AS avg_aqi FROM air_quality GROUP BY city"))


def answer_sql(weather_data: DataFrame, air_quality_data: DataFrame, query: str = MEANS_SIDE_BY_SIDE_SQL) -> DataFrame:
    """The answer to an SQL query over the observation tables, named ``weather`` and ``air_quality``.

    The names are session views, which the query can only read.  A query that
    is invalid or uses another name raises Spark's own error.
    """
    weather_data.createOrReplaceTempView("weather")
    air_quality_data.createOrReplaceTempView("air_quality")
    return weather_data.sparkSession.sql(query)


def refresh_rows(weather_data: DataFrame, air_quality_data: DataFrame) -> DataFrame:
    return result_rows(avg_temperature(weather_data), avg_aqi(air_quality_data))


def temperature_vs_aqi(avg_temperature_df: DataFrame, avg_aqi_df: DataFrame) -> DataFrame:
    """Inner join of the two mean tables on city; NULL matches NULL.

    Both sides hold one row per city (or a few, for repeated cities), so the
    join is small; adaptive execution broadcasts it when it fits.
    """
    t = avg_temperature_df.alias("t")
    a = avg_aqi_df.alias("a")
    return (t.join(a, F.col("t.city").eqNullSafe(F.col("a.city")), "inner")
            .select(F.col("t.city").alias("city"), F.col("t.avg_temperature"), F.col("a.avg_aqi")))


def city_means_from_outcomes(classified: DataFrame) -> DataFrame:
    """Per city: mean temperature and mean AQI of the stored observations.

    One pass over the stored rows of both feeds; only cities with at least one
    observation of each feed are kept (the inner-join semantics).
    """
    stored = classified.filter(F.col("stage").isNull())
    is_weather = F.col("feed") == "weather"
    is_air = F.col("feed") == "air_quality"
    return (stored.groupBy("city")
            .agg(F.avg("temperature").alias("avg_temperature"),
                 F.avg("aqi").alias("avg_aqi"),
                 F.count_if(is_weather).alias("_weather_rows"),
                 F.count_if(is_air).alias("_aqi_rows"))
            .filter((F.col("_weather_rows") > 0) & (F.col("_aqi_rows") > 0))
            .select("city", "avg_temperature", "avg_aqi"))


def country_means(classified: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll stored observations up to countries through the catalog.

    Observations are first reduced to one sum/count row per location, so the
    join with the catalog sees one row per location instead of every reading.
    """
    stored = classified.filter(F.col("stage").isNull())
    per_location = (stored.groupBy("location_id")
                    .agg(F.sum("temperature").alias("t_sum"), F.count("temperature").alias("t_n"),
                         F.sum("aqi").alias("a_sum"), F.count("aqi").alias("a_n")))
    joined = per_location.join(locations.select("location_id", "country"), "location_id", "inner")
    return (joined.groupBy("country")
            .agg(F.countDistinct("location_id").alias("locations"),
                 F.sum("t_sum").alias("t_sum"), F.sum("t_n").alias("t_n"),
                 F.sum("a_sum").alias("a_sum"), F.sum("a_n").alias("a_n"))
            .select("country", "locations",
                    F.when(F.col("t_n") > 0, F.col("t_sum") / F.col("t_n")).alias("avg_temperature"),
                    F.when(F.col("a_n") > 0, F.col("a_sum") / F.col("a_n")).alias("avg_aqi")))


def _per_period(df: DataFrame, period: Column, value: str, mean_name: str, count_name: str) -> DataFrame:
    return (df.filter(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("city", period.alias("_period"))
            .agg(F.avg(value).alias(mean_name), F.count(F.lit(1)).alias(count_name)))


def daily_city_means(weather_data: DataFrame, air_quality_data: DataFrame) -> DataFrame:
    """Per city and calendar day, both feeds side by side (full outer)."""
    w = _per_period(weather_data, F.to_date("timestamp"), "temperature", "avg_temperature", "weather_rows")
    a = _per_period(air_quality_data, F.to_date("timestamp"), "aqi", "avg_aqi", "aqi_rows")
    return (w.join(a, ["city", "_period"], "full_outer")
            .select("city", F.col("_period").alias("day"), "avg_temperature",
                    F.coalesce("weather_rows", F.lit(0)).alias("weather_rows"), "avg_aqi",
                    F.coalesce("aqi_rows", F.lit(0)).alias("aqi_rows")))


def hourly_paired_readings(weather_data: DataFrame, air_quality_data: DataFrame) -> DataFrame:
    """Per city and hour present in both feeds, the two feeds' readings side by side."""
    hour = truncate(F.col("timestamp"), "hour")
    w = _per_period(weather_data, hour, "temperature", "avg_temperature", "weather_rows")
    a = _per_period(air_quality_data, hour, "aqi", "avg_aqi", "aqi_rows")
    return (w.join(a, ["city", "_period"], "inner")
            .select("city", F.col("_period").alias("hour"), "avg_temperature", "weather_rows",
                    "avg_aqi", "aqi_rows"))


def stale_means_check(stored_avg_temperature: DataFrame, stored_avg_aqi: DataFrame,
                      weather_data: DataFrame, air_quality_data: DataFrame,
                      tolerance: float = 1e-9) -> DataFrame:
    """Compare the stored result tables with a fresh refresh, city by city."""
    stored = (result_rows(stored_avg_temperature, stored_avg_aqi)
              .groupBy("result_table", "city")
              .agg(F.count(F.lit(1)).alias("stored_rows"), F.first("value").alias("stored_value")))
    fresh = refresh_rows(weather_data, air_quality_data).withColumnRenamed("value", "fresh_value")
    s = stored.alias("s")
    f = fresh.alias("f")
    joined = s.join(f, (F.col("s.result_table") == F.col("f.result_table"))
                    & F.col("s.city").eqNullSafe(F.col("f.city")), "full_outer")
    stored_rows = F.coalesce(F.col("s.stored_rows"), F.lit(0))
    sv = F.col("s.stored_value")
    fv = F.col("f.fresh_value")
    differs = ((sv.isNull() != fv.isNull())
               | (F.abs(sv - fv) > F.lit(tolerance) * F.greatest(F.abs(sv), F.abs(fv))))
    status = (F.when(F.col("s.result_table").isNull(), "missing")
              .when(F.col("f.result_table").isNull(), "extra")
              .when(stored_rows > 1, "repeated")
              .when(F.coalesce(differs, F.lit(False)), "stale")
              .otherwise("current"))
    return joined.select(
        F.coalesce(F.col("s.result_table"), F.col("f.result_table")).alias("result_table"),
        F.when(F.col("s.result_table").isNotNull(), F.col("s.city")).otherwise(F.col("f.city")).alias("city"),
        stored_rows.cast("bigint").alias("stored_rows"),
        fv.alias("fresh_value"),
        status.alias("status"))


def city_pairs(weather_data: DataFrame, air_quality_data: DataFrame) -> DataFrame:
    """(city, x = mean temperature, y = mean AQI) for cities with both means."""
    t = avg_temperature(weather_data).filter(F.col("city").isNotNull())
    a = avg_aqi(air_quality_data).filter(F.col("city").isNotNull())
    return (t.join(a, "city", "inner")
            .select("city", F.col("avg_temperature").alias("x"), F.col("avg_aqi").alias("y"))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))


def temperature_aqi_correlation(weather_data: DataFrame, air_quality_data: DataFrame) -> DataFrame:
    """Sample Pearson correlation of city mean temperature against city mean AQI."""
    pairs = city_pairs(weather_data, air_quality_data)
    stats = pairs.agg(F.count(F.lit(1)).alias("cities"), F.corr("x", "y").alias("r"),
                      F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    defined = (F.col("cities") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0) & ~F.isnan("r")
    return stats.select("cities", F.when(defined, F.col("r")).alias("pearson"))


def temperature_aqi_trend(weather_data: DataFrame, air_quality_data: DataFrame) -> DataFrame:
    """Least-squares line of city mean AQI on city mean temperature."""
    pairs = city_pairs(weather_data, air_quality_data)
    stats = pairs.agg(F.count(F.lit(1)).alias("cities"), F.var_pop("x").alias("vx"),
                      F.regr_slope("y", "x").alias("slope"),
                      F.regr_intercept("y", "x").alias("intercept"),
                      F.regr_r2("y", "x").alias("r_squared"))
    defined = (F.col("cities") >= 2) & (F.col("vx") > 0)
    return stats.select("cities", *[F.when(defined, F.col(c)).alias(c)
                                    for c in ("slope", "intercept", "r_squared")])
