"""Reports over the stored observation histories (``weather_data``, ``air_quality_data``).

City strings are compared exactly unless a function says otherwise.  Every
per-city result is a partial + final aggregate, so one very large city is
spread over all map tasks rather than sent whole to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmoslake.functions import time as tm
from atmoslake.functions.text import normalize_label, strip_outer_space
from atmoslake.session import stored

MOST_POLLUTED_CITIES_SQL = """
WITH m AS (
  SELECT city, AVG(CAST(aqi AS DOUBLE)) AS avg_aqi, COUNT(*) AS readings
  FROM air_quality_data WHERE city IS NOT NULL AND aqi IS NOT NULL GROUP BY city)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_aqi DESC, city) AS INTEGER) AS city_rank,
       city, avg_aqi, readings
FROM m QUALIFY city_rank <= 10
"""

CITY_TEMPERATURE_EXTREMES_SQL = """
WITH w AS (SELECT * FROM weather_data WHERE city IS NOT NULL),
agg AS (
  SELECT city, MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
         COUNT(temperature) AS readings
  FROM w GROUP BY city)
SELECT a.city, a.min_temperature,
       (SELECT MIN(timestamp) FROM w WHERE w.city = a.city AND w.temperature = a.min_temperature) AS min_at,
       a.max_temperature,
       (SELECT MIN(timestamp) FROM w WHERE w.city = a.city AND w.temperature = a.max_temperature) AS max_at,
       a.readings
FROM agg a
"""

LATEST_OBSERVATION_PER_CITY_SQL = """
SELECT city, timestamp, temperature, humidity, pressure, weather_description
FROM weather_data WHERE city IS NOT NULL AND timestamp IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY city ORDER BY timestamp DESC, temperature DESC NULLS LAST,
  humidity DESC NULLS LAST, pressure DESC NULLS LAST, weather_description DESC NULLS LAST) = 1
"""

DUPLICATE_OBSERVATIONS_SQL = """
SELECT 'weather_data' AS table_name, city, timestamp, COUNT(*) AS occurrences
FROM weather_data GROUP BY city, timestamp, temperature, humidity, pressure, weather_description
HAVING COUNT(*) > 1
UNION ALL
SELECT 'air_quality_data' AS table_name, city, timestamp, COUNT(*) AS occurrences
FROM air_quality_data GROUP BY city, timestamp, aqi, main_pollutant, concentration
HAVING COUNT(*) > 1
"""

HISTORY_GAPS_SQL = """
WITH t AS (SELECT DISTINCT city, timestamp FROM weather_data
           WHERE city IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT city, timestamp,
             LEAD(timestamp) OVER (PARTITION BY city ORDER BY timestamp) AS nxt FROM t),
d AS (SELECT city, timestamp,
             CAST(floor(epoch_us(nxt) / 1000000.0 - epoch_us(timestamp) / 1000000.0) AS BIGINT) AS gap
      FROM g WHERE nxt IS NOT NULL)
SELECT c.city, c.readings, m.gap AS longest_gap_s,
       (SELECT MIN(timestamp) FROM d WHERE d.city = c.city AND d.gap = m.gap) AS gap_start
FROM (SELECT city, COUNT(*) AS readings FROM t GROUP BY city) c
LEFT JOIN (SELECT city, MAX(gap) AS gap FROM d GROUP BY city) m ON c.city = m.city
"""

POLLUTANT_MIX_SQL = """
WITH c AS (
  SELECT city, lower(regexp_replace(main_pollutant, '^\\s+|\\s+$', '', 'g')) AS pollutant, COUNT(*) AS readings
  FROM air_quality_data WHERE city IS NOT NULL AND main_pollutant IS NOT NULL GROUP BY 1, 2)
SELECT city, pollutant, readings, readings / SUM(readings) OVER (PARTITION BY city) AS share FROM c
"""

WEATHER_CONDITION_COUNTS_SQL = """
SELECT city,
       lower(regexp_replace(regexp_replace(nfc_normalize(weather_description), '^\\s+|\\s+$', '', 'g'),
                            '\\s+', ' ', 'g')) AS condition,
       COUNT(*) AS readings
FROM weather_data WHERE city IS NOT NULL AND weather_description IS NOT NULL GROUP BY 1, 2
"""

CLEAN_HISTORY_SQL = """
WITH cat AS (SELECT DISTINCT city, lower(regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g')) AS norm
             FROM locations WHERE city IS NOT NULL),
single AS (SELECT norm, MIN(city) AS restored FROM cat GROUP BY norm HAVING COUNT(*) = 1),
names AS (SELECT city FROM weather_data WHERE city IS NOT NULL
          UNION SELECT city FROM air_quality_data WHERE city IS NOT NULL),
fixed AS (
  SELECT n.city, CASE WHEN n.city IN (SELECT city FROM cat) THEN n.city ELSE COALESCE(s.restored, n.city) END AS name
  FROM names n LEFT JOIN single s ON lower(regexp_replace(nfc_normalize(n.city), '^\\s+|\\s+$', '', 'g')) = s.norm)
SELECT 'weather_data' AS table_name, f.name AS city, timestamp, temperature, humidity, pressure, weather_description,
       NULL AS aqi, NULL AS main_pollutant, NULL AS concentration, COUNT(*) AS copies
FROM weather_data w LEFT JOIN fixed f ON w.city = f.city GROUP BY ALL
UNION ALL
SELECT 'air_quality_data', f.name, timestamp, NULL, NULL, NULL, NULL, aqi, main_pollutant, concentration, COUNT(*)
FROM air_quality_data a LEFT JOIN fixed f ON a.city = f.city GROUP BY ALL
"""


def most_polluted_cities(air_quality_data: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` cities by all-time mean AQI (ties: city in binary order).

    The ranking is a top-k over one row per city: Spark keeps only ``top``
    rows per task before the single final merge.
    """
    per_city = (air_quality_data.filter(F.col("city").isNotNull() & F.col("aqi").isNotNull())
                .groupBy("city")
                .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))
    ranked = per_city.orderBy(F.col("avg_aqi").desc(), F.col("city").asc()).limit(top)
    order = Window.orderBy(F.col("avg_aqi").desc(), F.col("city").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("city_rank"),
                         "city", "avg_aqi", "readings")


def city_temperature_extremes(weather_data: DataFrame) -> DataFrame:
    """Per city: lowest and highest temperature and the first time each was seen.

    Readings are first reduced to one row per city and temperature, with its
    earliest time, so that a city with a huge history is spread over many
    partitions; the extremes are then read from those few rows.
    """
    values = (weather_data.filter(F.col("city").isNotNull()).groupBy("city", "temperature")
              .agg(F.min("timestamp").alias("first_at"), F.count("temperature").alias("n")))
    value = F.when(F.col("temperature").isNotNull(), F.struct("temperature", "first_at"))
    extremes = values.groupBy("city").agg(F.min(value).alias("low"), F.max(value).alias("high"), F.sum("n").alias("readings"))
    return extremes.select("city", F.col("low.temperature").alias("min_temperature"), F.col("low.first_at").alias("min_at"),
                           F.col("high.temperature").alias("max_temperature"), F.col("high.first_at").alias("max_at"), "readings")


def latest_observation_per_city(weather_data: DataFrame) -> DataFrame:
    """Most recent reading per city; ties broken by the greater values, NULL lowest.

    Every map task keeps one row per city, so only those rows are shuffled.
    """
    reading = F.struct("timestamp", "temperature", "humidity", "pressure", "weather_description")
    latest = (weather_data.filter(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("city").agg(F.max(reading).alias("r")))
    return latest.select("city", "r.*")


def duplicate_observations(weather_data: DataFrame, air_quality_data: DataFrame) -> DataFrame:
    """History rows stored more than once, with how many times."""
    def dupes(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences"))
                .filter(F.col("occurrences") > 1)
                .select(F.lit(name).alias("table_name"), "city", "timestamp", "occurrences"))
    return dupes(weather_data, "weather_data").unionByName(dupes(air_quality_data, "air_quality_data"))


def cleaned_history(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """A history with drifted city names restored and equal rows made one, ``copies`` counting them.

    A name unknown to the catalog becomes the catalog's, if exactly one catalog
    name has the same normalised form.  Only distinct names are normalised.
    """
    catalog = locations.filter(F.col("city").isNotNull()).select("city").distinct()
    single = (catalog.withColumn("norm", normalize_label(F.col("city"))).groupBy("norm")
              .agg(F.min("city").alias("restored"), F.count(F.lit(1)).alias("n")).filter(F.col("n") == 1))
    drifted = observations.filter(F.col("city").isNotNull()).select("city").distinct().join(catalog, "city", "left_anti")
    restored = drifted.withColumn("norm", normalize_label(F.col("city"))).join(single, "norm").select("city", "restored")
    renamed = observations.join(restored, "city", "left").withColumn("city", F.coalesce("restored", "city"))
    return renamed.groupBy(*observations.columns).agg(F.count(F.lit(1)).alias("copies"))


def _gap(start: Column, end: Column) -> Column:
    """A gap as a value whose minimum is the longest one, and the earliest among equals."""
    return F.when(end.isNotNull(), F.struct((-tm.whole_seconds_between(start, end)).alias("minus_s"), start.alias("start")))


def history_gaps(weather_data: DataFrame, bucket: str = "day") -> DataFrame:
    """Per city, the longest silence between consecutive distinct readings.

    Skew-safe in two levels: each city and time bucket, which stays bounded
    however large a city's history grows, is reduced to its first and last
    reading, their number and its longest gap; the gaps that cross bucket
    borders are then found from those rows.
    """
    t = (weather_data.filter(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
         .select("city", "timestamp").distinct()
         .withColumn("_bucket", tm.truncate(F.col("timestamp"), bucket)))
    following = F.lead("timestamp").over(Window.partitionBy("city", "_bucket").orderBy("timestamp"))
    buckets = (t.withColumn("_gap", _gap(F.col("timestamp"), following)).groupBy("city", "_bucket")
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                    F.count(F.lit(1)).alias("_n"), F.min("_gap").alias("_inside")))
    next_first = F.lead("_first").over(Window.partitionBy("city").orderBy("_bucket"))
    longest = (buckets.withColumn("_across", _gap(F.col("_last"), next_first)).groupBy("city")
               .agg(F.sum("_n").alias("readings"), F.min(F.least("_inside", "_across")).alias("gap")))
    return longest.select("city", "readings", (-F.col("gap.minus_s")).alias("longest_gap_s"), F.col("gap.start").alias("gap_start"))


def pollutant_mix(air_quality_data: DataFrame) -> DataFrame:
    """Per city, how often each main pollutant is reported, codes compared case-insensitively."""
    pollutant = F.lower(strip_outer_space(F.col("main_pollutant")))
    counts = (air_quality_data.filter(F.col("city").isNotNull() & F.col("main_pollutant").isNotNull())
              .groupBy("city", pollutant.alias("pollutant"))
              .agg(F.count(F.lit(1)).alias("readings")))
    total = F.sum("readings").over(Window.partitionBy("city"))
    return counts.select("city", "pollutant", "readings", (F.col("readings") / total).alias("share"))


def weather_condition_counts(weather_data: DataFrame) -> DataFrame:
    """Per city, how often each weather condition was recorded, spelling variants merged.

    Rows are first counted per exact (city, description); only those distinct
    pairs go through the Unicode normalisation, then the counts are merged.
    """
    exact = (weather_data.filter(F.col("city").isNotNull() & F.col("weather_description").isNotNull())
             .groupBy("city", "weather_description").agg(F.count(F.lit(1)).alias("n")))
    return (exact.withColumn("condition", normalize_label(F.col("weather_description"), collapse_inner=True))
            .groupBy("city", "condition").agg(F.sum("n").cast("bigint").alias("readings")))


def approx_temperature_quantiles(weather_data: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per city, with exact counts.

    ``percentile_approx`` merges per-task quantile sketches, so memory per
    city stays bounded however long its history; with the default accuracy
    the rank error is at most n / 10000.
    """
    w = weather_data.filter(F.col("city").isNotNull() & F.col("temperature").isNotNull())
    agg = w.groupBy("city").agg(
        F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("readings"))
    return agg.select("city", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "readings")


# A median of an even number of values is the mean of the middle two.
SUSPECT_READINGS_SQL = """
WITH readings AS (
  SELECT 'temperature' AS measure, city, timestamp, temperature AS value FROM weather_data
  UNION ALL SELECT 'aqi', city, timestamp, CAST(aqi AS DOUBLE) FROM air_quality_data),
sound AS (SELECT *, date_trunc('month', timestamp) AS month FROM readings
          WHERE city IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL AND isfinite(value)),
centred AS (SELECT *, median(value) OVER (PARTITION BY measure, city, month) AS usual FROM sound),
spreads AS (SELECT *, median(abs(value - usual)) OVER (PARTITION BY measure, city, month) AS spread FROM centred)
SELECT measure, city, timestamp, value, usual, spread FROM spreads WHERE abs(value - usual) > 10 * spread + 1e-6
"""


def suspect_readings(weather_data: DataFrame, air_quality_data: DataFrame, factor: float = 10.0) -> DataFrame:
    """Readings more than ``factor`` times the usual distance away from what is usual for their city and month.

    Both are medians, so that the faulty readings hardly move them.  They are
    found from the distinct values of a group and how often each occurs, which
    spreads a busy city over all tasks; the readings meet them in a join.
    """
    readings = weather_data.select(F.lit("temperature").alias("measure"), "city", "timestamp", F.col("temperature").alias("value")).unionByName(
        air_quality_data.select(F.lit("aqi").alias("measure"), "city", "timestamp", F.col("aqi").cast("double").alias("value")))
    sound = (readings.where("city is not null and timestamp is not null and abs(value) < double('infinity')")
             .withColumn("month", F.trunc("timestamp", "month")))
    group = ["measure", "city", "month"]
    counts = stored(sound.groupBy(*group, "value").count(), "reading-counts")
    usual = counts.groupBy(*group).agg(F.percentile("value", F.lit(0.5), F.col("count")).alias("usual"))
    distance = F.abs(F.col("value") - F.col("usual"))
    spread = (counts.join(usual, group).groupBy(*group, "usual")
              .agg(F.percentile(distance, F.lit(0.5), F.col("count")).alias("spread")))
    return (sound.join(stored(spread, "usual-readings"), group).where(distance > factor * F.col("spread") + 1e-6)
            .select("measure", "city", "timestamp", "value", "usual", "spread"))
