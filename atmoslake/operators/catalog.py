"""The location catalog: request planning and name hygiene.

City name is the identity the collection uses (requests, archive entries and
observation rows all carry it), so the catalog is checked before requests
are built: a row is unusable when its city is missing, blank, longer than
the stored column allows, or spelled exactly like another row's city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmoslake.functions.text import normalize_label, url_encode
from atmoslake.schemas import CITY_MAX_CHARS

# Provider endpoints.  API keys are added by the transport at call time and
# never appear in a column, a plan or an error message.
WEATHER_ENDPOINT = "https://api.openweathermap.org/data/2.5/weather"
AIR_QUALITY_ENDPOINT = "https://api.airvisual.com/v2/city"

# The 20 cities the collection starts from when no catalog table is given.
DEFAULT_CITIES = [
    ("New York", "New York", "United States"),
    ("Los Angeles", "California", "United States"),
    ("Chicago", "Illinois", "United States"),
    ("San Francisco", "California", "United States"),
    ("London", "England", "United Kingdom"),
    ("Manchester", "England", "United Kingdom"),
    ("Paris", "Île-de-France", "France"),
    ("Berlin", "Berlin", "Germany"),
    ("Munich", "Bavaria", "Germany"),
    ("Sydney", "New South Wales", "Australia"),
    ("Melbourne", "Victoria", "Australia"),
    ("Brisbane", "Queensland", "Australia"),
    ("Perth", "Western Australia", "Australia"),
    ("Rome", "Lazio", "Italy"),
    ("Madrid", "Community of Madrid", "Spain"),
    ("Amsterdam", "North Holland", "Netherlands"),
    ("Vienna", "Vienna", "Austria"),
    ("Oslo", "Oslo", "Norway"),
    ("Stockholm", "Stockholm County", "Sweden"),
    ("Dublin", "Leinster", "Ireland"),
]

CITY_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT location_id, city,
                  lower(regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g')) AS norm_city
           FROM locations WHERE city IS NOT NULL)
SELECT norm_city, COUNT(*) AS locations, list(location_id ORDER BY location_id) AS location_ids,
       COUNT(DISTINCT city) AS spellings
FROM n GROUP BY norm_city HAVING COUNT(*) >= 2
"""

CITY_SPELLING_DRIFT_SQL = """
WITH cat AS (SELECT DISTINCT city FROM locations WHERE city IS NOT NULL),
cat_norm AS (SELECT DISTINCT lower(regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g')) AS n FROM cat),
obs AS (SELECT 'weather_data' AS table_name, city, COUNT(*) AS observations
        FROM weather_data WHERE city IS NOT NULL GROUP BY city
        UNION ALL
        SELECT 'air_quality_data', city, COUNT(*) FROM air_quality_data WHERE city IS NOT NULL GROUP BY city)
SELECT table_name, city, observations,
       lower(regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g')) IN (SELECT n FROM cat_norm) AS matched
FROM obs WHERE city NOT IN (SELECT city FROM cat)
"""

CATALOG_REJECTS_SQL = """
SELECT location_id, city, state, country,
       CASE WHEN city IS NULL THEN 'null city'
            WHEN trim(city, ' ') = '' THEN 'blank city'
            WHEN length(city) > 50 THEN 'city too long'
            ELSE 'repeated city name' END AS problem
FROM (SELECT *, COUNT(*) OVER (PARTITION BY city) AS same_name FROM locations)
WHERE city IS NULL OR trim(city, ' ') = '' OR length(city) > 50 OR same_name > 1
"""


def default_catalog(spark) -> DataFrame:
    """The default 20-city catalog as a locations table."""
    rows = [(i + 1, city, state, country) for i, (city, state, country) in enumerate(DEFAULT_CITIES)]
    return spark.createDataFrame(rows, "location_id bigint, city string, state string, country string")


def catalog_problems(locations: DataFrame) -> DataFrame:
    """Each catalog row with the reason it cannot be used, or NULL when usable."""
    same_name = F.count(F.lit(1)).over(Window.partitionBy("city"))
    reason = (F.when(F.col("city").isNull(), "null city")
              .when(F.trim(F.col("city")) == "", "blank city")
              .when(F.length("city") > CITY_MAX_CHARS, "city too long")
              .when(F.col("_same_name") > 1, "repeated city name"))
    return (locations.withColumn("_same_name", same_name)
            .withColumn("problem", reason).drop("_same_name"))


def catalog_rejects(locations: DataFrame) -> DataFrame:
    """Catalog rows quarantined from request planning, with the reason."""
    return (catalog_problems(locations).filter(F.col("problem").isNotNull())
            .select("location_id", "city", "state", "country", "problem"))


def plan_requests(locations: DataFrame) -> DataFrame:
    """One HTTP request per feed and usable location.

    Air-quality requests also need state and country; weather requests need
    only the city.  The catalog grows with locations, not readings; the
    window that finds repeated names is partitioned by the name itself.
    """
    usable = catalog_problems(locations).filter(F.col("problem").isNull())
    weather = usable.select(
        F.lit("weather").alias("feed"), "location_id", "city",
        F.concat(F.lit(WEATHER_ENDPOINT + "?q="), url_encode(F.col("city"))).alias("url"))
    air = (usable.filter(F.col("state").isNotNull() & F.col("country").isNotNull())
           .select(F.lit("air_quality").alias("feed"), "location_id", "city",
                   F.concat(F.lit(AIR_QUALITY_ENDPOINT + "?city="), url_encode(F.col("city")),
                            F.lit("&state="), url_encode(F.col("state")),
                            F.lit("&country="), url_encode(F.col("country"))).alias("url")))
    return weather.unionByName(air)


def normalized_names(locations: DataFrame) -> DataFrame:
    """Catalog rows with a city, plus ``norm_city``: NFC, trimmed, lower case."""
    return (locations.filter(F.col("city").isNotNull())
            .select("location_id", "city", normalize_label(F.col("city")).alias("norm_city")))


def city_name_conflicts(locations: DataFrame) -> DataFrame:
    """Normalised city names shared by two or more catalog locations."""
    return (normalized_names(locations).groupBy("norm_city")
            .agg(F.count(F.lit(1)).alias("locations"),
                 F.sort_array(F.collect_list("location_id")).alias("location_ids"),
                 F.countDistinct("city").alias("spellings"))
            .filter(F.col("locations") >= 2))


def city_spelling_drift(weather_data: DataFrame, air_quality_data: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """City strings of the histories that match no catalog city exactly.

    Histories are first reduced to one row per distinct city string, so the
    catalog joins and the Python normalisation see only distinct names.
    """
    catalog = locations.filter(F.col("city").isNotNull()).select("city").distinct()
    catalog_norm = (catalog.select(normalize_label(F.col("city")).alias("norm_city")).distinct()
                    .withColumn("matched", F.lit(True)))

    def per_table(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("city").isNotNull()).groupBy("city")
                .agg(F.count(F.lit(1)).alias("observations"))
                .withColumn("table_name", F.lit(name)))

    strings = (per_table(weather_data, "weather_data")
               .unionByName(per_table(air_quality_data, "air_quality_data"))
               .join(catalog, "city", "left_anti"))
    return (strings.withColumn("norm_city", normalize_label(F.col("city")))
            .join(catalog_norm, "norm_city", "left")
            .select("table_name", "city", "observations",
                    F.coalesce(F.col("matched"), F.lit(False)).alias("matched")))
