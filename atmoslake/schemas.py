"""Schemas of the tables the collection and analysis jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Observation tables: every column nullable, no key.
WEATHER_DATA = _schema(
    ("city", StringType()),
    ("timestamp", TimestampNTZType()),
    ("temperature", DoubleType()),
    ("humidity", IntegerType()),
    ("pressure", IntegerType()),
    ("weather_description", StringType()),
)

AIR_QUALITY_DATA = _schema(
    ("city", StringType()),
    ("timestamp", TimestampNTZType()),
    ("aqi", IntegerType()),
    ("main_pollutant", StringType()),
    ("concentration", DoubleType()),
)

OBSERVATION_TABLES = {"weather_data": WEATHER_DATA, "air_quality_data": AIR_QUALITY_DATA}

# Result tables of the daily refresh.
AVG_TEMPERATURE = _schema(("city", StringType()), ("avg_temperature", DoubleType()))
AVG_AQI = _schema(("city", StringType()), ("avg_aqi", DoubleType()))

# Sums behind the means, for each part of an observation table.
MEAN_PARTS = _schema(("part", StringType()), ("result_table", StringType()), ("city", StringType()),
                     ("total", DoubleType()), ("n", LongType()))

# Catalog of locations that drives collection.
LOCATIONS = _schema(
    ("location_id", LongType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("added_at", TimestampNTZType()),
)

# One row per landed HTTP response.
RESPONSES = _schema(
    ("request_id", LongType()),
    ("feed", StringType()),
    ("location_id", LongType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("run_id", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("landed_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

RUNS = _schema(
    ("run_id", StringType()),
    ("run_type", StringType()),
    ("logical_hour", TimestampNTZType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
    ("state", StringType()),
)

PAYLOAD_SNAPSHOTS = _schema(
    ("name", StringType()),
    ("feed", StringType()),
    ("city", StringType()),
    ("written_at", TimestampNTZType()),
    ("body", StringType()),
)

# Quarantine of responses that yield no observation.
REJECTS = _schema(
    ("request_id", LongType()),
    ("feed", StringType()),
    ("city", StringType()),
    ("run_id", StringType()),
    ("stage", StringType()),
    ("reason", StringType()),
)

# Requests that the batch ingest has stored.
INGESTED_REQUESTS = _schema(("request_id", LongType()))

INGEST_OUTCOMES = _schema(
    ("request_id", LongType()),
    ("feed", StringType()),
    ("city", StringType()),
    ("outcome", StringType()),
    ("stage", StringType()),
    ("reason", StringType()),
)

RESULT_ROWS = _schema(("result_table", StringType()), ("city", StringType()), ("value", DoubleType()))

TABLE_SCHEMAS = {
    "weather_data": WEATHER_DATA,
    "air_quality_data": AIR_QUALITY_DATA,
    "avg_temperature": AVG_TEMPERATURE,
    "avg_aqi": AVG_AQI,
    "locations": LOCATIONS,
    "responses": RESPONSES,
    "runs": RUNS,
    "payload_snapshots": PAYLOAD_SNAPSHOTS,
}

# Column width limits of the observation tables (VARCHAR sizes of the store).
CITY_MAX_CHARS = 50
DESCRIPTION_MAX_CHARS = 255
POLLUTANT_MAX_CHARS = 50

FEEDS = ("weather", "air_quality")
