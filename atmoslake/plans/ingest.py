"""Hourly ingest: landed responses into observations, rejects and the archive.

A run reads the log of ingested request ids, and publishes its observations,
rejects, archive and log entries in one commit.  A run that stops on the way
has therefore stored nothing and can be repeated, and a rerun over the same
responses (or over responses that were landed again) finds them in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.operators import archive, responses as rs
from atmoslake.schemas import AIR_QUALITY_DATA, INGESTED_REQUESTS, PAYLOAD_SNAPSHOTS, REJECTS, WEATHER_DATA
from atmoslake.session import stored
from atmoslake.sinks.warehouse import Warehouse

INGESTED_LOG = "ingested_requests"
REJECTS_TABLE = "rejects"
ARCHIVE_TABLE = "payload_snapshots"
STORE = {"weather_data": WEATHER_DATA, "air_quality_data": AIR_QUALITY_DATA, REJECTS_TABLE: REJECTS,
         ARCHIVE_TABLE: PAYLOAD_SNAPSHOTS, INGESTED_LOG: INGESTED_REQUESTS}


def store_responses(responses: DataFrame, warehouse: Warehouse, copies: bool = True) -> DataFrame:
    """Store every new response once, as an observation or a reject.

    Returns one classified row per distinct request id of ``responses``.  Bodies
    are parsed once: the classified rows are written down, and each table
    takes its columns from there.  If the log has all requests, nothing is
    stored, and bodies are parsed only when the returned rows are read.
    Without ``copies`` no request id comes twice, and no row has to move.
    """
    for name, schema in STORE.items():
        warehouse.create_if_absent(name, schema)
    since = warehouse.version()
    ids = responses.select("request_id")
    # Stored by themselves, so that Spark knows when they are few and sends them to the classified rows.
    done = stored(ids.join(warehouse.read(INGESTED_LOG), "request_id", "left_semi").distinct(), "ingested")
    outcomes = rs.outcomes(responses) if copies else rs.classify(responses)
    if ids.join(done, "request_id", "left_anti").isEmpty():
        return outcomes
    classified = stored(outcomes.join(done.withColumn("ingested", F.lit(True)), "request_id", "left"), "classified")
    new = classified.where("ingested is null")
    warehouse.commit(
        appended={"weather_data": rs.weather_rows(new), "air_quality_data": rs.air_quality_rows(new),
                  REJECTS_TABLE: rs.fetch_errors(new), INGESTED_LOG: new},
        replaced={ARCHIVE_TABLE: archive.raw_archive(warehouse.read(ARCHIVE_TABLE), responses, new)},
        since=since)
    return classified


def ingest_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store every new response once.  Returns one outcome row per distinct request id."""
    return rs.ingest_outcomes(store_responses(responses, warehouse))


def append_weather(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the weather observations of ``responses``; no de-duplication."""
    warehouse.create_if_absent("weather_data", WEATHER_DATA)
    warehouse.append("weather_data", rs.weather_observations(responses))
    return warehouse.read("weather_data")


def append_air_quality(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the air-quality observations of ``responses``; no de-duplication."""
    warehouse.create_if_absent("air_quality_data", AIR_QUALITY_DATA)
    warehouse.append("air_quality_data", rs.air_quality_observations(responses))
    return warehouse.read("air_quality_data")
