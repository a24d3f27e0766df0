"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from atmoslake import jobs
from atmoslake.operators import catalog, collection, history, means, reports
from atmoslake.plans import tables
from atmoslake.sources.tables import table_path

TABLES = ["locations", "responses", "weather_data", "air_quality_data", "runs",
          "payload_snapshots", "avg_temperature", "avg_aqi"]

CASES = {
    "refresh_rows": (jobs.refresh_rows, means.REFRESH_AVERAGES_SQL),
    "refresh_averages": (jobs.refresh_averages, means.REFRESH_AVERAGES_SQL),
    "temperature_vs_aqi": (jobs.temperature_vs_aqi, means.TEMPERATURE_VS_AQI_SQL),
    "analysis_report": (jobs.analysis_report, means.TEMPERATURE_VS_AQI_SQL),
    "most_polluted_cities": (jobs.most_polluted_cities, history.MOST_POLLUTED_CITIES_SQL),
    "city_temperature_extremes": (jobs.city_temperature_extremes, history.CITY_TEMPERATURE_EXTREMES_SQL),
    "latest_observation_per_city": (jobs.latest_observation_per_city, history.LATEST_OBSERVATION_PER_CITY_SQL),
    "duplicate_observations": (jobs.duplicate_observations, history.DUPLICATE_OBSERVATIONS_SQL),
    "history_gaps": (jobs.history_gaps, history.HISTORY_GAPS_SQL),
    "run_lateness": (jobs.run_lateness, collection.RUN_LATENESS_SQL),
    "late_landings": (jobs.late_landings, collection.LATE_LANDINGS_SQL),
    "status_code_counts": (jobs.status_code_counts, collection.STATUS_CODE_COUNTS_SQL),
    "replayed_responses": (jobs.replayed_responses, collection.REPLAYED_RESPONSES_SQL),
    "daily_city_means": (jobs.daily_city_means, means.DAILY_CITY_MEANS_SQL),
    "hourly_paired_readings": (jobs.hourly_paired_readings, means.HOURLY_PAIRED_READINGS_SQL),
    "stale_means_check": (jobs.stale_means_check, means.STALE_MEANS_CHECK_SQL),
    "temperature_aqi_correlation": (jobs.temperature_aqi_correlation, means.TEMPERATURE_AQI_CORRELATION_SQL),
    "temperature_aqi_trend": (jobs.temperature_aqi_trend, means.TEMPERATURE_AQI_TREND_SQL),
    "suspect_readings": (jobs.suspect_readings, history.SUSPECT_READINGS_SQL),
    "pollutant_mix": (jobs.pollutant_mix, history.POLLUTANT_MIX_SQL),
    "weather_condition_counts": (jobs.weather_condition_counts, history.WEATHER_CONDITION_COUNTS_SQL),
    "city_name_conflicts": (jobs.city_name_conflicts, catalog.CITY_NAME_CONFLICTS_SQL),
    "city_spelling_drift": (jobs.city_spelling_drift, catalog.CITY_SPELLING_DRIFT_SQL),
    "temperature_bars": (jobs.temperature_bars, reports.TEMPERATURE_BARS_SQL),
    "aqi_bars": (jobs.aqi_bars, reports.AQI_BARS_SQL),
    "scatter_points": (jobs.scatter_points, reports.SCATTER_POINTS_SQL),
    "create_tables": (jobs.create_tables, tables.CREATE_TABLES_SQL),
    "catalog_rejects": (jobs.catalog_rejects, catalog.CATALOG_REJECTS_SQL),
    "daily_report": (jobs.daily_report, reports.DAILY_REPORT_SQL),
    "clean_history": (jobs.clean_history, history.CLEAN_HISTORY_SQL),
    "temperature_bars_celsius": (jobs.temperature_bars_celsius, reports.TEMPERATURE_BARS_CELSIUS_SQL),
}


def _norm(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_equal(left, right):
    a = sorted([tuple(_norm(v) for v in r) for r in left], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in right], key=_key)
    return a == b, a, b


def duck(data_dir, sql):
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    fn, sql = CASES[name]
    got = [tuple(r) for r in fn(spark, data_dir).collect()]
    want = duck(data_dir, sql)
    same, a, b = rows_equal(got, want)
    assert same, (name, [r for r in a if r not in b][:5], [r for r in b if r not in a][:5])
