"""Provider comparison, forecasts, and the jobs that replace or repair stored tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from atmoslake import jobs
from atmoslake.operators import forecast, history, providers
from atmoslake.operators import responses as rs
from atmoslake.schemas import LOCATIONS, RESPONSES, WEATHER_DATA
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.sources.tables import TableSet

NOON = dt.datetime(2026, 3, 1, 12)


def _responses(spark, rows):
    """Responses with made-up bodies; each row is (id, feed, location, run, body)."""
    fixed = {"city": "Oslo", "state": None, "country": "Norway", "fetched_at": NOON, "landed_at": NOON, "status": 200}
    keys = ("request_id", "feed", "location_id", "run_id", "body")
    full = [fixed | dict(zip(keys, row, strict=True)) for row in rows]
    return spark.createDataFrame([tuple(row[name] for name in RESPONSES.fieldNames()) for row in full], RESPONSES)


def _weather(kelvin):
    return json.dumps({"main": {"temp": kelvin, "humidity": 50, "pressure": 1000}, "weather": [{"description": "fog"}]})


def _air(celsius):
    return json.dumps({"data": {"current": {"pollution": {"aqius": 10, "mainus": "p2"}, "weather": {"tp": celsius}}}})


def test_provider_agreement_averages_each_run_first(spark):
    no_weather = '{"data": {"current": {"pollution": {"aqius": 10, "mainus": "p2"}}}}'
    rows = [
        (1, "weather", 1, "a", _weather(283.15)), (2, "air_quality", 1, "a", _air(8)),
        (2, "air_quality", 1, "a", _air(8)),                                        # landed twice
        (3, "weather", 1, "b", _weather(273.15)), (4, "air_quality", 1, "b", _air("3.0")), (5, "air_quality", 1, "b", _air(5)),
        (6, "weather", 1, "c", _weather(300.0)), (7, "air_quality", 1, "c", _air("warm")),
        (8, "weather", 2, "a", _weather(280.0)), (9, "air_quality", 2, "a", no_weather),
        (10, "weather", 3, "a", _weather(None)), (11, "air_quality", 3, "a", _air(1)),
    ]
    got = providers.provider_agreement(_responses(spark, rows)).collect()
    assert [(r.location_id, r.pairs) for r in got] == [(1, 2)]
    assert got[0].mean_difference == pytest.approx(-1.0) and got[0].mean_abs_difference == pytest.approx(3.0)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_beats_the_past_mean(spark, request, folder):
    weather = TableSet(spark, request.getfixturevalue(folder)).weather_data
    first = dt.date(2026, 2, 15)
    rows = forecast.temperature_forecast(weather, first).collect()
    usual = dict(weather.where((F.col("timestamp") < F.lit(first)) & F.col("city").isNotNull() & ~F.isnan("temperature"))
                 .groupBy("city").agg(F.avg("temperature")).collect())
    assert rows and all(r.forecast is not None and r.day >= first for r in rows)
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.9 * sum(abs(usual[r.city] - r.actual) for r in rows)


def test_forecast_ignores_later_temperatures(spark):
    rows = [("Oslo", NOON + dt.timedelta(days=d), 270.0 + d, 50, 1000, "fog") for d in range(10)] + [(None, NOON, 1.0, 1, 1, "")]
    weather = spark.createDataFrame(rows, WEATHER_DATA)
    first = dt.date(2026, 3, 8)
    hotter = weather.withColumn("temperature", F.when(F.col("timestamp") >= F.lit(first), 400.0).otherwise(F.col("temperature")))
    before, after = (forecast.temperature_forecast(w, first).orderBy("day").collect() for w in (weather, hotter))
    assert [r.forecast for r in before] == [r.forecast for r in after] and len(before) == 3
    assert forecast.temperature_forecast(weather.limit(0), first).count() == 0


def test_cleaning_restores_names_once(spark):
    names = ["Oslo", " oslo", "Rome", "rome", "ROME", None]
    weather = spark.createDataFrame([(n, NOON, float("nan"), None, 1000, "fog") for n in names], WEATHER_DATA)
    places = spark.createDataFrame([(i, c, None, None, None, None, None) for i, c in enumerate(["Oslo", "Rome", "rome", None])], LOCATIONS)
    cleaned = history.cleaned_history(weather, places)
    assert {(r.city, r.copies) for r in cleaned.collect()} == {("Oslo", 2), ("Rome", 1), ("rome", 1), ("ROME", 1), (None, 1)}
    again = history.cleaned_history(cleaned.drop("copies"), places)
    assert {(r.city, r.copies) for r in again.collect()} == {("Oslo", 1), ("Rome", 1), ("rome", 1), ("ROME", 1), (None, 1)}


def test_cleaned_histories_and_charts_are_stored(spark, small_dir, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh", base=small_dir)
    rows = jobs.clean_history(spark, small_dir, warehouse)
    old = TableSet(spark, small_dir)
    for name in ("weather_data", "air_quality_data"):
        own = rows.where(F.col("table_name") == name)
        assert own.agg(F.sum("copies")).first()[0] == getattr(old, name).count()
        assert warehouse.read(name).count() == own.count()
    first = sorted(map(str, jobs.daily_report(spark, small_dir, warehouse).collect()))
    assert first == sorted(map(str, jobs.daily_report(spark, small_dir, warehouse).collect()))
    assert warehouse.read("temperature_bars").count() == warehouse.read("avg_temperature").count()


def test_quarantine_table_survives_a_rerun(spark, small_dir):
    got = jobs.ingest_rejects_table(spark, small_dir).collect()
    want = rs.fetch_errors(rs.outcomes(TableSet(spark, small_dir).responses)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
