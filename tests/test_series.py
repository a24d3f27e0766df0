"""Past means, dashboard sums and gap-filled series against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from atmoslake import jobs
from atmoslake.operators import responses as rs
from atmoslake.sources.tables import TableSet


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    t = TableSet(spark, data_dir)
    return data_dir, rs.outcomes(t.responses).collect(), {name: getattr(t, name).collect() for name in ("weather_data", "air_quality_data", "locations", "runs")}


def mean(values):
    values = [v for v in values if v is not None]
    return pytest.approx(sum(values) / len(values)) if values else None


def test_mean_history(spark, world):
    data_dir, outcomes, tables = world
    seen = defaultdict(list)
    for r in tables["weather_data"]:
        seen["avg_temperature", r["city"]].append(r["temperature"])
    for r in tables["air_quality_data"]:
        seen["avg_aqi", r["city"]].append(r["aqi"])
    landed = defaultdict(list)
    for r in outcomes:
        landed[r["landed_at"].date()].append(r)
    got = defaultdict(dict)
    for r in jobs.mean_history(spark, data_dir).collect():
        got[r["day"]][r["result_table"], r["city"]] = r["value"]
    assert set(got) == set(landed)
    for day in sorted(landed):
        for r in landed[day]:
            if r["stage"] is None:
                name, value = ("avg_temperature", r["temperature"]) if r["feed"] == "weather" else ("avg_aqi", r["aqi"])
                seen[name, r["city"]].append(value)
        assert got[day] == {key: mean(values) for key, values in seen.items()}
    last = {(r["result_table"], r["city"]): r["value"] for r in jobs.combined_city_means(spark, data_dir).collect()}
    assert last == {key: v if v is None else pytest.approx(v) for key, v in got[max(got)].items()}


def test_analytics_rollup(spark, world):
    data_dir, outcomes, tables = world
    country = {r["location_id"]: r["country"] for r in tables["locations"]}
    groups = defaultdict(list)
    for r in outcomes:
        if r["stage"] is None and r["location_id"] in country:
            day, place = r["fetched_at"].date(), country[r["location_id"]]
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                for at in (("location", r["location_id"], place), ("country", None, place), ("world", None, None)):
                    groups[(*period, *at)].append(r)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.analytics_rollup(spark, data_dir).collect()}
    assert got == {key: (len({r["location_id"] for r in rows}), sum(r["feed"] == "weather" for r in rows), sum(r["feed"] != "weather" for r in rows),
                         mean(r["temperature"] for r in rows), mean(r["aqi"] for r in rows),
                         max((r["aqi"] for r in rows if r["aqi"] is not None), default=None)) for key, rows in groups.items()}


def test_gap_filled_series(spark, world):
    data_dir, outcomes, tables = world
    hours = {r["run_id"]: r["logical_hour"] for r in tables["runs"] if r["run_type"] == "scheduled"}
    readings = {name: defaultdict(lambda: defaultdict(list)) for name in ("temperature", "aqi")}
    for r in outcomes:
        for name in readings:
            if r["run_id"] in hours and r[name] is not None:
                readings[name][r["location_id"]][hours[r["run_id"]]].append(r[name])
    got = {(r["location_id"], r["logical_hour"]): r for r in jobs.gap_filled_series(spark, data_dir).collect()}
    places = set(readings["temperature"]) | set(readings["aqi"])
    assert set(got) == {(p, h) for p in places for h in hours.values()}
    for name, by_place in readings.items():
        for place in places:
            known = sorted((h, sum(v) / len(v)) for h, v in by_place[place].items())
            at = 0
            for hour in sorted(set(hours.values())):
                while at < len(known) and known[at][0] < hour:
                    at += 1
                row, want, filled = got[place, hour], None, False
                if at < len(known) and known[at][0] == hour:
                    want = known[at][1]
                elif 0 < at < len(known):
                    (h0, v0), (h1, v1) = known[at - 1 : at + 1]
                    want, filled = v0 + (hour - h0) / (h1 - h0) * (v1 - v0), True
                assert row[f"{name}_filled"] == filled
                assert (row[name] is None) if want is None else abs(row[name] - want) < 1e-9 * max(1, abs(want))


def test_line_between_two_readings(spark):
    from atmoslake.operators.series import gap_filled_series

    # Made-up readings at hours 0 and 4 of five.
    start = dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame([(f"r{h}", "scheduled", start + dt.timedelta(hours=h)) for h in range(5)], "run_id string, run_type string, logical_hour timestamp_ntz")
    rows = spark.createDataFrame([("r0", 1, 280.0, None, None), ("r4", 1, 288.0, None, None)], "run_id string, location_id long, temperature double, aqi int, stage string")
    got = gap_filled_series(rows, runs).orderBy("logical_hour").collect()
    assert [(r["temperature"], r["temperature_filled"], r["aqi"], r["aqi_filled"]) for r in got] == [
        (280.0, False, None, False), *[(280.0 + 2 * h, True, None, False) for h in (1, 2, 3)], (288.0, False, None, False)]
