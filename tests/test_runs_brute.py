"""Run-level, catalog-level and approximate reports against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from atmoslake import jobs
from atmoslake.sources.tables import table_path
from tests import brute
from tests.test_reports_brute import _first_landed

FEEDS = ("weather", "air_quality")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, data_root):
    data_dir = os.path.join(data_root, request.param)

    def load(name):
        return pq.read_table(table_path(data_dir, name)).to_pylist()

    first = _first_landed(load("responses"))
    outcome = {r["request_id"]: brute.classify(r["feed"], r["city"], r["status"], r["body"]) for r in first}
    runs = {}
    for r in load("runs"):
        runs.setdefault(r["run_id"], r)
    locations = [loc for loc in load("locations") if loc["city"] is not None]
    return data_dir, first, outcome, runs, locations, load


def _status_grid(first, outcome, runs, locations):
    per_key = defaultdict(list)
    for r in first:
        per_key[(r["run_id"], r["feed"], r["location_id"])].append(outcome[r["request_id"]])
    grid = {}
    for run_id in runs:
        for feed in FEEDS:
            for loc in locations:
                outs = per_key.get((run_id, feed, loc["location_id"]), [])
                if any(o == "stored" for o, _ in outs):
                    status = "inserted"
                elif any(o == "rejected" and d[0] in ("shape", "type") for o, d in outs):
                    status = "fetched"
                elif outs:
                    status = "failed"
                else:
                    status = "missing"
                grid[(run_id, feed, loc["location_id"])] = (status, len(outs))
    return grid


def test_ingest_status_and_missing_cities(spark, world):
    data_dir, first, outcome, runs, locations, _ = world
    grid = _status_grid(first, outcome, runs, locations)
    got = {(r["run_id"], r["feed"], r["location_id"]): (r["status"], r["responses"])
           for r in jobs.ingest_status(spark, data_dir).collect()}
    assert got == grid
    city = {loc["location_id"]: loc["city"] for loc in locations}
    want_missing = {k + (city[k[2]],) for k, (s, _) in grid.items() if s in ("missing", "failed")}
    got_missing = {tuple(r) for r in jobs.missing_cities(spark, data_dir).collect()}
    assert got_missing == want_missing


def test_city_coverage_and_outage_streaks(spark, world):
    data_dir, first, outcome, runs, locations, _ = world
    grid = _status_grid(first, outcome, runs, locations)
    scheduled = sorted((r["logical_hour"], run_id) for run_id, r in runs.items() if r["run_type"] == "scheduled")
    coverage, streaks = {}, {}
    for feed in FEEDS:
        for loc in locations:
            flags = [grid[(run_id, feed, loc["location_id"])][0] != "inserted" for _, run_id in scheduled]
            covered = flags.count(False)
            coverage[(feed, loc["location_id"])] = (covered, len(scheduled), covered / len(scheduled))
            best, best_start, cur, cur_start = 0, None, 0, None
            for i, out in enumerate(flags):
                if out:
                    if cur == 0:
                        cur_start = i
                    cur += 1
                    if cur > best:
                        best, best_start = cur, cur_start
                else:
                    cur = 0
            start = scheduled[best_start][0] if best_start is not None else None
            streaks[(feed, loc["location_id"])] = (best, start, flags.count(True))
    got_cov = {(r["feed"], r["location_id"]): (r["covered_runs"], r["scheduled_runs"], r["coverage"])
               for r in jobs.city_coverage(spark, data_dir).collect()}
    assert got_cov == coverage
    got_streaks = {(r["feed"], r["location_id"]): (r["longest_outage"], r["outage_start"], r["outage_hours"])
                   for r in jobs.outage_streaks(spark, data_dir).collect()}
    assert got_streaks == streaks


def test_run_summary_and_catchup(spark, world):
    data_dir, first, outcome, runs, _, _ = world
    counts = defaultdict(lambda: [0, 0])
    for r in first:
        if r["run_id"] in runs:
            c = counts[(r["run_id"], r["feed"])]
            c[0] += 1
            c[1] += outcome[r["request_id"]][0] == "stored"
    want = {}
    for run_id, run in runs.items():
        for feed in FEEDS:
            n, stored = counts.get((run_id, feed), (0, 0))
            want[(run_id, feed)] = (run["run_type"], run["logical_hour"], n, stored, n - stored)
    got = {(r["run_id"], r["feed"]): (r["run_type"], r["logical_hour"], r["responses"], r["stored"], r["rejected"])
           for r in jobs.run_summary(spark, data_dir).collect()}
    assert got == want

    want_catchup = {}
    for r in first:
        run = runs.get(r["run_id"])
        if run and run["run_type"] in ("backfill", "manual") and outcome[r["request_id"]][0] == "stored":
            lag = math.floor((r["fetched_at"] - run["logical_hour"]) / dt.timedelta(hours=1))
            want_catchup[r["request_id"]] = (r["feed"], r["run_id"], run["logical_hour"], r["fetched_at"], lag)
    got_catchup = {r["request_id"]: (r["feed"], r["run_id"], r["logical_hour"], r["fetched_at"], r["lag_hours"])
                   for r in jobs.catchup_readings(spark, data_dir).collect()}
    assert got_catchup == want_catchup


def test_country_means_and_active_locations(spark, world):
    data_dir, first, outcome, _, _, load = world
    country = {loc["location_id"]: loc["country"] for loc in load("locations")}
    acc = defaultdict(lambda: [set(), [], []])
    active = defaultdict(set)
    for r in first:
        o, values = outcome[r["request_id"]]
        if o != "stored":
            continue
        active[(r["feed"], r["fetched_at"].date())].add(r["location_id"])
        if r["location_id"] not in country:
            continue
        a = acc[country[r["location_id"]]]
        a[0].add(r["location_id"])
        if r["feed"] == "weather" and values[0] is not None:
            a[1].append(values[0])
        if r["feed"] == "air_quality" and values[0] is not None:
            a[2].append(values[0])
    got = {r["country"]: r for r in jobs.country_means(spark, data_dir).collect()}
    assert set(got) == set(acc)
    for c, (locs, temps, aqis) in acc.items():
        assert got[c]["locations"] == len(locs)
        for value, xs in ((got[c]["avg_temperature"], temps), (got[c]["avg_aqi"], aqis)):
            if xs:
                assert abs(value - sum(xs) / len(xs)) < 1e-6
            else:
                assert value is None
    got_active = {(r["feed"], r["day"]): r["active_locations"]
                  for r in jobs.approx_daily_active_locations(spark, data_dir).collect()}
    assert set(got_active) == set(active)
    for key, locs in active.items():
        assert abs(got_active[key] - len(locs)) <= 0.05 * len(locs)


def test_approx_quantiles_within_rank_error(spark, world):
    data_dir, _, _, _, _, load = world
    temps = defaultdict(list)
    for r in load("weather_data"):
        if r["city"] is not None and r["temperature"] is not None:
            temps[r["city"]].append(r["temperature"])
    got = {r["city"]: r for r in jobs.approx_temperature_quantiles(spark, data_dir).collect()}
    assert set(got) == set(temps)
    for city, xs in temps.items():
        xs.sort()
        n = len(xs)
        assert got[city]["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            positions = [i + 1 for i, v in enumerate(xs) if v == got[city][col]]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1, (city, col)


def test_provider_error_rates(spark, world):
    data_dir, first, outcome, _, _, _ = world
    counts = defaultdict(lambda: [0, 0])
    for r in first:
        c = counts[(r["feed"], r["fetched_at"].date())]
        c[0] += 1
        o, detail = outcome[r["request_id"]]
        c[1] += o == "rejected" and detail[0] in ("transport", "gate")
    want = {k: (n, bad, bad / n) for k, (n, bad) in counts.items()}
    got = {(r["feed"], r["day"]): (r["responses"], r["refused"], r["error_rate"])
           for r in jobs.provider_error_rates(spark, data_dir).collect()}
    assert got == want


def test_stale_archive_entries(spark, world):
    data_dir, _, _, runs, _, _ = world
    newest = max(r["logical_hour"] for r in runs.values())
    archive_rows = jobs.raw_archive(spark, data_dir).collect()
    want = {}
    for r in archive_rows:
        behind = (newest - r["written_at"]) / dt.timedelta(hours=1)
        if behind > 24:
            want[r["name"]] = math.floor(behind)
    got = {r["name"]: r["hours_behind"] for r in jobs.stale_archive_entries(spark, data_dir).collect()}
    assert got == want
