"""Reports built on the response rules, against one-row-at-a-time Python versions."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from atmoslake import jobs
from atmoslake.sources.tables import table_path
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = pq.read_table(table_path(data_dir, "responses")).to_pylist()
    first = _first_landed(rows)
    outcomes = {r["request_id"]: brute.classify(r["feed"], r["city"], r["status"], r["body"]) for r in first}
    return data_dir, first, outcomes


def _first_landed(rows):
    # Earliest landing; on a tie prefer a copy with a status and a body.
    best = {}
    for r in rows:
        key = (r["landed_at"], r["status"] is None, r["status"] or 0, r["body"] is None)
        if r["request_id"] not in best or key < best[r["request_id"]][0]:
            best[r["request_id"]] = (key, r)
    return [r for _, r in best.values()]


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_city_means_from_responses(spark, case):
    data_dir, first, outcomes = case
    temps, aqis = defaultdict(list), defaultdict(list)
    for r in first:
        outcome, values = outcomes[r["request_id"]]
        if outcome != "stored":
            continue
        if r["feed"] == "weather":
            temps[r["city"]].append(values[0])
        else:
            aqis[r["city"]].append(values[0])

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    want = {c: (mean(temps[c]), mean(aqis[c])) for c in temps if c in aqis}
    got = {r["city"]: (r["avg_temperature"], r["avg_aqi"])
           for r in jobs.city_means_from_responses(spark, data_dir).collect()}
    assert set(got) == set(want)
    for city, (t, a) in want.items():
        assert _close(got[city][0], t) and _close(got[city][1], a), city


def test_rejects_by_reason(spark, case):
    data_dir, first, outcomes = case
    groups = defaultdict(lambda: [0, set()])
    for r in first:
        outcome, detail = outcomes[r["request_id"]]
        if outcome == "rejected":
            g = groups[(r["feed"], detail[0], detail[1])]
            g[0] += 1
            g[1].add(r["city"])
    want = {k: (n, len(c)) for k, (n, c) in groups.items()}
    got = {(r["feed"], r["stage"], r["reason"]): (r["rejects"], r["cities"])
           for r in jobs.rejects_by_reason(spark, data_dir).collect()}
    assert got == want


def test_latest_payload(spark, case):
    data_dir, first, outcomes = case
    best = {}
    for r in first:
        outcome, detail = outcomes[r["request_id"]]
        if outcome == "rejected" and detail[0] in ("transport", "decode", "gate"):
            continue
        key = (r["feed"], r["city"])
        rank = (r["fetched_at"], r["request_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    want = {k: (r["request_id"], r["body"]) for k, (_, r) in best.items()}
    got = {(r["feed"], r["city"]): (r["request_id"], r["body"])
           for r in jobs.latest_payload(spark, data_dir).collect()}
    assert got == want


def test_payload_schema_profile(spark, case):
    data_dir, first, _ = case
    counts = defaultdict(lambda: [0, 0])
    for r in first:
        payload = brute.decode(r["body"]) if r["body"] is not None else brute.MISSING
        if payload is brute.MISSING:
            continue
        for key, value in payload.items():
            counts[(r["feed"], key)][0] += 1
            counts[(r["feed"], key)][1] += value is None
    want = {k: tuple(v) for k, v in counts.items()}
    got = {(r["feed"], r["json_key"]): (r["responses"], r["null_values"])
           for r in jobs.payload_schema_profile(spark, data_dir).collect()}
    assert got == want


def test_flatten_counts_add_up(spark, case):
    data_dir, first, outcomes = case
    stored = sum(1 for o, _ in outcomes.values() if o == "stored")
    got = jobs.weather_flatten(spark, data_dir).count() + jobs.air_quality_flatten(spark, data_dir).count()
    assert got == stored
    assert jobs.fetch_errors(spark, data_dir).count() == len(first) - stored
    assert json.dumps(stored)


def test_combined_city_means_and_appends(spark, case):
    data_dir, first, outcomes = case
    old_w = pq.read_table(table_path(data_dir, "weather_data")).to_pylist()
    old_a = pq.read_table(table_path(data_dir, "air_quality_data")).to_pylist()
    temps, aqis = defaultdict(list), defaultdict(list)
    for r in old_w:
        temps[r["city"]].append(r["temperature"])
    for r in old_a:
        aqis[r["city"]].append(r["aqi"])
    new_w = new_a = 0
    for r in first:
        outcome, values = outcomes[r["request_id"]]
        if outcome != "stored":
            continue
        if r["feed"] == "weather":
            temps[r["city"]].append(values[0])
            new_w += 1
        else:
            aqis[r["city"]].append(values[0])
            new_a += 1

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    want = {("avg_temperature", c): mean(v) for c, v in temps.items()}
    want.update({("avg_aqi", c): mean(v) for c, v in aqis.items()})
    got = {(r["result_table"], r["city"]): r["value"] for r in jobs.combined_city_means(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert _close(got[key], value), key
    assert jobs.weather_append(spark, data_dir).count() == len(old_w) + new_w
    assert jobs.air_quality_append(spark, data_dir).count() == len(old_a) + new_a
