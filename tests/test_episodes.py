"""Pollution episodes kept by a stream, against a plain-Python version over all readings.

All readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest

from atmoslake.schemas import RESPONSES
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.streaming import episodes as ep
from atmoslake.streaming.changes import ChangeTable

START = dt.datetime(2026, 3, 1)


def response(request_id, location, hour, aqi):
    at = START + dt.timedelta(hours=hour)
    body = json.dumps({"data": {"current": {"pollution": {"aqius": aqi, "mainus": "p2"}}}})
    return (request_id, "air_quality", location, "Oslo", None, None, "run", at, at, 200, body)


def expected(rows):
    highest = {}
    for r in rows:
        aqi = json.loads(r[-1])["data"]["current"]["pollution"]["aqius"]
        if aqi is not None:
            highest.setdefault(r[2], {}).setdefault(r[7], []).append(aqi)
    found = set()
    for location, readings in highest.items():
        series = sorted((at, max(values)) for at, values in readings.items())
        for above, part in itertools.groupby(series, lambda x: x[1] > 100):
            part = list(part)
            if above:
                found.add((location, part[0][0], part[-1][0], len(part), max(v for _, v in part), part[-1] == series[-1]))
    return found


def got(warehouse):
    return {tuple(r) for r in ep.episodes(warehouse).collect()}


def test_late_readings_split_join_and_extend(spark, scratch):
    wh = Warehouse(spark, scratch)
    batches = [
        [response(1, 7, 0, 150), response(2, 7, 10, 120), response(3, 7, 40, 90)],   # one episode, over
        [response(4, 7, 5, 100)],                                                    # a late 100 splits it
        [response(5, 7, 5, 101), response(2, 7, 10, 120)],                           # a higher value of that hour joins it again
        [response(6, 7, 50, 180), response(7, 7, 30, 170), response(8, 8, 1, None)],  # one extends, another begins
    ]
    seen = []
    for i, batch in enumerate(batches):
        seen += batch
        for _ in range(2):  # a replayed micro-batch changes nothing
            ep.merge_micro_batch(spark.createDataFrame(batch, RESPONSES), i, wh)
        assert got(wh) == expected(seen), i
    changed, withdrawn = ep.episode_alerts(wh, 2)
    assert [r["readings"] for r in changed.collect()] == [3]
    assert [r["started_at"] for r in withdrawn.collect()] == [START + dt.timedelta(hours=10)]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_landing_gives_the_same_episodes(spark, scratch, seed):
    rng = random.Random(seed)
    rows = [response(i, rng.choice([1, 1, 2]), rng.randrange(60), rng.choice([60, 100, 101, 160])) for i in range(90)]
    wh = Warehouse(spark, scratch)
    for batch in range(3):
        ep.merge_micro_batch(spark.createDataFrame(rows[batch * 30:batch * 30 + 30], RESPONSES), batch, wh)
        assert got(wh) == expected(rows[:batch * 30 + 30])


def test_changes_are_merged_from_time_to_time(spark, scratch):
    table = ChangeTable(Warehouse(spark, scratch), "t", ["k"], "k long, v string", merge_every=2)

    def frame(*rows):
        return spark.createDataFrame(rows, "k long, v string")

    want = {}
    for batch, (changed, removed) in enumerate([({1: "a", 2: "b"}, []), ({2: "c"}, [1]), ({3: "d"}, []), ({}, [3]), ({4: "e"}, [2])]):
        table.write(batch, frame(*changed.items()), frame(*[(k, None) for k in removed]))
        want = {k: v for k, v in (want | changed).items() if k not in removed}
        assert dict(tuple(r) for r in table.read().collect()) == want
    assert table.changes(2, 3).count() == 2
