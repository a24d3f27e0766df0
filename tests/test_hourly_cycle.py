"""The hourly job over many runs, against a plain-Python version, and its repetition."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from atmoslake import jobs
from atmoslake.operators.archive import attach_body
from atmoslake.operators.catalog import plan_requests
from atmoslake.plans import ingest
from atmoslake.plans.collection import LANDED, collect_runs, land_answers
from atmoslake.schemas import RESPONSES
from atmoslake.session import stored
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.sources.fetch import http_provider
from atmoslake.sources.tables import read_table, table_path
from tests import brute
from tests.test_reports_brute import _first_landed


def expected(spark, data_dir):
    """Per run, feed and planned location: attempts and the last answer's outcome, and the stored values."""
    recorded = defaultdict(list)
    for r in _first_landed(pq.read_table(table_path(data_dir, "responses")).to_pylist()):
        recorded[r["run_id"], r["feed"], r["location_id"]].append((r["fetched_at"], r["request_id"], r["status"], r["body"]))
    runs = {r["run_id"] for r in pq.read_table(table_path(data_dir, "runs")).to_pylist()}
    want, temperatures = {}, Counter()
    for feed, location, city, _ in plan_requests(read_table(spark, data_dir, "locations")).collect():
        for run in runs:
            answers = [a[2:] for a in sorted(recorded[run, feed, location], key=lambda a: a[:2])] + [(None, None)] * 2
            for attempt, answer in enumerate(answers[:2], 1):
                outcome, detail = brute.classify(feed, city, *answer)
                if outcome == "stored" or detail[0] not in ("transport", "decode"):
                    break
            if outcome == "stored" and feed == "weather":
                temperatures[detail[0]] += 1
            want[run, feed, location] = (city, attempt, outcome, *((None, None) if outcome == "stored" else detail))
    return want, temperatures


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cycle_equals_plain_python_and_a_repeated_one_stores_nothing(spark, scratch, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    wh = Warehouse(spark, scratch, data_dir)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.hourly_cycle(spark, data_dir, wh).collect()}
    want, temperatures = expected(spark, data_dir)
    assert got == want
    before = Counter(r[0] for r in read_table(spark, data_dir, "weather_data").select("temperature").collect())
    tables = ("weather_data", "air_quality_data", "rejects", LANDED, "requests", "catalog_rejects")
    counts = {name: wh.read(name).count() for name in tables}
    assert Counter(r[0] for r in wh.read("weather_data").select("temperature").collect()) - before == temperatures
    assert wh.read("payload_snapshots").count() == wh.read("payload_snapshots").select("feed", "city").distinct().count()
    again = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.hourly_cycle(spark, data_dir, wh).collect()}
    assert again == want and {name: wh.read(name).count() for name in tables} == counts


def test_cycle_over_http_retries_what_got_no_answer(spark, scratch):
    locations = spark.createDataFrame([(1, "Oslo", None, None), (2, "Rome", None, None)],
                                      "location_id long, city string, state string, country string")
    runs = spark.createDataFrame([("run-1",)], "run_id string")
    wh = Warehouse(spark, scratch)

    # Made-up transports: the first never gets an answer in Rome, the second must not be called.
    def without_rome(feed, url):
        return (500, '{"message": "busy"}') if "Oslo" in url else (None, None)

    def unreachable(feed, url):
        raise AssertionError("asked again")

    for transport in (without_rome, unreachable):
        got = {r["city"]: (r["attempts"], r["stage"], r["reason"]) for r in collect_runs(runs, locations, http_provider(transport), wh).collect()}
        assert got == {"Oslo": (1, "gate", "busy"), "Rome": (2, "transport", "no response")}
    assert wh.read(LANDED).count() == wh.read("rejects").count() == 3


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bodies_move_once_when_they_are_joined(spark):
    responses = spark.createDataFrame([], RESPONSES)
    chosen = spark.createDataFrame([], "request_id long, landed_at timestamp_ntz, body_digest long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _plan(attach_body(chosen.repartition(2), responses.repartition(2))).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_answers_that_come_once_are_classified_without_a_move(spark, scratch, monkeypatch):
    locations = spark.createDataFrame([(1, "Oslo", None, None), (2, "Rome", None, None)],
                                      "location_id long, city string, state string, country string")
    runs = spark.createDataFrame([("run-1",), ("run-2",)], "run_id string")
    plans = []

    def watched(df, purpose):
        plans.append((purpose, _plan(df)))
        return stored(df, purpose)

    monkeypatch.setattr(ingest, "stored", watched)
    # A made-up transport that never answers for Rome.
    provider = http_provider(lambda feed, url: (200, "{}") if "Oslo" in url else (None, None))
    got = {tuple(r)[:1] + tuple(r)[2:6] for r in collect_runs(runs, locations, provider, Warehouse(spark, scratch)).collect()}
    assert got == {(f"run-{n}", *row) for n in (1, 2) for row in ((1, "Oslo", 1, "rejected"), (2, "Rome", 2, "rejected"))}
    classified = [plan for purpose, plan in plans if purpose == "classified"]
    assert len(classified) == 2 and not any("hashpartitioning" in plan for plan in classified)


def test_answers_landed_just_now_are_read_without_a_join(spark, scratch):
    requests = spark.createDataFrame([(n, "weather", n, "Oslo", None, None, "run-1", "made-up address") for n in range(3)],
                                     "request_id long, feed string, location_id long, city string, state string, country string, run_id string, url string")
    wh = Warehouse(spark, scratch)
    # A made-up transport.
    provider = http_provider(lambda feed, url: (200, "{}"))
    first = land_answers(requests.limit(2), provider, wh)
    assert "Join" not in _plan(first) and first.count() == 2
    assert land_answers(requests, provider, wh).count() == 3 == wh.read(LANDED).count()
