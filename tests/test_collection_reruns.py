"""Collection runs with a scheduler's own run ids, copies across triggers, and stored results.

Responses and run ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from atmoslake import jobs
from atmoslake.functions.payload import NUMBER_TEXT, with_payload
from atmoslake.functions.time import truncate
from atmoslake.operators import archive
from atmoslake.plans.collection import run_hourly_collection
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.sources.tables import read_table
from atmoslake.streaming.archive import renewed

WEATHER = json.dumps({"main": {"temp": 280.5, "humidity": 40, "pressure": 1000}, "weather": [{"description": "mist"}]})


def failing(feed, url):
    return None, None


def answering(feed, url):
    return (200, WEATHER) if feed == "weather" else (500, "{}")


def test_rerun_after_a_failed_hour_stores_the_reading_once(spark, scratch):
    locations = spark.createDataFrame([(1, "Oslo", None, None)], "location_id long, city string, state string, country string")
    wh = Warehouse(spark, f"{scratch}/wh")
    for transport in (failing, answering):
        run_hourly_collection(locations, "scheduled__2026-03-01T00:00:00", f"{scratch}/landing", wh, f"{scratch}/ck", transport)
    assert [r["temperature"] for r in wh.read_batches("weather_data").collect()] == [280.5]


def response(day, request_id=1):
    at = dt.datetime(2026, 3, day)
    return (request_id, "weather", 1, "Oslo", None, None, "run", at, at, 200, WEATHER)


def test_archive_tie_across_triggers_goes_to_the_greater_request(spark):
    columns = "name string, feed string, city string, written_at timestamp_ntz, body string, request_id long"
    at = dt.datetime(2026, 3, 1)
    entry = [spark.createDataFrame([("n", "weather", "Oslo", at, body, i)], columns) for body, i in (("five", 5), ("three", 3))]
    assert renewed(*entry).isEmpty()
    assert renewed(*reversed(entry)).first()["body"] == "five"


def test_payload_lookup_and_latest_payload_return_the_landed_bodies(spark, data_root):
    for folder in ("sf0.001", "odd"):
        bodies = {}
        for r in read_table(spark, f"{data_root}/{folder}", "responses").collect():
            bodies.setdefault(r["request_id"], set()).add(r["body"])
        for job in (jobs.payload_lookup, jobs.latest_payload):
            rows = job(spark, f"{data_root}/{folder}").collect()
            assert rows and all(r["body"] is not None and r["body"] in bodies[r["request_id"]] for r in rows)


def test_text_after_the_first_value_is_no_json(spark):
    rows = ["{}],[{}", "{}] x {}", "{}] {}", "{}],{}", "{},{}", "{} {}", "{}]", "", '{"a": "}],["}', ' {"a": [1]}\n']
    parsed = with_payload(spark.createDataFrame([(r,) for r in rows], "body string")).select(F.col("payload").isNotNull())
    assert [r[0] for r in parsed.collect()] == [False] * 8 + [True] * 2


def test_number_text_ends_with_the_text(spark):
    df = spark.createDataFrame([("50",), ("50\n",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(NUMBER_TEXT)).collect()] == [True, False]


def test_hour_is_cut_without_a_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(truncate(F.col("t"), "hour")).first()[0] == dt.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_entry_a_day_and_a_half_hour_behind_is_stale(spark):
    newest = dt.datetime(2026, 3, 3)
    entries = spark.createDataFrame([("n", "weather", "Oslo", newest - dt.timedelta(hours=24.5), "b")],
                                    "name string, feed string, city string, written_at timestamp_ntz, body string")
    runs = spark.createDataFrame([(newest,)], "logical_hour timestamp_ntz")
    assert archive.stale_archive_entries(entries, runs).first()["hours_behind"] == 24


def test_refresh_stores_only_the_two_result_tables(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch, base=small_dir)
    jobs.refresh_averages(spark, small_dir, wh)
    assert [wh.exists(t) for t in ("avg_temperature", "avg_aqi", "weather_data", "air_quality_data")] == [True, True, False, False]


def test_jobs_store_requests_archive_and_chart_tables(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch, base=small_dir)
    requests = jobs.plan_requests(spark, small_dir, wh)
    usable = {r["location_id"] for r in wh.read("requests").collect()}
    refused = {r["location_id"] for r in wh.read("catalog_rejects").collect()}
    assert requests.count() and not usable & refused
    assert usable | refused == {r["location_id"] for r in read_table(spark, small_dir, "locations").collect()}
    assert jobs.raw_archive(spark, small_dir, wh).count() == wh.read("payload_snapshots").count() > 0
    joined = jobs.analysis_report(spark, small_dir, wh)
    assert wh.read("scatter_points").count() == joined.dropna(subset=["avg_temperature", "avg_aqi"]).count()
    assert wh.read("temperature_bars").count() == read_table(spark, small_dir, "avg_temperature").count()
