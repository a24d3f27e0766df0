"""Request planning, fetching through a fake transport, and warehouse writes."""

from __future__ import annotations

import urllib.parse

import pytest
from pyspark.sql import functions as F

from atmoslake import jobs
from atmoslake.functions.text import url_encode
from atmoslake.operators import catalog
from atmoslake.operators import responses as rs
from atmoslake.plans import analysis, refresh, tables
from atmoslake.schemas import WEATHER_DATA
from atmoslake.sinks.warehouse import StreamOwnedTableError, Warehouse
from atmoslake.sources.fetch import fetch_responses
from atmoslake.sources.tables import read_table

ENCODING_CASES = ["New York", "Île-de-France", "a+b&c=d", "a/b~c*", "Café ü", "x_y.z-1", "100% sure?"]


def test_url_encoding_matches_python_quote(spark):
    df = spark.createDataFrame([(s,) for s in ENCODING_CASES], "s string")
    got = [r[0] for r in df.select(url_encode(F.col("s"))).collect()]
    assert got == [urllib.parse.quote(s, safe="/~") for s in ENCODING_CASES]
    assert got[:4] == ["New%20York", "%C3%8Ele-de-France", "a%2Bb%26c%3Dd", "a/b~c%2A"]


def test_plan_requests_refuses_unusable_rows(spark):
    rows = [(1, "Oslo", "Oslo", "Norway"), (2, "Rome", None, "Italy"), (3, None, "x", "y"),
            (4, "   ", "x", "y"), (5, "x" * 51, "x", "y"), (6, "Perth", "WA", "Australia"),
            (7, "Perth", "Scotland", "United Kingdom"), (8, "perth", "Tas", "Australia")]
    locations = spark.createDataFrame(rows, "location_id bigint, city string, state string, country string")
    planned = sorted(tuple(r) for r in catalog.plan_requests(locations).collect())
    assert [(f, i) for f, i, _, _ in planned] == [("air_quality", 1), ("air_quality", 8), ("weather", 1),
                                                  ("weather", 2), ("weather", 8)]
    urls = {(f, i): u for f, i, _, u in planned}
    assert urls[("weather", 2)] == "https://api.openweathermap.org/data/2.5/weather?q=Rome"
    assert urls[("air_quality", 1)] == "https://api.airvisual.com/v2/city?city=Oslo&state=Oslo&country=Norway"
    reasons = {r["location_id"]: r["problem"] for r in catalog.catalog_rejects(locations).collect()}
    assert reasons == {3: "null city", 4: "blank city", 5: "city too long", 6: "repeated city name",
                       7: "repeated city name"}


def test_fetch_calls_each_request_once_and_keeps_keys_out(spark, monkeypatch):
    monkeypatch.setenv("OPENWEATHERMAP_API_KEY", "not-a-real-key")
    locations = catalog.default_catalog(spark)
    requests = catalog.plan_requests(locations)

    # A made-up transport: weather succeeds, air quality fails in transport.
    def transport(feed, url):
        if feed == "air_quality":
            raise ConnectionError("unreachable")
        return 200, '{"main":{"temp":280,"humidity":50,"pressure":1000},"weather":[{"description":"mist"}]}'

    landed = fetch_responses(requests, locations, "run-1", transport=transport, partitions=3).cache()
    assert landed.count() == 40
    assert landed.select("request_id").distinct().count() == 40
    text = " ".join(str(v) for r in landed.collect() for v in r)
    assert "not-a-real-key" not in text
    outcome = {(r["feed"], r["outcome"], r["stage"]) for r in rs.ingest_outcomes(rs.outcomes(landed)).collect()}
    assert outcome == {("weather", "stored", None), ("air_quality", "rejected", "transport")}


def test_create_tables_twice_keeps_rows(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch)
    wh.import_tables(small_dir, ["weather_data"])
    before = wh.read("weather_data").count()
    first = {(r["table_name"], r["rows_kept"]) for r in tables.create_tables(wh).collect()}
    second = {(r["table_name"], r["rows_kept"]) for r in tables.create_tables(wh).collect()}
    assert first == second == {("weather_data", before), ("air_quality_data", 0)}


def test_batch_append_refuses_stream_owned_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_if_absent("weather_data", WEATHER_DATA)
    wh.mark_stream_owned("weather_data")
    with pytest.raises(StreamOwnedTableError):
        wh.append("weather_data", spark.createDataFrame([], WEATHER_DATA))


def test_weather_append_adds_exactly_the_flattened_rows(spark, small_dir):
    stored = read_table(spark, small_dir, "weather_data").count()
    new = jobs.weather_flatten(spark, small_dir).count()
    assert jobs.weather_append(spark, small_dir).count() == stored + new


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_refresh_twice_and_write_back_change_nothing(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch)
    wh.import_tables(small_dir, ["weather_data", "air_quality_data", "avg_temperature", "avg_aqi"])
    before = _sorted(wh.read("avg_aqi").collect())
    result = analysis.analysis_report(wh)
    assert result.joined.count() >= 0
    assert _sorted(wh.read("avg_aqi").collect()) == before
    once = _sorted(refresh.refresh_averages(wh).collect())
    twice = _sorted(refresh.refresh_averages(wh).collect())
    assert once == twice


def test_ingest_rerun_writes_nothing_new(spark, scratch, small_dir):
    from atmoslake.plans import ingest

    wh = Warehouse(spark, scratch)
    responses = read_table(spark, small_dir, "responses")
    first = ingest.ingest_responses(responses, wh)
    counts = {name: wh.read(name).count() for name in ("weather_data", "air_quality_data", "rejects")}
    outcomes = first.groupBy("outcome").count().collect()
    ingest.ingest_responses(responses, wh)
    assert {name: wh.read(name).count() for name in counts} == counts
    total = sum(r["count"] for r in outcomes)
    assert total == responses.select("request_id").distinct().count()
    assert counts["weather_data"] + counts["air_quality_data"] + counts["rejects"] == total
    assert not wh.read("payload_snapshots").isEmpty()


def test_sql_over_views_equals_dataframe_means(spark, small_dir):
    from atmoslake.operators import means, reports

    weather = read_table(spark, small_dir, "weather_data")
    air = read_table(spark, small_dir, "air_quality_data")
    t_sql, a_sql = means.means_with_sql(weather, air)
    assert _sorted(t_sql.collect()) == _sorted(means.avg_temperature(weather).collect())
    assert _sorted(a_sql.collect()) == _sorted(means.avg_aqi(air).collect())
    preview = reports.result_preview(t_sql, a_sql)
    assert preview.filter(F.col("table_name") == "avg_temperature").count() == min(20, t_sql.count())


def test_archive_files_round_trip_multiline_bodies(spark, scratch):
    from atmoslake.operators import archive

    # Made-up archive entries; one body is indented over several lines.
    entries = spark.createDataFrame(
        [("weather_data_Oslo", "weather", "Oslo", None, '{\n  "main": {"temp": 280}\n}'),
         ("air_quality_data_Rome", "air_quality", "Rome", None, '{\n\t"data": {"current": {}}\n}\n')],
        "name string, feed string, city string, written_at timestamp_ntz, body string")
    archive.export_archive_files(entries, f"{scratch}/files")
    update = entries.filter(F.col("city") == "Oslo").withColumn("body", F.lit('{"main":{"temp":281}}'))
    archive.export_archive_files(update, f"{scratch}/files")
    back = {(r["feed"], r["city"]): r["body"] for r in archive.read_archive_files(spark, f"{scratch}/files").collect()}
    assert back == {("weather", "Oslo"): '{"main":{"temp":281}}',
                    ("air_quality", "Rome"): '{\n\t"data": {"current": {}}\n}\n'}


def test_command_line_lists_and_runs_jobs(spark, small_dir, scratch, capsys):
    from atmoslake.__main__ import available_jobs, main

    jobs_by_name = available_jobs()
    assert "refresh_averages" in jobs_by_name and "_warehouse" not in jobs_by_name
    assert all(fn.__doc__ for fn in jobs_by_name.values())
    assert main(["list"]) == 0
    assert "most_polluted_cities" in capsys.readouterr().out
    assert main(["run", "most_polluted_cities", "--data", small_dir, "--out", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() <= 10


def test_fetch_paces_calls_within_a_task(spark):
    import time as clock

    calls = []

    def transport(feed, url):
        calls.append(clock.monotonic())
        return 200, "{}"

    locations = catalog.default_catalog(spark).limit(5)
    requests = catalog.plan_requests(locations).filter(F.col("feed") == "weather")
    started = clock.monotonic()
    rows = fetch_responses(requests, locations, "run-1", transport=transport, partitions=1,
                           min_interval=0.1).collect()
    assert len(rows) == 5
    assert clock.monotonic() - started >= 0.4


def test_appending_twice_adds_the_rows_twice(spark, scratch, small_dir):
    from atmoslake.plans import ingest

    wh = Warehouse(spark, scratch)
    wh.import_tables(small_dir, ["air_quality_data"])
    stored = wh.read("air_quality_data").count()
    responses = read_table(spark, small_dir, "responses")
    once = ingest.append_air_quality(responses, wh).count()
    twice = ingest.append_air_quality(responses, wh).count()
    assert twice - once == once - stored > 0
