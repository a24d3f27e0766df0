"""Property tests: generated payloads and strings against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atmoslake.functions.text import url_encode
from atmoslake.operators import responses as rs
from atmoslake.schemas import RESPONSES
from tests import brute

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Generated payload leaves: numbers, numeric and other text, booleans, nulls,
# small containers; the generated bodies are made up for the test.
leaf = st.one_of(
    st.integers(min_value=-2**40, max_value=2**40),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from(["281.5", "7", "-3.25", "warm", "", "1e3", " 7"]),
    st.booleans(), st.none(), st.just([]), st.just({}), st.just([{"description": "x"}]),
)
text = st.one_of(st.sampled_from(["mist", "clear sky", "p2", "O3 ", "ciel dégagé"]), st.none(), st.integers())


@st.composite
def weather_body(draw):
    main = draw(st.one_of(st.none(), st.dictionaries(
        st.sampled_from(["temp", "humidity", "pressure", "feels_like"]), leaf, max_size=4)))
    body = {}
    if draw(st.booleans()):
        body["main"] = main
    if draw(st.booleans()):
        body["weather"] = draw(st.one_of(st.just([]), st.lists(
            st.dictionaries(st.sampled_from(["description", "main"]), text, max_size=2), max_size=2)))
    if draw(st.booleans()):
        body["message"] = draw(st.one_of(st.text(max_size=5), st.integers(), st.none()))
    return json.dumps(body)


@st.composite
def air_body(draw):
    pollution = draw(st.dictionaries(st.sampled_from(["aqius", "mainus", "aqicn"]), st.one_of(leaf, text),
                                     max_size=3))
    data = draw(st.one_of(st.just({"current": {"pollution": pollution}}), st.just({"current": {}}),
                          st.just("unavailable"), st.none()))
    body = {"data": data} if draw(st.booleans()) else {}
    return json.dumps(body)


response = st.one_of(
    st.tuples(st.just("weather"), st.sampled_from([200, 200, 200, 404, None]), weather_body()),
    st.tuples(st.just("air_quality"), st.sampled_from([200, 200, 200, 429, None]), air_body()),
    st.tuples(st.sampled_from(["weather", "air_quality"]), st.just(200),
              st.sampled_from(["<html>", "[1]", "{", '"x"', "{} extra"])),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(response, min_size=20, max_size=60))
def test_generated_payloads_follow_the_rules(spark, cases):
    rows = [(i, feed, 1, "Oslo", None, "Norway", "run-1", T0, T0, status, body)
            for i, (feed, status, body) in enumerate(cases)]
    got = {r["request_id"]: r for r in rs.classify(spark.createDataFrame(rows, RESPONSES)).collect()}
    for i, (feed, status, body) in enumerate(cases):
        outcome, detail = brute.classify(feed, "Oslo", status, body)
        row = got[i]
        if outcome == "rejected":
            assert (row["stage"], row["reason"]) == detail, (body, row)
        elif feed == "weather":
            assert row["stage"] is None, (body, row)
            assert (row["temperature"], row["humidity"], row["pressure"], row["weather_description"]) == detail
        else:
            assert row["stage"] is None, (body, row)
            assert (row["aqi"], row["main_pollutant"], row["concentration"]) == detail


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(min_size=0, max_size=12), min_size=10, max_size=40))
def test_url_encoding_equals_python_quote(spark, strings):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "i int, s string")
    got = {r["i"]: r["e"] for r in df.select("i", url_encode(F.col("s")).alias("e")).collect()}
    for i, s in enumerate(strings):
        # Lone surrogates cannot be encoded as UTF-8 by either side.
        if any(0xD800 <= ord(c) <= 0xDFFF for c in s):
            continue
        assert got[i] == urllib.parse.quote(s, safe="/~"), s


@st.composite
def landed_copies(draw):
    # Made-up landings: a few requests, each landed one to three times, some
    # copies at the same moment, some without a body.
    rows = []
    for request_id in range(draw(st.integers(min_value=1, max_value=12))):
        body = '{"main":{"temp":%d,"humidity":1,"pressure":2},"weather":[{"description":"x"}]}' % request_id
        for _ in range(draw(st.integers(min_value=1, max_value=3))):
            delay = draw(st.sampled_from([1, 1, 5, 600]))
            missing = draw(st.booleans())
            rows.append((request_id, "weather", 1, "Oslo", None, "Norway", "run-1", T0,
                         T0 + dt.timedelta(seconds=delay), None if missing else 200, None if missing else body))
    return rows


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(landed_copies(), st.randoms(use_true_random=False), st.integers(min_value=1, max_value=4))
def test_copy_choice_ignores_order_and_partitioning(spark, rows, rnd, partitions):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    base = sorted(tuple(r) for r in rs.outcomes(spark.createDataFrame(rows, RESPONSES)).collect())
    other = spark.createDataFrame(shuffled, RESPONSES).repartition(partitions)
    assert sorted(tuple(r) for r in rs.outcomes(other).collect()) == base
    # One row per request, and it is a copy that landed first.
    first = {}
    for r in rows:
        first[r[0]] = min(first.get(r[0], r[8]), r[8])
    assert {(r[0], r[8]) for r in base} == set(first.items())
