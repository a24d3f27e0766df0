"""Response validation: every landed response becomes one observation or one reject."""

from __future__ import annotations

import datetime as dt

import pytest

from atmoslake.operators import responses as rs
from atmoslake.schemas import RESPONSES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# (feed, status, body, expected) where expected is a tuple of stored values or
# "stage: reason".  Bodies are made up for the test.
CASES = [
    ("weather", 200,
     '{"main":{"temp":280.5,"humidity":70,"pressure":1012},"weather":[{"description":"mist"},'
     '{"description":"rain"}],"name":"Other"}', (280.5, 70, 1012, "mist")),
    ("weather", 200, '{"main":{"temp":null,"humidity":70,"pressure":1012},"weather":[{"description":"mist"}]}',
     (None, 70, 1012, "mist")),
    ("weather", 200, '{"main":{"temp":280,"humidity":70.4,"pressure":1012.5},"weather":[{"description":"mist"}]}',
     (280.0, 70, 1013, "mist")),
    ("weather", 200, '{"main":{"temp":"281.5","humidity":"7","pressure":1000},"weather":[{"description":"mist"}]}',
     (281.5, 7, 1000, "mist")),
    ("weather", 404, '{"message":"city not found"}', "gate: city not found"),
    ("weather", 200, "{}", "gate: Unknown error"),
    ("weather", 500, '{"main":{"temp":280}}', "gate: Unknown error"),
    ("weather", 502, "<html>", "decode: not a JSON object"),
    ("weather", 200, "[1]", "decode: not a JSON object"),
    ("weather", 200, '{"main":null}', "shape: missing field"),
    ("weather", 200, '{"main":{"temp":280,"pressure":1012},"weather":[{"description":"mist"}]}',
     "shape: missing field"),
    ("weather", 200, '{"main":{"temp":280,"humidity":70,"pressure":1012},"weather":[]}', "shape: missing field"),
    ("weather", 200, '{"main":{"temp":"warm","humidity":70,"pressure":1012},"weather":[{"description":"mist"}]}',
     "type: bad value"),
    ("weather", 200,
     '{"main":{"temp":280,"humidity":70,"pressure":30000000000},"weather":[{"description":"mist"}]}',
     "type: bad value"),
    ("air_quality", 200, '{"data":{"current":{"pollution":{"aqius":42,"mainus":"p2"}}}}', (42, "p2", 42.0)),
    ("air_quality", 200, '{"data":{"current":{"pollution":{"aqius":0,"mainus":"o3"}}}}', (0, "o3", 0.0)),
    ("air_quality", 429, '{"data":{"message":"limit"}}', "gate: Unknown error"),
    ("air_quality", 200, '{"data":{"message":"limit"}}', "shape: missing field"),
    # Odd rows beyond the basic cases.
    ("weather", None, None, "transport: no response"),
    ("weather", 200, '{"main":{"temp":true,"humidity":70,"pressure":1012},"weather":[{"description":"mist"}]}',
     "type: bad value"),
    ("weather", 200, '{"main":{"temp":1,"humidity":1,"pressure":1},"weather":[{"description":5}]}',
     "type: bad value"),
    ("weather", 200, '{"main":{"temp":1,"humidity":2,"pressure":3,"temp":9},"weather":[{"description":"x"}]}',
     (9.0, 2, 3, "x")),
    ("weather", 401, '{"message":{"code":7}}', 'gate: {"code":7}'),
    ("weather", 200, '{"main":{"temp":1,"humidity":2,"pressure":3},"weather":[{"description":null}]}',
     (1.0, 2, 3, None)),
    ("weather", 200, '{"main":{"temp":1,"humidity":-2.5,"pressure":3},"weather":{"0":{"description":"x"}}}',
     "shape: missing field"),
    ("weather", 200, '{"main":{"temp":1,"humidity":-2.5,"pressure":3},"weather":[{"description":"x"}]}',
     (1.0, -3, 3, "x")),
    ("weather", 200, '{"main":[1,2],"weather":[{"description":"x"}]}', "shape: missing field"),
    ("weather", 200, '{"main":{"temp":1,"humidity":2,"pressure":3},"weather":[{"description":"' + "d" * 256 + '"}]}',
     "type: bad value"),
    ("weather", 200, '{"main":{"temp":1,"humidity":2,"pressure":3},"weather":[{"description":"x"}]',
     "decode: not a JSON object"),
    ("air_quality", 200, '{"data":{"current":{"pollution":{"aqius":"high","mainus":"p2"}}}}', "type: bad value"),
    ("weather", 200, '{"main":{"temp":1,"humidity":2,"pressure":3},"weather":[{"description":"x"}]} trailing',
     "decode: not a JSON object"),
    ("weather", 200, '{"main":{"temp":1,"humidity":2,"pressure":3},"weather":[{"description":"x"}]}{"a":1}',
     "decode: not a JSON object"),
    ("weather", 200, '{"main":{"temp":1,"humidity":2,"pressure":3},"weather":[{"description":"x"}]},{"a":1}',
     "decode: not a JSON object"),
    ("weather", 200, '\n  {"main":{"temp":1,"humidity":2,"pressure":3},"weather":[{"description":"x"}]}\n',
     (1.0, 2, 3, "x")),
    ("air_quality", 200, '{"data":{"current":{"pollution":{"aqius":null,"mainus":"P2 "}}}}', (None, "P2 ", None)),
    ("air_quality", 200, '{"data":{"current":{"pollution":{"aqius":12.5,"mainus":"p2"}}}}', (13, "p2", 12.5)),
    ("air_quality", 200, '{"data":"temporarily unavailable","message":"try later"}', "shape: missing field"),
    ("air_quality", 503, '{"data":null,"message":"busy"}', "gate: busy"),
    ("air_quality", 200, '{"data":{"current":{"pollution":{"aqius":1,"mainus":"' + "p" * 51 + '"}}}}',
     "type: bad value"),
]


def _responses(spark, cases, city="Oslo"):
    rows = []
    for i, (feed, status, body, _) in enumerate(cases):
        rows.append((i, feed, 1, city, None, "Norway", "run-1", T0, T0, status, body))
    return spark.createDataFrame(rows, RESPONSES)


def test_response_cases(spark):
    result = {r["request_id"]: r for r in rs.classify(_responses(spark, CASES)).collect()}
    for i, (feed, _, _, expected) in enumerate(CASES):
        row = result[i]
        if isinstance(expected, str):
            assert f"{row['stage']}: {row['reason']}" == expected, (i, row)
        elif feed == "weather":
            assert row["stage"] is None, (i, row)
            got = (row["temperature"], row["humidity"], row["pressure"], row["weather_description"])
            assert got == expected, (i, row)
        else:
            assert row["stage"] is None, (i, row)
            assert (row["aqi"], row["main_pollutant"], row["concentration"]) == expected, (i, row)


def test_long_city_is_a_type_reject(spark):
    cases = [("air_quality", 200, '{"data":{"current":{"pollution":{"aqius":42,"mainus":"p2"}}}}', None)]
    row = rs.classify(_responses(spark, cases, city="x" * 51)).collect()[0]
    assert (row["stage"], row["reason"]) == ("type", "bad value")
    row = rs.classify(_responses(spark, cases, city="x" * 50)).collect()[0]
    assert row["stage"] is None


def test_copies_count_once_and_earliest_landing_wins(spark):
    body = '{"main":{"temp":1,"humidity":2,"pressure":3},"weather":[{"description":"x"}]}'
    later = T0 + dt.timedelta(days=3)
    rows = [
        (7, "weather", 1, "Oslo", None, "Norway", "run-1", T0, later, 200, body),
        (7, "weather", 1, "Oslo", None, "Norway", "run-1", T0, T0, 200, body),
        (7, "weather", 1, "Oslo", None, "Norway", "run-1", T0, T0, 200, body),
        (8, "weather", 1, "Oslo", None, "Norway", "run-1", T0, T0, None, None),
    ]
    out = rs.outcomes(spark.createDataFrame(rows, RESPONSES)).collect()
    assert sorted((r["request_id"], r["landed_at"]) for r in out) == [(7, T0), (8, T0)]
    outcomes = {r["request_id"]: r["outcome"] for r in rs.ingest_outcomes(rs.outcomes(
        spark.createDataFrame(rows, RESPONSES))).collect()}
    assert outcomes == {7: "stored", 8: "rejected"}


@pytest.mark.parametrize("partitions", [1, 3])
def test_result_does_not_depend_on_partitioning(spark, partitions):
    df = _responses(spark, CASES).repartition(partitions)
    base = sorted(tuple(r) for r in rs.ingest_outcomes(rs.outcomes(_responses(spark, CASES))).collect())
    assert sorted(tuple(r) for r in rs.ingest_outcomes(rs.outcomes(df)).collect()) == base
