"""The Spark response rules against a one-response-at-a-time Python version,
over the whole stored responses table."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from atmoslake.operators import responses as rs
from atmoslake.sources.tables import read_table, table_path
from tests import brute


@pytest.fixture(scope="module")
def expected(small_dir):
    rows = pq.read_table(table_path(small_dir, "responses")).to_pylist()
    result = {}
    for row in brute.first_landed(rows):
        result[row["request_id"]] = (row, brute.classify(row["feed"], row["city"], row["status"], row["body"]))
    return result


def test_outcomes_match_python_rules(spark, small_dir, expected):
    got = rs.outcomes(read_table(spark, small_dir, "responses")).collect()
    assert len(got) == len(expected)
    for row in got:
        src, (outcome, detail) = expected[row["request_id"]]
        if outcome == "rejected":
            assert (row["stage"], row["reason"]) == detail, (row, src["body"])
        elif row["feed"] == "weather":
            assert row["stage"] is None, (row, src["body"])
            assert (row["temperature"], row["humidity"], row["pressure"], row["weather_description"]) == detail
        else:
            assert row["stage"] is None, (row, src["body"])
            assert (row["aqi"], row["main_pollutant"], row["concentration"]) == detail
