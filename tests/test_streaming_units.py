"""Micro-batch handlers of the streaming jobs: replays, late copies and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from atmoslake.schemas import PAYLOAD_SNAPSHOTS, RESPONSES
from atmoslake.sinks.warehouse import Warehouse
from atmoslake.streaming import archive as archive_stream

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
# Made-up payloads for the test.
WEATHER = '{"main":{"temp":%s,"humidity":50,"pressure":1000},"weather":[{"description":"mist"}]}'
AIR = '{"data":{"current":{"pollution":{"aqius":%s,"mainus":"p2"}}}}'


def _row(request_id, feed, body, fetched=T0, landed=None, status=200, city="Oslo"):
    return (request_id, feed, 1, city, "Oslo", "Norway", "run-1", fetched,
            landed or fetched + dt.timedelta(minutes=1), status, body)


def _frame(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


def test_archive_keeps_newer_entry_against_late_older_payload(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_if_absent(archive_stream.SEED, PAYLOAD_SNAPSHOTS)
    newer = _frame(spark, [_row(1, "weather", WEATHER % 280, fetched=T0)])
    archive_stream.merge_micro_batch(newer, 0, wh)
    older_late = _frame(spark, [_row(2, "weather", WEATHER % 270, fetched=T0 - dt.timedelta(hours=5),
                                     landed=T0 + dt.timedelta(days=2))])
    archive_stream.merge_micro_batch(older_late, 1, wh)
    archive_stream.merge_micro_batch(older_late, 1, wh)
    archive_stream.merge_micro_batch(newer, 2, wh)
    rows = [(r["name"], r["written_at"], r["body"]) for r in archive_stream.current_archive(wh).collect()]
    assert rows == [("weather_data_Oslo", T0, WEATHER % 280)]


def _over_days(spark, days):
    """Readings and rejects of many cities on each of some days."""
    return _frame(spark, [_row(100 * day + n, "weather", WEATHER % 280 if n % 4 else None, fetched=T0 + dt.timedelta(days=day), city=f"City {n}")
                          for day in range(days) for n in range(40)])
