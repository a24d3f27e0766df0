"""Time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` as wall-clock time."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ."""
    return micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with the fraction kept."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def truncate(ts: Column, unit: str) -> Column:
    """``ts`` truncated to ``unit`` ('hour' or 'day'), kept as TIMESTAMP_NTZ.

    The parts are read and put together again without a time zone, so the
    session's zone and its clock changes have no effect.
    """
    hour = {"hour": F.hour(ts), "day": F.lit(0)}[unit]
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), hour, F.lit(0), F.lit(0))
