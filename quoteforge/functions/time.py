"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY_SECONDS = 86_400

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC,
# the range a Spark timestamp can hold.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS)))


def truncate_second(ts: Column | str) -> Column:
    return floor_to(ts, 1)


def utc_day(ts: Column | str) -> Column:
    """Midnight UTC of the day holding ``ts``, whatever the session zone."""
    return floor_to(ts, DAY_SECONDS)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts`` as a DATE, for partition columns."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(DAY_SECONDS * MICROS)).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact ``end - start`` in seconds, microsecond fractions kept, as DOUBLE."""
    return ((micros(end) - micros(start)) / F.lit(MICROS)).cast("double")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (an exact decimal) to a timestamp, fraction kept to the microsecond.

    Null when the value is null or outside the range of a timestamp.
    """
    in_range = ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))
    return F.when(in_range, F.timestamp_micros(F.round(ms * F.lit(1000), 0).cast("long")))


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A UTC timestamp literal from text such as ``'2026-04-01 00:00:00'`` or a datetime."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        us = int(round(as_of.timestamp() * MICROS))
        return F.timestamp_micros(F.lit(us))
    parsed = dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    return as_of_literal(parsed)


def minus_seconds(ts: Column, seconds: int | float) -> Column:
    return F.timestamp_micros(micros(ts) - F.lit(int(round(seconds * MICROS))))


def plus_seconds(ts: Column, seconds: int | float) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(int(round(seconds * MICROS))))
