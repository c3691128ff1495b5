"""Time grains and UTC instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grains a metric query can cut time to; each is Spark's own date_trunc unit.
GRAINS = ("day", "week", "month", "quarter", "year")

DAY_MICROS = 86_400 * 1_000_000


def truncate_to(grain: str, ts: Column) -> Column:
    """Cut a timestamp to the start of its day, ISO week (Monday), month,
    quarter or year in the session zone (UTC), keeping it a timestamp."""
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; use one of {GRAINS}")
    return F.date_trunc(grain, ts)


def epoch_micros(value: str | dt.date | dt.datetime) -> int:
    """Microseconds since the epoch of a value; naive values are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
    else:
        value = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_instant(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal for a UTC value, whatever the session time zone.

    Being a literal, a comparison against it reaches the Parquet scan as a
    pushed filter.
    """
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def today_utc() -> dt.date:
    """The run date in UTC."""
    return dt.datetime.now(dt.timezone.utc).date()
