"""Calendar helpers that do not depend on the session time zone.

Landing tables store instants (TIMESTAMP). A day is always the UTC calendar
date of an instant, computed from the epoch so that a session set to another
zone gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / MICROS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant of 00:00 UTC on a DATE column."""
    col = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(col).cast("bigint") * 86_400)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight_instant(day: dt.date | str) -> dt.datetime:
    """A timezone-aware Python instant for 00:00 UTC of ``day``.

    Comparing a TIMESTAMP column with this literal is pushed down to the
    Parquet scan, unlike a comparison on the derived day.
    """
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def before_day_end(ts: Column | str, day: dt.date | str) -> Column:
    """``utc_day(ts) <= day`` written as a pushable range predicate."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col < F.lit(midnight_instant(as_date(day) + dt.timedelta(days=1)))


def day_range(start: Column, end: Column) -> Column:
    """All days from ``start`` through ``end``; empty when ``end`` precedes ``start``."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def days_between_text(start_text: Column, end_text: Column) -> Column:
    """Signed days between two ISO date texts; an end of 1900-01-01 means none."""
    end = F.nullif(end_text, F.lit("1900-01-01")).try_cast("date")
    return F.datediff(end, start_text.try_cast("date"))
