"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, time with optional fraction, optional 'Z' or +hh:mm / -hh:mm zone.
ISO_INSTANT_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def iso_instant(text: Column) -> Column:
    """An ISO-8601 date-time text as an instant; no zone means UTC. Anything else, or a
    date that is not on the calendar, is NULL. The session time zone plays no part."""
    zoned = F.when(text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(text.rlike(ISO_INSTANT_TEXT), F.replace(zoned, F.lit(" "), F.lit("T")).try_cast("timestamp"))


_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def plus_seconds(ts: Column, seconds: int | Column) -> Column:
    """``ts`` shifted by a number of seconds as exact elapsed time. Adding an interval to a
    timestamp follows the session time zone's calendar (a "day" across a daylight-saving
    change is 23 or 25 hours); this does not."""
    shift = seconds * F.lit(1_000_000) if isinstance(seconds, Column) else F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(F.unix_micros(ts) + shift)
