"""Time parsing and UTC helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A post time as written by the producer: date, space, time, optional fraction.
POST_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def parse_post_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` read as UTC; anything else gives null.

    The explicit ``+0000`` offset makes the result independent of the session
    time zone; impossible dates such as 30 February give null, never an error.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"))
    return F.when(text.rlike(POST_TIME), parsed)


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, as an int."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day(ts: Column) -> Column:
    """Days from 1970-01-01 to a timestamp's date in UTC, as an int."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in UTC, fraction cut."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def parse_utc_text(text: Column) -> Column:
    """Inverse of :func:`utc_text`: ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    return parse_post_time(text)


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as ``'30 seconds'`` or ``'1 day 12 hours'``; a day has 24 hours."""
    parts = duration.split()
    return sum(int(n) * _UNIT_SECONDS[unit.rstrip("s")] for n, unit in zip(parts[::2], parts[1::2], strict=True))


def earlier(ts: Column, duration: str) -> Column:
    """The moment ``duration`` before a timestamp, whatever clock changes the session's time zone has in between."""
    return F.timestamp_micros(F.unix_micros(ts) - duration_seconds(duration) * 1_000_000)
