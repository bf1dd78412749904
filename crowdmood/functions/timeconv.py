"""Time conversions that do not depend on the session time zone.

All instants are UTC.  Day arithmetic goes through epoch seconds, so a job
gives the same dates whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
SECONDS_PER_DAY = 86_400


def as_utc_datetime(value) -> dt.datetime:
    """A date, naive datetime (read as UTC), aware datetime or ISO string as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"not a date or time: {value!r}")


def as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return as_utc_datetime(value).date()
    if isinstance(value, dt.date):
        return value
    raise TypeError(f"not a date: {value!r}")


def epoch_seconds(value) -> float:
    return as_utc_datetime(value).timestamp()


def ts_literal(value) -> Column:
    """A timestamp literal for an instant (UTC for naive values)."""
    return F.lit(as_utc_datetime(value))


def seconds_to_timestamp(col) -> Column:
    """Epoch seconds (double, microseconds kept) to a timestamp."""
    return F.timestamp_seconds(col)


def millis_to_timestamp(col) -> Column:
    return F.timestamp_millis(col)


def utc_date_of_seconds(col) -> Column:
    """UTC calendar date of epoch seconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def date_start_seconds(d) -> Column:
    """Epoch seconds of 00:00:00 UTC on a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return F.unix_date(d).cast("long") * SECONDS_PER_DAY


def floor_timestamp(ts, seconds: int) -> Column:
    """Start of the fixed-size UTC bucket holding ``ts`` (buckets align with the epoch)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step).cast("long") * step)


def to_epoch_millis(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def date_to_epoch_millis(d) -> Column:
    """Epoch milliseconds of 00:00:00 UTC on a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return F.unix_date(d).cast("long") * (SECONDS_PER_DAY * 1000)


def iso_to_timestamp(text) -> Column:
    """An ISO-8601 string (``2024-01-01T12:00:00Z``, with an offset, or a bare
    date or time read as UTC) as a timestamp; text that is not a time gives
    null.  A value without a zone is read as UTC whatever the session zone."""
    t = F.col(text) if isinstance(text, str) else text
    t = F.trim(t)
    zoned = t.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    date_only = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return (F.when(zoned, t.try_cast("timestamp"))
            .when(date_only, F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp"))
            .otherwise(F.concat(t, F.lit("Z")).try_cast("timestamp")))


TIMEFRAMES = {"1m": 60, "5m": 300, "15m": 900, "1h": 3600, "4h": 14_400, "1d": 86_400}


def timeframe_seconds(timeframe: str) -> int:
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {timeframe!r}; use one of {sorted(TIMEFRAMES)}")
    return TIMEFRAMES[timeframe]
