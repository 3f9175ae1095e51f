"""UTC time arithmetic on microseconds since the epoch."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
EARLIEST = datetime.min.replace(tzinfo=UTC)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def days_before(moment: datetime, days: int) -> datetime:
    """Return the start of a lookback window, clamped to the earliest representable datetime."""
    moment = as_utc(moment)
    return EARLIEST if days > (moment - EARLIEST).days else moment - days * DAY


def to_epoch_days(day: date | str) -> int:
    """Return days since the epoch. Uses NumPy because Spark can write years outside Python's date range."""
    return int(np.datetime64(day, "D").astype(np.int64))


def floor_datetime(moment: datetime, interval: timedelta) -> datetime:
    return EPOCH + (as_utc(moment) - EPOCH) // interval * interval


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.expr(f"timestamp_micros({to_micros(as_utc(moment) - EPOCH)})")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def period_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of intervals from the epoch to ``timestamp``, rounded down."""
    epoch_micros = F.unix_micros(timestamp)
    return integer_divide(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval))),
        F.lit(to_micros(interval)),
    )


def period_start(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the period at ``index``; the inverse of ``period_index``."""
    return F.timestamp_micros(index * to_micros(interval))


def period_end(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the end of the half-open period ``[start, end)`` containing ``timestamp``."""
    return period_start(period_index(timestamp, interval) + 1, interval)


def ceil_period_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the first period that starts at or after ``timestamp``."""
    return period_index(shift_timestamp(timestamp, -MICROSECOND), interval) + 1


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", period_index(timestamp, SECOND), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return timestamp_ntz.cast("string")


def periods_between(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Count the intervals from ``start`` to ``end``, truncated toward zero: 24 h 59 min is 24 hours."""
    return integer_divide(
        F.unix_micros(end) - F.unix_micros(start), F.lit(to_micros(interval))
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)
