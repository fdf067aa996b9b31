"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
EPOCH = date(1970, 1, 1)


def time_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of whole seconds."""
    return F.lit(seconds).cast("bigint").cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact time between two timestamps, as decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def _truncate_to_day(timestamp: Column) -> Column:
    return F.to_date(timestamp).cast("timestamp_ntz")


def seconds_into_day(timestamp: Column) -> Column:
    """Return the number of whole seconds since midnight."""
    return (timestamp - _truncate_to_day(timestamp)).cast("bigint")


def window_start(timestamp: Column, duration_s: int) -> Column:
    """Return the start of the midnight-aligned tumbling window that contains ``timestamp``."""
    return _truncate_to_day(timestamp) + seconds_interval(
        F.floor(seconds_into_day(timestamp) / duration_s) * duration_s
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the Unix epoch.

    Spark uses Parquet statistics for data skipping on numeric columns, but not ``timestamp_ntz``.
    """
    return (seconds_between(time_literal(EPOCH), timestamp) * MICROS_PER_SECOND).cast(
        "bigint"
    )


def as_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return time_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        timestamp
    )
