"""Calendar filters. All periods include their start and exclude their end."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.months import Month, month_index
from regulars.functions.times import time_literal
from regulars.schemas import TXN_COLUMNS


def _in_date_range(start: date, end: date) -> Column:
    return (F.col("tdate") >= time_literal(start)) & (
        F.col("tdate") < time_literal(end)
    )


def in_months(txns: DataFrame, first: Month | None, last: Month | None) -> DataFrame:
    """Filter to months ``first`` through ``last`` inclusive; ``None`` leaves that end unbounded.

    Spark can't derive a partition filter from a time range, so the ``ym`` partition column is also
    filtered, if present, to enable partition pruning.
    """
    is_partitioned = "ym" in txns.columns
    if first is not None:
        txns = txns.filter(F.col("tdate") >= time_literal(first.first_day))
        txns = txns.filter(F.col("ym") >= str(first)) if is_partitioned else txns
    if last is not None:
        txns = txns.filter(F.col("tdate") < time_literal((last + 1).first_day))
        txns = txns.filter(F.col("ym") <= str(last)) if is_partitioned else txns
    return txns


def months_in(df: DataFrame, time_col: str) -> list[Month]:
    """Return the distinct months in ``time_col``, oldest first. There are few enough to collect."""
    indexes = df.filter(F.isnotnull(time_col)).select(month_index(time_col)).distinct()
    return sorted(Month(index) for (index,) in indexes.collect())


def in_month(txns: DataFrame, month: Month) -> DataFrame:
    return in_months(txns, month, month)


def in_lookback(txns: DataFrame, month: Month) -> DataFrame:
    """Filter to the twelve full months before ``month``."""
    return in_months(txns, month.lookback_start, month - 1)


def on_day(txns: DataFrame, day: date) -> DataFrame:
    return in_month(txns, Month.of(day)).filter(
        _in_date_range(day, day + timedelta(days=1))
    )


def period_extracts(txns: DataFrame, as_of: date) -> DataFrame:
    """Return each transaction once per matching period: day, month, previous month and lookback."""
    month = Month.of(as_of)
    periods = {
        "day": (as_of, as_of + timedelta(days=1)),
        "month": (month.first_day, (month + 1).first_day),
        "previous_month": ((month - 1).first_day, month.first_day),
        "lookback": (month.lookback_start.first_day, month.first_day),
    }
    period_names = F.array(
        *(F.when(_in_date_range(*bounds), name) for name, bounds in periods.items())
    )
    return (
        in_months(txns, month.lookback_start, month)
        .select(F.explode(period_names).alias("period_name"), *TXN_COLUMNS)
        .filter(F.col("period_name").isNotNull())
    )
