"""Streaming state stored as a time-ordered, append-only table that is read by time range.

Unlike watermarked state, it never expires, so arbitrarily late rows are still counted.
Months outside a batch's time range stay on disk and are not scanned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.months import Month, month_index, ym_or_undated
from regulars.functions.times import MICROS_PER_SECOND, epoch_micros, seconds_interval
from regulars.storage.store import Store, Table


def timeline_table(name: str, columns: str) -> Table:
    all_columns = f"{columns}, at_micros bigint, at_ym string"
    return Table(name, all_columns, month_column="at_ym", sort_by=("at_micros",))


def with_timeline_columns(df: DataFrame, time_col: str) -> DataFrame:
    """Add the sort and partition columns required by a ``timeline_table``."""
    return df.withColumns(
        {"at_micros": epoch_micros(F.col(time_col)), "at_ym": ym_or_undated(time_col)}
    )


def read_within_margin(
    store: Store, table: Table, batch: DataFrame, time_col: str, margin_s: int
) -> DataFrame:
    """Read a superset of the stored rows within ``margin_s`` of any batch row's ``time_col``."""
    if not store.folders(table):
        return store.read(table)
    min_time = F.min(time_col)
    max_time = F.max(time_col)
    margin = seconds_interval(margin_s)
    spans = (
        batch.filter(F.isnotnull(time_col))
        .groupBy(month_index(time_col))
        .agg(
            month_index(min_time - margin).alias("first_month"),
            month_index(max_time + margin).alias("last_month"),
            epoch_micros(min_time).alias("first"),
            epoch_micros(max_time).alias("last"),
        )
        .collect()
    )
    months = [
        month
        for s in spans
        for month in Month(s.first_month).through(Month(s.last_month))
    ]
    start = (
        min((span.first for span in spans), default=0) - margin_s * MICROS_PER_SECOND
    )
    end = max((span.last for span in spans), default=0) + margin_s * MICROS_PER_SECOND
    return store.read(table, months).filter(F.col("at_micros").between(start, end))
