"""Data volume metrics by day, business and customer set, for capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null, or_false, or_zero, sum_if
from regulars.functions.months import LOOKBACK_MONTHS, Month, month_index
from regulars.functions.times import seconds_into_day
from regulars.operators import skew
from regulars.operators.activity import (
    compute_month_gaps,
    select_purchases,
    lookback_coverage_months,
    propagate_totals_forward,
)
from regulars.operators.periods import in_months
from regulars.schemas import PAIR
from regulars.session import materialize

FIXED_ROW_BYTES = 12


def daily_volume(txns: DataFrame) -> DataFrame:
    """Compute each day's row count, byte count and peak hour, with a running total of bytes."""
    row_bytes = sum(
        (or_zero(F.octet_length(column)) for column in ("id", *PAIR)),
        F.lit(FIXED_ROW_BYTES),
    )
    hour = F.floor(seconds_into_day(F.col("tdate")) / 3600)
    daily_totals = (
        txns.filter(all_not_null("tdate"))
        .groupBy(F.to_date("tdate").alias("txn_day"), hour.cast("int").alias("hour"))
        .agg(F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes"))
        .groupBy("txn_day")
        .agg(
            F.sum("rows").alias("txn_cnt"),
            F.sum("bytes").alias("byte_cnt"),
            F.max_by("hour", F.col("rows") * 24 - F.col("hour")).alias("peak_hour"),
            F.max("rows").alias("peak_cnt"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_totals.withColumn(
        "total_bytes", F.sum("byte_cnt").over(Window.orderBy("txn_day"))
    )


def business_sizes(txns: DataFrame) -> DataFrame:
    """Rank businesses by descending row count, with the cumulative share of rows at each rank."""
    business_txns = txns.filter(all_not_null("buid"))
    counts = business_txns.groupBy("buid").agg(
        F.count("*").alias("txn_cnt"), F.count_distinct("piid").alias("customer_cnt")
    )
    month_counts = business_txns.groupBy("buid").agg(
        F.count_distinct(month_index("tdate")).alias("month_cnt")
    )
    sizes = materialize(
        counts.join(month_counts, "buid").withColumn("negated", -F.col("txn_cnt"))
    )
    scans = {
        "pos": skew.running_sum(F.lit(1)),
        "held": skew.running_sum(F.col("txn_cnt")),
    }
    share = F.col("held") / sizes.select(F.sum("txn_cnt")).scalar()
    return skew.scan_groups(sizes, [], ["negated", "buid"], scans).select(
        "buid",
        "txn_cnt",
        "customer_cnt",
        "month_cnt",
        "pos",
        share.alias("cumulative_share"),
    )


def set_sizes(txns: DataFrame, last: Month) -> DataFrame:
    """Compute monthly lookback, active and recurrent set sizes and id bytes, up to ``last``."""
    is_recurrent = or_false(F.col("gap_before") <= LOOKBACK_MONTHS).alias(
        "is_recurrent"
    )
    totals = (
        compute_month_gaps(select_purchases(in_months(txns, None, last)))
        .groupBy("month", lookback_coverage_months(), is_recurrent)
        .agg(F.count("*").alias("pairs"), F.sum(F.octet_length("piid")).alias("bytes"))
    )
    is_current_month = F.col("ahead") == 0
    in_recurrent_set = is_current_month & F.col("is_recurrent")
    return (
        propagate_totals_forward(totals)
        .filter(F.col("month") <= last.index)
        .groupBy("month")
        .agg(
            sum_if(~is_current_month, "pairs").alias("lookback_cnt"),
            sum_if(is_current_month, "pairs").alias("all_cnt"),
            sum_if(in_recurrent_set, "pairs").alias("recur_cnt"),
            (F.sum("bytes") + sum_if(in_recurrent_set, "bytes")).alias("byte_cnt"),
        )
    )


def month_manifest(stored: DataFrame) -> DataFrame:
    """Compute monthly control totals of the stored table for load reconciliation."""
    return stored.groupBy("ym").agg(
        F.count("*").alias("txn_cnt"),
        F.count_distinct("buid").alias("business_cnt"),
        or_zero(F.sum("amt")).alias("amt_sum"),
        F.min("tdate").alias("first_tdate"),
        F.max("tdate").alias("last_tdate"),
    )
