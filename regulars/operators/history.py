"""Parse saved ratio histories, merge in the live month, and format them as text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.months import Month, month_text
from regulars.functions.parsing import filter_valid, parse_month_label, parse_ratio
from regulars.operators.customer_sets import (
    active_businesses,
    compute_memberships,
    month_ratios,
)


def parse_saved(saved: DataFrame) -> DataFrame:
    """Parse text entries, adding ``month``, ``rcr`` and a rejection ``reason`` (null if valid)."""
    parsed_cols = {
        "month": parse_month_label(F.col("month_label")),
        "rcr": parse_ratio(F.col("ratio_text")),
    }
    reason = F.when(F.isnull("month"), "bad_label").when(F.isnull("rcr"), "bad_ratio")
    return saved.withColumns(parsed_cols).withColumn("reason", reason)


def live_ratios(txns: DataFrame, month: Month) -> DataFrame:
    """Compute the counts and ratio for each business with customers in the month."""
    ratios = month_ratios(compute_memberships(txns, month)).filter(F.col("all_cnt") > 0)
    return ratios.withColumn("month", F.lit(month.index))


def merge_history(
    saved: DataFrame, live: DataFrame, prefer_saved: bool = False, value: str = "rcr"
) -> DataFrame:
    """Merge saved and live entries into one series per business, numbered by month in ``pos``.

    If both contain a month, the live entry takes precedence unless ``prefer_saved`` is set. A
    business has at most two entries per month, which bounds the size of its window partition.
    """
    entries = saved.select(
        "buid", "month", value, F.lit("saved").alias("origin")
    ).union(live.select("buid", "month", value, F.lit("live")))
    is_lower_priority = F.col("origin") == ("live" if prefer_saved else "saved")
    month_window = Window.partitionBy("buid").orderBy("month")
    prev_month = F.lag("month").over(month_window.orderBy("month", is_lower_priority))
    return (
        entries.withColumn("is_shadowed", prev_month.eqNullSafe(F.col("month")))
        .filter(~F.col("is_shadowed"))
        .select(
            "buid",
            "month",
            value,
            "origin",
            F.row_number().over(month_window).alias("pos"),
        )
    )


def _format_ratio() -> Column:
    """Format ``recur_cnt / all_cnt`` to four places. Decimal division keeps rounding ties exact."""
    ratio = F.col("recur_cnt").cast("decimal(19,0)") / F.col("all_cnt").cast(
        "decimal(19,0)"
    )
    return ratio.cast("decimal(5,4)").cast("string")


def _format_saved_ratio() -> Column:
    """Format a valid ``ratio_text`` to four places. Tiny values may have arbitrary exponents."""
    ratio_text = F.when(F.col("rcr") < 1e-5, "0").otherwise(F.col("ratio_text"))
    return ratio_text.try_cast("decimal(5,4)").cast("string")


def ratio_report(
    txns: DataFrame, saved: DataFrame, month: Month, limit: int
) -> DataFrame:
    """Format the current ratio and history of the month's first ``limit`` active businesses."""
    businesses = active_businesses(txns, month).orderBy("buid").limit(limit)
    is_selected = F.col("buid").isin([row.buid for row in businesses.collect()])
    counts = month_ratios(compute_memberships(txns.filter(is_selected), month))
    return format_ratio_report(counts, saved.filter(is_selected), month)


def format_ratio_report(counts: DataFrame, saved: DataFrame, month: Month) -> DataFrame:
    """Format the current ratio and history of each business in the month's ``counts``."""
    current = counts.select(
        "buid",
        F.lit(month.index).alias("month"),
        F.when(F.col("all_cnt") > 0, _format_ratio()).alias("text"),
    )
    saved_ratios = filter_valid(parse_saved(saved)).withColumn(
        "text", _format_saved_ratio()
    )
    entry = F.concat(month_text(F.col("month")), F.lit("="), "text")
    histories = (
        merge_history(
            saved_ratios, current.filter(F.col("text").isNotNull()), value="text"
        )
        .groupBy("buid")
        .agg(
            F.array_join(F.sort_array(F.collect_list(entry)), ", ").alias(
                "history_text"
            )
        )
    )
    return (
        current.select("buid", F.col("text").alias("current_text"))
        .join(histories, "buid", "left")
        .fillna({"current_text": "0.0000", "history_text": ""})
        .orderBy("buid")
    )
