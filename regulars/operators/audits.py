"""Reconciliation and data quality checks for stored sets, saved ratios and transactions."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null, any_true, or_zero
from regulars.functions.months import UNDATED, Month, month_index, month_text
from regulars.functions.parsing import filter_valid
from regulars.functions.times import seconds_interval
from regulars.operators import skew
from regulars.operators.activity import select_purchases
from regulars.operators.history import parse_saved
from regulars.operators.keys import semi_join_by_keys
from regulars.operators.periods import in_months
from regulars.operators.ratios import closing_ratios
from regulars.operators.versions import apply_feed
from regulars.schemas import PAIR, TXN_COLUMNS, TXN_VALUES
from regulars.session import materialize


def audit_set_drift(
    txns_df: DataFrame, feed_df: DataFrame, first_month: Month
) -> DataFrame:
    """Find drift between append-only sets, updated with same-day rows, and the expected sets.

    A ``stale`` member was invalidated by a correction; a ``missing`` one arrived too late for its
    transaction date.
    """
    same_day_df = feed_df.filter(
        all_not_null("id") & (F.to_date("tdate") == F.to_date("received_at"))
    )
    append_only_df = txns_df.select(*TXN_COLUMNS).union(
        same_day_df.select(*TXN_COLUMNS)
    )
    combined_df = append_only_df.withColumn("is_true", F.lit(False)).unionByName(
        apply_feed(txns_df, feed_df).withColumn("is_true", F.lit(True))
    )
    finding = F.when(F.col("is_true"), "missing").otherwise("stale")
    return (
        select_purchases(in_months(combined_df, first_month, None), "is_true")
        .groupBy("month", *PAIR)
        .agg(
            any_true("is_true").alias("is_true"),
            any_true(~F.col("is_true")).alias("is_held"),
        )
        .filter(F.col("is_true") != F.col("is_held"))
        .select("month", *PAIR, finding.alias("finding"))
    )


def reconcile_baseline(
    baseline_df: DataFrame, txns_df: DataFrame, month: Month
) -> DataFrame:
    """Count the overlap per business between precomputed lookback pairs and those in the table."""
    combined_df = select_purchases(
        in_months(txns_df, month.lookback_start, month)
    ).unionByName(baseline_df.select(*PAIR), allowMissingColumns=True)
    in_file = F.col("in_file")
    in_table = F.col("in_table")
    in_month = F.col("in_month")
    return (
        combined_df.groupBy(*PAIR)
        .agg(
            any_true(F.isnull("month")).alias("in_file"),
            any_true(F.col("month") < month.index).alias("in_table"),
            any_true(F.col("month") == month.index).alias("in_month"),
        )
        .filter(in_file | in_table)
        .groupBy("buid")
        .agg(
            F.count_if(in_file & in_table).alias("both_cnt"),
            F.count_if(~in_table).alias("file_only_cnt"),
            F.count_if(~in_file).alias("table_only_cnt"),
            F.count_if(in_month & in_file).alias("file_recur_cnt"),
            F.count_if(in_month & in_table).alias("table_recur_cnt"),
        )
    )


def audit_saved_ratios(
    saved_df: DataFrame, txns_df: DataFrame, open_month: Month, tolerance: float = 1e-6
) -> DataFrame:
    """Compare saved and recomputed ratios for closed months, adding a ``finding`` to each row."""
    valid_saved_df = filter_valid(parse_saved(saved_df)).filter(
        F.col("month") < open_month.index
    )
    computed_df = closing_ratios(in_months(txns_df, None, open_month - 1))
    joined_df = valid_saved_df.select(
        "buid", "month", F.col("rcr").alias("saved_rcr")
    ).join(
        computed_df.select("buid", "month", F.col("rcr").alias("computed_rcr")),
        ["buid", "month"],
        "full",
    )
    finding = (
        F.when(F.isnull("saved_rcr"), "missing")
        .when(F.isnull("computed_rcr"), "orphan")
        .when(F.abs(F.col("saved_rcr") - F.col("computed_rcr")) <= tolerance, "match")
        .otherwise("differs")
    )
    return joined_df.withColumn("finding", finding)


def quality_profile(txns_df: DataFrame) -> DataFrame:
    """Count rows with missing values and rows with near-duplicate customer IDs per month.

    IDs are near-duplicates if they differ only in ASCII case or leading and trailing spaces. They
    cause one customer to be counted as two, which lowers the ratio.
    """
    trimmed_id = F.trim("piid")
    is_ascii = F.length(trimmed_id) == F.octet_length(trimmed_id)
    normalized_id = F.when(is_ascii, F.lower(trimmed_id)).otherwise(
        F.translate(trimmed_id, string.ascii_uppercase, string.ascii_lowercase)
    )
    variant_counts_df = (
        txns_df.select("piid").distinct().groupBy(normalized_id.alias("folded")).count()
    )
    ambiguous_ids_df = materialize(variant_counts_df.filter(F.col("count") > 1))

    normalized_df = txns_df.withColumns(
        {"month": month_index("tdate"), "folded": normalized_id}
    )
    ambiguous_by_month = semi_join_by_keys(
        normalized_df, ambiguous_ids_df, ["folded"], "id"
    ).groupBy("month")
    conditions = {
        "txn_cnt": F.lit(True),
        "null_amt_cnt": F.isnull("amt"),
        "null_buid_cnt": F.isnull("buid"),
        "null_piid_cnt": F.isnull("piid"),
        "unusable_cnt": ~all_not_null("tdate", *PAIR),
    }
    return (
        normalized_df.groupBy("month")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .unionByName(
            ambiguous_by_month.agg(F.count("*").alias("lookalike_cnt")),
            allowMissingColumns=True,
        )
        .groupBy(F.coalesce(month_text(F.col("month")), F.lit(UNDATED)).alias("ym"))
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in [*conditions, "lookalike_cnt"]
            )
        )
    )


def find_duplicate_transactions(txns_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find transactions at most ``max_gap_seconds`` after one with the same pair and amount."""
    valid_df = txns_df.filter(all_not_null(*TXN_VALUES)).select(*TXN_COLUMNS)
    scans = {"before": skew.previous(F.struct("id", "tdate"))}
    return (
        skew.scan_groups(valid_df, ["piid", "buid", "amt"], ["tdate", "id"], scans)
        .filter(
            F.col("tdate") - F.col("before.tdate") <= seconds_interval(max_gap_seconds)
        )
        .select(
            *TXN_COLUMNS,
            F.col("before.id").alias("previous_id"),
            F.col("before.tdate").alias("previous_tdate"),
        )
    )
