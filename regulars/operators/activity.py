"""Aggregate transactions to one row per customer, business and month, the basis of every ratio.

All variants use map-side partial aggregation and partition by both customer and business.
The data shuffled for each pair is bounded by the date range, so neither a high-volume business
nor a placeholder card ID with a third of all rows causes task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regulars.functions.columns import (
    all_not_null,
    bit_mask,
    or_false,
    or_zero,
    shift_right_unsigned,
)
from regulars.functions.months import LOOKBACK_MONTHS, month_index
from regulars.schemas import PAIR

MAX_PACKED_LOOKBACK = 32


def select_business_rows(txns_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``buid``, ``piid`` (nullable) and ``month`` from rows with a date and a business."""
    valid_df = txns_df.filter(all_not_null("tdate", "buid"))
    return valid_df.select(*PAIR, month_index("tdate").alias("month"), *extra_cols)


def select_purchases(txns_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``buid``, ``piid`` and ``month`` where all are non-null, regardless of amount."""
    return select_business_rows(txns_df.filter(all_not_null("piid")), *extra_cols)


def active_months(
    rows: DataFrame, keys: Sequence[str] = PAIR, lookback: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Return the distinct ``keys`` and ``month`` of ``rows``, with their lookback activity.

    ``earlier`` is a bitmap of the lookback months with a purchase, with the oldest month in the
    least significant bit. ``is_recurrent`` is true if any bit is set.

    Months are bucketed into blocks that fit in one 64-bit word together with the lookback of their
    first month. A customer's history in a block is then a single ``bit_or``: one shuffle of eight
    bytes per key, with no sort and no self-join.
    """
    if not 1 <= lookback <= MAX_PACKED_LOOKBACK:
        raise ValueError(f"lookback must be from 1 to {MAX_PACKED_LOOKBACK} months")
    block_months = 64 - lookback
    block_start = F.col("month") - F.pmod("month", F.lit(block_months))
    bitmaps_df = (
        rows.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(block_months))))
        .withColumn("block", block_start + F.col("ahead"))
        .filter(F.col("month") >= F.col("block") - lookback)
        .groupBy(*keys, "block")
        .agg(
            F.bit_or(bit_mask(F.col("month") - F.col("block") + lookback)).alias("word")
        )
    )
    offset = F.col("offset")
    lookback_bits = shift_right_unsigned(F.col("word"), offset).bitwiseAND(
        (1 << lookback) - 1
    )
    return (
        bitmaps_df.filter(F.shiftrightunsigned("word", lookback) != 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(block_months - 1))))
        .filter(F.bit_get("word", offset + lookback) == 1)
        .select(
            *keys,
            (F.col("block") + offset).alias("month"),
            lookback_bits.alias("earlier"),
            (lookback_bits != 0).alias("is_recurrent"),
        )
    )


def collect_sorted_per_pair(rows: DataFrame, column: str) -> DataFrame:
    """Return one row per pair, with the sorted distinct ``values`` of a calendar column."""
    # Spark sorts by grouping key for collect aggregates; a leading hash avoids comparing IDs.
    grouped = rows.groupBy(F.xxhash64(*PAIR).alias("pair_hash"), *PAIR)
    return grouped.agg(F.sort_array(F.collect_set(column)).alias("values")).drop(
        "pair_hash"
    )


def compute_month_gaps(rows: DataFrame) -> DataFrame:
    """Return each pair's distinct purchase months, with ``first_month`` and the gaps between them.

    ``gap_before`` and ``gap_after`` count the months since the pair's previous purchase month and
    until its next one. They are null if no such month exists.
    """
    month, position = F.col("month"), F.col("place")
    return (
        collect_sorted_per_pair(rows, "month")
        .select(*PAIR, "values", F.posexplode("values").alias("place", "month"))
        .select(
            *PAIR,
            "month",
            F.get("values", 0).alias("first_month"),
            (month - F.get("values", position - 1)).alias("gap_before"),
            (F.get("values", position + 1) - month).alias("gap_after"),
        )
    )


def lookback_coverage_months() -> Column:
    """Return the number of months a purchase month remains the latest in the pair's lookback.

    These intervals don't overlap, so summing over them counts each known customer once.
    """
    return F.least("gap_after", F.lit(LOOKBACK_MONTHS)).alias("reach")


def propagate_totals_forward(totals_df: DataFrame) -> DataFrame:
    """Explode totals over their month and the next ``reach`` months, with offset ``ahead``."""
    exploded_df = totals_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), "reach"))
    )
    return exploded_df.withColumn("month", F.col("month") + F.col("ahead"))


def pair_month_window() -> WindowSpec:
    """Return a per-pair window ordered by ``month``. Requires one row per pair and month."""
    return Window.partitionBy("piid", "buid").orderBy("month")


def monthly_totals(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``txn_cnt``, ``extra_aggs`` and ``is_recurrent`` per pair and month."""
    gap = F.col("month") - F.lag("month").over(pair_month_window())
    monthly_df = rows.groupBy(*PAIR, "month").agg(
        F.count("*").alias("txn_cnt"), *extra_aggs
    )
    return monthly_df.withColumn("is_recurrent", or_false(gap <= LOOKBACK_MONTHS))


def trailing_counts(
    rows: DataFrame, min_prior_txns: int = 1, lookback: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Count transactions per pair and month, plus transactions and active months in the lookback.

    ``is_recurrent`` is true if the lookback has at least ``min_prior_txns`` transactions.
    """
    lookback_window = pair_month_window().rangeBetween(-lookback, -1)
    prior_counts = {
        "prior_txn_cnt": or_zero(F.sum("txn_cnt").over(lookback_window)),
        "prior_month_cnt": F.count("*").over(lookback_window).cast("int"),
    }
    monthly_df = rows.groupBy(*PAIR, "month").agg(F.count("*").alias("txn_cnt"))
    return monthly_df.withColumns(prior_counts).withColumn(
        "is_recurrent", F.col("prior_txn_cnt") >= min_prior_txns
    )
