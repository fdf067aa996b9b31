"""Named queries that audit and profile the input data."""

from pyspark.sql import DataFrame, SparkSession

from regulars.functions.months import Month
from regulars.functions.parsing import filter_valid, parse_pairs
from regulars.operators import audits, delivery, sizing
from regulars.operators.ratios import with_ym
from regulars.plans.defaults import CURRENT_MONTH
from regulars.sources.parquet import read_table


def baseline_reconciliation(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Reconcile precomputed lookback files with the transactions and compare recurrent counts.

    Returns one row per business, counting the pairs found in both sources or only one, and the
    month's customers that each source classifies as recurrent.
    """
    pairs = filter_valid(parse_pairs(read_table(spark, data_dir, "lookback_lines")))
    return audits.reconcile_baseline(pairs, read_table(spark, data_dir, "txns"), month)


def saved_ratio_audit(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Compare the saved ratios for closed months with recomputed values.

    Each business-month is labeled ``match``, ``differs``, ``missing`` (not in the saved history)
    or ``orphan`` (no transactions).
    """
    saved = read_table(spark, data_dir, "saved_ratios")
    txns = read_table(spark, data_dir, "txns")
    return with_ym(audits.audit_saved_ratios(saved, txns, month))


def table_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with missing values or near-duplicate customer ids, by month.

    Both distort the ratio: rows without a date, business or customer are excluded, and a customer
    whose id has two spellings is counted twice.
    """
    return audits.quality_profile(read_table(spark, data_dir, "txns"))


def double_booked_purchases(
    spark: SparkSession, data_dir: str, within_s: int = 60
) -> DataFrame:
    """Find likely duplicate purchases with different ids, which upserts can't deduplicate.

    Each is returned alongside the preceding transaction with the same pair and amount.
    """
    return audits.find_duplicate_transactions(
        read_table(spark, data_dir, "txns"), within_s
    )


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected, new, resent and correction lines in each input file.

    Each valid line is compared with the previous valid line for its id, across all files.
    """
    return delivery.file_report(read_table(spark, data_dir, "txn_lines"))


def message_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, producer retries and offset gaps in each broker log.

    Redeliveries and retries don't affect ingestion; missing offsets may indicate lost transactions.
    """
    return delivery.offset_audit(read_table(spark, data_dir, "txn_messages"))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays to help decide how long a day or month stays open for late data.

    Returns one row per arrival date, with the median, 99th percentile and maximum delay in seconds.
    """
    return delivery.lateness_profile(read_table(spark, data_dir, "txn_feed"))


def volume_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, peak load and storage growth for capacity planning.

    Returns one row per purchase date. Sizes refer to uncompressed rows.
    """
    return sizing.daily_volume(read_table(spark, data_dir, "txns"))


def customer_set_sizing(
    spark: SparkSession, data_dir: str, last: Month = CURRENT_MONTH
) -> DataFrame:
    """Report the month-end sizes of the three customer sets across all businesses.

    ``byte_cnt`` is the total size of the customer ids in all three, for sizing a serving store.
    """
    return with_ym(sizing.set_sizes(read_table(spark, data_dir, "txns"), last))


def business_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all businesses by size to show data skew.

    ``cumulative_share`` is the fraction of all rows belonging to businesses up to that rank.
    """
    return sizing.business_sizes(read_table(spark, data_dir, "txns"))
