"""Named queries that run the daily and monthly jobs and return their stored output."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.months import Month
from regulars.jobs import baseline, closing, open_month
from regulars.operators.customer_sets import lookback_changes
from regulars.plans.defaults import (
    AS_OF,
    CURRENT_MONTH,
    HISTORY_START,
    PREVIOUS_MONTH,
    new_store,
)
from regulars.schemas import PAIR
from regulars.session import scratch_folder
from regulars.sources.parquet import read_table
from regulars.sources.replay import write_text_files
from regulars.sources.text_files import read_lines
from regulars.storage.tables import CLOSED_RATIOS, LOOKBACK_SET, MONTH_SET

FIRST_FEED_DAY = AS_OF + timedelta(days=1)


def export_lookback_baseline(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Export the known-customer files that bootstrap a new system, and read their lines back.

    Returns one ``buid|piid`` line per lookback pair. Pairs that can't be serialized in this format
    are quarantined.
    """
    folder = f"{scratch_folder(spark)}/known"
    baseline.export_baseline(read_table(spark, data_dir, "txns"), folder, month)
    return read_lines(spark, folder).select("raw_line")


def bootstrap_customer_sets(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Initialize the three customer sets from prepared files and the transactions.

    Returns one row per set and member: ``lpi`` is the lookback set loaded from the files,
    ``all_pi`` the month-to-date customers, and ``recur_pi`` their intersection.
    """
    store = new_store(spark)
    txns = read_table(spark, data_dir, "txns")
    folder = write_text_files(read_table(spark, data_dir, "lookback_lines"))
    open_month.bootstrap(store, txns, folder, month, line_end="\n")

    def with_set_name(set_name: str, pairs: DataFrame) -> DataFrame:
        return pairs.select(F.lit(set_name).alias("set_name"), "ym", *PAIR)

    customers = store.read(MONTH_SET)
    return (
        with_set_name("lpi", store.read(LOOKBACK_SET))
        .union(with_set_name("all_pi", customers))
        .union(with_set_name("recur_pi", customers.filter("is_recurrent")))
    )


def daily_set_update(
    spark: SparkSession, data_dir: str, day: date = AS_OF
) -> DataFrame:
    """Add one day's customers to the sets as of the end of the previous day.

    Returns the month's set, with ``is_added`` flagging the members added that day.
    """
    store = new_store(spark)
    txns = read_table(spark, data_dir, "txns")
    open_month.rebuild_sets(store, txns.filter(F.to_date("tdate") < day), Month.of(day))
    open_month.add_day(store, txns, day)
    is_added = F.isnotnull("added_on").alias("is_added")
    return store.read(MONTH_SET).select(*PAIR, "is_recurrent", is_added)


def daily_update_from_batch(
    spark: SparkSession, data_dir: str, day: date = FIRST_FEED_DAY
) -> DataFrame:
    """Add the feed rows received on one day to the sets, and report the growth of each set.

    Returns one row per business, with both set sizes before and after. The batch's dates and ids
    aren't checked; validating them is the caller's responsibility.
    """
    store = new_store(spark)
    feed = read_table(spark, data_dir, "txn_feed")
    open_month.rebuild_sets(store, read_table(spark, data_dir, "txns"), Month.of(day))
    open_month.add_batch(store, feed.filter(F.to_date("received_at") == day), day)
    return open_month.get_daily_growth(store, day)


def roll_lookback_forward(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Advance the stored lookback set by one month, and return the membership changes.

    Each pair in either set is ``entered``, ``expired`` or ``kept``, with its last purchase month.
    The incremental update reads one month of transactions, whereas a rebuild would read twelve.
    """
    store = new_store(spark)
    txns = read_table(spark, data_dir, "txns")
    open_month.roll_lookback(store, txns, month - 1)
    previous_lookback = store.read(LOOKBACK_SET)
    open_month.roll_lookback(store, txns, month)
    return lookback_changes(previous_lookback, store.read(LOOKBACK_SET))


def close_month(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Save the completed month's ratios, rebuild the sets for the new month, and summarize both.

    Returns one row per business in the new month or its lookback. ``closed_rcr`` is null for a
    business with no activity in the completed month.
    """
    store = new_store(spark)
    txns = read_table(spark, data_dir, "txns")
    closing.close_month(store, txns, as_of)
    return closing.get_close_summary(store)


def save_closed_ratios(
    spark: SparkSession, data_dir: str, month: Month = PREVIOUS_MONTH
) -> DataFrame:
    """Upsert one completed month into an imported history, leaving other entries unchanged.

    Returns the full history, with each entry marked ``inserted``, ``replaced`` or ``kept``.
    Imported values that can't be parsed are returned as null.
    """
    store = new_store(spark)
    closing.import_history(store, read_table(spark, data_dir, "saved_ratios"))
    closing.save_month(store, read_table(spark, data_dir, "txns"), month)
    return closing.get_history_changes(store)


def backfill_month_closes(
    spark: SparkSession,
    data_dir: str,
    first: Month = HISTORY_START,
    last: Month = PREVIOUS_MONTH,
) -> DataFrame:
    """Backfill the monthly closes from ``first`` to ``last``, and return the stored history.

    Returns one row per closed month and business with a transaction in that month, with the three
    set sizes. The ratio is 0 if no transaction has a customer id.
    """
    store = new_store(spark)
    closing.close_months(store, read_table(spark, data_dir, "txns"), first, last)
    history = store.read(CLOSED_RATIOS)
    return history.select("buid", "ym", "lookback_cnt", "all_cnt", "recur_cnt", "rcr")
