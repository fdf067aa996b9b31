"""Named queries on customer sets and customer behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.months import Month, month_text
from regulars.operators import customer_sets as sets
from regulars.operators import overlap, retention
from regulars.operators.activity import select_purchases, trailing_counts
from regulars.operators.ratios import with_ym
from regulars.plans.defaults import CURRENT_MONTH, PREVIOUS_MONTH
from regulars.schemas import PAIR
from regulars.sources.parquet import read_table


def active_businesses(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Return the set sizes and live ratio for each business with a transaction in ``month``.

    These are the values that the month-end close would save if it ran now.
    """
    return sets.month_ratios(
        sets.compute_memberships(read_table(spark, data_dir, "txns"), month)
    )


def lookback_customers(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Return each business's customers from the past year, with their last purchase month.

    There is one row per pair. The month's customers are checked against this set for recurrence.
    """
    pairs = sets.lookback_customers(read_table(spark, data_dir, "txns"), month)
    return pairs.select(*PAIR, month_text(F.col("last_month")).alias("last_ym"))


def recurrent_customers(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Return the month's customers who also purchased from the same business in the past year.

    These are the pairs counted in ``recur_cnt``; ``new_customers`` returns the rest.
    """
    return sets.recurrent_customers(read_table(spark, data_dir, "txns"), month)


def new_customers(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Return the month's first-time customers and those reactivated after more than a year.

    Each pair includes its first purchase of the month and its previous purchase, if any.
    """
    return sets.new_customers(read_table(spark, data_dir, "txns"), month)


def top_recurrent_customers(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH, count: int = 10
) -> DataFrame:
    """Return the top ``count`` recurrent customers per business for ``month``.

    Customers are ranked by active months in the lookback, then by transaction count, then by id.
    """
    return sets.most_faithful(read_table(spark, data_dir, "txns"), month, count)


def customer_set_arrays(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Collect the month's customers and recurrent customers into arrays, one row per business.

    The arrays are sorted and unbounded, so row size grows with the business. Prefer
    ``customer_set_shards`` when a business can have millions of customers.
    """
    customers = sets.month_set(
        sets.compute_memberships(read_table(spark, data_dir, "txns"), month)
    )
    return sets.set_arrays(customers, "buid")


def customer_set_shards(
    spark: SparkSession,
    data_dir: str,
    month: Month = CURRENT_MONTH,
    shard_size: int = 500,
) -> DataFrame:
    """Split the month's customer sets into bounded shards for stores that limit record size.

    Returns one row per business and shard. Customers are assigned by ``crc32(piid) % shard_cnt``.
    """
    customers = sets.month_set(
        sets.compute_memberships(read_table(spark, data_dir, "txns"), month)
    )
    return sets.set_shards(customers, shard_size)


def customer_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing-year activity for each business, customer and purchase month.

    Rows include the lookback's transaction and active month counts, so any definition of
    "recurrent" can be expressed as a filter on this table.
    """
    return with_ym(
        trailing_counts(select_purchases(read_table(spark, data_dir, "txns")))
    )


def lookback_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month intervals during which each customer is in a business's lookback set.

    An interval starts the month after a purchase and ends a year after the last purchase that
    extends it. This represents every month's lookback set in far fewer rows.
    """
    return sets.lookback_spans(read_table(spark, data_dir, "txns"))


def customer_flows(
    spark: SparkSession, data_dir: str, last: Month = CURRENT_MONTH
) -> DataFrame:
    """Count first-time, retained, returning, reactivated and lapsing customers by month.

    Retained customers purchased in the previous month, returning ones within the year and
    reactivated ones before that. Lapsing ones last purchased a year ago and now leave the lookback.
    """
    return with_ym(retention.customer_flows(read_table(spark, data_dir, "txns"), last))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month.

    Returns one row per business, cohort month and cohort age with at least one purchase.
    """
    return retention.cohort_retention(read_table(spark, data_dir, "txns"))


def repeat_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of days between customer visits for each business.

    A visit is a day with a purchase. ``over_year_cnt`` counts gaps longer than 365 days, which
    shows how much a one-year lookback misses.
    """
    return retention.repeat_intervals(read_table(spark, data_dir, "txns"))


def return_time_curve(
    spark: SparkSession, data_dir: str, last: Month = PREVIOUS_MONTH
) -> DataFrame:
    """Estimate time to return for first-time customers, accounting for right censoring.

    Returns one row per business and observed return time in months, with the Kaplan-Meier
    estimate of the cumulative return rate.
    """
    return retention.return_curve(read_table(spark, data_dir, "txns"), last)


def shared_customer_pairs(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Compute the pairwise overlap between businesses' lookback sets.

    Returns one row per pair of businesses sharing a customer, with their Jaccard similarity.
    Output grows quadratically with the number of businesses per card, so use this only on small
    tables. Use ``business_groups`` for a full network.
    """
    lookback_pairs = sets.lookback_customers(read_table(spark, data_dir, "txns"), month)
    return overlap.shared_customers(lookback_pairs)


def business_groups(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH, one_in: int = 50
) -> DataFrame:
    """Group businesses into connected components based on shared customers.

    Two businesses are linked if they share at least two customers and have a Jaccard similarity of
    at least ``1 / one_in``. Each group is identified by its minimum business id.
    """
    lookback_pairs = sets.lookback_customers(read_table(spark, data_dir, "txns"), month)
    return overlap.business_groups(lookback_pairs, one_in)
