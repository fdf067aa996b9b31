"""Named queries that look up transactions by business-customer pair, request or period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from regulars.jobs import reads
from regulars.operators import lookups, periods
from regulars.plans.defaults import AS_OF, new_store
from regulars.sources.parquet import read_table


def pair_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions for the requested business-customer pairs.

    Repeated requests don't produce duplicates. Rows with a null amount or date are included.
    """
    requests = read_table(spark, data_dir, "access_requests")
    return lookups.requested_transactions(read_table(spark, data_dir, "txns"), requests)


def pair_latest_page(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Return the first page of each lookup: the pair's latest transactions as of the request.

    There is one row per request and page position. Timestamp ties are broken by id.
    """
    requests = read_table(spark, data_dir, "access_requests")
    return lookups.latest_pages(
        read_table(spark, data_dir, "txns"), requests, page_size
    )


def pair_totals_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time transaction count and sum for each lookup.

    Returns one row per pair request, for auditing what a caller should have seen. A corrected
    transaction keeps its old values until the correction is received.
    """
    return lookups.totals_as_of(
        read_table(spark, data_dir, "txns"),
        read_table(spark, data_dir, "txn_feed"),
        read_table(spark, data_dir, "access_requests"),
    )


def frequent_pair_results(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Precompute and store results for the most frequent lookups, and report their hit rate.

    ``hit_share`` is cumulative from the most requested pair down, which helps size the cache.
    """
    store = new_store(spark)
    requests = read_table(spark, data_dir, "access_requests")
    reads.precompute_frequent_pairs(
        store, read_table(spark, data_dir, "txns"), requests, count
    )
    return reads.read_frequent_pairs(store)


def frequent_pair_hit_rate(
    spark: SparkSession, data_dir: str, count: int = 100, trailing_days: int = 7
) -> DataFrame:
    """Backtest the daily cache hit rate of a nightly ``frequent_pair_results`` refresh.

    Pairs are selected from earlier days only, so this estimates the production hit rate. The rate
    reported by ``frequent_pair_results`` has look-ahead bias.
    """
    requests = read_table(spark, data_dir, "access_requests")
    return lookups.daily_hit_rates(requests, count, trailing_days)


def period_extracts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Extract the transactions for the day, the month, the previous month and the trailing year.

    These are the inputs to the daily and monthly jobs. A row appears once for each
    ``period_name`` that it falls in.
    """
    return periods.period_extracts(read_table(spark, data_dir, "txns"), as_of)
