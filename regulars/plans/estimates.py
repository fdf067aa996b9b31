"""Named queries for approximate aggregations and predictive models."""

from pyspark.sql import DataFrame, SparkSession

from regulars.functions.months import Month
from regulars.jobs import summaries
from regulars.models import customer_return, forecast, projection, segments, smoothing
from regulars.operators import sketches
from regulars.operators.customer_sets import month_customers
from regulars.operators.history import live_ratios
from regulars.operators.ratios import with_ym
from regulars.plans.defaults import CURRENT_MONTH, PREVIOUS_MONTH, new_store
from regulars.sources.parquet import read_table


def approx_ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's monthly ratio from stored monthly sketches.

    A sketch contains no ids and uses at most 5 MB regardless of business size. Estimates for small
    sets are nearly exact.
    """
    store = new_store(spark)
    summaries.write_sketches(store, read_table(spark, data_dir, "txns"))
    return with_ym(summaries.estimate_ratios_from_sketches(store))


def approx_lookback_sizes(
    spark: SparkSession, data_dir: str, last: Month = CURRENT_MONTH
) -> DataFrame:
    """Estimate each business's distinct customer count for every trailing year.

    Twelve monthly sketches are merged, so customers active in several months are counted once.
    ``month_cnt`` is the number of those months with transactions.
    """
    return with_ym(
        sketches.lookback_size_estimates(read_table(spark, data_dir, "txns"), last)
    )


def lookback_membership_filter(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Check the month's customers against a compact probabilistic filter of the lookback set.

    ``maybe_recurrent`` has no false negatives and a false positive rate of about 0.1%.
    """
    store = new_store(spark)
    txns = read_table(spark, data_dir, "txns")
    summaries.write_lookback_filter(store, txns, month)
    return summaries.flag_with_lookback_filter(store, month_customers(txns, month))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per business for recurrent and non-recurrent customers.

    The median, 90th and 99th percentiles are observed amounts, with a rank error of at most 0.05%.
    """
    return sketches.amount_quantiles(read_table(spark, data_dir, "txns"))


def sampled_network_ratio(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Estimate the network-wide monthly ratio from a sample of customers.

    Customers are sampled with their full history, as row-level sampling would miss repeat visits.
    """
    return with_ym(
        sketches.sampled_network_ratio(read_table(spark, data_dir, "txns"), one_in)
    )


def project_recurrent_base(
    spark: SparkSession, data_dir: str, start: Month = CURRENT_MONTH
) -> DataFrame:
    """Project each business's expected recurrent customers over the next year.

    The projection covers existing customers only and uses network-wide return rates from the
    past year.
    """
    return with_ym(
        projection.project_known_customers(read_table(spark, data_dir, "txns"), start)
    )


def predict_customer_return(
    spark: SparkSession, data_dir: str, holdout_month: Month = PREVIOUS_MONTH
) -> DataFrame:
    """Return each known customer's predicted purchase probability and outcome in a holdout month.

    The model is trained only on earlier months and is saved so that it can score later ones.
    """
    store = new_store(spark)
    txns = read_table(spark, data_dir, "txns")
    customer_return.fit(txns, before=holdout_month).save(store)
    return customer_return.score(
        customer_return.ReturnModel.load(store), txns, holdout_month
    )


def forecast_ratio(
    spark: SparkSession, data_dir: str, holdout_month: Month = PREVIOUS_MONTH
) -> DataFrame:
    """Return each business's forecast and actual ratio for a holdout month.

    The forecast uses only earlier months. ``actual_rcr`` is null if the business had no customers.
    """
    return forecast.forecast_ratios(read_table(spark, data_dir, "txns"), holdout_month)


def smoothed_ratio(
    spark: SparkSession, data_dir: str, month: Month = PREVIOUS_MONTH
) -> DataFrame:
    """Apply empirical Bayes smoothing to the month's ratios.

    Ratios based on few customers are noisy. The beta prior adds pseudo-counts, with its strength
    estimated from the variance across all businesses.
    """
    counts = live_ratios(read_table(spark, data_dir, "txns"), month)
    return smoothing.smooth_ratios(counts.select("buid", "all_cnt", "recur_cnt"))


def cluster_business_profiles(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Cluster businesses into four segments, such as high-retention, one-time-visit or seasonal.

    The features are the shares of recurrent customers, repeat buyers and active months in the
    past year. Segment numbers are arbitrary labels.
    """
    profiles = segments.build_business_profiles(
        read_table(spark, data_dir, "txns"), month
    )
    return segments.segment_businesses(profiles)
