"""Named queries on the recurrent customer ratio."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from regulars.functions.months import Month
from regulars.functions.parsing import filter_valid
from regulars.jobs import closing, reads
from regulars.operators import history, lookups, ratios, trends
from regulars.operators.periods import in_months
from regulars.operators.ratios import with_ym
from regulars.plans.defaults import AS_OF, CURRENT_MONTH, HISTORY_START, new_store
from regulars.sources.parquet import read_table


def ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's monthly recurrent customer ratio over the full history.

    Returns one row per business and active month, with the customer count ``all_cnt``, the
    recurrent customer count ``recur_cnt`` and the ratio ``rcr``.
    """
    return with_ym(ratios.ratio_series(read_table(spark, data_dir, "txns")))


def ratio_series_min_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly ratio, requiring two lookback transactions to count as recurrent.

    Both may fall in the same month. The ratio never exceeds the one from ``ratio_series``.
    """
    return with_ym(
        ratios.ratio_series(read_table(spark, data_dir, "txns"), min_prior=2)
    )


def ratio_series_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with multiple transactions in a month's lookback, active that month or not.

    ``recur_cnt`` counts them among the ``known_cnt`` lookback customers. This measures the repeat
    customer base, whereas ``ratio_series`` measures the recurrent share of the month's customers.
    """
    return with_ym(ratios.known_customer_series(read_table(spark, data_dir, "txns")))


def ratio_by_lookback_length(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (1, 3, 6, 12, 24)
) -> DataFrame:
    """Compute the monthly ratio for several lookback lengths, by default one month to two years.

    Returns one row per business, month and length, to show sensitivity to the lookback length.
    """
    return with_ym(
        ratios.ratio_by_lookback_length(read_table(spark, data_dir, "txns"), lengths)
    )


def month_to_date_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-to-date ratio by day.

    Returns one row per business and purchase date, with cumulative and incremental customer
    counts. The last row of each month gives the monthly ratio.
    """
    return ratios.month_to_date(read_table(spark, data_dir, "txns"))


def network_ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly recurrence across all businesses.

    ``pooled_rcr`` weights businesses by customer count, while ``mean_rcr`` is unweighted.
    ``known_customer_cnt`` counts the cards used at any business during the lookback.
    """
    return with_ym(ratios.network_series(read_table(spark, data_dir, "txns")))


def recurrent_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recurrent customers' share of each business's monthly transactions and revenue.

    Revenue is net of refunds. ``spend_share`` is null unless net revenue is positive.
    """
    return with_ym(ratios.spend_share(read_table(spark, data_dir, "txns")))


def ratio_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly ratio with the business's earlier ratios and flag anomalies.

    ``alert`` is ``drop`` or ``rise`` when the ratio is more than three standard errors from the
    trailing-year ratio.
    """
    return with_ym(
        trends.trend_alerts(ratios.ratio_series(read_table(spark, data_dir, "txns")))
    )


def ratio_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each monthly ratio against businesses of similar size.

    Peers are grouped by month and by the number of digits in their customer count. Each row has
    the share of peers with a lower ratio and the peer median.
    """
    return with_ym(
        trends.peer_ranks(ratios.ratio_series(read_table(spark, data_dir, "txns")))
    )


def current_ratio_lookup(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Return the month's counts and ratio per requested business, or zeros if inactive or unknown.

    This processes all logged ratio requests in one pass; ``jobs.reads`` serves individual requests
    from stored counts.
    """
    requested = lookups.requested_businesses(
        read_table(spark, data_dir, "access_requests")
    )
    return lookups.current_ratios(read_table(spark, data_dir, "txns"), requested, month)


def ratio_chart_points(
    spark: SparkSession,
    data_dir: str,
    first: Month = HISTORY_START,
    last: Month = CURRENT_MONTH,
) -> DataFrame:
    """Return one chart point per month for each business whose ratio was requested.

    Months without customers have a null ratio, so that charts can distinguish gaps from zeros.
    """
    requested = lookups.requested_businesses(
        read_table(spark, data_dir, "access_requests")
    )
    return with_ym(
        ratios.chart_points(read_table(spark, data_dir, "txns"), requested, first, last)
    )


def ratio_history_map(
    spark: SparkSession, data_dir: str, last: Month = CURRENT_MONTH
) -> DataFrame:
    """Return each business's full history as a map from month label to ratio.

    Labels are unpadded (``2021-9``), as serving stores expect. They don't sort chronologically, so
    ``latest_label`` identifies the most recent month.
    """
    txns = in_months(read_table(spark, data_dir, "txns"), None, last)
    return ratios.history_maps(ratios.ratio_series(txns))


def ratio_history_merge(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Merge each business's valid saved ratios with its live ratio, numbered chronologically.

    ``origin`` is ``saved`` or ``live``; the live ratio replaces a provisional entry for its month.
    Unparseable entries are quarantined.
    """
    saved = read_table(spark, data_dir, "saved_ratios")
    closing.quarantine_invalid_ratios(new_store(spark), saved)
    live = history.live_ratios(read_table(spark, data_dir, "txns"), month)
    return with_ym(
        history.merge_history(filter_valid(history.parse_saved(saved)), live)
    )


def ratio_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, businesses: int = 5
) -> DataFrame:
    """Print and return a text report for the first few businesses active in the ``as_of`` month.

    The report shows the current ratio and the ratio history to four decimal places.
    """
    txns = read_table(spark, data_dir, "txns")
    saved = read_table(spark, data_dir, "saved_ratios")
    return reads.print_report(
        history.ratio_report(txns, saved, Month.of(as_of), businesses)
    )
