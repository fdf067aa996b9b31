"""Compare a business's ratio series with its own history and with its peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.months import LOOKBACK_MONTHS
from regulars.operators.skew import salted_join
from regulars.session import materialize


def trend_alerts(series: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Add the prior-month and prior-year ratios, a trailing-year baseline and an ``alert``.

    The alert models the month's recurrent count as binomial at the baseline rate, so a small
    business needs a larger deviation to trigger it than a large one.
    """
    month_window = Window.partitionBy("buid").orderBy("month")
    lookback_window = month_window.rangeBetween(-LOOKBACK_MONTHS, -1)
    baseline = F.col("norm_rcr")
    std_error = F.sqrt(baseline * (1 - baseline) / F.col("all_cnt"))
    z_score = F.round(F.try_divide(F.col("rcr") - baseline, std_error), 6)
    comparisons = {
        "prev_month_rcr": F.max("rcr").over(month_window.rangeBetween(-1, -1)),
        "prev_year_rcr": F.max("rcr").over(month_window.rangeBetween(-12, -12)),
        "norm_rcr": F.sum("recur_cnt").over(lookback_window)
        / F.sum("all_cnt").over(lookback_window),
    }
    alert = (
        F.when(z_score < -z_threshold, "drop")
        .when(z_score > z_threshold, "rise")
        .otherwise("none")
    )
    return series.withColumns(comparisons).withColumn("alert", alert)


def peer_ranks(series: DataFrame) -> DataFrame:
    """Rank each ratio within its month and size band (the number of digits in the customer count).

    Most businesses are small and fall into one band. To avoid sorting that skewed partition, ranks
    are computed over its distinct ratios, which are few when counts are small.
    """
    size_band = F.length(F.col("all_cnt").cast("string")).alias("size_band")
    ratios = materialize(series.select("buid", "month", "rcr", size_band))
    join_keys = ["month", "size_band", "rcr"]
    peer_window = Window.partitionBy("month", "size_band")
    cumulative_cnt = F.col("up_to")
    peer_cnt = F.col("peer_cnt")

    def min_ratio_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("rcr"))).over(peer_window)

    median = (
        min_ratio_where(2 * cumulative_cnt >= peer_cnt)
        + min_ratio_where(2 * cumulative_cnt > peer_cnt)
    ) / 2
    peer_stats = (
        ratios.groupBy(*join_keys)
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(peer_window.orderBy("rcr")),
                "peer_cnt": F.sum("count").over(peer_window),
            }
        )
        .select(
            *join_keys,
            "peer_cnt",
            ((cumulative_cnt - F.col("count")) / peer_cnt).alias("below_share"),
            median.alias("peer_median"),
        )
    )
    ranked = salted_join(ratios, peer_stats, join_keys, "inner", "buid")
    return ranked.select(*ratios.columns, "peer_cnt", "below_share", "peer_median")
