"""Forecast next month's recurrence ratio for each business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import or_zero
from regulars.functions.months import Month
from regulars.operators.periods import in_months
from regulars.operators.ratios import ratio_series
from regulars.session import materialize

MONTHLY_DECAY = 0.95
PRIOR_CUSTOMERS = 10


def forecast_ratios(txns_df: DataFrame, month: Month) -> DataFrame:
    """Return ``forecast_rcr``, based on the previous twelve months, with actuals for ``month``.

    A single month's ratio is mostly noise for a small business. The forecast therefore pools a
    year of customer counts with exponential decay and adds pseudo-counts that shrink the estimate
    towards the network-wide ratio.
    """
    ratios_df = ratio_series(
        in_months(txns_df, month.lookback_start.lookback_start, month)
    )
    months_ago = month.index - F.col("month")

    def sum_with_decay(count_col: str) -> Column:
        return F.sum(
            F.when(
                months_ago > 0,
                F.col(count_col) * F.pow(F.lit(MONTHLY_DECAY), months_ago - 1),
            )
        )

    business_totals_df = materialize(
        ratios_df.filter(F.col("month") >= month.lookback_start.index)
        .groupBy("buid")
        .agg(
            sum_with_decay("all_cnt").alias("past_all"),
            sum_with_decay("recur_cnt").alias("past_recur"),
            or_zero(F.max(F.when(months_ago == 0, F.col("all_cnt")))).alias("all_cnt"),
            F.max(F.when(months_ago == 0, F.col("rcr"))).alias("actual_rcr"),
        )
        .filter(F.col("past_all") > 0)
    )
    network_ratio = business_totals_df.select(
        F.sum("past_recur") / F.sum("past_all")
    ).scalar()
    smoothed_recur_count = F.col("past_recur") + PRIOR_CUSTOMERS * network_ratio
    forecast = smoothed_recur_count / (F.col("past_all") + PRIOR_CUSTOMERS)
    return business_totals_df.select(
        "buid", "all_cnt", "actual_rcr", forecast.alias("forecast_rcr")
    )
