"""Customer retention and repeat-purchase reports that explain a business's ratio.

Each report first aggregates customers into counts per business and time interval, so window
partition sizes are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import or_false, sum_if
from regulars.functions.months import LOOKBACK_MONTHS, Month, month_text
from regulars.operators.activity import (
    compute_month_gaps,
    select_purchases,
    collect_sorted_per_pair,
)
from regulars.operators.periods import in_months


def customer_flows(txns: DataFrame, last: Month) -> DataFrame:
    """Count new, retained, returning, reactivated and lapsed customers per business and month."""
    gap = F.col("gap_before")
    segments = {
        "first_cnt": gap.isNull(),
        "kept_cnt": gap == 1,
        "returned_cnt": gap.between(2, LOOKBACK_MONTHS),
        "revived_cnt": gap > LOOKBACK_MONTHS,
    }
    will_lapse = ~or_false(F.col("gap_after") <= LOOKBACK_MONTHS)
    by_purchase_month = (
        compute_month_gaps(select_purchases(in_months(txns, None, last)))
        .groupBy("buid", "month")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in segments.items()
            ),
            F.count_if(will_lapse).alias("lapsed_cnt"),
        )
    )
    is_current_month = F.col("ahead") == 0
    return (
        by_purchase_month.withColumn("ahead", F.explode(F.lit([0, LOOKBACK_MONTHS])))
        .withColumn("month", F.col("month") + F.col("ahead"))
        .filter(
            (is_current_month | (F.col("lapsed_cnt") > 0))
            & (F.col("month") <= last.index)
        )
        .groupBy("buid", "month")
        .agg(
            *(sum_if(is_current_month, name).alias(name) for name in segments),
            sum_if(~is_current_month, "lapsed_cnt").alias("lapsed_cnt"),
        )
    )


def cohort_retention(txns: DataFrame) -> DataFrame:
    """Compute retention per business, first-purchase cohort and cohort age in months."""
    age = (F.col("month") - F.col("first_month")).alias("age_months")
    cohort_cnt = F.max("active_cnt").over(Window.partitionBy("buid", "first_month"))
    return (
        compute_month_gaps(select_purchases(txns))
        .groupBy("buid", "first_month", age)
        .agg(F.count("*").alias("active_cnt"))
        .select(
            "buid",
            month_text(F.col("first_month")).alias("cohort_ym"),
            "age_months",
            cohort_cnt.alias("cohort_cnt"),
            "active_cnt",
        )
        .withColumn("retention", F.col("active_cnt") / F.col("cohort_cnt"))
    )


def repeat_intervals(txns: DataFrame) -> DataFrame:
    """Summarise days between customers' consecutive visits per business, with exact quantiles."""
    visits = collect_sorted_per_pair(
        select_purchases(txns, F.unix_date(F.to_date("tdate")).alias("day")), "day"
    )
    gap, gap_cnt = F.col("gap"), F.col("count")
    window = Window.partitionBy("buid")
    histogram = (
        visits.select("buid", "values", F.posexplode("values").alias("place", "day"))
        .filter(F.col("place") > 0)
        .groupBy(
            "buid", (F.col("day") - F.get("values", F.col("place") - 1)).alias("gap")
        )
        .count()
        .withColumns(
            {
                "up_to": F.sum(gap_cnt).over(window.orderBy(gap)),
                "total": F.sum(gap_cnt).over(window),
            }
        )
    )

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, gap))

    return histogram.groupBy("buid").agg(
        F.sum(gap_cnt).alias("gap_cnt"),
        (F.sum(gap * gap_cnt) / F.sum(gap_cnt)).alias("mean_days"),
        quantile(50).alias("median_days"),
        quantile(90).alias("p90_days"),
        sum_if(gap > 365, "count").alias("over_year_cnt"),
    )


def return_curve(txns: DataFrame, last: Month) -> DataFrame:
    """Estimate the share of first-time customers who return within N months, using Kaplan-Meier.

    Customers who have not returned by the end of ``last`` are right-censored.
    """
    first_month = F.get("values", 0)
    return_month = F.get("values", 1)
    duration = (F.coalesce(return_month, F.lit(last.index)) - first_month).alias(
        "duration_months"
    )
    window = Window.partitionBy("buid")
    survival_prob = F.product(1 - F.col("return_cnt") / F.col("at_risk_cnt"))
    return (
        collect_sorted_per_pair(select_purchases(in_months(txns, None, last)), "month")
        .groupBy("buid", duration)
        .agg(F.count("*").alias("pairs"), F.count(return_month).alias("return_cnt"))
        .withColumn(
            "at_risk_cnt",
            F.sum("pairs").over(window.orderBy(F.desc("duration_months"))),
        )
        .filter(F.col("return_cnt") > 0)
        .select(
            "buid",
            "duration_months",
            "at_risk_cnt",
            "return_cnt",
            (1 - survival_prob.over(window.orderBy("duration_months"))).alias(
                "returned_share"
            ),
        )
    )
