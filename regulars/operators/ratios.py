"""Monthly recurrent customer ratios under each definition of "recurrent".

Results store ``month`` as an integer index; ``with_ym`` formats it as a string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import (
    bit_mask,
    or_zero,
    recurrence_ratio,
    recurrence_ratio_or_zero,
    sum_if,
)
from regulars.functions.months import LOOKBACK_MONTHS, Month, month_label, ym
from regulars.operators.activity import (
    MAX_PACKED_LOOKBACK,
    active_months,
    select_business_rows,
    compute_month_gaps,
    monthly_totals,
    pair_month_window,
    select_purchases,
    lookback_coverage_months,
    propagate_totals_forward,
    trailing_counts,
)
from regulars.operators.keys import prefilter_by_keys
from regulars.operators.periods import in_months
from regulars.schemas import PAIR


def with_ym(df: DataFrame) -> DataFrame:
    """Replace the ``month`` index column with the ``ym`` string column."""
    return df.select([ym() if column == "month" else column for column in df.columns])


def count_customers(customers: DataFrame, *keys: str) -> DataFrame:
    """Compute ``all_cnt``, ``recur_cnt`` and ``rcr`` per ``keys`` from distinct flagged customers.

    Rows with a null ``piid`` are not counted, but their group still appears in the result.
    """
    counts = customers.groupBy(*keys).agg(
        F.count("piid").alias("all_cnt"),
        F.count(F.when(F.col("is_recurrent"), F.col("piid"))).alias("recur_cnt"),
    )
    return counts.select("*", recurrence_ratio_or_zero())


def ratio_series(
    txns: DataFrame, min_prior: int = 1, lookback: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute the ratio for each business and month with at least one customer.

    A customer active in a month is recurrent if they have at least ``min_prior`` transactions at
    the business in the preceding ``lookback`` months.
    """
    if min_prior < 1 or lookback < 1:
        raise ValueError("min_prior and lookback must be at least 1")
    if min_prior == 1 and lookback <= MAX_PACKED_LOOKBACK:
        customers = active_months(select_purchases(txns), lookback=lookback)
    else:
        customers = trailing_counts(select_purchases(txns), min_prior, lookback)
    return count_customers(customers, "buid", "month")


def business_series(txns: DataFrame, buid: str, **ratio_options: int) -> DataFrame:
    """Return one business's ``ratio_series`` by month. The filter is pushed down to the scan."""
    series = ratio_series(txns.filter(F.col("buid") == buid), **ratio_options)
    return with_ym(series.orderBy("month"))


def closing_ratios(txns: DataFrame) -> DataFrame:
    """Like ``ratio_series``, but include months with only null customer ids, with a ratio of 0."""
    return count_customers(active_months(select_business_rows(txns)), "buid", "month")


def month_closes(txns: DataFrame, first: Month, last: Month) -> DataFrame:
    """Compute ``closing_ratios`` for a range of months, with each month's lookback set size."""
    month_gaps = compute_month_gaps(
        select_business_rows(in_months(txns, first.lookback_start, last))
    )
    pair_counts = month_gaps.groupBy("buid", "month", lookback_coverage_months()).agg(
        F.count("piid").alias("pairs"),
        F.count(F.when(F.col("gap_before") <= LOOKBACK_MONTHS, F.col("piid"))).alias(
            "recurrent"
        ),
    )
    is_current_month = F.col("ahead") == 0
    return (
        propagate_totals_forward(pair_counts)
        .filter(F.col("month").between(first.index, last.index))
        .groupBy("buid", "month")
        .agg(
            sum_if(~is_current_month, "pairs").alias("lookback_cnt"),
            F.sum(F.when(is_current_month, F.col("pairs"))).alias("all_cnt"),
            F.sum(F.when(is_current_month, F.col("recurrent"))).alias("recur_cnt"),
        )
        .filter(F.col("all_cnt").isNotNull())
        .select("*", recurrence_ratio_or_zero())
    )


def known_customer_series(txns: DataFrame) -> DataFrame:
    """Count known and repeat customers in the lookback window, per business and month.

    Under this definition a recurrent customer need not buy in the month itself, so the series
    extends a year past a business's last purchase. A customer stays known for a year after their
    latest transaction, and recurrent for a year after their second-latest.
    """
    month = F.col("month")
    pair_window = pair_month_window()
    second_latest = F.when(F.col("count") > 1, month).otherwise(
        F.lag(month).over(pair_window)
    )
    pair_counts = (
        select_purchases(txns)
        .groupBy(*PAIR, "month")
        .count()
        .withColumns(
            {
                "gap_after": F.lead(month).over(pair_window) - month,
                "repeat_reach": F.greatest(
                    second_latest + LOOKBACK_MONTHS - month, F.lit(0)
                ),
            }
        )
        .groupBy("buid", "month", lookback_coverage_months(), "repeat_reach")
        .agg(F.count("*").alias("pairs"))
    )
    months_ahead = F.col("ahead")
    known_share = F.try_divide("recur_cnt", "known_cnt").alias("known_share")
    return (
        propagate_totals_forward(pair_counts)
        .groupBy("buid", "month")
        .agg(
            sum_if(months_ahead > 0, "pairs").alias("known_cnt"),
            sum_if(months_ahead.between(1, F.col("repeat_reach")), "pairs").alias(
                "recur_cnt"
            ),
            sum_if(months_ahead == 0, "pairs").alias("all_cnt"),
        )
        .filter(F.col("known_cnt") > 0)
        .select("buid", "month", "known_cnt", "recur_cnt", known_share, "all_cnt")
    )


def ratio_by_lookback_length(txns: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute ``ratio_series`` for several lookback lengths in a single pass."""
    max_lookback = max(lookbacks)
    counts_by_lookback = [
        F.struct(
            F.lit(lookback).alias("lookback_months"),
            F.count_if(F.shiftright("earlier", max_lookback - lookback) != 0).alias(
                "recur_cnt"
            ),
        )
        for lookback in lookbacks
    ]
    return (
        active_months(select_purchases(txns), lookback=max_lookback)
        .groupBy("buid", "month")
        .agg(
            F.count("*").alias("all_cnt"),
            F.array(*counts_by_lookback).alias("per_length"),
        )
        .select("buid", "month", "all_cnt", F.inline("per_length"))
        .select(
            "buid",
            "month",
            "lookback_months",
            "all_cnt",
            "recur_cnt",
            recurrence_ratio(),
        )
    )


def month_to_date(txns: DataFrame) -> DataFrame:
    """Compute the month-to-date ratio at the end of each day with a purchase."""
    day = F.col("day")
    purchases = select_purchases(txns, F.dayofmonth("tdate").alias("day"))
    by_first_day = (
        monthly_totals(
            purchases,
            F.min(day).alias("first_day"),
            F.bit_or(bit_mask(day)).alias("days"),
        )
        .groupBy("buid", "month", "first_day")
        .agg(
            F.count("*").alias("added"),
            F.count_if("is_recurrent").alias("recurrent"),
            F.bit_or("days").alias("days"),
        )
    )
    is_first_day = day == F.col("first_day")
    by_day = (
        by_first_day.withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(31))))
        .filter(F.bit_get("days", day) == 1)
        .groupBy("buid", "month", "day")
        .agg(
            F.sum(F.when(is_first_day, F.col("added")).otherwise(0)).alias("added_cnt"),
            F.sum(F.when(is_first_day, F.col("recurrent")).otherwise(0)).alias(
                "recurrent"
            ),
        )
    )
    mtd_window = Window.partitionBy("buid", "month").orderBy("day")
    year = F.floor(F.col("month") / 12)
    month_of_year = F.col("month") % 12 + 1
    return by_day.select(
        "buid",
        F.make_date(year, month_of_year, day).alias("txn_day"),
        "added_cnt",
        F.sum("added_cnt").over(mtd_window).alias("all_cnt"),
        F.sum("recurrent").over(mtd_window).alias("recur_cnt"),
    ).select("*", recurrence_ratio())


def network_series(txns: DataFrame) -> DataFrame:
    """Compute monthly recurrence across all businesses at pair, business and customer level."""
    by_pair = (
        ratio_series(txns)
        .groupBy("month")
        .agg(
            F.count("*").alias("business_cnt"),
            F.sum("all_cnt").alias("pair_cnt"),
            F.sum("recur_cnt").alias("recur_cnt"),
            (F.sum("recur_cnt") / F.sum("all_cnt")).alias("pooled_rcr"),
            F.avg("rcr").alias("mean_rcr"),
        )
    )
    by_customer = (
        active_months(select_purchases(txns), keys=["piid"])
        .groupBy("month")
        .agg(
            F.count("*").alias("customer_cnt"),
            F.count_if("is_recurrent").alias("known_customer_cnt"),
        )
    )
    return by_pair.join(by_customer, "month")


def spend_share(txns: DataFrame) -> DataFrame:
    """Compute recurrent customers' transaction count and spend share per business and month."""
    totals = monthly_totals(
        select_purchases(txns, "amt"), F.sum("amt").alias("amt_sum")
    )
    is_recurrent = F.col("is_recurrent")
    share = F.when(F.col("amt_sum") > 0, F.try_divide("recur_amt_sum", "amt_sum"))
    return (
        totals.groupBy("buid", "month")
        .agg(
            F.sum("txn_cnt").alias("txn_cnt"),
            sum_if(is_recurrent, "txn_cnt").alias("recur_txn_cnt"),
            or_zero(F.sum("amt_sum")).alias("amt_sum"),
            sum_if(is_recurrent, "amt_sum").alias("recur_amt_sum"),
        )
        .withColumn("spend_share", share)
    )


def history_maps(series: DataFrame) -> DataFrame:
    """Return one row per business with a map from unpadded month labels to ratios."""
    entries = F.collect_list(F.struct(month_label(F.col("month")), "rcr"))
    return series.groupBy("buid").agg(
        F.map_from_entries(F.sort_array(entries)).alias("history"),
        F.count("*").cast("int").alias("month_cnt"),
        month_label(F.max("month")).alias("latest_label"),
    )


def chart_points(
    txns: DataFrame, businesses: DataFrame, first: Month, last: Month
) -> DataFrame:
    """Return a row per month for each of the distinct ``businesses``; null ``rcr`` marks a gap."""
    months = F.explode(F.sequence(F.lit(first.index), F.lit(last.index)))
    filtered_txns = prefilter_by_keys(txns, businesses, ["buid"])
    series = ratio_series(in_months(filtered_txns, first.lookback_start, last))
    month_spine = businesses.select("buid", months.alias("month"))
    return month_spine.join(series, ["buid", "month"], "left").fillna(
        0, ["all_cnt", "recur_cnt"]
    )
