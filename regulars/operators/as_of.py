"""Point-in-time business counts within a batch, derived from stored counts and a changelog.

Counts are computed incrementally. Each insert or retraction updates its pair's running counts,
a transition to or from zero emits a delta for the business, and requests read the running sum
of those deltas.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import (
    all_not_null,
    or_zero,
    recurrence_ratio_or_zero,
    sum_if,
)
from regulars.functions.months import (
    LOOKBACK_MONTHS,
    Month,
    month_from_text,
    month_index,
)
from regulars.functions.times import seconds_interval, time_literal
from regulars.operators.activity import select_business_rows
from regulars.operators.skew import (
    NO_HOT_KEYS,
    find_hot_keys,
    apply_with_single_shuffle,
    running_sum,
    scan_groups,
)
from regulars.operators.versions import validity_intervals
from regulars.schemas import PAIR
from regulars.session import materialize

COUNT_COLUMNS = ("all_cnt", "recur_cnt")


def build_changelog(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return inserts (``sign`` 1) and retractions (-1) with pair, ``month`` and timestamp ``at``.

    ``stored_df`` holds the current rows for the feed's IDs, each with the ``seq`` that an update
    must supersede.
    """
    stored_defaults = {
        "received_at": time_literal(date.min) - seconds_interval(1),
        "is_stored": F.lit(True),
    }
    intervals_df = validity_intervals(
        feed_df.unionByName(
            stored_df.withColumns(stored_defaults), allowMissingColumns=True
        )
    )
    inserted_at = F.when(F.isnull("is_stored"), F.col("received_at"))
    change_events = F.array(
        F.struct(inserted_at.alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")),
    )
    return select_business_rows(intervals_df, F.inline(change_events)).filter(
        all_not_null("at")
    )


def compute_count_deltas(
    changelog_df: DataFrame,
    customer_months_df: DataFrame,
    first_month: Month,
    last_month: Month,
) -> DataFrame:
    """Compute count deltas for each ``buid``, ``month`` and timestamp ``at``, up to month end.

    ``customer_months_df`` holds the stored monthly counts for the pairs in ``changelog_df``. Rows
    are exploded to the months they affect only after the shuffle, unless their pair is a hot key.
    """
    opening_df = customer_months_df.select(
        *PAIR, month_from_text("ym").alias("month"), F.col("txn_cnt").alias("sign")
    )
    purchase_month = F.col("bought")
    month = F.col("month")
    start = F.greatest(purchase_month, month_index("at"), F.lit(first_month.index))
    end = F.least(purchase_month + LOOKBACK_MONTHS, F.lit(last_month.index))
    events_df = (
        changelog_df.unionByName(opening_df, allowMissingColumns=True)
        .withColumnRenamed("month", "bought")
        .filter(all_not_null("piid") & (start <= end))
    )
    group_keys = [*PAIR, "month"]
    running_sums = {
        "own_cnt": running_sum(F.col("own")),
        "old_cnt": running_sum(F.col("old")),
    }

    def aggregate_pair_deltas(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("month", F.explode(F.sequence(start, end)))
        return exploded_df.groupBy(*group_keys, "at").agg(
            sum_if(purchase_month == month, "sign").alias("own"),
            sum_if(purchase_month < month, "sign").alias("old"),
        )

    running_counts_df = apply_with_single_shuffle(
        events_df,
        find_hot_keys(changelog_df.filter(all_not_null("piid")), PAIR),
        lambda df: scan_groups(
            aggregate_pair_deltas(df), group_keys, ["at"], running_sums, NO_HOT_KEYS
        ),
        lambda df: scan_groups(
            materialize(aggregate_pair_deltas(df)), group_keys, ["at"], running_sums
        ),
    )

    def compute_activity_flags(
        month_count: Column, lookback_count: Column
    ) -> tuple[Column, Column]:
        return (month_count > 0).cast("bigint"), (
            (month_count > 0) & (lookback_count > 0)
        ).cast("bigint")

    month_count = F.col("own_cnt")
    lookback_count = F.col("old_cnt")
    flags_after = compute_activity_flags(month_count, lookback_count)
    flags_before = compute_activity_flags(
        month_count - F.col("own"), lookback_count - F.col("old")
    )
    delta_cols = [
        (after - before).alias(name)
        for after, before, name in zip(flags_after, flags_before, COUNT_COLUMNS)
    ]
    deltas_df = running_counts_df.filter(all_not_null("at")).select(
        "buid", "month", "at", *delta_cols
    )
    return deltas_df.filter((F.col("all_cnt") != 0) | (F.col("recur_cnt") != 0))


def with_opening_counts(deltas_df: DataFrame, stored_counts_df: DataFrame) -> DataFrame:
    """Union ``compute_count_deltas`` output with stored counts as initial deltas (null ``at``)."""
    opening_df = stored_counts_df.select(
        "buid", month_from_text("ym").alias("month"), *COUNT_COLUMNS
    )
    return deltas_df.unionByName(opening_df, allowMissingColumns=True)


def counts_as_of_requests(requests_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Add the counts and ratio for each request's ``buid`` and ``month`` as of its time ``at``.

    Deltas have a null ``request_id``, so they sort before requests with the same timestamp.
    """
    timeline_df = materialize(
        requests_df.unionByName(deltas_df, allowMissingColumns=True)
    )
    running_sums = {
        f"{name}_then": running_sum(or_zero(name)) for name in COUNT_COLUMNS
    }
    return (
        scan_groups(timeline_df, ["buid", "month"], ["at", "request_id"], running_sums)
        .filter(all_not_null("request_id"))
        .select(
            *requests_df.columns,
            *(F.col(f"{name}_then").alias(name) for name in COUNT_COLUMNS),
        )
        .select("*", recurrence_ratio_or_zero())
    )


def counts_at_month_end(
    txns_df: DataFrame, changelog_df: DataFrame, deltas_df: DataFrame
) -> DataFrame:
    """Return counts and ratios for businesses with transactions in a month, as of month end."""
    events_df = select_business_rows(txns_df, F.lit(1).alias("sign")).unionByName(
        changelog_df.filter(month_index("at") <= F.col("month")).drop("at")
    )
    return (
        events_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("buid", "month")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in ("sign", *COUNT_COLUMNS)))
        .filter(F.col("sign") > 0)
        .select("buid", "month", *COUNT_COLUMNS, recurrence_ratio_or_zero())
    )
