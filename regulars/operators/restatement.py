"""Restate customer sets and ratios after late-arriving and corrected transactions.

A purchase counts in its own month and makes its customer recurrent in the following twelve, so
one changed row can affect thirteen months for each of two businesses.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import (
    all_not_null,
    any_true,
    or_false,
    or_zero,
    recurrence_ratio,
)
from regulars.functions.months import (
    LOOKBACK_MONTHS,
    Month,
    month_from_text,
    month_index,
    ym,
)
from regulars.operators.activity import pair_month_window, select_purchases
from regulars.operators.periods import in_months
from regulars.operators.versions import feed_changes, latest_per_key
from regulars.schemas import PAIR


def upsert_changelog(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows removed (``sign`` -1) and added (+1) by upserting ``incoming``.

    ``stored`` holds the current rows for the incoming ids. The highest ``arrival`` per id is kept.
    """
    txn_fields = F.struct("tdate", *PAIR)
    combined = stored.withColumn("old", txn_fields).unionByName(
        incoming, allowMissingColumns=True
    )
    return (
        combined.groupBy("id")
        .agg(
            F.max("old").alias("old"),
            F.max_by(txn_fields, F.struct("arrival")).alias("new"),
        )
        .select(F.posexplode(F.array("old", "new")).alias("side", "place"))
        .select("place.*", (2 * F.col("side") - 1).alias("sign"))
    )


def purchase_count_deltas(signed_txns: DataFrame) -> DataFrame:
    """Sum ``sign`` (+1 or -1) into a net ``delta`` per pair and month, dropping zero deltas."""
    deltas = (
        select_purchases(signed_txns, "sign")
        .groupBy(*PAIR, "month")
        .agg(F.sum("sign").alias("delta"))
    )
    return deltas.filter(F.col("delta") != 0)


def changed_customer_months(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the customer-months changed by ``deltas``.

    ``stored`` must contain all months of the affected pairs. ``old_txn_cnt`` and ``was_recurrent``
    describe the row before the change, ``txn_cnt`` and ``is_recurrent`` after it. A count of 0
    means the customer is not in that month's set.
    """
    old_counts = stored.select(*PAIR, month_from_text("ym").alias("month"), "txn_cnt")
    counts = (
        old_counts.unionByName(deltas, allowMissingColumns=True)
        .repartition("piid", "buid")
        .groupBy(*PAIR, "month")
        .agg(
            or_zero(F.sum("txn_cnt")).alias("old_txn_cnt"),
            F.sum(or_zero("txn_cnt") + or_zero("delta")).alias("txn_cnt"),
        )
    )
    month = F.col("month")
    prior_window = pair_month_window().rowsBetween(Window.unboundedPreceding, -1)

    def is_recurrent(count_col: str) -> Column:
        has_purchase = F.col(count_col) > 0
        gap = month - F.max(F.when(has_purchase, month)).over(prior_window)
        return has_purchase & or_false(gap <= LOOKBACK_MONTHS)

    flagged = counts.withColumns(
        {
            "was_recurrent": is_recurrent("old_txn_cnt"),
            "is_recurrent": is_recurrent("txn_cnt"),
        }
    )
    is_unchanged = (F.col("old_txn_cnt") == F.col("txn_cnt")) & (
        F.col("was_recurrent") == F.col("is_recurrent")
    )
    return flagged.filter(~is_unchanged).select("*", ym()).drop("month")


def changed_ratios(stored: DataFrame, changed_months: DataFrame) -> DataFrame:
    """Return updated ratios for the business-months affected by ``changed_customer_months``.

    Counts are updated incrementally, so one late row does not trigger a full recount of a large
    business. ``has_arrivals`` marks months that have gained a purchase since they were loaded.
    """

    def flag_delta(before: Column, after: Column) -> Column:
        return after.cast("int") - before.cast("int")

    deltas = changed_months.select(
        "buid",
        "ym",
        flag_delta(F.col("old_txn_cnt") > 0, F.col("txn_cnt") > 0).alias("all_gain"),
        flag_delta(F.col("was_recurrent"), F.col("is_recurrent")).alias("recur_gain"),
        (F.col("txn_cnt") > F.col("old_txn_cnt")).alias("has_arrivals"),
    )
    return (
        deltas.unionByName(stored, allowMissingColumns=True)
        .groupBy("buid", "ym")
        .agg(
            (or_zero(F.sum("all_cnt")) + F.sum("all_gain")).alias("all_cnt"),
            (or_zero(F.sum("recur_cnt")) + F.sum("recur_gain")).alias("recur_cnt"),
            any_true("has_arrivals").alias("has_arrivals"),
        )
        .filter(all_not_null("all_cnt"))
        .select("*", recurrence_ratio())
    )


def ratio_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ratio histories by business and month, treating missing rows as 0 customers."""

    def prefix_counts(history: DataFrame, prefix: str) -> DataFrame:
        counts = [
            F.col(name).alias(f"{prefix}_{name}") for name in ("all_cnt", "recur_cnt")
        ]
        return history.select("buid", "ym", *counts)

    is_unchanged = (F.col("old_all_cnt") == F.col("new_all_cnt")) & (
        F.col("old_recur_cnt") == F.col("new_recur_cnt")
    )
    return (
        prefix_counts(before, "old")
        .join(prefix_counts(after, "new"), ["buid", "ym"], "full")
        .fillna(0)
        .filter(~is_unchanged)
        .withColumn("new_rcr", F.try_divide("new_recur_cnt", "new_all_cnt"))
    )


def affected_months(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the business-months invalidated by the feed and the number of ids affecting each."""

    def purchase_key(version: str) -> Column:
        fields = [F.col(version)[name].alias(name) for name in PAIR]
        is_purchase = all_not_null(*(f"{version}.{name}" for name in ("tdate", *PAIR)))
        month = month_index(f"{version}.tdate").alias("month")
        return F.when(is_purchase, F.struct(*fields, month))

    def affects_month(version: Column) -> Column:
        months_after = F.col("month") - version["month"]
        return (version["buid"] == F.col("buid")) & months_after.between(
            0, LOOKBACK_MONTHS
        )

    def is_in_month(version: Column) -> Column:
        return (version["buid"] == F.col("buid")) & (version["month"] == F.col("month"))

    old, new = F.col("old"), F.col("new")
    change_counts = (
        feed_changes(txns, feed)
        .select(purchase_key("old").alias("old"), purchase_key("new").alias("new"))
        .filter(~old.eqNullSafe(new))
        .groupBy(
            old.dropFields("piid").alias("old"), new.dropFields("piid").alias("new")
        )
        .count()
    )
    first_month = F.col("place.month")
    months = F.explode(F.sequence(first_month, first_month + LOOKBACK_MONTHS))
    is_double_counted = (F.col("side") == 1) & or_false(affects_month(old))
    return (
        change_counts.select(
            "*", F.posexplode(F.array(old, new)).alias("side", "place")
        )
        .select("*", "place.buid", months.alias("month"))
        .filter(~is_double_counted)
        .groupBy("buid", "month")
        .agg(
            F.sum("count").alias("id_cnt"),
            any_true(is_in_month(old) | is_in_month(new)).alias("is_direct"),
        )
    )


def frozen_and_restated_ratios(
    txns: DataFrame, feed: DataFrame, first: Month, last: Month
) -> DataFrame:
    """Compute each month's ratio as of month end (frozen) and after the full feed (restated).

    All months are computed in a single pass by tagging each row version with its validity
    interval: the month it arrived and the month it was superseded.
    """
    valid_from = F.greatest(month_index("received_at"), F.lit(first.index))
    valid_from = F.least(valid_from, F.lit(last.index + 1))
    updates = feed.filter(all_not_null("id")).withColumn("came", valid_from)

    # Only the latest row per id and month is visible at month end, which bounds the window size.
    version_window = Window.partitionBy("id").orderBy(F.desc("seq"))
    feed_versions = latest_per_key(updates, ["id", "came"], "seq").withColumn(
        "went",
        F.min("came").over(version_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    superseded_ids = updates.groupBy("id").agg(F.min("came").alias("went"))
    stored = in_months(txns, first.lookback_start, last).join(
        superseded_ids, "id", "left"
    )
    versions = in_months(feed_versions, first.lookback_start, last).unionByName(
        stored.withColumn("came", F.lit(first.index)), allowMissingColumns=True
    )

    def recurrence_status(month: Month, is_visible: Column) -> Column:
        """Return whether the pair is recurrent, or null if it has no purchase in the month."""
        age = month.index - F.col("month")
        is_known = any_true(is_visible & age.between(1, LOOKBACK_MONTHS))
        return F.when(any_true(is_visible & (age == 0)), is_known)

    def build_status_struct(month: Month) -> Column:
        is_valid_at_close = (F.col("came") <= month.index) & ~or_false(
            F.col("went") <= month.index
        )
        return F.struct(
            F.lit(month.index).alias("month"),
            recurrence_status(month, is_valid_at_close).alias("frozen"),
            recurrence_status(month, F.isnull("went")).alias("restated"),
        )

    agg_exprs = []
    for variant in ("frozen", "restated"):
        agg_exprs.append(F.count(variant).alias(f"{variant}_cnt"))
        agg_exprs.append(
            F.try_divide(F.count_if(variant), F.count(variant)).alias(f"{variant}_rcr")
        )
    return (
        select_purchases(versions, "came", "went")
        .groupBy(*PAIR)
        .agg(F.array(*map(build_status_struct, first.through(last))).alias("standings"))
        .select("buid", F.inline("standings"))
        .filter(all_not_null("frozen") | all_not_null("restated"))
        .groupBy("buid", "month")
        .agg(*agg_exprs)
    )
