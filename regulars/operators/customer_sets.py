"""Monthly customer sets: lookback customers, the month's customers, and their intersection.

Each set is a DataFrame with one row per (business, customer) pair rather than one row per business,
so even a very large business's customers are distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import (
    all_not_null,
    any_true,
    bit_mask,
    or_false,
    recurrence_ratio_or_zero,
)
from regulars.functions.months import LOOKBACK_MONTHS, Month, month_text
from regulars.operators.activity import (
    select_business_rows,
    pair_month_window,
    select_purchases,
)
from regulars.operators.periods import in_lookback, in_month, in_months
from regulars.operators.skew import salted_join
from regulars.schemas import PAIR
from regulars.session import materialize


def active_businesses(txns: DataFrame, month: Month) -> DataFrame:
    """Return businesses with a transaction in the month, even if its customer id is null."""
    return select_business_rows(in_month(txns, month)).select("buid").distinct()


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct pairs in ``df`` with non-null business and customer ids."""
    return df.filter(all_not_null(*PAIR)).select(*PAIR).distinct()


def month_customers(txns: DataFrame, month: Month) -> DataFrame:
    """Return the pairs with a purchase in the month."""
    return distinct_pairs(in_month(txns, month))


def lookback_customers(txns: DataFrame, month: Month) -> DataFrame:
    """Return each lookback pair with ``last_month``, its latest purchase month in that period."""
    by_pair = select_purchases(in_lookback(txns, month)).groupBy(*PAIR)
    return by_pair.agg(F.max("month").alias("last_month"))


def flag_recurrent(customers: DataFrame, lookback: DataFrame) -> DataFrame:
    """Add ``is_recurrent``, which is true for pairs that also appear in ``lookback``."""
    lookback_flags = lookback.select(*PAIR, F.lit(True).alias("is_recurrent"))
    flagged = customers.join(lookback_flags, list(PAIR), "left")
    return flagged.withColumn("is_recurrent", or_false("is_recurrent"))


def membership_agg(month: Month) -> Column:
    """Build a per-pair aggregate that returns a struct of set memberships for ``month``.

    ``in_month`` is true if the pair has a purchase in the month. ``last_month`` is its latest
    purchase month in the lookback period, or null.
    """
    txn_month = F.col("month")
    prior_month = F.when(
        txn_month.between(month.lookback_start.index, month.index - 1), txn_month
    )
    return F.struct(
        any_true(txn_month == month.index).alias("in_month"),
        F.max(prior_month).alias("last_month"),
    )


def compute_memberships(txns: DataFrame, month: Month) -> DataFrame:
    """Compute all three sets in one shuffle, as pairs with the ``membership_agg`` fields.

    Transactions without a customer id produce one row per business with a null ``piid``.
    """
    by_pair = select_business_rows(
        in_months(txns, month.lookback_start, month)
    ).groupBy(*PAIR)
    return by_pair.agg(membership_agg(month).alias("sets")).select(*PAIR, "sets.*")


def month_set(memberships: DataFrame) -> DataFrame:
    """Select the month's customers from ``compute_memberships`` output and add ``is_recurrent``."""
    customers = memberships.filter(F.col("in_month") & all_not_null("piid"))
    return customers.select(*PAIR, all_not_null("last_month").alias("is_recurrent"))


def lookback_set(memberships: DataFrame) -> DataFrame:
    """Select the lookback customers from ``compute_memberships`` output."""
    return memberships.filter(all_not_null("piid", "last_month")).select(
        *PAIR, "last_month"
    )


def set_sizes(memberships: DataFrame) -> DataFrame:
    """Aggregate ``compute_memberships`` output into set sizes and an active flag per business."""
    is_in_lookback = all_not_null("piid", "last_month")
    return memberships.groupBy("buid").agg(
        any_true("in_month").alias("is_active"),
        F.count_if(is_in_lookback).alias("lookback_cnt"),
        F.count_if(F.col("in_month") & all_not_null("piid")).alias("all_cnt"),
        F.count_if(F.col("in_month") & is_in_lookback).alias("recur_cnt"),
    )


def month_ratios(memberships: DataFrame) -> DataFrame:
    """Return each active business's set sizes and ratio from ``compute_memberships`` output."""
    return (
        set_sizes(memberships)
        .filter("is_active")
        .drop("is_active")
        .select("*", recurrence_ratio_or_zero())
    )


def recurrent_customers(txns: DataFrame, month: Month) -> DataFrame:
    """Return the pairs with purchases in both the month and its lookback period."""
    return (
        month_set(compute_memberships(txns, month)).filter("is_recurrent").select(*PAIR)
    )


def new_customers(txns: DataFrame, month: Month) -> DataFrame:
    """Return the month's non-recurrent customers; ``previous_tdate`` is null for first-timers."""
    is_current = F.col("month") == month.index
    is_in_lookback = ~is_current & (F.col("month") >= month.lookback_start.index)
    return (
        select_purchases(in_months(txns, None, month), "tdate")
        .groupBy(*PAIR)
        .agg(
            F.min(F.when(is_current, F.col("tdate"))).alias("first_tdate"),
            F.max(F.when(~is_current, F.col("tdate"))).alias("previous_tdate"),
            any_true(is_in_lookback).alias("was_known"),
        )
        .filter(all_not_null("first_tdate") & ~F.col("was_known"))
        .drop("was_known")
    )


def most_faithful(txns: DataFrame, month: Month, top_n: int) -> DataFrame:
    """Return the ``top_n`` recurrent customers of each business.

    Customers are ranked by active months in the lookback period, then by transaction count. Spark
    also applies the rank limit before the shuffle, so even a large business shuffles few rows.
    """
    is_in_lookback = F.col("month") < month.index
    month_bit = F.when(is_in_lookback, bit_mask(month.index - F.col("month")))
    rank_window = Window.partitionBy("buid").orderBy(
        F.desc("month_cnt"), F.desc("txn_cnt"), "piid"
    )
    return (
        select_purchases(in_months(txns, month.lookback_start, month))
        .groupBy(*PAIR)
        .agg(
            any_true(~is_in_lookback).alias("in_month"),
            F.bit_count(F.bit_or(month_bit)).alias("month_cnt"),
            F.count_if(is_in_lookback).alias("txn_cnt"),
        )
        .filter(F.col("in_month") & (F.col("txn_cnt") > 0))
        .select(
            "buid",
            F.row_number().over(rank_window).alias("pos"),
            "piid",
            "month_cnt",
            "txn_cnt",
        )
        .filter(F.col("pos") <= top_n)
    )


def set_arrays(customers: DataFrame, *keys: str) -> DataFrame:
    """Group a ``month_set`` by ``keys`` into sorted arrays of all and of recurrent customers.

    Row size grows with set size. Use ``set_shards`` to keep rows small for large businesses.
    """
    recurrent_piid = F.when(F.col("is_recurrent"), F.col("piid"))
    return customers.groupBy(*keys).agg(
        F.sort_array(F.collect_list("piid")).alias("all_piids"),
        F.sort_array(F.collect_list(recurrent_piid)).alias("recur_piids"),
        F.count("*").alias("all_cnt"),
        F.count(recurrent_piid).alias("recur_cnt"),
    )


def set_shards(customers: DataFrame, shard_size: int) -> DataFrame:
    """Build ``set_arrays`` in shards of about ``shard_size`` customers.

    A customer is assigned to shard ``crc32(piid) % shard_cnt``, which any client can compute.
    """
    customers = materialize(customers)
    sizes = customers.groupBy("buid").agg(F.count("*").alias("size"))
    shard_cnt = F.ceil(F.col("size") / shard_size).cast("int").alias("shard_cnt")
    joined = salted_join(
        customers, sizes.select("buid", shard_cnt), ["buid"], "inner", "piid"
    )
    shard = (F.crc32(F.col("piid").cast("binary")) % F.col("shard_cnt")).cast("int")
    return set_arrays(joined.withColumn("shard", shard), "buid", "shard", "shard_cnt")


def roll_lookback_forward(
    lookback: DataFrame, txns: DataFrame, month: Month
) -> DataFrame:
    """Advance the previous month's lookback set to ``month``, reading only one month of data."""
    retained = lookback.filter(F.col("last_month") >= month.lookback_start.index)
    incoming = select_purchases(in_month(txns, month - 1)).withColumnRenamed(
        "month", "last_month"
    )
    combined = incoming.unionByName(retained.select(*incoming.columns))
    return combined.groupBy(*PAIR).agg(F.max("last_month").alias("last_month"))


def lookback_changes(old_lookback: DataFrame, new_lookback: DataFrame) -> DataFrame:
    """Diff two lookback sets, labeling each pair ``entered``, ``expired`` or ``kept``."""
    joined = old_lookback.select(*PAIR, F.col("last_month").alias("old")).join(
        new_lookback.select(*PAIR, F.col("last_month").alias("new")), list(PAIR), "full"
    )
    kind = (
        F.when(F.isnull("old"), "entered")
        .when(F.isnull("new"), "expired")
        .otherwise("kept")
    )
    return joined.select(
        *PAIR,
        kind.alias("change_kind"),
        month_text(F.coalesce("new", "old")).alias("last_ym")
    )


def lookback_spans(txns: DataFrame) -> DataFrame:
    """Return the maximal ranges of consecutive months in which each pair is in the lookback set."""
    pair_window = pair_month_window()
    is_span_start = F.col("month") - F.lag("month").over(pair_window) > LOOKBACK_MONTHS
    return (
        select_purchases(txns)
        .groupBy(*PAIR, "month")
        .count()
        .withColumn("starts_run", is_span_start)
        .withColumn("run", F.count_if("starts_run").over(pair_window))
        .groupBy(*PAIR, "run")
        .agg(
            month_text(F.min("month") + 1).alias("from_ym"),
            month_text(F.max("month") + LOOKBACK_MONTHS).alias("to_ym"),
            F.sum("count").alias("txn_cnt"),
        )
        .drop("run")
    )
