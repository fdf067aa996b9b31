"""Approximate metrics from bounded-size sketches and from samples."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null, bit_mask, or_false, or_zero
from regulars.functions.months import LOOKBACK_MONTHS, Month
from regulars.operators.activity import active_months, select_purchases
from regulars.operators.periods import in_months
from regulars.operators.skew import salted_join
from regulars.schemas import PAIR

# A monthly sketch has at most 2^18 cells of 20 bytes. Each customer sets three bits in one cell.
CELL_BITS = 18
FILTER_BITS = 3
_RANK_BITS = 46

# 2^12 registers (4 KB) give a standard error of 1.6%.
HLL_LG_SIZE = 12

QUANTILE_ACCURACY = 2000


def _customer_hash() -> Column:
    """Hash the customer id so that sketches don't skip the empty string, which is a valid id."""
    return F.xxhash64("piid")


def customer_hll_sketch() -> Column:
    """Aggregate the group's customers into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(_customer_hash(), HLL_LG_SIZE)


def _filter_mask(rank: Column) -> Column:
    bits = (
        bit_mask(F.shiftright(rank, 6 * i).bitwiseAND(63)) for i in range(FILTER_BITS)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def monthly_sketches(txns: DataFrame) -> DataFrame:
    """Build a mergeable customer sketch per business and month, one row per non-empty ``cell``.

    The high bits of a customer's hash select a cell and the remaining bits form a rank. Each cell
    stores its minimum rank (``least``), which yields a uniform MinHash sample of the customers,
    and a 64-bit Bloom filter (``filter``) of all its customers.
    """
    rank = _customer_hash().bitwiseAND((1 << _RANK_BITS) - 1)
    cell = F.shiftrightunsigned(_customer_hash(), 64 - CELL_BITS).cast("int")
    columns = {"cell": cell, "least": rank, "filter": _filter_mask(rank)}
    return merge_sketches(select_purchases(txns).withColumns(columns))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``monthly_sketches`` from several batches into one sketch per business and month."""
    return sketches.groupBy("buid", "month", "cell").agg(
        F.min("least").alias("least"), F.bit_or("filter").alias("filter")
    )


def ratios_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate the customer count and ratio for each sketch from ``monthly_sketches``.

    The first estimator probes the lookback's Bloom filter with the month's sample and subtracts
    the expected false positives. It works well for a small month that follows large ones. The
    second is better when the filter is nearly saturated: it uses only sampled customers whose cell
    has no lower rank in the lookback, since their membership is known exactly. The estimator with
    the larger effective sample size is used. With no evidence, the ratio is 0.5 rather than 0.
    """
    lookback_window = (
        Window.partitionBy("buid", "cell")
        .orderBy("month")
        .rangeBetween(-LOOKBACK_MONTHS, -1)
    )
    lookback_columns = {
        "known_least": F.min("least").over(lookback_window),
        "known_filter": or_zero(F.bit_or("filter").over(lookback_window)),
    }
    min_rank = F.col("least")
    mask = _filter_mask(F.col("least"))
    totals = (
        sketches.withColumns(lookback_columns)
        .groupBy("buid", "month")
        .agg(
            F.count("*").alias("sampled"),
            F.sum(1 - min_rank / (1 << _RANK_BITS)).alias("hidden"),
            F.count_if(F.col("known_filter").bitwiseAND(mask) == mask).alias("hits"),
            F.sum(F.pow(F.bit_count("known_filter") / 64, FILTER_BITS)).alias(
                "chance_hits"
            ),
            F.count_if(~or_false(F.col("known_least") < min_rank)).alias("certain"),
            F.count_if(F.col("known_least") == min_rank).alias("certain_hits"),
        )
    )
    sample_cnt = F.col("sampled")
    false_positives = F.col("chance_hits")
    exact_cnt = F.col("certain")
    # Scale by the sampled fraction of the hash space. Ranks above a cell's minimum are unobserved.
    customer_est = F.round(sample_cnt / (1 - F.col("hidden") / (1 << CELL_BITS))).cast(
        "bigint"
    )
    informative_cnt = sample_cnt - false_positives
    recur_cnt = F.round(
        sample_cnt * F.try_divide(F.col("hits") - false_positives, informative_cnt)
    )
    ratio = (
        F.when(
            informative_cnt * informative_cnt / (sample_cnt + false_positives)
            > exact_cnt,
            recur_cnt / sample_cnt,
        )
        .when(exact_cnt > 0, F.col("certain_hits") / exact_cnt)
        .otherwise(0.5)
    )
    return totals.select(
        "buid",
        "month",
        customer_est.alias("all_est"),
        F.greatest(ratio, F.lit(0.0)).alias("rcr_est"),
    )


def lookback_size_estimates(txns: DataFrame, last: Month) -> DataFrame:
    """Estimate the size of each business's lookback set for each month up to ``last``."""
    month = F.col("month")
    target_months = F.sequence(
        month + 1, F.least(month + LOOKBACK_MONTHS, F.lit(last.index))
    )
    return (
        select_purchases(in_months(txns, None, last - 1))
        .groupBy("buid", "month")
        .agg(customer_hll_sketch().alias("sketch"))
        .select("buid", F.explode(target_months).alias("month"), "sketch")
        .groupBy("buid", "month")
        .agg(
            F.count("*").cast("int").alias("month_cnt"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("lookback_est"),
        )
    )


def amount_quantiles(txns: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per business, for recurrent and other customers."""
    join_keys = [*PAIR, "month"]
    recurrent = (
        active_months(select_purchases(txns))
        .filter("is_recurrent")
        .select(*join_keys, "is_recurrent")
    )
    amounts = select_purchases(txns.filter(all_not_null("amt")), "id", "amt")
    quantiles = F.percentile_approx("amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        salted_join(amounts, recurrent, join_keys, "left", "id")
        .groupBy("buid", or_false("is_recurrent").alias("is_recurrent"))
        .agg(
            F.count("*").alias("txn_cnt"),
            quantiles[0].alias("p50_amt"),
            quantiles[1].alias("p90_amt"),
            quantiles[2].alias("p99_amt"),
        )
    )


def sampled_network_ratio(txns: DataFrame, one_in: int) -> DataFrame:
    """Estimate the monthly network ratio from the full histories of one in ``one_in`` customers.

    Sampling is by customer hash, so it is deterministic. Unsampled rows get null ids: partial
    aggregation collapses them before the shuffle, and months with no sampled customers still
    appear in the result.
    """
    is_sampled = F.pmod(_customer_hash(), F.lit(one_in)) == 0
    sampled_ids = [F.when(is_sampled, F.col(column)).alias(column) for column in PAIR]
    recur_cnt = F.count_if(F.col("is_recurrent") & all_not_null("piid"))
    return (
        active_months(select_purchases(txns).select(*sampled_ids, "month"))
        .groupBy("month")
        .agg(
            F.count("piid").alias("sample_cnt"),
            F.try_divide(recur_cnt, F.count("piid")).alias("rcr_est"),
        )
    )
