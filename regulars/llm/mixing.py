"""Mixing sources to target weights by balanced sampling.

A source's sampling rate is its target divided by its size in words. Each document's copy count is
that rate, rounded up or down by the cube method. The sampled word count is within half the source's
longest document of its target, and the document count is within two of its expected value.

Null is treated as its own source and sorts last. Null and empty texts have size 0 and are sampled
normally, but a source with no words contributes no rows. Duplicate rows are counted individually
and share a combined copy count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import or_zero
from regulars.llm.cube import round_balanced
from regulars.llm.expressions import word_count
from regulars.llm.rows import (
    doc_id_from_key,
    repeat_rows,
    row_key,
    replicate_rows_by_key,
)
from regulars.operators.skew import running_sum, salted_join, scan_groups
from regulars.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to match the source weights. See ``plan_mix``."""
    return replicate_rows_by_key(
        docs, plan_mix(docs, weights, total_share, max_copies, seed)
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_rows: int = 1024,
) -> DataFrame:
    """Compute how many copies of each distinct row to include in the mix.

    ``weights`` maps source names to weights (0 if missing), or is a sequence cycled over the
    sources in code point order. The word budget is ``total_share`` times the total word count. Each
    source is capped at ``max_copies`` times its size, and any shortfall is redistributed to the
    other sources.

    Each plan row has the row ``key``, ``source``, ``size``, the number of identical ``rows``, the
    source's ``source_size`` and ``target``, and the total ``copies`` across those identical rows.
    """
    units_df = materialize(
        docs.select(
            row_key().alias("key"), "source", word_count(F.col("text")).alias("size")
        )
        .groupBy("key", "source", "size")
        .agg(F.count("*").alias("rows"))
        .withColumn("stratum", F.struct(F.isnull("source").alias("unnamed"), "source"))
    )
    sources_df = units_df.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("stratum_units"),
    )
    targets_df = _with_targets(
        materialize(_with_weights(sources_df, weights)), total_share, max_copies
    )
    rate = or_zero(F.try_divide("target", "source_size"))
    expected_df = salted_join(
        units_df, materialize(targets_df), ["stratum"], "inner", "key"
    )
    expected_df = materialize(expected_df.withColumn("copies", F.col("rows") * rate))
    rounded_df = round_balanced(expected_df, seed, block_rows)
    return rounded_df.select(
        "key", "source", "size", "rows", "source_size", "target", "copies"
    )


def expand_plan_to_rows(plan_df: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, identified by ``doc_id``."""
    copies_per_row = F.expr("(copies + repeat_number) div `rows`")
    return (
        repeat_rows(plan_df, "rows", "repeat_number")
        .withColumns(
            {"doc_id": doc_id_from_key(F.col("key")), "copies": copies_per_row}
        )
        .drop("key", "rows", "repeat_number")
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit([*named_weights]).cast("array<string>"),
            F.lit([*named_weights.values()]),
        )
        weight = F.when(
            F.col("stratum.unnamed"), float(weights.get(None, 0))
        ).otherwise(F.try_element_at(weight_map, "stratum.source"))
        return sources_df.withColumn("weight", or_zero(weight))
    ranked_df = scan_groups(
        sources_df, [], ["stratum"], {"rank": running_sum(F.lit(1))}
    )
    weight_index = ((F.col("rank") - 1) % len(values)).cast("int")
    return ranked_df.withColumn("weight", F.lit(values)[weight_index]).drop("rank")


def _with_targets(
    sources_df: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget across sources by weighted water-filling.

    The level is the number of words per unit weight that exhausts the budget. Sources saturate in
    order of capacity / weight. For each source, assuming all earlier ones are saturated gives a
    lower bound on the level, and the largest bound is exact.
    """
    capacity = F.col("source_size") * max_copies
    weight = F.col("weight")
    total_words, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    cumulative_df = scan_groups(
        sources_df.filter(weight > 0).withColumn("full_at", capacity / weight),
        [],
        ["full_at", "stratum"],
        {
            "capacity_so_far": running_sum(capacity),
            "weight_so_far": running_sum(weight),
        },
    )
    remaining_words = F.lit(total_words) * total_share - (
        F.col("capacity_so_far") - capacity
    )
    remaining_weight = F.lit(total_weight) - (F.col("weight_so_far") - weight)
    level = (
        cumulative_df.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources_df.withColumn("target", F.least(capacity, weight * level)).drop(
        "weight"
    )
