"""Linking 64-bit fingerprints within a Hamming distance threshold, using pivot-based filtering.

The *pivot table* holds each fingerprint's distance to 64 fixed pivots. By the triangle inequality,
the difference between two fingerprints' distances to any pivot is a lower bound on the distance
between them. Pairs are pruned on that bound, and only the remaining candidates are compared.

Pivot distances also determine the partitioning. The first pivot is the *base*, and each of the 32
*grid* pivots is the base with a disjoint pair of bits flipped. Relative to the base, a grid
coordinate depends only on those two bits, so ``r`` differing bits change at most ``r`` coordinates.
By the pigeonhole principle, a near pair must match on at least one of any ``r + 1`` disjoint bands
of coordinates. A *cell* holds the fingerprints that match on a band, and oversized cells are split
recursively on the remaining coordinates.
"""

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import bounded_ranges
from regulars.operators.skew import salted_join
from regulars.session import materialize

NUM_GRID_PIVOTS = 32
_RANDOM_PIVOTS = [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(32)]
_BASE_PIVOT = _RANDOM_PIVOTS[0]
_GRID_PIVOTS = [
    _BASE_PIVOT ^ 0b11 << 2 * coordinate for coordinate in range(NUM_GRID_PIVOTS)
]
PIVOTS = np.array(_RANDOM_PIVOTS + _GRID_PIVOTS, dtype=np.uint64)

_PIVOT_BATCH_SIZE = 4
_TABLE_ROWS = 1 << 14


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Return edges (``low``, ``high``) with the same connected components as the near-pair graph.

    Input ``fingerprint`` values must be unique. Each cell emits a spanning forest, not every pair.
    """
    if not 0 <= max_distance < NUM_GRID_PIVOTS:
        raise ValueError(f"the distance must be from 0 to {NUM_GRID_PIVOTS - 1}")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            for start, stop in bounded_ranges(sizes, _TABLE_ROWS):
                members = batch["members"][start:stop].flatten().to_numpy()
                cell_ids = np.repeat(np.arange(stop - start), sizes[start:stop])
                roots = members[
                    _find_component_roots(
                        len(members), find_near_pairs(members, cell_ids, max_distance)
                    )
                ]
                edges = np.sort([members, roots], axis=0)[:, roots != members]
                yield pa.record_batch({"low": edges[0], "high": edges[1]})

    cells_df = _partition_into_cells(fingerprints, max_distance, max_cell_rows).filter(
        F.size("members") > 1
    )
    return cells_df.mapInArrow(build_edges, "low long, high long").distinct()


def find_near_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each cell's pairs within ``max_distance``, as index arrays of shape (2, n)."""
    bits = fingerprints.view(np.uint64)
    pivot_table = np.bitwise_count(PIVOTS[:, None] ^ bits).astype(np.int8)

    # Sort by cell and base pivot distance, so that only nearby entries need to be compared.
    sort_keys = cell_ids * 128 + pivot_table[0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_table = pivot_table[:, order]
    left = np.arange(len(sort_keys))
    for offset in range(1, len(sort_keys)):
        left = left[left + offset < len(sort_keys)]
        left = left[sort_keys[left + offset] - sort_keys[left] <= max_distance]
        if not len(left):
            return
        candidates = left
        for start in range(1, len(PIVOTS), _PIVOT_BATCH_SIZE):
            distances = pivot_table[start : start + _PIVOT_BATCH_SIZE]
            lower_bound = np.abs(
                distances.take(candidates, 1) - distances.take(candidates + offset, 1)
            ).max(axis=0)
            candidates = candidates[lower_bound <= max_distance]
            if not len(candidates):
                break
        pairs = order[[candidates, candidates + offset]]
        yield pairs[
            :, np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]]) <= max_distance
        ]


def _find_component_roots(
    num_nodes: int, pair_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(num_nodes)
    for pairs in pair_batches:
        while (needs_merge := roots[pairs[0]] != roots[pairs[1]]).any():
            pairs = pairs[:, needs_merge]
            np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    return roots


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _grid_coordinates(fingerprint: Column) -> Column:
    """Pack each grid pivot distance minus the base distance (-2, 0 or 2) into two bits."""

    def distance_to(pivot: int) -> Column:
        return F.bit_count(fingerprint.bitwiseXOR(_signed_long_literal(pivot))).cast(
            "long"
        )

    codes = (
        F.shiftright(distance_to(pivot) - distance_to(_BASE_PIVOT) + 2, 1)
        for pivot in _GRID_PIVOTS
    )
    return reduce(add, (F.shiftleft(code, 2 * i) for i, code in enumerate(codes)))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with each of ``max_distance + 1`` disjoint bands of unused coordinates.

    Return an empty list if too few coordinates remain.
    """
    unused = [0b11 << 2 * i for i in range(NUM_GRID_PIVOTS) if not mask >> 2 * i & 1]
    num_bands = max_distance + 1
    return (
        [mask | sum(unused[i::num_bands]) for i in range(num_bands)]
        if len(unused) >= num_bands
        else []
    )


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Group fingerprints into ``members`` arrays so that every near pair shares at least one.

    Each array holds at most roughly ``max_cell_rows`` fingerprints.
    """
    cell_keys = ["mask", "cell"]
    members = F.collect_list("fingerprint").alias("members")
    pending_df = fingerprints.withColumns(
        {
            "grid": _grid_coordinates(F.col("fingerprint")),
            "mask": _signed_long_literal(0),
        }
    )
    masks, cell_dfs = [0], []
    while masks:
        refined_masks = {mask: _refine_mask(mask, max_distance) for mask in masks}
        if not all(refined_masks.values()):
            cell_dfs.append(
                _tile_oversized_cells(pending_df, max_cell_rows)
                .groupBy(*cell_keys, "tile")
                .agg(members)
            )
            break
        refinement_map = F.create_map(
            *(
                col
                for mask in masks
                for col in (
                    _signed_long_literal(mask),
                    F.array(*map(_signed_long_literal, refined_masks[mask])),
                )
            )
        )
        assigned_df = pending_df.select(
            "fingerprint",
            "grid",
            F.explode(refinement_map[F.col("mask")]).alias("mask"),
        )
        assigned_df = materialize(
            assigned_df.withColumn("cell", F.col("grid").bitwiseAND(F.col("mask")))
        )
        oversized_df = materialize(
            assigned_df.groupBy(cell_keys)
            .count()
            .filter(F.col("count") > max_cell_rows)
        )
        masks = [
            row.mask % (1 << 64)
            for row in oversized_df.select("mask").distinct().collect()
        ]
        if masks:
            counted_df = salted_join(
                assigned_df, oversized_df, cell_keys, "left", "fingerprint"
            )
            pending_df, assigned_df = (
                counted_df.filter(predicate("count"))
                for predicate in (F.isnotnull, F.isnull)
            )
        cell_dfs.append(assigned_df.groupBy(cell_keys).agg(members))
    return reduce(DataFrame.union, (df.select("members") for df in cell_dfs))


def _tile_oversized_cells(df: DataFrame, max_cell_rows: int) -> DataFrame:
    """Hash-partition cells that cannot be refined further, with one ``tile`` per pair of splits."""
    num_splits = F.ceil(2 * F.col("count") / max_cell_rows)
    split = F.pmod(F.xxhash64("fingerprint"), num_splits)
    other_split = F.col("other_part")
    paired_df = df.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return paired_df.withColumn(
        "tile",
        F.least(split, other_split) * num_splits + F.greatest(split, other_split),
    )
