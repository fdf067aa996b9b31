"""Balanced rounding by the cube method (Deville and Tillé, 2004).

Each unit has a size and an expected number of copies. The *flight phase* runs a random walk on the
fractional parts in the null space of two constraints, the sum of copies and the sum of copies times
size, until at most two units are fractional. Each step preserves every unit's expectation. The
*landing phase* then rounds the last two. Flight phases on separate blocks of a stratum also preserve
its totals, so blocks run in parallel and the remaining fractional units are pooled for the next
round (Chauvet, 2009).
"""

from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.session import materialize

NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9


def round_balanced(units: DataFrame, seed: int, block_rows: int) -> DataFrame:
    """Round the ``copies`` column up or down, preserving both totals of every ``stratum``.

    Units must also have a unique ``key``, a ``size``, and their stratum's unit count as
    ``stratum_units``. A task holds about ``block_rows`` units at a time, regardless of stratum size.
    All randomness derives from hashes of the keys and ``seed``, so task retries are deterministic.
    """
    if block_rows < 2 * NUM_CONSTRAINTS:
        raise ValueError(f"a block must hold at least {2 * NUM_CONSTRAINTS} units")
    is_integer = F.col("copies") == F.floor("copies")
    rounded_dfs = [units.filter(is_integer)]
    pending = units.filter(~is_integer).withColumn(
        "blocks", F.ceil(F.col("stratum_units") / block_rows)
    )
    while not pending.isEmpty():
        hashed = pending.withColumn(
            "draw", F.xxhash64(F.lit(seed), F.lit(len(rounded_dfs)), "key")
        )
        hashed = hashed.withColumn("block", F.pmod("draw", "blocks"))
        updated = materialize(
            hashed.groupBy("stratum", "block").applyInArrow(_round_block, hashed.schema)
        )
        rounded_dfs.append(updated.filter(is_integer).select(units.columns))
        next_block_count = F.ceil(F.col("blocks") * NUM_CONSTRAINTS / block_rows)
        pending = updated.filter(~is_integer).withColumn("blocks", next_block_count)
    return reduce(DataFrame.union, rounded_dfs).withColumn(
        "copies", F.col("copies").cast("long")
    )


def _round_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is the stratum's only block."""
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = block["size"].to_numpy()
    fractions, integer_parts = np.modf(block["copies"].to_numpy())
    rng = np.random.default_rng(abs(block["draw"][0].as_py()))
    fractions = run_flight_phase(fractions, sizes, rng)
    if block["blocks"][0].as_py() == 1:
        fractions = run_landing_phase(fractions, sizes)
    copies_idx = block.schema.get_field_index("copies")
    return block.set_column(
        copies_idx, block.field(copies_idx), pa.array(integer_parts + fractions)
    )


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most two are fractional. Each step rounds at least one.

    The first fractional unit moves most, and the others compensate. With the largest units first,
    even an outlier is rounded in this phase, leaving only small units for the landing phase.
    """
    updated = probabilities.astype(float)
    while (
        len(
            pending := np.flatnonzero(
                (updated > _ROUNDING_TOLERANCE) & (updated < 1 - _ROUNDING_TOLERANCE)
            )
        )
        > NUM_CONSTRAINTS
    ):
        direction = _null_space_direction(sizes[pending])
        current = updated[pending]
        forward = 1 / np.max(direction / ((direction > 0) - current))
        backward = 1 / np.max(direction / (current - (direction < 0)))
        step = forward if rng.random() * (forward + backward) < backward else -backward
        updated[pending] += step * direction
    result = np.round(updated)
    result[pending] = updated[pending]
    return result


def _null_space_direction(sizes: np.ndarray) -> np.ndarray:
    """Project the first unit's basis vector onto the null space of the two constraints.

    If all other units have the same size, the projection vanishes, so the last unit is used instead.
    """
    pivot = 0 if np.ptp(sizes[1:]) else -1
    centered = sizes - sizes.mean()
    direction = -1 / len(sizes) - centered * centered[pivot] / (
        centered @ centered or 1
    )
    direction[pivot] += 1
    return direction


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional units, minimizing the error in total size and then in count."""
    pending = np.flatnonzero(probabilities % 1)

    def compute_imbalance(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(rounding) - probabilities[pending]
        return abs(delta @ sizes[pending]), abs(delta.sum())

    rounded = probabilities.copy()
    rounded[pending] = min(product((0, 1), repeat=len(pending)), key=compute_imbalance)
    return rounded
