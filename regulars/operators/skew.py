"""Joins and ordered window functions that stay parallel under data skew.

Aggregations need no special handling, because Spark partially aggregates before the shuffle.
Joins and windows send all rows of a key to one task. These helpers first detect hot keys in a
sample and fall back to a plain join or window if there are none. Sampling only affects the query
plan: results are the same whichever keys are detected.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regulars.functions.columns import or_zero
from regulars.session import materialize, shuffle_partitions

HOT_ROWS_SETTING = "spark.regulars.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
SAMPLE_ROWS_PER_HOT_KEY = 100

# The hot key limit is the larger of this value and the shuffle partition count, so any key beyond
# the limit has fewer rows than an average task.
MIN_HOT_KEY_CAPACITY = 1000

_SLICE = "_slice"
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have too many rows for one task. Falsy if there are none.

    ``sizes`` maps each key's hash to its estimated size, as a multiple of the hot key threshold.
    """

    keys: tuple[str, ...]
    sizes: Mapping[int, float]

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def matches(self) -> Column:
        return _key_hash(self.keys).isin(*self.sizes)

    def fan_out(self, most: int) -> Column:
        """Return the salt bucket count: a power of four based on key size, capped at ``most``."""
        hashes_by_fan_out = defaultdict(list)
        for key_hash, size in self.sizes.items():
            hashes_by_fan_out[min(most, 4 ** math.ceil(math.log(4 * size, 4)))].append(
                key_hash
            )
        cases = (
            F.when(_key_hash(self.keys).isin(hashes), n)
            for n, hashes in hashes_by_fan_out.items()
        )
        return F.coalesce(*cases, F.lit(1))


NO_HOT_KEYS = HotKeys((), {})


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(len(keys)), *keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``df`` to find keys with roughly ``spark.regulars.hotKeyRows`` rows or more."""
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    sample_threshold = min(SAMPLE_ROWS_PER_HOT_KEY, threshold)
    top_keys = (
        df.select(*keys)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(_key_hash(keys).alias("key_hash"))
        .count()
        .filter(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"), "key_hash")
        .limit(max(MIN_HOT_KEY_CAPACITY, shuffle_partitions(df.sparkSession)))
    )
    return HotKeys(
        tuple(keys),
        {key_hash: n / sample_threshold for key_hash, n in top_keys.collect()},
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a ``lookup`` that has few rows per key.

    Rows with a hot key are salted by hashing the ``salt_by`` column, and the matching lookup rows
    are replicated for each salt value.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    hot_keys = find_hot_keys(df, on) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup, list(on), how)
    fan_out = hot_keys.fan_out(most=4 * shuffle_partitions(df.sparkSession))
    salted = df.withColumn(_SALT, F.pmod(F.hash(salt_by), fan_out))
    replicated = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), fan_out - 1)))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def apply_with_single_shuffle(
    df: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a ``transform`` whose aggregations and windows all group by at least ``hot_keys.keys``.

    Repartitioning by those keys up front avoids further shuffles. Rows with hot keys would
    overload one task, so they skip the repartition and go through ``hot_transform``, which
    defaults to ``transform``.
    """
    if not hot_keys:
        return transform(df.repartition(*hot_keys.keys))
    non_hot_result = transform(
        df.filter(~hot_keys.matches()).repartition(*hot_keys.keys)
    )
    return non_hot_result.unionByName(
        (hot_transform or transform)(df.filter(hot_keys.matches()))
    )


@dataclass(frozen=True)
class Scan:
    """A window function computed as a parallel scan over consecutive slices of a group.

    ``within`` is the window function itself. ``summary`` aggregates a slice to one value, given
    the sort key; ``across`` derives each slice's carry from the other slices' summaries; and
    ``mend`` merges the slice-local result with that carry.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    mend: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> Scan:
    """Build a scan for the running sum of a non-null value, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_preceding_rows(window)),
        mend=lambda local_sum, carry: local_sum + or_zero(carry),
    )


def earlier_min(value: Column) -> Scan:
    """Build a scan for the minimum value over all preceding rows."""
    return Scan(
        within=lambda window: F.min(value).over(_preceding_rows(window)),
        summary=lambda sort_key: F.min(value),
        across=lambda minima, window: F.min(minima).over(_preceding_rows(window)),
        mend=F.least,
    )


def previous(value: Column) -> Scan:
    """Build a scan equivalent to ``lag``. ``value`` must be non-null, such as a struct."""
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda last_values, window: F.lag(last_values).over(window),
        mend=F.coalesce,
    )


def following(value: Column) -> Scan:
    """Build a scan equivalent to ``lead``. ``value`` must be non-null, such as a struct."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda first_values, window: F.lead(first_values).over(window),
        mend=F.coalesce,
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a column per scan, partitioned by ``keys`` and sorted ascending by ``order_by``.

    If ``keys`` is empty, all rows form one group.
    """

    def apply_scans(input_df: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return input_df.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )

    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return apply_scans(df, *keys)

    # Range bounds are resampled on every evaluation, so materialize the slices to keep both uses
    # consistent.
    slices = materialize(
        df.filter(hot_keys.matches())
        .repartitionByRange(4 * shuffle_partitions(df.sparkSession), *keys, *order_by)
        .withColumn(_SLICE, F.struct(*keys, F.spark_partition_id().alias("_no")))
    )
    slice_window = Window.partitionBy(*(f"{_SLICE}.{key}" for key in keys)).orderBy(
        f"{_SLICE}._no"
    )
    summaries = slices.groupBy(_SLICE).agg(
        *(scan.summary(F.struct(*order_by)).alias(name) for name, scan in scans.items())
    )
    carry_exprs = [
        scan.across(F.col(name), slice_window).alias(name)
        for name, scan in scans.items()
    ]

    # Safe to broadcast: range partitioning yields at most (partitions + hot keys) slices.
    carries = F.broadcast(
        summaries.select(_SLICE, F.struct(*carry_exprs).alias("_carry"))
    )
    merge_exprs = {
        name: scan.mend(F.col(name), F.col("_carry")[name])
        for name, scan in scans.items()
    }
    hot_result = (
        apply_scans(slices, _SLICE).join(carries, _SLICE).withColumns(merge_exprs)
    )
    return apply_scans(df.filter(~hot_keys.matches()), *keys).unionByName(
        hot_result.drop(_SLICE, "_carry")
    )
