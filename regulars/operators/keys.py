"""Filter a large table by the keys of a batch without shuffling the table.

Spark only detects that a derived DataFrame is small after it has started shuffling the other side
of a join. This module measures the keys up front and broadcasts them if they fit within
``spark.regulars.broadcastKeyBytes``. ``KeyFilter`` falls back to key hashes, then to a Bloom
filter. If none of these fit, a regular shuffle join is used.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators import membership
from regulars.operators.skew import salted_join
from regulars.session import materialize

BROADCAST_BYTES_SETTING = "spark.regulars.broadcastKeyBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 48
_HASH_BYTES = 8
_ROW_KEY_HASH = "_own_hash"
_BLOCK_BYTES = 8 * (1 + len(membership.WORDS))

# At this load the Bloom filter's false positive rate is about 50%, so it is no longer worthwhile.
_MAX_KEYS_PER_BLOCK = 80


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def max_broadcast_hashes(spark: SparkSession) -> int:
    return _broadcast_limit(spark) // (_HASH_BYTES + ROW_OVERHEAD_BYTES)


def _count_and_check_broadcast(keys_df: DataFrame) -> tuple[int, bool]:
    row_bytes = F.octet_length(F.concat_ws("", *keys_df.columns)) + ROW_OVERHEAD_BYTES
    key_cnt, total_bytes = keys_df.select(F.count("*"), F.sum(row_bytes)).first()
    return key_cnt, (total_bytes or 0) <= _broadcast_limit(keys_df.sparkSession)


def _fits_broadcast(keys_df: DataFrame) -> bool:
    return _count_and_check_broadcast(keys_df)[1]


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


class KeyFilter:
    """Filters a table with few rows per key by whether each key appears in ``batch``.

    If the keys are too large to broadcast, the table is prefiltered by their hashes, or by a Bloom
    filter if the hashes don't fit either. Only the candidate rows are then shuffled and compared
    exactly. Once the Bloom filter reaches the broadcast limit, its false positive rate rises
    gradually.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str]):
        self.rows, self.names = batch, list(keys)
        keys_df = batch.select(*keys)
        key_cnt, keys_fit = _count_and_check_broadcast(keys_df)
        max_blocks = _broadcast_limit(batch.sparkSession) // (
            _BLOCK_BYTES + ROW_OVERHEAD_BYTES
        )
        self._keys = F.broadcast(keys_df) if keys_fit else keys_df.distinct()
        self._hashes = keys_df.select(key_hash(keys).alias("key_hash"))
        self._block_cnt = min(
            math.ceil(key_cnt / membership.PAIRS_PER_BLOCK), max_blocks
        )
        self.hashes_fit = key_cnt <= max_broadcast_hashes(batch.sparkSession)
        self._blocks_fit = key_cnt <= _MAX_KEYS_PER_BLOCK * max_blocks
        self._by_hash_first = not keys_fit and (self.hashes_fit or self._blocks_fit)

    def among(self, df: DataFrame) -> DataFrame:
        candidates = self._by_hash(df, "left_semi") if self._by_hash_first else df
        return candidates.join(self._keys, self.names, "left_semi").select(*df.columns)

    def without(self, df: DataFrame) -> DataFrame:
        if not self._by_hash_first:
            return df.join(self._keys, self.names, "left_anti")
        false_positives = self._by_hash(df, "left_semi").join(
            self._keys, self.names, "left_anti"
        )
        return self._by_hash(df, "left_anti").unionByName(false_positives)

    def among_hashes(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``key_hash`` column matches the hash of a batch key."""
        if self.hashes_fit:
            return df.join(F.broadcast(self._hashes), "key_hash", "left_semi")
        return self._likely_hashes(df).join(
            self._hashes.distinct(), "key_hash", "left_semi"
        )

    def split_off_new(self, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the batch into rows with possibly duplicate keys and rows with definitely new keys.

        A key is a possible duplicate if it repeats in the batch or its hash is in the ``key_hash``
        column of ``existing``. Rows with the same key stay together, and only hashes are shuffled.
        """
        hashes = self._hashes.union(
            self._likely_hashes(existing).select("key_hash")
        ).toDF(_ROW_KEY_HASH)
        duplicate_hashes = (
            hashes.groupBy(_ROW_KEY_HASH).count().filter("count > 1").drop("count")
        )
        duplicate_filter = KeyFilter(materialize(duplicate_hashes), [_ROW_KEY_HASH])
        if not (duplicate_filter.hashes_fit or duplicate_filter._blocks_fit):
            return self.rows, self.rows.limit(0)
        hashed = self.rows.withColumn(_ROW_KEY_HASH, key_hash(self.names))
        candidates, new_rows = (
            duplicate_filter._by_hash(hashed, how) for how in ("left_semi", "left_anti")
        )
        return candidates.drop(_ROW_KEY_HASH), new_rows.drop(_ROW_KEY_HASH)

    def _likely_hashes(self, df: DataFrame) -> DataFrame:
        return (
            self._by_blocks(df, F.col("key_hash"), "left_semi")
            if self._blocks_fit
            else df
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        blocks = membership.build_filter_blocks(
            self._hashes, F.col("key_hash"), self._block_cnt
        )
        return F.broadcast(materialize(blocks))

    def _by_blocks(self, df: DataFrame, hash_col: Column, how: str) -> DataFrame:
        return df.join(
            self._blocks, membership.block_might_contain(hash_col, self._block_cnt), how
        )

    def _by_hash(self, df: DataFrame, how: str) -> DataFrame:
        hash_col = key_hash(self.names)
        if not self.hashes_fit:
            return self._by_blocks(df, hash_col, how)
        return df.join(F.broadcast(self._hashes), hash_col == F.col("key_hash"), how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys can be broadcast; otherwise return ``df``."""
    keys_df = keys_df.select(*keys)
    if not _fits_broadcast(keys_df):
        return df
    return df.join(F.broadcast(keys_df), list(keys), "left_semi")


def key_set(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``keys`` for a semi-join or anti-join against a table with few rows per key."""
    keys_df = df.select(*keys)
    return F.broadcast(keys_df) if _fits_broadcast(keys_df) else keys_df.distinct()


def semi_join_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` appear in ``keys_df``. Both sides may have hot keys.

    If the join requires a shuffle, hot keys are salted using ``salt_col``.
    """
    keys_df = keys_df.select(*keys)
    if _fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), list(keys), "left_semi")
    return salted_join(df, keys_df.distinct(), keys, "left_semi", salt_col)
