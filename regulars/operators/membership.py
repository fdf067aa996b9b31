"""A blocked Bloom filter over pairs, stored as a table so it need not fit on one machine.

Each pair hashes to one block of four 64-bit words and sets two bits in each word. The filter is
built with a ``bit_or`` per block and probed with a join on the block number. At 14 pairs per
40-byte row, it uses under 3 bytes per pair and has a false positive rate of about 0.1%.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import bit_mask, or_false
from regulars.schemas import PAIR

PAIRS_PER_BLOCK = 14
MIN_BLOCKS = 1024
WORDS = ("word_0", "word_1", "word_2", "word_3")


def _block(hash_col: Column, block_cnt: int) -> Column:
    return F.pmod(hash_col, F.lit(block_cnt).cast("bigint"))


def _word_mask(hash_col: Column, word_idx: int) -> Column:
    second_hash = F.xxhash64(hash_col)
    low, high = (
        F.shiftright(second_hash, 12 * word_idx + shift).bitwiseAND(63)
        for shift in (0, 6)
    )
    return bit_mask(low).bitwiseOR(bit_mask(high))


def _all_bits_set(hash_col: Column) -> Column:
    missing_bits = (
        _word_mask(hash_col, i).bitwiseAND(F.bitwise_not(word))
        for i, word in enumerate(WORDS)
    )
    return reduce(operator.and_, (bits == 0 for bits in missing_bits))


def build_filter_blocks(df: DataFrame, hash_col: Column, block_cnt: int) -> DataFrame:
    """Build the non-empty filter blocks from any 64-bit hash column. Duplicates are allowed."""
    words = [
        F.bit_or(_word_mask(hash_col, i)).alias(word) for i, word in enumerate(WORDS)
    ]
    return df.groupBy(_block(hash_col, block_cnt).alias("block")).agg(*words)


def block_might_contain(hash_col: Column, block_cnt: int) -> Column:
    """Return a join condition for ``build_filter_blocks`` output that has no false negatives."""
    return (_block(hash_col, block_cnt) == F.col("block")) & _all_bits_set(hash_col)


def estimate_block_count(pairs: DataFrame) -> int:
    """Size the filter using an approximate distinct count, which avoids shuffling the pair ids."""
    pair_cnt = pairs.select(F.approx_count_distinct(F.xxhash64(*PAIR), 0.03)).first()[0]
    return max(MIN_BLOCKS, pair_cnt // PAIRS_PER_BLOCK)


def build_filter(pairs: DataFrame, block_cnt: int) -> DataFrame:
    """Build the non-empty filter blocks for ``pairs``. Duplicates are allowed."""
    return build_filter_blocks(pairs, F.xxhash64(*PAIR), block_cnt)


def probe_filter(pairs: DataFrame, blocks: DataFrame, block_cnt: int) -> DataFrame:
    """Flag distinct ``pairs`` with ``maybe_recurrent``, always true for pairs in the filter."""
    hash_col = F.xxhash64(*PAIR)
    maybe_recurrent = or_false(_all_bits_set(hash_col)).alias("maybe_recurrent")
    probes = pairs.select(*PAIR, _block(hash_col, block_cnt).alias("block"))
    return probes.join(blocks, "block", "left").select(*PAIR, maybe_recurrent)
