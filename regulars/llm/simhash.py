"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import (
    TokenizedTexts,
    positions_within_groups,
    iter_text_batches,
)
from regulars.llm.pivots import link_fingerprints
from regulars.llm.rows import (
    doc_id_from_key,
    document_key,
    row_key,
    replicate_rows_by_key,
)
from regulars.operators.components import component_roots
from regulars.operators.skew import salted_join
from regulars.session import materialize

HASH_SEED = 42
_BATCH_BYTES = 1 << 19


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text``.

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Shorter
    texts form a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        result = np.zeros(len(texts), dtype=np.int64)
        for offset, batch in iter_text_batches(texts, _BATCH_BYTES):
            result[offset : offset + len(batch)] = _compute_fingerprints(
                batch, shingle_words
            )
        return pa.array(result)

    return simhash_udf(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = np.repeat(words.firsts, shingle_counts) + positions_within_groups(
        shingle_counts
    )
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )

    has_words = shingle_counts > 0
    shingle_offsets = (np.cumsum(shingle_counts) - shingle_counts)[has_words]
    result = np.zeros(len(texts), dtype=np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        result[has_words] |= (2 * bit_counts > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return result.view(np.int64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Rows are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, so all texts without words are connected too. ``component_id`` is the minimum
    id in the connected component, and is null only if all its ids are null. Sharing an id doesn't
    connect two rows.
    """
    fingerprints = _fingerprint_documents(docs, document_key(), shingle_words)
    representatives = materialize(
        _find_group_representatives(fingerprints, max_distance, cell_rows)
    )
    return salted_join(
        fingerprints, representatives.hint("merge"), ["fingerprint"], "inner", "key"
    ).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        "fingerprint",
        doc_id_from_key(F.col("leader")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each of the ``near_duplicate_groups``."""
    representatives = _find_group_representatives(
        _fingerprint_documents(docs, row_key(), shingle_words), max_distance, cell_rows
    )
    keys_to_keep = representatives.select(F.col("leader").alias("key")).distinct()
    return replicate_rows_by_key(docs, keys_to_keep.withColumn("copies", F.lit(1)))


def _fingerprint_documents(
    docs: DataFrame, key: Column, shingle_words: int
) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words)
    return materialize(
        docs.select(key.alias("key"), fingerprint_col.alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the minimum key in its group (``leader``).

    Identical fingerprints are deduplicated before any comparison.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = link_fingerprints(nodes.select("fingerprint"), max_distance, cell_rows)
    roots = component_roots(edges).withColumnRenamed("node", "fingerprint")
    components = nodes.join(roots.hint("merge"), "fingerprint", "left")
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    min_keys = (
        components.groupBy("root").agg(F.min("key").alias("leader")).hint("merge")
    )
    return salted_join(components, min_keys, ["root"], "inner", "key").select(
        "fingerprint", "leader"
    )
