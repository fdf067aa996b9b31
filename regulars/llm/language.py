"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import find_run_starts, iter_text_batches
from regulars.llm.rows import with_struct_fields

UNDETERMINED = "und"

# Cap the number of matrix cells (4 bytes each), since the model is collected and broadcast.
MAX_MODEL_CELLS = 1 << 26

_BLOCK_CHARS = 1 << 16
_BLOCK_CELLS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18

    def cells(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield ``text_index << bits | bucket`` for every n-gram, in blocks of bounded size."""
        for offset, batch in iter_text_batches(texts, _BLOCK_CHARS):
            raw = batch.cast(pa.large_binary()).to_pylist()
            padded = [f" {text.decode(errors='replace').lower()} " for text in raw]
            chars = np.frombuffer("".join(padded).encode("utf-32-le"), dtype=np.uint32)
            text_keys = np.repeat(
                (offset + np.arange(len(raw))) << self.bits, [*map(len, padded)]
            )
            for start in range(0, len(chars), _BLOCK_CHARS):
                block = slice(start, start + _BLOCK_CHARS + self.longest - 1)
                yield np.concatenate(
                    [*self._block_cells(chars[block], text_keys[block])]
                )

    def _block_cells(
        self, chars: np.ndarray, text_keys: np.ndarray
    ) -> Iterator[np.ndarray]:
        hashes = np.ones(min(len(chars), _BLOCK_CHARS), dtype=np.uint32)
        for offset in range(self.longest):
            last_chars = chars[offset : offset + _BLOCK_CHARS]
            count = len(last_chars)
            hashes = ((hashes ^ hashes >> 15)[:count] + last_chars) * _HASH_MULTIPLIER
            in_same_text = text_keys[:count] == text_keys[offset : offset + count]
            yield (text_keys[:count] | hashes >> (32 - self.bits))[in_same_text]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has shape (buckets, languages)."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Counts are pre-aggregated per task, so shuffle size scales with the model, not the corpus.
    """
    num_buckets = 1 << hasher.bits
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    max_languages = MAX_MODEL_CELLS // num_buckets
    doc_counts = dict(
        valid_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer than {hasher.bits} hash bits"
        )
    if not doc_counts:
        return LanguageModel(
            hasher, (), np.zeros(0), np.zeros((num_buckets, 0), dtype=np.float32)
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(num_buckets, dtype=np.int64))
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for language in np.unique(language_ids):
                for cells in hasher.cells(
                    batch["text"].filter(language_ids == language)
                ):
                    np.add.at(counts[language], cells & (num_buckets - 1), 1)
        for language, bucket_counts in counts.items():
            seen = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {"cell": seen * len(doc_counts) + language, "n": bucket_counts[seen]}
            )

    language_id = F.array_position(F.lit([*doc_counts]), F.col("lang")) - 1
    totals = (
        valid_df.select(language_id.alias("language"), "text")
        .mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((num_buckets, len(doc_counts)))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    # Give buckets unseen in training zero weight; smoothing them would favour the rarest language.
    seen = counts.any(axis=1)
    smoothed = counts[seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, dtype=np.float32)
    log_likelihoods[seen] = np.log(smoothed / smoothed.sum(axis=0))
    priors = np.array([*doc_counts.values()]) / sum(doc_counts.values())
    return LanguageModel(hasher, tuple(doc_counts), np.log(priors), log_likelihoods)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's most likely language as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has
    no languages. Ties are broken by language name. Rows are scored independently, without a
    shuffle.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return with_struct_fields(docs, undetermined)
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    hasher = model.grams
    languages = model.languages
    log_priors = model.log_priors

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_joint = log_priors + _sparse_product(texts, hasher, broadcast_matrix.value)
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        fields = [
            pa.array(languages).take(log_joint.argmax(axis=1)),
            pa.array(1 / odds.sum(axis=1)),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    text = F.col("text")
    return with_struct_fields(
        docs, F.when(text.rlike(_LETTER_PATTERN), predict(text)).otherwise(undetermined)
    )


def _sparse_product(
    texts: pa.Array, hasher: CharNgramHasher, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the sparse n-gram count matrix of ``texts`` by ``matrix``."""
    product = np.zeros((len(texts), matrix.shape[1]))
    chunk_size = max(1, _BLOCK_CELLS // matrix.shape[1])
    for block in hasher.cells(texts):
        cells, counts = np.unique(block, return_counts=True)
        for offset in range(0, len(cells), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            rows = cells[chunk] >> hasher.bits
            buckets = cells[chunk] & (len(matrix) - 1)
            terms = matrix.take(buckets, axis=0) * counts[chunk, None]
            starts = find_run_starts(rows)
            product[rows[starts]] += np.add.reduceat(terms, starts)
    return product
