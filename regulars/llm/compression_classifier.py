"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. The difference in compressed size per
input byte is converted to a probability by logistic calibration on held-out labelled texts. The
better compression rate is a second feature: repetitive text compresses well under either
dictionary, so its small difference does not mean that its quality is ambiguous.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.dictionaries import make_compressor, train_dictionary
from regulars.llm.expressions import let
from regulars.llm.rows import hash_sample, with_struct_fields
from regulars.session import materialize

# Compress texts in chunks, since the dictionary has no effect far into a long text.
CHUNK_BYTES = 1024

# The bad dictionary is smaller so that it captures patterns specific to bad texts, not common words.
GOOD_DICTIONARY_BYTES = 110 << 10
BAD_DICTIONARY_BYTES = 16 << 10

_SNIPPET_BYTES = 256
_RIDGE_PENALTY = 0.02
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model. The log odds that a text is good are ``slopes @ features + intercept``."""

    good_dictionary: bytes
    bad_dictionary: bytes
    slopes: tuple[float, float]
    intercept: float


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 4 << 20,
) -> CompressionClassifier:
    """Fit on the documents labelled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``label``).

    Uses a hash sample of at most ``sample_rows`` labelled documents. Half train the dictionaries, on
    at most ``sample_bytes`` of snippets each, and half are held out for calibration. Duplicate texts
    fall in the same split. Null, conflicting and other labels are ignored, as are empty texts.
    If the calibration set lacks either class, the model predicts the smoothed share of good texts.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, sample_rows))
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    good_dictionary, bad_dictionary = (
        train_dictionary(
            _sample_snippets(sample.filter(~is_holdout & has_label), sample_bytes), size
        )
        for has_label, size in (
            (F.col("label") == 1, GOOD_DICTIONARY_BYTES),
            (F.col("label") == 0, BAD_DICTIONARY_BYTES),
        )
    )
    features = with_struct_fields(
        sample.filter(is_holdout),
        _compression_features(F.col("text"), good_dictionary, bad_dictionary),
    )
    holdout = np.array(sorted(features.select("difference", "rate", "label").collect()))
    if len(holdout) and np.ptp(holdout[:, 2]):
        return CompressionClassifier(
            good_dictionary,
            bad_dictionary,
            *_fit_logistic_regression(holdout[:, :2], holdout[:, 2]),
        )
    label_counts = dict(sample.groupBy("label").count().collect())
    prior_odds = (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
    return CompressionClassifier(
        good_dictionary, bad_dictionary, (0.0, 0.0), float(np.log(prior_odds))
    )


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """Add ``score``, the probability that the whole text is good. Null or empty text scores 0.

    Rows are scored independently, without a shuffle.
    """

    def predict_probability(features: Column) -> Column:
        difference_slope, rate_slope = model.slopes
        log_odds = (
            difference_slope * features["difference"] + rate_slope * features["rate"]
        )
        return 1 / (1 + F.exp(-log_odds - model.intercept))

    text = F.col("text")
    score = let(
        _compression_features(text, model.good_dictionary, model.bad_dictionary),
        predict_probability,
    )
    return with_struct_fields(
        docs, F.struct(F.when(text != "", score).otherwise(0.0).alias("score"))
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample ``text`` and ``label`` rows. Ids are sampled first to avoid shuffling unused texts."""
    consistent_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    return (
        docs.select("doc_id", "text")
        .filter(F.col("text") != "")
        .join(
            F.broadcast(hash_sample(consistent_labels, "doc_id", sample_rows)), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def _sample_snippets(docs: DataFrame, total_bytes: int) -> list[bytes]:
    """Sample up to ``total_bytes`` of distinct snippets from anywhere in the texts."""

    def split_into_snippets(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(data), F.lit(_SNIPPET_BYTES))
        return F.transform(
            starts, lambda start: F.substring(data, start, _SNIPPET_BYTES)
        )

    snippets = docs.select(
        F.explode(let(F.col("text").cast("binary"), split_into_snippets)).alias(
            "snippet"
        )
    )
    sample = hash_sample(snippets.distinct(), "snippet", total_bytes // _SNIPPET_BYTES)
    return [bytes(row.snippet) for row in sample.collect()]


def _compression_features(
    text: Column, good_dictionary: bytes, bad_dictionary: bytes
) -> Column:
    """Return the difference (bad minus good) and minimum of the compressed sizes per input byte."""

    @F.arrow_udf("difference double, rate double")
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            make_compressor(good_dictionary),
            make_compressor(bad_dictionary),
        ]
        for texts in batches:
            rates = np.zeros((2, len(texts)))
            for row, value in enumerate(texts.cast(pa.large_binary())):
                if data := value.as_py():
                    chunks = _split_into_chunks(data)
                    for i, compressor in enumerate(compressors):
                        rates[i, row] = sum(
                            map(len, map(compressor.compress, chunks))
                        ) / len(data)
            fields = [rates[1] - rates[0], rates.min(axis=0)]
            yield pa.StructArray.from_arrays(fields, ["difference", "rate"])

    return compute_features(text)


def _split_into_chunks(data: bytes) -> list[bytes]:
    num_chunks = -(-len(data) // CHUNK_BYTES)
    return [
        data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], float]:
    """Fit the slopes and intercept by Newton's method. A small ridge penalty keeps them finite."""
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-9
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (fitted * (1 - fitted)) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - fitted) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    slopes = weights[:-1] / std
    return tuple(slopes.tolist()), float(weights[-1] - slopes @ mean)
