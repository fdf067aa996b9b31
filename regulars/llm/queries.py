"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.columns import or_false
from regulars.llm.compression_classifier import (
    CompressionClassifier,
    fit_compression_classifier,
    score_quality,
)
from regulars.llm.expressions import words
from regulars.llm.language import fit_language_model, identify_language
from regulars.llm.line_dedup import remove_repeated_lines
from regulars.llm.mixing import expand_plan_to_rows, plan_mix
from regulars.llm.neighbours import nearest_neighbours
from regulars.llm.pieces import encode_pieces, load_vocabulary
from regulars.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from regulars.llm.simhash import near_duplicate_groups
from regulars.llm.substring_dedup import remove_repeated_passages
from regulars.llm.tables import read_corpus_table
from regulars.operators.keys import key_set

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIN_QUALITY_SCORE = 0.3
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids get null: neither training nor held-out."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``size`` in words, source ``target`` and sampled words (``taken``)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixed = expand_plan_to_rows(plan_mix(docs, SOURCE_WEIGHTS, MIX_SHARE))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", or_false(is_held_out).alias("held_out"), "lang_pred", "score"
    )


def quality_model(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the quality classifier on the labels table, holding out 20% of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_compression_classifier(
        docs, labels.withColumnRenamed("quality", "label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        or_false(_assign_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen three-line sequences removed."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_spans", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision.

    Documents labelled as high quality serve as the reference corpus.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    reference_docs = docs.join(
        key_set(positive_labels, ["doc_id"]), "doc_id", "left_semi"
    )
    return apply_quality_rules(docs, fit_likelihood_ratio(docs, reference_docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document. ``round_trip`` is true if the ids decode to the exact input text."""
    vocabulary = load_vocabulary(spark, model_path)
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of those whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), NUM_NEIGHBOURS
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the previously seen 20-word sequences removed from each document."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
