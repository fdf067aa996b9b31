"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return the ``documents`` schema and drop any extra columns. See the operator docstrings
for how nulls, empty texts and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.compression_classifier import score_quality
from regulars.llm.line_dedup import remove_repeated_lines
from regulars.llm.mixing import mix_sources
from regulars.llm.pieces import encode_pieces, load_vocabulary
from regulars.llm.queries import (
    MIN_QUALITY_SCORE,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    quality_model,
)
from regulars.llm.simhash import drop_near_duplicates
from regulars.llm.tables import cast_to_table_schema, read_corpus_table
from regulars.session import scratch_folder, session_builder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by a quality classifier trained on the ``sf_dir`` labels; drop null or empty texts."""
    scored = score_quality(
        cast_to_table_schema(docs, "documents"), quality_model(spark, sf_dir)
    )
    return scored.filter(F.col("score") >= MIN_QUALITY_SCORE).drop("score")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and recompute ``n_chars``. No rows are dropped."""
    cleaned = remove_repeated_lines(cast_to_table_schema(docs, "documents"))
    return cast_to_table_schema(
        cleaned.withColumn("n_chars", F.length("text")), "documents"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(cast_to_table_schema(docs, "documents"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the source weights. Copies share an id."""
    return mix_sources(
        cast_to_table_schema(docs, "documents"), SOURCE_WEIGHTS, MIX_SHARE
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids."""
    encoded = encode_pieces(
        cast_to_table_schema(docs, "documents"), load_vocabulary(spark)
    )
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared scratch directory."""
    scratch_dir = scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into the token ids of a training mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(session_builder("corpus").getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
