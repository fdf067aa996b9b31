"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.sources.parquet import table_path

COLUMN_TYPES = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
}


def cast_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns that ``COLUMN_TYPES`` lists for ``table`` and cast them to their types."""
    return df.select(
        *(F.col(name).cast(dtype) for name, dtype in COLUMN_TYPES[table].items())
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return cast_to_table_schema(spark.read.parquet(table_path(data_dir, table)), table)
