import pytest
from pyspark.sql import DataFrame, SparkSession

from regulars.llm.tables import read_corpus_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, medium_dir: str) -> list:
    return read_corpus_table(spark, medium_dir, "documents").collect()


@pytest.fixture(scope="session")
def sample_quality(spark: SparkSession, medium_dir: str) -> dict[int, int]:
    return dict(
        read_corpus_table(spark, medium_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
