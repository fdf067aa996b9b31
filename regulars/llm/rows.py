"""Document keys and schema-agnostic helpers for joining results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.session import materialize

KEY_TYPE = "struct<unnamed:boolean,id:bigint,digest:bigint>"
_REPEAT_BATCH_SIZE = 1 << 16
_HASH_RANGE = 1 << 62
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(*extra_cols: Column) -> Column:
    """Build a struct key with no null fields that identifies a document and defines its order."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64("text", *extra_cols).alias("digest"),
    )


def row_key() -> Column:
    """Build a key like ``document_key`` that is equal only for rows matching in every column."""
    return document_key(F.to_json(F.struct("*").dropFields("text")))


def doc_id_from_key(key: Column) -> Column:
    return F.when(~key["unnamed"], key["id"])


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name."""
    temp_col = _unique_column_name(df, "_result")
    # A generator is evaluated once, whereas an alias would be inlined into every downstream filter.
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its upstream shuffle files.

    The files are never read again, even after executor loss. Without cleanup they would occupy
    executor disk space during later shuffles, until garbage collection triggers their removal.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting when it is created.
        cleanup_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(cleanup_df)


def join_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the fields of ``build_result(found)`` as columns.

    ``findings`` has at most one row per document, with its ``key`` and a ``found`` array. Documents
    without findings get an empty array. Materializing the findings first leaves a plain join that
    Spark can split when duplicate rows cause skew, and frees the upstream shuffle files before the
    texts are shuffled.
    """
    key_col = _unique_column_name(docs, "_key")
    found_col = _unique_column_name(docs, "_found")
    materialized = materialize_and_release(findings.select("key", "found")).toDF(
        key_col, found_col
    )
    joined = docs.withColumn(key_col, document_key()).join(
        materialized.hint("merge"), key_col, "left"
    )
    return with_struct_fields(
        joined, build_result(F.coalesce(found_col, F.array()))
    ).drop(key_col, found_col)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based copy index in ``index_col``."""
    first = F.col(index_col)
    last = F.col(count_col).cast("long") - 1
    return (
        df.filter(last >= 0)
        .withColumn(
            index_col, F.explode(F.sequence(F.lit(0), last, F.lit(_REPEAT_BATCH_SIZE)))
        )
        .withColumn(
            index_col,
            F.explode(F.sequence(first, F.least(last, first + _REPEAT_BATCH_SIZE - 1))),
        )
    )


def replicate_rows_by_key(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each distinct row ``copies`` times, inner joining to ``copy_counts`` on row key."""
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    distinct = keyed.dropDuplicates(["key"])
    selected = copy_counts.filter(F.col("copies") > 0).select("key", "copies")
    return repeat_rows(
        distinct.join(selected.hint("merge"), "key"), "copies", "copy"
    ).select("row.*")


def hash_sample(df: DataFrame, column: str, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` rows by hashing the unique ``column``.

    Rows whose hash is too large to be selected are filtered out first. Otherwise every task would
    send its own top ``size`` rows to a single partition.
    """
    row_hash = F.pmod(F.xxhash64(F.lit("sample"), column), F.lit(_HASH_RANGE))
    fraction = min(1, (2 * size + 50) / max(df.count(), 1))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE)).orderBy(row_hash).limit(size)
    )
