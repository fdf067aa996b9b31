"""Replay archived tables through the streaming jobs to rebuild or verify their results.

Every row is delivered unchanged. The number of micro-batches scales with the archive size.
"""

import math
import re
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.session import materialize, scratch_folder, shuffle_partitions
from regulars.sources.parquet import (
    INPUT_SCHEMAS,
    batch_bytes,
    read_table,
    stream_parquet,
    table_path,
)
from regulars.sources.text_files import escape_leading_bom, writable_lines
from regulars.storage.files import Location

MIN_FILE_BYTES = 1 << 20
_MAX_FILE_NAME_LENGTH = 200


def replay(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's files in place, for jobs that accept rows in any order."""
    # The braces make the path a glob, which allows a single-file table to be a streaming source.
    return stream_parquet(
        spark, f"{data_dir}/{{{table}.parquet}}", INPUT_SCHEMAS[table]
    )


def archive_bytes(spark: SparkSession, data_dir: str, *tables: str) -> int:
    return sum(Location(spark, table_path(data_dir, table)).size() for table in tables)


def replay_in_order(
    spark: SparkSession, data_dir: str, table: str, *sort_cols: str
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    return stream_in_order(df, sort_cols, archive_bytes(spark, data_dir, table))


def stream_in_order(
    df: DataFrame, sort_cols: Sequence[str], size_bytes: int
) -> DataFrame:
    """Stream ``df``, of roughly ``size_bytes``, with rows ordered by ``sort_cols`` across batches.

    Regardless of size, the rows are range-partitioned into files that are streamed in range order.
    """
    spark = df.sparkSession
    num_batches = max(1, math.ceil(size_bytes / batch_bytes(spark)))
    num_cores = spark.sparkContext.defaultParallelism
    files_per_batch = min(num_cores, 1 + size_bytes // (num_batches * MIN_FILE_BYTES))
    folder = Location(spark, scratch_folder(spark)) / "ranges"
    df.repartitionByRange(num_batches * files_per_batch, *sort_cols).write.parquet(
        str(folder)
    )
    _stagger_modification_times(
        [folder / name for name in sort_part_files(folder.names())]
    )
    return stream_parquet(spark, str(folder), df.schema, files_per_batch)


def sort_part_files(names: Iterable[str]) -> list[str]:
    """Sort Spark part files by part number, since lexicographic order breaks above 99,999."""
    return sorted(names, key=lambda name: (int(name.split("-")[1]), len(name), name))


def restore_text_files(lines: DataFrame, sort_col: str) -> str:
    """Restore archived lines to their files in ``sort_col`` order, and return a glob to stream.

    Each file keeps its ``file_name``, percent-encoded if necessary. A file that is very large, or
    whose lines are interleaved with another's, is split into chunks, each in a different folder.
    """
    spark = lines.sparkSession
    partitioned = lines.repartitionByRange(sort_col).withColumn(
        "range", F.spark_partition_id()
    )
    range_window = Window.partitionBy("range").orderBy(sort_col)
    is_chunk_start = (
        ~F.lag("file_name").over(range_window).eqNullSafe(F.col("file_name"))
    )
    chunks = materialize(
        partitioned.withColumn("is_first", is_chunk_start).withColumn(
            "piece",
            F.max(F.when(F.col("is_first"), F.col(sort_col))).over(range_window),
        )
    )
    folder = Location(spark, scratch_folder(spark))
    (
        chunks.repartition(shuffle_partitions(spark), "piece")
        .sortWithinPartitions("piece", sort_col)
        .select(escape_leading_bom(F.col("is_first")), "piece")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("piece")
        .text(f"{folder}/written", compression="none")
    )
    restored_files, chunk_counts = [], Counter()
    chunk_files = (
        chunks.filter("is_first").select("piece", "file_name").orderBy("piece")
    )
    for chunk_id, file_name in chunk_files.toLocalIterator():
        safe_name = _safe_file_name(file_name)
        chunk_dir = folder / f"written/piece={chunk_id}"
        chunk_counts[safe_name] += 1
        restored_files.append(folder / f"landed/{chunk_counts[safe_name]}/{safe_name}")
        (chunk_dir / chunk_dir.names()[0]).move_to(restored_files[-1])
    _stagger_modification_times(restored_files)
    return f"{folder}/landed/*"


def write_text_files(lines: DataFrame) -> str:
    """Write archived lines to text files in no guaranteed order, and return the output folder."""
    folder = f"{scratch_folder(lines.sparkSession)}/lines"
    writable_lines(lines).write.text(folder)
    return folder


def _safe_file_name(file_name: str) -> str:
    """Return a portable file name that Spark won't treat as hidden or compressed."""
    name = quote(file_name, safe="")[:_MAX_FILE_NAME_LENGTH] or "%"
    reserved = r"^[._]|\.(?=(gz|bz2|deflate|lz4|snappy|zstd?|_COPYING_)$)"
    return re.sub(
        reserved, lambda match: f"%{ord(match[0]):X}", name, flags=re.IGNORECASE
    )


def _stagger_modification_times(files: Sequence[Location]) -> None:
    """Set modification times one second apart, since file streams read the oldest files first."""
    start_epoch_s = int(time.time()) - len(files)
    for index, file in enumerate(files):
        if not file.set_modified(1000 * (start_epoch_s + index)):
            raise OSError(
                f"an ordered replay needs a folder in which file times can be set: {file}"
            )
