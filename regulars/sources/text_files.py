"""Read folders of headerless UTF-8 text files.

Files are read as raw lines rather than as CSV, so rejected lines can be preserved verbatim and
quotes inside ids are treated literally. ``functions.parsing`` applies the fixed schemas.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.sources.parquet import file_stream, landing_time

BYTE_ORDER_MARK = "\ufeff"
_NUMBER_WIDTH = 15


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read each line as ``file_name``, ``landed_at``, ``block_start`` and ``raw_line``.

    Unless ``line_end`` is given, LF, CR and CRLF are all treated as line terminators.
    """
    return _with_file_metadata(spark.read.text(folder, lineSep=line_end))


def stream_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Stream lines from files that land in a folder, with the same columns as ``read_lines``."""
    return _with_file_metadata(file_stream(spark).text(folder, lineSep=line_end))


def natural_sort_key(file_name: Column) -> Column:
    """Return a natural sort key for file names, so that ``gw-9`` sorts before ``gw-10``."""
    padded = F.regexp_replace(file_name, "[0-9]+", f"{'0' * _NUMBER_WIDTH}$0")
    return F.regexp_replace(padded, f"0*([0-9]{{{_NUMBER_WIDTH},}})", "$1")


def writable_lines(lines: DataFrame) -> DataFrame:
    """Select only ``raw_line``, escaped so that it round-trips through text files unchanged."""
    # The low 33 bits of the generated id hold the row index within the partition.
    is_first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    return lines.select(escape_leading_bom(is_first))


def escape_leading_bom(is_first: Column) -> Column:
    """Return ``raw_line``, doubling a BOM at the start of a file because readers strip one."""
    line = F.col("raw_line")
    extra_bom = F.when(is_first & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    return F.concat_ws("", extra_bom, line).alias("raw_line")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    # Spark returns the name URI-encoded, where a plus sign is a literal rather than a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return df.select(
        file_name.alias("file_name"),
        landing_time().alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("raw_line"),
    )
