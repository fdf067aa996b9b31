"""Read a data folder's input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from regulars import schemas
from regulars.functions.times import as_utc

INPUT_SCHEMAS = {
    "txns": schemas.TXNS,
    "txn_feed": schemas.FEED,
    "txn_lines": schemas.TXN_LINES,
    "txn_messages": schemas.MESSAGES,
    "lookback_lines": schemas.LOOKBACK_LINES,
    "saved_ratios": schemas.SAVED_RATIOS,
    "access_requests": schemas.REQUESTS,
    "feed_writes": schemas.FEED_WRITES,
}

BATCH_BYTES_SETTING = "spark.regulars.batchBytes"
BATCH_BYTES_PER_CORE = 128 << 20
FILE_AGE_SETTING = "spark.regulars.maxFileAge"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema from ``INPUT_SCHEMAS``, avoiding schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(table_path(data_dir, table))


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes. Defaults to one input split per core."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming reader for files that land in a folder, oldest first.

    By default Spark skips files more than a week older than the newest, which can drop a delayed
    file that is later moved into the folder. This reader lifts that limit, at the cost of tracking
    every file name. To restore a limit, set ``spark.regulars.maxFileAge``, for example to ``90d``.
    """
    reader = spark.readStream.option(
        "maxFileAge", spark.conf.get(FILE_AGE_SETTING, "36500d")
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", batch_bytes(spark))


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that land in a folder."""
    return file_stream(spark, files_per_batch).schema(schema).parquet(folder)


def landing_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    return as_utc(F.col("_metadata.file_modification_time"))
