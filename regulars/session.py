"""Spark session setup and the shared folder where jobs store intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from regulars.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Results never depend on these settings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A long-running stream must not accumulate checkpoints from every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every batch runs the same plans, so cache the generated code and share it across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "regulars") -> SparkSession.Builder:
    """Return a builder with ``SESSION_SETTINGS``. ``spark-submit`` sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="regulars-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in the shared folder. It is deleted on application exit."""
    return str(TemporaryFolder(spark, shared_folder(spark)))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that executor loss can't change its contents."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block so that streams don't leak files."""
    spark = df.sparkSession
    with TemporaryFolder(spark, shared_folder(spark)) as folder:
        df.write.parquet(f"{folder}/rows")
        yield spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk within a ``with`` block, for reuse across writes."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
