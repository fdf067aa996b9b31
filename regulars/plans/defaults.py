"""Default parameters and scratch storage for the named queries."""

from datetime import date

from pyspark.sql import SparkSession

from regulars.functions.months import Month
from regulars.session import scratch_folder
from regulars.storage.store import Store
from regulars.streaming.runner import Run

AS_OF = date(2021, 9, 20)
CURRENT_MONTH = Month.of(AS_OF)
PREVIOUS_MONTH = CURRENT_MONTH - 1
HISTORY_START = CURRENT_MONTH - 48


def new_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared directory, so that a query depends only on its inputs."""
    return Store(spark, scratch_folder(spark))


def new_run(spark: SparkSession, flush_at_end: bool = False) -> Run:
    """Create a streaming run that reads its source from the beginning and stops at the end."""
    return Run(scratch_folder(spark), flush_at_end=flush_at_end)


def new_stateful_run(spark: SparkSession) -> Run:
    """Like ``new_run``, but with one state partition per core to match each batch's splits."""
    return Run(scratch_folder(spark), partitions=spark.sparkContext.defaultParallelism)
