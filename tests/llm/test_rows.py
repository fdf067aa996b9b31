import time
from pathlib import Path

from pyspark.sql import functions as F

from regulars.llm.rows import materialize_and_release


def list_shuffle_files(spark) -> set[Path]:
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    return {
        path
        for local_dir in disk_block_manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*")
    }


def test_materialized_rows_are_readable_after_shuffle_cleanup(spark):
    files_before = list_shuffle_files(spark)
    counts_df = (
        spark.range(0, 1000, 1, 4).groupBy((F.col("id") % 10).alias("digit")).count()
    )
    materialized_df = materialize_and_release(counts_df)

    deadline = time.monotonic() + 30
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert sorted(materialized_df.collect()) == [(digit, 100) for digit in range(10)]


def test_later_queries_keep_their_shuffle_files(spark):
    materialized_df = materialize_and_release(spark.range(0, 100, 1, 4))
    files_before = list_shuffle_files(spark)
    repartitioned_df = materialized_df.repartition(3)
    assert len(repartitioned_df.collect()) == 100
    time.sleep(0.5)
    assert list_shuffle_files(spark) - files_before
