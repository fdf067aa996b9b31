"""Tests for when streaming ingestion flushes an oversized buffer to the main table."""

from regulars import schemas
from regulars.operators.keys import BROADCAST_BYTES_SETTING
from regulars.sources.parquet import stream_parquet
from regulars.storage.tables import TRANSACTIONS
from regulars.streaming import ingest
from regulars.streaming.runner import Run
from tests.rows import create_df, values


def test_oversized_buffer_is_flushed_when_next_batch_arrives(
    spark, store, configure, tmp_path
):
    configure(BROADCAST_BYTES_SETTING, 0)
    landing_dir = str(tmp_path / "landing")
    run = Run(str(tmp_path / "checkpoint"))

    def ingest_and_get_flushed_ids(seq: int) -> list[str]:
        row = (seq, "2021-09-21", f"t{seq}", 1, "2021-09-21", "b", "p")
        create_df(schemas.FEED, row).write.parquet(landing_dir, mode="append")
        ingest.ingest_feed(stream_parquet(spark, landing_dir, schemas.FEED), store, run)
        return values(store.read(TRANSACTIONS.main), "id")

    assert [ingest_and_get_flushed_ids(seq) for seq in range(3)] == [
        [],
        [],
        ["t0", "t1"],
    ]
    assert values(TRANSACTIONS.read(store), "id") == ["t0", "t1", "t2"]
