"""Run streaming queries with exactly-once semantics."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from regulars.operators.keys import max_broadcast_hashes
from regulars.session import PARTITIONS_SETTING, shuffle_partitions
from regulars.storage.keyed import KeyedTable
from regulars.storage.store import Store, Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and flush settings for a streaming query.

    If the trigger interval ``every`` is set (such as ``"1 minute"``), the query runs until stopped.
    Otherwise it processes the available data and returns. Busy months are flushed every
    ``flush_every`` batches, counted across restarts, or earlier if a buffer exceeds half the key
    broadcast limit. An ``availableNow`` run defers that early flush to the next batch, since a full
    flush may come first and would rewrite the same months again. With ``flush_at_end``, all buffers
    are flushed before returning.

    Spark can't coalesce state store partitions, and fixes their number when the query first starts.
    ``partitions`` overrides the session's shuffle partition count, which is tuned for large batch
    jobs.
    """

    checkpoint: str
    every: str | None = None
    flush_every: int = 144
    flush_at_end: bool = False
    partitions: int | None = None


def _run_until_terminated(
    spark: SparkSession, writer: DataStreamWriter, run: Run
) -> None:
    trigger_options = (
        {"processingTime": run.every} if run.every else {"availableNow": True}
    )
    session_partitions = shuffle_partitions(spark)
    # A query copies the session config on start, so the setting can be restored right after.
    spark.conf.set(PARTITIONS_SETTING, run.partitions or session_partitions)
    try:
        query = (
            writer.option("checkpointLocation", run.checkpoint)
            .trigger(**trigger_options)
            .start()
        )
    finally:
        spark.conf.set(PARTITIONS_SETTING, session_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_batches(
    stream_df: DataFrame,
    store: Store,
    run: Run,
    process_batch: Callable[[DataFrame], None],
    tables: Sequence[Table | KeyedTable] = (),
    afterwards: Callable[[DataFrame], None] | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, and periodically flush or compact ``tables``.

    A batch's writes and its batch id are committed atomically. Spark replays the last batch after a
    restart: the replay is skipped if the batch was committed, and otherwise runs against the same
    table state as before. The ``afterwards`` callback runs once that commit is visible, with the
    same guarantee and in a separate commit.
    """

    def flush_tables(only_busy_months: bool) -> None:
        with store.commit():
            for table in tables:
                if isinstance(table, KeyedTable):
                    table.flush(store, only_busy_months)
                else:
                    store.compact(table)

    def needs_early_flush(table: Table | KeyedTable) -> bool:
        if not isinstance(table, KeyedTable) or table.buffered_upserts(store) < 2:
            return False
        return 2 * store.read(table.buffer).count() > max_broadcast_hashes(store.spark)

    def run_exactly_once(
        step: Callable[[DataFrame], None],
        key_prefix: str,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress_key = f"{key_prefix}/{query_id}"
        with store.commit():
            if batch_id <= store.note(progress_key, -1):
                _log.info("batch %d is already stored", batch_id)
                # Stateful operators update their state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            step(batch_df)
            store.set_note(progress_key, batch_id)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not run.every and any(map(needs_early_flush, tables)):
            flush_tables(only_busy_months=True)
        start_time = time.monotonic()
        run_exactly_once(process_batch, "last_batch", batch_df, batch_id)
        _log.info("batch %d stored in %.1f s", batch_id, time.monotonic() - start_time)
        if afterwards:
            run_exactly_once(afterwards, "last_followed_up", batch_df, batch_id)
        if (batch_id + 1) % run.flush_every == 0 or (
            run.every and any(map(needs_early_flush, tables))
        ):
            flush_tables(only_busy_months=True)

    _run_until_terminated(
        store.spark,
        stream_df.writeStream.outputMode("update").foreachBatch(handle_batch),
        run,
    )
    if run.flush_at_end:
        flush_tables(only_busy_months=False)
