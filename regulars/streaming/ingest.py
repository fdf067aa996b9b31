"""Streaming ingestion of text files, broker messages and typed rows into the transactions table.

If the store maintains restated customer sets and ratios, each batch updates those as well.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars import schemas
from regulars.functions.parsing import (
    SEPARATOR,
    filter_valid,
    parse_transactions,
    filter_invalid,
)
from regulars.jobs import restating, transactions
from regulars.operators.keys import key_set
from regulars.schemas import MESSAGE_POSITION
from regulars.session import cached
from regulars.sources.messages import decode
from regulars.sources.text_files import natural_sort_key, stream_lines
from regulars.storage.store import Store, Table
from regulars.storage.tables import (
    CUSTOMER_MONTHS,
    LIVE_RATIOS,
    ROWS_WITHOUT_ID,
    TRANSACTIONS,
)
from regulars.streaming.runner import Run, apply_batches

QUARANTINED_LINES = Table(
    "quarantined_lines", "file_name string, raw_line string, reason string"
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages", f"{schemas.MESSAGES}, reason string"
)

UPSERTED_TABLES = (TRANSACTIONS, CUSTOMER_MONTHS, LIVE_RATIOS)


def ingest_files(
    input_dir: str,
    store: Store,
    run: Run,
    separator: str = SEPARATOR,
    line_end: str | None = None,
) -> None:
    """Upsert valid lines from files that land in ``input_dir``, and quarantine invalid ones.

    Lines with the same id resolve to the latest arrival, ordered by batch, then file landing time,
    then file name (natural sort), then position within the file.
    """

    def process_batch(batch_df: DataFrame) -> None:
        # Each file block is read sequentially by one task, so these ids increase within a block.
        numbered_df = batch_df.withColumn("line_no", F.monotonically_increasing_id())
        parsed_df = parse_transactions(numbered_df, F.col("raw_line"), separator)
        valid_df = transactions.with_arrival(
            filter_valid(parsed_df),
            transactions.get_or_create_delivery(
                store, transactions.FILES, always_new=True
            ),
            at=F.col("landed_at"),
            source=natural_sort_key(F.col("file_name")),
            part=F.col("block_start"),
            seq=F.col("line_no"),
        )
        store.together(
            lambda: transactions.upsert(store, valid_df),
            lambda: store.append(QUARANTINED_LINES, filter_invalid(parsed_df)),
        )

    lines_df = stream_lines(store.spark, input_dir, line_end)
    apply_batches(
        lines_df, store, run, process_batch, [*UPSERTED_TABLES, QUARANTINED_LINES]
    )


def ingest_messages(messages_df: DataFrame, store: Store, run: Run) -> None:
    """Upsert an at-least-once message stream, and quarantine each invalid message once.

    Messages with the same id resolve to the latest by broker timestamp, then topic, partition and
    offset. A redelivered message is an exact duplicate, so the upsert is idempotent.
    """

    def quarantine(invalid_df: DataFrame) -> None:
        join_keys = list(MESSAGE_POSITION)
        new_df = invalid_df.distinct()
        if store.folders(QUARANTINED_MESSAGES):
            # Offsets only increase, so Parquet statistics skip all but recent quarantined rows.
            is_recent = (
                F.col("msg_offset") >= invalid_df.agg(F.min("msg_offset")).first()[0]
            )
            quarantined_df = store.read(QUARANTINED_MESSAGES).filter(is_recent)
            duplicates_df = quarantined_df.join(
                key_set(invalid_df, join_keys), join_keys, "left_semi"
            )
            new_df = new_df.join(duplicates_df, join_keys, "left_anti")
        store.append(QUARANTINED_MESSAGES, new_df)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(decode(batch_df)) as parsed_df:
            valid_df = transactions.with_arrival(
                filter_valid(parsed_df),
                transactions.get_or_create_delivery(store, transactions.MESSAGES),
                at=F.col("msg_time"),
                source=F.col("topic"),
                part=F.col("msg_partition"),
                seq=F.col("msg_offset"),
            )
            # Write sequentially: concurrent writes would each decode the batch to fill the cache.
            transactions.upsert(store, valid_df)
            quarantine(filter_invalid(parsed_df))

    apply_batches(
        messages_df, store, run, process_batch, [*UPSERTED_TABLES, QUARANTINED_MESSAGES]
    )


def ingest_feed(feed_df: DataFrame, store: Store, run: Run) -> None:
    """Upsert a typed stream by highest ``seq``, storing rows without an id separately."""

    def process_batch(batch_df: DataFrame) -> None:
        transactions.upsert_feed(store, batch_df)

    apply_batches(
        feed_df, store, run, process_batch, [*UPSERTED_TABLES, ROWS_WITHOUT_ID]
    )


def files_to_ratios(
    history_df: DataFrame,
    input_dir: str,
    store: Store,
    run: Run,
    separator: str = SEPARATOR,
    line_end: str | None = None,
) -> None:
    """Run the full pipeline from history and raw files to transactions, customer sets and ratios.

    The file backlog is ingested before the sets are first built, which is cheaper than restating
    them. Rerunning with the same store and checkpoint resumes where the last run stopped.
    """
    if not transactions.is_loaded(store):
        transactions.load_history(store, history_df)
    if not restating.is_started(store):
        ingest_files(input_dir, store, replace(run, every=None), separator, line_end)
        restating.start(store, transactions.read_transactions(store))
    ingest_files(input_dir, store, run, separator, line_end)
