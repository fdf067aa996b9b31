"""Named queries that ingest transactions into a store and return the stored results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.jobs import restating, transactions, validation
from regulars.operators.sizing import month_manifest
from regulars.plans.defaults import new_run, new_store
from regulars.schemas import MESSAGE_POSITION, TXN_COLUMNS
from regulars.sources.messages import decode
from regulars.sources.parquet import read_table, table_path
from regulars.sources.replay import replay, restore_text_files
from regulars.streaming import ingest
from regulars.views import run_sql

DATE_RANGE_SQL = "select * from trans where tdate >= :from_date and tdate < :to_date"


def load_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history by month and business, and return a manifest of the written data.

    Each stored month (``none`` for undated rows) has its row count, business count, revenue and
    time range. These metrics are read back from the written files to verify the load.
    """
    store = new_store(spark)
    transactions.load_history(store, spark.read.parquet(table_path(data_dir, "txns")))
    return month_manifest(transactions.read_transactions(store))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming lines and return the quarantined ones with their rejection reasons.

    The reason is the first of ``field_count``, ``empty_field``, ``bad_amt`` and ``bad_tdate`` that
    applies. Raw lines are preserved so that the sender can fix them.
    """
    store = new_store(spark)
    validation.validate_lines(store, read_table(spark, data_dir, "txn_lines"))
    return store.read(validation.REJECTED_LINES)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode broker messages into typed columns, keeping the parseable fields of malformed ones.

    Redeliveries are deduplicated to one row per log offset. Unparseable fields are null, and
    ``is_valid`` is true if every field was parsed.
    """
    return decode(read_table(spark, data_dir, "txn_messages").distinct()).select(
        *MESSAGE_POSITION,
        "key_text",
        *TXN_COLUMNS,
        F.isnull("reason").alias("is_valid")
    )


def merge_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into the history in one batch and report the outcome for each id.

    Each id is ``inserted``, ``updated`` or ``unchanged``. ``old_ym`` and ``new_ym`` identify
    corrections that moved a purchase to another month.
    """
    store = new_store(spark)
    transactions.load_history(store, read_table(spark, data_dir, "txns"))
    return transactions.merge_feed_with_report(
        store, read_table(spark, data_dir, "txn_feed")
    )


def ingest_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delimited files into an empty table keyed by id.

    Returns the table, with the values and month from each id's latest valid line. Invalid lines
    are quarantined and never overwrite existing rows.
    """
    store = new_store(spark)
    input_dir = restore_text_files(read_table(spark, data_dir, "txn_lines"), "line_seq")
    ingest.ingest_files(
        input_dir, store, new_run(spark, flush_at_end=True), line_end="\n"
    )
    return transactions.read_transactions(store).select(*TXN_COLUMNS, "ym")


def ingest_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply at-least-once broker messages to the history with exactly-once semantics.

    Returns the table, with one row per id. Messages stay buffered until a flush is due, to avoid
    rewriting years of history for a small backlog.
    """
    store = new_store(spark)
    transactions.load_history(store, read_table(spark, data_dir, "txns"))
    ingest.ingest_messages(
        replay(spark, data_dir, "txn_messages"), store, new_run(spark)
    )
    return transactions.read_transactions(store).select(*TXN_COLUMNS)


def buffered_ingest_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer the feed, flush it into the history and return each row with its latest ``seq``.

    ``seq`` is null for ids that are not in the feed. Rows with a null id are quarantined.
    """
    store = new_store(spark)
    transactions.load_history(store, read_table(spark, data_dir, "txns"))
    feed = replay(spark, data_dir, "txn_feed")
    ingest.ingest_feed(feed, store, new_run(spark, flush_at_end=True))
    return transactions.read_transactions(store).select(*TXN_COLUMNS, "arrival.seq")


def ingest_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages, files and then a backlog into one table with last-write-wins semantics.

    Returns the table, with each row's source table name in ``origin``.
    """
    store = new_store(spark)
    transactions.load_history(store, read_table(spark, data_dir, "txns"))
    ingest.ingest_messages(
        replay(spark, data_dir, "txn_messages"), store, new_run(spark)
    )
    input_dir = restore_text_files(read_table(spark, data_dir, "txn_lines"), "line_seq")
    ingest.ingest_files(input_dir, store, new_run(spark), line_end="\n")
    transactions.merge_backlog(store, read_table(spark, data_dir, "txn_feed"))

    origin = F.col("arrival.origin")
    source_table = (
        F.when(origin == transactions.MESSAGES, "txn_messages")
        .when(origin == transactions.FILES, "txn_lines")
        .when(origin == transactions.FEED, "txn_feed")
        .otherwise("txns")
    )
    return transactions.read_transactions(store).select(
        *TXN_COLUMNS, source_table.alias("origin")
    )


def sql_over_transactions(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2021, 1, 1),
    to_date: date = date(2022, 1, 1),
) -> DataFrame:
    """Run an ad hoc SQL query on the live table, binding the dates as named parameters.

    Returns the transactions in the date range, including buffered feed rows that have not been
    flushed yet.
    """
    store = new_store(spark)
    transactions.load_history(store, read_table(spark, data_dir, "txns"))
    transactions.upsert_feed(store, read_table(spark, data_dir, "txn_feed"))
    return run_sql(store, DATE_RANGE_SQL, {"from_date": from_date, "to_date": to_date})


def files_to_ratio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the history and raw files, and return the stored ratios.

    The result equals ``ratio_series`` on the corrected table. Pending files are ingested first,
    followed by one full count of customers. Later files trigger incremental restatements.
    """
    store = new_store(spark)
    history = read_table(spark, data_dir, "txns")
    input_dir = restore_text_files(read_table(spark, data_dir, "txn_lines"), "line_seq")
    ingest.files_to_ratios(history, input_dir, store, new_run(spark), line_end="\n")
    return restating.ratio_history(store)
