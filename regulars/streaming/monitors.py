"""Monitoring of feed volume and ingestion latency."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null, or_zero
from regulars.functions.times import seconds_between, time_literal, window_start
from regulars.jobs.transactions import upsert_feed
from regulars.operators.keys import key_set
from regulars.schemas import FEED_WRITES
from regulars.session import staged
from regulars.storage.keyed import KeyedTable
from regulars.storage.store import Store, Table
from regulars.storage.tables import ROWS_WITHOUT_ID
from regulars.streaming.ingest import UPSERTED_TABLES
from regulars.streaming.runner import Run, apply_batches
from regulars.streaming.timelines import (
    read_within_margin,
    with_timeline_columns,
    timeline_table,
)

WINDOW_S = 600
LATENCY_LIMIT_S = 600

WINDOW_COUNTS = timeline_table(
    "window_tallies", "window_start timestamp_ntz, buid string, rows bigint"
)
ARRIVAL_WINDOWS = KeyedTable(
    Table(
        "arrival_windows",
        "window_start timestamp_ntz, row_cnt bigint, business_cnt bigint, top_buid string, "
        "top_cnt bigint",
        sort_by=("window_start",),
    ),
    key=("window_start",),
)

_LATENCIES = (
    "first_seq bigint, last_seq bigint, row_cnt bigint, first_receipt timestamp_ntz, "
    "last_receipt timestamp_ntz, started_at timestamp_ntz, stored_at timestamp_ntz, "
    "wait_s double, work_s double, max_latency_s double, breach_cnt bigint, is_breach boolean"
)
BATCH_LATENCIES = Table("batch_latencies", _LATENCIES)
WRITE_LOG = Table("write_log", FEED_WRITES, sort_by=("batch_id",))
LOGGED_LATENCIES = KeyedTable(
    Table("logged_latencies", f"batch_id bigint, {_LATENCIES}", sort_by=("batch_id",)),
    key=("batch_id",),
)

_BATCH_START = "last_batch_started_at"


def track_arrivals(
    feed_df: DataFrame, store: Store, run: Run, window_s: int = WINDOW_S
) -> None:
    """Maintain the row count, business count and top business per window, including the open one.

    Each batch appends partial counts per window and business, then re-aggregates the affected
    windows. No watermark is needed, so batches may arrive in any order.
    """

    def process_batch(batch_df: DataFrame) -> None:
        counts_df = batch_df.groupBy("window_start", "buid").agg(
            F.count("*").alias("rows")
        )
        with staged(counts_df) as staged_df:
            existing_df = read_within_margin(
                store, WINDOW_COUNTS, staged_df, "window_start", 0
            ).join(
                staged_df.select("window_start").distinct(), "window_start", "left_semi"
            )
            summaries_df = _window_summaries(
                staged_df.union(existing_df.select(*staged_df.columns))
            )
            store.together(
                lambda: store.append(
                    WINDOW_COUNTS, with_timeline_columns(staged_df, "window_start")
                ),
                lambda: ARRIVAL_WINDOWS.upsert(store, summaries_df),
            )

    window_start_col = window_start(F.col("received_at"), window_s).alias(
        "window_start"
    )
    apply_batches(
        feed_df.select(window_start_col, "buid"),
        store,
        run,
        process_batch,
        [WINDOW_COUNTS, ARRIVAL_WINDOWS],
    )


def _window_summaries(counts_df: DataFrame) -> DataFrame:
    business_row_cnt = F.when(all_not_null("buid"), F.col("rows"))
    return (
        counts_df.groupBy("window_start", "buid")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("window_start")
        .agg(
            F.sum("rows").alias("row_cnt"),
            F.count("buid").alias("business_cnt"),
            F.min_by("buid", F.struct(-or_zero(business_row_cnt), "buid")).alias(
                "top_buid"
            ),
            or_zero(F.max(business_row_cnt)).alias("top_cnt"),
        )
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _latency_aggregates(limit_s: float) -> list[Column]:
    """Build the latency aggregates for a batch. A row not yet stored counts as a breach."""
    first_receipt = F.min("received_at")
    started_at = F.min("started_at")
    stored_at = F.max("stored_at")
    latency = seconds_between(F.col("received_at"), F.col("stored_at"))
    breach_cnt = F.count_if(F.isnull("stored_at") | (latency > limit_s))
    metrics = {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "row_cnt": F.count("*"),
        "first_receipt": first_receipt,
        "last_receipt": F.max("received_at"),
        "started_at": started_at,
        "stored_at": stored_at,
        "wait_s": seconds_between(first_receipt, started_at),
        "work_s": seconds_between(started_at, stored_at),
        "max_latency_s": F.max(latency),
        "breach_cnt": breach_cnt,
        "is_breach": breach_cnt > 0,
    }
    return [metric.alias(name) for name, metric in metrics.items()]


def ingest_with_latency(
    feed_df: DataFrame, store: Store, run: Run, limit_s: float = LATENCY_LIMIT_S
) -> None:
    """Ingest a live feed, and record each batch's latency from receipt to commit.

    ``wait_s`` is the time from the first receipt to the batch start, so a lagging stream is flagged
    even if its batches are fast. ``work_s`` is the time from the batch start until the commit is
    published; it includes any downtime right after the commit. ``breach_cnt`` is the number of rows
    whose latency exceeds ``limit_s``.
    """

    def process_batch(batch_df: DataFrame) -> None:
        store.set_note(_BATCH_START, _utc_now().isoformat())
        upsert_feed(store, batch_df)

    def record_latency(batch_df: DataFrame) -> None:
        timestamps = {
            "stored_at": time_literal(_utc_now()),
            "started_at": time_literal(
                datetime.fromisoformat(store.note(_BATCH_START))
            ),
        }
        metrics_df = batch_df.withColumns(timestamps).agg(*_latency_aggregates(limit_s))
        store.append(BATCH_LATENCIES, metrics_df.filter(F.col("row_cnt") > 0))

    tables = [*UPSERTED_TABLES, ROWS_WITHOUT_ID, BATCH_LATENCIES]
    apply_batches(feed_df, store, run, process_batch, tables, afterwards=record_latency)


def track_logged_latency(
    writes_df: DataFrame,
    feed_df: DataFrame,
    store: Store,
    run: Run,
    limit_s: float = LATENCY_LIMIT_S,
) -> None:
    """Maintain the ``ingest_with_latency`` metrics from an ingest job's streamed write log.

    The log has one entry per feed row and attempt, in any order. A row counts as stored at its
    first successful attempt, so failed attempts add to ``work_s`` and later rewrites have no
    effect. Logged rows missing from ``feed_df`` have no receipt time and are excluded.
    """

    def build_range_filter(column: str, df: DataFrame) -> Column:
        """Build a min/max range predicate, so Parquet statistics can be used to skip data."""
        return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())

    def process_batch(batch_df: DataFrame) -> None:
        store.append(WRITE_LOG, batch_df)
        log_df = (
            store.read(WRITE_LOG)
            .filter(build_range_filter("batch_id", batch_df))
            .join(
                key_set(batch_df.select("batch_id").distinct(), ["batch_id"]),
                "batch_id",
                "left_semi",
            )
        )
        receipts_df = feed_df.filter(build_range_filter("seq", log_df)).select(
            "seq", "received_at"
        )
        metrics_df = (
            log_df.groupBy("batch_id", "seq")
            .agg(
                F.min("started_at").alias("started_at"),
                F.min("stored_at").alias("stored_at"),
            )
            .join(receipts_df, "seq")
            .groupBy("batch_id")
            .agg(*_latency_aggregates(limit_s))
        )
        LOGGED_LATENCIES.upsert(store, metrics_df)

    apply_batches(writes_df, store, run, process_batch, [WRITE_LOG, LOGGED_LATENCIES])
