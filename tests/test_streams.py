"""Test each streaming job on three batches of edge-case data, injecting two failures.

Batches arrive out of order unless the job requires ordered input. Results must match those of
a single uninterrupted run.
"""

import os
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from regulars import Month, Store, schemas
from regulars.functions.parsing import filter_valid, parse_pairs
from regulars.jobs import closing, reads, restating, transactions
from regulars.plans import sql_definitions, streams
from regulars.schemas import MESSAGE_POSITION, PAIR, TXN_COLUMNS
from regulars.sources.parquet import BATCH_BYTES_SETTING, read_table, stream_parquet
from regulars.sources.replay import sort_part_files, replay_in_order, restore_text_files
from regulars.storage.tables import (
    CLOSED_RATIOS,
    LOOKBACK_SET,
    ROWS_WITHOUT_ID,
    TRANSACTIONS,
)
from regulars.streaming import (
    ingest,
    live_counts,
    monitors,
    requests,
    rollover,
    routing,
    service,
)
from regulars.streaming.runner import Run, apply_batches
from tests.comparison import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.rows import create_arrow_table, create_df, values
from tests.stops import stopped

SEPTEMBER = Month.of("2021-09")


class LandingZone:
    """An input directory that receives rows as Parquet files, or as text if no schema is given."""

    def __init__(self, folder: Path, schema: str | None = None):
        self.folder, self.columns = folder, schema
        folder.mkdir()

    def deliver(self, rows: list) -> None:
        file = self.folder / f"delivery-{len(list(self.folder.iterdir()))}"
        if self.columns:
            pq.write_table(create_arrow_table(self.columns, rows), file)
        else:
            file.write_bytes("".join(f"{line}\n" for line in rows).encode())

    def stream(self, store: Store) -> DataFrame:
        return stream_parquet(store.spark, str(self.folder), self.columns)


def split_into_thirds(rows: list) -> list[list]:
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def run_with_injected_failures(
    store: Store, landing: LandingZone, rows: list, job: Callable[[Store], None]
):
    """Run the job on three batches, failing the second once before its commit and once after."""

    def restart_job() -> None:
        job(Store(store.spark, str(store.root)))

    first_batch, second_batch, third_batch = split_into_thirds(rows)
    landing.deliver(first_batch)
    restart_job()
    landing.deliver(second_batch)
    with stopped():
        restart_job()
    with stopped(once_published=True):
        restart_job()
    landing.deliver(third_batch)
    restart_job()


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), flush_every=1)


@pytest.fixture
def feed(tmp_path):
    return LandingZone(tmp_path / "feed", schemas.FEED)


@pytest.fixture
def txns(spark, awkward_dir):
    return read_table(spark, awkward_dir, "txns")


@pytest.fixture
def assert_is(awkward_dir):
    return lambda name, df: assert_matches_sql(df, awkward_dir, sql_definitions()[name])


def test_files_to_ratios(
    store, run, tmp_path, txns, awkward_rows, awkward_dir, assert_is
):
    landing = LandingZone(tmp_path / "lines")
    lines = [line for _, _, line in sorted(awkward_rows["txn_lines"])]

    def run_job(store):
        ingest.files_to_ratios(txns, str(landing.folder), store, run, line_end="\n")

    run_with_injected_failures(store, landing, lines, run_job)
    assert_is("files_to_ratio_history", restating.ratio_history(store))
    invalid_sql = (
        "SELECT raw_line FROM txn_lines ANTI JOIN valid_lines USING (line_seq)"
    )
    quarantined_df = store.read(ingest.QUARANTINED_LINES).select("raw_line")
    assert_same_rows(
        quarantined_df.collect(), run_reference_sql(awkward_dir, invalid_sql)
    )


def test_ingest_keeps_last_line_of_latest_file_across_input_splits(
    store, run, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    input_dir = LandingZone(tmp_path / "lines").folder
    for name, amounts in (("b.txt", range(1000, 1400)), ("a.txt", range(300))):
        (input_dir / name).write_text(
            "".join(f"t|{n}|2021-09-01 00:00:00|b|p\r\n" for n in amounts)
        )
        ingest.ingest_files(str(input_dir), store, run)
    assert values(transactions.read_transactions(store), "amt", "piid") == [(299, "p")]


def test_files_in_batch_are_ordered_by_mtime_then_file_number(store, run, tmp_path):
    input_dir = LandingZone(tmp_path / "lines").folder
    files = [
        ("gw-9", "t", 1, 5),
        ("gw-10", "t", 2, 5),
        ("z", "u", 1, 6),
        ("a", "u", 2, 7),
    ]
    for name, txn_id, amount, mtime_offset in files:
        (input_dir / name).write_text(f"{txn_id}|{amount}|2021-09-01 00:00:00|b|p\n")
        os.utime(input_dir / name, (1e9, 1e9 + mtime_offset))
    ingest.ingest_files(str(input_dir), store, run)
    assert values(transactions.read_transactions(store), "id", "amt") == [
        ("t", 2),
        ("u", 2),
    ]


def test_latest_delivery_takes_precedence_regardless_of_source(store, tmp_path):
    files = LandingZone(tmp_path / "lines")
    messages = LandingZone(tmp_path / "messages", schemas.MESSAGES)
    for amount, origin in enumerate(
        "files feed messages files messages feed files".split()
    ):
        line = f"t|{amount}|2021-0{amount + 1}-01 00:00:00|b|p"
        run = Run(str(tmp_path / f"{origin}-run"))
        if origin == "files":
            files.deliver([line])
            ingest.ingest_files(str(files.folder), store, run)
        elif origin == "messages":
            messages.deliver(
                [("cards", 0, amount, f"202{9 - amount}-01-01", None, line.encode())]
            )
            ingest.ingest_messages(messages.stream(store), store, run)
        else:
            backlog_df = create_df(
                schemas.FEED, (-amount, "2021-09-21", "t", amount, None, "b", "p")
            )
            assert values(
                transactions.merge_feed_with_report(store, backlog_df), "change_kind"
            ) == ["updated"]
        assert values(
            transactions.read_transactions(store), "amt", "arrival.origin"
        ) == [(amount, origin)]


def test_replayed_lines_are_quarantined_with_source_file_name(store, run):
    names = ["gw-9.txt", "gw-10.txt", "gw-9.txt", "_a/é.gz"]
    archive_df = create_df(
        schemas.TXN_LINES, *((n, name, f"damaged {n}") for n, name in enumerate(names))
    )
    ingest.ingest_files(restore_text_files(archive_df, "line_seq"), store, run)
    quarantined_rows = values(
        store.read(ingest.QUARANTINED_LINES), "raw_line", "file_name"
    )
    assert [name for _, name in quarantined_rows] == [*names[:3], "%5Fa%2F%C3%A9%2Egz"]


def test_file_with_old_mtime_is_ingested_and_validated(store, run, tmp_path):
    input_dir = LandingZone(tmp_path / "lines").folder
    (input_dir / "new.txt").write_text("t1|1|2021-09-01 00:00:00|b|p\n")
    ingest.ingest_files(str(input_dir), store, run)

    # Simulate corruption: Latin-1 encoding makes the second line invalid UTF-8.
    late_text = "t2|1|2021-09-01 00:00:00|b|p\nt3|1|2021-09-01 00:00:00|café|p\n"
    (input_dir / "old.txt").write_text(late_text, encoding="latin-1")
    os.utime(input_dir / "old.txt", (1e9, 1e9))
    ingest.ingest_files(str(input_dir), store, run)
    assert values(transactions.read_transactions(store), "id") == ["t1", "t2"]
    assert values(store.read(ingest.QUARANTINED_LINES), "reason") == ["unreadable"]


def test_ingest_messages(
    store, run, tmp_path, txns, awkward_rows, awkward_dir, assert_is
):
    landing = LandingZone(tmp_path / "messages", schemas.MESSAGES)
    transactions.load_history(store, txns)

    def run_job(store):
        ingest.ingest_messages(landing.stream(store), store, run)

    run_with_injected_failures(store, landing, awkward_rows["txn_messages"], run_job)
    assert_is(
        "ingest_message_stream",
        transactions.read_transactions(store).select(*TXN_COLUMNS),
    )
    invalid_sql = """SELECT topic, msg_partition, msg_offset
        FROM messages ANTI JOIN (FROM parsed WHERE is_valid) USING (raw_line)"""
    quarantined_df = store.read(ingest.QUARANTINED_MESSAGES).select(*MESSAGE_POSITION)
    assert_same_rows(
        quarantined_df.collect(), run_reference_sql(awkward_dir, invalid_sql)
    )


def test_buffered_feed_with_customer_sets(
    store, run, feed, txns, awkward_rows, assert_is
):
    rows = awkward_rows["txn_feed"]
    transactions.load_history(store, txns, restate=True)

    def run_job(store, flush_at_end=False):
        run_config = Run(run.checkpoint, flush_at_end=flush_at_end)
        ingest.ingest_feed(feed.stream(store), store, run_config)

    def assert_matches_reference(stored_df):
        assert_is(
            "buffered_ingest_flush", stored_df.select(*TXN_COLUMNS, "arrival.seq")
        )
        assert_is(
            "stream_customer_sets",
            restating.read_customer_sets(store).filter("ym >= '2021-09'"),
        )

    run_with_injected_failures(store, feed, rows, run_job)
    with stopped():
        run_job(store, flush_at_end=True)
    assert TRANSACTIONS.buffered_upserts(store) == 3
    assert_matches_reference(TRANSACTIONS.read(store))

    run_job(store, flush_at_end=True)
    assert TRANSACTIONS.buffered_upserts(store) == 0
    assert_matches_reference(store.read(TRANSACTIONS.main))
    null_id_seqs = sorted(seq for seq, _, txn_id, *_ in rows if txn_id is None)
    assert values(store.read(ROWS_WITHOUT_ID), "seq") == null_id_seqs


def test_flush_interval_is_tracked_across_restarts(store, run, feed):
    buffered_counts = []
    for seq in range(3):
        feed.deliver([(seq, "2021-09-21", f"t{seq}", 1, "2021-09-21", "b", "p")])
        ingest.ingest_feed(
            feed.stream(store), store, Run(run.checkpoint, flush_every=2)
        )
        buffered_counts.append(TRANSACTIONS.buffered_upserts(store))
    assert (buffered_counts, values(store.read(TRANSACTIONS.main), "id")) == (
        [1, 0, 1],
        ["t0", "t1"],
    )


def test_live_ratios(store, run, feed, txns, awkward_rows, assert_is):
    def run_job(store):
        live_counts.track_ratios(txns, feed.stream(store), store, run)

    run_with_injected_failures(store, feed, awkward_rows["txn_feed"], run_job)
    assert_is(
        "stream_live_ratio", restating.ratio_history(store, only_with_arrivals=True)
    )


def test_customer_estimates(spark, store, run, feed, awkward_rows, awkward_dir):
    def run_job(store):
        live_counts.estimate_customers(feed.stream(store), store, run)

    run_with_injected_failures(store, feed, awkward_rows["txn_feed"], run_job)
    expected_df = streams.stream_approx_customers(spark, awkward_dir)
    assert values(live_counts.CUSTOMER_ESTIMATES.read(store)) == values(expected_df)


def test_month_rollover(store, run, feed, txns, awkward_rows, assert_is):
    transactions.load_history(store, txns)

    def run_job(store):
        rollover.ingest_and_close(feed.stream(store), store, run, SEPTEMBER)

    run_with_injected_failures(
        store, feed, sorted(awkward_rows["txn_feed"], key=lambda row: row[1]), run_job
    )
    closed_df = store.read(CLOSED_RATIOS).select(
        "buid", "ym", "all_cnt", "recur_cnt", "rcr"
    )
    assert_is("stream_month_rollover", closed_df)
    assert closing.get_closed_months(store) == SEPTEMBER.through(Month.of("2021-12"))
    assert values(store.read(LOOKBACK_SET).select("ym").distinct()) == ["2022-01"]


def test_recurrent_matches(
    spark, store, run, feed, awkward_rows, awkward_dir, assert_is
):
    lookback_df = filter_valid(
        parse_pairs(read_table(spark, awkward_dir, "lookback_lines"))
    )

    def run_job(store):
        routing.match_recurrent(feed.stream(store), lookback_df, SEPTEMBER, store, run)

    run_with_injected_failures(store, feed, awkward_rows["txn_feed"], run_job)
    assert_is("stream_recurrent_matches", store.read(routing.RECURRENT_MATCHES))


def test_late_rows(store, run, feed, txns, awkward_rows, assert_is):
    def run_job(store):
        routing.route_late_rows(feed.stream(store), txns, store, run)

    run_with_injected_failures(store, feed, awkward_rows["txn_feed"], run_job)
    late_df = store.read(routing.LATE_ROWS)
    on_time_df = store.read(routing.ON_TIME_ROWS)
    columns = ("seq", "id", *PAIR, "ym", "months_late", "is_new_member")
    assert_is("stream_late_rows", late_df.select(*columns))
    routed_seqs = values(late_df, "seq") + values(on_time_df, "seq")
    assert sorted(routed_seqs) == sorted(row[0] for row in awkward_rows["txn_feed"])


def test_deduplicates_resends(store, run, feed, awkward_rows, assert_is):
    def run_job(store):
        routing.drop_resends(feed.stream(store), store, run)

    run_with_injected_failures(store, feed, sorted(awkward_rows["txn_feed"]), run_job)
    assert_is(
        "stream_drop_resends", store.read(routing.DISTINCT_SENDS).drop("received_ym")
    )


def test_deduplicates_across_batches_but_keeps_reverted_values(store, run, feed):
    amounts = [5, 5, 5, 6, 5, 5]
    start = datetime(2021, 9, 30, 23, 45)
    rows = [
        (seq, start + timedelta(minutes=10 * seq), "t", amt, None, "b", "p")
        for seq, amt in enumerate(amounts)
    ]
    for batch in split_into_thirds(rows):
        feed.deliver(batch)
        routing.drop_resends(feed.stream(store), store, run)
    assert values(store.read(routing.DISTINCT_SENDS), "seq") == [0, 3, 4]


def test_keeps_identical_rows_separated_by_clock_skewed_update(store, run, feed):
    for seq, (received_at, amount) in enumerate(
        [("2021-09-21", 5), ("1970-01-01", 6), ("2021-09-21", 5)]
    ):
        feed.deliver([(seq, received_at, "t", amount, None, "b", "p")])
        routing.drop_resends(feed.stream(store), store, run)
    assert values(store.read(routing.DISTINCT_SENDS), "seq") == [0, 1, 2]


def test_arrival_windows(store, run, feed, awkward_rows, assert_is):
    def run_job(store):
        monitors.track_arrivals(feed.stream(store), store, run)

    run_with_injected_failures(store, feed, awkward_rows["txn_feed"], run_job)
    assert_is("stream_arrival_rate", monitors.ARRIVAL_WINDOWS.read(store))


def test_in_flight_lookups_when_both_streams_are_months_out_of_order(
    store, run, tmp_path, feed, awkward_rows, assert_is
):
    request_landing = LandingZone(tmp_path / "requests", schemas.REQUESTS)
    pending_batches = split_into_thirds(awkward_rows["access_requests"])

    def run_job(store):
        if pending_batches:
            request_landing.deliver(pending_batches.pop())
        requests.match_in_flight(
            request_landing.stream(store), feed.stream(store), store, run
        )

    run_with_injected_failures(store, feed, awkward_rows["txn_feed"], run_job)
    assert_is("stream_in_flight_lookups", store.read(requests.IN_FLIGHT_MATCHES))


def test_ratio_service(spark, store, run, tmp_path, txns, awkward_dir, assert_is):
    events_df = service.service_events(
        read_table(spark, awkward_dir, "txn_feed"),
        read_table(spark, awkward_dir, "access_requests"),
    )
    landing = LandingZone(tmp_path / "events", f"{schemas.FEED}, request_id bigint")
    transactions.load_history(store, txns)

    def run_job(store):
        service.serve_ratios(landing.stream(store), store, Run(run.checkpoint))

    run_with_injected_failures(
        store, landing, events_df.orderBy(*service.EVENT_ORDER).collect(), run_job
    )
    assert_is("serve_ratio_requests", store.read(service.RATIO_ANSWERS))

    (latest,) = run_reference_sql(
        awkward_dir, "FROM current_series WHERE buid = 'b1' AND ym = '2022-01'"
    )
    assert reads.get_live_metrics(store, "b1") == latest[2:]
    assert reads.get_ratio_history(store, "b1").collect()[-1][:4] == (
        "b1",
        "2022-01",
        latest[4],
        "live",
    )


def test_finds_heavy_hitters_when_pairs_exceed_counter_limit(store, run, tmp_path):
    # Three heavy hitters: one always frequent, one only early on, one just above the threshold.
    customers = [f"rare {i}" for i in range(30_000)]
    customers[1::3] = ["busy"] * 10_000
    customers[2:200:3] = ["early"] * 66
    customers[::492] = ["steady"] * 61
    rows = [(n, "2021-09-21", "pair", "b", piid) for n, piid in enumerate(customers)]
    ignored = [
        (-1, "2021-09-21", "Pair", "b", "busy"),
        (-2, "2021-09-21", "pair", "b", None),
    ] * 99
    landing = LandingZone(tmp_path / "requests", schemas.REQUESTS)

    def run_job(store):
        requests.count_frequent(landing.stream(store), store, run)

    run_with_injected_failures(store, landing, rows + ignored, run_job)
    estimates = dict(values(requests.frequent_pairs(store), "piid", "request_est"))
    exact_counts = Counter(customers)
    assert set(estimates) == {"busy", "early", "steady"}
    assert all(
        0 <= exact_counts[piid] - estimate <= 30 for piid, estimate in estimates.items()
    )
    assert store.read(requests.REQUEST_COUNTERS).count() <= requests.MAX_COUNTERS


def test_only_latency_over_ten_minutes_breaches_sla(store, run, feed):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    for delays in ((0, 1), (2, 11)):
        feed.deliver(
            [
                (n, now - timedelta(minutes=n), f"t{n}", 1, None, "b", "p")
                for n in delays
            ]
        )
        monitors.ingest_with_latency(feed.stream(store), store, Run(run.checkpoint))
    on_time, late = store.read(monitors.BATCH_LATENCIES).orderBy("first_seq").collect()
    assert (on_time.is_breach, late.is_breach, late.breach_cnt) == (False, True, 1)
    assert on_time.max_latency_s == pytest.approx(on_time.wait_s + on_time.work_s)
    assert (on_time.first_receipt, on_time.last_receipt) == (
        now - timedelta(minutes=1),
        now,
    )
    commit_mtime = (
        min(Path(f"{store.root}/_commits/{store.job}").glob("*.json")).stat().st_mtime
    )
    assert (
        on_time.started_at
        < datetime(1970, 1, 1) + timedelta(0, commit_mtime)
        < on_time.stored_at
    )
    assert 60 < on_time.max_latency_s < 600 and late.max_latency_s > 660
    assert transactions.read_transactions(store).count() == 4


def test_logged_latencies(
    spark, store, run, tmp_path, awkward_dir, awkward_rows, assert_is
):
    landing = LandingZone(tmp_path / "writes", schemas.FEED_WRITES)
    feed_df = read_table(spark, awkward_dir, "txn_feed")

    def run_job(store):
        monitors.track_logged_latency(landing.stream(store), feed_df, store, run)

    run_with_injected_failures(store, landing, awkward_rows["feed_writes"], run_job)
    assert_is("stream_latency_monitor", monitors.LOGGED_LATENCIES.read(store))


def test_part_files_are_sorted_numerically():
    names = [
        f"part-{number:05d}-abc-c000.parquet"
        for number in (2, 10_000, 10_001, 99_999, 100_000)
    ]
    assert sort_part_files(sorted(names)) == names


def test_large_archive_is_fully_replayed_in_order(
    spark, store, run, configure, awkward_dir, awkward_rows
):
    configure(BATCH_BYTES_SETTING, 2000)
    batches = []
    feed_stream = replay_in_order(spark, awkward_dir, "txn_feed", "seq")
    apply_batches(
        feed_stream, store, run, lambda batch_df: batches.append(values(batch_df))
    )
    assert len(batches) > 3 and sum(batches, []) == sorted(awkward_rows["txn_feed"])
