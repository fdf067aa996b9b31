"""Tests for table scan counts per job and for the correctness of shared scans on edge-case rows.

All transactions and requests here are synthetic.
"""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from regulars import Store, schemas
from regulars.jobs import restating, transactions
from regulars.sources.parquet import stream_parquet
from regulars.storage.tables import ROWS_WITHOUT_ID, TRANSACTIONS
from regulars.streaming import service
from regulars.streaming.runner import Run
from tests.comparison import get_physical_plan
from tests.rows import create_df, create_txn_df, values

HISTORICAL_TXNS = [
    ("kept", 1, "2021-05-10", "b", "p"),
    ("no card", 1, "2021-06-10", "b", None),
    ("moved", 1, "2021-07-10", "b", "q"),
    ("resent", 1, "2021-08-10", "b", "p"),
    ("", 1, None, "b", "p"),
]
CHANGE_FEED = [
    (1, "2021-09-21", "new", 2, "2021-09-21", "b", "p"),
    (1, "2021-09-21", "new", 2, "2021-09-21", "b", "p"),
    (2, "2021-09-22", None, 2, "2021-09-22", "b", "r"),
    (3, "2021-09-23", "moved", 2, "2021-08-23", "b", "q"),
    (4, "2021-09-24", "moved", 3, "2021-09-24", "b", "q"),
    (5, "2021-09-25", "resent", 1, "2021-08-10", "b", "p"),
    (6, "2021-09-26", "", None, None, None, None),
]
REQUESTS = [
    (1, "2021-09-22", "ratio", "b", None),
    (2, "2021-09-30", "ratio", "b", None),
    (3, "2021-09-30", "ratio", None, None),
]


@pytest.fixture
def passes(spark, monkeypatch):
    """Count the Spark actions that scan each stored table, keyed by table name."""
    scan_counts = Counter()

    def patch_action(cls, method_name, get_df=lambda df: df):
        original_action = getattr(cls, method_name)

        def action_spy(target, *args, **kwargs):
            files = " ".join(get_df(target).inputFiles())
            scan_counts.update(set(re.findall(r"/(\w+)/write=", files)))
            return original_action(target, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, action_spy)

    for method_name in ("collect", "count", "checkpoint"):
        patch_action(type(spark.range(0)), method_name)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return scan_counts


def run_service(store, work_dir, feed, requests):
    events = service.service_events(
        create_df(schemas.FEED, *feed), create_df(schemas.REQUESTS, *requests)
    )
    events.write.parquet(str(work_dir / "events"))
    stream = stream_parquet(store.spark, str(work_dir / "events"), events.schema)
    service.serve_ratios(stream, store, Run(str(work_dir / "progress")))
    return sorted(map(tuple, store.read(service.RATIO_ANSWERS).collect()))


def test_service_looks_up_ids_once_per_batch(store, tmp_path, passes):
    transactions.load_history(store, create_txn_df(*HISTORICAL_TXNS), restate=True)
    passes.clear()
    run_service(store, tmp_path, CHANGE_FEED, REQUESTS)
    # The main table is scanned a second time to close the historical months.
    assert (passes[TRANSACTIONS.locator.name], passes[TRANSACTIONS.main.name]) == (1, 2)


def test_service_responds_and_restates_with_null_empty_and_duplicate_ids(
    store, tmp_path
):
    transactions.load_history(store, create_txn_df(*HISTORICAL_TXNS), restate=True)
    closed_ratios = {"2021-5": 0.0, "2021-6": 0.0, "2021-7": 0.0, "2021-8": 1.0}
    assert run_service(store, tmp_path, CHANGE_FEED, REQUESTS) == [
        (1, 1, 1, 1.0, closed_ratios | {"2021-9": 1.0}),
        (2, 2, 1, 0.5, closed_ratios | {"2021-9": 0.5}),
        (3, 0, 0, 0.0, {}),
    ]
    assert values(restating.ratio_history(store), "ym", "all_cnt", "recur_cnt") == [
        ("2021-05", 1, 0),
        ("2021-08", 1, 1),
        ("2021-09", 2, 1),
    ]
    assert values(store.read(ROWS_WITHOUT_ID), "seq") == [2]


def test_service_responds_without_any_transactions(store, tmp_path):
    assert run_service(store, tmp_path, [], REQUESTS[:1]) == [(1, 0, 0, 0.0, {})]


def test_months_are_listed_without_a_scan_unless_rows_are_buffered(store, passes):
    far_future_txn = create_txn_df(("far", 1, None, None, None)).withColumn(
        "tdate", F.lit("12021-03-01").cast("timestamp_ntz")
    )
    transactions.load_history(
        store, create_txn_df(*HISTORICAL_TXNS[2:]).union(far_future_txn)
    )
    assert [*map(str, transactions.list_transaction_months(store))] == [
        "2021-07",
        "2021-08",
        "12021-03",
    ]
    assert not passes

    transactions.upsert_feed(store, create_df(schemas.FEED, *CHANGE_FEED))
    assert [*map(str, transactions.list_transaction_months(store))] == [
        "2021-08",
        "2021-09",
        "12021-03",
    ]


def test_backlog_affecting_all_partitions_scans_table_only_to_rewrite_it(store, passes):
    transactions.load_history(store, create_txn_df(*HISTORICAL_TXNS[3:]))
    transactions.merge_backlog(store, create_df(schemas.FEED, *CHANGE_FEED))
    assert (passes[TRANSACTIONS.locator.name], passes[TRANSACTIONS.main.name]) == (0, 1)


@pytest.mark.parametrize("bulk", [0, 5000], ids=["small locator", "large locator"])
def test_backlog_rewrites_old_partition_of_moved_row_and_skips_unrelated(
    store, passes, bulk
):
    august_txns = [(f"t{i}", 0, "2021-08-01", "other", "p") for i in range(bulk)]
    transactions.load_history(
        store, create_txn_df(*HISTORICAL_TXNS, HISTORICAL_TXNS[2], *august_txns)
    )
    unrelated_dirs = store.folders(TRANSACTIONS.main, ["2021-05", "2021-06"])
    transactions.merge_backlog(
        store, create_df(schemas.FEED, *CHANGE_FEED, *CHANGE_FEED)
    )
    assert passes[TRANSACTIONS.locator.name] == (0 if bulk else 1)

    transactions.merge_backlog(store, create_df(schemas.FEED))
    assert (
        store.folders(TRANSACTIONS.main, ["2021-05", "2021-06", "2021-07"])
        == unrelated_dirs
    )
    assert values(store.read(TRANSACTIONS.main), "id", "amt", "ym") == [
        ("", None, "none"),
        ("kept", 1, "2021-05"),
        ("moved", 3, "2021-09"),
        ("new", 2, "2021-09"),
        ("no card", 1, "2021-06"),
        ("resent", 1, "2021-08"),
        *sorted((row[0], 0, "2021-08") for row in august_txns),
    ]
    assert values(store.read(ROWS_WITHOUT_ID), "seq") == [2]


def test_backlog_is_scanned_once_per_write(spark, store, tmp_path, monkeypatch):
    original_append = Store.append
    appended_by_table = {}

    def append_spy(store, table, df):
        appended_by_table[table] = df
        original_append(store, table, df)

    monkeypatch.setattr(Store, "append", append_spy)
    create_df(schemas.FEED, *CHANGE_FEED).write.parquet(str(tmp_path / "backlog"))
    transactions.merge_backlog(store, spark.read.parquet(str(tmp_path / "backlog")))
    for table in (TRANSACTIONS.buffer, ROWS_WITHOUT_ID):
        assert get_physical_plan(appended_by_table[table]).count(") Scan parquet") == 1


def test_merge_report_needs_no_extra_locator_scan(store, passes):
    transactions.load_history(store, create_txn_df(*HISTORICAL_TXNS))
    report = transactions.merge_feed_with_report(
        store, create_df(schemas.FEED, *CHANGE_FEED)
    )
    assert passes[TRANSACTIONS.locator.name] == 1
    assert not re.search("ym=2021-0[56]", " ".join(report.inputFiles()))


def test_merge_report_handles_null_empty_and_duplicate_ids(store):
    transactions.load_history(store, create_txn_df(*HISTORICAL_TXNS))
    assert (
        values(transactions.merge_feed_with_report(store, create_df(schemas.FEED)))
        == []
    )
    assert values(
        transactions.merge_feed_with_report(
            store, create_df(schemas.FEED, *CHANGE_FEED)
        )
    ) == [
        ("", 6, 1, "updated", None, None),
        ("moved", 4, 2, "updated", "2021-07", "2021-09"),
        ("new", 1, 2, "inserted", None, "2021-09"),
        ("resent", 5, 1, "unchanged", "2021-08", "2021-08"),
    ]


def test_merge_report_compares_against_buffered_rows(store):
    transactions.load_history(store, create_txn_df(*HISTORICAL_TXNS))
    buffered = [
        (0, "2021-09-20", "moved", 9, "2020-01-01", "b", "q"),
        (9, "2021-09-20", "resent", 9, "2020-02-01", "b", "p"),
    ]
    transactions.upsert_feed(store, create_df(schemas.FEED, *buffered))
    assert values(
        transactions.merge_feed_with_report(
            store, create_df(schemas.FEED, *CHANGE_FEED[3:6])
        )
    ) == [
        ("moved", 4, 2, "updated", "2020-01", "2021-09"),
        ("resent", 5, 1, "unchanged", "2020-02", "2020-02"),
    ]
