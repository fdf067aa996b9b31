"""Tests for batch job outputs, idempotency and recovery after an interruption."""

from datetime import date

import pytest

from regulars import Month, schemas
from regulars.jobs import (
    baseline,
    closing,
    open_month,
    reads,
    recounting,
    transactions,
    validation,
)
from regulars.operators.ratios import ratio_series, with_ym
from regulars.operators.versions import apply_feed
from regulars.plans import sql_definitions
from regulars.sources.parquet import read_table
from regulars.storage.tables import (
    CLOSED_RATIOS,
    LOOKBACK_SET,
    MONTH_SET,
    ROWS_WITHOUT_ID,
    TRANSACTIONS,
)
from tests.comparison import assert_matches_sql
from tests.rows import BOUNDARY_TXNS, create_df, create_txn_df, values
from tests.stops import stopped

SEPTEMBER = Month.of("2021-09")
SEPTEMBER_SET = [("p1", True), ("p2", False), ("p3", False), ("p5", True)]


@pytest.fixture(scope="module")
def txns(spark):
    return create_txn_df(*BOUNDARY_TXNS)


def read_month_set(store):
    return values(store.read(MONTH_SET), "piid", "is_recurrent")


def test_reload_overwrites_history_and_preserves_input_rows(
    spark, store, txns, awkward_dir
):
    history = read_table(spark, awkward_dir, "txns")
    transactions.load_history(store, txns)
    transactions.load_history(store, history)
    assert values(
        transactions.read_transactions(store), *schemas.TXN_COLUMNS
    ) == values(history)


def test_merge_is_atomic_and_idempotent(store):
    transactions.load_history(store, create_txn_df(("t1", 1, "2021-08-31", "b", "p")))
    feed = create_df(
        schemas.FEED,
        (2, "2021-09-21", "t1", 3, "2021-09-01", "b", None),
        (1, "2021-09-21", "t1", 2, "2021-07-01", "b", "p"),
        (3, "2021-09-21", None, 4, "2021-09-01", "b", "p"),
    )
    with stopped():
        transactions.merge_feed_with_report(store, feed)
    assert values(transactions.read_transactions(store), "ym", "amt") == [
        ("2021-08", 1)
    ]

    for kind in ("updated", "unchanged"):
        assert values(
            transactions.merge_feed_with_report(store, feed), "change_kind"
        ) == [kind]
        assert values(store.read(TRANSACTIONS.main), "ym", "amt", "piid") == [
            ("2021-09", 3, None)
        ]
        assert values(store.read(ROWS_WITHOUT_ID), "seq") == [3]


def test_stale_backlog_row_is_reported_as_unchanged(store):
    for seq, kind in ((5, "inserted"), (4, "unchanged")):
        feed = create_df(
            schemas.FEED, (seq, "2021-09-21", "t", seq, f"2021-0{seq}-01", "b", "p")
        )
        assert values(
            transactions.merge_feed_with_report(store, feed), "change_kind", "new_ym"
        ) == [(kind, "2021-05")]
    assert values(transactions.read_transactions(store), "amt") == [5]


def test_every_line_is_clean_or_quarantined(spark, store, awkward_dir):
    lines = read_table(spark, awkward_dir, "txn_lines")
    validation.validate_lines(store, lines)
    clean = values(store.read(validation.CLEAN_LINES).dropna(), "line_seq")
    rejected = values(store.read(validation.REJECTED_LINES), "line_seq")
    assert clean and rejected and sorted(clean + rejected) == values(lines, "line_seq")


def test_bootstrap_overwrites_sets_and_loads_lookback_only_from_files(
    store, txns, tmp_path
):
    (tmp_path / "known").mkdir()
    (tmp_path / "known" / "a.txt").write_text("b1;p2\nb1;p2\nb1|p1\nb1;\n")
    open_month.rebuild_sets(store, txns, SEPTEMBER - 3)
    open_month.bootstrap(store, txns, str(tmp_path / "known"), SEPTEMBER, ";")
    assert values(store.read(LOOKBACK_SET), "ym", "piid") == [("2021-09", "p2")]
    assert read_month_set(store) == [
        ("p1", False),
        ("p2", True),
        ("p3", False),
        ("p5", False),
    ]
    assert values(
        store.read(open_month.REJECTED_BASELINE_LINES), "raw_line", "reason"
    ) == [
        ("b1;", "empty_field"),
        ("b1|p1", "field_count"),
    ]


def test_export_overwrites_previous_and_can_bootstrap_new_store(
    spark, store, txns, tmp_path
):
    invalid_rows = [("u", 1, "2021-01-01", "b1", piid) for piid in ("", "a\nb", "a|b")]
    export_dir = str(tmp_path / "export")
    baseline.export_baseline(txns, export_dir, SEPTEMBER - 1)
    baseline.export_baseline(
        txns.union(create_txn_df(*invalid_rows)), export_dir, SEPTEMBER
    )
    open_month.bootstrap(store, txns, export_dir, SEPTEMBER)
    assert read_month_set(store) == SEPTEMBER_SET
    assert values(spark.read.text(export_dir)) == ["b1|p1", "b1|p4", "b1|p5", "b2|p2"]
    quarantined = spark.read.parquet(baseline.quarantine_path(export_dir))
    assert values(quarantined, "piid") == ["", "a\nb", "a|b"]


def test_export_does_not_overwrite_unrelated_files(txns, tmp_path):
    (tmp_path / "letter.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        baseline.export_baseline(txns, str(tmp_path), SEPTEMBER)
    assert [file.name for file in tmp_path.iterdir()] == ["letter.txt"]


def test_daily_loads_are_idempotent_and_add_up_to_full_month(store, txns):
    open_month.rebuild_sets(store, txns.filter("tdate < '2021-09-01'"), SEPTEMBER)
    for day in (1, 2, 5, 5, 6, 30):
        open_month.add_day(store, txns, date(2021, 9, day))
    assert read_month_set(store) == SEPTEMBER_SET
    assert values(open_month.get_daily_growth(store, date(2021, 9, 5))) == [
        ("b1", 1, 2, 0, 1)
    ]
    assert reads.get_live_metrics(store, "b1") == (4, 2, 0.5)
    assert reads.get_live_metrics(store, "b2") == (0, 0, 0.0)
    files_read = reads.get_ratio_history(store, "b1").inputFiles()
    assert files_read and all(
        open_month.MONTH_COUNTS.name in file for file in files_read
    )


def test_add_day_raises_if_month_is_not_open(store, txns):
    open_month.rebuild_sets(store, txns, SEPTEMBER)
    with pytest.raises(ValueError, match="2021-10"):
        open_month.add_day(store, txns, date(2021, 10, 1))


def test_roll_lookback_drops_oldest_month_and_is_idempotent(store, txns):
    def read_lookback_customers():
        return values(store.read(LOOKBACK_SET).filter("buid = 'b1'"), "piid")

    open_month.roll_lookback(store, txns, SEPTEMBER - 1)
    assert read_lookback_customers() == ["p1", "p2", "p4", "p5"]
    for _ in range(2):
        open_month.roll_lookback(store, txns, SEPTEMBER)
        assert (read_lookback_customers(), store.version) == (["p1", "p4", "p5"], 2)


def test_interrupted_close_preserves_sets_and_completes_on_rerun(store, txns):
    open_month.rebuild_sets(store, txns, SEPTEMBER)
    with stopped():
        closing.close_month(store, txns, date(2021, 10, 1))
    assert (read_month_set(store), closing.get_closed_months(store)) == (
        SEPTEMBER_SET,
        [],
    )

    for _ in range(2):
        closing.close_month(store, txns, date(2021, 10, 1))
        assert (read_month_set(store), closing.get_closed_months(store)) == (
            [],
            [SEPTEMBER],
        )
        assert values(store.read(CLOSED_RATIOS), "buid", "rcr") == [
            ("b1", 0.5),
            ("b3", 0.0),
        ]


def test_closing_past_month_does_not_affect_open_month(store, txns):
    open_month.rebuild_sets(store, txns, SEPTEMBER)
    closing.close_month(store, txns, date(2021, 7, 1))
    assert (read_month_set(store), closing.get_closed_months(store)) == (
        SEPTEMBER_SET,
        [SEPTEMBER - 3],
    )


def test_january_run_closes_december(store):
    days = ("2020-12-01", "2021-12-31 23:59:59", "2022-01-01")
    closing.close_month(
        store, create_txn_df(*((d, 1, d, "b", "p") for d in days)), date(2022, 1, 3)
    )
    assert values(reads.get_ratio_history(store, "b"), "ym", "rcr", "origin") == [
        ("2021-12", 1.0, "saved"),
        ("2022-01", 1.0, "live"),
    ]


def test_save_month_is_idempotent(store, txns):
    saved = [("b1", "2021-09", "0.9"), ("b1", "2021-9", "0.1"), ("b2", "2021-9", "NaN")]
    closing.import_history(store, create_df(schemas.SAVED_RATIOS, *saved))
    for _ in range(2):
        closing.save_month(store, txns, SEPTEMBER)
        assert values(closing.get_history_changes(store)) == [
            ("b1", "2021-09", 0.9, "kept"),
            ("b1", "2021-9", 0.5, "replaced"),
            ("b2", "2021-9", None, "kept"),
            ("b3", "2021-9", 0.0, "inserted"),
        ]


def test_save_month_drops_business_removed_by_correction(store, txns):
    closing.save_month(store, txns, SEPTEMBER)
    closing.save_month(store, txns.filter("buid <> 'b3'"), SEPTEMBER)
    assert values(store.read(CLOSED_RATIOS), "buid") == ["b1"]


def test_interrupted_backfill_resumes_from_last_commit(spark, store, awkward_dir):
    txns = read_table(spark, awkward_dir, "txns")
    start_month = SEPTEMBER - 48
    with stopped(after_commits=1):
        closing.close_months(
            store, txns, start_month, SEPTEMBER - 1, months_per_step=30
        )
    assert closing.get_closed_months(store) == start_month.through(start_month + 29)
    committed_dirs = store.folders(CLOSED_RATIOS)

    closing.close_months(store, txns, start_month, SEPTEMBER - 1)
    assert set(committed_dirs) < set(store.folders(CLOSED_RATIOS))
    columns = ("buid", "ym", "lookback_cnt", "all_cnt", "recur_cnt", "rcr")
    history = store.read(CLOSED_RATIOS).select(*columns)
    assert_matches_sql(history, awkward_dir, sql_definitions()["backfill_month_closes"])


def test_restated_history_matches_full_recomputation(store, txns):
    feed = create_df(
        schemas.FEED, (1, "2021-10-01", "t12", 10, "2021-02-01", "b1", "p3")
    )
    recounting.recount_all(store, txns)
    assert values(recounting.restate(store, txns, feed), "buid", "ym", "new_rcr") == [
        ("b1", "2021-02", 0.0),
        ("b1", "2021-09", 0.75),
        ("b2", "2021-07", None),
    ]
    recomputed = with_ym(ratio_series(apply_feed(txns, feed)))
    assert values(recounting.RECOUNTED_RATIOS.read(store)) == values(recomputed)
    assert recounting.restate(store, txns, feed).isEmpty()


def test_frequent_pairs_are_served_from_precomputed_table(store, txns):
    def create_requests_df(*piids):
        rows = ((n, "2021-09-21", "pair", "b1", piid) for n, piid in enumerate(piids))
        return create_df(schemas.REQUESTS, *rows)

    transactions.load_history(store, txns)
    reads.precompute_frequent_pairs(store, txns, create_requests_df("p5"), count=1)
    reads.precompute_frequent_pairs(
        store, txns, create_requests_df("p1", "p4", "p1"), count=1
    )
    assert values(store.read(reads.FREQUENT_PAIR_TXNS), "id") == ["t01", "t02"]

    frequent_pair_txns = reads.get_pair_transactions(
        store, "b1", "p1", precomputed=True
    )
    assert values(frequent_pair_txns, "id") == ["t01", "t02"]
    assert all(
        reads.FREQUENT_PAIR_TXNS.name in file
        for file in frequent_pair_txns.inputFiles()
    )
    rare_pair_txns = reads.get_pair_transactions(store, "b1", "p4", precomputed=True)
    assert values(rare_pair_txns, "id") == ["t07", "t08"]
