"""Test named queries on small synthetic datasets against hand-calculated results."""

import pytest

from regulars.plans import named_queries
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows

QUERIES = named_queries()


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path, tables)
    ).collect()


def make_purchases(buid: str, **months: str) -> list[tuple]:
    """Build one transaction per customer and month of 2021, given as a string of month digits."""
    return [
        (f"{buid}{piid}{month}", 1, f"2021-0{month}-15", buid, piid)
        for piid, month_digits in months.items()
        for month in month_digits
    ]


def test_as_of_lookup_includes_corrections_at_request_timestamp(answer):
    request_times = ["09:59:59", "10:00:00", "11:00:00", "12:00:00", "13:00:00"]
    actual = answer(
        "pair_totals_as_of_request",
        txns=[("t1", 100, "2021-09-01", "b", "p"), ("t2", None, None, "b", "p")],
        txn_feed=[
            (1, "2021-09-21 10:00:00", "t3", 7, "2021-09-21", "b", "p"),
            (2, "2021-09-21 11:00:00", "t3", 7, "2021-09-21", "b", "p"),
            (4, "2021-09-21 12:00:00", "t1", 100, "2021-09-01", "b", "other"),
            (3, "2021-09-21 13:00:00", "t1", 999, "2021-09-01", "b", "p"),
        ],
        access_requests=[
            (n, f"2021-09-21 {ts}", "pair", "b", "p")
            for n, ts in enumerate(request_times)
        ],
    )
    assert_same_rows(
        actual, [(0, 2, 100), (1, 3, 107), (2, 3, 107), (3, 2, 7), (4, 2, 7)]
    )


def test_late_arriving_row_updates_restated_ratio_but_not_frozen_ratio(answer):
    actual = answer(
        "frozen_vs_restated_ratio",
        txns=make_purchases("b", p="89", q="9") + make_purchases("c", r="9"),
        txn_feed=[
            (1, "2021-09-30 23:59:59", "in time", 1, "2021-09-30", "b", "s"),
            (2, "2021-10-01 00:00:00", "late", 1, "2021-03-01", "b", "q"),
            (3, "2021-10-02 00:00:00", "cr9", 1, "2021-10-02", "c", "r"),
        ],
    )
    expected = [
        ("b", "2021-09", 3, 1 / 3, 3, 2 / 3),
        ("c", "2021-09", 1, 0.0, 0, None),
        ("c", "2021-10", 1, 0.0, 1, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_tied_ratios_share_rank_within_size_bucket(answer):
    txns = make_purchases("a", p="9") + make_purchases("b", p="89", q="9")
    txns += make_purchases("c", p="89") + make_purchases("d", p="89")
    txns += make_purchases("large", **{f"p{number}": "9" for number in range(10)})
    actual = [
        row for row in answer("ratio_peer_rank", txns=txns) if row.ym == "2021-09"
    ]
    expected = [
        ("a", "2021-09", 0.0, 1, 4, 0.0, 0.75),
        ("b", "2021-09", 0.5, 1, 4, 0.25, 0.75),
        ("c", "2021-09", 1.0, 1, 4, 0.5, 0.75),
        ("d", "2021-09", 1.0, 1, 4, 0.5, 0.75),
        ("large", "2021-09", 0.0, 2, 1, 0.0, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_return_time_curve_removes_censored_customers_from_risk_set(answer):
    txns = make_purchases(
        "b", back1="12", back3="257", waits7="1", waits1="7", waits0="89"
    )
    expected = [("b", 1, 4, 1, 1 / 4), ("b", 3, 2, 1, 1 - 3 / 4 * 1 / 2)]
    assert_same_rows(answer("return_time_curve", txns=txns), expected)


def test_ratio_service_applies_feed_updates_without_restating_closed_months(answer):
    times = [
        "2021-09-21 09:00:00",
        "2021-09-21 10:00:00",
        "2021-10-01",
        "2021-10-03",
        "2021-12-01",
    ]
    actual = answer(
        "serve_ratio_requests",
        txns=[
            *make_purchases("b", p="89", q="9"),
            ("unnamed", 1, "2021-05-01", "b", None),
        ],
        txn_feed=[
            (1, "2021-09-21 10:00:00", "bq9", 1, "2021-10-02", "b", "q"),
            (2, "2021-10-02 00:00:00", "late", 1, "2021-09-01", "b", "q"),
        ],
        access_requests=[(n, ts, "ratio", "b", None) for n, ts in enumerate(times)]
        + [(9, "2021-10-03", "ratio", None, None)],
    )
    frozen_ratios = {"2021-5": 0.0, "2021-8": 0.0, "2021-9": 1.0}
    expected = [
        (0, 2, 1, 0.5, frozen_ratios | {"2021-9": 0.5}),
        (1, 1, 1, 1.0, frozen_ratios),
        (2, 1, 0, 0.0, frozen_ratios | {"2021-10": 0.0}),
        (3, 1, 1, 1.0, frozen_ratios | {"2021-10": 1.0}),
        (4, 0, 0, 0.0, frozen_ratios | {"2021-10": 1.0}),
        (9, 0, 0, 0.0, {}),
    ]
    assert_same_rows(actual, expected)


def test_latency_uses_first_commit_and_exactly_ten_minutes_is_within_sla(answer):
    def ts(time: str) -> str:
        return f"2021-09-21 10:{time}"

    attempts = [
        (ts("05:00"), None),
        (ts("08:00"), ts("10:00.001")),
        (ts("50:00"), ts("51:00")),
    ]
    actual = answer(
        "stream_latency_monitor",
        txn_feed=[(n, ts(f"00:00.00{n}"), "t", 1, None, "b", "p") for n in range(3)],
        feed_writes=[(n, 7, *attempt) for n in (0, 1, 99) for attempt in attempts]
        + [(2, 8, ts("01:00.002"), None)],
    )
    assert_same_rows(
        [
            (r.batch_id, r.row_cnt, r.wait_s, r.work_s, r.max_latency_s, r.breach_cnt)
            for r in actual
        ],
        [(7, 2, 300.0, 300.001, 600.001, 1), (8, 1, 60.0, None, None, 1)],
    )
