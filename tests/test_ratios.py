"""Tests for the definition of a recurrent customer, using hand-computed expected results."""

from datetime import date

import pytest

from regulars import Month, schemas
from regulars.operators import customer_sets as sets
from regulars.operators import history, lookups, periods, ratios
from regulars.sources.parquet import read_table
from tests.rows import BOUNDARY_TXNS, create_df, create_txn_df, values

SEPTEMBER = Month.of("2021-09")


@pytest.fixture(scope="module")
def txns(spark):
    return create_txn_df(*BOUNDARY_TXNS)


def filter_to_september(df):
    return df.filter(df.month == SEPTEMBER.index).drop("month")


def test_month_arithmetic_across_year_boundary():
    january = Month.of(date(2022, 1, 31))
    assert str(january - 1) == "2021-12"
    assert january.lookback_start.first_day == date(2021, 1, 1)
    assert [str(month) for month in (january - 1).through(january)] == [
        "2021-12",
        "2022-01",
    ]


def test_lookback_window_is_start_inclusive_and_end_exclusive(txns):
    lookback_customers = sets.lookback_customers(txns, SEPTEMBER).filter("buid = 'b1'")
    assert values(lookback_customers, "piid") == ["p1", "p4", "p5"]


def test_month_customers_are_union_of_recurrent_and_new(txns):
    assert values(sets.recurrent_customers(txns, SEPTEMBER), "piid") == ["p1", "p5"]
    assert values(sets.new_customers(txns, SEPTEMBER), "piid") == ["p2", "p3"]
    assert values(sets.month_customers(txns, SEPTEMBER), "piid") == [
        "p1",
        "p2",
        "p3",
        "p5",
    ]


@pytest.mark.parametrize(
    ("definition", "recur_cnt"),
    [({}, 2), ({"min_prior": 2}, 1), ({"min_prior": 3}, 0), ({"lookback": 13}, 3)],
)
def test_ratio_under_each_definition(txns, definition, recur_cnt):
    series = ratios.ratio_series(txns, **definition)
    assert values(filter_to_september(series)) == [("b1", 4, recur_cnt, recur_cnt / 4)]


def test_known_customer_series_includes_customers_inactive_in_month(txns):
    series = filter_to_september(ratios.known_customer_series(txns))
    assert values(series, "buid", "known_cnt", "recur_cnt") == [
        ("b1", 3, 2),
        ("b2", 1, 0),
    ]


@pytest.mark.parametrize("lookback", [1, 12, 32, 33])
def test_lookback_cutoff_is_independent_of_start_month(spark, lookback):
    gaps = (lookback, lookback + 1)
    rows = [
        ("t", 1, str((start_month + offset).first_day), f"gap {gap}", str(start_month))
        for start_month in SEPTEMBER.through(SEPTEMBER + 69)
        for gap in gaps
        for offset in (0, gap)
    ]
    series = ratios.ratio_series(create_txn_df(*rows), lookback=lookback)
    totals = series.groupBy("buid").sum("all_cnt", "recur_cnt")
    assert values(totals) == [(f"gap {gaps[0]}", 140, 70), (f"gap {gaps[1]}", 140, 0)]


def test_ratio_series_rejects_zero_min_prior(txns):
    with pytest.raises(ValueError):
        ratios.ratio_series(txns, min_prior=0)


@pytest.mark.parametrize(
    ("buid", "figures"),
    [("b1", (4, 2, 0.5)), ("b3", (0, 0, 0.0)), ("unknown", (0, 0, 0.0))],
)
def test_single_business_metrics(txns, buid, figures):
    metric_fns = (
        lookups.customer_count,
        lookups.recurrent_count,
        lookups.current_ratio,
    )
    assert (
        tuple(metric_fn(txns, buid, SEPTEMBER) for metric_fn in metric_fns) == figures
    )


def test_business_series_matches_filtered_full_series_in_date_order(spark, awkward_dir):
    txns = read_table(spark, awkward_dir, "txns")
    full_series = ratios.with_ym(ratios.ratio_series(txns)).collect()
    expected = sorted(row for row in full_series if row.buid == "b1")
    assert ratios.business_series(txns, "b1").collect() == expected


def test_pair_transactions_are_sorted_by_date_descending(txns):
    def get_txn_ids(**month_range):
        return [
            row.id
            for row in lookups.transactions_for(
                txns, "b1", "p5", **month_range
            ).collect()
        ]

    assert get_txn_ids() == ["t11", "t10", "t09"]
    assert get_txn_ids(first=SEPTEMBER - 3, last=SEPTEMBER - 1) == ["t10"]


def test_previous_month_of_january_is_december(spark):
    txns = create_txn_df(
        ("t1", 1, "2021-12-31 23:59:59", "b", "p"), ("t2", 1, "2022-01-01", "b", "p")
    )
    assert values(
        periods.period_extracts(txns, date(2022, 1, 1)), "id", "period_name"
    ) == [
        ("t1", "lookback"),
        ("t1", "previous_month"),
        ("t2", "day"),
        ("t2", "month"),
    ]


@pytest.mark.parametrize(("freeze", "september"), [(False, 0.25), (True, 0.5)])
def test_live_ratio_overrides_saved_ratio_unless_frozen(spark, freeze, september):
    schema = "buid string, month int, rcr double"
    saved = create_df(
        schema, ("b1", SEPTEMBER.index + 1, 0.4), ("b1", SEPTEMBER.index, 0.5)
    )
    merged = history.merge_history(
        saved, create_df(schema, ("b1", SEPTEMBER.index, 0.25)), freeze
    )
    assert values(merged, "pos", "rcr") == [(1, september), (2, 0.4)]


def test_report_rounds_half_up(spark):
    september_txns = [(f"t{n}", 1, "2021-09-02", "b1", f"p{n}") for n in range(160)]
    txns = create_txn_df(
        *september_txns, *((f"e{n}", 1, "2021-08-02", "b1", f"p{n}") for n in range(3))
    )
    saved = create_df(schemas.SAVED_RATIOS, ("b1", "2021-1", "0.00015"))
    assert values(history.ratio_report(txns, saved, SEPTEMBER, 5)) == [
        ("b1", "0.0188", "2021-01=0.0002, 2021-09=0.0188")
    ]
