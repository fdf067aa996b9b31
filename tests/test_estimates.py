"""Tests that compare estimates from sketches, membership filters and samples with exact results."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regulars import Month
from regulars.jobs import summaries
from regulars.operators import ratios, sketches
from regulars.operators.customer_sets import compute_memberships, month_set
from regulars.plans import estimates, streams
from regulars.sources.parquet import read_table
from regulars.storage.files import Location
from tests.comparison import assert_same_rows, run_reference_sql

SEPTEMBER = Month.of("2021-09")


def index_by_key(rows: list, key_length: int = 2) -> dict[tuple, tuple]:
    values_by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def pair_by_key(
    actual: list, expected: list, key_length: int = 2
) -> list[tuple[tuple, tuple]]:
    """Pair the non-key columns of actual and expected rows, asserting that their keys match."""
    actual, expected = index_by_key(actual, key_length), index_by_key(
        expected, key_length
    )
    assert expected and actual.keys() == expected.keys()
    return [(actual[key], expected[key]) for key in expected]


def compute_normalized_count_error(estimate: int, exact_count: int) -> float:
    """Return the absolute error divided by the tolerance (the larger of 5% and two customers)."""
    return abs(estimate - exact_count) / max(0.05 * exact_count, 2)


def assert_errors_mostly_within_tolerance(errors: list[float]) -> None:
    assert sum(error <= 1 for error in errors) >= 0.95 * len(errors)
    assert max(errors) <= 3


@pytest.fixture(scope="module")
def supermarket(spark):
    """Generate three months of transactions with 90,000 customers each, a third of them new."""
    customer_index = F.col("id") % 90_000
    months_back = (F.col("id") / 90_000).cast("int")
    return spark.range(270_000).select(
        F.col("id").cast("string"),
        F.hash("id").alias("amt"),
        F.add_months(F.lit(SEPTEMBER.first_day), -months_back)
        .cast("timestamp_ntz")
        .alias("tdate"),
        F.lit("big").alias("buid"),
        (customer_index + 30_000 * months_back).cast("string").alias("piid"),
    )


def assert_ratios_are_close(actual: list, expected: list) -> None:
    assert_errors_mostly_within_tolerance(
        [
            max(
                compute_normalized_count_error(all_est, all_cnt),
                abs(rcr_est - rcr) / 0.05,
            )
            for (all_est, rcr_est), (all_cnt, rcr) in pair_by_key(actual, expected)
        ]
    )


def test_ratios_from_sketches(spark, data_dir):
    actual = estimates.approx_ratio_series(spark, data_dir).collect()
    assert_ratios_are_close(
        actual, run_reference_sql(data_dir, "SELECT buid, ym, all_cnt, rcr FROM series")
    )


@pytest.mark.parametrize("cell_bits", [13, sketches.CELL_BITS])
def test_sketches_stay_bounded_and_accurate_for_large_business(
    store, supermarket, monkeypatch, cell_bits
):
    monkeypatch.setattr(sketches, "CELL_BITS", cell_bits)
    summaries.write_sketches(store, supermarket)
    expected = ratios.ratio_series(supermarket).drop("recur_cnt").collect()
    assert_ratios_are_close(
        summaries.estimate_ratios_from_sketches(store).collect(), expected
    )
    cell_counts = (
        store.read(summaries.CUSTOMER_SKETCHES)
        .groupBy("buid", "month")
        .count()
        .collect()
    )
    assert max(row["count"] for row in cell_counts) <= 2**cell_bits


def test_ratio_estimate_for_small_month_with_large_lookback(spark, store):
    def create_month_txns(day: str, start_id: int, end_id: int):
        return spark.range(start_id, end_id).select(
            F.lit(day).cast("timestamp_ntz").alias("tdate"),
            F.lit("big").alias("buid"),
            F.col("id").cast("string").alias("piid"),
        )

    txns_df = create_month_txns("2021-08-01", 0, 1_000_000).union(
        create_month_txns("2021-09-01", 999_950, 1_000_050)
    )
    summaries.write_sketches(store, txns_df)
    expected = [
        ("big", SEPTEMBER.index - 1, 1_000_000, 0),
        ("big", SEPTEMBER.index, 100, 0.5),
    ]
    assert_ratios_are_close(
        summaries.estimate_ratios_from_sketches(store).collect(), expected
    )


def test_merged_sketches_of_overlapping_batches_match_full_dataset(
    spark, store, awkward_dir
):
    txns_df = read_table(spark, awkward_dir, "txns")
    summaries.add_to_sketches(store, txns_df.filter("id < 't7'"))
    summaries.add_to_sketches(store, txns_df.filter("id > 't4'"))
    actual = ratios.with_ym(summaries.estimate_ratios_from_sketches(store)).collect()
    assert_same_rows(
        actual,
        run_reference_sql(awkward_dir, "SELECT buid, ym, all_cnt, rcr FROM series"),
    )


def test_lookback_size_estimates(spark, data_dir):
    sizes_sql = """
        SELECT l.buid, strftime(l.m, '%Y-%m'), count(*), max(size)
        FROM (SELECT buid, m, count(*) AS size FROM lookbacks GROUP BY ALL) l
        JOIN series s ON s.buid = l.buid AND s.m >= l.m - INTERVAL 12 MONTH AND s.m < l.m
        WHERE l.m <= DATE '2021-09-01'
        GROUP BY 1, 2"""
    estimated = estimates.approx_lookback_sizes(spark, data_dir).collect()
    pairs = pair_by_key(estimated, run_reference_sql(data_dir, sizes_sql))
    assert all(actual[0] == expected[0] for actual, expected in pairs)
    assert_errors_mostly_within_tolerance(
        [
            compute_normalized_count_error(actual[1], expected[1])
            for actual, expected in pairs
        ]
    )


def test_lookback_size_counts_distinct_customers_for_large_business(supermarket):
    august, september = sorted(
        sketches.lookback_size_estimates(supermarket, SEPTEMBER).collect()
    )
    assert compute_normalized_count_error(august.lookback_est, 90_000) <= 1
    assert compute_normalized_count_error(september.lookback_est, 120_000) <= 1


def test_streaming_customer_estimates(spark, data_dir):
    counts_sql = """
        SELECT buid, strftime(tdate, '%Y-%m'), count(*), count(DISTINCT piid)
        FROM txn_feed
        WHERE tdate IS NOT NULL AND buid IS NOT NULL AND piid IS NOT NULL
        GROUP BY ALL"""
    estimated = streams.stream_approx_customers(spark, data_dir).collect()
    pairs = pair_by_key(estimated, run_reference_sql(data_dir, counts_sql))
    assert all(actual[0] == expected[0] for actual, expected in pairs)
    assert_errors_mostly_within_tolerance(
        [
            compute_normalized_count_error(actual[1], expected[1])
            for actual, expected in pairs
        ]
    )


def assert_no_false_negatives_and_few_false_positives(
    actual: list, expected: list
) -> None:
    predictions_by_label = defaultdict(list)
    for (prediction,), (is_recurrent,) in pair_by_key(actual, expected):
        predictions_by_label[is_recurrent].append(prediction)
    assert all(predictions_by_label[True])
    assert (
        sum(predictions_by_label[False]) <= 0.01 * len(predictions_by_label[False]) + 5
    )


def test_membership_filter(spark, data_dir):
    actual = estimates.lookback_membership_filter(spark, data_dir).collect()
    expected = run_reference_sql(
        data_dir, "SELECT buid, piid, is_recurrent FROM month_set"
    )
    assert_no_false_negatives_and_few_false_positives(actual, expected)


def test_full_filter_uses_under_four_bytes_per_pair(spark, store, supermarket):
    summaries.write_lookback_filter(store, supermarket, SEPTEMBER)
    customers_df = month_set(compute_memberships(supermarket, SEPTEMBER))
    actual = summaries.flag_with_lookback_filter(store, customers_df).collect()
    assert_no_false_negatives_and_few_false_positives(actual, customers_df.collect())
    (filter_dir,) = store.folders(summaries.LOOKBACK_FILTER)
    assert Location(spark, filter_dir).size() < 4 * 120_000


def assert_quantiles_are_close(actual: list, expected: list) -> None:
    for (txn_cnt, *quantiles), (amounts,) in pair_by_key(actual, expected):
        assert txn_cnt == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect.bisect_left(amounts, amount)
            upper_rank = bisect.bisect_right(amounts, amount)
            assert lower_rank < upper_rank
            assert (
                lower_rank / txn_cnt <= probability + 0.005
                and upper_rank / txn_cnt >= probability - 0.005
            )


@pytest.mark.usefixtures("as_if_huge")
def test_amount_quantiles(spark, data_dir):
    amounts_sql = """
        SELECT buid, is_recurrent, list(amt ORDER BY amt)
        FROM purchases JOIN customer_months USING (buid, piid, m)
        WHERE amt IS NOT NULL
        GROUP BY ALL"""
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert_quantiles_are_close(actual, run_reference_sql(data_dir, amounts_sql))


def test_amount_quantiles_for_large_business(supermarket):
    september_df = supermarket.filter("tdate >= '2021-09-01'")
    expected = [
        ("big", False, sorted(row.amt for row in september_df.select("amt").collect()))
    ]
    assert_quantiles_are_close(
        sketches.amount_quantiles(september_df).collect(), expected
    )


def test_full_sample_is_exact_and_partial_sample_covers_all_months(spark, data_dir):
    network_sql = (
        "SELECT ym, sum(all_cnt), sum(recur_cnt) / sum(all_cnt) FROM series GROUP BY ym"
    )
    expected = run_reference_sql(data_dir, network_sql)
    assert sorted(
        estimates.sampled_network_ratio(spark, data_dir, 1).collect()
    ) == sorted(expected)
    sampled = estimates.sampled_network_ratio(spark, data_dir).collect()
    for (sample_cnt, rcr_est), (pair_cnt, _) in pair_by_key(
        sampled, expected, key_length=1
    ):
        assert sample_cnt <= pair_cnt and (rcr_est is None) == (sample_cnt == 0)


def test_sampling_preserves_full_customer_histories(supermarket):
    monthly_rows = sorted(sketches.sampled_network_ratio(supermarket, 10).collect())
    for row, rcr in zip(monthly_rows, (0, 2 / 3, 2 / 3), strict=True):
        assert row.sample_cnt == pytest.approx(9000, rel=0.05)
        assert abs(row.rcr_est - rcr) <= 2.5 / math.sqrt(row.sample_cnt)
