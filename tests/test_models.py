"""Tests for the models against brute-force reference implementations and held-out months."""

import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from regulars import Month
from regulars.models import customer_return, forecast, segments, smoothing
from regulars.plans import estimates
from regulars.sources.parquet import read_table
from tests.comparison import assert_same_rows, run_reference_sql
from tests.rows import create_df, values

AUGUST = Month.of("2021-08")
TRAILING_12_MONTHS = range(AUGUST.index - 11, AUGUST.index + 1)


def get_purchase_months(data_dir: str) -> dict[tuple[str, str], list[int]]:
    """Return the month index of every purchase, grouped by (buid, piid)."""
    query = "SELECT buid, piid, list(year(m) * 12 + month(m) - 1) FROM purchases GROUP BY ALL"
    return {
        (buid, piid): months
        for buid, piid, months in run_reference_sql(data_dir, query)
    }


def compute_recency(purchase_months: list[int], month: int) -> float:
    return min(
        (month - prior for prior in purchase_months if prior < month), default=math.inf
    )


def test_projection_matches_month_by_month_simulation(spark, data_dir):
    observations = Counter()
    buyers = Counter()
    bases = defaultdict(Counter)
    for (buid, _), purchase_months in get_purchase_months(data_dir).items():
        for month in TRAILING_12_MONTHS:
            observations[compute_recency(purchase_months, month)] += 1
            buyers[compute_recency(purchase_months, month)] += month in purchase_months
        if compute_recency(purchase_months, TRAILING_12_MONTHS.stop) <= 12:
            bases[buid][compute_recency(purchase_months, TRAILING_12_MONTHS.stop)] += 1

    expected = []
    for buid, base in bases.items():
        for month in (AUGUST + 1).through(AUGUST + 12):
            returning = {
                recency: size * buyers[recency] / max(observations[recency], 1)
                for recency, size in base.items()
            }
            expected.append(
                (buid, str(month), float(sum(base.values())), sum(returning.values()))
            )
            base = {
                recency + 1: size - returning[recency]
                for recency, size in base.items()
                if recency < 12
            }
            base[1] = sum(returning.values())
    assert_same_rows(
        estimates.project_recurrent_base(spark, data_dir).collect(), expected
    )


def compute_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_return_model_beats_recency_baseline_on_held_out_month(spark, medium_dir):
    history = get_purchase_months(medium_dir)
    scored = estimates.predict_customer_return(spark, medium_dir).collect()
    probabilities = [row.return_prob for row in scored]
    labels = [row.did_return for row in scored]
    recency_scores = [
        -compute_recency(history[row.buid, row.piid], AUGUST.index) for row in scored
    ]
    assert compute_auc(probabilities, labels) > compute_auc(recency_scores, labels)
    assert mean(probabilities) == pytest.approx(mean(labels), abs=0.03)


def test_return_model_scores_every_lookback_pair_without_leakage(spark, awkward_dir):
    scored = estimates.predict_customer_return(spark, awkward_dir)
    assert values(scored, "buid", "piid", "did_return") == sorted(
        (*pair, AUGUST.index in purchase_months)
        for pair, purchase_months in get_purchase_months(awkward_dir).items()
        if compute_recency(purchase_months, AUGUST.index) <= 12
    )
    train_txns = read_table(spark, awkward_dir, "txns").filter("tdate < '2021-08-01'")
    expected = customer_return.score(
        customer_return.fit(train_txns, AUGUST), train_txns, AUGUST
    )
    assert values(expected.drop("did_return")) == values(scored.drop("did_return"))


def test_forecast_beats_network_ratio_on_held_out_month(spark, medium_dir):
    past_year_sql = "SELECT sum(recur_cnt) / sum(all_cnt) FROM series WHERE ym BETWEEN '2020-08' AND "
    ((network_ratio,),) = run_reference_sql(medium_dir, f"{past_year_sql} '2021-07'")
    large_businesses = (
        estimates.forecast_ratio(spark, medium_dir).filter("all_cnt >= 20").collect()
    )
    forecast_mae = mean(
        abs(row.forecast_rcr - row.actual_rcr) for row in large_businesses
    )
    assert forecast_mae < mean(
        abs(network_ratio - row.actual_rcr) for row in large_businesses
    )


def test_forecast_covers_every_recently_active_business_without_leakage(
    spark, awkward_dir
):
    actuals_sql = """
        SELECT buid, coalesce(all_cnt, 0), rcr
        FROM (SELECT DISTINCT buid FROM series WHERE ym BETWEEN '2020-08' AND '2021-07')
        LEFT JOIN (FROM series WHERE ym = '2021-08') USING (buid)"""
    forecasts = estimates.forecast_ratio(spark, awkward_dir)
    assert_same_rows(
        forecasts.drop("forecast_rcr").collect(),
        run_reference_sql(awkward_dir, actuals_sql),
    )
    train_txns = read_table(spark, awkward_dir, "txns").filter("tdate < '2021-08-01'")
    expected = values(
        forecast.forecast_ratios(train_txns, AUGUST), "buid", "forecast_rcr"
    )
    assert_same_rows(values(forecasts, "buid", "forecast_rcr"), expected)


def assert_prior_maximizes_likelihood(
    counts: list[tuple[int, int]], a: float, b: float
) -> None:
    def log_beta(x: float, y: float) -> float:
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    def log_likelihood(a: float, b: float) -> float:
        return sum(log_beta(k + a, n - k + b) for n, k in counts) / len(
            counts
        ) - log_beta(a, b)

    grid = np.geomspace(*smoothing.PRIOR_RANGE, 120)
    assert grid[0] <= min(a, b) and max(a, b) <= grid[-1]
    assert (
        log_likelihood(a, b)
        >= max(log_likelihood(x, y) for x in grid for y in grid) - 1e-4
    )


def test_smoothing_uses_maximum_likelihood_prior(spark, data_dir):
    counts = run_reference_sql(
        data_dir, "SELECT buid, all_cnt, recur_cnt FROM series WHERE ym = '2021-08'"
    )
    smoothed = estimates.smoothed_ratio(spark, data_dir).collect()
    a, b = smoothed[0].prior_a, smoothed[0].prior_b
    assert_prior_maximizes_likelihood([row[1:] for row in counts], a, b)
    assert_same_rows(
        smoothed, [(buid, n, k, a, b, (k + a) / (n + a + b)) for buid, n, k in counts]
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(5, 0), (9, 0)],
        [(4, 4)],
        [(50, 0), (50, 50)],
        [(10**9, 3 * 10**8)] * 5,
        [(1, 0), (1, 1)],
    ],
    ids=["nobody", "everybody", "split", "all alike", "single customers"],
)
def test_prior_fit_at_parameter_bounds(spark, counts):
    prior = smoothing.fit_beta_prior(
        create_df("all_cnt bigint, recur_cnt bigint", *counts)
    )
    assert_prior_maximizes_likelihood(counts, *prior)


def test_segments_are_compact_clusters_of_reference_profiles(spark, data_dir):
    histories_by_buid = defaultdict(list)
    for (buid, _), purchase_months in get_purchase_months(data_dir).items():
        if set(purchase_months) & set(TRAILING_12_MONTHS):
            histories_by_buid[buid].append(purchase_months)

    def compute_profile(histories: list[list[int]]) -> tuple[float, float, float]:
        customer_months = [
            (history, month)
            for history in histories
            for month in set(history) & set(TRAILING_12_MONTHS)
        ]
        return (
            float(
                mean(
                    compute_recency(history, month) <= 12
                    for history, month in customer_months
                )
            ),
            float(
                mean(
                    sum(month in TRAILING_12_MONTHS for month in history) > 1
                    for history in histories
                )
            ),
            len({month for _, month in customer_months}) / 12,
        )

    rows = estimates.cluster_business_profiles(spark, data_dir).collect()
    expected = [
        (buid, *compute_profile(histories))
        for buid, histories in histories_by_buid.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    points = np.array([row[1:4] for row in rows])
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(segment_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_fewer_profiles_than_segments(spark):
    schema = ", ".join(f"{feature} double" for feature in segments.FEATURE_COLUMNS)
    profiles = create_df(schema, (0.0, 0.0, 0.5), (0.0, 0.0, 0.5), (1.0, 1.0, 1.0))
    first, duplicate, other = (
        row[-1] for row in values(segments.segment_businesses(profiles))
    )
    assert first == duplicate != other
