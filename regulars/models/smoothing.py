"""Empirical Bayes smoothing: shrink each ratio towards a prior fitted across all businesses."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.session import materialize

PRIOR_RANGE = (0.01, 1000.0)


def smooth_ratios(counts_df: DataFrame) -> DataFrame:
    """Add the fitted prior and the posterior mean to rows of ``all_cnt`` and ``recur_cnt``."""
    counts_df = materialize(counts_df)
    a, b = fit_beta_prior(counts_df)
    posterior_mean = (F.col("recur_cnt") + a) / (F.col("all_cnt") + a + b)
    return counts_df.withColumns(
        {"prior_a": F.lit(a), "prior_b": F.lit(b), "smoothed_rcr": posterior_mean}
    )


def fit_beta_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Return the maximum likelihood beta-binomial parameters within ``PRIOR_RANGE``.

    The likelihood depends only on the histograms of recurrent, non-recurrent and total customer
    counts. Counts that sum to N have at most sqrt(2N) + 1 distinct values, so the three histograms
    are small enough to collect: about 140,000 rows each for ten billion customers.
    """
    count_array = F.array("recur_cnt", F.col("all_cnt") - F.col("recur_cnt"), "all_cnt")
    rows = (
        counts_df.select(F.posexplode(count_array))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    if not rows:
        return 1.0, 1.0
    recurrent_hist, non_recurrent_hist, total_hist = (
        sorted((value, freq) for pos, value, freq in rows if pos == hist_index)
        for hist_index in range(3)
    )

    def sum_log_rising_factorials(
        histogram: list[tuple[int, int]], base: float
    ) -> float:
        lgamma_base = math.lgamma(base)
        return sum(
            freq * (math.lgamma(base + value) - lgamma_base)
            for value, freq in histogram
        )

    def make_b_objective(a: float) -> Callable[[float], float]:
        return lambda b: sum_log_rising_factorials(
            non_recurrent_hist, b
        ) - sum_log_rising_factorials(total_hist, a + b)

    def profile_log_likelihood(a: float) -> float:
        b_objective = make_b_objective(a)
        return sum_log_rising_factorials(recurrent_hist, a) + b_objective(
            _argmax(b_objective)
        )

    a = _argmax(profile_log_likelihood)
    return a, _argmax(make_b_objective(a))


def _argmax(
    objective: Callable[[float], float], grid_size: int = 9, num_iterations: int = 7
) -> float:
    """Find the argmax within ``PRIOR_RANGE`` using a coarse-to-fine logarithmic grid search."""
    low, high = PRIOR_RANGE
    for _ in range(num_iterations):
        grid = np.geomspace(low, high, grid_size).tolist()
        best_index = max(range(grid_size), key=lambda i: objective(grid[i]))
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, grid_size - 1)]
    return grid[best_index]
