"""Project how many of a business's known customers will purchase in each future month."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import sum_if
from regulars.functions.months import LOOKBACK_MONTHS, Month
from regulars.operators.activity import (
    compute_month_gaps,
    select_purchases,
    lookback_coverage_months,
)
from regulars.operators.periods import in_months
from regulars.session import materialize


def project_known_customers(
    txns_df: DataFrame, start: Month, horizon: int = 12
) -> DataFrame:
    """Project known and recurrent customers per business for ``horizon`` months from ``start``.

    Customers follow a Markov chain on recency (months since the last purchase). Each month they
    either purchase, at the past year's network-wide rate for that recency, or their recency grows
    by one. They churn after twelve inactive months. The chain is linear, so it is unrolled once
    and the result is weighted by each business's customer counts.
    """
    purchases_df = select_purchases(
        in_months(txns_df, start.lookback_start.lookback_start, start - 1)
    )
    gap_counts_df = materialize(
        compute_month_gaps(purchases_df).groupBy("buid", "month", "gap_after").count()
    )
    retention_probs, purchase_probs = _unroll_markov_chain(
        _estimate_purchase_rates(gap_counts_df, start), horizon
    )

    def compute_expected_count(probs: np.ndarray) -> Column:
        flat_index = F.col("ahead") * LOOKBACK_MONTHS + F.col("recency") - 1
        return F.sum(F.col("count") * F.get(F.lit(probs.ravel().tolist()), flat_index))

    return (
        gap_counts_df.withColumn("recency", start.index - F.col("month"))
        .filter(F.isnull("gap_after") & (F.col("recency") <= LOOKBACK_MONTHS))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .groupBy("buid", (start.index + F.col("ahead")).alias("month"))
        .agg(
            compute_expected_count(retention_probs).alias("expected_known"),
            compute_expected_count(purchase_probs).alias("expected_recur"),
        )
    )


def _estimate_purchase_rates(gap_counts_df: DataFrame, start: Month) -> np.ndarray:
    """Estimate the purchase rate for each recency from 1 to 12 over the year before ``start``."""
    recency = F.col("recency")
    buyer_count = sum_if(F.col("gap_after") == recency, "count")
    rates_df = (
        gap_counts_df.withColumn(
            "recency", F.explode(F.sequence(F.lit(1), lookback_coverage_months()))
        )
        .filter(
            (F.col("month") + recency).between(
                start.lookback_start.index, start.index - 1
            )
        )
        .groupBy("recency")
        .agg(buyer_count / F.sum("count"))
    )
    rate_by_recency = dict(rates_df.collect())
    return np.array(
        [rate_by_recency.get(months, 0.0) for months in range(1, LOOKBACK_MONTHS + 1)]
    )


def _unroll_markov_chain(
    rates: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return retention and purchase probabilities, indexed by months ahead and initial recency."""
    transition = np.diag(1 - rates[:-1], k=1)
    transition[:, 0] = rates
    powers = np.array(
        [np.linalg.matrix_power(transition, step) for step in range(horizon)]
    )
    return powers.sum(axis=2), powers @ rates
