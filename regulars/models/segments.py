"""Segment businesses by their customer recurrence patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import bit_mask
from regulars.functions.months import LOOKBACK_MONTHS, Month
from regulars.operators.activity import select_purchases
from regulars.operators.periods import in_months
from regulars.schemas import PAIR
from regulars.session import materialize

FEATURE_COLUMNS = ("recur_share", "repeat_share", "active_share")


def build_business_profiles(txns_df: DataFrame, month: Month) -> DataFrame:
    """Compute three clustering features for each business over the year before ``month``.

    The features are the shares of recurrent customer-months, customers with multiple transactions,
    and months with any purchase. Every active month after a customer's first in the year is
    recurrent by definition, so one aggregation per pair is enough.
    """
    start = month.lookback_start
    in_year = F.col("month") >= start.index
    first_gap = F.min(F.when(in_year, F.col("month"))) - F.max(
        F.when(~in_year, F.col("month"))
    )
    customer_month_count = F.sum(F.bit_count("months"))
    new_customer_count = F.count("*") - F.count_if(
        F.col("first_gap") <= LOOKBACK_MONTHS
    )
    return (
        select_purchases(in_months(txns_df, start.lookback_start, month - 1))
        .groupBy(*PAIR)
        .agg(
            F.bit_or(F.when(in_year, bit_mask(F.col("month") - start.index))).alias(
                "months"
            ),
            F.count_if(in_year).alias("txn_cnt"),
            first_gap.alias("first_gap"),
        )
        .filter(F.col("txn_cnt") > 0)
        .groupBy("buid")
        .agg(
            ((customer_month_count - new_customer_count) / customer_month_count).alias(
                "recur_share"
            ),
            (F.count_if(F.col("txn_cnt") > 1) / F.count("*")).alias("repeat_share"),
            (F.bit_count(F.bit_or("months")) / LOOKBACK_MONTHS).alias("active_share"),
        )
    )


def segment_businesses(
    profiles_df: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each business a ``segment`` using k-means on the unscaled features."""
    profiles_df = materialize(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(profiles_df)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
