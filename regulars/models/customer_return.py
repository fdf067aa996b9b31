"""Predict the probability that a known customer returns to a business in a given month.

Uses logistic regression on each pair's purchase recency and frequency. Features derive from small
integers, so any number of customers aggregates to at most a few thousand weighted examples.
"""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import bit_mask, shift_right_unsigned
from regulars.functions.months import LOOKBACK_MONTHS, Month
from regulars.operators.activity import select_purchases
from regulars.operators.periods import in_months
from regulars.schemas import PAIR
from regulars.session import cached
from regulars.storage.store import Store

HISTORY_MONTHS = 2 * LOOKBACK_MONTHS

_LOOKBACK_MASK = (1 << LOOKBACK_MONTHS) - 1
_MODEL_KEY = "return_model"


@dataclass(frozen=True)
class ReturnModel:
    """Fitted coefficients, relative to the scored month and therefore reusable for later months."""

    intercept: float
    weights: dict[str, float]

    def save(self, store: Store) -> None:
        store.set_note(_MODEL_KEY, asdict(self))

    @classmethod
    def load(cls, store: Store) -> "ReturnModel":
        params = store.note(_MODEL_KEY)
        if params is None:
            raise ValueError("the store holds no return model")
        return cls(**params)


def _build_purchase_bitmaps(
    txns_df: DataFrame, end_month: Month, history_months: int
) -> DataFrame:
    """Build a bitmap per pair, where bit n marks a purchase n months before ``end_month``."""
    purchases_df = select_purchases(
        in_months(txns_df, end_month - history_months, end_month)
    )
    return purchases_df.groupBy(*PAIR).agg(
        F.bit_or(bit_mask(end_month.index - F.col("month"))).alias("word")
    )


def _build_examples(bitmaps_df: DataFrame) -> DataFrame:
    """Split bitmaps into a label (bit 0) and ``past``, keeping pairs active in the lookback."""
    columns = {
        "did_return": F.bit_get("word", F.lit(0)) == 1,
        "past": F.shiftright("word", 1),
    }
    return bitmaps_df.withColumns(columns).filter(
        F.col("past").bitwiseAND(_LOOKBACK_MASK) != 0
    )


def _feature_columns() -> dict[str, Column]:
    history_bits = F.col("past")
    older_bits = F.shiftright(history_bits, LOOKBACK_MONTHS).bitwiseAND(_LOOKBACK_MASK)
    return {
        "log_recency": F.log(F.bit_count(history_bits.bitwiseXOR(history_bits - 1))),
        "log_months": F.log(F.bit_count(history_bits.bitwiseAND(_LOOKBACK_MASK))),
        "log_older_months": F.log1p(F.bit_count(older_bits)),
        "last_quarter_months": F.bit_count(history_bits.bitwiseAND(0b111)),
        "bought_a_year_ago": F.bit_get(history_bits, F.lit(LOOKBACK_MONTHS - 1)),
    }


def fit(txns_df: DataFrame, before: Month, training_months: int = 6) -> ReturnModel:
    """Fit the model on outcomes from the months preceding ``before``. Later rows are not read.

    ``training_months`` bounds the training set: each known pair yields one example per month.
    """
    if not 1 <= training_months < 64 - HISTORY_MONTHS:
        raise ValueError(f"training_months must be from 1 to {63 - HISTORY_MONTHS}")
    features = _feature_columns()
    month_offset = F.explode(F.sequence(F.lit(0), F.lit(training_months - 1)))
    bitmaps_df = (
        _build_purchase_bitmaps(
            txns_df, before - 1, HISTORY_MONTHS + training_months - 1
        )
        .select("word", month_offset.alias("earlier"))
        .select(shift_right_unsigned(F.col("word"), F.col("earlier")).alias("word"))
    )
    label = F.col("did_return").cast("double").alias("label")
    grouped = _build_examples(bitmaps_df).groupBy(
        label, *(f.alias(name) for name, f in features.items())
    )

    # The training set is small; a single sorted partition makes summation order deterministic.
    with cached(
        grouped.count().repartition(1).sortWithinPartitions("label", *features)
    ) as training_df:
        label_counts = dict(training_df.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            return ReturnModel(
                math.log(
                    (label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)
                ),
                {},
            )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
        model = estimator.fit(assembler.transform(training_df))
    return ReturnModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )


def score(model: ReturnModel, txns_df: DataFrame, month: Month) -> DataFrame:
    """Return ``return_prob`` and the outcome to date for each pair in the lookback of ``month``."""
    features = _feature_columns()
    terms = (features[name] * weight for name, weight in model.weights.items())
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    examples_df = _build_examples(
        _build_purchase_bitmaps(txns_df, month, HISTORY_MONTHS)
    )
    return examples_df.select(*PAIR, probability.alias("return_prob"), "did_return")
