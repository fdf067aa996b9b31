"""Live customer counts per business and month. Sets only grow, and late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.jobs import restating
from regulars.operators.activity import select_purchases
from regulars.operators.ratios import with_ym
from regulars.operators.restatement import purchase_count_deltas
from regulars.operators.sketches import customer_hll_sketch
from regulars.storage.keyed import KeyedTable
from regulars.storage.store import Store, Table
from regulars.storage.tables import CUSTOMER_MONTHS, LIVE_RATIOS
from regulars.streaming.runner import Run, apply_batches

CUSTOMER_ESTIMATES = KeyedTable(
    Table(
        "customer_estimates",
        "buid string, ym string, row_cnt bigint, customer_est bigint",
        sort_by=("buid", "ym"),
    ),
    key=("buid", "ym"),
)


def track_ratios(
    history_df: DataFrame, feed_df: DataFrame, store: Store, run: Run
) -> None:
    """Maintain exact counts and ratios in a dedicated store, treating every row as a purchase.

    Ids are ignored, so no batch has to look up stored transactions. The trade-off is that a
    correction adds its new customer without retracting the old one.
    """
    if not restating.is_started(store):
        restating.start(store, history_df)

    def process_batch(batch_df: DataFrame) -> None:
        restating.apply_purchase_changes(
            store, purchase_count_deltas(batch_df.withColumn("sign", F.lit(1)))
        )

    apply_batches(feed_df, store, run, process_batch, [CUSTOMER_MONTHS, LIVE_RATIOS])


def estimate_customers(feed_df: DataFrame, store: Store, run: Run) -> None:
    """Maintain approximate customer counts, using at most 4 KB of state per business and month."""
    estimates_df = (
        select_purchases(feed_df)
        .groupBy("buid", "month")
        .agg(
            F.count("*").alias("row_cnt"),
            F.hll_sketch_estimate(customer_hll_sketch()).alias("customer_est"),
        )
    )

    def process_batch(updates_df: DataFrame) -> None:
        CUSTOMER_ESTIMATES.upsert(store, updates_df)

    apply_batches(
        with_ym(estimates_df), store, run, process_batch, [CUSTOMER_ESTIMATES]
    )
