"""Month rollover: close each month as soon as the feed advances past its end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.months import Month
from regulars.functions.times import time_literal
from regulars.jobs import closing, open_month, transactions
from regulars.operators.periods import months_in
from regulars.storage.store import Store
from regulars.storage.tables import ROWS_WITHOUT_ID
from regulars.streaming.ingest import UPSERTED_TABLES
from regulars.streaming.runner import Run, apply_batches


def ingest_and_close(
    feed_df: DataFrame, store: Store, run: Run, first_month: Month
) -> None:
    """Upsert a feed ordered by ``received_at``, closing months from ``first_month`` onward.

    Batches are split at month boundaries, so each close sees exactly the rows received before the
    month's end, regardless of batch boundaries. A closed month is never recomputed.
    """

    def process_batch(batch_df: DataFrame) -> None:
        current_month, pending_df = (
            open_month.get_stored_month(store) or first_month,
            batch_df,
        )
        later_months = [
            month
            for month in months_in(batch_df, "received_at")
            if month > current_month
        ]
        for new_month in later_months:
            is_before_cutoff = F.col("received_at") < time_literal(new_month.first_day)
            transactions.upsert_feed(store, pending_df.filter(is_before_cutoff))
            txns_df = transactions.read_transactions(
                store, current_month.lookback_start.through(new_month)
            )
            closing.close_months(store, txns_df, current_month, new_month - 2)
            if new_month == later_months[-1]:
                closing.close_month(store, txns_df, new_month)
            else:
                # This batch also closes the new month, so its customer sets would never be read.
                closing.save_month(store, txns_df, new_month - 1)
            current_month, pending_df = new_month, pending_df.filter(~is_before_cutoff)
        transactions.upsert_feed(store, pending_df)

    apply_batches(
        feed_df, store, run, process_batch, [*UPSERTED_TABLES, ROWS_WITHOUT_ID]
    )
