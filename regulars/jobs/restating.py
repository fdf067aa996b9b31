"""Incremental maintenance of monthly customer sets and ratios, matching a full recomputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.months import LOOKBACK_MONTHS, Month
from regulars.operators.activity import monthly_totals, select_purchases
from regulars.operators.ratios import count_customers, with_ym
from regulars.operators.restatement import changed_customer_months, changed_ratios
from regulars.operators.skew import find_hot_keys, apply_with_single_shuffle
from regulars.schemas import PAIR
from regulars.session import staged
from regulars.storage.store import Months, Store
from regulars.storage.tables import CUSTOMER_MONTHS, LIVE_RATIOS

_STARTED_KEY = "restating"
_CURRENT_MONTH_KEY = "restated_through"


def is_started(store: Store) -> bool:
    return store.note(_STARTED_KEY, False)


def get_current_month(store: Store) -> Month | None:
    """Return the month the stream has reached, or None if it is not tracked."""
    month_str = store.note(_CURRENT_MONTH_KEY)
    return Month.of(month_str) if month_str else None


def set_current_month(store: Store, month: Month) -> None:
    store.set_note(_CURRENT_MONTH_KEY, str(month))


def start(store: Store, txns: DataFrame) -> None:
    """Initialize the customer sets and ratios for all months from the store's transactions."""
    purchases = select_purchases(txns)
    totals = apply_with_single_shuffle(
        purchases, find_hot_keys(purchases, PAIR), monthly_totals
    )
    with store.commit():
        CUSTOMER_MONTHS.load(store, with_ym(totals))
        ratios = count_customers(CUSTOMER_MONTHS.read(store), "buid", "ym")
        LIVE_RATIOS.load(store, ratios.withColumn("has_arrivals", F.lit(False)))
        store.set_note(_STARTED_KEY, True)


def apply_purchase_changes(store: Store, deltas: DataFrame) -> None:
    """Apply ``purchase_count_deltas`` output, recomputing and writing only the affected pairs.

    Only months within a lookback window of a delta are read, as no others affect the result or change.
    """

    def upsert_ratios(changes: DataFrame) -> None:
        stored = LIVE_RATIOS.lookup(store, changes, LIVE_RATIOS.key, affected_months)
        LIVE_RATIOS.upsert(
            store, changed_ratios(stored, changes), delete_if=F.col("all_cnt") == 0
        )

    with store.commit(), staged(deltas) as staged_deltas:
        delta_months = [
            Month(index)
            for (index,) in staged_deltas.select("month").distinct().collect()
        ]
        if not delta_months:
            return
        affected_months = {
            month + offset
            for month in delta_months
            for offset in range(LOOKBACK_MONTHS + 1)
        }
        months_to_read = affected_months | {
            month.lookback_start for month in affected_months
        }
        stored = CUSTOMER_MONTHS.lookup(store, staged_deltas, PAIR, months_to_read)
        with staged(changed_customer_months(stored, staged_deltas)) as changes:
            store.together(
                lambda: CUSTOMER_MONTHS.upsert(
                    store, changes, delete_if=F.col("txn_cnt") == 0
                ),
                lambda: upsert_ratios(changes),
            )


def read_customer_sets(store: Store, months: Months | None = None) -> DataFrame:
    """Read each month's customers, with recurrent customers flagged by ``is_recurrent``."""
    return CUSTOMER_MONTHS.read(store, months).select("ym", *PAIR, "is_recurrent")


def ratio_history(store: Store, only_with_arrivals: bool = False) -> DataFrame:
    """Return ratios for all business-months, or only those that gained a purchase since ``start``."""
    ratios = LIVE_RATIOS.read(store)
    ratios = ratios.filter("has_arrivals") if only_with_arrivals else ratios
    return ratios.select("buid", "ym", "all_cnt", "recur_cnt", "rcr")
