"""Interactive queries served from stored job outputs, without recounting customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars import schemas
from regulars.functions.months import Month, month_from_text
from regulars.jobs import closing, open_month, restating
from regulars.operators.history import merge_history, format_ratio_report
from regulars.operators.lookups import most_requested_pairs, transactions_for
from regulars.operators.ratios import with_ym
from regulars.schemas import PAIR
from regulars.session import materialize
from regulars.storage.store import Store, Table
from regulars.storage.tables import CLOSED_RATIOS, LIVE_RATIOS, TRANSACTIONS

FREQUENT_PAIRS = Table(
    "frequent_pairs",
    "pos int, buid string, piid string, request_cnt bigint, hit_share double",
)
FREQUENT_PAIR_TXNS = Table("frequent_pair_txns", schemas.TXNS)

MAX_FREQUENT_PAIRS = 100_000


def _get_current_month(store: Store) -> Month | None:
    return restating.get_current_month(store) or open_month.get_stored_month(store)


def _read_live_monthly_metrics(store: Store, buid: str) -> DataFrame:
    """Read a business's metrics by ``month`` from the ingest job, falling back to the daily job."""
    month = _get_current_month(store)
    if restating.is_started(store):
        metrics = LIVE_RATIOS.read_where(store, buid=buid).withColumn(
            "month", month_from_text("ym")
        )
        return metrics.filter(F.col("ym") <= str(month)) if month else metrics
    metrics = open_month.read_month_counts(store).filter(
        (F.col("buid") == buid) & (F.col("all_cnt") > 0)
    )
    return metrics.withColumn(
        "month", F.lit(month.index if month else None).cast("int")
    )


def get_live_metrics(
    store: Store, buid: str, month: Month | None = None
) -> tuple[int, int, float]:
    """Return a business's customer count, recurrent count and ratio for a month, or zeros if absent.

    ``month`` defaults to the store's open month, or to the business's latest month if none is open.
    """
    with store.snapshot():
        metrics, month = _read_live_monthly_metrics(
            store, buid
        ), month or _get_current_month(store)
    if month:
        metrics = metrics.filter(F.col("month") == month.index)
    row = metrics.orderBy(F.desc("month")).first()
    return (row.all_cnt, row.recur_cnt, row.rcr) if row else (0, 0, 0.0)


def get_ratio_history(store: Store, buid: str, freeze: bool = False) -> DataFrame:
    """Return a business's ratios in date order: saved values for closed months, live otherwise."""
    with store.snapshot():
        saved = closing.read_valid_history(store)
        live = _read_live_monthly_metrics(store, buid)
        is_closed = F.col("month").isin(
            [month.index for month in closing.get_closed_months(store)]
        )
    merged = merge_history(
        saved.filter(F.col("buid") == buid), live.filter(~is_closed), freeze
    )
    return with_ym(merged).orderBy("pos")


def build_stored_report(store: Store, month: Month, max_businesses: int) -> DataFrame:
    """Build the report from stored counts for the first businesses with customers in ``month``."""
    with store.snapshot():
        saved = closing.export_history(store)
        if month in closing.get_closed_months(store):
            counts = store.read(CLOSED_RATIOS, [month])
        elif restating.is_started(store):
            counts = LIVE_RATIOS.read(store, [month])
        elif month == open_month.get_stored_month(store):
            counts = open_month.read_month_counts(store)
        else:
            raise ValueError(f"{month} is neither open nor closed")
    selected = counts.filter(F.col("all_cnt") > 0).orderBy("buid").limit(max_businesses)
    is_selected = F.col("buid").isin([row.buid for row in selected.collect()])
    return format_ratio_report(selected, saved.filter(is_selected), month)


def print_report(df: DataFrame) -> DataFrame:
    """Print each business's history and current-month lines, and return the materialized report."""
    report = materialize(df)
    for row in report.toLocalIterator():
        print(f"{row.buid} history: {row.history_text}")
        print(f"{row.buid} now: {row.current_text}")
    return report


def get_pair_transactions(
    store: Store, buid: str, piid: str, precomputed: bool = False
) -> DataFrame:
    """Return a customer's transactions at a business, newest first.

    With ``precomputed``, frequent pairs are served from a small dedicated table, which is only as
    fresh as the last ``precompute_frequent_pairs`` run.
    """
    matches_pair = (F.col("buid") == buid) & (F.col("piid") == piid)
    with store.snapshot():
        use_precomputed = (
            precomputed
            and not store.read(FREQUENT_PAIRS).filter(matches_pair).isEmpty()
        )
        if use_precomputed:
            return transactions_for(store.read(FREQUENT_PAIR_TXNS), buid, piid)
        return transactions_for(
            TRANSACTIONS.read_where(store, buid=buid, piid=piid), buid, piid
        )


def precompute_frequent_pairs(
    store: Store, txns: DataFrame, requests: DataFrame, count: int
) -> None:
    """Store the ``count`` most requested pairs and their transactions, replacing earlier ones."""
    if count > MAX_FREQUENT_PAIRS:
        raise ValueError(
            f"the pairs are broadcast, so at most {MAX_FREQUENT_PAIRS} can be kept"
        )
    with store.commit():
        store.replace(FREQUENT_PAIRS, most_requested_pairs(requests, count))
        frequent_pairs = F.broadcast(store.read(FREQUENT_PAIRS))
        store.replace(
            FREQUENT_PAIR_TXNS, txns.join(frequent_pairs, list(PAIR), "left_semi")
        )


def read_frequent_pairs(store: Store) -> DataFrame:
    """Read the precomputed pairs with the number of transactions stored for each."""
    txn_counts = (
        store.read(FREQUENT_PAIR_TXNS).groupBy(*PAIR).agg(F.count("*").alias("txn_cnt"))
    )
    pairs = (
        store.read(FREQUENT_PAIRS)
        .join(txn_counts, list(PAIR), "left")
        .fillna(0, ["txn_cnt"])
    )
    return pairs.select("pos", *PAIR, "request_cnt", "txn_cnt", "hit_share")
