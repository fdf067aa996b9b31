"""Batch restatement of a stored ratio history by recounting the businesses that changed.

Recounting is idempotent and needs no stored customer sets, which suits large backlogs and
repairs. ``jobs.restating`` is cheaper for a stream of micro-batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.keys import semi_join_by_keys
from regulars.operators.ratios import ratio_series, with_ym
from regulars.operators.restatement import ratio_differences
from regulars.operators.versions import apply_feed, affected_businesses
from regulars.session import materialize
from regulars.storage.keyed import KeyedTable
from regulars.storage.store import Store, Table

RECOUNTED_RATIOS = KeyedTable(
    Table(
        "recounted_ratios",
        "buid string, ym string, all_cnt bigint, recur_cnt bigint, rcr double",
        sort_by=("buid", "ym"),
    ),
    key=("buid", "ym"),
)


def recount_all(store: Store, txns: DataFrame) -> None:
    """Overwrite the stored ratio history with one computed from ``txns``."""
    RECOUNTED_RATIOS.load(store, with_ym(ratio_series(txns)))


def recount_businesses(
    store: Store, txns: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Recompute the stored ratios of ``businesses`` from ``txns`` and return the changes.

    Only changed rows are written. Business-months with no remaining customers are deleted.
    """
    with store.commit():
        stored = RECOUNTED_RATIOS.lookup(store, businesses, ["buid"])
        recounted = with_ym(
            ratio_series(semi_join_by_keys(txns, businesses, ["buid"], "id"))
        )
        changes = materialize(ratio_differences(stored, recounted))
        updates = changes.withColumnsRenamed(
            {"new_all_cnt": "all_cnt", "new_recur_cnt": "recur_cnt", "new_rcr": "rcr"}
        )
        RECOUNTED_RATIOS.upsert(store, updates, delete_if=F.col("all_cnt") == 0)
    return changes


def restate(store: Store, txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Recount the businesses that gain or lose a row when ``feed`` is applied to ``txns``."""
    return recount_businesses(
        store, apply_feed(txns, feed), materialize(affected_businesses(txns, feed))
    )
