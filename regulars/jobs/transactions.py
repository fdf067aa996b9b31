"""Load the transaction history and upsert new and corrected rows by id.

Sources share no clock or counter, so the store numbers their *deliveries* in arrival order. For
rows with the same id, the later delivery wins. Within a delivery, the source's own ordering applies.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null
from regulars.functions.months import Month, ym_or_undated
from regulars.functions.times import epoch_micros
from regulars.jobs import restating
from regulars.operators.keys import KeyFilter
from regulars.operators.periods import months_in
from regulars.operators.restatement import purchase_count_deltas, upsert_changelog
from regulars.operators.versions import merge_report
from regulars.schemas import TXN_COLUMNS, validate_transaction_schema
from regulars.storage.store import Months, Store
from regulars.storage.tables import ARRIVAL_TYPE, ROWS_WITHOUT_ID, TRANSACTIONS

FEED = "feed"
FILES = "files"
MESSAGES = "messages"

_HISTORY_LOADED_KEY = "history_loaded"
_LAST_DELIVERY_KEY = "last_delivery"
_MIN_SEQ = -(1 << 63)


class Delivery(NamedTuple):
    number: int
    origin: str | None


def get_or_create_delivery(
    store: Store, origin: str, always_new: bool = False
) -> Delivery:
    """Return the current delivery, starting a new one if ``origin`` changed or ``always_new`` is set."""
    with store.commit():
        delivery = Delivery(*store.note(_LAST_DELIVERY_KEY, (0, None)))
        if always_new or delivery.origin != origin:
            delivery = Delivery(delivery.number + 1, origin)
            store.set_note(_LAST_DELIVERY_KEY, list(delivery))
    return delivery


def with_arrival(
    txns: DataFrame,
    delivery: Delivery,
    seq: Column,
    at: Column | None = None,
    source: Column | None = None,
    part: Column | None = None,
) -> DataFrame:
    """Convert to the storage schema. Within a delivery, the highest (at, source, part, seq) wins."""
    at = None if at is None else epoch_micros(at)
    arrival = F.struct(*map(F.lit, (*delivery, at, source, part, seq))).cast(
        ARRIVAL_TYPE
    )
    return txns.select(
        *TXN_COLUMNS, arrival.alias("arrival"), ym_or_undated("tdate").alias("ym")
    )


def load_history(store: Store, txns: DataFrame, restate: bool = False) -> None:
    """Overwrite the stored transactions with ``txns``, whose ids must be unique.

    No rows are modified or dropped: undated rows go to the ``none`` partition. With ``restate``,
    the store also maintains restated customer sets and ratios from now on.
    """
    txns_with_ym = validate_transaction_schema(txns).withColumn(
        "ym", ym_or_undated("tdate")
    )
    with store.commit():
        TRANSACTIONS.load(store, txns_with_ym)
        if restate or restating.is_started(store):
            # The stored rows are sorted by pair, so they compress far better in a shuffle.
            restating.start(store, read_transactions(store))
        store.set_note(_HISTORY_LOADED_KEY, True)


def is_loaded(store: Store) -> bool:
    """Return whether a history, even an empty one, has been loaded into the store."""
    return store.note(_HISTORY_LOADED_KEY, False)


def read_transactions(store: Store, months: Months | None = None) -> DataFrame:
    """Read the current row for each id, with ``arrival`` and the partition column ``ym``."""
    return TRANSACTIONS.read(store, months)


def list_transaction_months(store: Store) -> list[Month]:
    """List the months that have a current transaction, oldest first.

    Partition names avoid a scan, unless there are buffered upserts that could add or empty a month.
    """
    with store.snapshot():
        if TRANSACTIONS.buffered_upserts(store):
            return months_in(read_transactions(store), "tdate")
        matches = [
            re.fullmatch(r"(\d+)-(\d+)", name)
            for name in store.months(TRANSACTIONS.main)
        ]
    return sorted(
        Month(12 * int(match[1]) + int(match[2]) - 1) for match in matches if match
    )


def lookup_current_rows(store: Store, updates: DataFrame) -> DataFrame:
    """Return the current transactions whose ids appear in ``updates``."""
    return TRANSACTIONS.lookup(store, updates, ["id"])


def upsert(store: Store, updates: DataFrame, current: DataFrame | None = None) -> None:
    """Upsert rows produced by ``with_arrival``. The operation is idempotent.

    If restatement is enabled, customer sets and ratios are updated in the same commit. This needs
    the result of ``lookup_current_rows``, which callers that already have it can pass as ``current``.
    """
    with store.commit():
        if not restating.is_started(store):
            TRANSACTIONS.upsert(store, updates)
            return
        current = lookup_current_rows(store, updates) if current is None else current
        deltas = purchase_count_deltas(upsert_changelog(current, updates))
        store.together(
            lambda: TRANSACTIONS.upsert(store, updates),
            lambda: restating.apply_purchase_changes(store, deltas),
        )


def upsert_feed(
    store: Store,
    feed: DataFrame,
    current: DataFrame | None = None,
    may_overlap: bool = False,
) -> None:
    """Upsert feed rows, keeping the highest ``seq`` per id and quarantining rows with a null id.

    With ``may_overlap``, rows that are already quarantined are not appended again.
    """
    with store.commit():
        updates = with_arrival(
            feed.filter(all_not_null("id")),
            get_or_create_delivery(store, FEED),
            F.col("seq"),
        )
        without_id = feed.filter(F.isnull("id"))
        if may_overlap:
            without_id = without_id.subtract(
                store.read(ROWS_WITHOUT_ID).select(feed.columns)
            )
        store.together(
            lambda: upsert(store, updates, current),
            lambda: store.append(ROWS_WITHOUT_ID, without_id),
        )


def with_current_seq(store: Store, current: DataFrame) -> DataFrame:
    """Add the ``seq`` a feed row must exceed to replace each row from ``lookup_current_rows``."""
    is_same_delivery = (
        F.col("arrival.delivery") == get_or_create_delivery(store, FEED).number
    )
    seq = F.when(is_same_delivery, F.col("arrival.seq")).otherwise(_MIN_SEQ)
    return current.select(*TXN_COLUMNS, seq.alias("seq"))


def merge_backlog(store: Store, feed: DataFrame) -> list[str]:
    """Merge feed rows into the main table. Overlapping or replayed feeds are safe.

    Returns the rewritten months, which include all that held or now hold one of the feed's ids.
    """
    with store.commit():
        upsert_feed(store, feed, may_overlap=True)
        return TRANSACTIONS.flush(store)


def merge_feed_with_report(store: Store, feed: DataFrame) -> DataFrame:
    """Run ``merge_backlog`` and return a report of the outcome for each id in the feed."""
    with store.commit():
        snapshot = store.frozen()
        id_filter = KeyFilter(feed, ["id"])
        rewritten_months = merge_backlog(store, feed)
        before = TRANSACTIONS.lookup(snapshot, id_filter, months=rewritten_months)
        after = TRANSACTIONS.lookup(store, id_filter, months=rewritten_months)
        return merge_report(before, after, feed)
