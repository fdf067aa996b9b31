"""Approximate customer sets that store no customer ids: monthly sketches and a lookback filter."""

from pyspark.sql import DataFrame

from regulars.functions.months import Month
from regulars.operators import membership, sketches
from regulars.operators.activity import select_purchases
from regulars.operators.periods import in_lookback
from regulars.storage.store import Store, Table

CUSTOMER_SKETCHES = Table(
    "customer_sketches", "buid string, month int, cell int, least bigint, filter bigint"
)
LOOKBACK_FILTER = Table(
    "lookback_filter",
    ", ".join(f"{name} bigint" for name in ("block", *membership.WORDS)),
)

_FILTER_BLOCKS_KEY = "lookback_filter_blocks"


def write_sketches(store: Store, txns: DataFrame) -> None:
    """Overwrite the stored sketches with ones built from ``txns``."""
    store.replace(CUSTOMER_SKETCHES, sketches.monthly_sketches(txns))


def add_to_sketches(store: Store, batch: DataFrame) -> None:
    """Merge new purchases into the stored sketches. The merge is idempotent."""
    with store.commit():
        combined = store.read(CUSTOMER_SKETCHES).unionByName(
            sketches.monthly_sketches(batch)
        )
        store.replace(CUSTOMER_SKETCHES, sketches.merge_sketches(combined))


def estimate_ratios_from_sketches(store: Store) -> DataFrame:
    """Estimate each business's monthly ratios using only the stored sketches."""
    return sketches.ratios_from_sketches(store.read(CUSTOMER_SKETCHES))


def write_lookback_filter(store: Store, txns: DataFrame, month: Month) -> None:
    """Overwrite the stored membership filter with one for the lookback set of ``month``."""
    pairs = select_purchases(in_lookback(txns, month))
    block_cnt = membership.estimate_block_count(pairs)
    with store.commit():
        store.replace(LOOKBACK_FILTER, membership.build_filter(pairs, block_cnt))
        store.set_note(_FILTER_BLOCKS_KEY, block_cnt)


def flag_with_lookback_filter(store: Store, pairs: DataFrame) -> DataFrame:
    """Probe the stored filter and return the distinct pairs with a ``maybe_recurrent`` flag."""
    with store.snapshot():
        blocks = store.read(LOOKBACK_FILTER)
        block_cnt = store.note(_FILTER_BLOCKS_KEY)
    if block_cnt is None:
        raise ValueError("the store has no lookback filter yet")
    return membership.probe_filter(pairs, blocks, block_cnt)
