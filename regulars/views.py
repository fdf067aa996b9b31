"""Expose a store's result tables as temporary views for analysts using Spark SQL."""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from regulars.jobs import closing, open_month, reads, recounting, validation
from regulars.schemas import TXN_COLUMNS
from regulars.storage import tables
from regulars.storage.keyed import KeyedTable
from regulars.storage.store import Store
from regulars.streaming import ingest, live_counts, monitors, requests, routing, service

RESULT_TABLES = (
    tables.TRANSACTIONS,
    tables.LOOKBACK_SET,
    tables.MONTH_SET,
    tables.CLOSED_RATIOS,
    tables.CUSTOMER_MONTHS,
    tables.LIVE_RATIOS,
    tables.ROWS_WITHOUT_ID,
    closing.INVALID_SAVED_RATIOS,
    open_month.MONTH_COUNTS,
    open_month.REJECTED_BASELINE_LINES,
    reads.FREQUENT_PAIRS,
    recounting.RECOUNTED_RATIOS,
    validation.CLEAN_LINES,
    validation.REJECTED_LINES,
    ingest.QUARANTINED_LINES,
    ingest.QUARANTINED_MESSAGES,
    live_counts.CUSTOMER_ESTIMATES,
    monitors.ARRIVAL_WINDOWS,
    monitors.BATCH_LATENCIES,
    monitors.LOGGED_LATENCIES,
    requests.IN_FLIGHT_MATCHES,
    routing.DISTINCT_SENDS,
    routing.LATE_ROWS,
    routing.ON_TIME_ROWS,
    routing.RECURRENT_MATCHES,
    service.RATIO_ANSWERS,
)


def _readers(store: Store) -> dict[str, Callable[[], DataFrame]]:
    readers = {
        "trans": lambda: tables.TRANSACTIONS.read(store).select(*TXN_COLUMNS),
        "recurrent_set": lambda: store.read(tables.MONTH_SET).filter("is_recurrent"),
    }
    for table in RESULT_TABLES:
        if isinstance(table, KeyedTable):
            readers[table.main.name] = partial(table.read, store)
        else:
            readers[table.name] = partial(store.read, table)
    return readers


def register_views(store: Store, statement: str = "") -> list[str]:
    """Register temporary views over the current snapshot and return their names.

    Registers the views that ``statement`` mentions, or all of them if it mentions none. A table
    that has never been written gives an empty view. ``trans`` has the five transaction columns.
    ``transactions`` also has ``ym``, which can be filtered on for partition pruning.
    """
    readers = _readers(store)
    view_names = sorted(
        readers.keys() & re.findall(r"\w+", statement.lower()) or readers
    )
    with store.snapshot():
        for name in view_names:
            readers[name]().createOrReplaceTempView(name)
    return view_names


def run_sql(
    store: Store, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL against the views. Each ``:name`` is bound as a typed value, not interpolated."""
    register_views(store, statement)
    return store.spark.sql(statement, args=dict(parameters or {}))
