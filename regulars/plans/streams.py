"""Named queries that replay an archived stream through a job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.months import Month
from regulars.functions.parsing import filter_valid, parse_pairs
from regulars.jobs import restating, transactions
from regulars.plans.defaults import CURRENT_MONTH, new_run, new_stateful_run, new_store
from regulars.schemas import PAIR
from regulars.sources.parquet import read_table
from regulars.sources.replay import (
    archive_bytes,
    replay,
    replay_in_order,
    stream_in_order,
)
from regulars.storage.tables import CLOSED_RATIOS
from regulars.streaming import (
    ingest,
    live_counts,
    monitors,
    requests,
    rollover,
    routing,
    service,
)


def stream_customer_sets(
    spark: SparkSession, data_dir: str, first: Month = CURRENT_MONTH
) -> DataFrame:
    """Update the monthly and recurrent sets from the feed, applying late rows and corrections.

    Returns one row per pair and month from ``first`` onward, with ``is_recurrent``. A correction
    can remove a member, and a late row can retroactively make one recurrent.
    """
    store = new_store(spark)
    transactions.load_history(store, read_table(spark, data_dir, "txns"), restate=True)
    ingest.ingest_feed(replay(spark, data_dir, "txn_feed"), store, new_run(spark))
    return restating.read_customer_sets(store).filter(F.col("ym") >= str(first))


def stream_live_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact live counts and ratios from append-only customer sets.

    Returns one row per business and month with a purchase in the feed. Counts include historical
    transactions.
    """
    store = new_store(spark)
    history = read_table(spark, data_dir, "txns")
    live_counts.track_ratios(
        history, replay(spark, data_dir, "txn_feed"), store, new_run(spark)
    )
    return restating.ratio_history(store, only_with_arrivals=True)


def stream_approx_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost live estimates of distinct customers per business and month.

    ``row_cnt`` is exact, and ``customer_est`` has a standard error of under 2%.
    """
    store = new_store(spark)
    feed = replay(spark, data_dir, "txn_feed")
    live_counts.estimate_customers(feed, store, new_stateful_run(spark))
    return live_counts.CUSTOMER_ESTIMATES.read(store)


def stream_month_rollover(
    spark: SparkSession, data_dir: str, first: Month = CURRENT_MONTH
) -> DataFrame:
    """Close each month as the feed advances past its end, and return the closed ratios.

    Each month is computed once, from the rows received by month end. The open month is excluded.
    """
    store = new_store(spark)
    transactions.load_history(store, read_table(spark, data_dir, "txns"))
    feed = replay_in_order(spark, data_dir, "txn_feed", "received_at", "seq")
    rollover.ingest_and_close(feed, store, new_run(spark), first)
    return store.read(CLOSED_RATIOS).select("buid", "ym", "all_cnt", "recur_cnt", "rcr")


def stream_recurrent_matches(
    spark: SparkSession, data_dir: str, month: Month = CURRENT_MONTH
) -> DataFrame:
    """Return the month's incoming transactions whose customer is in the prepared lookback files.

    Each feed row is matched independently and emitted unchanged, so recurrent customers are
    identified immediately.
    """
    store = new_store(spark)
    feed = replay(spark, data_dir, "txn_feed")
    lookback = filter_valid(parse_pairs(read_table(spark, data_dir, "lookback_lines")))
    routing.match_recurrent(feed, lookback, month, store, new_run(spark))
    return store.read(routing.RECURRENT_MATCHES)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side table of late rows, which arrived after their month ended.

    ``is_new_member`` flags rows whose customer is missing from the stored month, since only those
    would change its ratio.
    """
    store = new_store(spark)
    txns = read_table(spark, data_dir, "txns")
    routing.route_late_rows(
        replay(spark, data_dir, "txn_feed"), txns, store, new_run(spark)
    )
    late_rows = store.read(routing.LATE_ROWS)
    return late_rows.select("seq", "id", *PAIR, "ym", "months_late", "is_new_member")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent feed rows while keeping every correction.

    A row is dropped if it duplicates the previous row with the same id within ten minutes.
    """
    store = new_store(spark)
    routing.drop_resends(
        replay_in_order(spark, data_dir, "txn_feed", "seq"), store, new_run(spark)
    )
    return store.read(routing.DISTINCT_SENDS).drop("received_ym")


def stream_arrival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed volume and the top business for each ten-minute window.

    Returns one row per non-empty window, including the open one. Resends count towards the volume.
    """
    store = new_store(spark)
    monitors.track_arrivals(replay(spark, data_dir, "txn_feed"), store, new_run(spark))
    return monitors.ARRIVAL_WINDOWS.read(store)


def stream_latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report receipt-to-storage latency per ingest batch, with breaches of the ten-minute limit.

    Returns one row per batch in the feed's ingest log, with the range of receipt times, the wait
    time, and the processing time until the commit became visible.
    """
    store = new_store(spark)
    feed = read_table(spark, data_dir, "txn_feed")
    writes = replay(spark, data_dir, "feed_writes")
    monitors.track_logged_latency(writes, feed, store, new_run(spark))
    return monitors.LOGGED_LATENCIES.read(store)


def stream_in_flight_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lookup requests to in-flight feed rows that their responses may have missed.

    Returns one row per request and feed row for the same pair received at most ten minutes
    earlier, with the feed row's age.
    """
    store = new_store(spark)
    request_stream = replay(spark, data_dir, "access_requests")
    requests.match_in_flight(
        request_stream, replay(spark, data_dir, "txn_feed"), store, new_run(spark)
    )
    return store.read(requests.IN_FLIGHT_MATCHES)


def serve_ratio_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live service's response to each ratio request as the feed updates the counts.

    A response holds the business's counts and ratio as of the request, and a ``history`` map from
    month label to ratio: earlier months as of their close, and the open month if it has customers.
    """
    store = new_store(spark)
    tables = ("txn_feed", "access_requests")
    transactions.load_history(store, read_table(spark, data_dir, "txns"), restate=True)
    events = service.service_events(
        *(read_table(spark, data_dir, table) for table in tables)
    )
    ordered = stream_in_order(
        events, service.EVENT_ORDER, archive_bytes(spark, data_dir, *tables)
    )
    service.serve_ratios(ordered, store, new_run(spark))
    return store.read(service.RATIO_ANSWERS)


def stream_frequent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently requested pairs (heavy hitters) using fixed-size state.

    Every pair with over 1/500 of all requests is returned. Its count is underestimated by at most
    1/1000 of all requests.
    """
    store = new_store(spark)
    requests.count_frequent(
        replay(spark, data_dir, "access_requests"), store, new_run(spark)
    )
    return requests.frequent_pairs(store)
