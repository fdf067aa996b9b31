"""Interactive transaction and ratio lookups, for a single request or a whole request log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null, or_zero, sum_if
from regulars.functions.months import Month
from regulars.functions.times import EPOCH, time_literal
from regulars.operators import skew
from regulars.operators.customer_sets import compute_memberships, month_ratios
from regulars.operators.keys import semi_join_by_keys, prefilter_by_keys
from regulars.operators.periods import in_months
from regulars.operators.versions import validity_intervals
from regulars.schemas import PAIR, TXN_COLUMNS
from regulars.session import materialize


def transactions_for(
    txns: DataFrame,
    buid: str,
    piid: str,
    first: Month | None = None,
    last: Month | None = None,
) -> DataFrame:
    """Return a customer's transactions at a business, newest first, in an optional month range."""
    pair_txns = in_months(txns, first, last).filter(
        (F.col("buid") == buid) & (F.col("piid") == piid)
    )
    return pair_txns.select(*TXN_COLUMNS).orderBy(F.desc("tdate"), "id")


def customer_count(txns: DataFrame, buid: str, month: Month) -> int:
    """Return a business's customer count for a month."""
    return _get_month_metric(txns, buid, month, "all_cnt")


def recurrent_count(txns: DataFrame, buid: str, month: Month) -> int:
    """Return a business's recurrent customer count for a month."""
    return _get_month_metric(txns, buid, month, "recur_cnt")


def current_ratio(txns: DataFrame, buid: str, month: Month) -> float:
    """Return a business's ratio for a month, or 0 if it had no customers or is unknown."""
    return float(_get_month_metric(txns, buid, month, "rcr"))


def _get_month_metric(
    txns: DataFrame, buid: str, month: Month, column: str
) -> int | float:
    row = month_ratios(
        compute_memberships(txns.filter(F.col("buid") == buid), month)
    ).first()
    return row[column] if row else 0


def current_ratios(txns: DataFrame, businesses: DataFrame, month: Month) -> DataFrame:
    """Return counts and ratios for distinct ``businesses``, with zeros if inactive or unknown."""
    ratios = month_ratios(
        compute_memberships(prefilter_by_keys(txns, businesses, ["buid"]), month)
    )
    return businesses.join(ratios.drop("lookback_cnt"), "buid", "left").fillna(0)


def pair_requests(requests: DataFrame) -> DataFrame:
    """Return the requests for a customer's transactions at a business."""
    return requests.filter(F.col("kind") == "pair")


def requested_businesses(requests: DataFrame) -> DataFrame:
    """Return the distinct businesses whose ratio was requested."""
    ratio_requests = requests.filter((F.col("kind") == "ratio") & all_not_null("buid"))
    return ratio_requests.select("buid").distinct()


def requested_transactions(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each transaction of the requested pairs exactly once."""
    valid_txns = txns.filter(all_not_null(*PAIR))
    return semi_join_by_keys(valid_txns, pair_requests(requests), PAIR, "id").select(
        *TXN_COLUMNS
    )


def _prune_page_candidates(
    txns: DataFrame, requests: DataFrame, page_size: int
) -> DataFrame:
    """Drop transactions that already had a full page of newer ones as of the earliest request.

    Spark also applies the rank limit before the shuffle, reducing a hot pair's history to one page.
    """
    is_historical = F.col("tdate") <= requests.select(F.min("requested_at")).scalar()
    newest_first = Window.partitionBy(*PAIR).orderBy(F.desc("tdate"), "id")
    ranked = txns.filter(is_historical).withColumn(
        "pos", F.row_number().over(newest_first)
    )
    return (
        ranked.filter(F.col("pos") <= page_size)
        .drop("pos")
        .union(txns.filter(~is_historical))
    )


def latest_pages(txns: DataFrame, requests: DataFrame, page_size: int) -> DataFrame:
    """For each request, return the pair's latest ``page_size`` transactions as of the request time.

    Joining requests directly to transactions would cause a row explosion for hot pairs. Instead,
    both are unioned into one timeline per pair, where a running count numbers the transactions and
    gives each request its page offset.
    """
    valid_requests = pair_requests(requests).filter(all_not_null(*PAIR))
    valid_txns = txns.filter(all_not_null("tdate", *PAIR))
    hot_keys = skew.find_hot_keys(
        valid_txns.select(*PAIR).union(valid_requests.select(*PAIR)), PAIR
    )
    candidates = requested_transactions(valid_txns, requests)
    if hot_keys:
        candidates = materialize(
            _prune_page_candidates(candidates, valid_requests, page_size)
        )

    # Sort newest first. Requests have a null id, so they precede transactions with the same time.
    timeline = candidates.withColumn("at", F.col("tdate")).unionByName(
        valid_requests.select(*PAIR, "request_id", F.col("requested_at").alias("at")),
        allowMissingColumns=True,
    )
    timeline = timeline.withColumn("age", time_literal(EPOCH) - F.col("at")).drop("at")
    scans = {"number": skew.running_sum(all_not_null("id").cast("int"))}
    numbered = materialize(
        skew.scan_groups(timeline, PAIR, ["age", "id"], scans, hot_keys)
    )

    page_slots = (
        numbered.filter(F.isnull("id"))
        .withColumn("pos", F.explode(F.sequence(F.lit(1), F.lit(page_size))))
        .select(
            *PAIR, (F.col("number") + F.col("pos")).alias("number"), "request_id", "pos"
        )
    )
    join_keys = (*PAIR, "number")
    hot_join_keys = skew.find_hot_keys(page_slots, join_keys) if hot_keys else hot_keys
    numbered_txns = numbered.filter(all_not_null("id")).drop("request_id")
    pages = skew.salted_join(
        page_slots, numbered_txns, join_keys, "inner", "request_id", hot_join_keys
    )
    return pages.select("request_id", "pos", "id", "amt", "tdate")


def totals_as_of(txns: DataFrame, feed: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, return the pair's point-in-time transaction count and total amount.

    Each row added to or removed from the table becomes a signed delta for its pair, and each
    request reads the running total as of its timestamp.
    """
    txn_requests = pair_requests(requests)
    first_arrivals = (
        feed.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.min("received_at").alias("replaced_at"))
    )
    stored_versions = requested_transactions(txns, requests).join(
        first_arrivals, "id", "left"
    )
    feed_versions = semi_join_by_keys(
        validity_intervals(feed), txn_requests, PAIR, "seq"
    )
    versions = feed_versions.unionByName(stored_versions, allowMissingColumns=True)

    sign = F.col("sign")
    change_events = F.array(
        F.struct(
            F.col("received_at").alias("at"), F.lit(1).cast("bigint").alias("sign")
        ),
        F.struct(
            F.col("replaced_at").alias("at"), F.lit(-1).cast("bigint").alias("sign")
        ),
    )
    deltas = (
        versions.select(*PAIR, "amt", F.inline(change_events))
        .filter((sign > 0) | all_not_null("at"))
        .groupBy(*PAIR, "at")
        .agg(F.sum(sign).alias("rows"), F.sum(sign * or_zero("amt")).alias("amount"))
    )

    # Nulls sort first, so the initial totals precede all timestamps, and deltas precede requests
    # with the same timestamp.
    zero = F.lit(0).cast("bigint")
    request_events = txn_requests.filter(all_not_null(*PAIR)).select(
        *PAIR,
        "request_id",
        F.col("requested_at").alias("at"),
        zero.alias("rows"),
        zero.alias("amount"),
    )
    scans = {
        "txn_cnt": skew.running_sum(F.col("rows")),
        "amt_sum": skew.running_sum(F.col("amount")),
    }
    timeline = materialize(request_events.unionByName(deltas, allowMissingColumns=True))
    running_totals = skew.scan_groups(timeline, PAIR, ["at", "request_id"], scans)
    totals = running_totals.filter(all_not_null("request_id")).select(
        "request_id", *scans
    )
    return totals.union(
        txn_requests.filter(~all_not_null(*PAIR)).select("request_id", zero, zero)
    )


def most_requested_pairs(requests: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most requested pairs with their cumulative share of requests."""
    valid_requests = pair_requests(requests).filter(all_not_null(*PAIR))
    order = [F.desc("request_cnt"), *PAIR]
    top_pairs = (
        valid_requests.groupBy(*PAIR)
        .agg(F.count("*").alias("request_cnt"))
        .orderBy(order)
        .limit(top_n)
    )
    rank_window = Window.orderBy(*order)
    cumulative_hits = F.sum("request_cnt").over(rank_window)
    return top_pairs.select(
        F.row_number().over(rank_window).alias("pos"),
        *PAIR,
        "request_cnt",
        (cumulative_hits / valid_requests.select(F.count("*")).scalar()).alias(
            "hit_share"
        ),
    )


def daily_hit_rates(requests: DataFrame, top_n: int, trailing_days: int) -> DataFrame:
    """Compute the daily hit rate of the ``top_n`` pairs most requested in the preceding days.

    Spark also applies the rank limit before the shuffle, so no task sorts a whole day's pairs.
    """
    daily_counts = (
        pair_requests(requests)
        .filter(all_not_null(*PAIR))
        .groupBy(F.to_date("requested_at").alias("request_day"), *PAIR)
        .count()
    )
    day_offset = F.col("ahead")
    rank_window = Window.partitionBy("request_day").orderBy(F.desc("earlier"), *PAIR)
    hits = (
        daily_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(trailing_days)))
        )
        .groupBy(F.date_add("request_day", day_offset).alias("request_day"), *PAIR)
        .agg(
            sum_if(day_offset > 0, "count").alias("earlier"),
            sum_if(day_offset == 0, "count").alias("own"),
        )
        .filter(F.col("earlier") > 0)
        .withColumn("pos", F.row_number().over(rank_window))
        .filter(F.col("pos") <= top_n)
        .groupBy("request_day")
        .agg(F.sum("own").alias("hit_cnt"))
    )
    return (
        daily_counts.groupBy("request_day")
        .agg(F.sum("count").alias("request_cnt"))
        .join(hits, "request_day", "left")
        .fillna(0)
        .withColumn("hit_share", F.col("hit_cnt") / F.col("request_cnt"))
    )
