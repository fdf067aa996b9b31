"""Streaming jobs that process interactive requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null
from regulars.functions.times import MICROS_PER_SECOND
from regulars.operators.lookups import pair_requests
from regulars.operators.skew import salted_join
from regulars.schemas import PAIR
from regulars.storage.store import Store, Table
from regulars.streaming.runner import Run, apply_batches
from regulars.streaming.timelines import (
    read_within_margin,
    with_timeline_columns,
    timeline_table,
)

IN_FLIGHT_S = 600
MAX_COUNTERS = 2000

PAIR_EVENTS = timeline_table(
    "pair_events", "buid string, piid string, request_id bigint, seq bigint, id string"
)
IN_FLIGHT_MATCHES = Table(
    "in_flight_matches", "request_id bigint, seq bigint, id string, age_ms bigint"
)
REQUEST_COUNTERS = Table(
    "request_counters", "buid string, piid string, counter bigint, request_est bigint"
)

_REQUEST_CNT = "pair_request_cnt"


def match_in_flight(
    requests_df: DataFrame, feed_df: DataFrame, store: Store, run: Run
) -> None:
    """Join each pair request to the pair's feed rows received in the preceding ten minutes.

    Both streams are stored by event time, and a match is emitted by the batch in which its second
    side arrives. There is no watermark, so either stream may be out of order or arbitrarily late.
    """
    request_events_df = pair_requests(requests_df).select(
        *PAIR, "request_id", F.col("requested_at").alias("at")
    )
    feed_events_df = feed_df.select(
        *PAIR, "seq", "id", F.col("received_at").alias("at")
    )
    events_df = request_events_df.unionByName(
        feed_events_df, allowMissingColumns=True
    ).filter(all_not_null(*PAIR))

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = read_within_margin(
            store, PAIR_EVENTS, batch_df, "at", IN_FLIGHT_S
        )
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        store.together(
            lambda: store.append(IN_FLIGHT_MATCHES, _new_matches(combined_df)),
            lambda: store.append(PAIR_EVENTS, batch_df),
        )

    apply_batches(
        with_timeline_columns(events_df, "at"),
        store,
        run,
        process_batch,
        [PAIR_EVENTS, IN_FLIGHT_MATCHES],
    )


def _new_matches(events_df: DataFrame) -> DataFrame:
    """Return the matches between requests and feed rows in which at least one side is new.

    The join key includes a ten-minute bucket, so a request isn't joined to every row of a hot pair.
    """
    event_micros = F.col("at_micros")
    window_micros = IN_FLIGHT_S * MICROS_PER_SECOND
    bucket_start = event_micros - F.pmod(event_micros, F.lit(window_micros))
    requests_df = events_df.filter(all_not_null("request_id")).select(
        *PAIR,
        F.explode(F.array(bucket_start, bucket_start - window_micros)).alias("slot"),
        "request_id",
        event_micros.alias("asked_at"),
        F.col("is_new").alias("is_new_request"),
    )
    feed_df = (
        events_df.filter(F.isnull("request_id"))
        .drop("request_id")
        .withColumn("slot", bucket_start)
    )
    age_micros = F.col("asked_at") - event_micros
    return (
        salted_join(feed_df, requests_df, [*PAIR, "slot"], "inner", "seq")
        .filter(
            age_micros.between(0, window_micros)
            & (F.col("is_new") | F.col("is_new_request"))
        )
        .select("request_id", "seq", "id", F.floor(age_micros / 1000).alias("age_ms"))
    )


def count_frequent(requests_df: DataFrame, store: Store, run: Run) -> None:
    """Maintain a Misra-Gries summary of the requested pairs, with at most ``MAX_COUNTERS`` rows.

    Each batch's counts are added to the counters, then all counters are decremented by the largest
    one that doesn't fit. After N requests, no pair is undercounted by more than
    N / ``MAX_COUNTERS``. ``request_est`` counts a pair's requests since it last entered the
    summary, so its error is even smaller.
    """
    counter = F.col("counter")
    one = F.lit(1).cast("bigint")

    def process_batch(batch_df: DataFrame) -> None:
        top_counters_df = (
            batch_df.select(*PAIR, one.alias("counter"), one.alias("request_est"))
            .unionByName(store.read(REQUEST_COUNTERS))
            .groupBy(*PAIR)
            .agg(
                F.sum(counter).alias("counter"),
                F.sum("request_est").alias("request_est"),
            )
            .orderBy(counter.desc(), *PAIR)
            .limit(MAX_COUNTERS + 1)
        )
        global_window = Window.partitionBy()
        decrement = F.when(
            F.count("*").over(global_window) > MAX_COUNTERS,
            F.min(counter).over(global_window),
        )
        decremented_df = top_counters_df.withColumn(
            "counter", counter - decrement.otherwise(0)
        )
        store.replace(REQUEST_COUNTERS, decremented_df.filter(counter > 0))
        store.set_note(_REQUEST_CNT, store.note(_REQUEST_CNT, 0) + batch_df.count())

    pairs_df = pair_requests(requests_df).filter(all_not_null(*PAIR)).select(*PAIR)
    apply_batches(pairs_df, store, run, process_batch)


def frequent_pairs(store: Store) -> DataFrame:
    """Return every pair with over 1/500 of the requests so far, and none with under 1/1000."""
    with store.snapshot():
        counters_df = store.read(REQUEST_COUNTERS)
        request_cnt = store.note(_REQUEST_CNT, 0)
    return counters_df.filter(F.col("request_est") * 1000 >= request_cnt).select(
        *PAIR, "request_est"
    )
