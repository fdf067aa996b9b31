"""Live ratio service: a single stream that updates the stored metrics and answers requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null
from regulars.functions.months import Month, month_index, month_label
from regulars.jobs import closing, restating, transactions
from regulars.operators import as_of
from regulars.operators.keys import key_set
from regulars.operators.periods import months_in
from regulars.operators.skew import find_hot_keys, salted_join
from regulars.schemas import PAIR, TXN_COLUMNS
from regulars.session import staged
from regulars.storage.store import Store, Table
from regulars.storage.tables import CUSTOMER_MONTHS, LIVE_RATIOS, ROWS_WITHOUT_ID
from regulars.streaming.ingest import UPSERTED_TABLES
from regulars.streaming.runner import Run, apply_batches

RATIO_ANSWERS = Table(
    "ratio_answers",
    "request_id bigint, all_cnt bigint, recur_cnt bigint, rcr double, history map<string,double>",
)

# Feed rows have a null request_id, so they sort before requests with the same timestamp.
EVENT_ORDER = ("received_at", "request_id", "seq")


def service_events(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Union feed rows and ratio requests into one batch or streaming DataFrame."""
    ratio_requests = requests.filter(F.col("kind") == "ratio").select(
        "request_id", F.col("requested_at").alias("received_at"), "buid"
    )
    return feed.unionByName(ratio_requests, allowMissingColumns=True)


def serve_ratios(events: DataFrame, store: Store, run: Run) -> None:
    """Ingest the feed rows and answer the requests in a ``service_events`` stream.

    Batches must arrive in ``EVENT_ORDER``. Each answer contains the counts and ratio of the
    request's month as of the request time, regardless of batch boundaries, plus the month-end
    ratios of earlier months. A month is saved exactly once, when an event from a later month
    arrives. ``jobs.reads`` reads the same metrics.
    """
    if not restating.is_started(store):
        restating.start(store, transactions.read_transactions(store))

    def process_batch(batch: DataFrame) -> None:
        months = months_in(batch, "received_at")
        if not months:
            return
        start_month = restating.get_current_month(store) or months[0]
        end_month = max(start_month, months[-1])
        feed = batch.filter(F.isnull("request_id")).select(
            "seq", "received_at", *TXN_COLUMNS
        )
        with (
            staged(_extract_requests(batch, start_month)) as requests,
            staged(transactions.lookup_current_rows(store, feed)) as current_rows,
            staged(
                as_of.build_changelog(
                    transactions.with_current_seq(store, current_rows), feed
                )
            ) as changelog,
        ):
            customer_months = CUSTOMER_MONTHS.lookup(
                store, changelog, PAIR, start_month.lookback_start.through(end_month)
            )
            with staged(
                as_of.compute_count_deltas(
                    changelog, customer_months, start_month, end_month
                )
            ) as deltas:
                _save_closed_months(store, changelog, deltas, start_month, end_month)
                store.append(
                    RATIO_ANSWERS,
                    _build_answers(store, requests, deltas, start_month, end_month),
                )
            transactions.upsert_feed(store, feed, current_rows)
        restating.set_current_month(store, end_month)

    apply_batches(
        events,
        store,
        run,
        process_batch,
        [*UPSERTED_TABLES, ROWS_WITHOUT_ID, RATIO_ANSWERS],
    )


def _save_closed_months(
    store: Store,
    changelog: DataFrame,
    deltas: DataFrame,
    start_month: Month,
    end_month: Month,
) -> None:
    """Save the ratios of newly closed months. The first batch also backfills historical months."""
    ended_months = set(start_month.through(end_month - 1))
    if restating.get_current_month(store) is None:
        ended_months |= {
            month
            for month in transactions.list_transaction_months(store)
            if month < start_month
        }
    if months := sorted(ended_months - set(closing.get_closed_months(store))):
        txns = transactions.read_transactions(store, months)
        counts = as_of.with_opening_counts(deltas, LIVE_RATIOS.read(store, months))
        closing.save_ratios(
            store, as_of.counts_at_month_end(txns, changelog, counts), months
        )


def _extract_requests(batch: DataFrame, start_month: Month) -> DataFrame:
    month = F.greatest(month_index("received_at"), F.lit(start_month.index)).alias(
        "month"
    )
    return batch.filter(all_not_null("request_id")).select(
        "request_id", "buid", month, F.col("received_at").alias("at")
    )


def _build_answers(
    store: Store,
    requests: DataFrame,
    deltas: DataFrame,
    start_month: Month,
    end_month: Month,
) -> DataFrame:
    live_ratios = LIVE_RATIOS.lookup(
        store, requests, ["buid"], start_month.through(end_month)
    )
    counts = as_of.counts_as_of_requests(
        requests, as_of.with_opening_counts(deltas, live_ratios)
    )

    entry = F.struct(month_label(F.col("month")).alias("label"), "rcr")
    saved_ratios = closing.read_valid_history(store).join(
        key_set(requests, ["buid"]), "buid", "left_semi"
    )
    prior_ratios = (
        requests.select("buid", "month")
        .distinct()
        .join(
            saved_ratios.select(
                "buid", F.col("month").alias("saved_month"), entry.alias("entry")
            ),
            "buid",
        )
        .filter(F.col("saved_month") < F.col("month"))
        .groupBy("buid", "month")
        .agg(F.collect_list("entry").alias("earlier"))
    )
    current_entry = F.when(F.col("all_cnt") > 0, F.array(entry))
    history = F.map_from_entries(
        F.sort_array(F.flatten(F.array_compact(F.array("earlier", current_entry))))
    )
    hot_keys = find_hot_keys(requests, ["buid", "month"])
    answers = salted_join(
        counts, prior_ratios, ["buid", "month"], "left", "request_id", hot_keys
    )
    return answers.withColumn("history", history)
