"""Streaming jobs that route or filter feed rows without modifying them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars import schemas
from regulars.functions.columns import all_not_null, or_false
from regulars.functions.months import Month, month_index, ym, ym_or_undated
from regulars.operators.activity import select_purchases
from regulars.operators.customer_sets import distinct_pairs
from regulars.operators.keys import key_set
from regulars.operators.periods import in_month, months_in
from regulars.operators.skew import salted_join
from regulars.operators.versions import latest_feed_rows, deduplicate_resends
from regulars.schemas import PAIR, TXN_COLUMNS
from regulars.storage.store import Store, Table
from regulars.streaming.runner import Run, apply_batches
from regulars.streaming.timelines import (
    read_within_margin,
    with_timeline_columns,
    timeline_table,
)

RESEND_WINDOW_S = 600

KNOWN_PAIRS = Table(
    "known_pairs", "buid string, piid string, ym string", month_column="ym"
)
RECURRENT_MATCHES = Table("recurrent_matches", f"seq bigint, {schemas.TXNS}")

_RECEIVED_MONTH_SCHEMA = f"{schemas.FEED}, received_ym string"

MONTH_MEMBERS = Table(
    "month_members",
    "buid string, piid string, ym string",
    month_column="ym",
    sort_by=PAIR,
)
ON_TIME_ROWS = Table(
    "punctual_rows", _RECEIVED_MONTH_SCHEMA, month_column="received_ym"
)
LATE_ROWS = Table(
    "late_rows", f"{schemas.FEED}, ym string, months_late int, is_new_member boolean"
)

DISTINCT_SENDS = Table(
    "distinct_sends", _RECEIVED_MONTH_SCHEMA, month_column="received_ym"
)
LAST_SENDS = timeline_table("last_sends", schemas.FEED)

_HAS_MEMBERS = "month_members_stored"
_LAST_SEQS = "last_seq_by_month"


def _with_received_month(df: DataFrame) -> DataFrame:
    return df.withColumn("received_ym", ym_or_undated("received_at"))


def match_recurrent(
    feed_df: DataFrame, lookback_df: DataFrame, month: Month, store: Store, run: Run
) -> None:
    """Append the rows dated in ``month`` whose pair is in the month's lookback set.

    The set is persisted on the month's first run, so it stays the same across restarts.
    """
    if not store.folders(KNOWN_PAIRS, [month]):
        store.append(
            KNOWN_PAIRS, distinct_pairs(lookback_df).withColumn("ym", F.lit(str(month)))
        )
    known_pairs_df = store.read(KNOWN_PAIRS, [month])

    def process_batch(batch_df: DataFrame) -> None:
        # The set is much larger than a batch, so prefilter it in a scan to avoid shuffling it.
        matched_pairs_df = known_pairs_df.join(
            key_set(batch_df, PAIR), list(PAIR), "left_semi"
        )
        store.append(
            RECURRENT_MATCHES,
            salted_join(batch_df, matched_pairs_df, PAIR, "left_semi", "seq"),
        )

    candidates_df = (
        in_month(feed_df, month).filter(all_not_null(*PAIR)).select("seq", *TXN_COLUMNS)
    )
    apply_batches(candidates_df, store, run, process_batch, [RECURRENT_MATCHES])


def route_late_rows(
    feed_df: DataFrame, txns_df: DataFrame, store: Store, run: Run
) -> None:
    """Route rows received after their month's end to ``LATE_ROWS``, the rest to ``ON_TIME_ROWS``.

    ``is_new_member`` flags late rows whose customer is absent from that month of ``txns_df``, since
    only those would change its ratio. Membership for all months is persisted on the first run, and
    each batch reads only the months for which it has late rows.
    """
    join_keys = [*PAIR, "ym"]
    months_late = month_index("received_at") - month_index("tdate")
    is_late = or_false(months_late > 0)
    with store.commit():
        if not store.note(_HAS_MEMBERS):
            store.replace(
                MONTH_MEMBERS, select_purchases(txns_df).distinct().select(*PAIR, ym())
            )
            store.set_note(_HAS_MEMBERS, True)

    def append_late_rows(batch_df: DataFrame) -> None:
        late_df = batch_df.filter(is_late).withColumns(
            {"ym": ym_or_undated("tdate"), "months_late": months_late}
        )
        members_df = (
            store.read(MONTH_MEMBERS, months_in(late_df, "tdate"))
            .join(key_set(late_df, join_keys), join_keys, "left_semi")
            .withColumn("is_member", F.lit(True))
        )
        is_new_member = all_not_null(*PAIR) & F.isnull("is_member")
        joined_df = salted_join(late_df, members_df, join_keys, "left", "seq")
        store.append(LATE_ROWS, joined_df.withColumn("is_new_member", is_new_member))

    def process_batch(batch_df: DataFrame) -> None:
        store.together(
            lambda: append_late_rows(batch_df),
            lambda: store.append(
                ON_TIME_ROWS, _with_received_month(batch_df.filter(~is_late))
            ),
        )

    apply_batches(feed_df, store, run, process_batch, [ON_TIME_ROWS, LATE_ROWS])


def drop_resends(
    feed_df: DataFrame, store: Store, run: Run, within_s: int = RESEND_WINDOW_S
) -> None:
    """Append a feed, dropping duplicates of an id's previous row received within ``within_s``.

    The feed must arrive in ``seq`` order. Spark's built-in deduplication keeps only the first of
    identical rows, so it would drop a row that reverts a correction. Instead, each batch stores its
    latest row per id. Later batches read back only as far as the first row received within
    ``within_s`` of one of their own. All subsequent rows are read too, since they may fall between
    that row and its apparent duplicate.
    """

    def read_previous_rows(batch_df: DataFrame) -> DataFrame:
        in_window_df = read_within_margin(
            store, LAST_SENDS, batch_df, "received_at", within_s
        )
        min_seq = in_window_df.agg(F.min("seq")).first()[0]
        if min_seq is None:
            return in_window_df
        months = [
            month
            for month, last_seq in store.note(_LAST_SEQS).items()
            if last_seq >= min_seq
        ]
        return store.read(LAST_SENDS, months).filter(F.col("seq") >= min_seq)

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = deduplicate_resends(
            batch_df, read_previous_rows(batch_df), within_s
        )
        last_seqs_df = _with_received_month(batch_df).groupBy("received_ym").max("seq")
        store.together(
            lambda: store.append(DISTINCT_SENDS, _with_received_month(deduplicated_df)),
            lambda: store.append(
                LAST_SENDS,
                with_timeline_columns(latest_feed_rows(batch_df), "received_at"),
            ),
            lambda: store.set_note(
                _LAST_SEQS, store.note(_LAST_SEQS, {}) | dict(last_seqs_df.collect())
            ),
        )

    apply_batches(feed_df, store, run, process_batch, [DISTINCT_SENDS, LAST_SENDS])
