"""Transaction upserts by id: latest-version selection, change tracking and validity intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null, or_false
from regulars.functions.months import month_index, month_text
from regulars.functions.times import seconds_between
from regulars.operators import skew
from regulars.operators.keys import key_set
from regulars.schemas import TXN_COLUMNS, TXN_VALUES


def txn_values() -> Column:
    """Return the non-id transaction columns as a struct, which makes comparisons null-safe."""
    return F.struct(*TXN_VALUES)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str, *aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version`` per key (nulls sort lowest), plus any ``aggs``.

    Uses an aggregation instead of a window so that hot keys are reduced before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(version)).alias("winner")
    return df.groupBy(*keys).agg(latest, *aggs).select("*", "winner.*").drop("winner")


def version_at_least(version: str, min_version: Row | None) -> Column:
    """Build a predicate for struct column ``version >= min_version``; false if the bound is None.

    Fields are compared individually because Parquet statistics support pushdown on fields but not
    on structs. When rows arrive in order, checking for newer stored rows reads only file footers.
    """
    if min_version is None:
        return F.lit(False)
    cond = F.lit(True)
    for field, value in reversed(min_version.asDict().items()):
        col = F.col(version)[field]
        cond = (
            col.isNotNull() | cond
            if value is None
            else (col > value) | (col == value) & cond
        )
    return cond


def latest_feed_rows(feed: DataFrame, *aggs: Column) -> DataFrame:
    """Return the latest feed row per id. Rows with a null id can't be upserted and are dropped."""
    return latest_per_key(feed.filter(all_not_null("id")), ["id"], "seq", *aggs)


def apply_feed(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``txns`` with the latest feed row for each id upserted."""
    unmatched_txns = txns.select(*TXN_COLUMNS).join(
        key_set(feed, ["id"]), "id", "left_anti"
    )
    return unmatched_txns.unionByName(latest_feed_rows(feed).select(*TXN_COLUMNS))


def feed_changes(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``seq``, ``arrival_cnt``, ``old`` (null for inserts) and ``new`` for each feed id."""
    latest = latest_feed_rows(feed, F.count("*").alias("arrival_cnt"))
    stored = _filter_to_feed_ids(txns, feed).select("id", txn_values().alias("old"))
    return latest.select("id", "seq", "arrival_cnt", txn_values().alias("new")).join(
        stored, "id", "left"
    )


def _filter_to_feed_ids(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Prefilter the large table to the feed's ids, to avoid shuffling it when the feed is small."""
    return txns.join(key_set(feed, ["id"]), "id", "left_semi")


def affected_businesses(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distinct businesses in the feed rows and in the stored rows they replace."""
    feed_businesses = feed.filter(all_not_null("id")).select("buid")
    return feed_businesses.union(
        _filter_to_feed_ids(txns, feed).select("buid")
    ).distinct()


def merge_report(before: DataFrame, after: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each feed id as ``inserted``, ``updated`` or ``unchanged`` by a merge.

    ``before`` and ``after`` are the table's actual rows for those ids, so the report is always
    consistent with the table.
    """
    id_stats = feed.groupBy("id").agg(
        F.max("seq").alias("seq"), F.count("*").alias("arrival_cnt")
    )
    changes = id_stats.join(after.select("id", txn_values().alias("new")), "id").join(
        before.select("id", txn_values().alias("old")), "id", "left"
    )
    change_kind = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return changes.select(
        "id",
        "seq",
        "arrival_cnt",
        change_kind.alias("change_kind"),
        month_text(month_index("old.tdate")).alias("old_ym"),
        month_text(month_index("new.tdate")).alias("new_ym"),
    )


def version_history(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for each feed id, with version numbers and validity intervals.

    Consecutive duplicates don't create a version, but reverting to earlier values does.
    """
    incoming = feed.filter(all_not_null("id"))
    stored = _filter_to_feed_ids(txns, feed).select(*TXN_COLUMNS)
    df = incoming.unionByName(stored, allowMissingColumns=True)
    hot_ids = skew.find_hot_keys(incoming, ["id"])

    lagged = skew.scan_groups(
        df, ["id"], ["seq"], {"before": skew.previous(txn_values())}, hot_ids
    )
    changes = lagged.filter(~txn_values().eqNullSafe(F.col("before"))).drop("before")
    scans = {
        "version_no": skew.running_sum(F.lit(1)),
        "next": skew.following(F.struct("received_at")),
    }
    return skew.scan_groups(changes, ["id"], ["seq"], scans, hot_ids).select(
        "id",
        F.col("version_no").cast("int"),
        *TXN_VALUES,
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
    )


def validity_intervals(feed: DataFrame) -> DataFrame:
    """Return the feed rows that were ever current, valid from ``received_at`` to ``replaced_at``.

    ``replaced_at`` is the earliest ``received_at`` among the id's rows with a higher ``seq``, so
    out-of-order arrivals are handled. It is null for the current row.
    """
    keyed_feed = feed.filter(all_not_null("id")).withColumn(
        "countdown", F.bitwise_not("seq")
    )
    scans = {"replaced_at": skew.earlier_min(F.col("received_at"))}
    intervals = skew.scan_groups(keyed_feed, ["id"], ["countdown"], scans).drop(
        "countdown"
    )
    return intervals.filter(~or_false(F.col("replaced_at") <= F.col("received_at")))


def deduplicate_resends(
    batch: DataFrame, previous_rows: DataFrame, within_s: int
) -> DataFrame:
    """Drop feed rows that duplicate the previous row for their id within ``within_s`` seconds.

    ``previous_rows`` contains the latest feed row for each id seen before ``batch``.
    """
    columns = batch.columns
    keyed = batch.filter(all_not_null("id"))
    combined = keyed.withColumn("is_new", F.lit(True)).unionByName(
        previous_rows.select(*columns, F.lit(False).alias("is_new"))
    )
    scans = {
        "before": skew.previous(F.struct("received_at", txn_values().alias("values")))
    }
    lagged = skew.scan_groups(
        combined, ["id"], ["seq"], scans, skew.find_hot_keys(keyed, ["id"])
    )
    gap_s = F.abs(seconds_between(F.col("before.received_at"), F.col("received_at")))
    is_resend = or_false((txn_values() == F.col("before.values")) & (gap_s <= within_s))
    deduplicated = lagged.filter(F.col("is_new") & ~is_resend).select(*columns)
    return deduplicated.unionByName(batch.filter(F.isnull("id")))
