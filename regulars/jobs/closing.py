"""Month-end close jobs, which maintain the history of ratios as of each month's close."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars import schemas
from regulars.functions.columns import all_not_null
from regulars.functions.months import (
    UNDATED,
    Month,
    month_from_text,
    month_label,
    month_text,
    ym,
)
from regulars.functions.parsing import parse_ratio, filter_invalid
from regulars.jobs import open_month
from regulars.operators.activity import select_business_rows
from regulars.operators.customer_sets import (
    compute_memberships,
    membership_agg,
    month_ratios,
)
from regulars.operators.history import parse_saved
from regulars.operators.periods import in_months
from regulars.operators.ratios import month_closes
from regulars.schemas import PAIR
from regulars.session import staged
from regulars.storage.store import Store, Table
from regulars.storage.tables import CLOSED_RATIOS, LOOKBACK_SET

INVALID_SAVED_RATIOS = Table(
    "invalid_saved_ratios", f"{schemas.SAVED_RATIOS}, reason string"
)

_CLOSED_MONTHS_KEY = "closed_months"


def get_closed_months(store: Store) -> list[Month]:
    return [Month.of(month_str) for month_str in store.note(_CLOSED_MONTHS_KEY, [])]


def import_history(store: Store, legacy_ratios: DataFrame) -> None:
    """Initialize the history from a legacy system's ratios. Unparseable entries are kept as is."""
    partition = F.coalesce(month_text(F.col("month")), F.lit(UNDATED))
    entries = parse_saved(legacy_ratios).withColumnRenamed(
        "ratio_text", "imported_text"
    )
    with store.commit():
        store.replace(CLOSED_RATIOS, entries.withColumn("ym", partition))
        store.set_note(_CLOSED_MONTHS_KEY, [])


def quarantine_invalid_ratios(store: Store, legacy_ratios: DataFrame) -> None:
    """Store the legacy entries whose label or value can't be parsed, each with its reason."""
    store.replace(INVALID_SAVED_RATIOS, filter_invalid(parse_saved(legacy_ratios)))


def save_ratios(store: Store, ratios: DataFrame, months: list[Month]) -> None:
    """Overwrite the computed ratios for ``months`` and mark those months as closed.

    Imported entries are kept unless a computed ratio has the same business and month label.
    """
    join_keys = ["buid", "month_label", "ym"]
    selected = ratios.filter(F.col("month").isin([month.index for month in months]))
    computed = selected.select(
        "*", ym(), month_label(F.col("month")).alias("month_label")
    )
    ratio = F.coalesce("rcr", parse_ratio(F.col("imported_text")))
    with store.commit():
        imported = store.read(CLOSED_RATIOS, months).filter(
            all_not_null("imported_text")
        )
        entries = computed.join(
            imported.select(*join_keys, "imported_text"), join_keys, "full"
        )
        store.replace(CLOSED_RATIOS, entries.withColumn("rcr", ratio), months)
        store.set_note(
            _CLOSED_MONTHS_KEY, sorted(map(str, {*get_closed_months(store), *months}))
        )


def close_months(
    store: Store, txns: DataFrame, first: Month, last: Month, months_per_step: int = 24
) -> None:
    """Backfill month-end closes from ``first`` through ``last``, skipping months already closed.

    Each batch reads its months and the preceding year once, and is committed separately, so an
    interrupted run resumes from the first uncommitted batch.
    """
    pending = sorted(set(first.through(last)) - set(get_closed_months(store)))
    for start in range(0, len(pending), months_per_step):
        batch_months = pending[start : start + months_per_step]
        save_ratios(
            store, month_closes(txns, batch_months[0], batch_months[-1]), batch_months
        )


def save_month(store: Store, txns: DataFrame, month: Month) -> None:
    """Compute and save a completed month's ratios, replacing provisional ones."""
    _save_ratios_from_pairs(store, compute_memberships(txns, month), month)


def _save_ratios_from_pairs(store: Store, pairs: DataFrame, month: Month) -> None:
    save_ratios(
        store, month_ratios(pairs).withColumn("month", F.lit(month.index)), [month]
    )


def close_month(store: Store, txns: DataFrame, as_of: date | Month) -> None:
    """Run the monthly job: save the ratios of the month before ``as_of``, and open the new month.

    Both are computed in one pass over fourteen months and committed atomically, so a failure can't
    clear a month's sets before its ratios are saved. A later month that is already open stays open.
    """
    opening_month = Month.of(as_of)
    closing_month = opening_month - 1
    if (open_month.get_stored_month(store) or opening_month) > opening_month:
        save_month(store, txns, closing_month)
        return
    pairs = (
        select_business_rows(
            in_months(txns, closing_month.lookback_start, opening_month)
        )
        .groupBy(*PAIR)
        .agg(
            membership_agg(closing_month).alias("closing"),
            membership_agg(opening_month).alias("opening"),
        )
    )
    with staged(pairs) as staged_pairs:
        opening_memberships = staged_pairs.select(*PAIR, "opening.*").filter(
            F.col("in_month") | all_not_null("last_month")
        )
        store.together(
            lambda: _save_ratios_from_pairs(
                store, staged_pairs.select(*PAIR, "closing.*"), closing_month
            ),
            lambda: open_month.replace_sets(store, opening_memberships, opening_month),
        )


def get_close_summary(store: Store) -> DataFrame:
    """Summarize the latest stored close for each business in the open month or its lookback."""
    month = open_month.get_stored_month(store)
    combined = store.read(open_month.MONTH_COUNTS)
    metric_dfs = [
        store.read(CLOSED_RATIOS, [month - 1])
        .filter(all_not_null("all_cnt"))
        .select("buid", "rcr"),
        store.read(LOOKBACK_SET).select("buid", F.lit(True).alias("is_known")),
    ]
    for df in metric_dfs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("buid").agg(
        F.max("rcr").alias("closed_rcr"),
        F.count("is_known").alias("lookback_cnt"),
        F.sum("all_cnt").alias("all_cnt"),
        F.sum("recur_cnt").alias("recur_cnt"),
    )


def get_history_changes(store: Store) -> DataFrame:
    """Label each history entry as ``kept``, ``replaced`` or ``inserted`` since the import."""
    change_kind = (
        F.when(F.isnull("all_cnt"), "kept")
        .when(F.isnull("imported_text"), "inserted")
        .otherwise("replaced")
    )
    return store.read(CLOSED_RATIOS).select(
        "buid", "month_label", "rcr", change_kind.alias("change_kind")
    )


def export_history(store: Store) -> DataFrame:
    """Return the stored history in the text format that ``import_history`` accepts."""
    is_imported = F.isnull("all_cnt")
    ratio_text = F.when(is_imported, F.col("imported_text")).otherwise(
        F.col("rcr").cast("string")
    )
    return store.read(CLOSED_RATIOS).select(
        "buid", "month_label", ratio_text.alias("ratio_text")
    )


def read_valid_history(store: Store) -> DataFrame:
    """Return ``buid``, ``month`` and ``rcr`` for stored entries with a valid month and ratio."""
    entries = store.read(CLOSED_RATIOS).filter(
        (F.col("ym") != UNDATED) & all_not_null("rcr")
    )
    return entries.select("buid", month_from_text("ym").alias("month"), "rcr")
