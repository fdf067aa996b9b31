"""Jobs that bootstrap, incrementally update and roll forward the open month's customer sets.

Within a month the sets are append-only, like a cache of the live ratio. The month-end close
recomputes it from the transactions. See ``jobs.restating`` for sets that reflect every correction.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars import schemas
from regulars.functions.columns import recurrence_ratio_or_zero
from regulars.functions.months import Month
from regulars.functions.parsing import (
    SEPARATOR,
    filter_valid,
    parse_pairs,
    filter_invalid,
)
from regulars.operators import customer_sets as sets
from regulars.operators.keys import key_set
from regulars.operators.periods import on_day
from regulars.operators.ratios import count_customers
from regulars.schemas import PAIR
from regulars.session import staged
from regulars.sources.text_files import read_lines
from regulars.storage.store import Store, Table
from regulars.storage.tables import LOOKBACK_SET, MONTH_SET

REJECTED_BASELINE_LINES = Table(
    "rejected_baseline_lines", f"{schemas.LOOKBACK_LINES}, reason string"
)

# Customer counts for the month set: one row per business at month open, plus one per daily update.
MONTH_COUNTS = Table(
    "month_counts", "buid string, all_cnt bigint, recur_cnt bigint", sort_by=("buid",)
)


def get_stored_month(store: Store, table: Table = MONTH_SET) -> Month | None:
    """Return the month for which a customer set was last written, if any."""
    month_str = store.note(f"month_of/{table.name}")
    return Month.of(month_str) if month_str else None


def _replace_set(store: Store, table: Table, pairs: DataFrame, month: Month) -> None:
    with store.commit():
        store.replace(table, pairs.withColumn("ym", F.lit(str(month))))
        store.set_note(f"month_of/{table.name}", str(month))


def replace_sets(store: Store, memberships: DataFrame, month: Month) -> None:
    """Overwrite the stored sets using the output of ``customer_sets.compute_memberships``."""
    store.together(
        lambda: _replace_set(
            store, LOOKBACK_SET, sets.lookback_set(memberships), month
        ),
        lambda: _replace_set(store, MONTH_SET, sets.month_set(memberships), month),
        lambda: store.replace(MONTH_COUNTS, sets.set_sizes(memberships)),
    )


def rebuild_sets(store: Store, txns: DataFrame, month: Month) -> None:
    """Rebuild all three customer sets for ``month`` from the transactions."""
    with staged(sets.compute_memberships(txns, month)) as memberships:
        replace_sets(store, memberships, month)


def bootstrap(
    store: Store,
    txns: DataFrame,
    baseline_dir: str,
    month: Month,
    separator: str = SEPARATOR,
    line_end: str | None = None,
) -> None:
    """Open ``month`` with the lookback set from baseline files and its customers from ``txns``."""
    parsed = parse_pairs(read_lines(store.spark, baseline_dir, line_end), separator)

    def write_sets() -> None:
        _replace_set(
            store, LOOKBACK_SET, sets.distinct_pairs(filter_valid(parsed)), month
        )
        customers = sets.flag_recurrent(
            sets.month_customers(txns, month), store.read(LOOKBACK_SET)
        )
        _replace_set(store, MONTH_SET, customers, month)
        store.replace(MONTH_COUNTS, count_customers(store.read(MONTH_SET), "buid"))

    store.together(
        write_sets,
        lambda: store.replace(REJECTED_BASELINE_LINES, filter_invalid(parsed)),
    )


def add_day(store: Store, txns: DataFrame, day: date) -> None:
    """Run the daily job: add the customers from transactions dated ``day``."""
    add_batch(store, on_day(txns, day), day)


def add_batch(store: Store, batch: DataFrame, day: date) -> None:
    """Append a batch's new pairs, regardless of their dates, with ``added_on`` set to ``day``."""
    with store.commit():
        stored_months = {
            get_stored_month(store, MONTH_SET),
            get_stored_month(store, LOOKBACK_SET),
        }
        if stored_months != {Month.of(day)}:
            raise ValueError(
                f"the stored sets aren't those of {Month.of(day)}; open it first"
            )
        # Filter the stored sets to the batch's keys first, so a small batch doesn't shuffle them.
        batch_keys = key_set(batch, PAIR)
        existing_pairs = store.read(MONTH_SET).join(batch_keys, list(PAIR), "left_semi")
        lookback_pairs = store.read(LOOKBACK_SET).join(
            batch_keys, list(PAIR), "left_semi"
        )
        new_pairs = sets.distinct_pairs(batch).join(
            existing_pairs, list(PAIR), "left_anti"
        )
        metadata_columns = {"ym": F.lit(str(Month.of(day))), "added_on": F.lit(day)}
        new_rows = sets.flag_recurrent(new_pairs, lookback_pairs).withColumns(
            metadata_columns
        )
        store.together(
            lambda: store.append(MONTH_SET, new_rows),
            lambda: store.append(MONTH_COUNTS, count_customers(new_rows, "buid")),
        )


def read_month_counts(store: Store) -> DataFrame:
    """Return each business's open-month counts and ratio without scanning the customer sets."""
    totals = (F.sum(name).alias(name) for name in ("all_cnt", "recur_cnt"))
    return (
        store.read(MONTH_COUNTS)
        .groupBy("buid")
        .agg(*totals)
        .select("*", recurrence_ratio_or_zero())
    )


def get_daily_growth(store: Store, day: date) -> DataFrame:
    """Count each business's total and recurrent customers before and after the ``day`` update."""
    added_on = F.col("added_on")
    is_preexisting = added_on.isNull() | (added_on < day)
    is_recurrent = F.col("is_recurrent")
    return (
        store.read(MONTH_SET)
        .filter(added_on.isNull() | (added_on <= day))
        .groupBy("buid")
        .agg(
            F.count_if(is_preexisting).alias("all_before"),
            F.count("*").alias("all_after"),
            F.count_if(is_preexisting & is_recurrent).alias("recur_before"),
            F.count_if(is_recurrent).alias("recur_after"),
        )
    )


def roll_lookback(store: Store, txns: DataFrame, month: Month) -> None:
    """Update the stored lookback set to ``month``.

    Rolling forward from the previous month reads one month of transactions instead of twelve. This
    needs each pair's ``last_month``, which baseline files lack, and misses changes to the other
    eleven months.
    """
    with store.commit():
        stored_month = get_stored_month(store, LOOKBACK_SET)
        stored_pairs = store.read(LOOKBACK_SET)
        if stored_month == month:
            return
        if (
            stored_month == month - 1
            and stored_pairs.filter(F.isnull("last_month")).isEmpty()
        ):
            lookback = sets.roll_lookback_forward(stored_pairs, txns, month)
        else:
            lookback = sets.lookback_customers(txns, month)
        _replace_set(store, LOOKBACK_SET, lookback, month)
