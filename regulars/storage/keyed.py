"""Merge-on-read upserts for Parquet tables.

Late and corrected rows affect almost every month partition, so rewriting the affected partitions
would rewrite the table on every batch. An upsert therefore only appends to a buffer. Reads merge
the buffer with the main table, and a periodic flush rewrites the affected months.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_
from statistics import mean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.operators.keys import KeyFilter, key_hash
from regulars.operators.versions import version_at_least, latest_per_key
from regulars.session import materialize, staged
from regulars.storage.store import Months, Store, Table

_UPSERT_NO = "upsert_no"

# Upsert number for rows that a flush left in the buffer. They always supersede the main table.
_CARRIED_OVER = -1


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``.

    With a ``version`` struct column, the row with the highest version wins regardless of arrival
    order, and a null version ranks lowest. Without one, the latest upsert wins.
    """

    main: Table
    key: tuple[str, ...]
    version: str | None = None

    @cached_property
    def buffer(self) -> Table:
        columns = f"{self.main.columns}, is_deleted boolean, {_UPSERT_NO} int"
        return Table(f"{self.main.name}_buffer", columns)

    @cached_property
    def locator(self) -> Table | None:
        """Index from key hash to the months it was stored in, if month isn't part of the key."""
        if (month_col := self.main.month_column) in (None, *self.key):
            return None
        return Table(
            f"{self.main.name}_locator", f"key_hash bigint, {month_col} string"
        )

    def load(self, store: Store, df: DataFrame) -> None:
        """Overwrite the table with ``df``, whose keys must be unique."""
        store.together(
            lambda: store.replace(self.main, df),
            lambda: self.locator and store.replace(self.locator, self._hashed(df)),
            lambda: store.clear(self.buffer),
        )

    def upsert(
        self, store: Store, df: DataFrame, delete_if: Column | bool = False
    ) -> None:
        """Insert or replace whole rows. Rows matching ``delete_if`` delete their key instead."""
        with store.commit():
            upsert_no = F.lit(self.buffered_upserts(store))
            changes = df.withColumns(
                {"is_deleted": F.lit(delete_if), _UPSERT_NO: upsert_no}
            )
            store.append(self.buffer, changes)

    def buffered_upserts(self, store: Store) -> int:
        return len(store.folders(self.buffer))

    def read(self, store: Store, months: Months | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to ``months``."""
        with store.snapshot():
            if not self.buffered_upserts(store):
                return store.read(self.main, months)
            keys = KeyFilter(store.read(self.buffer), self.key)
            changes = self._latest(
                self._with_rivals(store, store.read(self.buffer), keys)
            )
            return self._merged(store, keys, changes, months)

    def read_where(self, store: Store, **filters: object) -> DataFrame:
        """Return current rows matching the equality filters, shuffling only versions of their keys."""
        predicate = reduce(
            and_, (F.col(name) == value for name, value in filters.items())
        )
        with store.snapshot():
            if set(filters) <= set(self.key) or not self.buffered_upserts(store):
                return self._current(store, None, lambda df: df.filter(predicate))
            matched = materialize(self._all_versions(store, None).filter(predicate))
            keys = KeyFilter(matched, self.key)
            versions = self._with_rivals(store, matched, keys).union(
                keys.among(store.read(self.buffer))
            )
        return self._surviving(self._latest(versions)).filter(predicate)

    def lookup(
        self,
        store: Store,
        targets: DataFrame | KeyFilter,
        on: Sequence[str] | None = None,
        months: Months | None = None,
    ) -> DataFrame:
        """Return current rows matching ``targets`` on key columns, pruning data that can't match.

        Lookups of the same keys can share a ``KeyFilter`` to compute key statistics only once.
        """
        keys = (
            targets
            if isinstance(targets, KeyFilter)
            else KeyFilter(targets, on or self.key)
        )
        with store.snapshot():
            scan_months = self._locate(store, keys) if months is None else months
            return self._in_months(
                self._current(store, scan_months, keys.among), months
            )

    def flush(self, store: Store, only_busy_months: bool = False) -> list[str] | None:
        """Merge the buffer into the main table, rewriting only the affected months.

        Returns the rewritten months, or None if the whole table was rewritten.

        A few corrections don't justify rewriting an old partition. With ``only_busy_months``,
        months with a below-average change count stay buffered until enough changes accumulate.
        """
        with store.commit():
            if not self.buffered_upserts(store):
                return []
            buffered = store.read(self.buffer)
            keys, inserts = self._set_inserts_aside(store, buffered)
            buffer_counts = self._rows_by_month(buffered)
            # A full flush rewrites every month with a buffered row, regardless of its stored keys.
            required_months = set() if only_busy_months else set(buffer_counts)
            scan_months = self._locate(store, keys, required_months)
            changes = self._latest(
                self._with_rivals(store, keys.rows, keys, scan_months)
            )
            candidate_months = set(scan_months or ()) - required_months
            flush_months, deferred_keys = self._months_due(
                store, keys, buffer_counts, candidate_months, only_busy_months
            )
            merged = self._merged(
                store, keys, changes.unionByName(inserts), flush_months
            )
            locator_entries = self._hashed(self._in_months(buffered, flush_months))
            store.clear(self.buffer)
            if deferred_keys is not None:
                self._carry_over(store, buffered, deferred_keys, scan_months)
            store.together(
                lambda: store.replace(self.main, merged, flush_months),
                lambda: self.locator and store.append(self.locator, locator_entries),
            )
        return flush_months

    def _set_inserts_aside(
        self, store: Store, buffered: DataFrame
    ) -> tuple[KeyFilter, DataFrame]:
        """Split the buffer into keys that need version comparison and conflict-free inserts.

        The split requires a scan of the locator, which is only worthwhile for a large buffer.
        """
        keys = KeyFilter(buffered, self.key)
        if keys.hashes_fit or not self.locator:
            return keys, buffered.limit(0)
        conflicts, inserts = keys.split_off_new(store.read(self.locator))
        return KeyFilter(conflicts, self.key), inserts

    def _carry_over(
        self,
        store: Store,
        buffered: DataFrame,
        deferred_keys: DataFrame,
        months: Months | None,
    ) -> None:
        """Re-buffer the latest row for each deferred key, without shuffling other keys' rows."""
        with staged(deferred_keys) as staged_keys:
            keys = KeyFilter(staged_keys, self.key)
            latest = self._latest(
                keys.among(self._with_rivals(store, buffered, keys, months))
            )
            store.append(
                self.buffer, latest.withColumn(_UPSERT_NO, F.lit(_CARRIED_OVER))
            )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("key_hash", key_hash(self.key))

    def _locate(
        self, store: Store, keys: KeyFilter, required: Months = ()
    ) -> list[str] | None:
        """Return the months that may contain the keys, or None for all months.

        The caller reads the ``required`` months regardless, so the locator is skipped if it is
        larger than the remaining months that it could prune.
        """
        if not (
            self.locator and keys.names == list(self.key) and store.folders(self.main)
        ):
            return None
        prunable_months = set(store.months(self.main)).difference(required)
        if required and store.size(self.main, prunable_months) < store.size(
            self.locator
        ):
            return store.months(self.main)
        matches = keys.among_hashes(store.read(self.locator))
        return [month for (month,) in matches.drop("key_hash").distinct().collect()]

    def _rows_by_month(self, df: DataFrame) -> Counter:
        month_col = self.main.month_column
        return Counter(
            dict(df.groupBy(month_col).count().collect()) if month_col else {}
        )

    def _months_due(
        self,
        store: Store,
        keys: KeyFilter,
        buffer_counts: Counter,
        candidate_months: Months,
        only_busy: bool,
    ) -> tuple[list[str] | None, DataFrame | None]:
        """Return the months to rewrite, and the deferred keys with changes in any other month.

        ``buffer_counts`` holds the buffered row count per month. Only ``candidate_months`` are
        scanned for the stored rows being replaced.
        """
        if not (month_col := self.main.month_column):
            return None, None
        affected, counts = store.read(self.buffer), buffer_counts
        if candidate_months:
            replaced = keys.among(store.read(self.main, candidate_months))
            affected = affected.unionByName(replaced, allowMissingColumns=True)
            counts = buffer_counts + self._rows_by_month(replaced)
        threshold = mean(counts.values()) if only_busy and counts else 0
        flush_months = sorted(
            month for month, count in counts.items() if count >= threshold
        )
        deferred = (
            affected.filter(~F.col(month_col).isin(flush_months))
            .select(*self.key)
            .distinct()
        )
        return flush_months, deferred if len(flush_months) < len(counts) else None

    def _in_months(self, df: DataFrame, months: Months | None) -> DataFrame:
        month_col = self.main.month_column
        return (
            df
            if months is None
            else df.filter(F.col(month_col).isin([*map(str, months)]))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.version or _UPSERT_NO)

    def _surviving(self, df: DataFrame) -> DataFrame:
        return df.filter("is_deleted IS NOT TRUE").select(*self.main.schema.names)

    def _all_versions(self, store: Store, months: Months | None) -> DataFrame:
        stored = store.read(self.main, months)
        return stored.unionByName(store.read(self.buffer), allowMissingColumns=True)

    def _current(
        self, store: Store, months: Months | None, filter_by_key: Callable
    ) -> DataFrame:
        if not self.buffered_upserts(store):
            return filter_by_key(store.read(self.main, months))
        return self._surviving(
            self._latest(filter_by_key(self._all_versions(store, months)))
        )

    def _with_rivals(
        self, store: Store, df: DataFrame, keys: KeyFilter, months: Months | None = None
    ) -> DataFrame:
        """Union the buffered rows in ``df`` with already flushed versions that may be newer."""
        if not (self.version and store.folders(self.main, months)):
            return df
        oldest = (
            df.filter(F.col(_UPSERT_NO) != _CARRIED_OVER)
            .agg(F.min(self.version))
            .first()[0]
        )
        recent = store.read(self.main, months).filter(
            version_at_least(self.version, oldest)
        )
        return df.unionByName(keys.among(recent), allowMissingColumns=True)

    def _merged(
        self, store: Store, keys: KeyFilter, changes: DataFrame, months: Months | None
    ) -> DataFrame:
        unchanged = keys.without(store.read(self.main, months))
        return self._surviving(self._in_months(changes, months)).unionByName(unchanged)
