"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place isn't safe: a failure mid-write loses rows, and Spark can't overwrite
a path it is reading. Each change is therefore written to a new directory, and a small commit file
lists the directories that make up each table. Until that file is published, readers and restarted
jobs see the previous version.

    <root>/<table>/write=<commit>-<id>/ym=2021-09/part-*.parquet
    <root>/_commits/<job>/0000000007.json

A table is owned by the first job that writes it, and any job can read any table. This module never
deletes files; ``jobs.retention`` lists those that are safe to delete.
"""

import copy
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regulars.functions.months import Month
from regulars.storage.commits import ConcurrentWriteError, Pointer, State
from regulars.storage.files import Location

_COMPACTED = "compacted-"

# Most stored bytes are unique ids, which Spark's default codec, Snappy, barely compresses.
_CODEC = "zstd"

Months = Collection[Month | str]


@dataclass(frozen=True)
class Table:
    """Name, schema and file layout of a stored table.

    If ``month_column`` is set, the table is partitioned by month. Each file is sorted by
    ``sort_by``, so Parquet statistics let a filter on the first sort column skip most pages. A
    ``ranged`` table is also range-partitioned across files, which costs a sampling pass on write
    and lets readers skip whole files. A large month is split across as many files as needed.
    """

    name: str
    columns: str
    month_column: str | None = None
    sort_by: tuple[str, ...] = ()
    ranged: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the table's schema, filling missing columns with nulls."""
        source_exprs = dict.fromkeys(self.schema.names, "NULL") | {
            name: name for name in df.columns
        }
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        return df.selectExpr(
            [f"CAST({source_exprs[n]} AS {types[n]}) AS {n}" for n in types]
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` to match the table's file layout."""
        partition_cols = [self.month_column] if self.month_column else []
        if not self.sort_by:
            return df
        if self.ranged:
            df = df.repartitionByRange(*partition_cols, *self.sort_by)
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        return df.sortWithinPartitions(*partition_cols, *self.sort_by)


class Store:
    """Reads and writes the tables and metadata notes under ``root`` on behalf of one ``job``."""

    def __init__(self, spark: SparkSession, root: str, job: str = "ingest"):
        self.spark = spark
        self.root = Location(spark, root)
        self.job = job
        self._pointer = cache(lambda name: Pointer(self.root / "_commits" / name))
        self._draft: State | None = None
        self._number = 0
        # Written directories are immutable, so cache reads to avoid relisting files every batch.
        self._open = lru_cache(maxsize=32)(self._open_folders)

    @property
    def version(self) -> int:
        """Total number of commits across all jobs."""
        return sum(pointer.latest()[0] for pointer in self.pointers())

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit the block's writes atomically, or none of them if it fails. Blocks may nest.

        Reads within the block see a snapshot taken at its start, plus the block's own writes.
        """
        if self._draft is not None:
            yield
            return
        version, job_state = self._pointer(self.job).latest()
        base_state = self._state()
        self._draft, self._number = copy.deepcopy(base_state), version + 1
        try:
            yield
            changes = {
                name: value
                for name, value in self._draft.items()
                if value != base_state.get(name)
            }
            for name in changes.keys() - job_state.keys():
                owner_file = self.root / "_owners" / name.replace("/", ".")
                if (
                    not owner_file.publish(self.job)
                    and owner_file.read_text() != self.job
                ):
                    raise ConcurrentWriteError(
                        f"{name} belongs to the job {owner_file.read_text()}"
                    )
            if changes:
                self._pointer(self.job).advance(self._number, job_state | changes)
        finally:
            self._draft = None

    def snapshot(self) -> AbstractContextManager[None]:
        """Return a context manager in which all reads see the same commit."""
        return self.commit()

    def frozen(self) -> "Store":
        """Return a view pinned to the store's current state, intended for reads only."""
        view = copy.copy(self)
        view._draft = copy.deepcopy(self._state())
        return view

    def together(self, *steps: Callable[[], object]) -> None:
        """Run ``steps`` concurrently in a single commit. They must write to different tables."""
        targets = [inheritable_thread_target(self.spark)(step) for step in steps]
        with self.commit(), ThreadPoolExecutor(len(steps)) as pool:
            for future in [pool.submit(target) for target in targets]:
                future.result()

    def read(self, table: Table, months: Months | None = None) -> DataFrame:
        """Read a snapshot of the table or the given months. Later commits don't affect it."""
        return self._open(table, tuple(self.folders(table, months)))

    def folders(self, table: Table, months: Months | None = None) -> list[str]:
        """Return the table's current data directories, for use by external readers."""
        partitions = self._parts(table)
        selected = (
            partitions
            if months is None
            else partitions.keys() & _month_names(table, months)
        )
        return [
            f"{self.root}/{folder}"
            for partition in sorted(selected)
            for folder in partitions[partition]
        ]

    def months(self, table: Table) -> list[str]:
        """List the non-empty months of a month-partitioned table."""
        return sorted(_month_names(table, self._parts(table)))

    def size(self, table: Table, months: Months | None = None) -> int:
        """Return the size in bytes of the current files of the table or the given months."""
        return sum(
            Location(self.spark, folder).size()
            for folder in self.folders(table, months)
        )

    def append(self, table: Table, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` in a new directory. Missing columns become null; extras are dropped."""
        with self.commit():
            folder = f"{table.name}/write={self._number}-{tag}{uuid.uuid4()}"
            writer = table.arranged(table.conformed(df)).write.option(
                "compression", _CODEC
            )
            writer.parquet(f"{self.root}/{folder}", partitionBy=table.month_column)
            partitions = self._draft.setdefault(f"table/{table.name}", {})
            for name in (self.root / folder).names() if table.month_column else [""]:
                partitions.setdefault(name.partition("=")[2], []).append(
                    f"{folder}/{name}".rstrip("/")
                )

    def replace(
        self, table: Table, df: DataFrame, months: Months | None = None
    ) -> None:
        """Overwrite the whole table, or the given months, with ``df``."""
        with self.commit():
            self.clear(table, months)
            self.append(table, df)

    def clear(self, table: Table, months: Months | None = None) -> None:
        """Truncate the table, or drop the given month partitions."""
        with self.commit():
            partitions = self._parts(table)
            for partition in (
                list(partitions) if months is None else _month_names(table, months)
            ):
                partitions.pop(partition, None)

    def compact(self, table: Table) -> None:
        """Compact only files appended since the last compaction, so no row is rewritten twice."""
        with self.commit():
            paths_to_compact = []
            for folders in self._parts(table).values():
                uncompacted = [folder for folder in folders if _COMPACTED not in folder]
                if len(uncompacted) > 1:
                    paths_to_compact += [
                        f"{self.root}/{folder}" for folder in uncompacted
                    ]
                    folders[:] = [folder for folder in folders if _COMPACTED in folder]
            if paths_to_compact:
                self.append(
                    table,
                    self._open(table, tuple(paths_to_compact)).hint("rebalance"),
                    _COMPACTED,
                )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as the last closed month."""
        return self._state().get(f"note/{name}", default)

    def set_note(self, name: str, value: Any) -> None:
        """Store a JSON-serializable metadata value."""
        with self.commit():
            self._draft[f"note/{name}"] = value

    def pointers(self) -> Iterator[Pointer]:
        return map(self._pointer, (self.root / "_commits").names())

    def _state(self) -> State:
        if self._draft is not None:
            return self._draft
        return dict(
            item for pointer in self.pointers() for item in pointer.latest()[1].items()
        )

    def _parts(self, table: Table) -> dict[str, list[str]]:
        """Return the table's data directories, keyed by month partition."""
        return self._state().get(f"table/{table.name}", {})

    def _open_folders(self, table: Table, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            return table.conformed(self.spark.range(0).drop("id").limit(0))
        reader = self.spark.read.option("basePath", f"{self.root}/{table.name}")
        return (
            reader.schema(table.schema)
            .parquet(*folders)
            .selectExpr(*table.schema.names)
        )


def _month_names(table: Table, months: Months) -> set[str]:
    if not table.month_column:
        raise ValueError(f"{table.name} isn't stored by month")
    return set(map(str, months))
