"""Tests for store commits and the keyed-table upserts built on them."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regulars import Store, session
from regulars.jobs.retention import find_superseded_folders
from regulars.jobs.transactions import FEED, Delivery, with_arrival
from regulars.storage.commits import ConcurrentWriteError
from regulars.storage.keyed import KeyedTable
from regulars.storage.store import Table
from regulars.storage.tables import TRANSACTIONS
from tests.rows import create_df, values

SCHEMA = "name string, ym string"
UNPARTITIONED_TABLE = Table("plain", SCHEMA)
MONTHLY_TABLE = Table("monthly", SCHEMA, month_column="ym", sort_by=("name",))

AUGUST = ("a", "2021-08")
SEPTEMBER = ("s", "2021-09")


def rows(*records):
    return create_df(SCHEMA, *records)


def reopen_store(store, job=None):
    return Store(store.spark, str(store.root), job or store.job)


def test_replacing_partition_preserves_other_partitions(store):
    store.append(MONTHLY_TABLE, rows(AUGUST, SEPTEMBER))
    store.replace(MONTHLY_TABLE, rows(), ["2021-09"])
    assert values(reopen_store(store).read(MONTHLY_TABLE)) == [AUGUST]


def test_table_can_be_overwritten_from_its_own_snapshot(store):
    store.append(UNPARTITIONED_TABLE, rows(AUGUST, SEPTEMBER))
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    store.replace(UNPARTITIONED_TABLE, snapshot_df.filter("name = 'a'"))
    assert values(store.read(UNPARTITIONED_TABLE)) == [AUGUST]
    assert values(snapshot_df) == [AUGUST, SEPTEMBER]


def test_month_filter_on_unpartitioned_table_raises(store):
    with pytest.raises(ValueError):
        store.read(UNPARTITIONED_TABLE, ["2021-09"])


def test_writes_are_visible_to_other_readers_only_after_commit(store):
    reader = reopen_store(store)
    with store.commit():
        store.append(UNPARTITIONED_TABLE, rows(AUGUST))
        assert (
            values(store.read(UNPARTITIONED_TABLE)),
            values(reader.read(UNPARTITIONED_TABLE)),
        ) == ([AUGUST], [])
    assert values(reader.read(UNPARTITIONED_TABLE)) == [AUGUST]


def test_failed_write_rolls_back_entire_commit(store):
    store.append(UNPARTITIONED_TABLE, rows(AUGUST))
    failing_df = rows(SEPTEMBER).withColumn("name", F.raise_error("lost"))
    with pytest.raises(PySparkException):
        store.together(
            lambda: store.replace(UNPARTITIONED_TABLE, failing_df),
            lambda: store.append(MONTHLY_TABLE, rows(SEPTEMBER)),
        )
    for reader in (store, reopen_store(store)):
        assert (
            values(reader.read(UNPARTITIONED_TABLE)),
            values(reader.read(MONTHLY_TABLE)),
        ) == ([AUGUST], [])


def test_jobs_can_write_different_tables_concurrently(store):
    with store.commit():
        store.append(UNPARTITIONED_TABLE, rows(AUGUST))
        reopen_store(store, "other").append(MONTHLY_TABLE, rows(SEPTEMBER))
    assert (
        values(store.read(UNPARTITIONED_TABLE)),
        values(store.read(MONTHLY_TABLE)),
    ) == ([AUGUST], [SEPTEMBER])


def test_later_commit_fails_on_write_conflict(store):
    with pytest.raises(ConcurrentWriteError), store.commit():
        store.append(UNPARTITIONED_TABLE, rows(AUGUST))
        reopen_store(store).append(UNPARTITIONED_TABLE, rows(SEPTEMBER))
    assert values(store.read(UNPARTITIONED_TABLE)) == [SEPTEMBER]


def test_table_rejects_writes_from_non_owner_job(store):
    store.append(UNPARTITIONED_TABLE, rows(AUGUST))
    with pytest.raises(ConcurrentWriteError, match=store.job):
        reopen_store(store, "other").clear(UNPARTITIONED_TABLE)
    assert values(reopen_store(store, "other").read(UNPARTITIONED_TABLE)) == [AUGUST]


@pytest.mark.parametrize("jobs", [("one", "other"), ("same", "same")])
def test_concurrent_writers_do_not_lose_acknowledged_commits(store, jobs):
    def write_notes(writer_id: int) -> list[str]:
        writer_store = reopen_store(store, jobs[writer_id])
        acknowledged = []
        for name in (f"{writer_id}-{i}" for i in range(100)):
            with suppress(ConcurrentWriteError):
                writer_store.set_note(name, True)
                acknowledged.append(name)
        return acknowledged

    with ThreadPoolExecutor(2) as pool:
        acknowledged = sum(pool.map(write_notes, range(2)), [])
    assert store.version == len(acknowledged) >= 100 * len(set(jobs))
    with store.snapshot():
        assert all(map(store.note, acknowledged))


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, MONTHLY_TABLE], ids=lambda table: table.name
)
def test_compaction_preserves_rows_and_skips_already_compacted_data(store, table):
    def append_twice_and_compact():
        store.append(table, rows(AUGUST))
        store.append(table, rows(AUGUST))
        store.compact(table)
        return store.folders(table)

    first_dirs = append_twice_and_compact()
    second_dirs = append_twice_and_compact()
    assert (len(first_dirs), len(second_dirs), second_dirs[0]) == (1, 2, first_dirs[0])
    assert values(store.read(table)) == [AUGUST] * 4


def test_random_ids_are_compressed_on_disk(spark, store):
    store.append(
        UNPARTITIONED_TABLE,
        spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("name")),
    )
    files = [
        Path(file.removeprefix("file://"))
        for file in store.read(UNPARTITIONED_TABLE).inputFiles()
    ]
    assert sum(file.stat().st_size for file in files) < 0.7 * 32 * 20_000


def test_superseded_folders_are_listed_but_not_removed(store):
    store.append(MONTHLY_TABLE, rows(AUGUST, SEPTEMBER))
    old_dirs = store.folders(MONTHLY_TABLE, ["2021-09"])
    store.replace(MONTHLY_TABLE, rows(SEPTEMBER), ["2021-09"])
    with store.commit():
        store.append(MONTHLY_TABLE, rows(AUGUST))
        assert [
            list(find_superseded_folders(reopen_store(store), keep_versions))
            for keep_versions in (1, 2)
        ] == [old_dirs, []]
    assert Path(old_dirs[0]).exists()


@pytest.mark.parametrize(
    "main", [UNPARTITIONED_TABLE, MONTHLY_TABLE], ids=lambda table: table.name
)
def test_upsert_keeps_latest_record_and_applies_deletes(store, main):
    table = KeyedTable(main, key=("name",))
    table.load(store, rows(AUGUST, SEPTEMBER))
    table.upsert(store, rows(("a", "2021-10"), ("n", "2021-10")))
    table.upsert(
        store, rows(("a", "2021-07"), SEPTEMBER), delete_if=F.col("name") == "s"
    )
    expected = [("a", "2021-07"), ("n", "2021-10")]
    assert values(table.read(store)) == expected
    assert (
        values(table.lookup(store, rows(AUGUST, SEPTEMBER), ["name"])) == expected[:1]
    )
    table.flush(store)
    assert (values(store.read(main)), table.buffered_upserts(store)) == (expected, 0)


def test_flush_rewrites_only_changed_partitions_as_one_file_each(store):
    table = KeyedTable(MONTHLY_TABLE, key=("name",))
    table.load(store, rows(("j", "2021-07"), AUGUST, SEPTEMBER))
    july_dirs = store.folders(MONTHLY_TABLE, ["2021-07"])
    for name in ("a", "b", "c"):
        table.upsert(store, rows((name, "2021-09")))
    table.flush(store)
    assert store.folders(MONTHLY_TABLE, ["2021-07", "2021-08"]) == july_dirs
    assert len(store.read(MONTHLY_TABLE, ["2021-09"]).inputFiles()) == 1


def test_partial_flush_defers_changes_to_low_activity_partitions(store):
    table = KeyedTable(MONTHLY_TABLE, key=("name",))
    table.load(store, rows(("gone", "2021-07"), ("moved", "2021-08")))
    initial_dirs = store.folders(MONTHLY_TABLE)
    upserts = [(name, "2021-09") for name in ("a", "b", "c", "moved")]
    table.upsert(
        store, rows(*upserts, ("gone", "2021-07")), delete_if=F.col("name") == "gone"
    )

    table.flush(store, only_busy_months=True)
    assert store.folders(MONTHLY_TABLE, ["2021-07", "2021-08"]) == initial_dirs
    assert values(store.read(table.buffer), "name") == ["gone", "moved"]
    assert values(table.read(store)) == upserts
    assert values(table.lookup(store, store.read(MONTHLY_TABLE), ["name"])) == upserts

    table.upsert(store, rows(("moved", "2021-10")))
    table.flush(store)
    assert values(store.read(MONTHLY_TABLE)) == [*upserts[:3], ("moved", "2021-10")]


@pytest.mark.parametrize("only_busy", [False, True])
@pytest.mark.parametrize(
    "ordered_by", [("seq",), ("source", "seq"), ("at", "source", "seq")]
)
def test_upsert_keeps_highest_version_regardless_of_batch_and_flush_order(
    store, ordered_by, only_busy
):
    rng = random.Random(3)
    schema = (
        "at timestamp_ntz, source string, seq bigint, id string, tdate timestamp_ntz"
    )
    days = ["2021-07-01", "2021-08-01", "2021-09-01"]
    records = [
        (
            rng.choice(days),
            rng.choice("xy"),
            seq,
            f"t{rng.randrange(15)}",
            rng.choice(days),
        )
        for seq in rng.sample(range(60), 60)
    ]
    for end in (20, 40, 60):
        batch_df = create_df(schema, *records[end - 20 : end]).withColumns(
            {"amt": F.col("seq"), "buid": F.lit("b"), "piid": F.col("source")}
        )
        order_cols = {field: F.col(field) for field in ordered_by}
        TRANSACTIONS.upsert(
            store, with_arrival(batch_df, Delivery(1, FEED), **order_cols)
        )

        oldest_first = sorted(
            records[:end], key=lambda row: row[3 - len(ordered_by) : 3]
        )
        latest_records = {
            txn_id: (seq, day) for _, _, seq, txn_id, day in oldest_first
        }.values()
        assert values(TRANSACTIONS.read(store), "amt") == sorted(
            seq for seq, _ in latest_records
        )
        expected_august = sorted(seq for seq, day in latest_records if day == days[1])
        assert values(TRANSACTIONS.read(store, ["2021-08"]), "amt") == expected_august
        pair_df = TRANSACTIONS.read_where(store, buid="b", piid="x")
        assert values(pair_df, "amt") == values(
            TRANSACTIONS.read(store).filter("piid = 'x'"), "amt"
        )
        TRANSACTIONS.flush(store, only_busy)


def test_staged_data_is_written_to_shared_dir_and_removed_on_exit(spark):
    shared_dir = Path(spark.conf.get(session.CHECKPOINT_SETTING))
    with session.staged(rows(AUGUST)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert values(staged_df) == [AUGUST] and file.is_relative_to(shared_dir)
    assert shared_dir.exists() and not file.exists()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.shared_folder(mock_spark)
