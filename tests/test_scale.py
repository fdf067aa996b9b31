"""Scalability tests for partition pruning, broadcast size limits and skew handling."""

import itertools
import random
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regulars import Month, Store, schemas
from regulars.jobs import reads, transactions
from regulars.operators import as_of, lookups, overlap, periods, ratios, skew
from regulars.operators.components import component_roots
from regulars.operators.keys import (
    BROADCAST_BYTES_SETTING,
    DEFAULT_BROADCAST_BYTES,
    KeyFilter,
    key_set,
    semi_join_by_keys,
)
from regulars.plans import customers, named_queries, sql_definitions
from regulars.sources.parquet import read_table
from regulars.storage.tables import CUSTOMER_MONTHS, TRANSACTIONS
from tests.comparison import assert_matches_sql, run_reference_sql, get_physical_plan
from tests.rows import create_df, create_txn_df, values

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key."""
    configure(skew.HOT_ROWS_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 997)
    return spark.range(ROW_COUNT).select(
        "id", key.alias("key"), F.hash("id").alias("value")
    )


def get_max_partition_fraction(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count")) / ROW_COUNT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_without_partition_skew(spark, skewed, how):
    lookup_df = spark.range(0, 997, 2).select(
        F.col("id").alias("key"), F.col("id").alias("found")
    )
    joined_df = skew.salted_join(skewed, lookup_df, ["key"], how, "id")
    assert values(joined_df) == values(skewed.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 1 / 4


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_groups_matches_window_functions_without_partition_skew(skewed, keys):
    scan_fns = (skew.running_sum, skew.earlier_min, skew.previous, skew.following)
    scans = {scan_fn.__name__: scan_fn(F.col("value")) for scan_fn in scan_fns}
    actual_df = skew.scan_groups(skewed, keys, ["id"], scans)
    baseline_df = skew.scan_groups(skewed, keys, ["id"], scans, skew.NO_HOT_KEYS)
    assert values(actual_df, *baseline_df.columns) == values(baseline_df)
    assert (
        get_max_partition_fraction(actual_df.checkpoint())
        < 1 / 4
        < get_max_partition_fraction(baseline_df.checkpoint())
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1 << 20, True), (1000, False)])
def test_keys_are_broadcast_only_within_size_limit(
    skewed, configure, limit, is_broadcast
):
    configure(BROADCAST_BYTES_SETTING, limit)
    lookup_df = skewed.filter("key < 10")
    key_set_join_df = skewed.join(key_set(lookup_df, ["key"]), "key", "left_semi")
    for matched_df in (
        key_set_join_df,
        semi_join_by_keys(skewed, lookup_df, ["key"], "id"),
    ):
        assert ("BroadcastExchange" in get_physical_plan(matched_df)) == is_broadcast
        assert values(matched_df, "id") == values(lookup_df, "id")


@pytest.mark.parametrize(
    "limit", [1 << 20, 20_000, 0], ids=["keys fit", "hashes fit", "neither"]
)
def test_key_filter_splits_matched_and_unmatched_rows_exactly(spark, configure, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    df = spark.range(1000).select(
        "id", F.sha2(F.col("id").cast("string"), 512).alias("key")
    )
    key_filter = KeyFilter(df.filter("id < 300"), ["key"])
    assert values(key_filter.among(df), "id") == list(range(300))
    assert values(key_filter.without(df), "id") == list(range(300, 1000))


@pytest.fixture
def four_years(store):
    """Return a store with one transaction per month for 2018-2021, using 128-character IDs."""
    months = Month.of("2018-01").through(Month.of("2021-12"))
    history = [(f"{month!s:x<128}", 1, f"{month}-15", "b", "p") for month in months]
    transactions.load_history(store, create_txn_df(*history), restate=True)
    return store


@pytest.fixture
def months_read(monkeypatch):
    """Record the month partitions read from each table."""
    original_read = Store.read
    months_by_table = defaultdict(set)

    def recording_read(store, table, months=None):
        df = original_read(store, table, months)
        months_by_table[table].update(
            re.findall(r"/ym=([\d-]+)/", " ".join(df.inputFiles()))
        )
        return df

    monkeypatch.setattr(Store, "read", recording_read)
    return months_by_table


def make_small_batch(new_rows: int):
    """Build December 2021 inserts plus an update that moves October's transaction to December."""
    txn_ids = [f"{prefix:x<128}" for prefix in ("2021-10", *map(str, range(new_rows)))]
    return create_df(
        schemas.FEED,
        *(
            (seq, "2021-12-20", txn_id, 1, "2021-12-20", "b", "q")
            for seq, txn_id in enumerate(txn_ids)
        ),
    )


def test_small_upsert_and_flush_prune_unrelated_partitions(four_years, months_read):
    transactions.upsert_feed(four_years, make_small_batch(new_rows=2))
    TRANSACTIONS.flush(four_years)
    assert months_read[TRANSACTIONS.main] == {"2021-10", "2021-12"}
    assert min(months_read[CUSTOMER_MONTHS.main]) == "2020-10"


def find_shuffled_scans(df) -> list[str]:
    """Return the paths of Parquet scans that feed a shuffle with no broadcast join in between."""

    def visit(node, is_shuffled: bool) -> list[str]:
        if node.nodeName().startswith("Scan parquet"):
            return [node.relation().location().rootPaths().mkString(" ")] * is_shuffled
        is_shuffled |= node.nodeName() == "Exchange"
        is_shuffled &= "Broadcast" not in node.nodeName()
        children = (node.children().apply(i) for i in range(node.children().size()))
        return [scan for child in children for scan in visit(child, is_shuffled)]

    return visit(df._jdf.queryExecution().executedPlan().executedPlan(), False)


def test_flush_does_not_shuffle_stored_ids_when_buffered_ids_exceed_broadcast_limit(
    four_years, configure, monkeypatch
):
    transactions.upsert_feed(four_years, make_small_batch(new_rows=1000))
    # Scale the limit down to match the batch, which has 1/1000 of the rows of a default flush.
    configure(BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES // 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_scans = []
    monkeypatch.setattr(
        four_years,
        "replace",
        lambda _, df, __: shuffled_scans.extend(find_shuffled_scans(df)),
    )
    TRANSACTIONS.flush(four_years, only_busy_months=True)
    assert shuffled_scans and all(
        TRANSACTIONS.buffer.name in scan for scan in shuffled_scans
    )


@pytest.fixture
def only_filters_fit(configure):
    """Set a broadcast limit that fits a Bloom filter of 1,000 keys but not 100 key hashes."""
    configure(BROADCAST_BYTES_SETTING, 4000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("count", [300, 3000], ids=["sparse filter", "crowded filter"])
@pytest.mark.usefixtures("only_filters_fit")
def test_bloom_filter_prunes_rows_without_changing_matches(spark, tmp_path, count):
    row_id = F.col("id")
    key = F.when(row_id > 0, row_id.cast("string")).alias("key")
    spark.range(ROW_COUNT).select("id", key).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    key_filter = KeyFilter(
        spark.range(count).union(spark.range(10)).select(key), ["key"]
    )
    assert values(key_filter.among(df), "id") == list(range(1, count))
    assert values(key_filter.without(df), "id") == [0, *range(count, ROW_COUNT)]
    assert not find_shuffled_scans(key_filter.among(df)) + find_shuffled_scans(
        key_filter.without(df)
    )

    matched_df = key_filter.among_hashes(df.withColumn("key_hash", F.xxhash64("key")))
    assert not find_shuffled_scans(matched_df) and values(matched_df, "id") == list(
        range(count)
    )


@pytest.mark.usefixtures("only_filters_fit")
def test_large_merge_report_does_not_shuffle_unrelated_stored_rows(four_years):
    report_df = transactions.merge_feed_with_report(
        four_years, make_small_batch(new_rows=1000)
    )
    assert not find_shuffled_scans(report_df)
    assert values(report_df.groupBy("change_kind", "old_ym", "new_ym").count()) == [
        ("inserted", None, "2021-12", 1000),
        ("updated", "2021-10", "2021-12", 1),
    ]


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames appended to each table."""
    original_append = Store.append
    dfs_by_table = defaultdict(list)

    def recording_append(store, table, df, tag=""):
        dfs_by_table[table].append(df)
        original_append(store, table, df, tag)

    monkeypatch.setattr(Store, "append", recording_append)
    return dfs_by_table


def is_table_fully_shuffled(table, dfs) -> bool:
    return any(
        f"/{table.name}/" in scan for df in dfs for scan in find_shuffled_scans(df)
    )


def assert_query_matches_sql(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(
        named_queries()[name](spark, data_dir), data_dir, sql_definitions()[name]
    )


@pytest.mark.usefixtures("only_filters_fit")
def test_large_batch_merge_does_not_shuffle_main_table_by_id(
    spark, awkward_dir, written
):
    assert_query_matches_sql(spark, awkward_dir, "ingest_mixed_sources")
    _, *flushed_dfs = written[TRANSACTIONS.main]
    assert flushed_dfs and not is_table_fully_shuffled(TRANSACTIONS.main, flushed_dfs)


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_count_deltas_use_one_shuffle_and_results_match_under_skew(configure):
    start_month = Month.of("2021-09")
    september = start_month.index
    october = start_month.index + 1
    entries_df = create_df(
        "buid string, piid string, month int, at timestamp_ntz, sign int",
        *(("b", "busy", september, f"2021-09-{day}", 1) for day in range(10, 20)),
        ("b", "known", september, "2021-09-21", 1),
        ("b", "known", october, "2021-10-02", 1),
        ("b", "known", october, "2021-10-03", -1),
    )
    history_df = create_df(
        "buid string, piid string, ym string, txn_cnt bigint",
        ("b", "known", "2021-01", 2),
    )
    baseline_df = as_of.compute_count_deltas(
        entries_df, history_df, start_month, start_month + 1
    )
    assert count_shuffles(baseline_df) == 1 and "Generate" in get_physical_plan(
        baseline_df
    )

    configure(skew.HOT_ROWS_SETTING, 5)
    for deltas_df in (
        baseline_df,
        as_of.compute_count_deltas(
            entries_df, history_df, start_month, start_month + 1
        ),
    ):
        assert values(
            deltas_df.withColumn("day", F.day("at")),
            "month",
            "day",
            *as_of.COUNT_COLUMNS,
        ) == [
            (september, 10, 1, 0),
            (september, 21, 1, 1),
            (october, 2, 1, 1),
            (october, 3, -1, -1),
        ]


@pytest.mark.usefixtures("only_filters_fit")
def test_serves_requests_when_batch_exceeds_broadcast_limit(spark, awkward_dir):
    assert_query_matches_sql(spark, awkward_dir, "serve_ratio_requests")


@pytest.mark.usefixtures("only_filters_fit")
def test_large_buffer_read_and_partial_flush_avoid_full_shuffles(four_years, written):
    transactions.upsert_feed(four_years, make_small_batch(new_rows=1000))
    sep_oct_df = transactions.read_transactions(four_years, ["2021-09", "2021-10"])
    assert not is_table_fully_shuffled(TRANSACTIONS.main, [sep_oct_df])
    assert values(sep_oct_df, "ym") == ["2021-09"]

    TRANSACTIONS.flush(four_years, only_busy_months=True)
    _, unflushed_df = written[TRANSACTIONS.buffer]
    assert not is_table_fully_shuffled(TRANSACTIONS.buffer, [unflushed_df])
    assert values(four_years.read(TRANSACTIONS.buffer), "id") == [f"{'2021-10':x<128}"]
    assert transactions.read_transactions(four_years).count() == 1048


@pytest.mark.usefixtures("only_filters_fit")
def test_large_buffer_flush_does_not_shuffle_main_table_by_id(
    spark, awkward_dir, written
):
    assert_query_matches_sql(spark, awkward_dir, "buffered_ingest_flush")
    _, *flushed_dfs = written[TRANSACTIONS.main]
    assert flushed_dfs and not is_table_fully_shuffled(TRANSACTIONS.main, flushed_dfs)


@pytest.mark.usefixtures("only_filters_fit")
def test_large_buffer_flush_does_not_shuffle_inserts_by_id(four_years, written):
    transactions.upsert_feed(four_years, make_small_batch(new_rows=1000))
    TRANSACTIONS.flush(four_years)
    (flushed_df,) = written[TRANSACTIONS.main]
    assert not find_shuffled_scans(flushed_df)
    q4_df = four_years.read(TRANSACTIONS.main, ["2021-10", "2021-11", "2021-12"])
    assert values(q4_df.groupBy("ym").count()) == [("2021-11", 1), ("2021-12", 1002)]


@pytest.mark.parametrize(
    "limit", [20_000, 2000, 0], ids=["by hashes", "by filter", "undivided"]
)
def test_large_buffer_flush_keeps_highest_seq_per_id(store, configure, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    rng = random.Random(5)
    days = ["2021-07-01", "2021-08-01", *["2021-09-01"] * 4]
    history = [(f"t{i}", -1, rng.choice(days), "b", "p") for i in range(200)]
    feed = [
        (seq, days[-1], f"t{rng.randrange(2000)}", seq, rng.choice(days), "b", "p")
        for seq in rng.sample(range(1200), 1200)
    ]
    transactions.load_history(store, create_txn_df(*history))
    for batch, partial_flush in ((feed[:600], True), (feed[600:], False)):
        transactions.upsert_feed(store, create_df(schemas.FEED, *batch, *batch[:20]))
        TRANSACTIONS.flush(store, partial_flush)

    oldest_first = history + [row[2:] for row in sorted(feed)]
    latest_by_id = {
        txn_id: (txn_id, amt, day[:7]) for txn_id, amt, day, _, _ in oldest_first
    }
    assert values(store.read(TRANSACTIONS.main), "id", "amt", "ym") == sorted(
        latest_by_id.values()
    )


@pytest.mark.usefixtures("only_filters_fit")
def test_customer_sets_load_with_one_shuffle_and_update_after_large_batch(
    spark, awkward_dir, written
):
    assert_query_matches_sql(spark, awkward_dir, "stream_customer_sets")
    assert count_shuffles(written[CUSTOMER_MONTHS.main][0]) == 1


def test_pair_lookup_filters_before_shuffling(four_years):
    transactions.upsert_feed(four_years, make_small_batch(new_rows=5))
    pair_txns_df = reads.get_pair_transactions(four_years, "b", "p")
    assert not find_shuffled_scans(pair_txns_df) and pair_txns_df.count() == 47


def test_ratio_series_uses_one_pruned_scan_and_two_shuffles_with_partial_aggregation(
    spark, small_dir
):
    plan = get_physical_plan(ratios.ratio_series(read_table(spark, small_dir, "txns")))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        nodes.count("Scan"),
        nodes.count("Exchange"),
        nodes.count("HashAggregate"),
    ) == (1, 2, 4)
    assert "Sort" not in nodes
    assert "ReadSchema: struct<tdate:timestamp_ntz,buid:string,piid:string>" in plan


def test_stored_table_supports_partition_pruning_and_data_skipping(
    spark, store, configure, medium_dir
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    august = Month.of("2021-08")
    jul_aug_df = periods.in_months(
        read_table(spark, medium_dir, "txns"), august - 1, august
    )
    transactions.load_history(store, jul_aug_df.dropna())
    stored_df = transactions.read_transactions(store)

    plan = get_physical_plan(
        lookups.transactions_for(stored_df, "b1", "p1", august, august)
    )
    assert re.search(r"PartitionFilters: .*ym#\d+ >= 2021-08", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(buid,b1\), EqualTo\(piid,p1\)", plan)

    files = sorted(store.read(TRANSACTIONS.main, [august]).inputFiles())
    buids_per_file = [
        pq.ParquetFile(file).read(["buid"])["buid"].to_pylist() for file in files
    ]
    assert len(files) > 2 and sum(buids_per_file, []) == sorted(sum(buids_per_file, []))


@pytest.mark.usefixtures("as_if_huge")
def test_union_of_shards_matches_customer_sets(spark, data_dir):
    shards = customers.customer_set_shards(spark, data_dir, shard_size=3).collect()
    members = [(row, piid) for row in shards for piid in row.all_piids]
    assert max(row.shard_cnt for row in shards) > 1
    assert all(
        row.shard == zlib.crc32(piid.encode()) % row.shard_cnt for row, piid in members
    )
    assert sorted(
        (row.buid, piid, piid in row.recur_piids) for row, piid in members
    ) == sorted(
        run_reference_sql(data_dir, "SELECT buid, piid, is_recurrent FROM month_set")
    )


def test_overlaps_are_exact_with_high_fanout_cards(spark):
    rng = random.Random(2)
    customer_sets = {
        f"b{i:03d}": {"everywhere", *rng.sample(["wide 1", "wide 2", "wide 3"], i % 3)}
        | {f"p{rng.randrange(900)}" for _ in range(rng.randrange(12))}
        for i in range(overlap.TILE_BUSINESSES * 2 + 1)
    }
    visits_df = create_df(
        "buid string, piid string",
        *((b, p) for b in customer_sets for p in customer_sets[b]),
    )
    expected = [
        (
            a,
            b,
            len(customer_sets[a] & customer_sets[b]),
            len(customer_sets[a] | customer_sets[b]),
        )
        for a, b in itertools.combinations(customer_sets, 2)
    ]
    assert values(overlap.shared_customers(visits_df).drop("similarity")) == expected
    expected_links = [
        link for link in expected if link[2] >= 2 and 5 * link[2] >= link[3]
    ]
    assert values(overlap.strong_links(visits_df, one_in=5)) == expected_links


@pytest.mark.parametrize("customers", [60, 200])
def test_two_cards_shared_by_all_businesses_add_no_candidate_pairs(spark, customers):
    business_idx = F.floor(F.col("id") / customers)
    customer_idx = F.col("id") % customers
    # The first 20 businesses form pairs that each share 10 additional customers.
    piid_prefix = F.when(
        (business_idx < 20) & (customer_idx < 12), business_idx - business_idx % 2
    ).otherwise(business_idx)
    visits_df = spark.range(1000 * customers).select(
        F.format_string("b%03d", business_idx).alias("buid"),
        F.concat_ws("-", F.when(customer_idx >= 2, piid_prefix), customer_idx).alias(
            "piid"
        ),
    )
    assert (
        overlap.link_candidates(overlap.ranked_visits(visits_df), one_in=50).count()
        == 10
    )
    groups_df = overlap.business_groups(visits_df, one_in=50).filter("group_size > 1")
    assert values(groups_df) == [
        (f"b{n:03d}", f"b{n - n % 2:03d}", 2) for n in range(20)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_handle_long_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *map(sorted, itertools.pairwise(chain)),
        *((leaf, 300) for leaf in range(200, 300)),
    ]
    roots = dict(values(component_roots(create_df("low int, high int", *edges))))
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 301), 200
    )
