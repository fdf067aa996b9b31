"""Tests for named queries against their SQL definitions on realistic, edge-case and empty data."""

import pytest

from regulars.plans import named_queries, sql_definitions
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = named_queries()
SQL = sql_definitions()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)


def test_every_sql_definition_has_a_documented_query():
    assert set(SQL) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())


@pytest.mark.parametrize("name", sorted(SQL))
def test_realistic_tables(spark, small_dir, name):
    result = QUERIES[name](spark, small_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result, small_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.usefixtures("as_if_huge")
def test_edge_case_tables_with_hot_keys_in_non_utc_time_zone(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    ["ingest_file_stream", "bootstrap_customer_sets", "export_lookback_baseline"],
)
def test_ids_that_start_with_a_byte_order_mark(spark, tmp_path, name):
    tables = {
        "txns": [("t", 1, "2021-08-01", "\ufeffb", "p")],
        "txn_lines": [(1, "f", "\ufefft|1|2021-09-01 00:00:00|b|p")],
        "lookback_lines": [("f", "\ufeffb|p1"), ("f", "\ufeffb|p2")],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])


def test_watermark_does_not_drop_rows_at_or_before_unix_epoch(spark, tmp_path):
    tables = {
        "txn_feed": [(7, "1969-12-31 23:59:59", "t", 1, None, "b", "p")],
        "access_requests": [(1, "1970-01-01", "pair", "b", "p")],
    }
    matches = QUERIES["stream_in_flight_lookups"](spark, write_tables(tmp_path, tables))
    assert matches.collect() == [(1, 7, "t", 1000)]
