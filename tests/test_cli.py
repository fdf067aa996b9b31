"""End-to-end tests that invoke the CLI as a scheduler would."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamReader

from regulars import cli, schemas
from tests.rows import BOUNDARY_TXNS, create_arrow_table


@pytest.fixture
def call(store, capsys):
    """Run a CLI command against the test store and return its stdout lines split on tabs."""

    def run_command(command, *args):
        cli.main([command, "--store", str(store.root), *map(str, args)])
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def parquet(tmp_path):
    def write_parquet(name, schema_ddl, *rows):
        (tmp_path / name).mkdir()
        pq.write_table(
            create_arrow_table(schema_ddl, list(rows)),
            tmp_path / name / "part-0.parquet",
        )
        return tmp_path / name

    return write_parquet


@pytest.fixture
def history(parquet):
    return parquet("history", schemas.TXNS, *BOUNDARY_TXNS)


@pytest.fixture
def incoming(tmp_path):
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "today.txt").write_text(
        "t20|5|2021-09-21 08:00:00|b1|p4\n"
    )
    return ["--source", tmp_path / "incoming", "--checkpoint", tmp_path / "progress"]


def test_monthly_workflow_from_load_to_close(
    call, parquet, history, incoming, tmp_path
):
    call("load", "--history", history)
    saved_ratios_path = parquet("saved", schemas.SAVED_RATIOS, ("b1", "2019-1", ".25"))
    call("import-ratios", "--saved", saved_ratios_path)
    call("backfill", "--first", "2021-06", "--last", "2021-08")
    call("export-baseline", "--folder", tmp_path / "known", "--month", "2021-09")
    call("bootstrap", "--folder", tmp_path / "known", "--month", "2021-09")
    call("ingest-files", *incoming)
    call("daily", "--as-of", "2021-09-21")

    pair_output = call("pair", "--business", "b1", "--customer", "p4")
    assert [fields[0] for fields in pair_output] == ["id", "t20", "t08", "t07"]
    assert call("report", "--as-of", "2021-09-21", "--businesses", 1) == [
        ["b1 history: 2019-01=0.2500, 2021-06=1.0000, 2021-09=0.6000"],
        ["b1 now: 0.6000"],
    ]
    assert call("ratio", "--business", "b1")[-1] == [
        "b1",
        "2021-09",
        "0.6",
        "live",
        "3",
    ]

    call("flush")
    call("close-month", "--as-of", "2021-10-01")
    assert call("ratio", "--business", "b1")[-1] == [
        "b1",
        "2021-09",
        "0.6",
        "saved",
        "3",
    ]
    assert call("series", "--business", "b1", "--min-prior", 2)[-1][-1] == "0.4"
    assert call("superseded", "--keep-commits", 1)


def test_run_all_produces_queryable_tables(call, history, incoming):
    call("run-all", "--history", history, *incoming)
    statement = "SELECT rcr FROM live_ratios WHERE ym = '2021-09'"
    assert call("sql", statement) == [["rcr"], ["0.6"]]

    series = call("ratio", "--business", "b1")[1:]
    assert len(series) == 7 and series[-1] == ["b1", "2021-09", "0.6", "live", "7"]
    assert call("counts", "--business", "b1") == [["5", "3", "0.6"]]
    assert call("report", "--as-of", "2021-09-21")[-1] == ["b1 now: 0.6000"]

    statement = (
        "SELECT id FROM trans WHERE tdate >= :since AND piid IN ('p4', :customer)"
    )
    param_args = [
        "--param",
        "since:date=2021-09-01",
        "--param",
        "customer=') OR true --",
    ]
    assert call("sql", statement, *param_args) == [["id"], ["t20"]]


def test_kafka_batch_size_is_limited_by_default(call, monkeypatch, tmp_path):
    captured_options = {}

    def capture_options(reader, **options):
        captured_options.update(options)
        raise SystemExit

    monkeypatch.setattr(DataStreamReader, "options", capture_options)
    source_args = [
        "--servers",
        "made-up:9092",
        "--topics",
        "cards",
        "--checkpoint",
        tmp_path,
    ]
    with pytest.raises(SystemExit):
        call("ingest-kafka", *source_args, "--option", "startingOffsets=latest")
    assert captured_options == {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000000",
    }


def test_ingests_and_deduplicates_messages_from_files(call, parquet, tmp_path):
    message = ("cards", 0, 7, "2021-09-21", None, b"t1|5|2021-09-21 08:00:00|b1|p1")
    source_path = parquet("messages", schemas.MESSAGES, message, message)
    call(
        "ingest-messages",
        "--source",
        source_path,
        "--checkpoint",
        tmp_path / "progress",
    )
    assert call("sql", "SELECT id, amt FROM transactions") == [
        ["id", "amt"],
        ["t1", "5"],
    ]


@pytest.fixture
def feed(parquet):
    """Write a recurrent customer's purchase, its duplicate, and a late row arriving the next month."""
    return parquet(
        "feed",
        schemas.FEED,
        (1, "2021-09-21 08:00:00", "t20", 5, "2021-09-21", "b1", "p4"),
        (2, "2021-09-21 08:01:00", "t20", 5, "2021-09-21", "b1", "p4"),
        (3, "2021-10-01 00:00:00", "t21", 5, "2021-09-30", "b1", "p9"),
    )


@pytest.mark.parametrize(
    ("command", "statement", "expected"),
    [
        ("ingest-feed", "SELECT row_cnt FROM batch_latencies", ["3"]),
        (
            "ingest-feed --close-from 2021-09",
            "SELECT rcr FROM closed_ratios",
            ["0.0", "0.6"],
        ),
        ("drop-resends", "SELECT seq FROM distinct_sends", ["1", "3"]),
        ("divert-late --history {history}", "SELECT seq FROM late_rows", ["3"]),
        (
            "match-recurrent --month 2021-09",
            "SELECT seq FROM recurrent_matches",
            ["1", "2"],
        ),
        ("track-arrivals", "SELECT row_cnt FROM arrival_windows", ["1", "2"]),
        (
            "estimate-customers --partitions 2",
            "SELECT customer_est FROM customer_estimates",
            ["2"],
        ),
    ],
)
def test_streaming_commands_process_typed_feed(
    spark, call, history, feed, tmp_path, command, statement, expected
):
    call("load", "--history", history)
    args = [token.format(history=history) for token in command.split()]
    call(*args, "--source", feed, "--checkpoint", tmp_path / "progress")
    assert sorted(value for (value,) in call("sql", statement)[1:]) == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_merged_backlog_appears_in_next_lookback_and_precomputed_pairs(
    call, parquet, history, feed
):
    call("load", "--history", history)
    merge_output = call("merge", "--source", feed)[1:]
    assert sorted(fields[:4] for fields in merge_output) == [
        ["t20", "2", "2", "inserted"],
        ["t21", "3", "1", "inserted"],
    ]
    call("roll-lookback", "--month", "2021-10")
    assert call("sql", "SELECT ym FROM lookback_set WHERE piid = 'p9'") == [
        ["ym"],
        ["2021-10"],
    ]

    requests_path = parquet(
        "requests", schemas.REQUESTS, (1, "2021-10-01", "pair", "b1", "p4")
    )
    assert call("precompute-pairs", "--requests", requests_path)[1:] == [
        ["1", "b1", "p4", "1", "3", "1.0"]
    ]
    pair_output = call("pair", "--business", "b1", "--customer", "p4", "--precomputed")
    assert [fields[0] for fields in pair_output[1:]] == ["t20", "t08", "t07"]


def test_missing_store_exits_with_error(call):
    with pytest.raises(SystemExit, match="nothing is stored"):
        call("ratio", "--business", "b1")


def test_named_query_can_be_written_to_parquet(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "ratio_series",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        output_df.columns == ["buid", "ym", "all_cnt", "recur_cnt", "rcr"]
        and output_df.count()
    )
