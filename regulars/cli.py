"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from regulars import plans, schemas
from regulars.functions.months import Month
from regulars.functions.parsing import SEPARATOR
from regulars.jobs import baseline, closing, open_month, reads, retention, transactions
from regulars.operators import customer_sets, ratios
from regulars.session import session_builder
from regulars.sources.messages import stream_kafka
from regulars.sources.parquet import stream_parquet
from regulars.storage.store import Store
from regulars.streaming import ingest, live_counts, monitors, rollover, routing
from regulars.streaming.runner import Run
from regulars.views import run_sql

Arguments = argparse.Namespace

PARAMETER_PARSERS = {
    "text": str,
    "int": int,
    "decimal": Decimal,
    "date": date.fromisoformat,
}


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def parameter(text: str) -> tuple[str, object]:
    typed_name, value = setting(text)
    name, _, type_name = typed_name.partition(":")
    if type_name not in ("", *PARAMETER_PARSERS):
        raise ValueError(type_name)
    return name, PARAMETER_PARSERS[type_name or "text"](value)


OPTIONS = {
    "--store": dict(required=True, help="folder of the stored tables"),
    "--job": dict(
        help="the job that owns what this command writes (default: %(default)s)"
    ),
    "--history": dict(required=True, help="Parquet table of existing transactions"),
    "--saved": dict(required=True, help="Parquet table of an earlier system's ratios"),
    "--source": dict(required=True, help="folder that the input files land in"),
    "--folder": dict(required=True, help="folder of the files of known customers"),
    "--separator": dict(
        default=SEPARATOR, help="field separator (default: %(default)s)"
    ),
    "--checkpoint": dict(
        required=True, help="folder in which the stream records its progress"
    ),
    "--every": dict(
        help="keep running, such as '1 minute' (default: catch up and stop)"
    ),
    "--flush-every": dict(
        type=int, default=Run.flush_every, help="batches between flushes"
    ),
    "--partitions": dict(type=int, help="the stream's shuffle and state partitions"),
    "--servers": dict(required=True, help="Kafka bootstrap servers"),
    "--topics": dict(required=True, nargs="+", help="Kafka topics"),
    "--option": dict(
        type=setting, action="append", help="NAME=VALUE for Spark's Kafka source"
    ),
    "--param": dict(
        type=parameter, action="append", help="NAME[:int|decimal|date]=VALUE"
    ),
    "--restate": dict(action="store_true", help="also keep restated sets and ratios"),
    "--close-from": dict(
        type=Month.of, help="close this month and later ones as they end"
    ),
    "--month": dict(required=True, type=Month.of, help="yyyy-MM"),
    "--first": dict(required=True, type=Month.of, help="first month, yyyy-MM"),
    "--last": dict(required=True, type=Month.of, help="last month, yyyy-MM"),
    "--as-of": dict(required=True, type=date.fromisoformat, help="yyyy-MM-dd"),
    "--business": dict(required=True, help="business id"),
    "--customer": dict(required=True, help="payment instrument id"),
    "--businesses": dict(
        type=int, default=5, help="how many to show (default: %(default)s)"
    ),
    "--requests": dict(required=True, help="Parquet log of interactive requests"),
    "--pairs": dict(
        type=int, default=100, help="how many to keep (default: %(default)s)"
    ),
    "--precomputed": dict(action="store_true", help="accept a precomputed answer"),
    "--min-prior": dict(
        type=int, default=1, help="transactions needed in the lookback"
    ),
    "--keep-commits": dict(
        type=int, default=10, help="latest commits that must stay readable"
    ),
    "--output": dict(
        help="write the result to this new Parquet folder instead of printing it"
    ),
    "--data": dict(required=True, help="folder of the input tables"),
    "statement": dict(help="a Spark SQL statement"),
    "name": dict(
        choices=sorted(plans.named_queries()), metavar="name", help="a named query"
    ),
}
STREAMING_OPTIONS = (
    "--store",
    "--checkpoint",
    "--every",
    "--flush-every",
    "--partitions",
)

# Commands of different jobs may run concurrently. Commands of the same job must run sequentially.
INGEST, MONTHS = "ingest", "months"

COMMANDS: dict[str, tuple[Callable, Sequence[str], str]] = {}


def command(*options: str, job: str | None = None) -> Callable[[Callable], Callable]:
    """Register a function as a subcommand. A returned DataFrame is printed or written to Parquet.

    Commands that write to the store set ``job`` to their default job name.
    """

    def register(handler: Callable) -> Callable:
        all_options = (*options, "--job") if job else options
        COMMANDS[handler.__name__.replace("_", "-")] = (
            handler,
            all_options,
            job or "reader",
        )
        return handler

    return register


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, args.job)


def _build_run_config(args: Arguments) -> Run:
    return Run(
        args.checkpoint, args.every, args.flush_every, partitions=args.partitions
    )


def _read_feed_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_parquet(spark, args.source, schemas.FEED)


def _open_existing_store(spark: SparkSession, args: Arguments) -> Store:
    """Open the store, exiting if it has no commits so a mistyped path isn't treated as empty."""
    store = _open_store(spark, args)
    if store.version == 0:
        raise SystemExit(f"nothing is stored in {args.store}")
    return store


def _open(spark: SparkSession, args: Arguments) -> tuple[Store, DataFrame]:
    store = _open_existing_store(spark, args)
    return store, transactions.read_transactions(store)


@command("--store", "--history", "--restate", job=INGEST)
def load(spark: SparkSession, args: Arguments) -> None:
    """Load historical transactions, overwriting the stored ones."""
    store = _open_store(spark, args)
    history = spark.read.parquet(args.history)
    transactions.load_history(store, history, args.restate)


@command("--store", "--saved", job=MONTHS)
def import_ratios(spark: SparkSession, args: Arguments) -> None:
    """Initialize the closed-month history from a legacy system's ratios."""
    store = _open_store(spark, args)
    legacy_ratios = spark.read.parquet(args.saved)
    with store.commit():
        closing.import_history(store, legacy_ratios)
        closing.quarantine_invalid_ratios(store, legacy_ratios)


@command(*STREAMING_OPTIONS, "--source", "--separator", job=INGEST)
def ingest_files(spark: SparkSession, args: Arguments) -> None:
    """Stream delimited text files into the stored transactions."""
    ingest.ingest_files(
        args.source, _open_store(spark, args), _build_run_config(args), args.separator
    )


@command(*STREAMING_OPTIONS, "--source", job=INGEST)
def ingest_messages(spark: SparkSession, args: Arguments) -> None:
    """Stream broker messages, landed as Parquet files, into the stored transactions."""
    messages = stream_parquet(spark, args.source, schemas.MESSAGES)
    ingest.ingest_messages(messages, _open_store(spark, args), _build_run_config(args))


@command(*STREAMING_OPTIONS, "--servers", "--topics", "--option", job=INGEST)
def ingest_kafka(spark: SparkSession, args: Arguments) -> None:
    """Stream Kafka topics into the stored transactions."""
    messages = stream_kafka(spark, args.servers, args.topics, **dict(args.option or ()))
    ingest.ingest_messages(messages, _open_store(spark, args), _build_run_config(args))


@command(*STREAMING_OPTIONS, "--source", "--close-from", job=INGEST)
def ingest_feed(spark: SparkSession, args: Arguments) -> None:
    """Stream the typed feed into the stored transactions, recording latency or closing months."""
    store = _open_store(spark, args)
    feed = _read_feed_stream(spark, args)
    if args.close_from:
        rollover.ingest_and_close(feed, store, _build_run_config(args), args.close_from)
    else:
        monitors.ingest_with_latency(feed, store, _build_run_config(args))


@command(*STREAMING_OPTIONS, "--history", "--source", "--separator", job=INGEST)
def run_all(spark: SparkSession, args: Arguments) -> None:
    """Build the stored transactions, customer sets and ratios from history and raw files."""
    store = _open_store(spark, args)
    history = spark.read.parquet(args.history)
    ingest.files_to_ratios(
        history, args.source, store, _build_run_config(args), args.separator
    )


@command(*STREAMING_OPTIONS, "--source", job="resends")
def drop_resends(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the feed stream by dropping rows resent shortly after the original."""
    routing.drop_resends(
        _read_feed_stream(spark, args),
        _open_store(spark, args),
        _build_run_config(args),
    )


@command(*STREAMING_OPTIONS, "--source", "--history", job="late-rows")
def divert_late(spark: SparkSession, args: Arguments) -> None:
    """Route feed rows that arrive after their month has ended to a side table."""
    history = schemas.validate_transaction_schema(spark.read.parquet(args.history))
    routing.route_late_rows(
        _read_feed_stream(spark, args),
        history,
        _open_store(spark, args),
        _build_run_config(args),
    )


@command(*STREAMING_OPTIONS, "--source", "--month", job="matches")
def match_recurrent(spark: SparkSession, args: Arguments) -> None:
    """Store a month's feed rows whose customer is in the business's lookback set."""
    store, txns = _open(spark, args)
    lookback = customer_sets.lookback_customers(txns, args.month)
    routing.match_recurrent(
        _read_feed_stream(spark, args),
        lookback,
        args.month,
        store,
        _build_run_config(args),
    )


@command(*STREAMING_OPTIONS, "--source", job="arrivals")
def track_arrivals(spark: SparkSession, args: Arguments) -> None:
    """Track the feed stream's arrival volume in ten-minute windows."""
    monitors.track_arrivals(
        _read_feed_stream(spark, args),
        _open_store(spark, args),
        _build_run_config(args),
    )


@command(*STREAMING_OPTIONS, "--source", job="estimates")
def estimate_customers(spark: SparkSession, args: Arguments) -> None:
    """Maintain approximate monthly customer counts from the feed stream."""
    live_counts.estimate_customers(
        _read_feed_stream(spark, args),
        _open_store(spark, args),
        _build_run_config(args),
    )


@command("--store", "--source", "--output", job=INGEST)
def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a backlog of feed rows in one batch, and report the outcome for each id."""
    backlog = spark.read.schema(schemas.FEED).parquet(args.source)
    return transactions.merge_feed_with_report(_open_store(spark, args), backlog)


@command("--store", job=INGEST)
def flush(spark: SparkSession, args: Arguments) -> None:
    """Flush buffered upserts to the main tables."""
    store = _open_existing_store(spark, args)
    for table in ingest.UPSERTED_TABLES:
        table.flush(store)


@command("--store", "--folder", "--month", "--separator", job=MONTHS)
def bootstrap(spark: SparkSession, args: Arguments) -> None:
    """Open a month with the lookback set from baseline files."""
    open_month.bootstrap(*_open(spark, args), args.folder, args.month, args.separator)


@command("--store", "--folder", "--month", "--separator")
def export_baseline(spark: SparkSession, args: Arguments) -> None:
    """Export a month's lookback set as baseline files, replacing any previous export."""
    _, txns = _open(spark, args)
    baseline.export_baseline(txns, args.folder, args.month, args.separator)


@command("--store", "--as-of", job=MONTHS)
def daily(spark: SparkSession, args: Arguments) -> None:
    """Add one day's customers to the sets of the open month."""
    open_month.add_day(*_open(spark, args), args.as_of)


@command("--store", "--as-of", job=MONTHS)
def close_month(spark: SparkSession, args: Arguments) -> None:
    """Save the previous month's ratios, and rebuild the customer sets for the as-of month."""
    closing.close_month(*_open(spark, args), args.as_of)


@command("--store", "--first", "--last", job=MONTHS)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Close all months in a range that aren't closed yet."""
    closing.close_months(*_open(spark, args), args.first, args.last)


@command("--store", "--month", job=MONTHS)
def roll_lookback(spark: SparkSession, args: Arguments) -> None:
    """Advance the stored lookback set to the given month."""
    open_month.roll_lookback(*_open(spark, args), args.month)


@command("--store", "--requests", "--pairs", "--output", job="frequent-pairs")
def precompute_pairs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Precompute the results of the most frequent pair lookups, and list the pairs."""
    store, txns = _open(spark, args)
    requests = spark.read.schema(schemas.REQUESTS).parquet(args.requests)
    reads.precompute_frequent_pairs(store, txns, requests, args.pairs)
    return reads.read_frequent_pairs(store).orderBy("pos")


@command("--store", "--business", "--customer", "--precomputed", "--output")
def pair(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a customer's transactions at a business."""
    store = _open_existing_store(spark, args)
    return reads.get_pair_transactions(
        store, args.business, args.customer, args.precomputed
    )


@command("--store", "--business", "--output")
def ratio(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a business's closed-month ratios and its live ratio."""
    store = _open_existing_store(spark, args)
    return reads.get_ratio_history(store, args.business)


@command("--store", "--business")
def counts(spark: SparkSession, args: Arguments) -> None:
    """Print a business's customer count, recurrent count and ratio for the current month."""
    print(
        *reads.get_live_metrics(_open_existing_store(spark, args), args.business),
        sep="\t",
    )


@command("--store", "--business", "--min-prior", "--output")
def series(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recompute a business's monthly ratios from the stored transactions."""
    _, txns = _open(spark, args)
    return ratios.business_series(txns, args.business, min_prior=args.min_prior)


@command("--store", "--as-of", "--businesses")
def report(spark: SparkSession, args: Arguments) -> None:
    """Print the history and current ratio of the first few businesses active in a month."""
    store = _open_existing_store(spark, args)
    reads.print_report(
        reads.build_stored_report(store, Month.of(args.as_of), args.businesses)
    )


@command("--store", "statement", "--param", "--output")
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over views of the stored tables, binding any :named parameters."""
    return run_sql(
        _open_existing_store(spark, args), args.statement, dict(args.param or ())
    )


@command("--store", "--keep-commits")
def superseded(spark: SparkSession, args: Arguments) -> None:
    """List directories that no recent commit references, for a retention job to remove."""
    for folder in retention.find_superseded_folders(
        _open_existing_store(spark, args), args.keep_commits
    ):
        print(folder)


@command("name", "--data", "--output")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a directory of input tables."""
    return plans.named_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "regulars", description="Recurrent-customer analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options, job) in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=handler, job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("regulars").setLevel(logging.INFO)
    result = args.function(session_builder().getOrCreate(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
        return
    print(*result.columns, sep="\t")
    for row in result.toLocalIterator():
        print(*row, sep="\t")
