"""Command-line interface for the jobs: `python -m cardloom <command> --help`.

A command exits with a non-zero status when a check fails. Retries with the same --name, --position
or --run-time are idempotent.
"""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardloom import end_to_end
from cardloom.functions.times import Quarter, as_utc, utc_now
from cardloom.operators import arrivals, checks, serving
from cardloom.plans import corrections, feature_runs, ingest
from cardloom.queries.catalog import get_all_queries
from cardloom.runtime.scratch import scratch_scope
from cardloom.runtime.session import build_session
from cardloom.schemas import CUMULATIVE, PROFILES, QUARTERLY, SnapshotKind
from cardloom.sources.database import Database
from cardloom.sources.dataset import is_parquet, read_parquet
from cardloom.sources.tables import Table, snapshot_table
from cardloom.sources.topics import FolderTopic, KafkaTopic, Topic
from cardloom.streaming.consumer import progress_table, start_consumer

log = logging.getLogger("cardloom")

# Read credentials from the environment, since command-line arguments are visible to other users.
CREDENTIAL_VARIABLES = {"user": "CARDLOOM_DB_USER", "password": "CARDLOOM_DB_PASSWORD"}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each record of the input CSV files as a JSON message."""
    ingest.publish_files(spark, args.input, _open_topic(spark, args), args.name)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Load a topic into a store, resuming from the checkpoint or starting from the beginning."""
    progress = progress_table(spark, args.progress) if args.progress else None
    topic = _open_topic(spark, args)
    store = _open_store(spark, args)
    consumer = start_consumer(
        topic, store, args.position, progress, args.interval, args.batch_size
    )
    consumer.awaitTermination()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files directly into a store and show the record counts per file."""
    store = _open_store(spark, args)
    load_name = ingest.load_files(spark, args.input, store, args.name)
    ingest.build_delivery_report(store, load_name).orderBy("file_name").show(
        truncate=False
    )


def import_store(spark: SparkSession, args: Namespace) -> None:
    """Import a Parquet table of transactions into an empty store, preserving their IDs."""
    store = _open_store(spark, args)
    if not store.transactions.read_before("import").isEmpty():
        raise ValueError(f"{args.store} already holds transactions")
    source_df = read_parquet(spark, args.source, store.profile.columns)
    ingest.import_transactions(source_df, store.transactions, "import")


def find_number(spark: SparkSession, args: Namespace) -> None:
    """Show which load stored a transaction number and how many later duplicates were ignored."""
    store = ingest.Store.open(spark, args.store, PROFILES[args.profile])
    ingest.update_key_index(store)
    store.register.lookup(args.number).show(truncate=False)


def correct(spark: SparkSession, args: Namespace) -> None:
    """Write a new store with a topic folder's amount and label corrections, then snapshot it."""
    arrivals_df = arrivals.from_messages(
        FolderTopic(spark, args.topic).read(), PROFILES[args.profile]
    )
    corrected_table = ingest.Store.open(
        spark, args.corrected, PROFILES[args.profile]
    ).transactions
    if not corrected_table.read_before(corrections.WRITE_NAME).isEmpty():
        raise ValueError(f"{args.corrected} already holds transactions")
    snapshots = _open_snapshot_table(spark, args, CUMULATIVE).create()
    corrections.apply_corrections(
        _transactions(spark, args),
        arrivals_df,
        corrected_table,
        snapshots,
        args.run_time,
    )


def features(spark: SparkSession, args: Namespace) -> None:
    """Append a cumulative feature snapshot by category and state."""
    snapshots = _open_snapshot_table(spark, args, CUMULATIVE).create()
    if args.database:
        source_table = _open_store(spark, args).transactions
        feature_runs.run_cumulative_on_extract(source_table, snapshots, args.run_time)
    else:
        feature_runs.run_cumulative(
            _transactions(spark, args), snapshots, args.run_time
        )


def quarter_features(spark: SparkSession, args: Namespace) -> None:
    """Append a feature snapshot for one quarter by category."""
    snapshots = _open_snapshot_table(spark, args, QUARTERLY).create()
    feature_runs.run_quarter(
        _transactions(spark, args), snapshots, args.run_time, args.for_quarter
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Check that the store is not empty and the latest snapshot is at most one day old."""
    checks.require_rows(_transactions(spark, args))
    checks.require_fresh(_read_cumulative_snapshots(spark, args), args.run_time)


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Print the stored features for a quarter and a state as JSON, newest first."""
    snapshots_df = _read_cumulative_snapshots(spark, args)
    _print_document(
        serving.lookup_features(snapshots_df, args.quarter, args.state, args.limit)
    )


def latest(spark: SparkSession, args: Namespace) -> None:
    """Print the latest snapshot as JSON."""
    _print_document(
        serving.get_latest_features(_read_cumulative_snapshots(spark, args)),
        with_quarter=True,
    )


def files_to_features(spark: SparkSession, args: Namespace) -> None:
    """Publish, consume, snapshot and print the latest features, all in one warehouse folder."""
    features_df = end_to_end.files_to_served_features(
        spark, args.input, args.warehouse, args.run_time
    )
    _print_document(features_df, with_quarter=True)


def topic_to_quarter(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic into a profile B warehouse and snapshot the current quarter."""
    end_to_end.topic_to_quarter_features(
        spark, _open_topic(spark, args), args.warehouse, args.run_time
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder, and write the result or show its first rows."""
    result_df = get_all_queries()[args.query](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


_OPTIONS = {
    "input": dict(required=True, help="a CSV file or a folder of them"),
    "source": dict(required=True, help="a Parquet table with the store's 24 columns"),
    "name": dict(
        help="names this load, so that a retry under the same name repeats nothing"
    ),
    "topic": dict(required=True, help="a topic folder, or a topic name with --kafka"),
    "kafka": dict(metavar="SERVERS", help="Kafka bootstrap servers"),
    "position": dict(required=True, help="the folder that keeps the stream's position"),
    "progress": dict(help="a folder for running totals per partition"),
    "interval": dict(
        help="keep running, with a batch every so often, such as '1 minute'"
    ),
    "batch-size": dict(
        type=int, help="load this many messages at a time, saving progress between"
    ),
    "number": dict(required=True, help="a transaction number"),
    "corrected": dict(required=True, help="a folder for the corrected store"),
    "store": dict(required=True, help="the store's folder"),
    "profile": dict(choices=sorted(PROFILES), default="a", help="the store's schema"),
    "snapshots": dict(
        required=True, help="the snapshots' folder, or table name with --database"
    ),
    "database": dict(
        metavar="JDBC_URL", help="keep transactions and snapshots in this database"
    ),
    "table": dict(
        default="raw_transactions", help="the transactions' table in the database"
    ),
    "generated-ids": dict(
        action="store_true", help="the database fills the id columns itself"
    ),
    "warehouse": dict(required=True, help="the folder for all tables"),
    "run-time": dict(
        type=_moment, help="an ISO 8601 time, in UTC unless it says otherwise"
    ),
    "for-quarter": dict(
        type=Quarter.parse, help="such as 2024-Q1; by default the run time's"
    ),
    "quarter": dict(help="a quarter label, such as 2024-Q1"),
    "state": dict(help="a state code, in any case"),
    "limit": dict(
        type=int, default=serving.DEFAULT_LIMIT, help=f"0 to {serving.MAX_LIMIT}"
    ),
    "query": dict(
        required=True,
        choices=sorted(get_all_queries()),
        metavar="NAME",
        help="%(choices)s",
    ),
    "data": dict(required=True, help="a folder of tables named <table>.parquet"),
    "output": dict(help="a new folder for the result"),
}

_TOPIC = ("topic", "kafka")
_DATABASE = ("database", "generated-ids")
_STORE = ("store", "profile", "table", *_DATABASE)

_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    publish: ("input", *_TOPIC, "name"),
    consume: (*_TOPIC, *_STORE, "position", "progress", "interval", "batch-size"),
    load: ("input", *_STORE, "name"),
    import_store: ("source", *_STORE),
    find_number: ("store", "profile", "number"),
    correct: ("topic", *_STORE, "corrected", "snapshots", "run-time"),
    features: (*_STORE, "snapshots", "run-time"),
    quarter_features: (*_STORE, "snapshots", "run-time", "for-quarter"),
    check: (*_STORE, "snapshots", "run-time"),
    lookup: ("snapshots", *_DATABASE, "quarter", "state", "limit"),
    latest: ("snapshots", *_DATABASE),
    files_to_features: ("input", "warehouse", "run-time"),
    topic_to_quarter: (*_TOPIC, "warehouse", "run-time"),
    report: ("query", "data", "output"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments. The result's `run` attribute is the command handler."""
    parser = argparse.ArgumentParser(prog="cardloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler, run_time=utc_now())
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (checks.CheckFailed, FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _open_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic)
    return FolderTopic(spark, args.topic)


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(spark, args.database, credentials, generates_ids=args.generated_ids)


def _open_store(spark: SparkSession, args: Namespace) -> ingest.Store:
    profile = PROFILES[args.profile]
    table = (
        _open_database(spark, args).transaction_table(args.table, profile)
        if args.database
        else None
    )
    return ingest.Store.open(spark, args.store, profile, table)


def _open_snapshot_table(
    spark: SparkSession, args: Namespace, kind: SnapshotKind
) -> Table:
    if args.database:
        return _open_database(spark, args).snapshot_table(args.snapshots, kind)
    return snapshot_table(spark, args.snapshots, kind)


def _transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    if is_parquet(args.store):
        return read_parquet(spark, args.store, PROFILES[args.profile].columns)
    return _open_store(spark, args).transactions.read()


def _read_cumulative_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    if is_parquet(args.snapshots):
        return read_parquet(spark, args.snapshots, CUMULATIVE.columns)
    return _open_snapshot_table(spark, args, CUMULATIVE).read()


def _print_document(features_df: DataFrame, with_quarter: bool = False) -> None:
    print(serving.build_json_response(features_df, with_quarter).first().document)
