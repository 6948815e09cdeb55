"""The command line: one command per job, for spark-submit or any scheduler."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from junctionflow import config
from junctionflow.jobs import exports, publishing, upkeep
from junctionflow.jobs.nightly import archive_finished_days, export_and_expire
from junctionflow.plans.catalog import all_queries
from junctionflow.schemas import READINGS
from junctionflow.session import build_session
from junctionflow.sources.database import Database
from junctionflow.sources.dataset import Dataset
from junctionflow.sources.history import History
from junctionflow.sources.store import TrafficStore
from junctionflow.sources.topics import Broker, FolderBroker, KafkaBroker
from junctionflow.streaming.application import TrafficApplication, forward_alerts
from junctionflow.streaming.runner import Runner, await_all
from junctionflow.streaming.views import LiveTraffic

type Options = argparse.Namespace

_QUERY_PARAMETERS = ("now", "day", "cutoff", "out_dir")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.command(build_session(), options)


def init(spark: SparkSession, options: Options) -> None:
    """Create the store's tables if they are absent, and optionally load existing history."""
    store = _create_store(spark, options).create()
    if options.data:
        store.load(Dataset(spark, options.data, options.zone))
    elif options.jdbc:
        store.load(_create_database(spark, options))
    if options.register:
        store.register(options.register)


def stream(spark: SparkSession, options: Options) -> None:
    """Stream sensor messages into the tables of a store, a database or both."""
    if not (options.store or options.jdbc):
        raise SystemExit("stream needs --store or --jdbc")
    lateness = options.lateness
    # A dump's files come in no order of time, so what was late would depend on their batching.
    if lateness is None and not options.data:
        lateness = config.WATERMARK_DELAY
    database = _create_database(spark, options) if options.jdbc else None
    application = TrafficApplication(
        _create_store(spark, options) if options.store else database,
        Runner(options.checkpoints, options.live),
        lateness=None if options.keep_late else lateness,
        clock_tolerance=options.clock_tolerance,
        mirror=database if options.store else None,
    )
    application.run(_read_message_stream(spark, options))


def forward(spark: SparkSession, options: Options) -> None:
    """Forward critical readings from the raw topic to the critical topic."""
    runner = Runner(options.checkpoints, options.live)
    await_all(
        forward_alerts(
            _read_message_stream(spark, options), _create_broker(spark, options), runner
        )
    )


def latest(spark: SparkSession, options: Options) -> None:
    """Keep the newest reading of every junction in a table under --latest, for the dashboard."""
    runner = Runner(options.checkpoints, options.live)
    await_all(
        LiveTraffic(spark, options.latest).start(
            _read_message_stream(spark, options), runner
        )
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Send stored readings to the raw and critical topics as sensor messages."""
    publishing.publish_readings(
        _create_history(spark, options).read(READINGS), _create_broker(spark, options)
    )


def dashboard(spark: SparkSession, options: Options) -> None:
    """Write every view of the dashboard as JSON."""
    newest = LiveTraffic(spark, options.latest).read() if options.latest else None
    publishing.publish_dashboard(
        _create_history(spark, options), _resolve_now(options), options.out, newest
    )


def export(spark: SparkSession, options: Options) -> None:
    """Export a day of each table as CSV, or with --until a range of days."""
    history = _create_history(spark, options)
    if options.until:
        manifest = exports.backfill(history, options.day, options.until, options.out)
    else:
        manifest = exports.export_day(history, options.day, options.out)
    for exported in manifest.collect():
        print(f"{exported.file_name}: {exported.row_count} rows")


def report(spark: SparkSession, options: Options) -> None:
    """Export a day's hourly volumes and police deployment ranking as CSV."""
    exports.export_reports(_create_history(spark, options), options.day, options.out)


def purge(spark: SparkSession, options: Options) -> None:
    """Expire old readings for every reader, and print the folders that hold nothing else."""
    for folder in upkeep.apply_retention(
        _create_store(spark, options), _resolve_now(options), options.days
    ):
        print(folder)


def archive(spark: SparkSession, options: Options) -> None:
    """Copy what is new of the finished days into the store at --out, as few sorted files."""
    archive_finished_days(
        _create_store(spark, options), options.out, _resolve_now(options)
    )


def nightly(spark: SparkSession, options: Options) -> None:
    """Export every day that gained rows, then purge, printing the folders that have expired."""
    store = _create_store(spark, options)
    for folder in export_and_expire(
        store, options.out, _resolve_now(options), options.days
    ):
        print(folder)


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a folder of tables; show its first rows or write it as Parquet."""
    function = all_queries()[options.name]
    given = {
        name: value for name in _QUERY_PARAMETERS if (value := getattr(options, name))
    }
    if unknown := given.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unknown))}")
    result = function(spark, options.data, **given)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _resolve_now(options: Options) -> datetime:
    return options.now or datetime.now(UTC)


def _create_store(spark: SparkSession, options: Options) -> TrafficStore:
    return TrafficStore(spark, options.store, options.zone)


def _create_database(spark: SparkSession, options: Options) -> Database:
    return Database(spark, options.jdbc, options.jdbc_options, zone=options.zone)


def _create_history(spark: SparkSession, options: Options) -> History:
    if options.data:
        return Dataset(spark, options.data, options.zone)
    return (
        _create_database(spark, options)
        if options.jdbc
        else _create_store(spark, options)
    )


def _create_broker(spark: SparkSession, options: Options) -> Broker:
    if options.kafka:
        return KafkaBroker(spark, options.kafka, options.kafka_options)
    return FolderBroker(spark, options.topics)


def _read_message_stream(spark: SparkSession, options: Options) -> DataFrame:
    if not (options.kafka or options.topics):
        return Dataset(spark, options.data).message_stream()
    broker = _create_broker(spark, options)
    return broker.subscribe(
        options.topic, options.checkpoints, not options.from_earliest
    )


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        raise argparse.ArgumentTypeError(f"{text} needs an offset, such as +05:30")
    return moment


def _argument_specs() -> dict[str, dict]:
    settings_file = {"type": _json_file, "default": {}, "metavar": "FILE"}
    return {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--store": {"help": "location of the traffic store"},
        "--data": {"help": "folder of plain Parquet tables"},
        "--out": {"help": "output folder"},
        "--latest": {"help": "location of the table of each junction's newest reading"},
        "--jdbc": {
            "metavar": "URL",
            "help": "JDBC URL of a database with the three tables",
        },
        "--jdbc-options": {
            **settings_file,
            "help": "JSON object with user, password and so on",
        },
        "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
        "--kafka-options": {
            **settings_file,
            "help": "JSON object with connector options",
        },
        "--topics": {"help": "folder whose sub-folders stand in for topics"},
        "--topic": {"default": config.RAW_TOPIC, "help": "topic to read (%(default)s)"},
        "--from-earliest": {
            "action": "store_true",
            "help": "also read what the topic holds",
        },
        "--checkpoints": {"help": "shared folder for the streams' progress and state"},
        "--live": {
            "action": "store_true",
            "help": "keep running instead of ending when idle",
        },
        "--lateness": {
            "type": _minutes,
            "help": "minutes for which a window takes late readings (10; for --data, no limit)",
        },
        "--clock-tolerance": {
            "type": _minutes,
            "help": "keep readings dated more minutes ahead of their arrival out of the windows",
        },
        "--keep-late": {
            "action": "store_true",
            "help": "never close a window; for backlogs",
        },
        "--day": {"type": date.fromisoformat, "help": "local day, like 2025-03-13"},
        "--until": {"type": date.fromisoformat, "help": "last day of a range"},
        "--days": {
            "type": int,
            "default": config.RETENTION_DAYS,
            "help": "days to keep",
        },
        "--now": {
            "type": _instant,
            "help": "the current time, in ISO form with an offset",
        },
        "--cutoff": {"type": _instant, "help": "time before which a model is trained"},
        "--work": {
            "dest": "out_dir",
            "help": "folder for the query's tables and checkpoints",
        },
        "--register": {
            "metavar": "DATABASE",
            "help": "make the tables available to Spark SQL",
        },
        "--zone": {
            "default": config.TIME_ZONE,
            "help": "zone of days and hours (%(default)s)",
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="junctionflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    flags = _argument_specs()

    def add(command: Callable, required: list[list[str]], optional: list[str]) -> None:
        """Each entry of `required` lists flags of which exactly one must be given."""
        summary = inspect.getdoc(command)
        sub = commands.add_parser(command.__name__, help=summary, description=summary)
        sub.set_defaults(command=command)
        for alternatives in required:
            group = sub.add_mutually_exclusive_group(required=True)
            for flag in alternatives:
                group.add_argument(flag, **flags[flag])
        for flag in optional:
            sub.add_argument(flag, **flags[flag])

    history = ["--store", "--data", "--jdbc"]
    broker = ["--kafka", "--topics"]
    tables = ["--jdbc-options", "--zone"]
    subscription = ["--kafka-options", "--topic", "--from-earliest", "--live"]
    lateness = ["--lateness", "--keep-late", "--clock-tolerance"]
    add(init, [["--store"]], ["--data", "--jdbc", "--register", *tables])
    add(
        stream,
        [[*broker, "--data"], ["--checkpoints"]],
        ["--store", "--jdbc", *tables, *subscription, *lateness],
    )
    add(forward, [broker, ["--checkpoints"]], subscription)
    add(latest, [[*broker, "--data"], ["--latest"], ["--checkpoints"]], subscription)
    add(publish, [history, broker], ["--kafka-options", *tables])
    add(dashboard, [history, ["--out"]], ["--now", "--latest", *tables])
    add(export, [history, ["--day"], ["--out"]], ["--until", *tables])
    add(report, [history, ["--day"], ["--out"]], tables)
    add(purge, [["--store"]], ["--now", "--days", "--zone"])
    add(archive, [["--store"], ["--out"]], ["--now", "--zone"])
    add(nightly, [["--store"], ["--out"]], ["--now", "--days", "--zone"])
    add(query, [["--data"]], ["name", "--now", "--day", "--cutoff", "--work", "--out"])
    return parser
