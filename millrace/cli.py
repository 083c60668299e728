"""Run the shop's streaming and batch jobs on Spark."""

from __future__ import annotations

import inspect
import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import DataFrame, SparkSession

from millrace import sql
from millrace.catalog import CATALOG, Entry
from millrace.formats.codec import Codec
from millrace.options import CODECS, TOPICS, default_options, duration, parse_options
from millrace.plans.messages import registered_avro
from millrace.schemas import Table
from millrace.session import build_session
from millrace.sources.generator import GeneratedPageviews
from millrace.sources.tables import ClockStamped, ParquetTables, Source
from millrace.sources.topics import FolderTopics, KafkaTopics, Topics, TopicTables
from millrace.storage.store import Store
from millrace.streaming.job import Job, Mode, RunningJob

logger = logging.getLogger(__name__)


class UsageError(Exception):
    """Raised for invalid or incompatible command-line arguments."""


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="list all jobs").set_defaults(command=_list_jobs)

    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and its options"
    )
    describe_parser.add_argument("job", choices=CATALOG, metavar="JOB")
    describe_parser.set_defaults(command=_describe_job)

    run_parser = subparsers.add_parser(
        "run", help="run a job, or resume it if its target has been used before"
    )
    run_parser.add_argument("job", choices=CATALOG, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="set an option of the job",
    )
    run_parser.add_argument(
        "--live", action="store_true", help="keep a report current as a stream"
    )
    _add_job_arguments(run_parser)
    run_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", help="query the tables or, given a target, their streams"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--key",
        type=_split_csv_arg,
        default=(),
        metavar="A,B",
        help="the columns that an aggregate groups by",
    )
    sql_parser.add_argument(
        "--delete-where", metavar="CONDITION", help="when a group leaves the result"
    )
    sql_parser.add_argument(
        "--changelog", action="store_true", help="also log the aggregate's changes"
    )
    sql_parser.add_argument(
        "--into",
        choices=TOPICS,
        metavar="TOPIC",
        help="publish the result to this topic",
    )
    _add_job_arguments(sql_parser)
    sql_parser.set_defaults(command=_run_statement)

    show_parser = subparsers.add_parser(
        "show", help="list the tables that a job has committed, or print one"
    )
    show_parser.add_argument("target")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    show_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that no table uses any more",
    )
    show_parser.set_defaults(command=_show_table)
    return parser


def _add_job_arguments(parser: ArgumentParser) -> None:
    input_group = parser.add_argument_group("input")
    input_group.add_argument(
        "--input", metavar="FOLDER", help="folder with one <table>.parquet per table"
    )
    input_group.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="take a backlog in batches of N files",
    )
    input_group.add_argument(
        "--from-topics",
        action="store_true",
        help="decode the tables that have a topic from there",
    )
    input_group.add_argument(
        "--generate", type=int, metavar="N", help="make up N pageviews per second"
    )
    input_group.add_argument(
        "--clock", action="store_true", help="take proc_time from the clock"
    )

    topics_group = parser.add_argument_group("topics")
    backend_group = topics_group.add_mutually_exclusive_group()
    backend_group.add_argument(
        "--topics",
        metavar="FOLDER",
        help="keep topics in this folder and not in the target",
    )
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="use topics on these brokers"
    )
    topics_group.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="connector option",
    )
    topics_group.add_argument(
        "--start",
        default="earliest",
        help="where a new job starts on Kafka (default: earliest)",
    )
    topics_group.add_argument(
        "--format",
        choices=CODECS,
        default="avro",
        help="format of the messages (default: avro)",
    )
    topics_group.add_argument(
        "--registry", metavar="FOLDER", help="folder with registry_schemas.parquet"
    )

    run_group = parser.add_argument_group("running")
    run_group.add_argument(
        "--target",
        metavar="FOLDER",
        help="the job's own folder, for its output and checkpoint",
    )
    run_group.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.CATCH_UP.value
    )
    run_group.add_argument("--name", help="the job's name in Spark's progress reports")
    run_group.add_argument(
        "--trigger", type=duration, default="1s", help="time between continuous batches"
    )
    run_group.add_argument(
        "--idle-after",
        type=duration,
        help="stop waiting for a stream that is this far behind",
    )
    run_group.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print at the end"
    )


def _split_csv_arg(text: str) -> list[str]:
    return text.split(",")


def _list_jobs(_: Namespace) -> None:
    for name, entry in CATALOG.items():
        print(f"{name:30}{entry.kind:8}{entry.purpose}")


def _describe_job(args: Namespace) -> None:
    entry = CATALOG[args.job]
    print(f"{args.job} ({entry.kind}): {entry.purpose}")
    if entry.job:
        print(f"\n{inspect.getdoc(entry.job)}\n")
    _print_options(entry)
    if entry.live:
        print(f"\nWith --live: {inspect.getdoc(entry.live)}\n")
        _print_options(entry.as_stream())


def _print_options(entry: Entry) -> None:
    for name, default in default_options(entry.entry_point).items():
        print(f"  --set {name}={default}")


def _run_job(args: Namespace) -> None:
    entry = CATALOG[args.job].as_stream() if args.live else CATALOG[args.job]
    if entry is None:
        raise UsageError(f"{args.job} has no live form")
    try:
        options = parse_options(entry.entry_point, args.set)
    except ValueError as error:
        raise UsageError(str(error)) from error
    if entry.job and not args.target:
        raise UsageError(f"{args.job} needs a --target")
    if not entry.job and not args.input:
        raise UsageError(
            f"{args.job} is a report on stored tables and needs an --input"
        )

    spark = build_session(args.name or args.job)
    if entry.job:
        if default_options(entry.job).get("codec"):
            options.setdefault("codec", _build_codec(spark, args))
        result = entry.job(_build_job(spark, args), **options)
    else:
        result = entry.query(spark, args.input, **options)
        if args.target:
            result = _build_job(spark, args).save(Table.like(args.job, result), result)
    _show_result(result, args.rows)


def _run_statement(args: Namespace) -> None:
    if not args.target and (args.into or args.key):
        raise UsageError("--into and --key need a --target")
    if not args.key and (args.delete_where or args.changelog):
        raise UsageError("--delete-where and --changelog need a --key")
    spark = build_session(args.name or "millrace-sql")
    if args.into:
        result = sql.insert_into_topic(
            _build_job(spark, args),
            args.statement,
            TOPICS[args.into],
            _build_codec(spark, args),
        )
    elif args.target:
        result = sql.insert_into_table(
            _build_job(spark, args),
            args.statement,
            args.key,
            args.delete_where,
            args.changelog,
        )
    else:
        result = sql.select(_build_source(spark, args), args.statement)
    _show_result(result, args.rows)


def _show_table(args: Namespace) -> None:
    store = Store(build_session(), args.target)
    snapshot = store.snapshot()
    tables = snapshot.manifest.tables
    if args.superseded:
        for folder in store.superseded():
            print(folder)
    elif args.table is None:
        for table in tables.values():
            print(f"{table.name}: {table.ddl}")
    elif args.table in tables:
        _show_result(snapshot.read(args.table), args.rows)
    else:
        raise UsageError(f"{args.target} has no table {args.table}")


def _build_job(spark: SparkSession, args: Namespace) -> Job:
    source = _build_source(spark, args)
    topics = _build_topics(spark, args)
    return Job(
        source,
        args.target,
        Mode(args.mode),
        args.name,
        topics,
        args.trigger,
        args.idle_after,
    )


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    source = (
        ParquetTables(spark, args.input, args.files_per_batch) if args.input else None
    )
    if args.generate:
        source = GeneratedPageviews(spark, args.generate)
    if args.from_topics or source is None:
        topics = _build_topics(spark, args)
        if topics is None:
            raise UsageError(
                "say where the tables are: --input, --generate, --topics or --kafka"
            )
        source = TopicTables(topics, _build_codec(spark, args), others=source)
    return ClockStamped(source) if args.clock else source


def _build_topics(spark: SparkSession, args: Namespace) -> Topics | None:
    if args.kafka:
        return KafkaTopics(
            spark,
            args.kafka,
            args.start,
            dict(option.split("=", 1) for option in args.kafka_option),
        )
    return FolderTopics(spark, args.topics) if args.topics else None


def _build_codec(spark: SparkSession, args: Namespace) -> Codec:
    if args.format == "avro" and args.registry:
        return registered_avro(ParquetTables(spark, args.registry))
    return CODECS[args.format]


def _show_result(result: RunningJob | DataFrame, rows: int) -> None:
    if isinstance(result, RunningJob):
        running = result
        with _stop_on_signals(running):
            result = running.finish()
        if dropped_count := running.recently_dropped():
            logger.warning(
                "%s: at least %d rows came behind the watermark",
                running.query.name,
                dropped_count,
            )
    if rows:
        result.show(rows, truncate=60)


@contextmanager
def _stop_on_signals(running: RunningJob) -> Iterator[None]:
    """Stop the job gracefully on SIGINT or SIGTERM."""

    def handle_signal(*_: object) -> None:
        # Stop from a separate thread: the main thread's Spark connection is blocked waiting for the query.
        Thread(target=running.stop).start()

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
