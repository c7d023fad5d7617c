"""Telemetry analytics for fleets of mining machines."""

from __future__ import annotations

import inspect
import json
import logging
import signal
import typing
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from threading import Thread

from pyspark.sql import DataFrame, SparkSession

from pitmetry.cli.commands import JOBS, RESULTS, STREAMS, Command
from pitmetry.cli.deployment import Deployment, UsageError
from pitmetry.plans.index import discover_queries
from pitmetry.session import build_session, temporary_intermediates
from pitmetry.sources.store import MissingTableError
from pitmetry.streaming.dashboard import run_refresh_loop

logger = logging.getLogger(__name__)

# Exit code for a job or stream that made no changes because of insufficient data.
EXIT_INSUFFICIENT_DATA = 3

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _run_query(query: Callable[..., DataFrame], at: Deployment) -> DataFrame:
    """Run a predefined query, parsing each ``--set`` value by its parameter's type hint or falling back to JSON."""
    type_hints = typing.get_type_hints(query)
    param_names = list(inspect.signature(query).parameters)[2:]
    kwargs = {}
    for name, text in at.options.set:
        if name not in param_names:
            raise UsageError(
                f"{query.__name__} has no parameter {name}; it has: {', '.join(param_names) or 'none'}"
            )
        parsers = (
            parse
            for param_type, parse in _PARSERS.items()
            if type_hints[name] in (param_type, param_type | None)
        )
        try:
            kwargs[name] = next(parsers, json.loads)(text)
        except ValueError as error:
            raise UsageError(f"--set {name}: {error}") from error
    source = (
        at.tables if at.options.store or at.options.database else at.required("tables")
    )
    return query(at.spark, source, **kwargs)


QUERIES = {
    name: Command(inspect.getdoc(query).rstrip("."), partial(_run_query, query))
    for name, query in discover_queries().items()
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pitmetry", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)

    def add_subcommand(
        kind: str, summary: str, commands: Mapping[str, Command]
    ) -> ArgumentParser:
        epilog = "names:\n" + "\n".join(
            f"  {name:33}{command.summary}" for name, command in commands.items()
        )
        subparser = subparsers.add_parser(
            kind,
            help=summary,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "name", choices=commands, metavar="NAME", help="one of the names below"
        )
        subparser.add_argument(
            "--tables",
            metavar="DIR",
            help="a folder of <table>.parquet, which is only read",
        )
        subparser.add_argument(
            "--store", metavar="DIR", help="the writable tables, on top of --tables"
        )
        subparser.set_defaults(commands=commands)
        return subparser

    query = add_subcommand(
        "query", "answer a question without changing any table", QUERIES
    )
    job = add_subcommand("job", "run a batch job that writes to the store", JOBS)
    stream = add_subcommand(
        "stream", "run a stream that keeps tables of the store current", STREAMS
    )
    show = add_subcommand("show", "print what jobs and streams have stored", RESULTS)

    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    query.add_argument("--set", **assignment_kwargs, help="a parameter of the query")
    job.add_argument(
        "--split-time",
        type=datetime.fromisoformat,
        help="models learn from before this UTC time",
    )
    job.add_argument(
        "--files", metavar="DIR", help="text files with one JSON message per line"
    )
    stream.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; without it, end when drained",
    )
    stream.add_argument(
        "--from-files",
        action="store_true",
        help="follow the readings in --tables, not the store",
    )
    stream.add_argument(
        "--trust-clocks",
        action="store_true",
        help="let ingest store a message's own time",
    )
    stream.add_argument(
        "--dashboard",
        action="store_true",
        help="refresh the dashboard table while this runs",
    )
    show.add_argument(
        "--hours",
        type=float,
        default=1.0,
        help="how far back the charts of the dashboard reach",
    )
    for subparser in (job, stream):
        subparser.add_argument(
            "--kafka",
            **assignment_kwargs,
            help="read the queue from Kafka, with this option of Spark's connector",
        )
    for subparser in (query, job, show):
        subparser.add_argument(
            "--database",
            action="store_true",
            help="use the tables that spark.pitmetry.jdbc.* names",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="write all rows to this new Parquet folder instead",
        )
    return parser


def _follow(command: Command, at: Deployment) -> bool:
    """Run a streaming query until it finishes or the process receives SIGINT or SIGTERM."""
    query = command.run(at)
    if query is None:
        return False

    def handle_shutdown(*_: object) -> None:
        logger.info("Stopping; the next start goes on from here")
        # Stop from another thread: the signal interrupts a JVM call whose connection can't serve a second call.
        Thread(target=query.stop, daemon=True).start()

    previous_handlers = {
        signum: signal.signal(signum, handle_shutdown)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        if at.options.dashboard:
            run_refresh_loop(at.store, query)
        query.awaitTermination()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
        if query.isActive:
            query.stop()
    return True


def _report(command: Command, at: Deployment) -> bool:
    """Run a query, job or view and print or write its result."""
    with temporary_intermediates(at.spark):
        result = command.run(at)
        if isinstance(result, DataFrame) and at.options.output:
            result.write.parquet(at.options.output)
        elif isinstance(result, DataFrame):
            result.show(at.options.rows, truncate=60)
        elif result is not None and not isinstance(result, bool):
            print(result)
    return result is not False


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitmetry").setLevel(logging.INFO)
    deployment = Deployment(spark or build_session(f"pitmetry {options.name}"), options)
    run_command = _follow if options.kind == "stream" else _report
    try:
        return (
            0
            if run_command(options.commands[options.name], deployment)
            else EXIT_INSUFFICIENT_DATA
        )
    except (UsageError, MissingTableError) as error:
        parser.error(str(error))
