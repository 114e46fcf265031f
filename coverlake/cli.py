"""Command-line interface to run batch and streaming jobs, ingest loads and show stored tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from coverlake.catalog import MAINTENANCE_JOBS, JOBS, JOBS_BY_CATEGORY, STREAMS
from coverlake.plans.book import Book
from coverlake.plans.incremental.delivery import ingest_incremental_load
from coverlake.session import build_session
from coverlake.sources.locations import open_target, open_warehouse, publish


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        categories = JOBS_BY_CATEGORY | {"On stored tables": MAINTENANCE_JOBS.values()}
        for category, jobs in categories.items():
            print(
                category,
                *[f"  {job.__name__:34}{_get_job_summary(job)}" for job in jobs],
                sep="\n",
            )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverlake").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = (JOBS | MAINTENANCE_JOBS)[options.name]
    result = job(spark, **_get_job_kwargs(job, options))
    if options.save_result:
        result = publish(result, f"{options.name}_result", options.save_result)
    _preview(result, options.show)


def _take_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest_incremental_load(spark, options.source, options.output, options.label)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_cls = STREAMS[options.name]
    warehouse = open_warehouse(spark, options.output)
    static_tables = [Book(spark, options.source)] if "source" in options else []
    job = stream_cls(warehouse, *static_tables, **_get_job_kwargs(stream_cls, options))
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(options.inbox, **trigger).awaitTermination()
    _preview(job.result(), options.show)


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    _preview(open_target(spark, options.output).read(options.table), options.show)


def _list_obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    for path in open_warehouse(spark, options.output).obsolete_paths(options.table):
        print(path)


def _preview(df: DataFrame, num_rows: int) -> None:
    if num_rows:
        df.printSchema()
        df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coverlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    def add_command(
        group, name: str, summary: str, action: Callable
    ) -> argparse.ArgumentParser:
        command = group.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.set_defaults(action=action)
        if action in (_run_job, _run_stream, _show_table):
            command.add_argument(
                "--show", type=int, default=5, help="rows to print (default 5)"
            )
        return command

    jobs = commands.add_parser("run", help="run a job")
    jobs = jobs.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in (JOBS | MAINTENANCE_JOBS).items():
        command = add_command(jobs, name, _get_job_summary(job), _run_job)
        command.add_argument(
            "--save-result", metavar="LOCATION", help=f"store as {name}_result"
        )
        for parameter in _get_job_parameters(job):
            _add_option(command, parameter)

    streams = commands.add_parser(
        "stream", help="run a streaming job on arriving files"
    )
    streams = streams.add_subparsers(dest="name", required=True, metavar="STREAM")
    for name, stream_cls in STREAMS.items():
        command = add_command(streams, name, _get_job_summary(stream_cls), _run_stream)
        command.add_argument(
            "--inbox", required=True, help="holds one folder of files per feed"
        )
        command.add_argument(
            "--output", required=True, help="folder for tables and checkpoint"
        )
        command.add_argument(
            "--every", help="such as '1 minute'; by default, catch up and stop"
        )
        if "book" in inspect.signature(stream_cls).parameters:
            command.add_argument(
                "--source", required=True, help="the feeds that stand still"
            )
        for parameter in _get_job_parameters(stream_cls):
            _add_option(command, parameter)

    command = add_command(
        commands, "deliver", "merge one delivery of new rows", _take_delivery
    )
    command.add_argument("--source", required=True, help="the delivery's feeds")
    command.add_argument("--output", required=True, help="folder of the stored tables")
    command.add_argument(
        "--label", required=True, help="names the delivery, so retries are safe"
    )

    for command in (
        add_command(
            commands,
            "show",
            "print a stored table's schema and first rows",
            _show_table,
        ),
        add_command(
            commands,
            "obsolete",
            "list the folders that a table no longer needs",
            _list_obsolete,
        ),
    ):
        command.add_argument("table")
        command.add_argument(
            "--output", required=True, help="where the table was written"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, inferring its type from the annotation."""
    option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    required = parameter.default is inspect.Parameter.empty
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if option_type is date else option_type,
        nargs="*" if get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default %(default)s",
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job or stream parameters that are exposed as CLI options."""
    parameters = inspect.signature(job).parameters
    return [
        parameters[name]
        for name in parameters
        if name not in ("spark", "warehouse", "book")
    ]


def _get_job_kwargs(job: Callable, options: argparse.Namespace) -> dict:
    return {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(job)
    }


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]
