"""Command-line interface: `eventmart {job,report,stream} NAME --settings FILE`."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from eventmart.catalog import JOBS, REPORTS, STREAMS, Task
from eventmart.functions.times import instant
from eventmart.scratch import working_tables
from eventmart.session import build_session
from eventmart.settings import Settings, SettingsError
from eventmart.sinks.tables import Table
from eventmart.sinks.versions import VersionFolder
from eventmart.warehouse import Warehouse

_log = logging.getLogger("eventmart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On failure, log the error and return exit code 1 so the caller can retry."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except Exception:
        _log.exception("%s failed", getattr(args, "name", args.kind))
        return 1
    return 0


def _build_settings(args: argparse.Namespace, stores: bool = True) -> Settings:
    settings = Settings.load(args.settings)
    if stores and not (settings.output_dir or settings.targets):
        raise SettingsError(
            f"{args.name} has nowhere to store its result: set output_dir or targets"
        )
    return replace(settings, as_of=args.as_of or settings.as_of)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    settings = _build_settings(args)
    _print_summary(job(spark, settings, **_get_option_values(job, args)), args)


@working_tables()
def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    settings = _build_settings(args, stores=not args.show)
    warehouse = Warehouse(spark, settings)
    target = None if args.show else warehouse.target(args.name)
    result_df = report(spark, settings, **_get_option_values(report, args))
    if target is None:
        result_df.show(args.show, truncate=False)
        return
    table = Table(spark, target, result_df.schema)
    table.replace(result_df)
    warehouse.expose(table)
    _print_summary(table.read(), args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_settings(args)
    job = STREAMS[args.name](spark, settings)
    if args.every:
        job.follow(args.every)
    else:
        _print_summary(job.catch_up(), args)


def _list_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in VersionFolder(spark, args.folder).obsolete():
        print(path)


def _print_summary(result_df: DataFrame, args: argparse.Namespace) -> None:
    _log.info("%s finished with %d result rows", args.name, result_df.count())
    if args.show:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", required=True, metavar="FILE", help="JSON file, local or URI"
    )
    common.add_argument(
        "--as-of", type=instant, metavar="TIME", help="run time; UTC if no zone"
    )
    common.add_argument(
        "--show", type=int, metavar="ROWS", help="print this many result rows"
    )

    parser = argparse.ArgumentParser(
        prog="eventmart", description="Warehouse reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)
    for kind, help_text, tasks, handler in (
        ("job", "maintain stored tables", JOBS, _run_job),
        (
            "report",
            "compute a report and store it, or only show it",
            REPORTS,
            _run_report,
        ),
        (
            "stream",
            "keep stored tables current from streamed logs",
            STREAMS,
            _run_stream,
        ),
    ):
        task_subparsers = subparsers.add_parser(kind, help=help_text).add_subparsers(
            dest="name", required=True, metavar="NAME"
        )
        for name, task in tasks.items():
            description = inspect.getdoc(task).partition("\nArgs:")[0]
            task_parser = task_subparsers.add_parser(
                name,
                parents=[common],
                help=description.splitlines()[0],
                description=description,
            )
            task_parser.set_defaults(run=handler)
            if tasks is STREAMS:
                task_parser.add_argument(
                    "--every", help="keep running at this interval: '5 minutes'"
                )
            else:
                _add_options(task_parser, task)

    obsolete_parser = subparsers.add_parser(
        "obsolete", help="list a stored table's folders that can be deleted"
    )
    obsolete_parser.add_argument("folder", help="the location of the table")
    obsolete_parser.set_defaults(run=_list_obsolete)
    return parser


def _options(task: Task) -> list[inspect.Parameter]:
    """Return a task's parameters, excluding the leading session and settings."""
    return list(inspect.signature(task).parameters.values())[2:]


def _get_option_values(task: Task, args: argparse.Namespace) -> dict:
    return {option.name: getattr(args, option.name) for option in _options(task)}


def _add_options(parser: argparse.ArgumentParser, task: Task) -> None:
    for option in _options(task):
        flag = "--" + option.name.replace("_", "-")
        help_text = re.search(
            rf"^ +{option.name}: (.+)$", inspect.getdoc(task), re.MULTILINE
        )[1]
        option_type = next(iter(get_args(option.annotation)), option.annotation)
        if option_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            parser.add_argument(
                flag,
                type=instant if option_type is datetime else option_type,
                required=option.default is option.empty,
                default=option.default,
                help=help_text,
            )
