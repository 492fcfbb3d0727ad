"""Command-line interface. Each job is a subcommand whose options are its keyword arguments."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from functools import partial
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from fleetpace.catalog import JOBS, STREAMING_JOBS
from fleetpace.functions.clock import Period
from fleetpace.plans.upkeep.retention import RetainedTables
from fleetpace.plans.weekly.run import current_queue
from fleetpace.rules import Rules
from fleetpace.session import build_session
from fleetpace.sources.database import Database, SourceTable, extract_snapshot

# A scheduled run should never fall back on a library default for these.
_REQUIRED_OPTIONS = ("output", "site", "cutoff")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a SparkSession if ``spark`` is not provided."""
    options = build_parser().parse_args(argv)
    options.command(spark or build_session(), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="fleetpace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=handler)
        return subparser

    for job in JOBS:
        job_parser = add_command(job.__name__, job, partial(_run_job, job))
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--save", help="new folder for the result, instead of printing it"
        )
        _add_options(job_parser, job)

    live = add_command("live", _run_live, _run_live)
    live.add_argument("job", choices=STREAMING_JOBS)
    live.add_argument(
        "--data", required=True, help="folder of the tables that aren't streamed"
    )
    live.add_argument(
        "--inbox", required=True, help="folder with a subfolder per streamed table"
    )
    live.add_argument(
        "--output", required=True, help="folder for this job's tables and state"
    )
    live.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    live.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )
    live.add_argument(
        "--state-partitions", type=int, help="fixed when the job first starts"
    )
    _add_options(live, Rules)

    extract = add_command("extract", _extract, _extract)
    extract.add_argument(
        "--database", required=True, type=Path, help="JSON connection settings"
    )
    extract.add_argument("--output", required=True, help="folder of the snapshots")
    extract.add_argument(
        "--run-date", type=date.fromisoformat, help="default: all history"
    )
    extract.add_argument("--window-days", type=int, default=Rules.window_days)

    queue = add_command("queue", _print_queue, _print_queue)
    queue.add_argument("--output", required=True, help="folder of the weekly runs")
    queue.add_argument("--run-date", type=date.fromisoformat, default=date.today())

    purge = add_command("purge-list", _print_purge_list, _print_purge_list)
    purge.add_argument(
        "--output", required=True, help="output folder of personal_data_retention"
    )
    return parser


def _run_job(job: Callable, spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = job(spark, options.data, **_build_kwargs(job, options))
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(50, truncate=60)


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files arriving in the inbox directory."""
    rules = Rules(**_build_kwargs(Rules, options))
    paths = options.data, options.output
    job = STREAMING_JOBS[options.job](spark, *paths, rules, options.state_partitions)
    job.run(options.inbox, options.every, options.files_per_batch)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract the report's input tables from a database and print the new snapshot's path."""
    config = json.loads(options.database.read_text(encoding="utf-8"))
    tables = {
        name: SourceTable(**table) for name, table in config.pop("tables", {}).items()
    }
    period = (
        Period.before(options.run_date, options.window_days)
        if options.run_date
        else None
    )
    print(
        extract_snapshot(
            spark, Database(**config, tables=tables), options.output, period
        )
    )


def _print_queue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the outgoing messages queued for a run date as JSON Lines."""
    for message in current_queue(
        spark, options.output, options.run_date
    ).toLocalIterator():
        print(json.dumps(message.asDict()))


def _print_purge_list(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the directories to delete after a retention run so no erased data remains on disk."""
    for path in RetainedTables(spark, options.output).purge_list():
        print(path)


def _get_optional_params(target: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a job or config class that have default values."""
    params = inspect.signature(target).parameters.values()
    return [param for param in params if param.default is not param.empty]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _get_optional_params(target):
        if is_dataclass(param.annotation):
            _add_options(parser, param.annotation)
            continue
        arg_type = next(iter(get_args(param.annotation)), param.annotation)
        default = date.today() if param.name == "run_date" else param.default
        required = param.name in _REQUIRED_OPTIONS
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            type=arg_type.fromisoformat if arg_type in (date, datetime) else arg_type,
            nargs="+" if get_origin(param.annotation) is tuple else None,
            default=default,
            required=required,
            help=None if required else "default: %(default)s",
        )


def _build_kwargs(target: Callable, options: argparse.Namespace) -> dict:
    kwargs = {}
    for param in _get_optional_params(target):
        if is_dataclass(param.annotation):
            value = param.annotation(**_build_kwargs(param.annotation, options))
        else:
            value = getattr(options, param.name)
        kwargs[param.name] = tuple(value) if isinstance(value, list) else value
    return kwargs
