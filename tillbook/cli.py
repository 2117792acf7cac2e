"""Command-line interface. Run ``python -m tillbook --help`` for usage."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

import tillbook
from tillbook.jobs.loading import extract_database
from tillbook.jobs.refresh import EXPORT_FOLDER, import_snapshot, refresh
from tillbook.jobs.reporting import write_report
from tillbook.plans.customers import RECENCY_DATE
from tillbook.report.calendar import REPORT_CALENDAR, Calendar
from tillbook.report.model import SlicerError, Slicers
from tillbook.session import start_session
from tillbook.sources.database import Database
from tillbook.sources.snapshots import SnapshotError, SnapshotFolder
from tillbook.sources.tables import read_shop
from tillbook.workspace import create_scratch_folder, store

_JOB_PACKAGES = ("plans", "report", "jobs", "insights", "streaming", "learning")
_SOURCE_HELP = "folder that holds the tables as <table name>.parquet"


class UsageError(Exception):
    """Raised when parsed arguments are invalid or incompatible."""


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"tillbook.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that require only ``spark`` and ``source``, keyed by name."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "source"] and not name.startswith(("_", "read_")):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _refresh(options: argparse.Namespace) -> None:
    spark = start_session()
    if options.source:
        shop = read_shop(spark, options.source)
    else:
        shop = extract_database(
            spark, Database.from_environment(), create_scratch_folder(spark)
        )
    snapshots = SnapshotFolder(spark, options.output)
    report = refresh(shop, snapshots, options.run_date, options.recency_date)
    print(json.dumps(report, indent=2, ensure_ascii=False))


def _extract(options: argparse.Namespace) -> None:
    database = Database.from_environment(connections=options.connections)
    extract_database(start_session(), database, options.output)


def _import(options: argparse.Namespace) -> None:
    snapshots = SnapshotFolder(start_session(), options.snapshots)
    import_snapshot(snapshots, options.output, options.run_date)


def _report(options: argparse.Namespace) -> None:
    slicers = _parse_slicers(options.slice or [])
    calendar = Calendar(*options.years) if options.years else REPORT_CALENDAR
    snapshots = SnapshotFolder(start_session(), options.snapshots)
    write_report(snapshots, options.run_date, options.output, slicers, calendar)


def _list(options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:<27}{summary}\n" for name, summary in summaries.items())
    )


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs().get(options.job)
    if job is None:
        raise UsageError(f"there is no job named {options.job}; see the list command")
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        "slicers": options.slice and _parse_slicers(options.slice),
        "calendar": options.years and Calendar(*options.years),
        "as_of": options.as_of,
        "run_date": options.run_date,
        "output": options.output if "output" in job_params else None,
    }
    job_kwargs = {name: value for name, value in job_kwargs.items() if value}
    if unsupported := job_kwargs.keys() - job_params.keys():
        raise UsageError(
            f"{options.job} does not take {' or '.join(sorted(unsupported))}"
        )

    result_df = job(start_session(), options.source, **job_kwargs)
    if options.output and "output" not in job_params:
        result_df = store(result_df, f"{options.output}/{options.job}")
    result_df.show(options.rows, truncate=40)


def _parse_slicers(slice_args: Sequence[str]) -> Slicers:
    columns = [field.name for field in fields(Slicers)]
    selections = {}
    for slice_arg in slice_args:
        column, separator, value = slice_arg.partition("=")
        if not separator or column not in columns:
            raise UsageError(
                f"--slice takes COLUMN=VALUE, with one of {', '.join(columns)}"
            )
        if column == "order_year" and not value.isdecimal():
            raise UsageError(f"{value} is not a year")
        selections.setdefault(column, []).append(
            int(value) if column == "order_year" else value
        )
    return Slicers(**selections)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=tillbook.__doc__)
    subparsers = parser.add_subparsers(required=True)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    slice_kwargs = {
        "action": "append",
        "metavar": "COLUMN=VALUE",
        "help": "pick a value; repeatable",
    }
    years_kwargs = {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the report's calendar",
    }

    def add_command(name: str, handler: Callable, summary: str) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_arg = add_command(
        "refresh", _refresh, "build the four marts and export a dated CSV snapshot"
    )
    add_arg(
        "--source",
        help=f"{_SOURCE_HELP} (default: the database named by the DB_ variables)",
    )
    add_arg(
        "--output", default=EXPORT_FOLDER, help="snapshot folder (default: %(default)s)"
    )
    add_arg(
        "--run-date",
        **date_kwargs,
        default=date.today(),
        help="date in the file names (default: today)",
    )
    add_arg(
        "--recency-date",
        **date_kwargs,
        default=RECENCY_DATE,
        help="default: %(default)s",
    )

    add_arg = add_command(
        "extract", _extract, "land the database named by the DB_ variables as Parquet"
    )
    add_arg("--output", required=True, help="folder to use as --source afterwards")
    add_arg(
        "--connections",
        type=int,
        default=8,
        help="connections at once (default: %(default)s)",
    )

    add_arg = add_command(
        "import", _import, "check a CSV snapshot and store it as typed tables"
    )
    add_arg(
        "--snapshots",
        default=EXPORT_FOLDER,
        help="snapshot folder (default: %(default)s)",
    )
    add_arg("--output", required=True, help="folder for the four tables")
    add_arg("--run-date", **date_kwargs, help="default: the latest complete snapshot")

    add_arg = add_command(
        "report", _report, "write every visual of the report from a CSV snapshot"
    )
    add_arg(
        "--snapshots",
        default=EXPORT_FOLDER,
        help="snapshot folder (default: %(default)s)",
    )
    add_arg("--output", required=True, help="folder for the visuals' datasets")
    add_arg("--run-date", **date_kwargs, help="default: the latest complete snapshot")
    add_arg("--slice", **slice_kwargs)
    add_arg("--years", **years_kwargs)

    add_command("list", _list, "list the jobs that the run command knows")

    add_arg = add_command("run", _run, "run one job and show the start of its result")
    add_arg("job")
    add_arg(
        "--source",
        required=True,
        help=f"{_SOURCE_HELP}; report jobs also take imported marts",
    )
    add_arg("--output", help="folder to keep the job's results in")
    add_arg("--slice", **slice_kwargs)
    add_arg("--years", **years_kwargs)
    add_arg(
        "--run-date", **date_kwargs, help="the date of the snapshot that the job writes"
    )
    add_arg("--as-of", **date_kwargs, help="the day from which recency is counted")
    add_arg("--rows", type=int, default=20, help="rows to show (default: %(default)s)")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(tillbook.__name__).setLevel(logging.INFO)
    try:
        options.action(options)
    except (UsageError, SlicerError, SnapshotError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
