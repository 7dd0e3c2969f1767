"""The command line: `python -m bidyard JOB --data-dir IN --output-dir OUT`.

Every job in `bidyard.plans` is a subcommand, and its parameters are its options.
"""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from bidyard.errors import JobError
from bidyard.plans import (
    auction_reports,
    call_log,
    incremental,
    installation,
    live,
    loading,
    market_reports,
    predictions,
    procedures,
    site_selection,
    upkeep,
)
from bidyard.session import build_session
from bidyard.sources.store import TableStore
from bidyard.sources.tables import Folders

Job = Callable[..., DataFrame]

JOB_MODULES = (
    installation,
    procedures,
    call_log,
    auction_reports,
    site_selection,
    market_reports,
    predictions,
    loading,
    incremental,
    live,
    upkeep,
)

PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in `modules` that take a `spark` parameter, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(member).parameters
    }


def build_parser(modules: Sequence[ModuleType] = JOB_MODULES) -> ArgumentParser:
    parser = ArgumentParser(
        prog="bidyard", description="Runs one of the following jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        parameters = _get_job_parameters(job)
        type_hints = get_type_hints(job)
        for parameter, default in parameters.items():
            _add_option(subparser, parameter, type_hints[parameter], default)
        if "output_dir" not in parameters:
            subparser.add_argument(
                "--output-dir", help="store the result there, under the job's name"
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has chosen one"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    args = build_parser(modules).parse_args(argv)
    try:
        result_df = _run_command(build_session(args.master), args)
    except JobError as error:
        print(f"bidyard: {error}", file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show, truncate=False)
    return 0


def _run_command(spark: SparkSession, args: Namespace) -> DataFrame:
    job = args.job
    job_kwargs = {
        name: _value(args, name, default)
        for name, default in _get_job_parameters(job).items()
    }
    result_df = job(spark, **job_kwargs)
    if "output_dir" in job_kwargs or not args.output_dir:
        return result_df
    store = TableStore(spark, args.output_dir)
    store.publish(replace={args.name: result_df})
    return store.read(args.name)


def _get_job_parameters(job: Job) -> dict[str, Any]:
    """Map each job parameter other than `spark` to its default value."""
    return {
        name: param.default
        for name, param in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _add_option(
    parser: ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    """Add a CLI option for a parameter, or one option per field if it is a settings dataclass."""
    flag = f"--{name.replace('_', '-')}"
    if is_dataclass(default):
        for field, field_type in get_type_hints(type_hint).items():
            _add_option(parser, field, field_type, getattr(default, field))
    elif type_hint == Folders:
        parser.add_argument(
            flag,
            nargs="+",
            required=True,
            help="input folders; the first with a table provides it",
        )
    elif type_hint is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type = (
            get_args(type_hint)[0]
            if get_origin(type_hint) in (tuple, UnionType)
            else type_hint
        )
        # Python callers can use an auto-generated output directory, but CLI users would have no way to find it.
        required = default is inspect.Parameter.empty or name == "output_dir"
        parser.add_argument(
            flag,
            type=PARSERS.get(value_type, value_type),
            nargs="+" if get_origin(type_hint) is tuple else None,
            required=required,
            default=default,
            help=None if required or default is None else f"default: {default}",
        )


def _value(args: Namespace, name: str, default: Any) -> Any:
    if is_dataclass(default):
        return replace(
            default, **{field: getattr(args, field) for field in asdict(default)}
        )
    return getattr(args, name)
