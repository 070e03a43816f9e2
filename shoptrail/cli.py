"""Run any job from the command line: ``python -m shoptrail <job> <data_dir> [options]``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame

from shoptrail.functions.times import MonthRange
from shoptrail.session import build_session

JOB_MODULES = (
    "loading",
    "dimensions",
    "updates",
    "upkeep",
    "views",
    "reports",
    "audits",
    "behaviour",
    "merchandising",
    "estimates",
    "networks",
    "predictions",
    "streams",
)

# Argument parsers for types that can't be constructed directly from a string.
_PARSERS: dict[Any, Callable[[str], Any]] = {
    date: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    MonthRange: lambda text: MonthRange(*text.split(":")),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions in ``shoptrail.queries``, keyed by name."""
    modules = (
        importlib.import_module(f"shoptrail.queries.{name}") for name in JOB_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand per job and an option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--output", help="new folder for the result; printed if left out"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_type_parser(parameter.annotation),
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result as Parquet or print its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(50, truncate=60)


def _get_type_parser(annotation: Any) -> Callable[[str], Any]:
    if isinstance(annotation, UnionType):
        (annotation,) = (
            type_arg for type_arg in get_args(annotation) if type_arg is not NoneType
        )
    return _PARSERS.get(annotation, annotation)
