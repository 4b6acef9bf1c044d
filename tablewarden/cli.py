"""Command-line interface with one subcommand per entry point and arguments derived from its signature."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tablewarden.plans import operations
from tablewarden.plans.backups import queries as backups
from tablewarden.plans.customers import queries as customers
from tablewarden.plans.library import queries as library
from tablewarden.plans.retail import queries as retail
from tablewarden.plans.server import queries as server
from tablewarden.plans.trips import queries as trips
from tablewarden.runtime.scratch import Scratch
from tablewarden.runtime.session import build_session
from tablewarden.streaming import queries as streams

QUERY_MODULES = (customers, library, retail, backups, trips, server, streams)
JOB_MODULES = (operations, *QUERY_MODULES)
PERIOD_UNITS = {"m": "minutes", "h": "hours", "d": "days"}


def discover_entry_points(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def period(text: str) -> timedelta:
    """Parse a duration such as ``90m``, ``26h`` or ``3d``."""
    if not (match := re.fullmatch("([0-9]+)([mhd])", text)):
        raise ValueError(text)
    return timedelta(**{PERIOD_UNITS[match[2]]: int(match[1])})


def pairs(text: str) -> dict[str, str]:
    """A mapping such as ``books=book_id,loans=loan_id``."""
    return dict(pair.split("=") for pair in text.split(","))


CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: period,
    Mapping[str, str]: pairs,
}


def _get_argument_options(annotation: Any) -> dict | None:
    """Return the argparse options for a type annotation, or None if the CLI does not support the type."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"type": CONVERTERS[get_args(annotation)[0]], "nargs": "+"}
    return {"type": CONVERTERS[annotation]} if annotation in CONVERTERS else None


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser whose parsed namespace holds the selected ``job`` and its arguments."""
    parser = argparse.ArgumentParser(
        prog="tablewarden", description="Run one job and show its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_entry_points(*modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = _get_argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            elif options:
                flag = f"--{parameter.name.replace('_', '-')}"
                help_text = (
                    f"default: {parameter.default}" if parameter.default else None
                )
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **options
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: 20",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the whole result to a new Parquet folder",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job from ``modules`` and print the first rows of its result. Exits non-zero on failure."""
    args = vars(build_parser(modules).parse_args(argv))
    job = args.pop("job")
    num_rows = args.pop("show")
    save_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablewarden").setLevel(logging.INFO)
    spark = build_session(f"tablewarden {job.__name__}")
    with Scratch(spark):
        result_df = job(spark, **args)
        if save_path:
            result_df.write.parquet(save_path)
            result_df = spark.read.parquet(save_path)
        result_df.show(num_rows, truncate=False)
