"""Command-line interface: ``python -m tillwork JOB SOURCE [options]``. Options are derived from job signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

import tillwork
from tillwork.plans import (
    analysis,
    changes,
    cleanup,
    discounts,
    estimates,
    intake,
    inventory,
    loading,
    nightly,
    predictions,
    pricing,
    quality,
    reports,
    standardize,
)
from tillwork.session import build_session
from tillwork.sources.formats import FORMATS, TEXT_FORMATS, write_rows
from tillwork.sources.store import (
    MissingTableError,
    MissingVersionError,
    UsedTargetError,
)
from tillwork.sources.tables import ConstraintError, SchemaMismatchError
from tillwork.streaming import catalog, orders, revenue
from tillwork.streaming import quality as monitoring
from tillwork.streaming.runner import Pace

_JOB_MODULES = (
    loading,
    reports,
    analysis,
    estimates,
    intake,
    cleanup,
    standardize,
    discounts,
    predictions,
    pricing,
    quality,
    inventory,
    nightly,
    changes,
    orders,
    revenue,
    catalog,
    monitoring,
)
_TIME_PARSERS = {
    date | None: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
}
_SPECIAL_OPTIONS = {
    "target": {"help": "the store to publish to, which may be the source"},
    "file_format": {"choices": TEXT_FORMATS},
    "order_ids": {
        "type": int,
        "metavar": "ID",
        "help": "discount this one order instead of the requested ones",
    },
    "since": {
        "type": int,
        "metavar": "VERSION",
        "help": "default: the one before --until",
    },
    "until": {"type": int, "metavar": "VERSION", "help": "default: the latest"},
    "checks": {"nargs": "+", "help": "names or categories of checks"},
    "months": {
        "nargs": "+",
        "type": lambda month: None if month == "undated" else month,
        "help": "yyyy-MM or undated",
    },
}


@dataclass(frozen=True)
class Request:
    """A job with its keyword arguments and output settings."""

    job: Callable[..., DataFrame]
    options: dict[str, object]
    show: int = 20
    output: str | None = None
    output_format: str = "csv"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function that takes ``spark`` first and returns a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def parse(argv: Sequence[str] | None = None) -> Request:
    """Parse command-line arguments into a `Request`."""
    parser = argparse.ArgumentParser(prog="tillwork", description=tillwork.__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        output_group = subparser.add_argument_group("the result")
        output_group.add_argument(
            "--show", type=int, default=Request.show, help="how many rows to print"
        )
        output_group.add_argument(
            "--output",
            metavar="FOLDER",
            help="write all rows into this new folder instead",
        )
        output_group.add_argument(
            "--output-format", choices=FORMATS, default=Request.output_format
        )

    options = vars(parser.parse_args(argv))
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    request_kwargs = {
        name: options.pop(name) for name in ("job", "show", "output", "output_format")
    }
    return Request(options=options, **request_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print or write its result."""
    request = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tillwork.__name__).setLevel(logging.INFO)
    try:
        result = request.job(build_session(), **request.options)
    except (
        ConstraintError,
        MissingTableError,
        MissingVersionError,
        SchemaMismatchError,
        UsedTargetError,
    ) as error:
        raise SystemExit(f"tillwork: {error}") from error
    if request.output:
        write_rows(result, request.output, request.output_format)
    else:
        result.show(request.show, truncate=60)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_session = next(iter(signature.parameters), None) == "spark"
    return (
        takes_session
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    if default is parameter.empty:
        if name != "spark":
            parser.add_argument(name)
    elif name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, default=default.files_per_batch
        )
        parser.add_argument(
            "--every",
            help="keep running and look for new files this often, such as '1 minute'",
        )
    elif name in _SPECIAL_OPTIONS:
        parser.add_argument(flag, default=default, **_SPECIAL_OPTIONS[name])
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation in _TIME_PARSERS:
        parser.add_argument(
            flag, type=_TIME_PARSERS[parameter.annotation], help="in ISO format, UTC"
        )
    elif parameter.annotation in (int, float):
        parser.add_argument(
            flag,
            type=parameter.annotation,
            default=default,
            help="default: %(default)s",
        )
