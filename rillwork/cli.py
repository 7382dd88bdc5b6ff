"""Run any job from the command line."""

import argparse
import inspect
import re
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from rillwork import Run, jobs

_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def span(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``30s``, ``10m``, ``1h`` or ``2d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is no length of time such as 30s or 10m"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rillwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_run_options(subparser)
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    source = options.pop("source")
    rows_to_show = options.pop("show")
    run_keys = [field.name for field in fields(Run) if field.name in options]
    try:
        run = Run(**{key: options.pop(key) for key in run_keys})
    except ValueError as exc:
        parser.error(str(exc))
    spark = SparkSession.builder.appName(f"rillwork {name}").getOrCreate()
    result = getattr(jobs, name)(spark, source, run, **options)
    if rows_to_show:
        result.show(rows_to_show)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--source", required=True, help="folder of the input tables")
    add("--output", required=True, help="folder for the job's outputs")
    add("--checkpoint", required=True, help="folder for saved progress and state")
    add("--every", type=span, help="keep running, and look for input at this interval")
    add(
        "--end-of-input", action="store_true", help="emit what is still open or waiting"
    )
    add(
        "--as-batch", action="store_true", help="read the input once, without streaming"
    )
    add("--files-per-batch", type=int, help="the most input files in one micro-batch")
    add(
        "--allow-disorder",
        action="store_true",
        help="accept batches out of arrival order",
    )
    add("--show", type=int, default=0, metavar="N", help="print N rows of the result")


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only job parameter that can be parsed from a string."""
    converters = {timedelta: span, datetime: moment, int: int, str: str}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        param_types = [type(parameter.default), *typing.get_args(parameter.annotation)]
        if bool in param_types:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif tuple in param_types:
            parser.add_argument(flag, nargs="+", **kwargs)
        elif converter := next(
            (converters[t] for t in converters if t in param_types), None
        ):
            parser.add_argument(flag, type=converter, **kwargs)
