"""Run any job from the command line. A job's keyword-only parameters are exposed as CLI options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from monthwise.registry import discover_jobs
from monthwise.session import build_session
from monthwise.storage.tables import save_table

_TIME_FORMATS = {date: "YYYY-MM-DD", datetime: "YYYY-MM-DDTHH:MM"}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    # A scheduled run that omits a date must fail rather than silently publish for the default date.
    required = option_type in _TIME_FORMATS and parameter.default is not None
    parser.add_argument(
        flag,
        type=option_type.fromisoformat if option_type in _TIME_FORMATS else option_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        metavar=_TIME_FORMATS.get(option_type),
        default=parameter.default,
        required=required,
    )


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="monthwise", description="Monthly indicators on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="where the input is: normally a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output-dir",
            help="folder to save tables in; without it, the result is only shown",
        )
        for option in _get_job_options(job):
            if option.name != "output_dir":
                _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job = discover_jobs()[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(build_session(f"monthwise {args.job}"), args.source, **options)
    if args.output_dir and "output_dir" not in options:
        result = save_table(result, args.output_dir, args.job)
    result.show(truncate=60)
