"""Command-line job runner. Each job's keyword-only parameters are exposed as CLI options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from forecourt import streaming
from forecourt.plans import (
    cleaning,
    crawl,
    evaluation,
    features,
    matching,
    models,
    reports,
    store,
    valuations,
)
from forecourt.session import build_session
from forecourt.sources import files
from forecourt.sources.parquet import write_table

_JOB_MODULES = (
    crawl,
    cleaning,
    matching,
    features,
    models,
    evaluation,
    store,
    reports,
    valuations,
    streaming,
)
Jobs = Mapping[str, Callable[..., DataFrame]]
JOBS: Jobs = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def iso_date(text: str) -> date:
    """Parse an ISO date such as 2025-12-31."""
    return date.fromisoformat(text)


def iso_time(text: str) -> datetime:
    """Parse an ISO local timestamp such as 2025-12-31T08:00."""
    return datetime.fromisoformat(text)


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: iso_date,
    datetime: iso_time,
}


def _get_argument_kwargs(annotation: object) -> dict | None:
    """Return `add_argument` kwargs for a type annotation, or None if the CLI does not support the type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_kwargs(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Sequence:
        return _get_argument_kwargs(type_args[0]) | {"nargs": "*"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return (
        {"type": _ARGUMENT_PARSERS[annotation]}
        if annotation in _ARGUMENT_PARSERS
        else None
    )


def build_parser(
    jobs: Jobs = JOBS, program: str = "forecourt"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables, or a store"
        )
        subparser.add_argument(
            "--out",
            help="folder for what the job saves, and for its rows as results/JOB",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY and (
                kwargs := _get_argument_kwargs(parameter.annotation)
            ):
                kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **kwargs
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "forecourt"
) -> None:
    """Run the selected job, write its result if an output directory is set, and print a preview."""
    parser = build_parser(jobs, program)
    options = vars(parser.parse_args(argv))
    name, data_dir, out_dir, master, n_rows = (
        options.pop(key) for key in ("job", "data", "out", "master", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)

    spark = build_session(master)
    if not files.exists(spark, data_dir):
        parser.error(f"there is no data folder {data_dir}")
    if "out_dir" in inspect.signature(jobs[name]).parameters:
        options["out_dir"] = out_dir
    result_df = jobs[name](spark, data_dir, **options)
    if out_dir:
        result_df = write_table(result_df, f"{out_dir}/results/{name}")
    result_df.show(n_rows, truncate=40)
