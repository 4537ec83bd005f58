"""Run any job from the command line: ``python -m staywise JOB DATA [options]``.

A job is a public function in a job module that takes ``spark`` and ``data``. CLI options are generated from
its remaining parameters and help text from its docstring, which keeps the CLI in sync with the code.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from staywise.operators.targeting import Economics
from staywise.plans import (
    benchmark,
    champion,
    classifiers,
    customers,
    evaluation,
    explanation,
    governance,
    preparation,
    report,
    scoring,
    selection,
    subscribers,
    targeting,
    training,
    usage,
)
from staywise.session import build_session
from staywise.sources.output import JobOutput
from staywise.streaming import features, monitoring, requests

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    subscribers,
    usage,
    customers,
    preparation,
    training,
    classifiers,
    selection,
    benchmark,
    champion,
    evaluation,
    explanation,
    targeting,
    scoring,
    report,
    governance,
    features,
    requests,
    monitoring,
)
_ARGUMENT_PARSERS = {str: str, int: int, float: float, dt.date: dt.date.fromisoformat}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return all jobs by name, in pipeline order: features, training, evaluation, decisions, streaming."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(_get_parameters(member))[:2] == ["spark", "data"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, program: str = "staywise"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on Spark and print the top of its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data",
            help="a folder of input tables, or the Parquet or CSV path of the only one",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="where the job's tables and reports are written",
        )
        for parameter in _get_parameters(job).values():
            if parameter.name not in ("spark", "data", "output"):
                _add_options(subparser, parameter)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, write its result if the job does not handle output itself, and print the first rows."""
    options = vars(args).copy()
    job = options.pop("job")
    num_rows = options.pop("show")
    if "economics" in _get_parameters(job):
        options["economics"] = Economics(
            **{name: options.pop(name) for name in asdict(Economics())}
        )
    output_dir = None if "output" in _get_parameters(job) else options.pop("output")
    result_df = job(spark, **options)
    if output_dir:
        result_df = JobOutput(spark, output_dir, job.__name__).write(
            job.__name__, result_df
        )
    result_df.show(num_rows, truncate=40)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse command-line arguments and run the job in its own Spark session."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staywise").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _get_parameters(job: Job) -> Mapping[str, inspect.Parameter]:
    return inspect.signature(job, eval_str=True).parameters


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the CLI options for a job parameter. Unsupported types, such as a custom estimator, are skipped."""

    def add_option(name: str, default: Any, **kwargs: Any) -> None:
        required = default is inspect.Parameter.empty
        hint = None if required or default is None else "default: %(default)s"
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=default,
            help=hint,
            **kwargs,
        )

    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is Economics:
        for name, default in asdict(parameter.default).items():
            add_option(name, default, type=float)
    elif param_type is bool:
        add_option(parameter.name, parameter.default, action="store_true")
    elif param_type in _ARGUMENT_PARSERS:
        add_option(
            parameter.name, parameter.default, type=_ARGUMENT_PARSERS[param_type]
        )
    elif (
        get_origin(param_type) is Sequence
        and get_args(param_type)[0] in _ARGUMENT_PARSERS
    ):
        add_option(
            parameter.name,
            parameter.default,
            type=_ARGUMENT_PARSERS[get_args(param_type)[0]],
            nargs="+",
        )
    elif get_origin(param_type) is Mapping:
        add_option(parameter.name, parameter.default, type=json.loads, metavar="JSON")
