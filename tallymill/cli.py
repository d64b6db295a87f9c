"""Command-line interface. Run ``python -m tallymill <job> ...``, or pass the same arguments via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tallymill.jobs import JOBS
from tallymill.session import build_session


def _add_job(subparsers: argparse._SubParsersAction, name: str, job: Callable) -> None:
    """Register a job as a subcommand, with one option for each parameter after the Spark session."""
    help_text = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=help_text.splitlines()[0], description=help_text
    )
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        value_type = {"int": int, "float": float}.get(
            parameter.annotation.split()[0], str
        )
        if parameter.annotation == "bool":
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=value_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=value_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable] = JOBS,
) -> None:
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Data jobs for Apache Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many cores of this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job(subparsers, name, job)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    cores = options.pop("cores")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job(spark or build_session(cores), **options)
