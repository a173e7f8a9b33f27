"""Command-line interface: ``python -m stayrisk <job> <data_dir> [options]``."""

import argparse
import inspect
import sys
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stayrisk.operators.checks import CheckWarning
from stayrisk.plans import (
    cohort,
    evaluation,
    explanation,
    exploration,
    fairness,
    features,
    fitting,
    ingestion,
    preparation,
    run_explanation,
    run_service,
    run_validation,
    sampling,
    serving,
    training,
)
from stayrisk.runtime import checkpoint
from stayrisk.session import build_session
from stayrisk.streaming import jobs as streams

type Jobs = dict[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    ingestion,
    cohort,
    features,
    exploration,
    sampling,
    preparation,
    fitting,
    training,
    evaluation,
    fairness,
    serving,
    explanation,
    run_validation,
    run_service,
    run_explanation,
    streams,
)


def get_jobs() -> Jobs:
    """Return the public functions of the job modules, keyed by command name."""
    return {
        name.replace("_", "-"): job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the hospital encounter jobs."""
    parser = argparse.ArgumentParser(
        prog="stayrisk", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or get_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        for param in _get_job_parameters(job):
            flag = "--" + param.name.replace("_", "-")
            if isinstance(param.default, bool):
                subparser.add_argument(flag, action="store_true")
            else:
                arg_type = str if param.default is None else type(param.default)
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=param.default,
                    help="(default: %(default)s)",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> int:
    """Run one job. Return exit status 1 if the result contains a failed check or the job emits a ``CheckWarning``."""
    args = build_parser(jobs).parse_args(argv)
    spark = build_session()
    options = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    with warnings.catch_warnings(record=True) as caught_warnings:
        warnings.simplefilter("always", CheckWarning)
        result_df = args.job(spark, args.data_dir, **options)
    has_check_results = "passed" in result_df.columns
    if args.save_result:
        result_df.write.parquet(args.save_result)
        result_df = spark.read.parquet(args.save_result)
    elif has_check_results:
        result_df = checkpoint(result_df)
    result_df.show(args.show, truncate=40)
    for warning in caught_warnings:
        print(f"warning: {warning.message}", file=sys.stderr)
    has_check_warning = any(
        warning.category is CheckWarning for warning in caught_warnings
    )
    return int(
        has_check_warning
        or (has_check_results and not result_df.where("NOT passed").isEmpty())
    )
