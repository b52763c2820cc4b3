"""Command-line interface with one subcommand per job and one flag per keyword-only parameter."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from signalbox.catalog import CONTINUOUS_JOBS, JOBS
from signalbox.run import Run
from signalbox.session import build_session, scratch_scope
from signalbox.sources.stored import BatchTable
from signalbox.sources.tables import Sources

USUAL_INTERVAL = "10 seconds"


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job in ``jobs``."""
    parser = argparse.ArgumentParser(prog="signalbox", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    kv_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
    parser.add_argument(
        "--data", metavar="FOLDER", help="folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--source", metavar="TABLE=LOCATION", help="place of one input", **kv_kwargs
    )
    parser.add_argument(
        "--read-option", metavar="NAME=VALUE", help="Spark reader option", **kv_kwargs
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=_accepts_run(job), help="for the tables"
    )
    if _accepts_run(job):
        parser.add_argument(
            "--checkpoint", metavar="FOLDER", help="default: OUTPUT/checkpoint"
        )
        parser.set_defaults(every=None)
    if job in CONTINUOUS_JOBS:
        help_text = f"keep running; without a value, every {USUAL_INTERVAL}"
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            nargs="?",
            const=USUAL_INTERVAL,
            help=help_text,
        )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )

    hints = typing.get_type_hints(job)
    for option in _get_job_options(job):
        arg_type = (typing.get_args(hints[option.name]) or [hints[option.name]])[0]
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        if option.default is option.empty:
            kwargs["required"] = True
        else:
            kwargs.update(default=option.default, help="default: %(default)s")
        parser.add_argument(f"--{option.name.replace('_', '-')}", **kwargs)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _accepts_run(job: Callable) -> bool:
    return "run" in inspect.signature(job).parameters


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _run_job(
    spark: SparkSession, job: Callable, given: argparse.Namespace
) -> DataFrame | None:
    sources = Sources(given.data, dict(given.source), dict(given.read_option))
    options = {
        option.name: getattr(given, option.name) for option in _get_job_options(job)
    }
    if _accepts_run(job):
        checkpoint = given.checkpoint or f"{given.output}/checkpoint"
        return job(
            spark, sources, Run(spark, given.output, checkpoint, given.every), **options
        )
    result = job(spark, sources, **options)
    return (
        BatchTable(spark, f"{given.output}/{given.job}").add(result)
        if given.output
        else result
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    args = build_parser(jobs).parse_args(argv)
    spark = build_session(f"signalbox {args.job}")
    with scratch_scope(spark):
        result = _run_job(spark, jobs[args.job], args)
        if result is not None and args.show:
            result.show(args.show, truncate=False)
