"""Command-line interface to validate, run or backfill jobs from config files."""

from __future__ import annotations

import argparse
import logging
import signal
import sys
import threading
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import SparkSession

from millrace.errors import InvalidJob
from millrace.plans.description import load_job
from millrace.plans.job import AVAILABLE_NOW, Job
from millrace.streaming.runner import backfill, check_job, run_jobs

JOB_FAILED, JOB_REFUSED = 1, 2
STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def _parse_parameter(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _check(spark: SparkSession, jobs: Sequence[Job], _: argparse.Namespace) -> None:
    for job in jobs:
        print(f"{job.name} writes {check_job(spark, job).simpleString()}")


def _run(spark: SparkSession, jobs: Sequence[Job], args: argparse.Namespace) -> None:
    if args.once:
        jobs = [replace(job, trigger=AVAILABLE_NOW) for job in jobs]
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in STOP_SIGNALS
    }
    try:
        run_jobs(spark, jobs, stop_event)
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _backfill(
    spark: SparkSession, jobs: Sequence[Job], args: argparse.Namespace
) -> None:
    for job in jobs:
        backfill(spark, job, args.load)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Declarative streaming ETL."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "descriptions", nargs="+", metavar="FILE", help="a job description"
        )
        subparser.add_argument(
            "--set",
            dest="parameters",
            action="append",
            default=[],
            type=_parse_parameter,
            metavar="NAME=VALUE",
            help="the value of a ${NAME} placeholder",
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("check", _check, "check jobs and print their columns, writing nothing")
    run_parser = add_command("run", _run, "run jobs side by side, until interrupted")
    run_parser.add_argument(
        "--once", action="store_true", help="stop when the waiting input is done"
    )
    backfill_parser = add_command(
        "backfill", _backfill, "load all present input as one static batch"
    )
    backfill_parser.add_argument(
        "--load", default="history", help="a name under which it loads only once"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a job failed, or 2 if one failed validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        jobs = [load_job(path, dict(args.parameters)) for path in args.descriptions]
        args.action(SparkSession.builder.getOrCreate(), jobs, args)
    except (InvalidJob, AnalysisException, FileNotFoundError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return JOB_REFUSED
    except StreamingQueryException as error:
        print(f"failed: {error}", file=sys.stderr)
        return JOB_FAILED
    return 0
