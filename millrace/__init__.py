"""Declarative streaming ETL on PySpark: a source, an ordered list of steps, and a sink."""

from millrace.errors import InvalidJob
from millrace.plans.description import describe_job, load_job
from millrace.plans.job import AVAILABLE_NOW, Job, Restarts
from millrace.streaming.listeners import MetricsFile, MetricsTopic
from millrace.streaming.runner import (
    JobRun,
    backfill,
    check_job,
    output_schema,
    run_job,
    run_jobs,
    start_job,
)

__all__ = [
    "AVAILABLE_NOW",
    "InvalidJob",
    "Job",
    "JobRun",
    "MetricsFile",
    "MetricsTopic",
    "Restarts",
    "backfill",
    "check_job",
    "describe_job",
    "load_job",
    "output_schema",
    "run_job",
    "run_jobs",
    "start_job",
]
