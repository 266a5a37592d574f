"""Start, monitor and restart jobs."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from millrace.checkpoint import CheckpointMetadataStore
from millrace.errors import InvalidJob
from millrace.operators import apply_steps
from millrace.plans.job import AVAILABLE_NOW, Job
from millrace.sinks import ConsoleSink, FileSink
from millrace.sinks.base import APPEND
from millrace.sources import HistoryJoin, ReadContext
from millrace.storage import CHECKPOINT_DIR_SETTING, warn_unless_shared
from millrace.streaming.batches import Batch, batch_writer, callback_registration_lock
from millrace.streaming.listeners import EventRecorder
from millrace.streaming.session import create_job_session

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 1

Result = TypeVar("Result")


@dataclass(frozen=True)
class JobRun:
    """A single run of a job. `schema` describes the rows written to its sink.

    When used as a context manager, it stops the job on exit.
    """

    query: StreamingQuery
    schema: StructType
    recorder: EventRecorder | None

    def __enter__(self) -> JobRun:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all available input, and any windows it closes, have been written."""
        # The first call can return after a poll that started before the latest input arrived.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop the query if it is active, and wait for listeners to record its termination."""
        self.query.stop()
        if self.recorder:
            self.recorder.finish()

    def finished_a_batch(self) -> bool:
        return any(progress.numInputRows for progress in self.query.recentProgress)


def get_checkpoint_location(spark: SparkSession, job: Job) -> str:
    """Return the job's checkpoint directory, which is stable across restarts."""
    if job.checkpoint:
        return job.checkpoint
    checkpoint_root = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if not checkpoint_root:
        raise InvalidJob(
            f"{job.name} needs a checkpoint place, or set {CHECKPOINT_DIR_SETTING}"
        )
    return f"{checkpoint_root}/{job.name}"


def _writer(
    session: SparkSession, job: Job, checkpoint: str
) -> tuple[DataStreamWriter, StructType]:
    """Connect the job's source, steps and sink, and return the stream writer and output schema."""
    context = ReadContext(
        session, CheckpointMetadataStore.in_checkpoint(session, checkpoint)
    )
    if not isinstance(job.source, HistoryJoin):
        output_df = job.rows(context)
        return job.sink.stream_writer(output_df, context.pins), output_df.schema

    history = job.source.tables(context, f"{checkpoint}/history")
    schema = apply_steps(history.no_rows(), job.steps).schema

    def join_and_write(batch_df: DataFrame, batch: Batch) -> None:
        with history.adding(batch_df, batch) as joined_df:
            job.sink.write_batch(
                apply_steps(joined_df, job.steps), replace(batch, from_tables=True)
            )

    return batch_writer(history.arrivals, context.pins, join_and_write), schema


def _with_output_mode_fallback(job: Job, action: Callable[[str], Result]) -> Result:
    """Call `action` with the job's output mode.

    If the mode is unsupported, console sinks fall back to append, since they persist nothing.
    """
    try:
        return action(job.output_mode)
    except AnalysisException:
        if job.output_mode == APPEND or not isinstance(job.sink, ConsoleSink):
            raise
    log.warning(
        "%s has no %s result, so its new rows are shown", job.name, job.output_mode
    )
    return action(APPEND)


def start_job(spark: SparkSession, job: Job) -> JobRun:
    """Start the job, or resume it from its checkpoint, without blocking."""
    checkpoint = get_checkpoint_location(spark, job)
    warn_unless_shared(spark, checkpoint)
    session = create_job_session(spark, job.settings, checkpoint)
    writer, schema = _writer(session, job, checkpoint)
    writer = writer.queryName(job.name).option("checkpointLocation", checkpoint)
    if job.trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif job.trigger:
        writer = writer.trigger(processingTime=job.trigger)

    recorder = None
    if job.listeners:
        recorder = EventRecorder(session, job.name, job.listeners, checkpoint)
        with callback_registration_lock:
            session.streams.addListener(recorder)
    query = _with_output_mode_fallback(
        job, lambda mode: writer.outputMode(mode).start()
    )
    return JobRun(query, schema, recorder)


def run_job(
    spark: SparkSession, job: Job, stop_event: threading.Event | None = None
) -> JobRun:
    """Run the job until it terminates or `stop_event` is set, and return its last run.

    A failed run is recorded by the listeners and restarted according to `job.restarts`. The error
    is re-raised once the restart attempts are exhausted.
    """
    stop_event = stop_event or threading.Event()
    failures = 0
    while True:
        run = start_job(spark, job)
        try:
            with run:
                while not (
                    run.query.awaitTermination(POLL_INTERVAL_SECONDS)
                    or stop_event.is_set()
                ):
                    pass
            return run
        except StreamingQueryException as error:
            failures = 1 if run.finished_a_batch() else failures + 1
            if failures > job.restarts.attempts:
                raise
            delay = job.restarts.wait_before(failures)
            log.warning("%s failed and restarts in %.0f s: %s", job.name, delay, error)
            if stop_event.wait(delay):
                raise


def run_jobs(
    spark: SparkSession, jobs: Sequence[Job], stop_event: threading.Event | None = None
) -> list[JobRun]:
    """Run jobs concurrently. A failure does not stop other jobs and is raised after they finish."""
    if len({get_checkpoint_location(spark, job) for job in jobs}) != len(jobs):
        raise InvalidJob("jobs that run side by side cannot share a checkpoint")
    stop_event = stop_event or threading.Event()
    with ThreadPoolExecutor(max(1, len(jobs)), "job") as pool:
        try:
            futures = {
                pool.submit(
                    inheritable_thread_target(spark)(run_job), spark, job, stop_event
                ): job
                for job in jobs
            }
            for future in as_completed(futures):
                if future.exception() and not all(other.done() for other in futures):
                    log.error(
                        "%s failed; the others go on: %s",
                        futures[future].name,
                        future.exception(),
                    )
        except BaseException:
            stop_event.set()
            raise
    return [future.result() for future in futures]


def backfill(spark: SparkSession, job: Job, load_id: str = "history") -> None:
    """Run the job over all available source data as a single static batch.

    No checkpoint or state is kept. Writes to file and table sinks are idempotent per `load_id`, so
    they are safe to rerun.
    """
    if isinstance(job.sink, FileSink) and not job.sink.takes_static_batches:
        raise InvalidJob(
            f"the folder {job.sink.path} must be shared to take history as well"
        )
    session = create_job_session(spark, job.settings)
    output_df = job.rows(
        ReadContext(session, CheckpointMetadataStore(session), streaming=False)
    )
    job.sink.write_batch(output_df, Batch(f"{job.name}-{load_id}", 0, from_tables=True))


def output_schema(spark: SparkSession, job: Job) -> StructType:
    """Return the job's output schema without starting a query or writing data."""
    session = create_job_session(spark, job.settings)
    return job.rows(
        ReadContext(session, CheckpointMetadataStore(session), streaming=False)
    ).schema


def _check_stream(rows: DataFrame, output_mode: str) -> None:
    """Run Spark's unsupported-operation checks for stream startup, which PySpark does not expose."""
    catalyst = rows.sparkSession._jvm.org.apache.spark.sql.catalyst
    mode = catalyst.streaming.InternalOutputModes.apply(output_mode)
    plan = rows._jdf.queryExecution().analyzed()
    catalyst.analysis.UnsupportedOperationChecker.checkForStreaming(plan, mode)


def check_job(spark: SparkSession, job: Job) -> StructType:
    """Validate the job's query plan as on its first run, and return the output schema.

    Nothing is started or written, and neither the sink nor the checkpoint is accessed.
    """
    session = create_job_session(spark, job.settings)
    context = ReadContext(session, CheckpointMetadataStore(session), only_checked=True)
    if isinstance(job.source, HistoryJoin):
        history = job.source.tables(context, folder="")
        stream_df = history.arrivals
        output_df = apply_steps(history.no_rows(), job.steps)
    else:
        stream_df = output_df = job.rows(context)
    _with_output_mode_fallback(job, partial(_check_stream, stream_df))
    return output_df.schema
