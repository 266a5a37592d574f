"""Run jobs against an archive: a directory with a `<table>.parquet` file or directory per feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.tasks import SHUFFLE_PARTITIONS
from millrace.operators import Step
from millrace.options import Options, to_folder_address
from millrace.plans.job import AVAILABLE_NOW, Job
from millrace.replay import landing
from millrace.replay.deliveries import (
    Deliveries,
    assign_deliveries_by_offset,
    assign_deliveries_by_time,
)
from millrace.sinks import FileSink, Sink
from millrace.sources import FileSource, Source, TopicSource
from millrace.storage import Storage, scratch_folder
from millrace.streaming.runner import JobRun, run_job, start_job
from millrace.streaming.session import default_partitions, create_job_session

TOPIC_TABLE = "topic_records"
UTC_SETTINGS = {"spark.sql.session.timeZone": "UTC"}


class Replay:
    """A replay of an archive, with a new shared directory for its feeds, checkpoints and output.

    Jobs created here use UTC and stop after the available input, unless given another trigger.
    """

    def __init__(self, spark: SparkSession, archive_dir: str, name: str):
        self.spark = spark
        self.name = name
        self._archive = archive_dir
        self._folder = scratch_folder(spark, name)
        self._tables_read: set[str] = set()

    def place(self, name: str) -> str:
        """Return a path under this replay's scratch directory."""
        return f"{self._folder}/{name}"

    def service(self, name: str) -> str:
        """Return the address of a scratch directory that replaces a broker or search cluster."""
        return to_folder_address(self.place(name))

    def path_of(self, table: str) -> str:
        self._tables_read.add(table)
        return table_path(self._archive, table)

    def table(self, table: str) -> DataFrame:
        """Read an archived table so it can be staged as a feed."""
        path = self.path_of(table)
        return create_job_session(self.spark, self._settings()).read.parquet(path)

    def stream(self, table: str, options: Options | None = None) -> FileSource:
        """Return a streaming source that reads an archived table in place."""
        return FileSource(self.path_of(table), "parquet", options=options or {})

    @property
    def archived_broker(self) -> str:
        return to_folder_address(self.path_of(TOPIC_TABLE))

    def topic(
        self,
        name: str,
        keep_columns: Sequence[str] = (),
        options: Options | None = None,
    ) -> TopicSource:
        """Return a source that reads an archived topic in place from its earliest offsets."""
        subscription = {
            "subscribe": name,
            "startingOffsets": "earliest",
            **(options or {}),
        }
        return TopicSource(self.archived_broker, subscription, keep_columns)

    def folder_of(
        self,
        table: str,
        write_fn: Callable[[DataFrame, str], object] = landing.land_lines,
    ) -> str:
        """Write a table of archived lines as text files and return their directory."""
        write_fn(self.table(table), self.place(table))
        return self.place(table)

    def deliveries(
        self,
        table: str,
        cutoffs: Sequence[datetime],
        columns: Sequence[str] = ("*",),
        arrival_column: str = "landed_at",
        file_format: str = "parquet",
    ) -> Deliveries:
        """Select columns of an archived table and split its rows into deliveries by arrival time."""
        df = self.table(table).selectExpr(*columns, f"{arrival_column} AS _arrival")
        deliveries_df = assign_deliveries_by_time(df, "_arrival", cutoffs).drop(
            "_arrival"
        )
        return Deliveries.prepare(
            deliveries_df, len(cutoffs) + 1, self.place(table), file_format
        )

    def topic_deliveries(self, name: str, cutoffs: Sequence[datetime]) -> Deliveries:
        """Split an archived topic into deliveries with contiguous offset ranges."""
        df = self.table(TOPIC_TABLE)
        deliveries_df = assign_deliveries_by_offset(
            df.filter(df["topic"] == name), cutoffs
        )
        return Deliveries.prepare(deliveries_df, len(cutoffs) + 1, self.place(name))

    def _settings(self) -> dict[str, object]:
        """Return UTC settings, with shuffle partitions sized to the input unless already set."""
        if self.spark.conf.get(SHUFFLE_PARTITIONS, None):
            return UTC_SETTINGS
        storage = Storage(self.spark)
        input_bytes = sum(
            storage.size_in_bytes(table_path(self._archive, t))
            for t in self._tables_read
        )
        return UTC_SETTINGS | {
            SHUFFLE_PARTITIONS: default_partitions(self.spark, input_bytes)
        }

    def adopt(self, job: Job) -> Job:
        """Copy a job, applying this replay's checkpoint location and default trigger and settings."""
        return replace(
            job,
            checkpoint=self.place(f"checkpoints/{job.name}"),
            trigger=job.trigger or AVAILABLE_NOW,
            settings={**self._settings(), **job.settings},
        )

    def job(
        self,
        source: Source,
        steps: Sequence[Step] = (),
        sink: Sink | None = None,
        **job_kwargs,
    ) -> Job:
        """Create a job for this replay. By default it uses the replay's name and a Parquet sink."""
        name = job_kwargs.pop("name", self.name)
        sink = sink or FileSink(self.place(f"output/{name}"))
        return self.adopt(Job(name, source, sink, steps, **job_kwargs))

    def run(self, job: Job) -> DataFrame:
        """Run a job to completion and return the contents of its sink."""
        return job.sink.read(self.spark, run_job(self.spark, job).schema)

    def run_in_turn(self, jobs: Sequence[Job], *feeds: Deliveries) -> DataFrame:
        """Run the jobs sequentially, publishing every feed's next delivery before each job."""
        for delivery_id, job in enumerate(jobs):
            for feed in feeds:
                feed.deliver(delivery_id)
            run = run_job(self.spark, job)
        return jobs[-1].sink.read(self.spark, run.schema)

    def follow(self, job: Job, *feeds: Deliveries) -> JobRun:
        """Keep a job running, publishing each delivery once the previous one is processed."""
        polling_job = (
            replace(job, trigger=None) if job.trigger == AVAILABLE_NOW else job
        )
        with start_job(self.spark, polling_job) as run:
            for delivery_id in feeds[0].numbers:
                for feed in feeds:
                    feed.deliver(delivery_id)
                run.catch_up()
        return run


def table_path(archive_dir: str, table: str) -> str:
    return f"{archive_dir}/{table}.parquet"


def read_table(spark: SparkSession, archive_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(archive_dir, table))
