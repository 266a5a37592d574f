"""Listeners that record a job's start, progress and termination events.

Each event is a compact JSON object with `event` ('started', 'progress' or 'terminated'),
`eventNo` (starting at 1 in each run), `id`, `runId`, `name` and `timestamp`. Progress events also
include all other fields of Spark's progress report. The termination event includes `error`, which
is null on success.
"""

from __future__ import annotations

import itertools
import json
import logging
import queue
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.streaming import StreamingQueryListener

from millrace.options import Options
from millrace.sinks.topics import TopicSink
from millrace.storage import Storage

log = logging.getLogger(__name__)

STARTED = "started"
PROGRESS = "progress"
TERMINATED = "terminated"
SHUTDOWN_TIMEOUT_SECONDS = 300
RETRY_INTERVAL_SECONDS = 5
# Backoff delays for the final retries of a failing listener after the run has terminated.
FINAL_RETRY_DELAYS_SECONDS = (0.2, 1.0)

# Jobs in one process may share a metrics file, which does not support concurrent appends.
_append_lock = threading.Lock()


class Listener(ABC):
    """Base class for job event destinations."""

    @abstractmethod
    def record(self, spark: SparkSession, events: Sequence[str]) -> None:
        """Persist the events in order. They must be readable as soon as this method returns."""


@dataclass(frozen=True)
class MetricsFile(Listener):
    """Appends events to a JSON Lines file, preserving events from earlier runs.

    On file systems without append support, such as object stores, `path` is a directory of JSON
    Lines files instead. Spark reads both layouts the same way.
    """

    path: str

    def record(self, spark: SparkSession, events: Sequence[str]) -> None:
        storage = Storage(spark)
        lines = "".join(f"{event}\n" for event in events)
        if storage.can_append(self.path):
            with _append_lock:
                storage.append_text(self.path, lines)
        else:
            storage.create_text(
                f"{self.path}/{time.time_ns()}-{uuid.uuid4().hex}.json", lines
            )


@dataclass(frozen=True)
class MetricsTopic(Listener):
    """Publishes each event as a message without a key. See `TopicSink` for the fields."""

    servers: str
    topic: str
    options: Options = field(default_factory=dict)

    @property
    def sink(self) -> TopicSink:
        return TopicSink(self.servers, self.topic, self.options)

    def record(self, spark: SparkSession, events: Sequence[str]) -> None:
        single_row_df = spark.range(1, numPartitions=1)
        self.sink.publish(
            single_row_df.select(explode(lit(list(events))).alias("value"))
        )


class _Outbox:
    """Buffers undelivered events for one listener and persists them in `folder` between runs."""

    def __init__(self, spark: SparkSession, listener: Listener, folder: str):
        self._spark = spark
        self._listener = listener
        self._folder = folder
        self._storage = Storage(spark)
        file_names = self._storage.names_in(folder)
        self._saved = [
            f"{folder}/{name}" for name in file_names if name.endswith(".unsent")
        ]
        self.events: list[str] = []

    def deliver(self) -> None:
        """Deliver pending events, oldest first, stopping at the first failure."""
        try:
            while self._saved:
                path = self._saved[0]
                self._listener.record(
                    self._spark, self._storage.read_text(path).splitlines()
                )
                self._storage.move(path, f"{path.removesuffix('.unsent')}.sent")
                del self._saved[0]
            if self.events:
                self._listener.record(self._spark, self.events)
                self.events = []
        except Exception as error:
            log.warning(
                "%s failed, and its events wait: %s",
                type(self._listener).__name__,
                error,
            )

    def close(self) -> None:
        """Retry delivery, then persist any undelivered events for the job's next run."""
        for delay in FINAL_RETRY_DELAYS_SECONDS:
            if self.events:
                time.sleep(delay)
                self.deliver()
        if self.events:
            path = f"{self._folder}/{time.time_ns()}.unsent"
            self._storage.create_text(path, "\n".join(self.events))
            log.error(
                "%d events wait in %s for the job's next start", len(self.events), path
            )


class EventRecorder(StreamingQueryListener):
    """Dispatches the events of one run to its listeners.

    Events are written on a background thread, so a slow or failing listener cannot block or fail
    the job. Events queued in the meantime are written as a batch. Delivery to each listener is
    at-least-once: failed deliveries are retried, on the job's next run if necessary.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        listeners: Sequence[Listener],
        checkpoint: str,
    ):
        self._session, self._job_name = spark, job_name
        self._outboxes = [
            _Outbox(
                spark,
                listener,
                f"{checkpoint}/events/{index}-{type(listener).__name__}",
            )
            for index, listener in enumerate(listeners)
        ]
        self._numbers = itertools.count(1)
        self._events: queue.SimpleQueue[dict] = queue.SimpleQueue()
        self._writer = threading.Thread(
            target=self._write, name=f"events-{job_name}", daemon=True
        )

    def onQueryStarted(self, event) -> None:
        self._add(
            STARTED, id=str(event.id), runId=str(event.runId), timestamp=event.timestamp
        )
        self._writer.start()

    def onQueryProgress(self, event) -> None:
        self._add(PROGRESS, **json.loads(event.progress.json))

    def onQueryTerminated(self, event) -> None:
        now = (
            datetime.now(UTC).isoformat(timespec="milliseconds").replace("+00:00", "Z")
        )
        ids = {"id": str(event.id), "runId": str(event.runId)}
        self._add(TERMINATED, **ids, timestamp=now, error=event.exception)

    def finish(self) -> None:
        """Block until the run's termination event has been recorded."""
        self._writer.join(SHUTDOWN_TIMEOUT_SECONDS)
        if self._writer.is_alive():
            raise TimeoutError(
                f"the last events of {self._job_name} are still not recorded"
            )

    def _add(self, kind: str, **fields) -> None:
        event_no = next(self._numbers)
        self._events.put(
            {"event": kind, "eventNo": event_no, "name": self._job_name, **fields}
        )

    def _write(self) -> None:
        terminated = False
        while not terminated:
            events = []
            with suppress(queue.Empty):
                events.append(self._events.get(timeout=RETRY_INTERVAL_SECONDS))
            while not self._events.empty():
                events.append(self._events.get())
            terminated = any(event["event"] == TERMINATED for event in events)
            for outbox in self._outboxes:
                outbox.events += [
                    json.dumps(event, separators=(",", ":")) for event in events
                ]
                outbox.deliver()
        for outbox in self._outboxes:
            outbox.close()
        self._session.streams.removeListener(self)
