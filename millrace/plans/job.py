"""Job definition: one source, an ordered list of steps, and one sink."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from millrace.errors import InvalidJob
from millrace.functions.times import duration_micros
from millrace.operators import Step, WindowCount, apply_steps
from millrace.options import Options
from millrace.sinks.base import APPEND, Sink
from millrace.sources import HistoryJoin, ReadContext, Source
from millrace.streaming.listeners import Listener

AVAILABLE_NOW = "availableNow"


@dataclass(frozen=True)
class Restarts:
    """Restart policy that allows up to `attempts` restarts without a completed batch in between.

    The backoff delay doubles from `first_wait` up to `longest_wait`, both in seconds.
    """

    attempts: int = 0
    first_wait: float = 1.0
    longest_wait: float = 60.0

    def wait_before(self, attempt: int) -> float:
        return min(self.first_wait * 2 ** min(attempt - 1, 32), self.longest_wait)


@dataclass(frozen=True)
class Job:
    """A streaming job definition, validated on construction without accessing any data.

    `checkpoint` is the job's checkpoint directory, by default `<spark.checkpoint.dir>/<name>`.
    `trigger` is a processing-time interval such as '10 seconds', or `AVAILABLE_NOW` to process the
    available input and stop. By default, micro-batches run back to back indefinitely. `settings`
    are Spark SQL settings scoped to this job.
    """

    name: str
    source: Source
    sink: Sink
    steps: Sequence[Step] = ()
    checkpoint: str | None = None
    output_mode: str = APPEND
    trigger: str | None = None
    listeners: Sequence[Listener] = ()
    restarts: Restarts = Restarts()
    settings: Options = field(default_factory=dict)

    def __post_init__(self):
        if self.output_mode not in self.sink.output_modes:
            raise InvalidJob(
                f"the sink of {self.name} cannot write in output mode {self.output_mode};"
                f" it can in: {', '.join(self.sink.output_modes) or 'none'}"
            )
        has_window_count = any(isinstance(step, WindowCount) for step in self.steps)
        if isinstance(self.source, HistoryJoin) and (
            has_window_count or self.output_mode != APPEND
        ):
            raise InvalidJob(
                f"{self.name} keeps its join's history in tables, so it can only append rows;"
                " count each batch in a route instead"
            )
        if self.trigger not in (None, AVAILABLE_NOW):
            duration_micros(self.trigger)

    def rows(self, context: ReadContext) -> DataFrame:
        """Read the source and apply the steps, returning the DataFrame to write to the sink."""
        return apply_steps(self.source.read(context), self.steps)
