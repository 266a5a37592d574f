"""Fault injection for testing job recovery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.sinks import Batch, Sink


@dataclass
class FaultySink(Sink):
    """A sink wrapper that fails once with `error` when `armed` is set.

    Failing before the write simulates an outage. Failing after it simulates a crash just before
    the checkpoint commit.
    """

    sink: Sink
    error: str
    after_writing: bool = False
    armed: bool = False

    @property
    def output_modes(self) -> tuple[str, ...]:
        return self.sink.output_modes

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        should_fail, self.armed = self.armed, False
        if self.after_writing or not should_fail:
            self.sink.write_batch(df, batch)
        if should_fail:
            raise ConnectionAbortedError(self.error)
