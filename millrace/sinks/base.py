"""Base interface for sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.checkpoint import CheckpointMetadataStore
from millrace.schemas import Schema
from millrace.streaming.batches import Batch, batch_writer

APPEND = "append"
UPDATE = "update"
COMPLETE = "complete"


class Sink(ABC):
    """A destination for static batches. By default, streams are written one micro-batch at a time."""

    @property
    def output_modes(self) -> tuple[str, ...]:
        return (APPEND, UPDATE, COMPLETE)

    @abstractmethod
    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        """Write a static DataFrame. Every row must be consumed for Spark to commit batch state."""

    def stream_writer(
        self, df: DataFrame, metadata_store: CheckpointMetadataStore
    ) -> DataStreamWriter:
        """Return a stream writer. The caller sets the name, output mode, trigger and checkpoint."""
        return batch_writer(df, metadata_store, self.write_batch)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read back the data written so far, given the sink's input schema."""
        raise NotImplementedError(f"a {type(self).__name__} cannot be read back")
