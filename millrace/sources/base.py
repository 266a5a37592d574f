"""Base class and read context for sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from millrace.checkpoint import CheckpointMetadataStore


@dataclass(frozen=True)
class ReadContext:
    """The Spark session, checkpoint metadata and mode (streaming or batch) used to read a source.

    `only_checked` marks a stream that is built for validation and never started, so profiling done
    only to improve performance is skipped.
    """

    spark: SparkSession
    pins: CheckpointMetadataStore
    streaming: bool = True
    only_checked: bool = False

    @property
    def reader(self) -> DataStreamReader | DataFrameReader:
        return self.spark.readStream if self.streaming else self.spark.read

    def static(self) -> ReadContext:
        return replace(self, streaming=False)

    def within(self, name: str) -> ReadContext:
        return replace(self, pins=self.pins.within(name))


class Source(ABC):
    """A data source that can be read as a stream or as a static snapshot."""

    @abstractmethod
    def read(self, context: ReadContext) -> DataFrame:
        """Return a streaming or static DataFrame, depending on `context.streaming`."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a streaming DataFrame, for use outside a job."""
        return self.read(ReadContext(spark, CheckpointMetadataStore(spark)))

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the currently available rows as a static DataFrame."""
        return self.read(
            ReadContext(spark, CheckpointMetadataStore(spark), streaming=False)
        )
