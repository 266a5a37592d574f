"""Steps that add processing timestamps and define event-time watermarks."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
)
from pyspark.sql.types import TimestampNTZType

# The metadata key that Spark uses to mark an event-time column.
WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"


def current_run_time() -> datetime:
    """Return the current UTC time, truncated to the millisecond precision of JSON messages."""
    now = datetime.now(UTC)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def event_time_columns(rows: DataFrame) -> list[str]:
    """Return the names of the watermarked columns."""
    return [
        column.name
        for column in rows.schema
        if WATERMARK_METADATA_KEY in column.metadata
    ]


def clamp_after_epoch(timestamp: Column) -> Column:
    """Clamp a timestamp to at least one microsecond after the Unix epoch.

    Spark's initial watermark is the epoch, so rows at or before it are dropped as late. Windowed
    counts and joins avoid this by using the clamped value as the event time.
    """
    return greatest(timestamp, timestamp_micros(lit(1)))


@dataclass(frozen=True)
class StampRunTime:
    """Set a column to a fixed timestamp for the whole run, by default the step's creation time.

    A watermark on this column never advances, so windows never close. Use `StampBatchTime` for that.
    """

    column: str
    at: datetime = field(default_factory=current_run_time)

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.column, lit(self.at))


@dataclass(frozen=True)
class StampBatchTime:
    """Set a column to the batch's processing time. A replayed batch keeps its original timestamp."""

    column: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.column, current_timestamp())


@dataclass(frozen=True)
class Watermark:
    """Define the event-time column and allowed lateness. This step does not drop rows by itself.

    Downstream counts and joins use the watermark to close windows, evict state and drop late rows.
    A `timestamp_ntz` column is first cast to `timestamp` using the session time zone.
    """

    column: str
    delay: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        if isinstance(rows.select(self.column).schema[0].dataType, TimestampNTZType):
            rows = rows.withColumn(self.column, col(self.column).cast("timestamp"))
        return rows.withWatermark(self.column, self.delay)
