"""Row counts over tumbling and sliding time windows.

Counts are partially aggregated before the shuffle, so even a hot key sends only one row per task
and window to the state store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from millrace.errors import InvalidJob, require_list
from millrace.functions.text import quoted
from millrace.functions.times import duration_micros
from millrace.operators.timing import WATERMARK_METADATA_KEY, clamp_after_epoch


def _windows_per_row(length: str, slide: str) -> float:
    length_micros = duration_micros(length)
    slide_micros = duration_micros(slide)
    if not 0 < slide_micros <= length_micros:
        raise InvalidJob(f"a window of {length} cannot slide by {slide}")
    return length_micros / slide_micros


@dataclass(frozen=True)
class WindowCount:
    """Count rows by window and keys, returning `window` (start and end), the keys and the count.

    Windows have duration `length` and start at every multiple of `slide` since the Unix epoch.
    Omit `slide` for tumbling windows. The start is inclusive and the end is exclusive.
    `time_column` may be the `window` column of an upstream count.
    """

    time_column: str
    length: str
    slide: str | None = None
    keys: Sequence[str] = ()
    count_column: str = "count"

    def __post_init__(self):
        require_list(self.keys, "the keys of a count")
        _windows_per_row(self.length, self.slide or self.length)

    def __call__(self, rows: DataFrame) -> DataFrame:
        window = F.window(self.time_column, self.length, self.slide or self.length)
        count = F.count("*").alias(self.count_column)
        windowed_df = rows.select(window, *self.keys)
        window_metadata = windowed_df.schema[0].metadata
        if WATERMARK_METADATA_KEY not in window_metadata:
            return rows.groupBy(window, *self.keys).agg(count)

        def replace_window_end(end: Column) -> Column:
            return struct("window.start", end.alias("end")).alias(
                "window", metadata=window_metadata
            )

        keys = [quoted(name) for name in windowed_df.columns[1:]]
        clamped_df = windowed_df.select(
            replace_window_end(clamp_after_epoch(col("window.end"))), *keys
        )
        original_end = timestamp_micros(
            unix_micros("window.start") + duration_micros(self.length)
        )
        counts_df = clamped_df.groupBy("window", *keys).agg(count)
        return counts_df.select(
            replace_window_end(original_end), *keys, quoted(self.count_column)
        )


@dataclass(frozen=True)
class RollUp:
    """Roll up counts from tumbling windows of size `slide` into sliding windows of size `length`.

    The result equals `WindowCount(length, slide)`, but only the pre-aggregated counts are replicated
    across overlapping windows, not every input row. Spark cannot re-aggregate running counts within
    a streaming query, so use this step in a route of a job in complete output mode.
    """

    length: str
    slide: str
    count_column: str = "count"

    def __post_init__(self):
        if not _windows_per_row(self.length, self.slide).is_integer():
            raise InvalidJob(f"{self.length} is no whole multiple of {self.slide}")

    def __call__(self, counts_df: DataFrame) -> DataFrame:
        length_micros = duration_micros(self.length)
        slide_micros = duration_micros(self.slide)
        keys = [
            quoted(name) for name in counts_df.drop("window", self.count_column).columns
        ]
        latest_start = unix_micros("window.start")
        window_starts = sequence(
            latest_start - (length_micros - slide_micros),
            latest_start,
            lit(slide_micros),
        )
        window = struct(
            timestamp_micros("_start").alias("start"),
            timestamp_micros(col("_start") + length_micros).alias("end"),
        )
        return (
            counts_df.withColumn("_start", explode(window_starts))
            .groupBy("_start", *keys)
            .agg(F.sum(self.count_column).alias(self.count_column))
            .select(window.alias("window"), *keys, self.count_column)
        )
