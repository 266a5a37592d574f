"""Watermarked stream-stream joins for large batches, with state stored in Parquet tables.

Spark's built-in stream-stream join inserts rows into its state store one at a time, then evicts
them one at a time once the watermark passes. When a batch spans far more time than the join's time
range, that work is wasted on nearly all rows, because all their matches are in the same batch.
Here, each batch's matches are computed with two batch joins, and only rows that can still match an
on-time row are stored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.errors import InvalidJob
from millrace.functions.times import MILLISECOND
from millrace.operators.joins import find_watermark_columns
from millrace.operators.timing import WATERMARK_METADATA_KEY
from millrace.sources.base import ReadContext
from millrace.sources.history import (
    SIDE,
    HistoryJoin,
    HistoryTables,
    batches_folder,
    join_terms,
    table_writer,
)
from millrace.storage import RollingStorage, Storage
from millrace.streaming.batches import Batch

NEWEST_FILE = "_newest.json"

# Maximum event time seen on each side, in microseconds, or None if the side has none yet.
MaxEventTimes = Sequence[int | None]


@dataclass(frozen=True)
class RecentJoin(HistoryJoin):
    """Event-time range join of two watermarked inputs that stores its state in tables.

    A batch's watermark is the minimum of the two input watermarks from earlier batches. Rows at or
    before it are dropped as late, and stored rows that can no longer match are evicted. Each batch
    rewrites the state, so prefer `JoinedSource` when batches are much shorter than the time range.
    """

    def tables(self, context: ReadContext, folder: str) -> RecentTables:
        return RecentTables(self, context, folder)


def _drop_expired_rows(
    packed_df: DataFrame, watermark: int | None, tolerance: int = 0
) -> DataFrame:
    """Keep rows whose event time is non-null and, plus `tolerance`, is after any watermark."""
    micros = col("micros")
    return packed_df.filter(
        micros.isNotNull() if watermark is None else micros > watermark - tolerance
    )


def _update_max_event_times(
    batch_df: DataFrame, prev_max_times: MaxEventTimes
) -> MaxEventTimes:
    batch_max_times = dict(batch_df.groupBy(SIDE).agg(F.max("micros")).collect())
    return [
        max(
            (
                time
                for time in (prev_max, batch_max_times.get(side))
                if time is not None
            ),
            default=None,
        )
        for side, prev_max in enumerate(prev_max_times)
    ]


def _union_optional(new_df: DataFrame, old_df: DataFrame | None) -> DataFrame:
    return new_df if old_df is None else new_df.union(old_df)


class RecentTables(HistoryTables):
    """The combined input stream and the unexpired state of a `RecentJoin`.

    Each batch writes one directory with all the state the next batch needs. It reads only the
    previous batch's directory, so a retry produces the same results. A run cleans up the older
    directories it created, but never those from an earlier run.
    """

    def __init__(self, join: RecentJoin, context: ReadContext, folder: str):
        super().__init__(join, context, folder)
        # The latest batch may be retried, so the previous batch's directory must be retained too.
        self._storage = RollingStorage(context.spark, keep=2)

    def _check(self, inputs: Mapping[str, DataFrame]) -> None:
        time_range = len(inputs) == 2 and self._matches[0].within
        if not (
            time_range
            and {time_range.left, time_range.right}
            <= find_watermark_columns(self._schemas).keys()
        ):
            raise InvalidJob(
                "a join with its recent past in tables needs two inputs with watermarks,"
                " and a time range between their event times"
            )

    def _layout(self) -> dict[str, object]:
        return {"recent": super()._layout()}

    def _watermark(self, max_times: MaxEventTimes) -> int | None:
        """Return the watermark in microseconds, rounded down to a whole millisecond.

        The watermark is None until both sides have seen an event time.
        """
        if None in max_times:
            return None
        time_range = self._matches[0].within
        metadata = find_watermark_columns(self._schemas)
        delays = (
            metadata[time][WATERMARK_METADATA_KEY]
            for time in (time_range.left, time_range.right)
        )
        return (
            min(time // MILLISECOND - delay for time, delay in zip(max_times, delays))
            * MILLISECOND
        )

    def _newest_after(self, batch: range) -> MaxEventTimes:
        if batch.start < 0:
            return [None, None]
        folder = batches_folder(self._folder, batch)
        return json.loads(self._storage.read_text(f"{folder}/{NEWEST_FILE}"))

    def _keep(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        max_times: MaxEventTimes,
        batch: range,
    ) -> None:
        """Save `max_times` and the packed rows that can still match after the next watermark."""
        watermark, (before, after) = (
            self._watermark(max_times),
            self._matches[0].within.reach(),
        )
        left_df = _drop_expired_rows(left_df, watermark, after).withColumn(SIDE, lit(0))
        right_df = _drop_expired_rows(right_df, watermark, before).withColumn(
            SIDE, lit(1)
        )

        def write_state(path: str) -> None:
            state_df = left_df.unionByName(right_df, allowMissingColumns=True)
            table_writer(state_df).partitionBy(SIDE).parquet(path)
            Storage(self._spark).create_text(
                f"{path}/{NEWEST_FILE}", json.dumps(max_times)
            )

        if not self._storage.exists(folder := batches_folder(self._folder, batch)):
            self._storage.publish(folder, write_state)

    @contextmanager
    def adding(self, batch_df: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Yield the new join results for a batch's on-time rows and advance the watermark."""
        [match], [(left, right)] = self._matches, self._sides
        prev_batch, current_batch = (
            range(number, number + 1) for number in (batch.number - 1, batch.number)
        )
        prev_max_times = self._newest_after(prev_batch)
        old_left = left.read(prev_batch)
        batch_df.persist()
        try:
            max_times = _update_max_event_times(batch_df, prev_max_times)
            on_time_df = _drop_expired_rows(batch_df, self._watermark(prev_max_times))
            new_left = left.among(on_time_df)
            new_right = right.among(on_time_df)
            all_right = _union_optional(new_right, right.read(prev_batch))
            self._keep(
                _union_optional(new_left, old_left), all_right, max_times, current_batch
            )

            terms = [(new_left, all_right)]
            if old_left is not None:
                _, after = match.within.reach()
                terms.append(
                    (
                        old_left,
                        new_right.filter(col("micros") <= prev_max_times[0] + after),
                    )
                )
            yield join_terms(left, right, match, terms)
        finally:
            batch_df.unpersist()
