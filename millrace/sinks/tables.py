"""Sinks for mutable Parquet tables: keyed upserts and complete-mode snapshots."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from millrace.errors import InvalidJob
from millrace.functions.text import quoted
from millrace.operators import upserts
from millrace.schemas import Schema, as_struct, no_rows
from millrace.sinks.base import COMPLETE, Sink
from millrace.storage import Storage
from millrace.streaming.batches import Batch, discard_batch

TIMES_WRITTEN = "_times_written"
PART_NAME = re.compile(r"(?P<position>\d+)-(?P<kind>whole|changes)-(?P<batch>.+)")


class _Parts:
    """A table's part directories, one per batch. Each holds a full snapshot or a delta."""

    def __init__(self, spark: SparkSession, path: str):
        self._storage, self._path = Storage(spark), path
        self._parts = list(
            filter(None, map(PART_NAME.fullmatch, self._storage.names_in(path)))
        )

    @property
    def next_position(self) -> int:
        return int(self._parts[-1]["position"]) + 1 if self._parts else 0

    def has(self, batch: Batch) -> bool:
        return any(part["batch"] == batch.label for part in self._parts)

    def current(self) -> list[str]:
        """Return the paths of the latest snapshot and later deltas. Older parts are never read."""
        snapshot_indices = [
            index for index, part in enumerate(self._parts) if part["kind"] == "whole"
        ]
        return [
            f"{self._path}/{part[0]}"
            for part in self._parts[max(snapshot_indices, default=0) :]
        ]

    def add(self, df: DataFrame, kind: str, batch: Batch) -> None:
        name = f"{self.next_position:012d}-{kind}-{batch.label}"
        self._storage.publish(f"{self._path}/{name}", df.write.parquet)


@dataclass(frozen=True)
class SnapshotSink(Sink):
    """Store the result of a complete-mode job. Readers see the latest committed batch."""

    path: str

    @property
    def output_modes(self) -> tuple[str, ...]:
        return (COMPLETE,)

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        parts = _Parts(df.sparkSession, self.path)
        if parts.has(batch):
            discard_batch(df, batch)
        else:
            parts.add(df, "whole", batch)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        return spark.read.schema(schema).parquet(*_Parts(spark, self.path).current())


@dataclass(frozen=True)
class KeyedTableSink(Sink):
    """Upsert rows by key, like indexing documents by ID in a search index.

    The row with the highest `version` columns wins, with nulls treated as oldest. On a tie, or with
    no version columns, the later batch wins. With `sparse`, a row updates only its non-null fields.
    `writes_column` reports how many batches contained the key. Batch retries are idempotent.

    Each batch writes a delta of only its own keys, so write cost does not grow with the table. Once
    there are `compact_after` parts, the next batch compacts them into one. Concurrent writers are
    not supported.
    """

    path: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    sparse: bool = False
    writes_column: str | None = None
    compact_after: int = 32

    def __post_init__(self):
        if not self.keys:
            raise InvalidJob("a keyed table needs at least one key column")

    def _stored_form(self, df: DataFrame, position: int) -> DataFrame:
        version = struct(*self.version, lit(position).cast("bigint").alias("_position"))
        versioned_df = upserts.with_versions(df, self.keys, version, self.sparse)
        return versioned_df.withColumn(TIMES_WRITTEN, lit(1).cast("bigint"))

    def _versioned_columns(self, versioned_df: DataFrame) -> list[str]:
        return versioned_df.drop(*self.keys, TIMES_WRITTEN).columns

    def _one_per_key(
        self, versioned_df: DataFrame, count_writes: Callable[[str], Column]
    ) -> DataFrame:
        return versioned_df.groupBy(*self.keys).agg(
            *map(upserts.newest, self._versioned_columns(versioned_df)),
            count_writes(TIMES_WRITTEN).alias(TIMES_WRITTEN),
        )

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        parts = _Parts(df.sparkSession, self.path)
        if parts.has(batch):
            discard_batch(df, batch)
            return
        delta_df = self._one_per_key(self._stored_form(df, parts.next_position), F.max)
        current_paths = parts.current()
        if len(current_paths) < self.compact_after:
            parts.add(delta_df, "changes" if current_paths else "whole", batch)
        else:
            existing_df = df.sparkSession.read.schema(delta_df.schema).parquet(
                *current_paths
            )
            parts.add(
                self._one_per_key(existing_df.union(delta_df), F.sum), "whole", batch
            )

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Return the current row for each key. `schema` is the schema of the sink's input."""
        current_paths = _Parts(spark, self.path).current()
        storage_schema = self._stored_form(no_rows(spark, schema), position=0).schema
        versioned_df = spark.read.schema(storage_schema).parquet(*current_paths)
        if len(current_paths) > 1:
            versioned_df = self._one_per_key(versioned_df, F.sum)
        value_cols = map(upserts.values_of, self._versioned_columns(versioned_df))
        count_cols = (
            [col(TIMES_WRITTEN).alias(self.writes_column)] if self.writes_column else []
        )
        values_df = versioned_df.select(*self.keys, *value_cols, TIMES_WRITTEN)
        return values_df.select(*map(quoted, as_struct(schema).names), *count_cols)
