"""Unbounded stream-stream joins that store their full history in Parquet tables.

Without watermarks, Spark's built-in stream-stream join keeps every row in its state store forever,
writes rows one at a time, and cannot split a key that becomes hot later. Here, each side of each
join is a table in the checkpoint, and each batch appends its new rows to it. The new matches are
computed with two batch joins and become the new left rows of the next join.

A batch reads only the history that overlaps its key buckets and time range, and detects hot keys
using only those rows and its own. History is compacted in tiers and sorted by bucket, so the number
of directories to read grows logarithmically with the batch count and scans skip irrelevant data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructField, StructType

from millrace.errors import InvalidJob
from millrace.operators import joins, skew
from millrace.operators.conditions import (
    ResolvedCondition,
    resolve_conditions,
    to_epoch_micros,
)
from millrace.operators.timing import event_time_columns
from millrace.schemas import no_rows
from millrace.sources.base import ReadContext
from millrace.sources.joined import JoinedSource
from millrace.storage import Storage
from millrace.streaming.batches import Batch, write_idempotently

SIDE = "side"
KEY_BUCKETS = 4_096
# Number of parts in one tier that are compacted into a single part of the next tier.
PARTS_PER_TIER = 8
# A row group is the smallest unit a scan can skip or assign to a task. Cap the row count, because
# sizing by bytes alone would produce far too few row groups for highly compressible data.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 2**16}


@dataclass(frozen=True)
class HistoryJoin(JoinedSource):
    """A `JoinedSource` without watermarks that stores its state in tables. Results are identical.

    Must be the job's top-level source. The job's steps see one batch at a time, so they cannot
    aggregate across batches.
    """

    def tables(self, context: ReadContext, folder: str) -> HistoryTables:
        return HistoryTables(self, context, folder)


def table_writer(packed: DataFrame) -> DataFrameWriter:
    return packed.write.options(**SMALL_ROW_GROUP_OPTIONS)


def _tiers_before(batch_number: int) -> Iterator[range]:
    """Yield the fewest tier-aligned ranges that cover all earlier batches.

    Each digit of `batch_number` in base `PARTS_PER_TIER` is the number of ranges in that tier.
    """
    end, size = batch_number, 1
    while end:
        if end % (size * PARTS_PER_TIER):
            yield range(end - size, end)
            end -= size
        else:
            size *= PARTS_PER_TIER


@dataclass(frozen=True)
class _JoinSideTable:
    """State table for one side of a join. Stores each row with its key hash, bucket and time."""

    spark: SparkSession
    folder: str
    number: int
    schemas: joins.Schemas
    keys: Sequence[str]
    time: str | None

    @property
    def _row(self) -> StructField:
        types = [field.dataType for schema in self.schemas.values() for field in schema]
        fields = [StructField(f"c{index}", dtype) for index, dtype in enumerate(types)]
        return StructField(f"row_{self.number}", StructType(fields))

    def pack(self, rows: DataFrame) -> DataFrame:
        names = self._row.dataType.names
        micros = to_epoch_micros(self.time or "NULL")
        keyed_df = joins.drop_null_keys(rows, self.keys).select(
            joins.key_hash(self.keys), micros, "*"
        )
        bucket = pmod("key_hash", lit(KEY_BUCKETS)).cast("int").alias("bucket")
        return keyed_df.toDF("key_hash", "micros", *names).select(
            "key_hash", "micros", bucket, struct(*names).alias(self._row.name)
        )

    def among(self, batch_df: DataFrame) -> DataFrame:
        """Select this side's packed rows from a batch that contains all sides."""
        side_df = batch_df.filter(col(SIDE) == self.number)
        return side_df.select("key_hash", "micros", "bucket", self._row.name)

    def unpack(self, packed: DataFrame) -> DataFrame:
        return joins.restore_qualified_columns(
            packed.select(f"{self._row.name}.*"), self.schemas
        )

    def path(self, batches: range) -> str:
        return f"{batches_folder(self.folder, batches)}/{SIDE}={self.number}"

    def read(self, *parts: range) -> DataFrame | None:
        """Read the packed rows for the given batch ranges, or return None if no part exists."""
        if not (paths := [self.path(part) for part in parts if self._holds(part)]):
            return None
        schema = StructType.fromDDL("key_hash long, micros long, bucket int").add(
            self._row
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _holds(self, batches: range) -> bool:
        """Return whether the range's part exists, compacting multi-batch ranges on first access."""
        storage = Storage(self.spark)
        if len(batches) > 1 and not storage.exists(self.path(batches)):
            storage.publish(self.path(batches), partial(self._compact, batches))
        return storage.exists(self.path(batches))

    def _compact(self, batches: range, path: str) -> None:
        size = len(batches) // PARTS_PER_TIER
        df = self.read(*(range(start, start + size) for start in batches[::size]))
        if df is None:
            Storage(self.spark).make_folder(path)
            return
        # Also partition by the source partition ID, to split buckets that are skewed by a hot key.
        tagged_df = df.withColumn("task", spark_partition_id())
        repartitioned_df = tagged_df.repartitionByRange("bucket", "task").drop("task")
        table_writer(repartitioned_df.sortWithinPartitions("bucket", "micros")).parquet(
            path
        )


class _HistoryLookup(NamedTuple):
    """The packed history of one join side (`old`) and the packed new rows of the other (`new`)."""

    old: DataFrame | None
    new: DataFrame | None


def batches_folder(history_path: str, batches: range) -> str:
    return f"{history_path}/{batches[0]}-{batches[-1]}"


def _prune_history(
    lookups: Sequence[_HistoryLookup], match: ResolvedCondition
) -> list[DataFrame | None]:
    """Filter each lookup's history to the buckets and time range that its new rows can match.

    An entry is None if the lookup has no history or no matchable new rows. A single Spark job
    computes the bounds for all lookups, and the filters can be pushed down to the Parquet scan.
    """
    pruned_dfs: list[DataFrame | None] = [None] * len(lookups)
    new_dfs = [
        new_df.selectExpr(f"{index} AS meeting", "bucket", "micros")
        for index, (history_df, new_df) in enumerate(lookups)
        if history_df is not None and new_df is not None
    ]
    if not new_dfs:
        return pruned_dfs
    bounds_aggs = (collect_set("bucket"), F.min("micros"), F.max("micros"))
    bounds_df = reduce(DataFrame.union, new_dfs).groupBy("meeting").agg(*bounds_aggs)
    for index, buckets, min_time, max_time in bounds_df.collect():
        history_df = lookups[index].old.filter(skew.among("bucket", buckets))
        if not match.within:
            pruned_dfs[index] = history_df
        elif min_time is not None:
            tolerance = max(match.within.reach())
            pruned_dfs[index] = history_df.filter(
                col("micros").between(min_time - tolerance, max_time + tolerance)
            )
    return pruned_dfs


def _incremental_join(
    left: _JoinSideTable, right: _JoinSideTable, match: ResolvedCondition, batch: range
) -> DataFrame | None:
    """Join new left rows to all right rows, and historical left rows to new right rows."""
    new_left = left.read(batch)
    new_right = right.read(batch)

    def build_lookup(side: _JoinSideTable, new_df: DataFrame | None) -> _HistoryLookup:
        return _HistoryLookup(
            None if new_df is None else side.read(*_tiers_before(batch.start)), new_df
        )

    old_left, old_right = _prune_history(
        [build_lookup(left, new_right), build_lookup(right, new_left)], match
    )
    terms = [] if old_left is None else [(old_left, new_right)]
    right_dfs = [df for df in (old_right, new_right) if df is not None]
    if new_left is not None and right_dfs:
        terms.append((new_left, reduce(DataFrame.union, right_dfs)))
    return join_terms(left, right, match, terms) if terms else None


def join_terms(
    left: _JoinSideTable,
    right: _JoinSideTable,
    match: ResolvedCondition,
    terms: Sequence[tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Join each packed (left, right) pair, salting that pair's hot keys, and union the results."""
    hash_dfs = [df.select("key_hash") for term in terms for df in term]
    salt_counts = (
        skew.measure_hot_keys(hash_dfs) if match.is_measured else [{}] * len(hash_dfs)
    )
    results = []
    for (packed_left, packed_right), *term_salt_counts in zip(
        terms, salt_counts[::2], salt_counts[1::2]
    ):
        df = left.unpack(packed_left)
        hot_keys = joins.resolve_hot_keys(match, df, *term_salt_counts)
        results.append(joins.join_pair(df, right.unpack(packed_right), match, hot_keys))
    joined_df = reduce(DataFrame.union, results)
    if any(salt_counts):
        # Identical rows compress so well that size-based AQE coalescing would undo the salting.
        joined_df.sparkSession.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", False
        )
    return joined_df


class HistoryTables:
    """The combined input stream and the state tables of a `HistoryJoin`.

    Stored state depends on the input schemas, every join's keys and time columns, and all join
    conditions except the last. A restart that changes any of these is rejected.
    """

    def __init__(self, join: HistoryJoin, context: ReadContext, folder: str):
        inputs = join.read_inputs(context)
        self._spark, self._folder = context.spark, folder
        self._schemas = {name: df.schema for name, df in inputs.items()}
        self._matches = resolve_conditions(inputs, join.conditions)
        self._check(inputs)
        context.pins.require_same("join_layout", self._layout())

        self._sides = [
            self._sides_of(position) for position in range(len(self._matches))
        ]
        input_sides = [self._sides[0][0], *(right for _, right in self._sides)]
        tagged_dfs = [
            side.pack(df.alias(name)).withColumn(SIDE, lit(side.number))
            for side, (name, df) in zip(input_sides, inputs.items())
        ]
        self.arrivals = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )

    def _check(self, inputs: Mapping[str, DataFrame]) -> None:
        if len(inputs) < 2 or any(map(event_time_columns, inputs.values())):
            raise InvalidJob(
                "a join with its history in tables needs two inputs and no watermarks"
            )

    def _layout(self) -> dict[str, object]:
        return {
            "tables": {
                name: schema.simpleString() for name, schema in self._schemas.items()
            },
            "joins": [match.layout() for match in self._matches],
            "conditions": [match.sql for match in self._matches[:-1]],
        }

    def _sides_of(self, position: int) -> tuple[_JoinSideTable, _JoinSideTable]:
        match = self._matches[position]
        make_side = partial(_JoinSideTable, self._spark, self._folder)
        *left_inputs, right_input = list(self._schemas.items())[: position + 2]
        time_cols = (
            (match.within.left, match.within.right) if match.within else (None, None)
        )
        return (
            make_side(2 * position, dict(left_inputs), match.left_keys, time_cols[0]),
            make_side(
                2 * position + 1, dict([right_input]), match.right_keys, time_cols[1]
            ),
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the join's output schema."""
        joined_schema = StructType(
            [field for schema in self._schemas.values() for field in schema]
        )
        return joins.restore_qualified_columns(
            no_rows(self._spark, joined_schema), self._schemas
        )

    @contextmanager
    def adding(self, batch_df: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Append a batch of `arrivals` to the state tables and yield only the new join results."""
        current_batch = range(batch.number, batch.number + 1)
        storage = Storage(self._spark)
        folder = batches_folder(self._folder, current_batch)
        write_idempotently(
            batch_df, batch, folder, table_writer(batch_df).partitionBy(SIDE).parquet
        )
        joined_df = None
        for match, (left, right) in zip(self._matches, self._sides):
            if joined_df is not None and not storage.exists(left.path(current_batch)):
                storage.publish(
                    left.path(current_batch), table_writer(left.pack(joined_df)).parquet
                )
            joined_df = _incremental_join(left, right, match, current_batch)
        yield self.no_rows() if joined_df is None else joined_df
