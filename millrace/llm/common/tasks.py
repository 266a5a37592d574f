"""Helpers for running NumPy code on executors over Arrow batches, groups or text columns."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.common.arrays import run_start_mask
from millrace.llm.common.texts import slice_by_bytes
from millrace.storage import Storage, scratch_folder

Columns = Mapping[str, object]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    stack = [("millrace", resources.files("millrace"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder = scratch_folder(spark, "library")
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    Storage(spark).create_file(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield arrays keyed by column name."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_bounded_batches(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches sliced so that `column` holds a bounded number of bytes."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[column]):
                yield from func(batch[row_slice])

    return map_partitions(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group by the integer `keys` and apply `func`, which returns NumPy arrays by column name.

    Groups must be of bounded size. Unlike `applyInArrow`, this transfers many small groups to and
    from Python in a single batch.
    """

    def apply_to_groups(groups: list[list[pa.RecordBatch]]) -> Iterator[Columns]:
        if results := [func(pa.concat_batches(parts)) for parts in groups]:
            yield {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        groups, last_key = [], None
        for batch in batches:
            columns = [batch[name].to_numpy() for name in keys]
            starts = np.flatnonzero(
                np.any([run_start_mask(c) for c in columns], axis=0)
            ).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                if (key := [column[start] for column in columns]) != last_key:
                    groups.append([])
                groups[-1].append(batch[start:end])
                last_key = key
            # Buffer the last group, since it may continue in the next batch.
            yield from apply_to_groups(groups[:-1])
            groups = groups[-1:]
        yield from apply_to_groups(groups)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to a text column in slices of bounded byte size."""
    ship_library(spark)

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return arrow_udf(process_slices, return_type)
