"""Deterministic shuffling and sharding, with a computable shard and slot for every row.

Rows are numbered in ID order. A keyed Feistel network permutes the row numbers, and the permuted
positions are assigned to shards round-robin. The same rows and seed produce the same shards
regardless of input partitioning, and the permutation can be inverted to look up a slot's row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from millrace.llm.common.arrays import mix64
from millrace.llm.common.frames import releasing_shuffles
from millrace.llm.common.ordering import add_row_numbers
from millrace.llm.common.tasks import ship_library


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of `0..size-1`, computed element-wise without a lookup table.

    The network permutes all integers of an even bit width, a domain at most four times `size`.
    It is reapplied to out-of-range results until they fall in range (cycle walking).
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def positions_of(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda values: self._network(values, self._keys()))

    def numbers_at(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        seeds = np.full(self.rounds, self.seed % 2**64, np.uint64)
        return mix64(mix64(seeds) + np.arange(self.rounds, dtype=np.uint64))

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << half_bits | left

    def _walk(
        self, indices: np.ndarray, permute_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 up to {self.size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute_fn(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `row_number`, `shard` and `slot` columns to the documents.

    Slots are contiguous from 0, and shard sizes differ by at most one row. Every row gets its own
    slot, including duplicates and rows containing nulls. Null IDs sort first, and ties on ID are
    broken by a hash of the text; rows that tie on both are interchangeable.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, num_rows = add_row_numbers(
        docs, [id_column, xxhash64(text_column)], "row_number"
    )
    permutation = FeistelPermutation(num_rows, seed)
    ship_library(docs.sparkSession)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions_of(row_numbers.to_numpy()))

    permuted_df = numbered_df.withColumn("slot", permute("row_number"))
    shard = (col("slot") % num_shards).cast("int")
    return permuted_df.withColumns(
        {"slot": expr(f"slot DIV {num_shards}"), "shard": shard}
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by `shard`, and read them back.

    Multiple tasks write each shard. Reading a shard's files in part-number order yields its rows
    in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with releasing_shuffles(sharded_df.sparkSession):
        sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
