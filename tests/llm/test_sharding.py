"""Tests for the Feistel permutation, shard assignment and shard write/read round trips."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import support
from tests.llm.support import make_documents

ROWS = [(n * 7 - 50, f"text {n}") for n in range(95)] + [(3, "twin")] * 3
ROWS += [(None, "no id"), (None, None), (3, None), (4, ""), (5, "long " * 500_000)]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    row_numbers = np.arange(size)
    positions = permutation.positions_of(row_numbers)
    assert (
        sorted(positions)
        == list(row_numbers)
        == list(permutation.numbers_at(positions))
    )


def test_permutation_decorrelates_adjacent_rows_at_trillion_row_scale():
    row_numbers = np.arange(5000)
    positions_a, positions_b = (
        FeistelPermutation(10**12, seed).positions_of(row_numbers) for seed in (1, 2)
    )
    assert (
        np.abs(np.corrcoef([row_numbers, positions_a, positions_b]) - np.eye(3)).max()
        < 0.05
    )
    assert np.bincount(positions_a % 8).min() > 550


def test_shard_assignment_is_balanced_invertible_and_independent_of_partitioning(spark):
    actual = assign_shards(make_documents(spark, ROWS), 8, seed=5).collect()
    repartitioned = assign_shards(
        make_documents(spark, ROWS[::-1], partitions=1), 8, seed=5
    ).collect()
    assert Counter(actual) == Counter(repartitioned) and Counter(
        row[:2] for row in actual
    ) == Counter(ROWS)
    positions = [row.slot * 8 + row.shard for row in actual]
    assert sorted(positions) == list(range(len(ROWS)))
    row_numbers = FeistelPermutation(len(ROWS), 5).numbers_at(np.array(positions))
    assert row_numbers.tolist() == [row.row_number for row in actual]


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    sharded = assign_shards(
        support.with_clashing_columns(make_documents(spark, ROWS)), 3
    )
    written = write_shards(sharded, f"{tmp_path}/shards").collect()
    assert Counter(row[:2] for row in written) == Counter(ROWS)
    support.assert_clashing_columns_intact(written)
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        s for file in files for s in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_empty_input_writes_no_rows(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(make_documents(spark, []), 8), f"{tmp_path}/none"
        ).collect()
        == []
    )
