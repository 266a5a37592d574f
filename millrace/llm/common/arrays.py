"""Helpers for ragged NumPy arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_COLUMNS_PER_BLOCK = 2**13


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, where each output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_row(counts: np.ndarray) -> np.ndarray:
    """Return the index of each value within its row, given the row lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def reduce_rows(
    operation: np.ufunc,
    values: np.ndarray,
    offsets: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each row with `operation`, returning 0 for empty rows."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = np.zeros(len(non_empty), dtype or values.dtype)
    reduced[non_empty] = operation.reduceat(
        values, offsets[:-1][non_empty], dtype=reduced.dtype
    )
    return reduced


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct_in_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with the new row offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], counts_to_offsets(
        reduce_rows(np.add, is_first, offsets, np.int64)
    )


def pairwise_intersection_sizes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes for all pairs of rows.

    `counts` holds the row lengths. Values must be distinct within each row.
    """
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[value_ids] > 1
    rows = row_indices(counts)[is_shared]
    columns = np.cumsum(frequencies > 1)[value_ids[is_shared]] - 1
    sizes = np.zeros((len(counts), len(counts)), np.int64)
    block_ids, columns = np.divmod(columns, _COLUMNS_PER_BLOCK)
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        incidence = np.zeros((len(counts), columns[in_block].max() + 1), np.float32)
        incidence[rows[in_block], columns[in_block]] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(sizes, counts)
    return sizes


class RollingHasher:
    """Compute polynomial hashes of arbitrary token spans in O(1) time per span."""

    def __init__(self, tokens: np.ndarray):
        self.powers = self._powers_of(int(GOLDEN_GAMMA), len(tokens) + 1)
        self._inverse_powers = self._powers_of(
            pow(int(GOLDEN_GAMMA), -1, 2**64), len(tokens)
        )
        self._sums = np.cumulative_sum(
            tokens * self.powers[: len(tokens)], include_initial=True
        )

    @staticmethod
    def _powers_of(base: int, max_exponent: int) -> np.ndarray:
        return np.cumulative_prod(
            np.full(max_exponent, base, np.uint64), include_initial=True
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
