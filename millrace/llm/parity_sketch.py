"""Shingle sets and their parity sketches.

A sketch is an array of 64-bit blocks in which each shingle flips one bit. Shared shingles flip the
same bits, so the Hamming distance between two sketches is at most the size of the sets' symmetric
difference. A Jaccard threshold bounds that difference, and therefore the number of blocks that can
differ. By the pigeonhole principle, sketches with more blocks than that must match in at least one.

The block count scales with set size, so sizes are bucketed into geometric bands. Each set is
sketched for its own band, and also for the next if a matching set could fall into it.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa

from millrace.llm.common import arrays
from millrace.llm.common.texts import TextBuffer

_FIRST_BAND_MAX_SIZE = 8
_MAX_SET_SIZE = 2**31
_BAND_GROWTH = Fraction(3, 2)

# Extra blocks beyond the pigeonhole minimum let a set exclude its most frequent keys from the join.
_SPARE_SHARE, _SPARE_BLOCKS = 0.25, 4


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set `i` is `hashes[bounds[i]:bounds[i + 1]]`, sorted ascending."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of `width`-word shingles from ASCII-lowercased texts.

        A text with fewer than `width` words produces one shingle, or none if it has no words.
        """
        words = TextBuffer.of(texts).lower_ascii().words()
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = np.repeat(words.bounds[:-1], counts) + arrays.positions_in_row(counts)
        hashes = arrays.RollingHasher(words.hashes())(
            starts, starts + np.repeat(widths, counts)
        )
        return cls(
            *arrays.distinct_in_rows(
                arrays.mix64(hashes), arrays.counts_to_offsets(counts)
            )
        )

    @classmethod
    def from_arrow(cls, packed: pa.Array) -> ShingleSets:
        buffer = TextBuffer.of(packed)
        return cls(buffer.data.view(np.uint64), buffer.bounds // 8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(8 * self.bounds), pa.py_buffer(self.hashes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.sizes), buffers).cast(
            pa.binary()
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> ShingleSets:
        sizes = self.sizes[rows]
        hash_indices = np.repeat(self.bounds[rows], sizes) + arrays.positions_in_row(
            sizes
        )
        return ShingleSets(self.hashes[hash_indices], arrays.counts_to_offsets(sizes))

    def difference(self, left_row: int, right_row: int) -> int:
        """Return the size of the symmetric difference of two sets."""
        left, right = (
            self.hashes[self.bounds[row] : self.bounds[row + 1]]
            for row in (left_row, right_row)
        )
        return len(np.setxor1d(left, right, assume_unique=True))

    def xor_by_block(self, values: np.ndarray, block_counts: np.ndarray) -> np.ndarray:
        """Split set `i` into `block_counts[i]` hash ranges and XOR the `values` within each."""
        set_offsets = arrays.counts_to_offsets(block_counts)
        local_block_ids = (self.hashes >> 32) * np.repeat(
            block_counts.astype(np.uint64), self.sizes
        ) >> 32
        block_ids = np.repeat(set_offsets[:-1], self.sizes) + local_block_ids.astype(
            np.int64
        )
        block_offsets = arrays.counts_to_offsets(
            np.bincount(block_ids, minlength=set_offsets[-1])
        )
        return arrays.reduce_rows(np.bitwise_xor, values, block_offsets)


class Sketcher:
    """Builds size bands and sketches for a Jaccard threshold, treated as an exact fraction."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        upper_bounds = [_FIRST_BAND_MAX_SIZE]
        while upper_bounds[-1] < _MAX_SET_SIZE / self.threshold:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / self.threshold))
            )
        self.band_tops = np.array(upper_bounds)
        min_blocks = self.widest_difference(2 * self.band_tops) + 1
        self.band_blocks = (min_blocks * (1 + _SPARE_SHARE)).astype(
            np.int64
        ) + _SPARE_BLOCKS

    def widest_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference the threshold allows for this combined set size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def sketches(self, sets: ShingleSets, band: int) -> np.ndarray:
        """Compute parity sketches for a band, with one row of blocks per set."""
        block_counts = np.full(len(sets.sizes), self.band_blocks[band])
        return sets.xor_by_block(1 << (sets.hashes & 63), block_counts).reshape(
            len(block_counts), -1
        )

    def block_keys(
        self, sets: ShingleSets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band and join key for every block of each non-empty set.

        Sketch blocks are sparse, so their values would often collide in a large corpus. The join
        key is instead the XOR of the block's full shingle hashes. It still matches for blocks
        unaffected by the symmetric difference, but rarely collides otherwise.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        nonempty_rows = np.flatnonzero(sets.sizes)
        base_bands = np.searchsorted(self.band_tops, sets.sizes[nonempty_rows])
        needs_next_band = (
            sets.sizes[nonempty_rows] * denominator // numerator
            > self.band_tops[base_bands]
        )
        rows = np.concatenate([nonempty_rows, nonempty_rows[needs_next_band]])
        bands = np.concatenate([base_bands, base_bands[needs_next_band] + 1])

        banded_sets = sets.take(rows)
        block_counts = self.band_blocks[bands]
        band = np.repeat(bands, block_counts)
        position_hashes = arrays.mix64(
            band << 40 | arrays.positions_in_row(block_counts)
        )
        return (
            np.repeat(rows, block_counts),
            band,
            banded_sets.xor_by_block(banded_sets.hashes, block_counts)
            ^ position_hashes,
        )
