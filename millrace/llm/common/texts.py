"""Vectorized tokenization and hashing of the words and lines in a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.common.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    run_start_mask,
    positions_in_row,
    reduce_rows,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in slices.
SLICE_BYTES = 2**19


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of strings or binaries, each under `target_bytes` plus one value."""
    starts = counts_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // target_bytes)).tolist(),
        len(values),
    ]
    return map(slice, boundaries[:-1], boundaries[1:])


@dataclass(frozen=True)
class TokenSpans:
    """Byte spans of tokens in a batch of texts. Text `i` has tokens `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        num_blocks = (lengths + 7) // 8
        block_offsets = 8 * positions_in_row(num_blocks)
        remaining = (np.repeat(lengths, num_blocks) - block_offsets).astype(np.uint64)
        blocks = windows[np.repeat(self.starts, num_blocks) + block_offsets]
        blocks <<= 64 - 8 * np.minimum(remaining, 8)
        return reduce_rows(
            np.add,
            mix64(mix64(blocks) + remaining * GOLDEN_GAMMA),
            counts_to_offsets(num_blocks),
        )


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 bytes of a batch of texts. Text `i` is `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow array, treating nulls as empty strings."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lower_ascii(self) -> TextBuffer:
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return TextBuffer(
            self.data + is_upper * np.uint8(ord("a") - ord("A")), self.bounds
        )

    def words(self) -> TokenSpans:
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return TokenSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def characters(self) -> TokenSpans:
        is_char_start = np.append(self.data & 0xC0 != 0x80, True)
        is_char_start[self.bounds] = True
        offsets = np.flatnonzero(is_char_start)
        return TokenSpans(
            self.data, offsets[:-1], offsets[1:], np.searchsorted(offsets, self.bounds)
        )

    def lines(self) -> tuple[TextBuffer, np.ndarray]:
        """Split the texts on line feeds, returning the lines and the line count of each text."""
        is_newline = self.data == ord("\n")
        newlines = np.flatnonzero(is_newline)
        newlines_before = np.searchsorted(newlines, self.bounds)
        offsets = np.concatenate(
            [self.bounds - newlines_before, newlines - np.arange(len(newlines))]
        )
        return (
            TextBuffer(self.data[~is_newline], np.sort(offsets)),
            np.diff(newlines_before) + 1,
        )
