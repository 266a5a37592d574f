"""Surface-level text features that apply to any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from millrace.llm.common.arrays import (
    distinct_in_rows,
    mix64,
    row_indices,
    positions_in_row,
    reduce_rows,
)
from millrace.llm.common.texts import TextBuffer, TokenSpans

# ASCII character classes, each measured as a fraction of the text's bytes.
CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~+=_",
    "markup": "|<>{}[]\\/",
    "line_feeds": "\n",
}

FEATURES = (
    *CHARACTER_KINDS,
    "brevity",
    "word_length",
    "short_words",
    "long_words",
    "stutter",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
)

_BYTE_TO_KIND = np.full(256, len(CHARACTER_KINDS), np.uint8)
for _kind, _characters in enumerate(CHARACTER_KINDS.values()):
    _BYTE_TO_KIND[list(_characters.encode())] = _kind


def _duplicate_ratios(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of values in each row that duplicate an earlier value."""
    distinct_counts = np.diff(distinct_in_rows(hashes, offsets)[1])
    return (np.diff(offsets) - distinct_counts) / np.maximum(np.diff(offsets), 1)


def _character_kind_ratios(texts: TextBuffer) -> np.ndarray:
    sizes = np.diff(texts.bounds)
    num_kinds = len(CHARACTER_KINDS) + 1
    flat_indices = row_indices(sizes) * num_kinds + _BYTE_TO_KIND[texts.data]
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_kinds).reshape(
        -1, num_kinds
    )
    return counts[:, :-1] / np.maximum(sizes, 1)[:, None]


def _duplicate_line_ratios(texts: TextBuffer) -> np.ndarray:
    lines, line_counts = texts.lines()
    nonempty_indices = np.flatnonzero(np.diff(lines.bounds))
    offsets = np.searchsorted(
        row_indices(line_counts)[nonempty_indices], np.arange(len(line_counts) + 1)
    )
    line_spans = TokenSpans(
        lines.data,
        lines.bounds[nonempty_indices],
        lines.bounds[nonempty_indices + 1],
        offsets,
    )
    return _duplicate_ratios(line_spans.hashes(), offsets)


def extract_features(values: pa.Array) -> np.ndarray:
    """Compute a row of `FEATURES` in [0, 1] from each full text. Null text is treated as empty."""
    texts = TextBuffer.of(values)
    words = texts.words()
    lengths = words.ends - words.starts
    hashes = words.hashes()
    prev_hashes = np.where(positions_in_row(words.counts) > 0, np.roll(hashes, 1), 0)

    def average_over_words(word_values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, word_values, words.bounds, np.int64) / np.maximum(
            words.counts, 1
        )

    return np.column_stack(
        [
            _character_kind_ratios(texts),
            1 / np.sqrt(1 + words.counts),
            np.minimum(average_over_words(lengths) / 20, 1),
            average_over_words(lengths <= 3),
            average_over_words(lengths > 20),
            average_over_words(hashes == prev_hashes),
            _duplicate_ratios(hashes, words.bounds),
            _duplicate_ratios(mix64(prev_hashes) + hashes, words.bounds),
            _duplicate_line_ratios(texts),
        ]
    )
