"""Hashed join keys shared by lines within a small edit distance of each other.

An edit inserts, deletes or substitutes one token. A variant of a line has one gap per allowed
edit, and each gap either replaces a token or is inserted between tokens. Two lines are within the
bound if and only if they share a variant. Because a variant encodes its gap positions, all lines
that share it are true matches rather than just candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np

from millrace.llm.common.arrays import (
    GOLDEN_GAMMA,
    RollingHasher,
    counts_to_offsets,
    mix64,
    row_indices,
    positions_in_row,
)
from millrace.llm.common.texts import TextBuffer

_GAP_TOKEN = GOLDEN_GAMMA

# Parallel arrays of line indices within a batch and their hashed keys.
Keys = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class EditDistanceBound:
    """Matches lines whose edit distance, in words or characters (`unit`), is at most `edits`.

    A single edit changes the meaning of a short line, so both lines need at least `min_tokens`
    tokens; shorter lines match only if all their tokens are equal. A line of `n` tokens has about
    `(2n)^edits` variants, so allowing more than one edit is only practical for short lines.
    """

    edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_tokens: int = 6

    def __post_init__(self) -> None:
        if self.unit not in ("word", "character"):
            raise ValueError(f"the unit must be word or character, not {self.unit!r}")
        if not 0 <= self.edits < self.min_tokens:
            raise ValueError("edits must be at least 0, and fewer than min_tokens")

    def holds(self, left_line: bytes, right_line: bytes) -> bool:
        """Return whether two UTF-8 lines match, comparing their contents rather than hashes."""
        left, right = (
            (
                line.split()
                if self.unit == "word"
                else line.decode(errors="surrogateescape")
            )
            for line in (left_line, right_line)
        )
        both_long = min(len(left), len(right)) >= self.min_tokens
        has_words = bool(left_line.strip() and right_line.strip())
        return has_words and _within_edit_distance(
            left, right, self.edits if both_long else 0
        )

    def variants(self, lines: TextBuffer) -> Iterator[Keys]:
        """Yield the hashed deletion neighbourhood of every non-blank line."""
        tokens, offsets, short_lines, long_lines = self._tokenize(lines)
        yield from _generate_gapped_hashes(
            tokens, offsets[short_lines], offsets[short_lines + 1], short_lines, 0
        )
        yield from _generate_gapped_hashes(
            tokens, offsets[long_lines], offsets[long_lines + 1], long_lines, self.edits
        )

    def segments(self, lines: TextBuffer) -> Keys:
        """Return a few blocking keys per non-blank line; matching lines share at least one.

        If the shorter line is split into `edits + 1` segments, at least one is unedited (pigeonhole
        principle) and appears at nearly the same position in the longer line.
        """
        tokens, offsets, short_lines, long_lines = self._tokenize(lines)
        hasher, edits = RollingHasher(tokens), self.edits
        line_keys = [
            (short_lines, hasher(offsets[short_lines], offsets[short_lines + 1]))
        ]
        for length_diff in range(edits + 1):
            length = np.diff(offsets)[long_lines] - length_diff
            for segment in range(edits + 1):
                start, end = (
                    length * boundary // (edits + 1)
                    for boundary in (segment, segment + 1)
                )
                salt = mix64(length * (edits + 1) + segment)
                segments_after = edits - segment
                min_shift = max(-segment, length_diff - segments_after)
                max_shift = min(segment, length_diff + segments_after)
                for shift in range(min_shift, max_shift + 1):
                    in_bounds = (start + shift >= 0) & (
                        end + shift <= length + length_diff
                    )
                    base = offsets[long_lines][in_bounds] + shift
                    keys = (
                        hasher(base + start[in_bounds], base + end[in_bounds])
                        + salt[in_bounds]
                    )
                    line_keys.append((long_lines[in_bounds], keys))
        line_indices, keys = zip(*line_keys)
        return np.concatenate(line_indices), np.concatenate(keys)

    def _tokenize(self, lines: TextBuffer) -> tuple[np.ndarray, ...]:
        """Return the token hashes, per-line offsets, and indices of the short and long lines."""
        words = lines.words()
        tokens = words if self.unit == "word" else lines.characters()
        has_word = words.counts > 0
        is_long = tokens.counts >= self.min_tokens
        short_lines = np.flatnonzero(has_word & ~is_long)
        long_lines = np.flatnonzero(has_word & is_long)
        return tokens.hashes(), tokens.bounds, short_lines, long_lines


def _within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    first_mismatch = next(
        (i for i, (x, y) in enumerate(zip(left, right)) if x != y), None
    )
    return first_mismatch is None or any(
        _within_edit_distance(
            left[first_mismatch + skip_left :],
            right[first_mismatch + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def _generate_gapped_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    line_indices: np.ndarray,
    n_gaps: int,
) -> Iterator[Keys]:
    """Yield the hashes of `tokens[start:end]` for every placement of `n_gaps` gaps.

    A gap at site `2i` is inserted before token `i`; a gap at site `2i + 1` replaces that token.
    """
    site_counts = 2 * (ends - starts) + 1
    if n_gaps == 0:
        yield line_indices, RollingHasher(tokens)(starts, ends)
    elif n_gaps == 1:
        hasher = RollingHasher(tokens)
        line = row_indices(site_counts)
        site = positions_in_row(site_counts)
        start, gap_index = starts[line], site // 2
        suffix_hash = (
            hasher(start + (site + 1) // 2, ends[line]) * hasher.powers[gap_index + 1]
        )
        yield line_indices[line], hasher(
            start, start + gap_index
        ) + _GAP_TOKEN * hasher.powers[gap_index] + suffix_hash
    else:
        padded = np.append(tokens, _GAP_TOKEN)
        for site in range(site_counts.max(initial=0)):
            has_site, (gap_index, n_deleted) = site_counts > site, divmod(site, 2)
            lengths = (ends - starts)[has_site] + 1 - n_deleted
            positions = positions_in_row(lengths)
            offsets = counts_to_offsets(lengths)
            source_indices = (
                np.repeat(starts[has_site], lengths)
                + positions
                - (1 - n_deleted) * (positions > gap_index)
            )
            gapped = np.where(
                positions == gap_index, _GAP_TOKEN, padded[source_indices]
            )
            yield from _generate_gapped_hashes(
                gapped, offsets[:-1], offsets[1:], line_indices[has_site], n_gaps - 1
            )
