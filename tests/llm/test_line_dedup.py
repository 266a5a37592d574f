"""Tests for line deduplication, checked against brute-force pairwise edit distances."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from millrace.llm.common.texts import TextBuffer
from millrace.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from millrace.llm.neighbourhoods import EditDistanceBound
from tests.llm import support
from tests.llm.support import make_documents, apply_random_edits, words

BOUNDS = [
    EditDistanceBound(),
    EditDistanceBound(0),
    EditDistanceBound(2, "word", 3),
    EditDistanceBound(2, "character", 8),
]


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_token in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_token != right_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def match(left_line, right_line, bound):
    left, right = (
        line.split() if bound.unit == "word" else line
        for line in (left_line, right_line)
    )
    max_edits = bound.edits if min(len(left), len(right)) >= bound.min_tokens else 0
    return (
        bool(left_line.split() and right_line.split())
        and levenshtein(left, right) <= max_edits
    )


def make_similar_lines(seed):
    rng = random.Random(seed)
    lines = ["", " ", "", "a  b", "a b\r"]
    for _ in range(25):
        base = rng.choices("abcé", k=rng.randint(1, 10))
        lines += [
            " ".join(apply_random_edits(rng, base, rng.randint(0, 3), "abcé"))
            for _ in range(5)
        ]
    rng.shuffle(lines)
    return lines


def keys_by_line(batches):
    keys = defaultdict(set)
    for line_indices, batch_keys in batches:
        for line_index, key in zip(line_indices.tolist(), batch_keys.tolist()):
            keys[line_index].add(key)
    return keys


@pytest.mark.parametrize("bound", BOUNDS, ids=repr)
def test_variant_keys_are_exact_and_segment_keys_have_no_false_negatives(bound):
    lines = make_similar_lines(1)
    texts = TextBuffer.of(pa.array(lines))
    variants = keys_by_line(bound.variants(texts))
    segments = keys_by_line([bound.segments(texts)])
    for a, b in combinations(range(len(lines)), 2):
        expected = match(lines[a], lines[b], bound)
        assert bool(variants[a] & variants[b]) == expected
        assert bound.holds(lines[a].encode(), lines[b].encode()) == expected
        assert segments[a] & segments[b] or not expected


@pytest.mark.parametrize("bound", [BOUNDS[0], BOUNDS[-1]], ids=repr)
def test_removes_line_iff_it_matches_an_earlier_line(spark, bound):
    lines = make_similar_lines(2)
    is_duplicate = [
        any(match(line, earlier, bound) for earlier in lines[:i])
        for i, line in enumerate(lines)
    ]
    rows, expected = [], []
    for start in range(0, len(lines), 5):
        doc_lines = list(zip(lines[start : start + 5], is_duplicate[start:]))
        rows.insert(0, (start - 20, "\n".join(line for line, _ in doc_lines)))
        text = "\n".join(line for line, removed in doc_lines if not removed)
        expected.append(
            (
                start - 20,
                text,
                [i for i, (_, removed) in enumerate(doc_lines) if removed],
            )
        )
    assert (
        sorted(remove_repeated_lines(make_documents(spark, rows), bound).collect())
        == expected
    )


def test_handles_edge_case_rows_and_very_long_lines(spark):
    rng = random.Random(3)
    long_line_words = words(rng, 100_000)
    unchanged = [
        (1, " ".join(long_line_words)),
        (3, None),
        (4, ""),
        (5, "\n \n"),
        (None, "menu"),
        (None, "menu"),
    ]
    modified = [
        (2, "kept\n" + " ".join(apply_random_edits(rng, long_line_words, 1))),
        (6, "menu\n" * 50_000),
        (6, "a"),
    ]
    emptied = [(7, "menu\n\nkept"), (7, "menu\n\nkept")]
    docs = support.with_clashing_columns(
        make_documents(spark, unchanged + modified + emptied)
    )
    result = drop_repeated_lines(docs)
    actual = result.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [*unchanged, (2, "kept"), (6, "menu\n")]
    )
    assert result.columns == docs.columns
    support.assert_clashing_columns_intact(actual)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_lines_is_unchanged(spark, rows):
    assert drop_repeated_lines(make_documents(spark, rows)).collect() == rows
