"""Tests for the parity-sketch Jaccard join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.common.arrays import pairwise_intersection_sizes
from millrace.llm.common.texts import WORD_PATTERN
from millrace.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from millrace.llm.parity_sketch import ShingleSets, Sketcher
from tests.llm import support
from tests.llm.support import make_documents, apply_random_edits, prose, words


def shingles(text, width):
    tokens = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def find_similar_pairs(sets, threshold):
    exact_threshold = Fraction(str(threshold))
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= exact_threshold * len(sets[a] | sets[b])
    ]


def brute_force_groups(rows, threshold, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    roots = support.brute_force_components(sets, find_similar_pairs(sets, threshold))
    return sorted((doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets)


def make_near_duplicate_docs(seed):
    """Generate documents of varied lengths with similarities around the threshold.

    Includes duplicates, edit chains, loose clusters and documents that share a passage.
    """
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "a b",
        "a\tb",
        "x " * 50,
        "x x x x x",
    ]
    for length in (6, 11, 12, 20, 31, 45, 70, 100, 140, 400):
        base = edited = words(rng, length)
        for _ in range(6):
            edited = apply_random_edits(rng, edited, 1 + length // 100)
            texts += [
                " ".join(edited),
                " ".join(base[: length - rng.randint(0, length // 4)]),
            ]
    cluster_base = words(rng, 120)
    shared_passage = prose(rng, 60)
    texts += [
        " ".join(apply_random_edits(rng, cluster_base, rng.randint(1, 4)))
        for _ in range(120)
    ]
    texts += [f"{shared_passage} {prose(rng, rng.randint(2, 40))}" for _ in range(40)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = [text for _, text in make_near_duplicate_docs(0)[::4]]
    sets = ShingleSets.of_texts(pa.array(texts), 4)
    sketches = Sketcher(0.85).sketches(sets, band=3)
    for a, b in combinations(range(len(texts)), 2):
        difference = len(shingles(texts[a], 4) ^ shingles(texts[b], 4))
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= difference
        assert sets.difference(a, b) == difference


@pytest.mark.parametrize(
    "threshold, width, chunk_sets", [(0.85, 4, 3), (0.8, 5, 128), (0.5, 9, 8)]
)
def test_components_match_brute_force(spark, threshold, width, chunk_sets):
    rows = make_near_duplicate_docs(width)
    result = find_similar_documents(
        make_documents(spark, rows), threshold, width, chunk_sets=chunk_sets
    )
    assert sorted(map(tuple, result.collect())) == brute_force_groups(
        rows, threshold, width
    )


def test_links_are_counted_once_across_bands_pools_tiles_and_duplicates(spark):
    rows = make_near_duplicate_docs(7)
    links = find_similar_pairs(
        {doc_id: shingles(text, 5) for doc_id, text in rows}, 0.8
    )
    link_counts = Counter(doc_id for link in links for doc_id in link)
    docs = make_documents(spark, [*rows, rows[-1], (None, "One")])
    result = find_similar_documents(docs, chunk_sets=8, count_links=True)
    expected = [(*row, link_counts[row[0]]) for row in brute_force_groups(rows, 0.8, 5)]
    assert Counter(map(tuple, result.collect())) == Counter(
        [*expected, (None, 1, None, 0)]
    )


def test_intersection_sizes_are_exact_for_large_and_empty_sets():
    ranges = [range(30_000), range(0), range(9_000, 40_000), range(0, 50_000, 7)]
    result = pairwise_intersection_sizes(
        np.concatenate(ranges), np.array(list(map(len, ranges)))
    )
    assert result.tolist() == [[len(set(a) & set(b)) for b in ranges] for a in ranges]


def test_dedup_keeps_one_document_per_group_with_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = prose(rng, 150_000)
    numbers = [str(number) for number in range(24)]
    expected = [
        (1, long_text),
        (3, "b"),
        (None, "b"),
        (None, "b"),
        (5, None),
        (6, None),
        (7, "a"),
    ]
    expected += [
        (8, " ".join(numbers)),
        (10, f"{long_text[:400_000]} {prose(rng, 70_000)}"),
    ]
    # Document 9 has 16 of the 20 shingles of document 8: exactly the threshold.
    duplicates = [
        (2, f"new {long_text}"),
        (3, "a"),
        (3, "b"),
        (4, "B"),
        (9, " ".join(numbers[:20])),
    ]
    docs = support.with_clashing_columns(make_documents(spark, expected + duplicates))
    result = drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in result) == Counter(expected)
    support.assert_clashing_columns_intact(result)


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_components(spark, count_links):
    assert (
        find_similar_documents(
            make_documents(spark, []), count_links=count_links
        ).collect()
        == []
    )
