"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from millrace.llm import embedding_dedup
from millrace.llm.embedding_dedup import LshTables, find_near_duplicate_vectors
from millrace.llm.sign_sketch import SignSketchFilter
from tests.llm import support

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    roots = support.brute_force_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return sorted(
        (i, int(degree), roots[i], i == roots[i])
        for i, degree in zip(ids, adjacency.sum(1))
    )


@pytest.mark.parametrize("table_size", [100, 10**5, 10**8])
def test_lsh_meets_target_recall_at_threshold(table_size):
    rng = np.random.default_rng(1)
    vectors = unit(rng.normal(size=(3000, 64)))
    tables = LshTables.sized_for(table_size, threshold=0.9, recall=0.99)
    buckets = tables.buckets(vectors)
    assert (buckets == tables.buckets(make_vectors_at_cosine(rng, vectors, 0.9))).any(
        axis=1
    ).mean() > 0.98
    assert (buckets[1:] == buckets[:-1]).mean() * table_size < 1000


@pytest.mark.parametrize("dimensions", [64, 768])
def test_sketch_filter_accepts_similar_pairs_and_rejects_unrelated_pairs(dimensions):
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(1000, dimensions)))
    sketch_filter = SignSketchFilter.sized_for(threshold=0.9, missed=1e-5)
    is_candidate = sketch_filter.passes(
        sketch_filter.sketches(
            np.vstack([vectors, make_vectors_at_cosine(rng, vectors, 0.9)])
        )
    )
    assert (
        is_candidate.diagonal(1000).all()
        and np.triu(is_candidate[:1000, :1000], 1).sum() < 5
    )


def test_only_vectors_with_near_duplicates_are_shuffled_to_tiles(spark, monkeypatch):
    rng = np.random.default_rng(4)
    unrelated = unit(rng.normal(size=(600, 256)))
    vectors = np.vstack([unrelated, make_vectors_at_cosine(rng, unrelated[:5], 0.97)])
    shuffled_ids = set()
    original_links = embedding_dedup._links

    def links_spy(distinct_vectors, tile_assignments, threshold):
        shuffled_ids.update(row.vec_id for row in tile_assignments.collect())
        return original_links(distinct_vectors, tile_assignments, threshold)

    monkeypatch.setattr(embedding_dedup, "_links", links_spy)
    result = find_near_duplicate_vectors(
        support.table(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert sorted(result.collect()) == brute_force_dedup(list(range(605)), vectors)
    assert shuffled_ids == {*range(5), *range(600, 605)}


@pytest.mark.parametrize("chunk_vectors", [16, 512])
def test_link_counts_and_components_match_brute_force(spark, chunk_vectors):
    rng = np.random.default_rng(2)
    unrelated = unit(rng.normal(size=(150, 32)))
    chain = [unrelated[:3]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.91))
    centre = np.repeat(unrelated[3:4], 90, axis=0)
    cluster = np.vstack(
        [make_vectors_at_cosine(rng, centre, cosine) for cosine in (0.95, 0.98)]
    )
    near_misses = make_vectors_at_cosine(rng, unrelated[4:30], 0.899)
    duplicates = np.repeat(cluster[:2], 20, axis=0)
    vectors = np.vstack([unrelated, *chain, cluster * 7, near_misses, duplicates])
    ids = rng.permutation(len(vectors)).tolist()
    df = support.table(spark, zip(ids, vectors.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(
        df, recall=1 - 1e-7, chunk_vectors=chunk_vectors
    )
    assert sorted(result.collect()) == brute_force_dedup(ids, vectors)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    # Nearly a billion pairs, which would take minutes to compare in every LSH table.
    embedding_expr = "transform(sequence(1, 16), n -> 1 + xxhash64(id, n) % 1000 / 20000) AS embedding"
    vectors = spark.range(5, 40_005).selectExpr("id AS vec_id", embedding_expr)
    result = (
        find_near_duplicate_vectors(vectors).groupBy("n_links", "component_id").count()
    )
    assert result.collect() == [(39_999, 5, 40_000)]


def test_zero_and_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-300, 0.0]),
        (21, [1e300, 1.0]),
        (21, [1e300, 1.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    vectors = support.with_clashing_columns(support.table(spark, rows, SCHEMA))
    result = find_near_duplicate_vectors(vectors)
    expected = [(n, 0, n, True) for n in [*range(12), 22, None]]
    assert Counter(result.collect()) == Counter(
        [*expected, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicate_vectors(support.table(spark, [], SCHEMA)).collect() == []
