"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table projects
the vectors onto random Gaussian directions and quantizes every projection into equal-width cells.
The cells together form a bucket, which similar vectors tend to share. Vectors that collide in any
table are verified by exact cosine similarity, so there are no false positives, and the number of
tables controls recall.

Identical vectors are hashed once. Large buckets are split into tiles of bounded size, each verified
with one matrix product. Pairs are never materialized: a tile emits a link count and a root per
vector, and a pair is counted only in the first table in which it collides.

Most vectors collide only with unrelated ones, so only their sketches (see `sign_sketch`) are
shuffled to every tile. A full vector is sent only to tiles that contain another, similar sketch.

A very large cluster of near-duplicates would still have quadratic cost. However, vectors within
half the threshold angle of a common centre are all linked, so such a clique is counted without
pairwise comparison. Centres are estimated from a sample of `CENTRE_SAMPLE_SIZE` vectors; vectors
outside these cliques are compared as usual.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    first,
    forall,
    inline,
    lit,
    posexplode,
    reverse,
    struct,
    xxhash64,
)

from millrace.llm.common.arrays import mix64
from millrace.llm.common.components import connected_components
from millrace.llm.common.frames import (
    salted_join,
    disable_broadcast,
    deduplicate_by_id,
    materialize,
)
from millrace.llm.common.tasks import Columns, map_groups, map_partitions
from millrace.llm.common.tiles import (
    TILE_COLUMNS,
    pair_chunks_except_core,
    explode_tiles,
)
from millrace.llm.common.training import bottom_k_sample
from millrace.llm.sign_sketch import SignSketchFilter

CHUNK_VECTORS = 512
CENTRE_SAMPLE_SIZE = 2_000

_CELL_WIDTH_IN_RADII = 4
_FALSE_POSITIVES_PER_BUCKET = 256
_MIN_PROJECTIONS = 4
_MIN_CLIQUE_SIZE = 4
_ROUNDING_MARGIN = 1e-9
# Fraction of the false-negative budget allocated to the sketch filter rather than the LSH tables.
_SCREEN_FRACTION = 0.001

_BUCKET_TILE_COLUMNS = ["bucket", *TILE_COLUMNS]
_ASSIGNMENT_COLUMNS = [*_BUCKET_TILE_COLUMNS, "chunk", "table", "vec_id"]


def _collision_probability(width: float) -> float:
    """Return the probability that two points share a cell `width` times as wide as their distance."""
    correction = math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))
    return math.erf(width / math.sqrt(2)) - correction


@dataclass(frozen=True)
class LshTables:
    """LSH parameters: the number of `tables`, the `projections` per table and the cell `width`."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> LshTables:
        """Choose enough projections to separate unrelated vectors, and tables to reach `recall`."""
        width = _CELL_WIDTH_IN_RADII * math.sqrt(2 - 2 * threshold)
        reduction = max(num_vectors / _FALSE_POSITIVES_PER_BUCKET, 1)
        required = math.log(reduction) / -math.log(
            _collision_probability(width / math.sqrt(2))
        )
        projections = max(math.ceil(required), _MIN_PROJECTIONS)
        miss_probability = (
            1 - _collision_probability(_CELL_WIDTH_IN_RADII) ** projections
        )
        return cls(
            math.ceil(math.log(1 - recall, miss_probability)), projections, width, seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id per table. Ids are unique across tables and dimensions."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        buckets = np.empty((len(unit_vectors), self.tables), np.int64)
        for table in range(self.tables):
            directions = rng.standard_normal((unit_vectors.shape[1], self.projections))
            cells = np.floor(
                unit_vectors @ directions / self.width + rng.random(self.projections)
            )
            salted_cells = cells.astype(np.int64) + rng.integers(
                2**62, size=self.projections
            )
            buckets[:, table] = mix64(salted_cells).sum(axis=1).view(np.int64)
        return buckets


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dimensions = batch["vector"].value_lengths().to_numpy()
    return (
        batch.filter(dimensions == dimension) for dimension in np.unique(dimensions)
    )


@dataclass(frozen=True)
class _Cliques:
    """Clique centres by dimension. Vectors with similarity >= `cosine` to a centre are all linked."""

    centres: dict[int, np.ndarray]
    cosine: float

    @classmethod
    def found_in(cls, sample: pa.Table, threshold: float) -> _Cliques:
        centres = {}
        for batch in chain.from_iterable(
            map(_split_by_dimension, sample.combine_chunks().to_batches())
        ):
            unit_vectors = _to_unit_vectors(batch["vector"])
            sums = []
            adjacency = unit_vectors @ unit_vectors.T >= threshold
            unassigned = np.ones(len(unit_vectors), bool)
            for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
                if (
                    neighbours := adjacency[row] & unassigned
                ).sum() >= _MIN_CLIQUE_SIZE:
                    sums.append(unit_vectors[neighbours].sum(axis=0))
                    unassigned &= ~neighbours
            if sums:
                centres[unit_vectors.shape[1]] = sums / np.linalg.norm(
                    sums, axis=1, keepdims=True
                )
        return cls(centres, math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN)

    def of(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return the id of the first clique that contains each vector, or null if none does."""
        if (dimension := unit_vectors.shape[1]) not in self.centres:
            return pa.nulls(len(unit_vectors))
        in_clique = unit_vectors @ self.centres[dimension].T >= self.cosine
        return pa.array(
            dimension * CENTRE_SAMPLE_SIZE + in_clique.argmax(axis=1),
            mask=~in_clique.any(axis=1),
        )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch],
    tables: LshTables,
    screen: SignSketchFilter,
    cliques: _Cliques,
) -> Iterator[Columns]:
    for batch in chain.from_iterable(map(_split_by_dimension, batches)):
        unit_vectors = _to_unit_vectors(batch["vector"])
        yield dict(zip(batch.column_names, batch.columns)) | {
            "buckets": _to_list_array(tables.buckets(unit_vectors)),
            "sketch": _to_list_array(screen.sketches(unit_vectors)),
            "component": cliques.of(unit_vectors),
        }


def _filter_tile_pairs(tile: pa.RecordBatch, pair_mask: np.ndarray) -> np.ndarray:
    """Keep each pair once, excluding pairs covered by a clique or another tile of the bucket."""
    chunks = tile["chunk"].to_numpy()
    cliques = tile["component"].fill_null(-1).to_numpy()
    pair_mask = np.triu(pair_mask, 1)
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= chunks[:, None] != chunks
    if cliques.max() >= 0:
        pair_mask &= (cliques[:, None] != cliques) | (cliques < 0)
    return pair_mask


def _screen_tile(tile: pa.RecordBatch, screen: SignSketchFilter) -> Columns:
    """Return the tile assignments of vectors in at least one pair that passes the sketch filter."""
    pair_mask = _filter_tile_pairs(tile, screen.passes(_to_matrix(tile["sketch"])))
    is_candidate = pair_mask.any(axis=0) | pair_mask.any(axis=1)
    return {name: tile[name].to_numpy()[is_candidate] for name in _ASSIGNMENT_COLUMNS}


def _min_neighbour_roots(adjacency: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return the minimum root among each vector and its neighbours."""
    return np.where(adjacency, roots, roots[:, None]).min(axis=1)


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> Columns:
    """Return the new link count and local component root of each vector with new links in the tile.

    A link is new if its pair did not collide in an earlier table.
    """
    ids = tile["vec_id"].to_numpy()
    unit_vectors = _to_unit_vectors(tile["vector"])
    adjacency = _filter_tile_pairs(tile, unit_vectors @ unit_vectors.T >= threshold)
    matched_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(matched_rows, matched_rows)]
    for buckets in _to_matrix(tile["earlier"])[matched_rows].T:
        if not adjacency.any():
            break
        adjacency &= buckets[:, None] != buckets
    adjacency |= adjacency.T

    ids = roots = ids[matched_rows]
    while adjacency.any() and not np.array_equal(
        new_roots := _min_neighbour_roots(adjacency, roots), roots
    ):
        roots = new_roots
    degrees = adjacency @ tile["copies"].to_numpy()[matched_rows]
    return {
        "node": ids[degrees > 0],
        "root": roots[degrees > 0],
        "links": degrees[degrees > 0],
    }


def _find_candidate_assignments(
    distinct_df: DataFrame, screen: SignSketchFilter, chunk_vectors: int
) -> DataFrame:
    """Assign each `vec_id` to the tiles where it may have a link, without reading full vectors."""
    buckets_df = distinct_df.select(
        "vec_id", "component", posexplode("buckets").alias("table", "bucket")
    )
    chunks_df = (
        pair_chunks_except_core(buckets_df, ["bucket"], "vec_id", chunk_vectors)
        .groupBy("vec_id")
        .agg(
            collect_list(struct("table", "bucket", "chunk", "partners")).alias("seats")
        )
    )
    assigned_df = (
        disable_broadcast(distinct_df)
        .join(chunks_df, "vec_id")
        .select("*", inline("seats"))
    )
    tiles_df = explode_tiles(assigned_df).select(
        *_ASSIGNMENT_COLUMNS, "component", "sketch"
    )
    screen_fn = partial(_screen_tile, screen=screen)
    schema = tiles_df.select(_ASSIGNMENT_COLUMNS).schema.toDDL()
    return materialize(
        map_groups(tiles_df, _BUCKET_TILE_COLUMNS, screen_fn, schema), "seats"
    )


def _links(distinct_df: DataFrame, seats: DataFrame, threshold: float) -> DataFrame:
    """Return (`node`, `root`, `links`) rows from cliques and the tile assignments in `seats`.

    Each row holds a partial link count for the node and a root that it is connected to.
    """
    earlier_buckets = F.slice("buckets", 1, col("table")).alias("earlier")
    assigned_df = distinct_df.join(disable_broadcast(seats), "vec_id")
    tiles_df = assigned_df.select(
        *_ASSIGNMENT_COLUMNS, "component", "copies", "vector", earlier_buckets
    )
    verify_fn = partial(_verify_tile, threshold=threshold)
    verified_df = map_groups(
        tiles_df, _BUCKET_TILE_COLUMNS, verify_fn, "node long, root long, links long"
    )

    # Safe to broadcast: there are fewer cliques than vectors in the sample.
    cliques_df = distinct_df.groupBy("component").agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("members")
    )
    members_df = distinct_df.join(broadcast(cliques_df), "component")
    return verified_df.union(
        members_df.select("vec_id", "root", col("members") - col("copies"))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    chunk_vectors: int = CHUNK_VECTORS,
) -> DataFrame:
    """Return each `vec_id` with `n_links`, `component_id` (its minimum connected id) and `kept`.

    Two vectors are linked if their cosine similarity, in double precision, is at least `threshold`.
    A pair exactly at the threshold is found with probability `recall` regardless of input size, and
    closer pairs with higher probability. Each task compares about `2 * chunk_vectors` vectors at a
    time.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are pairs of different dimensions. Rows with the same id are deduplicated to the maximum
    vector. Rows with a null id have no links, get a null `component_id` and are kept.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    df = vectors_df.select(col(id_column).cast("long"), vector_column).toDF(
        "vec_id", "vector"
    )
    df = deduplicate_by_id(df, "vec_id", "vector")
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("vector"))
    # Fingerprint each vector with two independent 64-bit hashes.
    fingerprints = {
        "print_1": xxhash64("vector"),
        "print_2": xxhash64(reverse("vector"), lit(1)),
    }
    valid_df = df.filter(is_valid).withColumns(fingerprints)

    sketch_miss_rate = (1 - recall) * _SCREEN_FRACTION
    screen = SignSketchFilter.sized_for(threshold, sketch_miss_rate, seed)
    tables = LshTables.sized_for(df.count(), threshold, recall + sketch_miss_rate, seed)
    distinct_df = valid_df.groupBy(*fingerprints).agg(
        F.min("vec_id").alias("vec_id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    distinct_df = materialize(distinct_df, "vectors")
    sample = (
        bottom_k_sample(distinct_df, col("print_1"), CENTRE_SAMPLE_SIZE)
        .select("vector")
        .toArrow()
    )
    cliques = _Cliques.found_in(sample, threshold)
    hash_fn = partial(_hash_vectors, tables=tables, screen=screen, cliques=cliques)
    schema = f"{distinct_df.schema.toDDL()}, buckets array<long>, sketch array<long>, component long"
    distinct_df = materialize(
        map_partitions(distinct_df, hash_fn, schema), "hashed-vectors"
    )
    assignments_df = _find_candidate_assignments(distinct_df, screen, chunk_vectors)
    links_df = materialize(
        _links(distinct_df, assignments_df, threshold), "vector-links"
    )

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = (
        distinct_df.withColumnRenamed("vec_id", "node")
        .join(link_counts_df, "node", "left")
        .join(connected_components(links_df), "node", "left")
        .select(
            *fingerprints,
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
        )
    )
    labelled_df = salted_join(
        valid_df.drop("vector"), components_df, list(fingerprints), ["vec_id"]
    )
    invalid_df = df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result_df = labelled_df.select(invalid_df.columns).union(invalid_df)
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
