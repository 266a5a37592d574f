"""Exact Jaccard self-join on word shingles, using parity sketches (see `parity_sketch`).

1. Count the occurrences of every sketch block. A document with more unique blocks than a match
   could differ in cannot have a match. This prunes most of a corpus, even with shared passages.
2. Deduplicate the remaining shingle sets. Each set keeps its rarest blocks, one more than can
   differ (prefix filtering), and is joined with the sets that kept the same block in its size band.
3. Merge overlapping join buckets into pools, so a set is shuffled once rather than once per block.
   Within a pool, filter candidate pairs by Hamming distance and verify them on their shingle sets.

Only edges that merge components are emitted, and large pools are split into tiles. A first pass
over a linear number of tiles connects any dense cluster. A second pass compares the sets outside
that cluster with the whole pool, so no edge that would change a component is missed.

Counting links per document is optional because it requires every tile of a pool. Pairs are still
not materialized: each tile emits a count per set, and a pair is counted only in its first pool.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    least,
    lit,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from millrace.llm.common.arrays import pairwise_intersection_sizes
from millrace.llm.common.components import EDGE_SCHEMA, connected_components
from millrace.llm.common.frames import (
    salted_join,
    disable_broadcast,
    deduplicate_by_id,
    materialize,
    with_duplicate_group_stats,
)
from millrace.llm.common.tasks import Columns, map_groups, map_bounded_batches
from millrace.llm.common.tiles import (
    TILE_COLUMNS,
    pair_chunks_as_tree,
    pair_chunks_except_core,
    explode_tiles,
)
from millrace.llm.parity_sketch import ShingleSets, Sketcher

CHUNK_SETS = 128
_CHUNK_SHINGLES = 2**19

_BLOCK_SCHEMA = "key long, doc_id long, size long, band int"
_POOL_COLUMNS = ["band", "pool"]


def _generate_blocking_keys(
    doc_ids: pa.Array, sets: ShingleSets, sketcher: Sketcher
) -> Iterator[Columns]:
    row, band, key = sketcher.block_keys(sets)
    doc_columns = {
        "doc_id": doc_ids.to_numpy()[row],
        "size": sets.sizes[row],
        "band": band,
    }
    yield {"key": key.view(np.int64)} | doc_columns


def _link_tile(tile: pa.RecordBatch, sketcher: Sketcher) -> Columns:
    """Return the edges that merge the components of similar sets within a tile."""
    sets = ShingleSets.from_arrow(tile["shingles"])
    sketches = sketcher.sketches(sets, tile["band"][0].as_py())
    sizes = sets.sizes
    old_roots = tile["component"].to_numpy()
    roots = old_roots.copy()
    for row in range(len(tile) - 1):
        candidates = row + np.flatnonzero(roots[row:] != roots[row])
        max_diffs = sketcher.widest_difference(sizes[row] + sizes[candidates])
        is_close = (
            np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
            <= max_diffs
        )
        for candidate, max_diff in zip(
            candidates[is_close].tolist(), max_diffs[is_close].tolist()
        ):
            if (
                roots[candidate] != roots[row]
                and sets.difference(row, candidate) <= max_diff
            ):
                low, high = sorted((roots[row], roots[candidate]))
                roots[roots == high] = low
    return {"node": old_roots[old_roots != roots], "root": roots[old_roots != roots]}


def _count_tile_links(tile: pa.RecordBatch, sketcher: Sketcher) -> Columns:
    """Count each set's linked documents in a tile, skipping pairs that share an `earlier` pool."""
    sets = ShingleSets.from_arrow(tile["shingles"])
    earlier_pools = tile["earlier"]
    size_sums = sets.sizes[:, None] + sets.sizes
    chunks = tile["chunk"].to_numpy()
    is_linked = size_sums - 2 * pairwise_intersection_sizes(
        sets.hashes, sets.sizes
    ) <= sketcher.widest_difference(size_sums)
    is_linked &= (
        pairwise_intersection_sizes(
            earlier_pools.flatten().to_numpy(), earlier_pools.value_lengths().to_numpy()
        )
        == 0
    )
    if tile["low"][0] != tile["high"][0]:
        is_linked &= chunks[:, None] != chunks
    np.fill_diagonal(is_linked, False)
    link_counts = is_linked @ tile["copies"].to_numpy()
    return {
        "doc_id": tile["doc_id"].to_numpy()[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


class _JaccardJoin:
    """The stages of the Jaccard self-join for a given similarity threshold."""

    def __init__(self, threshold: float, shingle_words: int, chunk_sets: int):
        if shingle_words < 1 or chunk_sets < 1:
            raise ValueError("shingle_words and chunk_sets must be at least 1")
        self._sketcher = Sketcher(threshold)
        self._width = shingle_words
        numerator, denominator = self._sketcher.threshold.as_integer_ratio()
        band_bounds = lit(np.append(0, self._sketcher.band_tops))
        self._top_before = band_bounds[col("band")]
        self._top = band_bounds[col("band") + 1]
        self._largest_partner = expr(f"size * {denominator} DIV {numerator}")
        size_sum = col("size") + least(self._largest_partner, self._top)
        # Maximum number of blocks in which a set can differ from a match in this band.
        self._slack = call_function(
            "div", size_sum * (denominator - numerator), lit(denominator + numerator)
        )
        self._chunk_sets = least(ceil(_CHUNK_SHINGLES / self._top), lit(chunk_sets))

    def loners(self, texts: DataFrame) -> DataFrame:
        """Return the `doc_id` and `size` of documents with too many unique blocks to have a match."""
        sketcher, width = self._sketcher, self._width

        def generate_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
            return _generate_blocking_keys(
                batch["doc_id"], ShingleSets.of_texts(batch["text"], width), sketcher
            )

        doc_band_columns = ["doc_id", "size", "band"]
        unique_blocks = (
            map_bounded_batches(
                texts.filter("doc_id IS NOT NULL"), "text", generate_keys, _BLOCK_SCHEMA
            )
            .groupBy("key")
            .agg(
                count("*").alias("holders"),
                *(F.min(name).alias(name) for name in doc_band_columns),
            )
            .filter("holders = 1")
        )
        unmatched_in_band = (
            unique_blocks.groupBy(*doc_band_columns)
            .count()
            .filter(col("count") > self._slack)
        )
        in_own_band = bool_or(self._top_before < col("size"))
        in_last_band = bool_or(self._top >= self._largest_partner)
        singleton_flags = unmatched_in_band.groupBy("doc_id", "size").agg(
            (in_own_band & in_last_band).alias("is_alone")
        )
        return materialize(
            singleton_flags.filter("is_alone").drop("is_alone"), "loners"
        )

    def sets(self, texts: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `size`, `shingles` and shingle set `fingerprint`."""
        width = self._width

        def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            sets = ShingleSets.of_texts(batch["text"], width)
            yield {
                "doc_id": batch["doc_id"],
                "size": sets.sizes,
                "shingles": sets.to_arrow(),
            }

        sets = map_bounded_batches(
            texts, "text", shingle_batch, "doc_id long, size long, shingles binary"
        )
        return materialize(
            sets.withColumn("fingerprint", unhex(sha2("shingles", 256))), "sets"
        )

    def pools(self, sets: DataFrame) -> DataFrame:
        """Assign each `doc_id` to (`band`, `pool`) groups so that similar sets share a pool."""
        sketcher = self._sketcher

        def generate_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
            return _generate_blocking_keys(
                batch["doc_id"], ShingleSets.from_arrow(batch["shingles"]), sketcher
            )

        blocks = map_bounded_batches(
            sets.select("doc_id", "shingles"), "shingles", generate_keys, _BLOCK_SCHEMA
        )
        doc_band_window = Window.partitionBy("doc_id", "band")
        # Unique blocks are filtered out before ranking, but as the rarest they take the first ranks.
        n_unique = lit(sketcher.band_blocks)[col("band")] - count("*").over(
            doc_band_window
        )
        rank = n_unique + row_number().over(
            doc_band_window.orderBy("group_size", "key")
        )
        prefix_blocks = (
            with_duplicate_group_stats(blocks, ["key"], "doc_id")
            .withColumn("rank", rank)
            .filter(col("rank") <= self._slack + 1)
            .select(
                "key",
                "doc_id",
                "band",
                F.min("group_least").over(doc_band_window).alias("neighbour"),
            )
        )
        buckets = with_duplicate_group_stats(
            materialize(prefix_blocks, "blocks"), ["key"], "doc_id", "neighbour"
        )
        members = buckets.select(
            "band", col("group_least").alias("pool"), "doc_id"
        ).distinct()
        return materialize(
            with_duplicate_group_stats(members, _POOL_COLUMNS, "doc_id").drop(
                "group_least"
            ),
            "pools",
        )

    def with_link_counts(self, sets: DataFrame, pools: DataFrame) -> DataFrame:
        """Add `n_links` to each distinct set: its other `copies` plus all copies of similar sets."""
        pool_hash = xxhash64(*_POOL_COLUMNS)
        tile_keys = [*_POOL_COLUMNS, *TILE_COLUMNS]
        doc_window = Window.partitionBy("doc_id").orderBy(pool_hash)
        earlier_pools = collect_list(pool_hash).over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        members = pools.withColumns(
            {"earlier": earlier_pools, "component": lit(None).cast("long")}
        )
        chunked = pair_chunks_except_core(
            members, _POOL_COLUMNS, "doc_id", self._chunk_sets
        ).join(sets, "doc_id")
        tiled = explode_tiles(chunked).select(
            *tile_keys, "chunk", "doc_id", "copies", "earlier", "shingles"
        )
        count_fn = partial(_count_tile_links, sketcher=self._sketcher)
        tile_counts = map_groups(tiled, tile_keys, count_fn, "doc_id long, links long")
        totals = materialize(
            tile_counts.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "link-counts",
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        return sets.join(disable_broadcast(totals), "doc_id", "left").withColumn(
            "n_links", n_links
        )

    def components(self, sets: DataFrame, pools: DataFrame) -> DataFrame:
        """Return the connected component `root` of each linked `node` among the distinct sets."""
        n_chunks = ceil(col("group_size") / self._chunk_sets)
        unlinked = pools.withColumn("component", col("doc_id"))
        components = connected_components(
            self._links(pair_chunks_as_tree(unlinked, "doc_id", n_chunks), sets)
        )
        # A tile holds two chunks, so the first pass fully covers pools of up to two chunks.
        large_pools = pools.filter(n_chunks > 2)
        if large_pools.isEmpty():
            return components
        large_pools = _assign_components(large_pools, components)
        unresolved = pair_chunks_except_core(
            large_pools, _POOL_COLUMNS, "doc_id", self._chunk_sets
        )
        new_edges = materialize(self._links(unresolved, sets), "links")
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges))
        )

    def _links(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        tiled = explode_tiles(members.join(sets, "doc_id"))
        link_fn = partial(_link_tile, sketcher=self._sketcher)
        tile_keys = [*_POOL_COLUMNS, *TILE_COLUMNS]
        return map_groups(
            tiled.select(*tile_keys, "component", "shingles"),
            tile_keys,
            link_fn,
            EDGE_SCHEMA,
        )


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    with_roots = df.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return with_roots.withColumn("component", coalesce("root", "doc_id")).drop("root")


def find_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_sets: int = CHUNK_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. Shingles are compared by 64-bit hash, with A-Z lowercased. A text shorter than
    `shingle_words` forms a single shingle. Each task compares about 2 * `chunk_sets` sets at a time.

    If `count_links` is set, `n_links` holds the number of directly linked documents. Computing it
    takes time quadratic in the number of distinct texts in a group.

    Null or blank texts have no shingles and are never linked. Rows are deduplicated by id, keeping
    the greatest text. Rows with a null id are never linked and have a null component.
    """
    join = _JaccardJoin(threshold, shingle_words, chunk_sets)
    texts = docs.select(col(id_column).cast("long"), text_column).toDF("doc_id", "text")
    texts = deduplicate_by_id(texts, "doc_id", "text")
    singletons = join.loners(texts)
    sets = join.sets(texts.join(disable_broadcast(singletons), "doc_id", "left_anti"))

    can_link = col("doc_id").isNotNull() & (col("size") > 0)
    candidates = sets.filter(can_link)
    distinct_sets = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    pools = join.pools(distinct_sets)
    output_defaults = {"component_id": col("doc_id")}
    components = join.components(distinct_sets, pools)
    if count_links:
        distinct_sets = join.with_link_counts(distinct_sets, pools)
        output_defaults["n_links"] = lit(0)
    roots = _assign_components(distinct_sets, components).withColumnRenamed(
        "component", "component_id"
    )
    roots = roots.select("fingerprint", *output_defaults)
    linked = salted_join(
        candidates.drop("shingles"), roots, ["fingerprint"], ["doc_id"]
    )
    unlinked = singletons.union(sets.filter(~can_link).select("doc_id", "size"))
    return (
        unlinked.withColumns(output_defaults)
        .union(linked.select("doc_id", "size", *output_defaults))
        .withColumnRenamed("size", "n_shingles")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row for the smallest id in each component, plus all rows with a null id."""
    components = find_similar_documents(
        docs, threshold, shingle_words, id_column, text_column
    )
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    docs = deduplicate_by_id(docs, id_column, text_column)
    return docs.join(
        disable_broadcast(duplicate_ids),
        docs[id_column] == duplicate_ids["doc_id"],
        "left_anti",
    )
