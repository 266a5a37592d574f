"""Connected components of an edge list.

Each task first reduces its local edges to star graphs. Rounds of hooking and pointer jumping then
merge stars across partitions, halving path lengths each round, until every node points to the
smallest node in its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from millrace.llm.common.frames import salted_join, materialize
from millrace.llm.common.tasks import Columns, map_partitions

EDGE_SCHEMA = "node long, root long"

_BATCHES_PER_CHUNK = 100


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the root of each node in `0..num_nodes-1`, given edges `(left[i], right[i])`."""
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.concat_batches(chunk)
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
        yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.max("has_root").alias("has_root")
    )
    return degrees.filter("has_root = 1 AND links > 1").count() == 0


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Point each node to its grandparent and connect its other roots to its parent."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    root_parents = parents.toDF("root", "above")
    joined = salted_join(
        edges.join(parents, "node"), root_parents, ["root"], ["node"], "left"
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above", "root")
    return joined.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its component as `root`.

    The smallest node itself has no output row. The input `(node, root)` edges are undirected and
    may include duplicates and self-loops.
    """
    while True:
        distinct_edges = edges.select("node", "root").filter("node != root").distinct()
        edges = materialize(
            map_partitions(distinct_edges, _build_local_stars, EDGE_SCHEMA),
            "components",
        )
        if _is_star_forest(edges):
            return edges
        edges = _hook_and_jump(edges)
