"""Trace data lineage between sources and sinks across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from millrace.operators.materialize import materialize


def build_lineage_edges(reports: DataFrame) -> DataFrame:
    """Return the distinct source-to-sink edges of all jobs, excluding self-loops."""
    edges = reports.select(
        explode("sources.description").alias("upstream"),
        col("sink").alias("downstream"),
    )
    return edges.filter("upstream <> downstream").distinct()


def _extend_paths(paths: DataFrame, depth: int) -> DataFrame:
    """Return the shortest paths with more than `depth` and at most `2 * depth` hops.

    Each is a shortest path of exactly `depth` hops followed by another known path.
    """
    prefixes = paths.filter(col("hops") == depth).selectExpr(
        "upstream", "downstream AS middle"
    )
    suffixes = paths.selectExpr(
        "upstream AS middle", "downstream", f"hops + {depth} AS hops"
    )
    joined = (
        prefixes.join(suffixes, "middle")
        .filter("upstream <> downstream")
        .select(paths.columns)
    )
    return (
        joined.union(paths)
        .groupBy("upstream", "downstream")
        .agg(F.min("hops").alias("hops"))
        .filter(col("hops") > depth)
    )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a path, with the minimum number of `hops`.

    The search depth doubles each iteration, so a path of 1,000 edges takes ten. Each iteration is
    materialized to the shared checkpoint directory: losing an executor costs at most one iteration,
    and Spark plans the next from actual sizes, splitting join partitions skewed by hub nodes.
    """
    paths = new_paths = materialize(edges.withColumn("hops", lit(1)), "chains")
    depth = 1
    while not new_paths.filter(col("hops") == depth).isEmpty():
        new_paths = materialize(_extend_paths(paths, depth), "chains")
        paths, depth = paths.union(new_paths), 2 * depth
    return paths
