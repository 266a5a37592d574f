"""Partition the pairwise comparisons within a large candidate group into tiles of bounded size.

Each group is hash-partitioned into chunks, and a tile is a pair of chunks, `low` and `high`. Each
row is assigned a `chunk` and a list of `partners` (the chunks to compare it with), and is then
replicated to one tile per partner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from millrace.llm.common.frames import salted_join

TILE_COLUMNS = ["low", "high"]


def pair_chunks_as_tree(df: DataFrame, id_column: str, num_chunks: Column) -> DataFrame:
    """Pair chunk `c` with chunk `c // 2`, forming a spanning tree with a linear number of tiles."""
    chunk = pmod(xxhash64(id_column), num_chunks)
    neighbours = array(shiftright(chunk, 1), 2 * chunk, 2 * chunk + 1)
    partners = F.filter(
        neighbours, lambda other: (other != chunk) & (other < num_chunks)
    )
    self_pair = when(num_chunks == 1, array(chunk))
    return df.withColumns({"chunk": chunk, "partners": self_pair.otherwise(partners)})


def pair_chunks_except_core(
    df: DataFrame, group_keys: Sequence[str], id_column: str, chunk_size: Column | int
) -> DataFrame:
    """Pair all chunks of each group, skipping pairs in which both chunks belong to its core.

    Rows with the same non-null `component` need no comparison. The core is the group's largest
    component, so a group dominated by one component needs only a linear number of tiles. Groups
    with nothing to compare are dropped.
    """
    sized_component = when(col("component").isNotNull(), struct("count", "component"))
    core_size = coalesce(F.max(sized_component)["count"], lit(0))
    cores_df = (
        df.groupBy(*group_keys, "component")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.max(sized_component)["component"].alias("core"),
            core_size.alias("inside"),
            (F.sum("count") - core_size).alias("outside"),
        )
        .filter("outside > 0 AND inside + outside > 1")
    )
    core_chunks, other_chunks = (
        ceil(col(name) / chunk_size) for name in ("inside", "outside")
    )
    in_core = col("component") == col("core")
    id_hash = xxhash64(id_column)
    chunk = when(in_core, other_chunks + pmod(id_hash, core_chunks)).otherwise(
        pmod(id_hash, other_chunks)
    )
    partners = sequence(
        lit(0), when(in_core, other_chunks).otherwise(other_chunks + core_chunks) - 1
    )
    joined_df = salted_join(df, cores_df, group_keys, [id_column])
    return joined_df.withColumns({"chunk": chunk, "partners": partners})


def explode_tiles(df: DataFrame) -> DataFrame:
    """Explode each row into one row per tile it belongs to."""
    exploded_df = df.withColumn("partner", explode("partners"))
    tile = (least("chunk", "partner"), greatest("chunk", "partner"))
    return exploded_df.withColumns(dict(zip(TILE_COLUMNS, tile))).drop(
        "partners", "partner"
    )
