"""Fixity audit of WARC replicas using Merkle trees.

Each leaf is the hash of a record's stored bytes. Hashes are combined in order, level by level: by
small offset range, large offset range, file, bucket of files, and finally the replica's root.
Every node has bounded fan-out.

Replicas with equal roots are identical. Otherwise only the children of mismatching nodes are
compared, level by level, down to the records. A tree can be built where its replica is stored and
persisted for reuse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from millrace.llm.common.frames import materialize

RANGE_BYTES = (2**23, 2**16)

# Number of leading hex digits of the file name's hash that determine the file's bucket.
_BUCKET_DIGITS = 3


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for a set of replicas, with one DataFrame per level from roots to records.

    Each level has the columns `replica`, `digest` and `path` (the keys from the root to the node).
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root digest in hex, or None if the replica is empty."""
        root_rows = self.levels[0].select("replica", lower(F.hex("digest"))).collect()
        return dict.fromkeys(self.replicas) | dict(root_rows)


def _sha256(prefix: bytes, content: Column) -> Column:
    """Hash `content` with a domain separation prefix, so leaves and inner nodes cannot collide."""
    return unhex(sha2(concat(lit(prefix), content.cast("binary")), 256))


def _parent_path() -> Column:
    return F.slice("path", 1, F.size("path") - 1)


def _build_leaves(
    replica: str, records_df: DataFrame, range_bytes: Sequence[int]
) -> DataFrame:
    bucket = substring(sha2("file", 256), 1, _BUCKET_DIGITS)
    starts = (col("offset") - col("offset") % size for size in (*range_bytes, 1))
    return records_df.select(
        lit(replica).alias("replica"),
        array(bucket, "file", *(lpad(F.hex(start), 16, "0") for start in starts)).alias(
            "path"
        ),
        _sha256(b"\0", col("stored")).alias("digest"),
        length("stored").cast("long").alias("length"),
        *("file", "offset", "sound", "record_id", "target_uri"),
    )


def _build_parent_level(nodes_df: DataFrame) -> DataFrame:
    child = concat_ws("=", F.hex(element_at("path", -1)), F.hex("digest"))
    sorted_children = concat_ws(",", sort_array(collect_list(child)))
    by_parent = nodes_df.groupBy("replica", _parent_path().alias("parent"))
    return by_parent.agg(_sha256(b"\1", sorted_children)).toDF(
        "replica", "path", "digest"
    )


def build_merkle_trees(
    replicas: Mapping[str, DataFrame], range_bytes: Sequence[int] = RANGE_BYTES
) -> MerkleForest:
    """Build a Merkle tree for each named replica from its records, as read by `warc.read_warc`.

    `range_bytes` lists the widths of the offset ranges within a file, widest first. A record
    belongs to the range in which it starts. Only digests are shuffled, never record contents.
    """
    if not replicas:
        raise ValueError("there is no replica to audit")
    leaf_dfs = (_build_leaves(name, df, range_bytes) for name, df in replicas.items())
    levels = [materialize(reduce(DataFrame.union, leaf_dfs), "tree-level")]
    for _ in ("root", "shelf", "file", *range_bytes):
        levels.insert(0, materialize(_build_parent_level(levels[0]), "tree-level"))
    return MerkleForest(list(replicas), levels)


def _find_mismatches(nodes_df: DataFrame, num_replicas: int) -> DataFrame:
    """Return the paths whose digest is missing or differs in any replica, with their `copies`."""
    copies_df = nodes_df.groupBy("path").agg(collect_list(struct("*")).alias("copies"))
    num_digests = F.size(array_distinct("copies.digest"))
    return copies_df.filter((F.size("copies") < num_replicas) | (num_digests > 1))


def find_mismatches_by_level(forest: MerkleForest) -> list[DataFrame]:
    """Return each level's mismatching nodes, checking only the children of mismatching parents."""
    mismatch_dfs: list[DataFrame] = []
    for nodes_df in forest.levels:
        if mismatch_dfs:
            parents_df = mismatch_dfs[-1].select(col("path").alias("suspect"))
            nodes_df = nodes_df.join(
                parents_df, _parent_path() == col("suspect"), "left_semi"
            )
        # Materialize so Spark sees how small the result is and filters the next level without a shuffle.
        mismatch_dfs.append(
            materialize(_find_mismatches(nodes_df, len(forest.replicas)), "mismatches")
        )
    return mismatch_dfs


def _replica_status(copy: Column, copies: Column) -> Column:
    valid_copies = F.filter(copies, lambda other: other["sound"])

    def count_votes(candidate: Column) -> Column:
        return F.size(
            F.filter(valid_copies, lambda other: other["digest"] == candidate["digest"])
        )

    conflicting_copies = F.filter(
        valid_copies, lambda other: other["digest"] != copy["digest"]
    )
    max_other_votes = coalesce(
        array_max(transform(conflicting_copies, count_votes)), lit(0)
    )
    return (
        when(copy.isNull(), "missing")
        .when(
            ~copy["sound"].eqNullSafe(True) | (count_votes(copy) < max_other_votes),
            "corrupt",
        )
        .when(count_votes(copy) == max_other_votes, "disputed")
        .otherwise("intact")
    )


def audit_replicas(forest: MerkleForest) -> DataFrame:
    """Return one row per replica for each `file` and `offset` where the replicas differ.

    `status` is `missing` if no record starts at that offset in the replica, `corrupt` if the record
    fails its own checksums or more replicas agree on a different valid version, `disputed` if the
    vote is tied, and otherwise `intact` (usable as a repair source). `record_id` and `target_uri`
    come from any readable copy; `length` and `digest` come from the replica's own copy.

    Identical replicas, all-empty replicas or a single replica produce no rows, so corruption shared
    by every replica is not reported. A record that has moved is reported as missing at its old
    offset in that replica, and at its new offset in the others.
    """
    mismatches_df = find_mismatches_by_level(forest)[-1]
    exploded_df = mismatches_df.select(
        "copies", explode(lit(list(forest.replicas))).alias("replica")
    )
    replica_copy = get(
        F.filter("copies", lambda copy: copy["replica"] == col("replica")), 0
    )
    return exploded_df.withColumn("own", replica_copy).select(
        *(array_max(f"copies.{name}").alias(name) for name in ("file", "offset")),
        "replica",
        _replica_status(col("own"), col("copies")).alias("status"),
        *(
            array_max(f"copies.{name}").alias(name)
            for name in ("record_id", "target_uri")
        ),
        "own.length",
        lower(F.hex("own.digest")).alias("digest"),
    )
