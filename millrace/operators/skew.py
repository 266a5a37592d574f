"""Hot key detection and salting for skewed joins.

Adaptive query execution handles skew in batch joins, but not in streaming joins, where every row
of a key goes to the same task and state store for the life of the job. To spread the load, a hot
key's rows are salted, and matching rows on the other side are replicated once per salt. Each
matching pair is still joined exactly once.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from millrace.functions.tasks import get_shuffle_partitions
from millrace.functions.text import quoted

# Maps each hot key's hash to its salt count.
SaltCounts = Mapping[int, int]

# A key is hot if it alone would fill more than a quarter of an average partition.
HOT_KEYS_PER_PARTITION = 4
# A key with fewer rows than this is not worth salting, regardless of its share.
MIN_HOT_KEY_ROWS = 1_000
# Salted groups are hash-partitioned, so they must be much smaller than a partition to balance out.
SALTS_PER_PARTITION = 16
# Rows are first counted per hash bucket. Use enough buckets to make false positives rare.
BUCKETS_PER_PARTITION = 4 * HOT_KEYS_PER_PARTITION
ASSUMED_HOT_KEY_SHARE = 1 / 3
# Salt count for every key when there is no data to measure and no skew hint.
DEFAULT_SALT_COUNT = 16


def required_salt_count(share: float, partitions: int) -> int:
    """Return the salt count for a key with `share` of the rows: a power of two, or 1 if not hot."""
    partitions_filled = share * partitions
    if partitions_filled * HOT_KEYS_PER_PARTITION <= 1:
        return 1
    return 2 ** math.ceil(math.log2(partitions_filled * SALTS_PER_PARTITION))


def balance_salt_counts(
    left: SaltCounts, right: SaltCounts
) -> tuple[dict[int, int], dict[int, int]]:
    """Reduce the salt counts of keys that are hot on both sides of a join.

    Every left salt pairs with every right salt, and each row is replicated once per salt of the
    other side. Both counts are scaled down equally until their product is about the larger one.
    """
    left, right = dict(left), dict(right)
    for key in left.keys() & right.keys():
        factor = 2 ** (int(math.log2(min(left[key], right[key]))) // 2)
        left[key] //= factor
        right[key] //= factor
    return left, right


def measure_hot_keys(hash_dfs: Sequence[DataFrame]) -> list[dict[int, int]]:
    """Return the hot key salt counts for each static, single-column DataFrame of key hashes.

    All rows are first counted per hash bucket. A key cannot have more rows than its bucket, so only
    keys in buckets that reach the threshold are shuffled and counted individually. The bucket counts
    and hot keys collected to the driver are bounded by the partition count, not the input size.
    """
    if not hash_dfs:
        return []
    partitions = get_shuffle_partitions(hash_dfs[0].sparkSession)
    num_buckets = partitions * BUCKETS_PER_PARTITION
    bucketed_dfs = (
        df.toDF("hash").selectExpr(
            "hash", f"{index * num_buckets} + pmod(hash, {num_buckets}) AS cell"
        )
        for index, df in enumerate(hash_dfs)
    )
    combined_df = reduce(DataFrame.union, bucketed_dfs)
    bucket_counts = combined_df.groupBy("cell").count().collect()
    totals = Counter()
    for bucket, count in bucket_counts:
        totals[bucket // num_buckets] += count
    max_hot_keys = partitions * HOT_KEYS_PER_PARTITION
    thresholds = [
        max(totals[i] // max_hot_keys + 1, MIN_HOT_KEY_ROWS)
        for i in range(len(hash_dfs))
    ]

    salt_counts: list[dict[int, int]] = [{} for _ in hash_dfs]
    if candidate_buckets := [
        bucket
        for bucket, count in bucket_counts
        if count >= thresholds[bucket // num_buckets]
    ]:
        key_counts_df = (
            combined_df.filter(among("cell", candidate_buckets))
            .groupBy("cell", "hash")
            .count()
        )
        is_hot = col("count") >= lit(thresholds)[expr(f"int(cell DIV {num_buckets})")]
        for bucket, key_hash, count in key_counts_df.filter(is_hot).collect():
            salt_counts[bucket // num_buckets][key_hash] = required_salt_count(
                count / totals[bucket // num_buckets], partitions
            )
    return salt_counts


def among(column: str, values: Sequence[int]) -> Column:
    """Build an `isin` predicate for many integers with one Py4J call instead of one per value."""
    return expr(f"{quoted(column)} IN ({', '.join(map(str, values))})")


def estimate_hot_key_salts(
    spark: SparkSession, keys: Sequence[Column]
) -> dict[int, int]:
    """Estimate salt counts for literal keys that are known to be hot but have not been measured."""
    hashes = spark.range(1).select(*map(xxhash64, keys)).first()
    return dict.fromkeys(
        hashes,
        required_salt_count(ASSUMED_HOT_KEY_SHARE, get_shuffle_partitions(spark)),
    )


def lookup_salt_count(
    key_hash: Column, salt_counts: SaltCounts, default: int = 1
) -> Column:
    """Return the salt count for a row's key, using one set lookup per distinct count."""
    hashes_by_count = defaultdict(list)
    for hash_value, count in salt_counts.items():
        hashes_by_count[count].append(hash_value)
    lookups = [
        when(key_hash.isin(hashes), count) for count, hashes in hashes_by_count.items()
    ]
    return coalesce(*lookups, lit(default))


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return `*`, or only the uniquely named hashable columns if any contain maps or variants."""
    names = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    if names == df.columns:
        return ["*"]
    return [quoted(name) for name in names if df.columns.count(name) == 1]


def salt_rows(df: DataFrame, salt_column: str, salt_count: Column) -> DataFrame:
    """Assign each row one of its key's salt values.

    The salt is a hash of the row's values and input partition ID, with no dependence on randomness
    or row order. Task retries therefore assign the same salts, and duplicate rows still spread out.
    """
    row_hash = xxhash64(spark_partition_id(), *_hashable_columns(df))
    return df.withColumn(salt_column, pmod(row_hash, salt_count).cast("int"))


def replicate_across_salts(
    df: DataFrame, salt_column: str, salt_count: Column
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return df.withColumn(salt_column, explode(sequence(lit(0), salt_count - 1)))
