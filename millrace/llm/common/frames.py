"""DataFrame helpers for materializing intermediate results and for skewed aggregations and joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    transform,
    xxhash64,
)

from millrace.storage import scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a write's shuffle files as soon as the write finishes."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a materialized table that grows with the corpus.

    The compressed size of such a table is a poor estimate of its size in memory.
    """
    return df.hint("merge")


def unused_name(prefix: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep the row with the maximum `content_column` for each id, and all rows with a null id.

    The ids are checked first, so full rows are only shuffled if there are duplicates.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    if (
        non_null_df.groupBy(col(id_column).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    max_row = max_by(struct("*"), struct(content_column)).alias("row")
    deduped_df = (
        non_null_df.groupBy(col(id_column).alias("id")).agg(max_row).select("row.*")
    )
    return deduped_df.union(df.filter(col(id_column).isNull()))


def _add_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", pmod(xxhash64(*salt_by), lit(num_partitions)))


def with_duplicate_group_stats(
    df: DataFrame, keys: Sequence[str], salt_by: str, min_column: str | None = None
) -> DataFrame:
    """Return the rows with duplicate `keys`, adding `group_size` and `group_least`.

    `group_least` is the group's minimum of `min_column`, which defaults to `salt_by`. To handle
    skew, groups are salted on `salt_by` and only one partial aggregate per salt is combined.
    """
    salted_df = _add_salt(df, [salt_by])
    group_window = Window.partitionBy(*keys)
    partial_stats_df = salted_df.groupBy(*keys, "salt").agg(
        count("*").alias("group_size"),
        F.min(min_column or salt_by).alias("group_least"),
    )
    stats_df = partial_stats_df.withColumns(
        {
            "group_size": F.sum("group_size").over(group_window),
            "group_least": F.min("group_least").over(group_window),
        }
    )
    return salted_df.join(stats_df.filter("group_size > 1"), [*keys, "salt"]).drop(
        "salt"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with one row per key.

    `df` is salted on `salt_by`, and each lookup row is replicated only for the salt values that
    occur with its key.
    """
    salted_df = _add_salt(df, salt_by)
    replicated_df = lookup_df.join(
        salted_df.select(*keys, "salt").distinct(), list(keys)
    )
    return salted_df.join(
        replicated_df.repartition(*keys, "salt"), [*keys, "salt"], how
    ).drop("salt")
