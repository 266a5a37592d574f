"""Helpers for working with Spark partitions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition (the lower 33 bits of Spark's row ID)."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
