"""Global row numbers and prefix sums without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from millrace.llm.common.frames import materialize, unused_name

# monotonically_increasing_id puts the partition id in the high bits, the row index in the low 33.
_ROW_BITS = 33


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], position: str
) -> DataFrame:
    """Range-partition and sort `df`, adding a `position` column that increases in sort order.

    Spark resamples the range boundaries on every execution, so the result is materialized. Ties
    are split by input partition id, which is stable across task retries.
    """
    sorted_df = (
        df.withColumn(position, spark_partition_id())
        .repartitionByRange(*order_by, position)
        .sortWithinPartitions(*order_by)
    )
    return materialize(
        sorted_df.withColumn(position, monotonically_increasing_id()), "ranges"
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in `order_by` order, and return the result and its row count."""
    position = unused_name("place")
    sorted_df = _range_partition(df, order_by, position)
    partition_id = shiftright(position, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [0]
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    index = lit(offsets)[partition_id] + col(position) % 2**_ROW_BITS
    return sorted_df.withColumn(output_column, index).drop(position), offsets[-1]


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    value: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, the sum of `value` over the preceding rows with the same `key`.

    The key must not be null. A group may span any number of range partitions, since only their
    subtotals are combined.
    """
    position, range_id, offset = map(unused_name, ("place", "range", "carried"))
    sorted_df = _range_partition(df, [key, *order_by], position)
    sorted_df = sorted_df.withColumn(range_id, shiftright(position, _ROW_BITS))
    subtotals_df = sorted_df.groupBy(key, range_id).agg(F.sum(value).alias(offset))
    prior_sum = F.sum(offset).over(Window.partitionBy(key).orderBy(range_id)) - col(
        offset
    )
    local_sum = F.sum(value).over(
        Window.partitionBy(key, range_id).orderBy(position)
    ) - col(value)
    offsets_df = subtotals_df.withColumn(offset, prior_sum).repartition(key, range_id)
    return (
        sorted_df.join(offsets_df, [key, range_id])
        .withColumn(output_column, col(offset) + local_sum)
        .drop(position, range_id, offset)
    )
