"""Compact a changelog to one row per key.

Full-row and sparse upserts are both plain aggregations that can be reapplied to their own output.
Each task can therefore pre-aggregate hot keys before the shuffle, and batches can merge in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from millrace.functions.text import quoted

WHOLE_ROW = "_row"


def with_versions(
    changes_df: DataFrame, keys: Sequence[str], version: Column, sparse: bool
) -> DataFrame:
    """Select the keys and wrap each updated value in a struct of `version` and `value`.

    A sparse change updates only its non-null fields. Otherwise, it replaces the whole row.
    """
    value_columns = changes_df.drop(*keys).columns

    def attach_version(value: Column) -> Column:
        return when(
            value.isNotNull(), struct(version.alias("version"), value.alias("value"))
        )

    if sparse:
        return changes_df.select(
            *keys, *(attach_version(col(quoted(c))).alias(c) for c in value_columns)
        )
    return changes_df.select(
        *keys, attach_version(struct(*map(quoted, value_columns))).alias(WHOLE_ROW)
    )


def newest(name: str) -> Column:
    """Aggregate a versioned column to the entry with the highest version."""
    entry = col(quoted(name))
    return max_by(entry, entry["version"]).alias(name)


def values_of(name: str) -> Column:
    """Unwrap a versioned column into its original field or fields."""
    if name == WHOLE_ROW:
        return col(f"{WHOLE_ROW}.value.*")
    return col(quoted(name))["value"].alias(name)
