"""Inner joins of any number of named inputs, in a declared order.

Regardless of how a condition is written, hot keys are salted across tasks and any time range adds
a time bucket to the join key, so each row is compared only with rows that are close in time.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, when, xxhash64
from pyspark.sql.types import StructField, StructType

from millrace.functions.text import quoted
from millrace.operators import skew
from millrace.operators.conditions import (
    Condition,
    ResolvedCondition,
    resolve_conditions,
    qualified_name,
    time_range_sql,
)
from millrace.operators.timing import (
    WATERMARK_METADATA_KEY,
    event_time_columns,
    clamp_after_epoch,
)

log = logging.getLogger(__name__)

# The schema of each input in a joined DataFrame, keyed by input name, in join order.
Schemas = Mapping[str, StructType]


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for the hot keys on each side of a join, plus a default for other left keys."""

    left: skew.SaltCounts = field(default_factory=dict)
    right: skew.SaltCounts = field(default_factory=dict)
    others: int = 1


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(expr, keys or ["0"]))


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null join key, since they can never match."""
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys) or "true")


def restore_qualified_columns(rows: DataFrame, schemas: Schemas) -> DataFrame:
    """Restore each column's input qualifier, name and metadata from `schemas`, by position."""
    positional_df = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    columns, structs = iter(positional_df.columns), []
    for input_index, schema in enumerate(schemas.values()):
        input_struct = expr(f"struct({', '.join(islice(columns, len(schema)))})")
        structs.append(
            input_struct.cast(schema.toNullable()).alias(f"_input_{input_index}")
        )
    packed_df = positional_df.select(*structs)
    # Lateral views are the only way to give columns of one table different qualifiers.
    views = (
        f"LATERAL VIEW inline(array(_input_{i})) {quoted(name)}"
        for i, name in enumerate(schemas)
    )
    select_list = ", ".join(f"{quoted(name)}.*" for name in schemas)
    return rows.sparkSession.sql(
        f"SELECT {select_list} FROM {{packed}} {' '.join(views)}", packed=packed_df
    )


def resolve_hot_keys(
    match: ResolvedCondition,
    rows: DataFrame,
    left: skew.SaltCounts,
    right: skew.SaltCounts,
) -> HotKeys:
    """Merge the detected hot keys with the condition's hints for its left input, `rows`."""
    if match.hot_keys:
        [key_field] = rows.selectExpr(*match.left_keys).schema
        hinted_keys = [lit(value).cast(key_field.dataType) for value in match.hot_keys]
        left = {**skew.estimate_hot_key_salts(rows.sparkSession, hinted_keys), **left}
    return HotKeys(*skew.balance_salt_counts(left, right))


def find_hot_keys(
    inputs: Mapping[str, DataFrame], conditions: Sequence[Condition]
) -> list[HotKeys]:
    """Detect the hot keys of each join from static inputs, reading only their key columns.

    If the left input is empty and has no hot key hints, any key may become hot, so all are salted.
    """
    resolved_conditions = resolve_conditions(inputs, conditions)
    hash_dfs = {}
    for match in (match for match in resolved_conditions if match.is_measured):
        keys_by_input = {
            match.left_input: match.left_keys,
            match.right_input: match.right_keys,
        }
        for name, keys in keys_by_input.items():
            hash_dfs[*keys] = drop_null_keys(inputs[name].alias(name), keys).select(
                key_hash(keys)
            )
    salt_counts = dict(zip(hash_dfs, skew.measure_hot_keys(list(hash_dfs.values()))))

    def plan_salting(match: ResolvedCondition) -> HotKeys:
        left_df = inputs[match.left_input].alias(match.left_input)
        left = salt_counts[*match.left_keys]
        right = salt_counts[*match.right_keys]
        if not (left or match.hot_keys) and left_df.isEmpty():
            log.warning(
                "%s has no rows to measure, so all keys are spread and %s is stored %d times;"
                " give the condition hotKeys or slices, or keep the history in tables",
                *(match.left_input, match.right_input, skew.DEFAULT_SALT_COUNT),
            )
            return HotKeys(right=right, others=skew.DEFAULT_SALT_COUNT)
        # A key that is hot on either side is also hot in the join output.
        merged_counts = {
            key: max(left.get(key, 1), right.get(key, 1)) for key in {*left, *right}
        }
        salt_counts[*match.left_keys] = salt_counts[*match.right_keys] = merged_counts
        return resolve_hot_keys(match, left_df, left, right)

    return [
        plan_salting(match) if match.is_measured else HotKeys()
        for match in resolved_conditions
    ]


def join_pair(
    left: DataFrame,
    right: DataFrame,
    match: ResolvedCondition,
    hot: HotKeys,
    implied_predicate: str = "true",
) -> DataFrame:
    """Join on the condition, `implied_predicate` and temporary keys named `_<side>_<suffix>`."""
    left_hash = key_hash(match.left_keys)
    right_hash = key_hash(match.right_keys)
    left = drop_null_keys(left, match.left_keys)
    right = drop_null_keys(right, match.right_keys)
    default_salt_count = match.slices or hot.others
    suffixes = []
    if hot.left or default_salt_count > 1:
        left = skew.salt_rows(
            left,
            "_left_row",
            skew.lookup_salt_count(left_hash, hot.left, default_salt_count),
        )
        right = skew.replicate_across_salts(
            right,
            "_right_row",
            skew.lookup_salt_count(right_hash, hot.left, default_salt_count),
        )
        suffixes.append("row")
    if hot.right:
        right = skew.salt_rows(
            right, "_right_column", skew.lookup_salt_count(right_hash, hot.right)
        )
        left = skew.replicate_across_salts(
            left, "_left_column", skew.lookup_salt_count(left_hash, hot.right)
        )
        suffixes.append("column")
    if match.within:
        left = left.withColumn("_left_period", match.within.left_period())
        right = right.withColumn("_right_period", explode(match.within.right_periods()))
        suffixes.append("period")

    extra_condition = " AND ".join(
        [
            implied_predicate,
            *(f"_left_{suffix} = _right_{suffix}" for suffix in suffixes),
        ]
    )
    temp_columns = [
        f"_{side}_{suffix}" for side in ("left", "right") for suffix in suffixes
    ]
    return left.join(right, expr(match.sql) & expr(extra_condition)).drop(*temp_columns)


def find_watermark_columns(schemas: Schemas) -> dict[str, dict]:
    """Map the qualified name of each watermarked column to its metadata."""
    columns = ((name, column) for name, schema in schemas.items() for column in schema)
    return {
        qualified_name(n, c.name): c.metadata
        for n, c in columns
        if WATERMARK_METADATA_KEY in c.metadata
    }


def _keep_single_watermark(schemas: Schemas, kept: str | None) -> dict[str, StructType]:
    def strip_extra_watermark(input_name: str, column: StructField) -> StructField:
        keep_metadata = (
            WATERMARK_METADATA_KEY not in column.metadata
            or qualified_name(input_name, column.name) == kept
        )
        return column if keep_metadata else StructField(column.name, column.dataType)

    return {
        name: StructType([strip_extra_watermark(name, c) for c in schema])
        for name, schema in schemas.items()
    }


def _prepare_watermarked_side(
    rows: DataFrame, schemas: Schemas, match: ResolvedCondition, side: str
) -> tuple[DataFrame, dict[str, StructType]]:
    """Prepare one side of a watermarked join and return it with its post-join schemas.

    Spark allows one event-time column per side, so keep the one that the condition references. If
    it is part of the time range, or the condition references none, move the watermark to a clamped
    temporary column so that no row is considered late before the watermark first advances.
    """
    watermark_columns, time_expr = find_watermark_columns(
        schemas
    ), match.within and getattr(match.within, side)
    event_time = max(
        watermark_columns,
        key=lambda name: (name == time_expr, name in match.columns),
        default=None,
    )
    if event_time and not time_expr and event_time not in match.columns:
        time_expr = (
            event_time
            if rows.selectExpr(event_time).dtypes[0][1] == "timestamp"
            else None
        )
    rows = restore_qualified_columns(
        rows,
        _keep_single_watermark(
            schemas, None if event_time == time_expr else event_time
        ),
    )
    if time_expr:
        timestamp = expr(time_expr).cast("timestamp")
        clamped_time = when(timestamp.isNotNull(), clamp_after_epoch(timestamp))
        rows = rows.select(
            "*",
            clamped_time.alias(
                f"_{side}_time", metadata=watermark_columns.get(time_expr, {})
            ),
        )
    return rows, _keep_single_watermark(schemas, event_time)


def join_inputs(
    inputs: Mapping[str, DataFrame],
    conditions: Sequence[Condition],
    hot_keys: Sequence[HotKeys] | None = None,
) -> DataFrame:
    """Join the first input with the second, the result with the third, and so on.

    The result has every input's columns in order. Conditions and later steps can disambiguate
    duplicate names as `input.column`. Hot keys affect only partitioning, never the result.
    """
    resolved_conditions = resolve_conditions(inputs, conditions)
    unwatermarked_streams = [
        name
        for name, df in inputs.items()
        if df.isStreaming and not event_time_columns(df)
    ]
    if conditions and unwatermarked_streams:
        log.warning(
            "no watermark on %s: the join's state will only grow",
            ", ".join(unwatermarked_streams),
        )

    first_input = next(iter(inputs))
    joined_df = inputs[first_input].alias(first_input)
    schemas = {first_input: inputs[first_input].schema}
    for match, hot in zip(
        resolved_conditions, hot_keys or [HotKeys()] * len(resolved_conditions)
    ):
        right_df = inputs[match.right_input].alias(match.right_input)
        right_schemas = {match.right_input: right_df.schema}
        if find_watermark_columns(schemas | right_schemas):
            joined_df, schemas = _prepare_watermarked_side(
                joined_df, schemas, match, "left"
            )
            right_df, right_schemas = _prepare_watermarked_side(
                right_df, right_schemas, match, "right"
            )
            temp_columns = ("_left_time", "_right_time")
            range_predicate = (
                time_range_sql(*temp_columns, *match.within.reach())
                if match.within
                else "true"
            )
            joined_df = join_pair(
                joined_df, right_df, match, hot, range_predicate
            ).drop(*temp_columns)
            joined_df = restore_qualified_columns(joined_df, schemas | right_schemas)
        else:
            joined_df = join_pair(joined_df, right_df, match, hot)
        schemas |= right_schemas
    return joined_df
