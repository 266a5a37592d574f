"""Parse Spark's streaming progress JSON into typed rows."""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from millrace.functions.times import parse_iso_timestamp
from millrace.operators import FlattenJson

# The subset of Spark's progress JSON used here. Offset formats vary by source, so offsets are
# kept as JSON strings.
PROGRESS_SCHEMA = """
    id string, runId string, name string, timestamp string, batchId bigint, numInputRows bigint,
    durationMs struct<
        addBatch: bigint, getOffset: bigint, latestOffset: bigint, queryPlanning: bigint,
        walCommit: bigint, triggerExecution: bigint>,
    eventTime struct<max: string, watermark: string>,
    stateOperators array<struct<
        numRowsTotal: bigint, numRowsUpdated: bigint, memoryUsedBytes: bigint>>,
    sources array<struct<
        description: string, startOffset: string, endOffset: string, numInputRows: bigint>>,
    sink struct<description: string>
"""

RUN_KEYS = ["query_id", "run_id"]
REPORT_KEYS = [*RUN_KEYS, "batch_no", "triggered_at"]


def trigger_ms() -> Column:
    """Return the total trigger execution time in milliseconds."""
    return col("duration_ms.trigger_execution").alias("trigger_ms")


def sum_non_null(values: Column) -> Column:
    """Sum an array's non-null elements, returning null if there are none."""
    non_null = array_compact(values)
    return when(size(non_null) > 0, aggregate(non_null, lit(0).cast("bigint"), add))


def deduplicate_reports(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the report keys and the given columns, dropping duplicate rows."""
    return reports.select(*REPORT_KEYS, *columns).distinct()


def _offset_position(offsets_json: Column) -> Column:
    """Reduce a source's offsets to one number: the sum across partitions, or the log offset."""
    offsets = regexp_extract_all(
        offsets_json, lit(r"(?:\A|:)\s*(-?\d+)\s*(?=[,}]|\z)"), 1
    )
    return sum_non_null(offsets.try_cast("array<bigint>"))


def from_json(raw_df: DataFrame, column: str = "value") -> DataFrame:
    """Parse progress reports from text, such as a metrics file or topic, dropping other rows."""
    progress = raw_df.select(column).transform(FlattenJson(PROGRESS_SCHEMA, column))
    durations = col("durationMs")
    return progress.filter("runId IS NOT NULL AND batchId IS NOT NULL").select(
        col("id").alias("query_id"),
        col("runId").alias("run_id"),
        col("name").alias("query_name"),
        col("batchId").alias("batch_no"),
        parse_iso_timestamp(col("timestamp")).alias("triggered_at"),
        col("numInputRows").alias("input_rows"),
        struct(
            durations["addBatch"].alias("add_batch"),
            coalesce(durations["getOffset"], durations["latestOffset"]).alias(
                "get_offset"
            ),
            durations["queryPlanning"].alias("query_planning"),
            durations["walCommit"].alias("wal_commit"),
            durations["triggerExecution"].alias("trigger_execution"),
        ).alias("duration_ms"),
        parse_iso_timestamp(col("eventTime.max")).alias("max_event_time"),
        parse_iso_timestamp(col("eventTime.watermark")).alias("watermark_at"),
        col("stateOperators")
        .cast(
            "array<struct<rows_total: bigint, rows_updated: bigint, memory_bytes: bigint>>"
        )
        .alias("state_operators"),
        transform(
            "sources",
            lambda source: struct(
                source["description"].alias("description"),
                _offset_position(source["startOffset"]).alias("start_offset"),
                _offset_position(source["endOffset"]).alias("end_offset"),
                source["numInputRows"].alias("input_rows"),
            ),
        ).alias("sources"),
        col("sink.description").alias("sink"),
    )
