"""Detect unbounded state growth and stalled watermarks in streaming runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from millrace.monitoring.reports import RUN_KEYS, deduplicate_reports, sum_non_null
from millrace.operators.timeline import SLICE, Timeline

TIMELINE = Timeline(RUN_KEYS, "triggered_at", ["batch_no"])


def summarize_state_growth(reports: DataFrame, min_reports: int = 5) -> DataFrame:
    """Return each run's first, last and peak state row counts, and flag monotonic growth."""
    state_rows = col("state")
    states = deduplicate_reports(
        reports, sum_non_null(col("state_operators.rows_total")).alias("state")
    )
    state_changes = TIMELINE.sliced(states.filter(state_rows.isNotNull())).withColumns(
        {
            "fell": state_rows < lag(state_rows).over(TIMELINE.within_slice),
            "first_rows": when(TIMELINE.opens_slice, state_rows),
            "last_rows": when(TIMELINE.closes_slice, state_rows),
        }
    )
    slices = state_changes.groupBy(*RUN_KEYS, SLICE).agg(
        count("*").alias("reports"),
        F.max("first_rows").alias("first_rows"),
        F.max("last_rows").alias("last_rows"),
        F.max(state_rows).alias("peak_rows"),
        bool_or("fell").alias("fell"),
    )
    decreased_at_boundary = col("first_rows") < lag("last_rows").over(
        TIMELINE.across_slices
    )
    runs = (
        slices.withColumn("fell", col("fell") | decreased_at_boundary)
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("reports").alias("reports"),
            min_by("first_rows", SLICE).alias("first_rows"),
            max_by("last_rows", SLICE).alias("last_rows"),
            F.max("peak_rows").alias("peak_rows"),
            count_if("fell").alias("falls"),
        )
    )
    has_min_reports = col("reports") >= min_reports
    has_monotonic_growth = has_min_reports & expr(
        "falls = 0 AND last_rows > first_rows"
    )
    return runs.withColumn("only_grows", has_monotonic_growth).drop("falls")


def _find_stalls_per_slice(reports: DataFrame) -> DataFrame:
    """Group consecutive equal watermarks in each slice into stalls, with `stall_no` from 0."""
    changed = col("watermark_at") != lag("watermark_at").over(TIMELINE.within_slice)
    return (
        TIMELINE.sliced(reports)
        .withColumn("moved", changed)
        .withColumn("stall_no", count_if("moved").over(TIMELINE.within_slice))
        .groupBy(*RUN_KEYS, SLICE, "stall_no", "watermark_at")
        .agg(
            count("*").alias("stall_reports"),
            F.min("triggered_at").alias("stall_from"),
            F.sum("input_rows").alias("stall_rows"),
        )
    )


def _filter_candidate_stalls(stalls: DataFrame) -> DataFrame:
    """Keep each slice's longest stall, plus its first and last, which may span adjacent slices.

    No other stall can be the run's longest. The first also carries the slice's report count.
    """
    window = Window.partitionBy(*RUN_KEYS, SLICE)
    is_first = col("stall_no") == 0
    is_last = col("stall_no") == F.max("stall_no").over(window)
    is_longest = (
        row_number().over(window.orderBy(desc("stall_reports"), "stall_no")) == 1
    )
    report_count = when(is_first, F.sum("stall_reports").over(window))
    flagged = stalls.withColumns(
        {"kept": is_first | is_last | is_longest, "reports": report_count}
    )
    return flagged.filter("kept")


def find_watermark_stalls(reports: DataFrame) -> DataFrame:
    """Find each run's longest sequence of non-empty batches with an unchanged watermark."""
    watermarked = reports.filter(
        "input_rows > 0 AND watermark_at > timestamp_micros(0)"
    )
    batches = deduplicate_reports(watermarked, "watermark_at", "input_rows")
    candidates = _filter_candidate_stalls(_find_stalls_per_slice(batches))

    window = Window.partitionBy(*RUN_KEYS).orderBy(SLICE, "stall_no")
    changed = (col("stall_no") > 0) | (
        col("watermark_at") != lag("watermark_at").over(window)
    )
    stalls = (
        candidates.withColumn("moved", changed)
        .withColumn("position", count_if("moved").over(window))
        .groupBy(*RUN_KEYS, "position", "watermark_at")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("stall_reports").alias("stall_reports"),
            F.min("stall_from").alias("stall_from"),
            F.sum("stall_rows").alias("stall_rows"),
        )
    )
    longest_then_earliest = struct("stall_reports", -col("position"))
    stall = struct("stall_reports", "stall_from", "stall_rows")
    return (
        stalls.groupBy(*RUN_KEYS)
        .agg(
            F.sum("reports").alias("reports"),
            max_by("watermark_at", "position").alias("last_watermark"),
            max_by(stall, longest_then_earliest).alias("longest"),
        )
        .select(*RUN_KEYS, "reports", "last_watermark", "longest.*")
    )
