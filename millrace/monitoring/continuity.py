"""Detect downtime, data loss and reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
)

from millrace.functions.times import MILLISECOND, elapsed
from millrace.monitoring.reports import REPORT_KEYS, RUN_KEYS, deduplicate_reports
from millrace.operators.materialize import materialize
from millrace.operators.timeline import Timeline


def _summarize_runs(reports: DataFrame) -> DataFrame:
    batches = reports.groupBy(*RUN_KEYS, "batch_no").agg(
        F.min("triggered_at").alias("first_at"),
        F.max("triggered_at").alias("last_at"),
        bool_or(col("input_rows") > 0).alias("processed"),
    )
    return batches.groupBy(*RUN_KEYS).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        (F.max("batch_no") - F.min("batch_no") + 1 - count("*")).alias(
            "unreported_batches"
        ),
        count_if("processed").alias("processed"),
    )


def _count_first_attempts(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the batches each run processed that no earlier run of the same job had processed.

    Duplicates are dropped before the join. Each side gets its own shuffle, so Spark can split the
    skewed partition of a long run.
    """
    return (
        reports.filter("input_rows > 0")
        .select(*RUN_KEYS, "batch_no")
        .distinct()
        .join(runs, RUN_KEYS)
        .groupBy("query_id", "batch_no")
        .agg(F.min(struct("first_at", "run_id"))["run_id"].alias("run_id"))
        .groupBy(*RUN_KEYS)
        .agg(count("*").alias("first_attempts"))
    )


def audit_restarts(reports: DataFrame) -> DataFrame:
    """Number each job's runs and report the preceding downtime and missing or replayed batches.

    `unreported_batches` counts the batch numbers missing within a run; `replayed_batches` counts
    the batches that an earlier run had already processed.
    """
    runs = materialize(_summarize_runs(reports), "runs")
    timeline = Timeline(["query_id"], "first_at", ["run_id"])
    numbered_runs = timeline.with_position(runs, "run_no")
    with_previous_stop = timeline.with_previous(numbered_runs, "last_at", "stopped_at")
    return with_previous_stop.join(
        _count_first_attempts(reports, runs), RUN_KEYS, "left"
    ).select(
        *RUN_KEYS,
        col("run_no").cast("int"),
        "first_at",
        "last_at",
        elapsed(col("stopped_at"), col("first_at"), MILLISECOND).alias("downtime_ms"),
        "unreported_batches",
        (col("processed") - coalesce("first_attempts", lit(0))).alias(
            "replayed_batches"
        ),
    )


def find_offset_discontinuities(reports: DataFrame) -> DataFrame:
    """Find batches whose start offset differs from the previous end offset: a 'gap' or 'rewind'.

    Sources are identified by their position in the job's source list and tracked across runs.
    """
    sources = reports.select(
        *REPORT_KEYS, posexplode("sources").alias("index", "source")
    )
    source_offsets = deduplicate_reports(
        sources.filter("source IS NOT NULL"),
        (col("index") + 1).alias("source_no"),
        "source.description",
        "source.start_offset",
        "source.end_offset",
    )
    timeline = Timeline(
        ["query_id", "source_no"], "triggered_at", ["batch_no", "run_id"]
    )
    return (
        timeline.with_previous(source_offsets, "end_offset", "previous_end")
        .filter("start_offset <> previous_end")
        .selectExpr(
            *REPORT_KEYS,
            "source_no",
            "description",
            "previous_end",
            "start_offset",
            "IF(start_offset > previous_end, 'gap', 'rewind') AS kind",
        )
    )
