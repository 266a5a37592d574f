"""Health reports across jobs, built from streaming progress records and metrics files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.monitoring import (
    continuity,
    feeds,
    lineage,
    notices,
    reports,
    state,
    throughput,
)
from millrace.replay import Replay, read_table

PROGRESS_TABLE = "batch_progress"
METRICS_FILES = "metrics_files"


def metrics_file_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract individual reports from metrics files containing concatenated or truncated JSON."""
    return notices.split_reports(read_table(spark, sf_dir, METRICS_FILES))


def metrics_file_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count runs per day by outcome and error class."""
    return notices.count_daily_outcomes(read_table(spark, sf_dir, METRICS_FILES))


def hourly_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report input row counts and processing rates per job and hour."""
    return throughput.per_hour(read_table(spark, sf_dir, PROGRESS_TABLE))


def metrics_topic_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report hourly throughput directly from the JSON that jobs publish to the metrics topic."""
    messages_df = (
        Replay(spark, sf_dir, "metrics_topic_throughput")
        .topic("metrics")
        .snapshot(spark)
    )
    return throughput.per_hour(reports.from_json(messages_df))


def batch_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate batch duration percentiles per sink to identify slow sinks."""
    return throughput.duration_quantiles(read_table(spark, sf_dir, PROGRESS_TABLE))


def batch_cost_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each job's batch overhead and per-row cost to tune batch sizes and trigger intervals."""
    return throughput.fit_batch_cost_model(read_table(spark, sf_dir, PROGRESS_TABLE))


def restart_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each job's runs with their downtime and counts of replayed and unreported batches."""
    return continuity.audit_restarts(read_table(spark, sf_dir, PROGRESS_TABLE))


def offset_continuity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps and rewinds in source offsets, which may indicate data loss or duplication."""
    return continuity.find_offset_discontinuities(
        read_table(spark, sf_dir, PROGRESS_TABLE)
    )


def state_growth_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag runs whose state grows monotonically, as in a join without a watermark."""
    return state.summarize_state_growth(read_table(spark, sf_dir, PROGRESS_TABLE))


def watermark_stall_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect runs whose watermark stalls despite new input, preventing windows from closing."""
    return state.find_watermark_stalls(read_table(spark, sf_dir, PROGRESS_TABLE))


def feed_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each feed's downstream lineage to assess the impact of bad data."""
    return lineage.find_shortest_paths(
        lineage.build_lineage_edges(read_table(spark, sf_dir, PROGRESS_TABLE))
    )


def lateness_profile(
    spark: SparkSession,
    sf_dir: str,
    delays_minutes: Sequence[int] = (1, 10, 60, 360, 1440),
) -> DataFrame:
    """Count late events for each candidate watermark delay to help choose one."""
    events_df = read_table(spark, sf_dir, "people_events")
    return feeds.count_late_rows(events_df, "event_time", "landed_at", delays_minutes)


def join_key_profile(spark: SparkSession, sf_dir: str, top_n: int = 100) -> DataFrame:
    """List the join keys producing the most rows when joining events (left) to follow-ups (right)."""
    events_df = read_table(spark, sf_dir, "people_events")
    followups_df = read_table(spark, sf_dir, "people_followups")
    return feeds.top_keys_by_join_size(
        events_df, "name", followups_df, "namerino", top_n
    )
