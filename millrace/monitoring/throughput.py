"""Throughput and batch duration metrics for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from millrace.functions.times import utc_hour
from millrace.monitoring.reports import (
    REPORT_KEYS,
    deduplicate_reports,
    sum_non_null,
    trigger_ms,
)

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY. All sketches for a sink are merged in a
# single task, so they are kept as small as that error bound allows.
QUANTILE_ACCURACY = 1_000


def _timed_batches(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated non-empty batches that reported a trigger duration."""
    timed_reports = reports.filter(
        "input_rows > 0 AND duration_ms.trigger_execution IS NOT NULL"
    )
    return deduplicate_reports(timed_reports, trigger_ms(), *columns)


def per_hour(reports: DataFrame) -> DataFrame:
    """Aggregate input rows and processing time per job and UTC hour.

    `rows_per_second` uses only the reports that have a trigger duration.
    """
    timed_rows = F.sum(when(col("trigger_ms").isNotNull(), col("input_rows")))
    return (
        deduplicate_reports(reports, "input_rows", trigger_ms())
        .groupBy("query_id", utc_hour(col("triggered_at")).alias("hour_start"))
        .agg(
            count("*").alias("reports"),
            count_if(col("input_rows") == 0).alias("idle_reports"),
            F.sum("input_rows").alias("input_rows"),
            F.sum("trigger_ms").alias("busy_ms"),
            try_divide(timed_rows * 1000.0, F.sum("trigger_ms")).alias(
                "rows_per_second"
            ),
        )
    )


def duration_quantiles(reports: DataFrame) -> DataFrame:
    """Compute batch duration quantiles and the maximum duration per sink.

    Quantiles are approximated from sketches built locally in each task.
    """
    estimates = percentile_approx(
        "trigger_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _timed_batches(reports, "sink")
        .groupBy("sink")
        .agg(
            count("*").alias("reports"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("trigger_ms").alias("max_ms"),
        )
    )


def fit_batch_cost_model(reports: DataFrame, min_reports: int = 5) -> DataFrame:
    """Fit each job's batch duration as `overhead_ms + ms_per_row * input_rows` by least squares."""
    return (
        _timed_batches(reports, "input_rows")
        .groupBy("query_id")
        .agg(
            count("*").alias("reports"),
            regr_intercept("trigger_ms", "input_rows").alias("overhead_ms"),
            regr_slope("trigger_ms", "input_rows").alias("ms_per_row"),
            (F.min("input_rows") < F.max("input_rows")).alias("sizes_differ"),
        )
        .filter((col("reports") >= min_reports) & col("sizes_differ"))
        .drop("sizes_differ")
    )


@dataclass(frozen=True)
class BatchAlerts:
    """A step that keeps the reports exceeding the duration or state size threshold.

    Adds a `reason` column: 'slow', 'large' or 'both'.
    """

    longest_ms: int = 10_000
    most_state_bytes: int = 16 * 2**20

    def __call__(self, reports: DataFrame) -> DataFrame:
        state_bytes = coalesce(
            sum_non_null(col("state_operators.memory_bytes")), lit(0)
        )
        is_slow = col("trigger_ms") > self.longest_ms
        is_large = col("state_bytes") > self.most_state_bytes
        reason = (
            when(is_slow & is_large, "both").when(is_slow, "slow").otherwise("large")
        )
        return (
            reports.select(*REPORT_KEYS, trigger_ms(), state_bytes.alias("state_bytes"))
            .filter(is_slow | is_large)
            .withColumn("reason", reason)
        )
