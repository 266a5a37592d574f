"""Parse metrics that mix plain-text start and termination notices with JSON progress reports.

Many streaming jobs log this way, either to a topic with one message per entry, or to one file per
run with no delimiter between entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    instr,
    posexplode,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
)

from millrace.functions.json_text import adjacent_objects
from millrace.functions.text import strip_prefix
from millrace.functions.times import parse_iso_timestamp, utc_date
from millrace.operators import FlattenJson

# Prefixes of the start and termination notices.
STARTED = "query started at "
CLOSING = "query terminated"
SUCCEEDED = "query terminated with success"
FAILED = "query terminated with exception: "

REPORT_SCHEMA = (
    "id string, runId string, batchId bigint, timestamp string, numInputRows bigint,"
    " durationMs struct<triggerExecution: bigint>, sink struct<description: string>"
)


def _report_fields() -> dict[str, Column]:
    return {
        "run_id": col("runId"),
        "batch_no": col("batchId"),
        "triggered_at": parse_iso_timestamp(col("timestamp")),
        "input_rows": col("numInputRows"),
        "trigger_ms": col("durationMs.triggerExecution"),
    }


def _substring_from_marker(text: Column, marker: str) -> Column:
    """Return the substring starting at the first `marker`, or null if it is not found."""
    position = instr(text, marker)
    return when(position > 0, substr(text, position))


def type_messages(messages: DataFrame) -> DataFrame:
    """Classify messages, replacing `value` with `kind`, the report fields and any error message.

    `kind` is 'started', 'success', 'failed', 'progress' or 'unreadable'.
    """
    text = col("value")
    is_report = col("runId").isNotNull()
    kind = (
        when(text.startswith(STARTED), "started")
        .when(text.startswith(SUCCEEDED), "success")
        .when(text.startswith(FAILED), "failed")
        .when(is_report, "progress")
        .otherwise("unreadable")
    )
    fields = {"query_id": col("id"), **_report_fields()}
    return messages.transform(
        FlattenJson(REPORT_SCHEMA, flag_column="_readable")
    ).select(
        *messages.drop("value").columns,
        kind.alias("kind"),
        *(when(is_report, field).alias(name) for name, field in fields.items()),
        strip_prefix(text, FAILED).alias("error"),
    )


def split_reports(files: DataFrame) -> DataFrame:
    """Explode `log_text` into one row per complete report, numbered from 1 per `file_name`.

    The termination notice is stripped first because its error message may contain braces.
    """
    reports = _substring_from_marker(substring_index("log_text", CLOSING, 1), "{")
    return (
        files.select(
            "file_name", posexplode(adjacent_objects(reports)).alias("index", "value")
        )
        .transform(FlattenJson(REPORT_SCHEMA))
        .select(
            "file_name",
            (col("index") + 1).alias("report_no"),
            *(field.alias(name) for name, field in _report_fields().items()),
            col("sink.description").alias("sink"),
        )
    )


def count_daily_outcomes(files: DataFrame) -> DataFrame:
    """Count log files by UTC day, run outcome and error class.

    `latest_file` is the group's most recently modified file, a starting point for debugging.
    """
    notice = col("notice")
    outcome = (
        when(notice.startswith(SUCCEEDED), "success")
        .when(notice.startswith(FAILED), "failed")
        .otherwise("unfinished")
    )
    return (
        files.withColumn("notice", _substring_from_marker(col("log_text"), CLOSING))
        .groupBy(
            utc_date(col("modified_at")).alias("modified_day"),
            outcome.alias("outcome"),
            regexp_extract(strip_prefix(notice, FAILED), r"\A[^:\n]*", 0).alias(
                "error_class"
            ),
        )
        .agg(
            count("*").alias("file_count"),
            F.max(struct("modified_at", "file_name"))["file_name"].alias("latest_file"),
        )
    )
