"""Parse and summarize the events recorded by this library's streaming listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from millrace.operators import FlattenJson
from millrace.streaming.listeners import STARTED, TERMINATED

EVENT_SCHEMA = (
    "event string, eventNo bigint, id string, runId string, name string, timestamp timestamp,"
    " batchId bigint, numInputRows bigint, error string"
)


def parse_events(raw_df: DataFrame) -> DataFrame:
    """Parse the `value` column into one typed row per event, dropping crash-truncated records."""
    return raw_df.transform(FlattenJson(EVENT_SCHEMA)).selectExpr(
        *raw_df.drop("value").columns,
        "name AS job_name",
        "id AS query_id",
        "runId AS run_id",
        "eventNo AS event_no",
        "event AS kind",
        "timestamp AS happened_at",
        "batchId AS batch_no",
        "numInputRows AS input_rows",
        "error",
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from a metrics file, directory or glob."""
    return parse_events(spark.read.text(path))


def summarize_events(events: DataFrame, *keys: str) -> DataFrame:
    """Count run starts, terminations, failures and input rows, grouped by `keys`."""
    kind = col("kind")
    failed_at = when(col("error").isNotNull(), col("happened_at"))
    return events.groupBy(*keys).agg(
        F.min("happened_at").alias("first_at"),
        count_if(kind == STARTED).alias("starts"),
        count_if(kind == TERMINATED).alias("ends"),
        count("error").alias("failures"),
        max_by("error", failed_at).alias("last_error"),
        coalesce(F.sum("input_rows"), lit(0)).alias("input_rows"),
    )
