"""Row-level transformation jobs. Their streaming queries are stateless and do not shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, row_number

from millrace.functions.text import salted_hash
from millrace.jobs.common import DAY_BOUNDARIES, load_bundled_job
from millrace.operators import (
    AddConstants,
    Constant,
    Filter,
    RemoveColumns,
    SampleByKey,
    Select,
    StampBatchTime,
)
from millrace.replay import Replay


def add_constants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add string and typed constant columns to the follow-ups, overwriting `outcome`."""
    replay = Replay(spark, sf_dir, "add_constants")
    constants = {
        "dummy_num1": "1",
        "dummy_num2": "2",
        "priority": Constant(3, "int"),
        "valid_from": Constant("2025-03-01", "date"),
        "outcome": "archived",
    }
    steps = [
        Select(["followup_id", "namerino", "outcome", "event_time"]),
        AddConstants(constants),
    ]
    return replay.run(replay.job(replay.stream("people_followups"), steps))


def remove_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop PII columns from the events, ignoring any that are missing from the input."""
    replay = Replay(spark, sf_dir, "remove_columns")
    pii_columns = ["name", "surname", "age", "tags", "device", "note", "nickname"]
    steps = [RemoveColumns(pii_columns), RemoveColumns([])]
    return replay.run(replay.job(replay.stream("people_events"), steps))


def filter_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep non-kiosk purchase funnel events with a positive amount from people aged 18 to 65."""
    replay = Replay(spark, sf_dir, "filter_rows")
    conditions = [
        "age BETWEEN 18 AND 65",
        "activity IN ('cart', 'pay', 'confirm')",
        "amount > 0",
        "device.kind <> 'kiosk'",
    ]
    columns = [
        "event_id",
        "name",
        "age",
        "activity",
        "amount",
        "device.kind AS device_kind",
    ]
    steps = [Filter(conditions), Filter([]), Select(columns)]
    return replay.run(replay.job(replay.stream("people_events"), steps))


def select_exprs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the events with SQL expressions on string, numeric, timestamp and nested columns."""
    replay = Replay(spark, sf_dir, "select_exprs")
    expressions = [
        "event_id AS id",
        "concat(name, ' ', surname) AS full_name",
        "IF(age BETWEEN 0 AND 120, int(age DIV 10) * 10, NULL) AS age_band",
        "bigint(amount * 100) AS amount_cents",
        "date_trunc('hour', event_time) AS event_hour",
        "bigint(floor((unix_micros(landed_at) - unix_micros(event_time)) * 0.000001BD))"
        " AS delay_seconds",
        "coalesce(device.kind, 'unknown') AS device_kind",
        "array_size(tags) AS tag_count",
    ]
    return replay.run(replay.job(replay.stream("people_events"), [Select(expressions)]))


def step_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a config-defined pipeline with repeated step types and one disabled step."""
    replay = Replay(spark, sf_dir, "step_chain")
    return replay.run(
        load_bundled_job(replay, followups=replay.path_of("people_followups"))
    )


def stamp_batch_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the batch timestamp to daily follow-up deliveries, then rank the written timestamps."""
    replay = Replay(spark, sf_dir, "stamp_batch_time")
    columns = ["followup_id", "namerino", "landed_at"]
    time_column = "spark_process_time"
    feed = replay.deliveries("people_followups", DAY_BOUNDARIES, columns)
    job = replay.job(feed.source, [StampBatchTime(time_column)])
    output_df = job.sink.read(spark, replay.follow(job, feed).schema)

    # The unpartitioned window stays small: one timestamp per delivery, regardless of row count.
    rank = row_number().over(Window.orderBy(time_column))
    ranks_df = output_df.select(time_column).distinct().withColumn("stamp_rank", rank)
    return output_df.join(broadcast(ranks_df), time_column).drop(time_column)


def masked_feed_export(
    spark: SparkSession, sf_dir: str, salt: str = "export-1:"
) -> DataFrame:
    """Export the events with a deterministic salted hash in place of the name and no other PII."""
    replay = Replay(spark, sf_dir, "masked_feed_export")
    token = salted_hash(col("name"), salt).alias("name_token")
    columns = [
        "event_id",
        token,
        "age >= 18 AS is_adult",
        "activity",
        "site_id",
        "event_time",
    ]
    return replay.run(replay.job(replay.stream("people_events"), [Select(columns)]))


def sampled_feed(spark: SparkSession, sf_dir: str, fraction: float = 0.1) -> DataFrame:
    """Deterministically sample a fraction of sessions, keeping all of their events."""
    replay = Replay(spark, sf_dir, "sampled_feed")
    columns = ["event_id", "session_id", "name", "activity", "event_time"]
    steps = [SampleByKey("session_id", fraction), Select(columns)]
    return replay.run(replay.job(replay.stream("people_events"), steps))
