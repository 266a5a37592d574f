"""Profile a feed's fields, late data and join keys before writing a job for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_parse_json,
    unix_micros,
    when,
)

from millrace.functions.json_text import is_json_object, json_type
from millrace.functions.times import MINUTE
from millrace.operators.materialize import materialize
from millrace.operators.parsing import with_column_no_inline
from millrace.operators.timeline import SLICE, Timeline


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Count top-level JSON fields by topic and type, with first-seen and last-seen timestamps.

    Requires `topic`, `sent_at` and `value`. Ignores messages that are not complete JSON objects.
    """
    message = when(is_json_object(col("value")), try_parse_json("value"))
    parsed = with_column_no_inline(messages, "message", message).select(
        "topic", "sent_at", "message"
    )
    fields = messages.sparkSession.tvf.variant_explode(col("message").outer())
    return (
        parsed.lateralJoin(fields)
        .groupBy(
            "topic",
            col("key").alias("field"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def _compute_high_watermarks(df: DataFrame) -> DataFrame:
    """For each arrival time, compute the maximum event time of all rows that arrived earlier.

    The single-partition window across time slices processes only one row per minute of the feed.
    """
    timeline = Timeline([], "arrived_at")
    arrivals = timeline.sliced(
        df.groupBy("arrived_at").agg(F.max("event_time").alias("newest"))
    )
    prior_slice_max = arrivals.groupBy(SLICE).agg(
        F.max(F.max("newest")).over(timeline.earlier_slices).alias("carried")
    )
    preceding_window = timeline.within_slice.rowsBetween(Window.unboundedPreceding, -1)
    watermark = greatest("carried", F.max("newest").over(preceding_window))
    return arrivals.join(prior_slice_max, SLICE).select(
        "arrived_at", watermark.alias("mark")
    )


def count_late_rows(
    df: DataFrame,
    event_time_column: str,
    arrival_time_column: str,
    delays_minutes: Sequence[int],
) -> DataFrame:
    """Count the rows that would be late under each watermark delay, ignoring null timestamps."""
    events = df.select(
        col(event_time_column).alias("event_time"),
        col(arrival_time_column).alias("arrived_at"),
    ).filter("event_time IS NOT NULL AND arrived_at IS NOT NULL")
    lateness_micros = unix_micros("mark") - unix_micros("event_time")
    delay_stats = [
        struct(
            lit(minutes).alias("delay_minutes"),
            count("*").alias("timed_rows"),
            count_if(lateness_micros >= minutes * MINUTE).alias("late_rows"),
        )
        for minutes in delays_minutes
    ]
    watermarks = materialize(_compute_high_watermarks(events), "marks")
    totals = events.join(watermarks, "arrived_at").agg(
        array(*delay_stats).alias("per_delay")
    )
    return totals.select(inline("per_delay"))


def top_keys_by_join_size(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, top_n: int
) -> DataFrame:
    """Return the `top_n` join keys by output row count, without running the join."""
    join_keys = left.select(
        col(left_key).alias("join_key"), lit(True).alias("is_left")
    ).union(right.select(right_key, lit(False)))
    return (
        join_keys.filter("join_key IS NOT NULL")
        .groupBy("join_key")
        .agg(
            count_if("is_left").alias("left_rows"),
            count_if(~col("is_left")).alias("right_rows"),
        )
        .withColumn("pairs", col("left_rows").cast("double") * col("right_rows"))
        .filter("pairs > 0")
        .orderBy(desc("pairs"), "join_key")
        .limit(top_n)
    )
