"""Jobs that compute windowed counts.

With a watermark, each window is appended once when it closes and its state is evicted. Without one,
late rows are never dropped, and the counts updated by each micro-batch are upserted into a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    when,
    xxhash64,
)

from millrace import run_job
from millrace.functions.times import parse_iso_timestamp
from millrace.jobs.common import (
    ALLOWED_LATENESS,
    BOUNDED_BATCHES,
    DAY_BOUNDARIES,
    RUN_TIME,
    load_bundled_job,
    with_window_bounds,
)
from millrace.jobs.file_feeds import RECURSIVE_LOOKUP_OPTIONS, PERSON_CSV_SCHEMA
from millrace.operators import (
    AddConstants,
    Filter,
    FlattenJson,
    RollUp,
    Select,
    Step,
    Watermark,
    WindowCount,
)
from millrace.replay import Replay
from millrace.replay.landing import archived_arrival, land_files
from millrace.sinks import (
    ConsoleSink,
    KeyedTableSink,
    Route,
    RoutedSink,
    SnapshotSink,
    TopicSink,
)
from millrace.sinks.base import COMPLETE, UPDATE
from millrace.sources import FileSource

# 2**14 HyperLogLog buckets keep the standard error of a distinct count below 1%.
SKETCH_SIZE_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def sliding_count_steps(time_col: str, key_col: str) -> list[Step]:
    """Return steps for a watermarked count per key in two-minute windows sliding every minute."""
    return [
        Watermark(time_col, ALLOWED_LATENESS),
        WindowCount(time_col, "2 minutes", slide="1 minute", keys=[key_col]),
        with_window_bounds(key_col, "count AS row_count"),
    ]


def declared_job_run(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Count adults' events per device kind, using a job config that covers every basic step."""
    replay = Replay(spark, sf_dir, "declared_job_run")
    return replay.run(
        load_bundled_job(
            replay, events=replay.path_of("people_events"), run_time=run_time
        )
    )


def stamped_count_to_console(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Print a running count of the people CSV records, windowed by run timestamp."""
    replay = Replay(spark, sf_dir, "stamped_count_to_console")
    job = load_bundled_job(
        replay, people=replay.folder_of("people_csv"), run_time=run_time
    )
    snapshot_route, _ = job.sink.routes
    return snapshot_route.read(spark, run_job(spark, job).schema)


def events_sliding_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count non-error events per type in sliding windows."""
    replay = Replay(spark, sf_dir, "events_sliding_count")
    steps = [
        Filter(["event_type <> 'error'"]),
        *sliding_count_steps("ts", "event_type"),
    ]
    return replay.run(replay.job(replay.stream("events"), steps))


def arrival_rate_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count people CSV records by file arrival time, since the feed has no event time."""
    replay = Replay(spark, sf_dir, "arrival_rate_count")
    input_dir = replay.folder_of("people_csv", land_files)
    source = FileSource(
        f"{input_dir}/*.csv",
        "csv",
        PERSON_CSV_SCHEMA,
        RECURSIVE_LOOKUP_OPTIONS,
        strict=True,
    )
    steps = [
        Select([archived_arrival().alias("arrived_at")]),
        AddConstants({"dummy_num1": "1"}),
        *sliding_count_steps("arrived_at", "dummy_num1"),
    ]
    return replay.run(replay.job(source, steps))


def sliding_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each person's events in sliding windows."""
    replay = Replay(spark, sf_dir, "sliding_count")
    steps = sliding_count_steps("event_time", "name")
    return replay.run(replay.job(replay.stream("people_events"), steps))


def watermark_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count activities arriving in daily batches. Late rows are excluded from closed windows."""
    replay = Replay(spark, sf_dir, "watermark_late_rows")
    feed = replay.deliveries(
        "people_events", DAY_BOUNDARIES, ["activity", "event_time"]
    )
    job = replay.job(feed.source, sliding_count_steps("event_time", "activity"))
    return job.sink.read(spark, replay.follow(job, feed).schema)


def topic_counts_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count intake activities by the event time in each payload, and publish the closed windows."""
    replay = Replay(spark, sf_dir, "topic_counts_to_topic")
    steps = [
        FlattenJson("activity string, time string"),
        Select(["activity", parse_iso_timestamp(col("time")).alias("event_time")]),
        *sliding_count_steps("event_time", "activity"),
    ]
    sink = TopicSink(replay.service("broker"), "enriched")
    return replay.run(replay.job(replay.topic("intake"), steps, sink))


def stacked_window_counts(
    spark: SparkSession, sf_dir: str, burst_threshold: int = 5
) -> DataFrame:
    """Count bursts (`burst_threshold` or more events per name in ten minutes) by site and hour."""
    replay = Replay(spark, sf_dir, "stacked_window_counts")
    steps = [
        Filter(["name IS NOT NULL"]),
        Watermark("event_time", ALLOWED_LATENESS),
        WindowCount("event_time", "10 minutes", keys=["site_id", "name"]),
        Filter([col("count") >= burst_threshold]),
        WindowCount("window", "1 hour", keys=["site_id"]),
        with_window_bounds("site_id", "count AS burst_count"),
    ]
    return replay.run(replay.job(replay.stream("people_events"), steps))


def _compute_final_counts(
    replay: Replay, count_step: WindowCount, before: list[Step]
) -> DataFrame:
    """Count events without a watermark, upserting each group's latest count into a table."""
    steps = [
        *before,
        count_step,
        with_window_bounds(*count_step.keys, "count AS row_count"),
    ]
    sink = KeyedTableSink(
        replay.place("counts"), keys=["window_start", *count_step.keys]
    )
    return replay.run(
        replay.job(replay.stream("people_events"), steps, sink, output_mode=UPDATE)
    )


def tumbling_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly counts per site and activity, including arbitrarily late rows."""
    hourly_count = WindowCount("event_time", "1 hour", keys=["site_id", "activity"])
    return _compute_final_counts(
        Replay(spark, sf_dir, "tumbling_count"), hourly_count, before=[]
    )


def tag_window_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tag occurrences in 90-minute windows sliding every hour."""
    explode_tags = Select(["event_time", "explode(tags) AS tag"])
    count_step = WindowCount("event_time", "90 minutes", slide="1 hour", keys=["tag"])
    return _compute_final_counts(
        Replay(spark, sf_dir, "tag_window_count"), count_step, [explode_tags]
    )


def rolling_day_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all events in 24-hour windows sliding every five minutes.

    The stream pre-aggregates into five-minute tumbling windows, so each row is counted once. Only
    those partial counts are rolled up into the 288 sliding windows that contain them.
    """
    replay = Replay(spark, sf_dir, "rolling_day_count")
    rollup_route = Route(
        SnapshotSink(replay.place("counts")),
        [
            RollUp("24 hours", slide="5 minutes"),
            with_window_bounds("count AS row_count"),
        ],
    )
    source = replay.stream("people_events")
    steps = [WindowCount("event_time", "5 minutes")]
    job = replay.job(source, steps, RoutedSink([rollup_route]), output_mode=COMPLETE)
    return rollup_route.read(spark, run_job(spark, job).schema)


def running_profile(events: DataFrame) -> DataFrame:
    """Aggregate events into one row of totals and estimates. Fixed-size sketches bound state."""

    def approx_distinct(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_SIZE_BITS))

    amount_quantiles = percentile_approx("amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return events.agg(
        count("*").alias("row_count"),
        approx_distinct("name").alias("distinct_names"),
        approx_distinct("session_id").alias("distinct_sessions"),
        amount_quantiles[0].alias("median_amount"),
        amount_quantiles[1].alias("p95_amount"),
    )


def feed_profile_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print a running profile of names, sessions and amounts, and return the final snapshot."""
    replay = Replay(spark, sf_dir, "feed_profile_estimate")
    snapshot_route = Route(SnapshotSink(replay.place("totals")))
    job = replay.job(
        replay.stream("people_events", BOUNDED_BATCHES),
        [running_profile],
        RoutedSink([snapshot_route, Route(ConsoleSink())]),
        output_mode=COMPLETE,
    )
    return snapshot_route.read(spark, run_job(spark, job).schema)
