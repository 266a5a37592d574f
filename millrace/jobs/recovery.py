"""Jobs covering backfills and checkpoint recovery after a stop, config change or crash.

The `run_no` column identifies the run that wrote each row.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from millrace import Job, Restarts, backfill, run_job, start_job
from millrace.jobs.common import (
    ALLOWED_LATENESS,
    DAY_BOUNDARIES,
    STOP_TIME,
    load_bundled_job,
    with_run_numbers,
    with_window_bounds,
)
from millrace.jobs.joins import (
    EVENT_COLUMNS,
    FOLLOWUP_COLUMNS,
    PAIR_COLUMNS,
    join_followups_within_hour,
)
from millrace.jobs.topic_feeds import POSITION_COLUMNS
from millrace.operators import (
    AddConstants,
    Filter,
    Select,
    Watermark,
    WindowCount,
    apply_steps,
)
from millrace.options import to_folder_address
from millrace.replay import Deliveries, Replay
from millrace.replay.faults import FaultySink
from millrace.sinks import Batch, FileSink, KeyedTableSink, TopicSink
from millrace.sources import FileSource, TopicSource


def restart_folder_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the events over three runs of the same job. The third run has no new input."""
    replay = Replay(spark, sf_dir, "restart_folder_delivery")
    columns = ["event_id", "name", "activity", "event_time", "landed_at"]
    feed = replay.deliveries("people_events", [STOP_TIME], columns)
    return replay.run_in_turn(with_run_numbers([replay.job(feed.source)] * 3), feed)


def restart_window_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart an hourly count per site. Open windows keep their state; closed ones stay closed."""
    replay = Replay(spark, sf_dir, "restart_window_count")
    feed = replay.deliveries("people_events", [STOP_TIME], ["site_id", "event_time"])
    steps = [
        Watermark("event_time", ALLOWED_LATENESS),
        WindowCount("event_time", "1 hour", keys=["site_id"]),
        with_window_bounds("site_id", "count AS row_count"),
    ]
    return replay.run_in_turn(
        with_run_numbers([replay.job(feed.source, steps)] * 2), feed
    )


def restart_interval_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart an interval join of events and follow-ups, matching new rows to restored state."""
    replay = Replay(spark, sf_dir, "restart_interval_join")
    events = replay.deliveries("people_events", [STOP_TIME], EVENT_COLUMNS)
    followups = replay.deliveries("people_followups", [STOP_TIME], FOLLOWUP_COLUMNS)
    source = join_followups_within_hour(events.source, followups.source, lateness=None)
    job = replay.job(source, [Select(PAIR_COLUMNS)])
    return replay.run_in_turn(with_run_numbers([job] * 2), events, followups)


def restart_with_changed_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume a job with a wider schema and a stricter filter, which apply only to new files."""
    replay = Replay(spark, sf_dir, "restart_with_changed_steps")
    feed = replay.deliveries(
        "people_json", [STOP_TIME], ["raw_line"], file_format="text"
    )
    config_names = ["named_people", "named_people_with_town"]
    jobs = [load_bundled_job(replay, name, people=feed.inbox) for name in config_names]
    return replay.run_in_turn(with_run_numbers(jobs), feed)


def _intake_source(feed: Deliveries, starting_offsets: str) -> TopicSource:
    options = {"subscribe": "intake", "startingOffsets": starting_offsets}
    return TopicSource(to_folder_address(feed.inbox), options, keep=POSITION_COLUMNS)


def restart_topic_from_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start at 'latest' twice, skipping the initial backlog but not records sent between runs."""
    replay = Replay(spark, sf_dir, "restart_topic_from_latest")
    feed = replay.topic_deliveries("intake", DAY_BOUNDARIES[:2])
    before_start, while_running, while_stopped = feed.numbers
    first_job, second_job = with_run_numbers(
        [replay.job(_intake_source(feed, "latest"))] * 2
    )

    feed.deliver(before_start)
    with start_job(spark, replace(first_job, trigger=None)) as first_run:
        feed.deliver(while_running)
        first_run.catch_up()
    feed.deliver(while_stopped)
    return replay.run(second_job)


def crash_replay_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count copies of each message after a crash between publishing and committing the first batch.

    Delivery is at-least-once: no message is lost, and only that batch is published twice.
    """
    replay = Replay(spark, sf_dir, "crash_replay_to_topic")
    feed = replay.topic_deliveries("intake", DAY_BOUNDARIES[:1])
    topic_sink = TopicSink(replay.service("broker"), "enriched")
    faulty_sink = FaultySink(
        topic_sink, "crashed before the checkpoint", after_writing=True, armed=True
    )
    job = replay.job(
        _intake_source(feed, "earliest"),
        sink=faulty_sink,
        restarts=Restarts(1, first_wait=0),
    )
    for delivery_no in feed.numbers:
        feed.deliver(delivery_no)
        run = run_job(spark, job)
    messages_df = topic_sink.read(spark, run.schema)
    return messages_df.groupBy(*POSITION_COLUMNS, "value").agg(
        count("*").alias("copies")
    )


def backfill_then_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill historical payments as a batch, then stream later ones into the same table.

    The backfill is then rerun to simulate a retry. It is idempotent, so the table is unchanged.
    """
    replay = Replay(spark, sf_dir, "backfill_then_stream")
    payment_steps = [
        Filter(["activity = 'pay'", "amount IS NOT NULL"]),
        Select(["event_id", "name", "amount", "date(event_time) AS event_day"]),
    ]
    sink = FileSink(replay.place("payments"), shared=True)
    columns = ["event_id", "name", "activity", "amount", "event_time"]
    feed = replay.deliveries("people_events", [STOP_TIME], columns)

    def build_load_job(loaded_by: str, source: FileSource) -> Job:
        return replay.job(
            source, [*payment_steps, AddConstants({"loaded_by": loaded_by})], sink
        )

    backfill_job = build_load_job("backfill", feed.held_back(0))
    backfill(spark, backfill_job)
    feed.deliver(1)
    run = run_job(spark, build_load_job("stream", feed.source))
    backfill(spark, backfill_job)
    return sink.read(spark, run.schema)


def late_count_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream hourly counts per site into a table, then correct them for late-arriving rows.

    The repair recounts the closed windows from the stored input and upserts only the counts that
    differ, so its second run is a no-op.
    """
    replay = Replay(spark, sf_dir, "late_count_repair")
    feed = replay.deliveries("people_events", DAY_BOUNDARIES, ["site_id", "event_time"])
    count_steps = [
        WindowCount("event_time", "1 hour", keys=["site_id"]),
        with_window_bounds("site_id", "count AS row_count"),
    ]
    keys = ["window_start", "window_end", "site_id"]
    add_streamed_count = Select([*keys, "row_count AS streamed_count", "row_count"])
    sink = KeyedTableSink(replay.place("counts"), keys=keys, sparse=True)
    steps = [
        Watermark("event_time", ALLOWED_LATENESS),
        *count_steps,
        add_streamed_count,
    ]
    schema = replay.follow(replay.job(feed.source, steps, sink), feed).schema

    input_df = feed.source.snapshot(spark)
    watermark = input_df.selectExpr(
        f"max(event_time) - INTERVAL {ALLOWED_LATENESS}"
    ).scalar()
    recount_df = apply_steps(input_df, count_steps).filter(
        col("window_end") <= watermark
    )
    for attempt in range(2):
        diff_df = recount_df.subtract(sink.read(spark, schema).drop("streamed_count"))
        updates_df = diff_df.selectExpr(
            *keys, "bigint(NULL) AS streamed_count", "row_count"
        )
        sink.write_batch(updates_df, Batch("repair", attempt, from_tables=True))
    return sink.read(spark, schema).fillna({"streamed_count": 0})
