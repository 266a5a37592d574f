"""Jobs that record their own progress metrics or process the metrics of other queries."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from millrace import MetricsFile, MetricsTopic, run_jobs, start_job
from millrace.jobs.common import DAY_BOUNDARIES, STOP_TIME
from millrace.jobs.topic_feeds import POSITION_COLUMNS
from millrace.monitoring import events, notices
from millrace.monitoring.throughput import BatchAlerts
from millrace.operators import AddConstants
from millrace.replay import Replay
from millrace.replay.faults import FaultySink
from millrace.sinks import FileSink, TopicSink

OUTAGE_MESSAGE = "sink unavailable"


def progress_table(
    spark: SparkSession, sf_dir: str, trigger_interval: str = "50 milliseconds"
) -> DataFrame:
    """Run a polling job over four daily deliveries and return the events in its metrics file."""
    replay = Replay(spark, sf_dir, "progress_table")
    feed = replay.deliveries("people_followups", DAY_BOUNDARIES)
    metrics = MetricsFile(replay.place("metrics.jsonl"))
    add_tag = AddConstants({"dummy_num1": "1"})
    replay.follow(
        replay.job(
            feed.source, [add_tag], trigger=trigger_interval, listeners=[metrics]
        ),
        feed,
    )

    event_no = row_number().over(Window.partitionBy("run_id").orderBy("event_no"))
    return (
        events.read_events(spark, metrics.path)
        .filter("input_rows IS NULL OR input_rows > 0")
        .select(event_no.alias("event_no"), "kind", "input_rows", "error")
    )


def progress_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two jobs concurrently and summarize each from their shared metrics topic."""
    replay = Replay(spark, sf_dir, "progress_topic")
    topic = MetricsTopic(replay.service("broker"), "metrics")
    listeners = [topic, MetricsFile(replay.place("metrics.jsonl"))]
    sources = {
        name: replay.stream(f"people_{name}") for name in ("events", "followups")
    }
    jobs = [
        replay.job(source, name=name, listeners=listeners)
        for name, source in sources.items()
    ]
    run_jobs(spark, jobs)

    summary_df = events.summarize_events(
        events.parse_events(topic.sink.messages(spark)), "job_name", "topic"
    )
    return summary_df.select(
        "job_name", "topic", "starts", "ends", "failures", "input_rows"
    )


def failed_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject a sink failure mid-run, restart, and summarize both runs from the metrics file."""
    replay = Replay(spark, sf_dir, "failed_run_report")
    feed = replay.deliveries("people_followups", [STOP_TIME])
    before_outage, during_outage = feed.numbers
    sink = FaultySink(FileSink(replay.place("followups")), OUTAGE_MESSAGE)
    metrics = MetricsFile(replay.place("metrics.jsonl"))
    job = replay.job(feed.source, sink=sink, trigger="0 seconds", listeners=[metrics])

    try:
        with start_job(spark, job) as first_run:
            feed.deliver(before_outage)
            first_run.catch_up()
            sink.armed = True
            feed.deliver(during_outage)
            first_run.catch_up()
    except StreamingQueryException as exc:
        if OUTAGE_MESSAGE not in str(exc):
            raise
    sink.armed = False
    with start_job(spark, job) as second_run:
        second_run.catch_up()

    runs_df = events.summarize_events(
        events.read_events(spark, metrics.path), "query_id", "run_id"
    )
    return runs_df.select(
        row_number()
        .over(Window.partitionBy("query_id").orderBy("first_at"))
        .alias("run_no"),
        when(col("failures") > 0, "failed").otherwise("success").alias("outcome"),
        coalesce(col("last_error").contains(OUTAGE_MESSAGE), lit(False)).alias(
            "error_recorded"
        ),
        "input_rows",
    )


def metrics_topic_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the metrics topic's status messages and JSON progress reports into a typed table."""
    replay = Replay(spark, sf_dir, "metrics_topic_to_table")
    return replay.run(
        replay.job(replay.topic("metrics", POSITION_COLUMNS), [notices.type_messages])
    )


def slow_batch_alerts(
    spark: SparkSession, sf_dir: str, alert_step: BatchAlerts = BatchAlerts()
) -> DataFrame:
    """Publish an alert for each progress report over the batch duration or state size threshold."""
    replay = Replay(spark, sf_dir, "slow_batch_alerts")
    sink = TopicSink(replay.service("broker"), "alerts", exact_times=True)
    return replay.run(replay.job(replay.stream("batch_progress"), [alert_step], sink))
