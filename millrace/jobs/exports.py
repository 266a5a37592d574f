"""Jobs that export rows to data lakes, delimited files, topics and downstream jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from millrace import run_job, run_jobs
from millrace.jobs.common import DAY_BOUNDARIES, load_bundled_job
from millrace.operators import Filter, Select
from millrace.replay import Replay
from millrace.sinks import FileSink, SearchSink, TopicSink
from millrace.sources import FileSource


def partitioned_folder_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily event batches partitioned by event date, and return per-partition aggregates."""
    replay = Replay(spark, sf_dir, "partitioned_folder_sink")
    feed = replay.deliveries("people_events", DAY_BOUNDARIES)
    lake_sink = FileSink(replay.place("lake"), partition_by=["event_day"])
    job = replay.job(
        feed.source, [Select(["*", "date(event_time) AS event_day"])], lake_sink
    )
    return (
        lake_sink.read(spark, replay.follow(job, feed).schema)
        .groupBy("event_day")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").alias("amount_sum"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def csv_sink_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export follow-ups as gzipped, quoted, pipe-delimited files, and return the raw records."""
    replay = Replay(spark, sf_dir, "csv_sink_options")
    job = load_bundled_job(replay, followups=replay.path_of("people_followups"))
    header = "|".join(f'"{name}"' for name in run_job(spark, job).schema.names)
    lines_df = FileSource(job.sink.path, "text", "csv_record string").snapshot(spark)
    return lines_df.filter(col("csv_record") != header)


def nested_rows_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish events with decimals, arrays, structs and special characters as JSON messages."""
    replay = Replay(spark, sf_dir, "nested_rows_to_topic")
    projection = Select(
        ["event_id", "name", "amount", "tags", "device", "note", "event_time"]
    )
    sink = TopicSink(replay.service("broker"), "enriched")
    run_job(spark, replay.job(replay.stream("people_events"), [projection], sink))
    return sink.messages(spark)


def chained_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count payments per day and territory with two jobs that share only a topic."""
    replay = Replay(spark, sf_dir, "chained_jobs")
    brokers = replay.service("broker")
    events_path = replay.path_of("people_events")
    sites_path = replay.path_of("sites")
    run_job(
        spark,
        load_bundled_job(
            replay, "publish_payments", events=events_path, brokers=brokers
        ),
    )

    count_job = load_bundled_job(
        replay, "count_payments", sites=sites_path, brokers=brokers
    )
    [batch_counts_route] = count_job.sink.routes
    return (
        batch_counts_route.read(spark, run_job(spark, count_job).schema)
        .groupBy("event_day", "territory")
        .agg(F.sum("payment_count").alias("payment_count"))
    )


def fan_out_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run concurrent jobs that archive all events, publish payments and index alerts."""
    replay = Replay(spark, sf_dir, "fan_out_jobs")
    source = replay.stream("people_events")
    topic_sink = TopicSink(replay.service("broker"), "enriched")
    search_sink = SearchSink("spark", "people", replay.service("search"))
    archive_job = replay.job(source, name="archive")
    payments_job = replay.job(
        source, [Filter(["activity = 'pay'"])], topic_sink, name="payments"
    )
    alert_filter = Filter(["activity = 'error' OR amount < 0"])
    alerts_job = replay.job(source, [alert_filter], search_sink, name="alerts")
    run_jobs(spark, [archive_job, payments_job, alerts_job])

    read_schema = "event_id bigint, activity string, amount decimal(12,2)"
    outputs_by_job = {
        archive_job.name: archive_job.sink.read(spark, read_schema),
        payments_job.name: topic_sink.read(spark, read_schema),
        alerts_job.name: search_sink.read(spark, read_schema),
    }
    labelled_dfs = [
        df.select(lit(job_name).alias("job_name"), "event_id", "activity", "amount")
        for job_name, df in outputs_by_job.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)
