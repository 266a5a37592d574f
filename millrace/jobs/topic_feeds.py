"""Jobs that consume message topics."""

from __future__ import annotations

import threading
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    json_object_keys,
    sort_array,
    split,
    substring_index,
)

from millrace import AVAILABLE_NOW, Job, load_job, run_job
from millrace.functions.text import strip_prefix
from millrace.functions.times import parse_iso_timestamp
from millrace.jobs.common import (
    BOUNDED_BATCHES,
    JOB_CONFIG_DIR,
    RUN_TIME,
    load_bundled_job,
)
from millrace.monitoring.feeds import profile_json_fields
from millrace.operators import Filter, FlattenJson, Select
from millrace.replay import Replay
from millrace.replay.faults import FaultySink
from millrace.sinks import FileSink, Route, RoutedSink
from millrace.sources import TopicSource

POSITION_COLUMNS = ["partition_no", "record_offset"]
INTAKE_SCHEMA = (
    "name string, surname string, age int, activity string, time string,"
    " device struct<kind: string>, tags array<string>, campaign int"
)
GATEWAY_LINE_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z (?:INFO|WARN|ERROR)"
    r" name=\S++ path=\S++ status=\d{3} ms=(?:\d{1,9}|-)\z"
)


def topic_to_enriched_topic(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Republish the intake topic, wrapping each unparsed message with a timestamp and constants."""
    replay = Replay(spark, sf_dir, "topic_to_enriched_topic")
    job = load_bundled_job(
        replay,
        brokers=replay.archived_broker,
        output_brokers=replay.service("broker"),
        run_time=run_time,
    )
    run_job(spark, job)
    return job.sink.messages(spark)


def schemaless_topic_enrich(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Republish intake JSON objects of any schema, adding partition, offset, timestamp and tags.

    Records that are not JSON objects go to a dead-letter directory with their partition, offset
    and raw payload.
    """
    replay = Replay(spark, sf_dir, "schemaless_topic_enrich")
    brokers = {
        "brokers": replay.archived_broker,
        "output_brokers": replay.service("broker"),
    }
    job = load_bundled_job(replay, run_time=run_time, **brokers)
    run_job(spark, job)
    topic_route, _ = job.sink.routes
    position = from_json("value", "partition_no bigint, record_offset bigint").alias(
        "position"
    )
    field_names = sort_array(json_object_keys("value")).alias("field_names")
    messages = topic_route.sink.messages(spark).select("*", position)
    return messages.select("position.*", "topic", field_names, "value")


def topics_to_json_folder(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Archive raw messages from three topics as JSON files, using a single subscription."""
    replay = Replay(spark, sf_dir, "topics_to_json_folder")
    return replay.run(
        load_bundled_job(replay, brokers=replay.archived_broker, run_time=run_time)
    )


def topic_to_index(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Index a person document for each intake message with a non-null name."""
    replay = Replay(spark, sf_dir, "topic_to_index")
    nodes = replay.service("search")
    job = load_bundled_job(
        replay, brokers=replay.archived_broker, search_nodes=nodes, run_time=run_time
    )
    return replay.run(job).drop("document_id")


def topic_replay_from_time(
    spark: SparkSession,
    sf_dir: str,
    pattern: str = "intake.*",
    since: datetime = datetime(2025, 3, 5, 12, tzinfo=UTC),
) -> DataFrame:
    """Replay topics matching `pattern` from each partition's first record at or after `since`."""
    replay = Replay(spark, sf_dir, "topic_replay_from_time")
    options = {
        "subscribePattern": pattern,
        "startingTimestamp": round(since.timestamp() * 1000),
        "startingOffsetsByTimestampStrategy": "latest",
    }
    source = TopicSource(
        replay.archived_broker, options, keep=["topic", *POSITION_COLUMNS, "sent_at"]
    )
    return replay.run(replay.job(source))


def flattening_job(replay: Replay) -> Job:
    """Build a job that routes flattened rows and corrupt records to separate directories."""
    source = replay.topic("intake", [*POSITION_COLUMNS, "payload"], BOUNDED_BATCHES)
    event_time = parse_iso_timestamp(col("time")).alias("event_time")
    detail_columns = [
        "activity",
        event_time,
        "device.kind AS device_kind",
        "tags",
        "campaign",
    ]
    select_flat = Select([*POSITION_COLUMNS, "name", "surname", "age", *detail_columns])
    select_payload = Select([*POSITION_COLUMNS, "payload"])
    routes = [
        Route(FileSink(replay.place("flat")), [Filter(["readable"]), select_flat]),
        Route(
            FileSink(replay.place("unreadable")),
            [Filter(["NOT readable"]), select_payload],
        ),
    ]
    steps = [
        FlattenJson(INTAKE_SCHEMA, flag_column="readable"),
        _keep_payload_if_corrupt,
    ]
    return replay.job(source, steps, RoutedSink(routes))


def _keep_payload_if_corrupt(messages: DataFrame) -> DataFrame:
    """Drop `value` and keep `payload` only for corrupt records.

    The batch is cached for routing, so this avoids storing each message three times.
    """
    return messages.withColumn("payload", expr("IF(readable, NULL, payload)")).drop(
        "value"
    )


def topic_json_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the intake messages into typed columns, quarantining corrupt records."""
    job = flattening_job(Replay(spark, sf_dir, "topic_json_flatten"))
    flat_route, _ = job.sink.routes
    return flat_route.read(spark, run_job(spark, job).schema)


def parse_gateway_lines(messages: DataFrame) -> DataFrame:
    """Replace the log line in `value` with typed columns, dropping malformed lines.

    The expected format is 'TIME LEVEL name=N path=P status=S ms=M'.
    """
    tokens = split("value", " ")
    return (
        messages.filter(col("value").rlike(GATEWAY_LINE_PATTERN))
        .select(
            *messages.drop("value").columns,
            substring_index("value", " ", 1).try_cast("timestamp").alias("logged_at"),
            tokens[1].alias("level"),
            strip_prefix(tokens[2], "name=").alias("name"),
            strip_prefix(tokens[3], "path=").alias("path"),
            strip_prefix(tokens[4], "status=").cast("int").alias("status"),
            strip_prefix(tokens[5], "ms=").try_cast("int").alias("duration_ms"),
        )
        .filter("logged_at IS NOT NULL")
    )


def gateway_log_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse well-formed log lines from the gateway topic into typed columns."""
    replay = Replay(spark, sf_dir, "gateway_log_parse")
    return replay.run(
        replay.job(replay.topic("gateway", POSITION_COLUMNS), [parse_gateway_lines])
    )


def payload_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the JSON fields and types in intake messages, including when each was first seen."""
    replay = Replay(spark, sf_dir, "payload_field_census")
    return profile_json_fields(
        replay.topic("intake,intake_retry", ["topic", "sent_at"]).snapshot(spark)
    )


def serve_topic_to_index(
    spark: SparkSession,
    brokers: str,
    search_nodes: str,
    work: str,
    stop_event: threading.Event | None = None,
) -> None:
    """Index the intake topic until `stop_event` is set, restarting after outages."""
    parameters = {"brokers": brokers, "search_nodes": search_nodes, "work": work}
    run_job(
        spark,
        load_job(JOB_CONFIG_DIR / "live_service_delivery.toml", parameters),
        stop_event,
    )


def live_service_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run `serve_topic_to_index` without live services and return the requests it would send.

    Runs the same job config to the end of the archived topic, writing bulk request files. The
    first write fails to simulate an outage.
    """
    replay = Replay(spark, sf_dir, "live_service_delivery")
    job = load_bundled_job(
        replay, brokers=replay.archived_broker, search_nodes=replay.service("search")
    )
    faulty_sink = FaultySink(job.sink, "search cluster unavailable", armed=True)
    no_backoff = replace(job.restarts, first_wait=0)
    run = run_job(
        spark,
        replace(job, sink=faulty_sink, trigger=AVAILABLE_NOW, restarts=no_backoff),
    )
    index_route, _ = job.sink.routes
    return index_route.read(spark, run.schema).drop("doc_type")
