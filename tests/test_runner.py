"""Tests for running, stopping and restarting jobs, and for the events their listeners record."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQueryListener

from millrace import (
    InvalidJob,
    MetricsFile,
    MetricsTopic,
    Restarts,
    backfill,
    run_job,
    run_jobs,
    start_job,
    storage,
)
from millrace.jobs.topic_feeds import serve_topic_to_index
from millrace.monitoring import events, reports
from millrace.operators import (
    Select,
    StampBatchTime,
    StampRunTime,
    Watermark,
    WindowCount,
)
from millrace.options import to_folder_address
from millrace.replay.faults import FaultySink
from millrace.sinks import Batch, FileSink, SearchSink, TopicSink
from millrace.streaming.listeners import Listener
from millrace.streaming.runner import get_checkpoint_location
from millrace.streaming.session import create_job_session
from tests.support import Feed, at, make_job, values

WATERMARK = Watermark("time", "10 minutes")
FAILING_STEP = Select(["IF(id IS NULL, id, raise_error('broken step')) AS id"])


@pytest.fixture
def feed(tmp_path):
    return Feed(tmp_path / "in", "id int, time timestamp").add((1, at()))


@pytest.fixture
def metrics(tmp_path):
    return MetricsFile(str(tmp_path / "logs" / "metrics.jsonl"))


def read_recorded_events(metrics):
    with open(metrics.path) as lines:
        return [json.loads(line) for line in lines]


def eventually(predicate, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not predicate():
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_late_rows_are_dropped_by_aggregation_but_not_by_watermark_alone(
    spark, tmp_path, feed
):
    count_job = make_job(
        tmp_path / "a", feed.source, [WATERMARK, WindowCount("time", "1 hour")]
    )
    passthrough_job = make_job(tmp_path / "b", feed.source, [WATERMARK])
    for rows in ([(2, at(70))], [(3, at(59)), (4, at(61)), (5, at(130))]):
        feed.add(*rows)
        count_run, passthrough_run = run_jobs(spark, [count_job, passthrough_job])
    counts_df = count_job.sink.read(spark, count_run.schema).select(
        "window.start", "count"
    )
    assert dict(counts_df.collect()) == {at(0): 1, at(60): 2}
    assert count_run.query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert values(passthrough_job.sink.read(spark, passthrough_run.schema), "id") == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    "stamp, closed", [(StampRunTime("t"), []), (StampBatchTime("t"), [1])]
)
def test_windows_close_on_batch_timestamp_not_run_timestamp(
    spark, tmp_path, feed, stamp, closed
):
    steps = [stamp, Watermark("t", "0 seconds"), WindowCount("t", "10 milliseconds")]
    job = make_job(tmp_path, feed.source, steps)
    run_job(spark, job)
    feed.add((2, at()))
    assert values(job.sink.read(spark, run_job(spark, job).schema), "count") == closed


def test_state_store_defaults_to_rocksdb(spark, tmp_path, feed):
    steps = [WATERMARK, WindowCount("time", "1 hour")]
    run = run_job(spark, make_job(tmp_path, feed.source, steps))
    assert "rocksdbPutCount" in run.query.lastProgress.stateOperators[0].customMetrics


def test_job_inherits_parent_session_without_modifying_it(spark, tmp_path, feed):
    class QueryNameListener(StreamingQueryListener):
        started = []

        def onQueryStarted(self, event):
            self.started.append(event.name)

        def onQueryProgress(self, event):
            pass

        def onQueryTerminated(self, event):
            pass

    parent_session = create_job_session(spark, {})
    parent_session.sql(
        "CREATE TEMPORARY FUNCTION doubled(x INT) RETURNS INT RETURN x * 2"
    )
    parent_session.streams.addListener(QueryNameListener())
    steps = [Select(["doubled(hour(time)) AS hours"])]
    job = make_job(
        tmp_path, feed.source, steps, settings={"spark.sql.session.timeZone": "+03:00"}
    )
    assert values(
        job.sink.read(parent_session, run_job(parent_session, job).schema), "hours"
    ) == [24]
    assert parent_session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert QueryNameListener.started == ["test"]


def test_checkpoint_and_scratch_paths_default_to_shared_storage(
    spark, tmp_path, feed, monkeypatch
):
    job = make_job(tmp_path, feed.source, checkpoint=None)
    shared_dir = str(tmp_path / "shared")
    monkeypatch.setattr(spark.conf, "get", lambda *_: shared_dir)
    assert get_checkpoint_location(spark, job) == f"{shared_dir}/test"
    assert storage.scratch_folder(spark, "x").startswith(
        f"file:{shared_dir}/millrace-x-"
    )


def test_cluster_without_shared_storage_is_rejected(spark, tmp_path, feed, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert storage.scratch_folder(spark, "x")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(spark, "x")
    with pytest.raises(InvalidJob, match="spark.checkpoint.dir"):
        get_checkpoint_location(spark, make_job(tmp_path, feed.source, checkpoint=None))


def test_job_recovers_from_transient_failure(spark, tmp_path, feed):
    file_sink = FileSink(str(tmp_path / "out"))
    faulty_sink = FaultySink(file_sink, "down", after_writing=True, armed=True)
    run = run_job(
        spark,
        make_job(tmp_path, feed.source, sink=faulty_sink, restarts=Restarts(1, 0)),
    )
    assert values(file_sink.read(spark, run.schema), "id") == [1]


def test_persistent_failure_is_recorded_per_attempt_and_raised(
    spark, tmp_path, feed, metrics
):
    job = make_job(
        tmp_path,
        feed.source,
        [FAILING_STEP],
        restarts=Restarts(2, 0),
        listeners=[metrics],
    )
    with pytest.raises(StreamingQueryException, match="broken step"):
        run_job(spark, job)
    assert [event["event"] for event in read_recorded_events(metrics)] == [
        "started",
        "terminated",
    ] * 3
    assert all(
        "broken step" in event["error"] for event in read_recorded_events(metrics)[1::2]
    )


def test_restarts_use_capped_exponential_backoff():
    restarts = Restarts(attempts=5_000, first_wait=5, longest_wait=30)
    assert [restarts.wait_before(attempt) for attempt in (1, 2, 3, 4, 5_000)] == [
        5,
        10,
        20,
        30,
        30,
    ]


def test_long_running_job_stops_on_request(spark, tmp_path, feed):
    stop_event = threading.Event()

    class StopAfterOneBatch(Listener):
        def record(self, spark, events):
            if any(json.loads(event).get("numInputRows") for event in events):
                stop_event.set()

    job = make_job(
        tmp_path, feed.source, trigger="1 second", listeners=[StopAfterOneBatch()]
    )
    run = run_job(spark, job, stop_event)
    assert not run.query.isActive
    assert values(job.sink.read(spark, run.schema), "id") == [1]


def test_indexing_service_runs_until_stopped(spark, tmp_path):
    brokers, nodes = (
        to_folder_address(str(tmp_path / name)) for name in ("broker", "search")
    )
    TopicSink(brokers, "intake").write_batch(
        spark.sql("SELECT 'kim' AS name"), Batch("w", 0)
    )
    stop_event = threading.Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            serve_topic_to_index, spark, brokers, nodes, str(tmp_path), stop_event
        )
        try:
            eventually(
                lambda: future.done() or list(tmp_path.glob("checkpoints/*/commits/0"))
            )
            assert not future.done()
        finally:
            stop_event.set()
    future.result()
    assert values(
        SearchSink("people", nodes=nodes).read(spark, "name string"), "name"
    ) == ["kim"]


def test_one_failing_job_does_not_stop_the_others(spark, tmp_path, feed):
    healthy_job = make_job(tmp_path / "a", feed.source)
    with pytest.raises(StreamingQueryException, match="broken step"):
        run_jobs(
            spark, [make_job(tmp_path / "b", feed.source, [FAILING_STEP]), healthy_job]
        )
    assert values(healthy_job.sink.read(spark, feed.schema), "id") == [1]
    with pytest.raises(InvalidJob, match="share a checkpoint"):
        run_jobs(spark, [healthy_job, healthy_job])


def test_failure_is_logged_immediately_while_another_job_runs(
    spark, tmp_path, feed, caplog
):
    long_running_job = make_job(tmp_path / "a", feed.source, trigger="1 second")
    failing_job = make_job(tmp_path / "b", feed.source, [FAILING_STEP], name="failing")
    stop_event = threading.Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_jobs, spark, [long_running_job, failing_job], stop_event
        )
        try:
            eventually(lambda: "failing failed; the others go on" in caplog.text)
        finally:
            stop_event.set()
    assert isinstance(future.exception(), StreamingQueryException)


def test_backfill_requires_shared_sink_and_is_idempotent_per_load_name(
    spark, tmp_path, feed
):
    job = make_job(tmp_path, feed.source, [WATERMARK])
    with pytest.raises(InvalidJob, match="must be shared"):
        backfill(spark, job)
    job = replace(job, sink=replace(job.sink, shared=True))
    for load_name in ("march", "march", "april"):
        backfill(spark, job, load_name)
    assert values(job.sink.read(spark, feed.schema), "id") == [1, 1]


def test_events_can_be_read_while_the_job_runs(spark, tmp_path, feed, metrics):
    steps = [WATERMARK, WindowCount("time", "1 hour")]
    job = make_job(
        tmp_path, feed.source, steps, trigger="50 milliseconds", listeners=[metrics]
    )
    with start_job(spark, job) as run:
        run.catch_up()
        eventually(lambda: events.read_events(spark, metrics.path).count() >= 2)
        feed.add((2, at(5)), (3, at(6)))
        run.catch_up()

    assert [event["eventNo"] for event in read_recorded_events(metrics)][:3] == [
        1,
        2,
        3,
    ]
    assert (
        read_recorded_events(metrics)[-1].items()
        >= {"event": "terminated", "error": None}.items()
    )
    report = (
        reports.from_json(spark.read.text(metrics.path))
        .filter("input_rows = 2")
        .first()
    )
    assert (report.query_id, report.query_name) == (run.query.id, "test")
    assert (report.max_event_time, report.watermark_at) == (at(6), at(-10))
    assert report.sources[0][1:] == (0, 1, 2)
    assert report.state_operators[0].rows_total == 1
    assert report.duration_ms.trigger_execution >= report.duration_ms.add_batch > 0
    assert job.sink.path in report.sink


def test_listeners_receive_the_same_events_even_if_one_fails(
    spark, tmp_path, feed, metrics
):
    topic_listener = MetricsTopic(
        to_folder_address(str(tmp_path / "broker")), "metrics"
    )
    failing_listener = MetricsFile("nowhere://metrics")
    run_job(
        spark,
        make_job(
            tmp_path, feed.source, listeners=[failing_listener, topic_listener, metrics]
        ),
    )
    published_events = [
        json.loads(text)
        for text in values(topic_listener.sink.messages(spark), "value")
    ]
    assert sorted(
        published_events, key=lambda event: event["eventNo"]
    ) == read_recorded_events(metrics)
    assert [event["event"] for event in read_recorded_events(metrics)] == [
        "started",
        "progress",
        "terminated",
    ]


def test_metrics_use_a_directory_when_append_is_unsupported(
    spark, tmp_path, feed, metrics, monkeypatch
):
    monkeypatch.setattr(storage.Storage, "can_append", lambda *_: False)
    for _ in range(2):
        run_job(spark, make_job(tmp_path, feed.source, listeners=[metrics]))
    [summary] = events.summarize_events(
        events.read_events(spark, metrics.path), "job_name"
    ).collect()
    assert (tmp_path / "logs" / "metrics.jsonl").is_dir()
    assert (summary.starts, summary.ends, summary.failures, summary.input_rows) == (
        2,
        2,
        0,
        1,
    )
