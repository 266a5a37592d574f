"""Tests for the monitoring functions. All rows, logs and error messages are synthetic."""

import json
import random
from dataclasses import replace

from millrace import MetricsFile, run_job, start_job
from millrace.monitoring import (
    continuity,
    events,
    lineage,
    notices,
    reports,
    state,
    throughput,
)
from millrace.operators import StampRunTime, Watermark, WindowCount
from millrace.sinks import FileSink
from tests.support import Feed, as_multiset, make_job, values


def test_lineage_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(5)
    edges = {(str(n), str(n + 1)) for n in range(40)}
    edges |= {tuple(map(str, rng.sample(range(25, 60), 2))) for _ in range(30)}
    expected = []
    for start in {upstream for upstream, _ in edges}:
        visited, frontier, hops = {start}, {start}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected += [(start, node, hops) for node in frontier]

    edges_df = spark.createDataFrame(
        sorted(edges), "upstream string, downstream string"
    )
    assert max(hops for *_, hops in expected) > 16
    assert as_multiset(lineage.find_shortest_paths(edges_df)) == as_multiset(expected)


def test_topic_offsets_are_summed_across_partitions(spark):
    source = {
        "startOffset": None,
        "endOffset": {"topic-7": {"0": 10, "1": 5}, "9": {"2": 1}},
    }
    lines = [
        json.dumps({"runId": "r", "batchId": 0, "sources": [source]}),
        '{"runId":"r"}',
        "x",
    ]
    [report] = reports.from_json(
        spark.createDataFrame(zip(lines), "value string")
    ).collect()
    assert (report.sources[0].start_offset, report.sources[0].end_offset) == (None, 16)


def test_event_truncated_by_a_crash_is_skipped(spark, tmp_path):
    (tmp_path / "metrics").write_text(
        '{"event":"started","eventNo":1}\n{"event":"progress","even'
    )
    assert values(events.read_events(spark, str(tmp_path / "metrics")), "kind") == [
        "started"
    ]


def test_reports_are_extracted_regardless_of_surrounding_log_text(spark):
    log_text = 'began at noon{\n "batchId" : 0\n}{\n "batchId" : 1\n}all done'
    logs_df = spark.createDataFrame(
        [("a.log", log_text)], "file_name string, log_text string"
    )
    reports_df = notices.split_reports(logs_df)
    assert as_multiset(reports_df.select("report_no", "batch_no")) == as_multiset(
        [(1, 0), (2, 1)]
    )


def test_job_metrics_show_batch_replay_watermark_stall_and_state_growth(
    spark, tmp_path
):
    feed = Feed(tmp_path / "in", "id int")
    metrics = MetricsFile(str(tmp_path / "metrics"))
    steps = [
        StampRunTime("t"),
        Watermark("t", "1 minute"),
        WindowCount("t", "1 hour", keys=["id"]),
    ]
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    # Spark's built-in file sink would skip the replayed batch without reading it.
    sink = FileSink(str(tmp_path / "out"), shared=True)
    job = make_job(
        tmp_path, feed.source, steps, sink, listeners=[metrics], settings=settings
    )
    with start_job(spark, replace(job, trigger=None)) as run:
        for row_id in range(5):
            feed.add((row_id,))
            run.catch_up()
    (tmp_path / "checkpoint" / "commits" / "4").unlink()
    run_job(spark, job)

    progress_df = reports.from_json(spark.read.text(metrics.path))
    first_run_df = progress_df.filter(progress_df["run_id"] == run.query.runId)
    audit_df = continuity.audit_restarts(progress_df)
    assert sum(values(throughput.per_hour(progress_df), "input_rows")) == 6
    assert as_multiset(audit_df.select("run_no", "replayed_batches")) == as_multiset(
        [(1, 0), (2, 1)]
    )
    assert values(continuity.find_offset_discontinuities(progress_df), "kind") == [
        "rewind"
    ]
    assert values(state.find_watermark_stalls(first_run_df), "stall_reports") == [4]
    assert values(state.summarize_state_growth(first_run_df), "only_grows") == [True]
