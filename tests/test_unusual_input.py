"""Tests for valid edge-case input and component failures, using hand-written expected results."""

import json
import logging
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from millrace import InvalidJob, backfill, check_job, run_job
from millrace.jobs import counts, file_feeds, joins, topic_feeds
from millrace.jobs.common import load_bundled_job
from millrace.operators import Select, Watermark, WindowCount
from millrace.replay import Replay
from millrace.sinks import FileSink, SearchSink
from millrace.sources import TopicSource
from millrace.sources.topics import RECORD_SCHEMA
from millrace.streaming.listeners import Listener
from tests.support import Feed, at, as_multiset, make_job, values

LINES_SCHEMA = "file_name string, line_no bigint, raw_line string, landed_at timestamp"
EPOCH = datetime(1970, 1, 1)


def make_archive(spark, archive_dir, table, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(f"{archive_dir}/{table}.parquet")
    return str(archive_dir)


def make_lines_archive(spark, archive_dir, table, files):
    rows = [
        (name, line_no, line, at())
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_archive(spark, archive_dir, table, LINES_SCHEMA, rows)


def make_topic_archive(spark, archive_dir, *payloads):
    rows = [
        ("intake", 0, offset, None, payload.encode(), at())
        for offset, payload in enumerate(payloads)
    ]
    return make_archive(spark, archive_dir, "topic_records", RECORD_SCHEMA, rows)


def test_csv_lines_with_tabs_many_fields_or_bom_are_not_dropped(spark, tmp_path):
    commas = "," * 21_000
    lines = ["\ufeffann,lee,3", "\t", "  ", f"bo,,4{commas}", f'cy,"x""{commas}",5']
    archive = make_lines_archive(spark, tmp_path, "people_csv", {"a.csv": lines})
    loaded_df = file_feeds.csv_people_to_json_folder(spark, archive).select(
        "name", "surname", "age"
    )
    expected = [("\ufeffann", "lee", 3), ("\t", None, None), ("bo", None, 4)]
    assert as_multiset(loaded_df) == as_multiset([*expected, ("cy", f'x"{commas}', 5)])
    assert values(file_feeds.csv_quarantine(spark, archive), "raw_line") == [
        "\t",
        lines[3],
    ]


def test_quarantine_keeps_duplicates_and_skips_blank_and_null_lines(spark, tmp_path):
    # Synthetic valid and malformed lines.
    lines = ["ann,lee,3", ",,", "bo;ray;4", "cy,fox,old", "", "  ", None]
    files = {"a.csv": lines * 2, "b.csv": [""], "c.CSV": lines}
    archive = make_lines_archive(spark, tmp_path, "people_csv", files)
    assert as_multiset(file_feeds.csv_quarantine(spark, archive)) == {
        ("a.csv", "bo;ray;4", "field_count"): 2,
        ("a.csv", "cy,fox,old", "bad_age"): 2,
    }
    assert as_multiset(file_feeds.quarantine_replay(spark, archive)) == {
        ("a.csv", "loaded", "ann", "lee", 3, None): 2,
        ("a.csv", "loaded", None, None, None, None): 2,
        ("a.csv", "recovered", "bo", "ray", 4, None): 2,
        ("a.csv", "rejected", None, None, None, "cy,fox,old"): 2,
    }


def test_long_file_names_and_leading_boms_are_preserved(spark, tmp_path):
    files = {
        "名" * 80 + " @%!.csv": ["\ufeffone", "\ufefftwo", ""],
        "b.csv": ["\ufeff"],
    }
    archive = make_lines_archive(spark, tmp_path, "roster_csv", files)
    expected = [
        (name, line, len(line)) for name, lines in files.items() for line in lines
    ]
    assert as_multiset(
        file_feeds.text_files_without_schema(spark, archive)
    ) == as_multiset(expected)


def test_join_then_count_fans_out_duplicates_and_excludes_null_keys_and_open_windows(
    spark, tmp_path
):
    events = [("ann", at())] * 2 + [
        ("", at()),
        (None, at()),
        ("ann", None),
        ("bo", at(200)),
    ]
    followups = [("ann", "yes", at())] * 2 + [
        ("ann", None, at(60)),
        ("ann", None, at(60, 1)),
        ("ann", "yes", None),
        ("", "", at(1)),
        (None, "yes", at()),
        ("bo", "yes", at(200)),
    ]
    make_archive(
        spark, tmp_path, "people_events", "name string, event_time timestamp", events
    )
    schema = "namerino string, outcome string, event_time timestamp"
    archive = make_archive(spark, tmp_path, "people_followups", schema, followups)
    expected = [
        (at(), at(60), "yes", 4),
        (at(), at(60), "", 1),
        (at(60), at(120), None, 2),
    ]
    assert as_multiset(joins.join_then_count(spark, archive)) == as_multiset(expected)


def test_sliding_count_includes_pre_epoch_windows(spark, tmp_path):
    event_times = [
        EPOCH - timedelta(minutes=90),
        EPOCH - timedelta(seconds=1),
        EPOCH,
        at(),
    ]
    schema = "name string, event_time timestamp"
    rows = [("ann", time) for time in event_times]
    archive = make_archive(spark, tmp_path, "people_events", schema, rows)
    minute = timedelta(minutes=1)
    counts_by_start_minute = {-91: 1, -90: 1, -2: 1, -1: 2, 0: 1}
    expected = [
        (EPOCH + m * minute, EPOCH + (m + 2) * minute, "ann", n)
        for m, n in counts_by_start_minute.items()
    ]
    assert as_multiset(counts.sliding_count(spark, archive)) == as_multiset(expected)


def test_payload_cannot_spoof_end_of_text_sentinel(spark, tmp_path):
    payloads = [
        '{"name":"b","_end_of_text":false}',
        '{"name":"c"},{"_end_of_text":true}] junk',
    ]
    flattened_df = topic_feeds.topic_json_flatten(
        spark, make_topic_archive(spark, tmp_path, *payloads)
    )
    assert values(flattened_df, "name") == ["b"]


def test_schemaless_enrichment_preserves_all_json_fields(spark, tmp_path):
    fields = {"a": None, "A": "7", 'é"': [2, {"dummy_num1": 0.5}, None], "big": 10**30}
    conflicting_fields = {"dummy_num1": [], "Record_Offset": True, "record_offset": "x"}
    payloads = [{}, fields, fields | conflicting_fields]
    archive = make_topic_archive(
        spark, tmp_path, *(f" {json.dumps(x, indent=1)}\n" for x in payloads), "[1]"
    )
    added_fields = {
        "spark_process_time": "2025-03-07T06:30:15.000Z",
        "dummy_num1": "1",
        "dummy_num2": "2",
    }
    expected = [
        x | added_fields | {"partition_no": 0, "record_offset": offset}
        for offset, x in enumerate(payloads)
    ]
    actual = sorted(topic_feeds.schemaless_topic_enrich(spark, archive).collect())
    assert [json.loads(row.value) for row in actual] == expected
    assert [row[1:4] for row in actual] == [
        (offset, "enriched", sorted(expected[offset])) for offset in range(3)
    ]


@pytest.mark.parametrize("name", ["live_service_delivery", "schemaless_topic_enrich"])
def test_malformed_records_are_quarantined(spark, tmp_path, name):
    replay = Replay(
        spark, make_topic_archive(spark, tmp_path, '{"name":"a"}', '{"name":'), name
    )
    services = {
        "search_nodes": replay.service("search"),
        "output_brokers": replay.service("out"),
    }
    job = load_bundled_job(replay, brokers=replay.archived_broker, **services)
    run = run_job(spark, replay.job(job.source, job.steps, job.sink))
    malformed_df = job.sink.routes[1].read(spark, run.schema)
    assert as_multiset(
        malformed_df.selectExpr("record_offset", "string(payload)")
    ) == as_multiset([(1, '{"name":')])


def test_repeated_backfill_does_not_reprocess_input(spark, tmp_path):
    feed = Feed(tmp_path / "in", "id int").add((1,))
    sink = FileSink(f"{tmp_path}/out", shared=True)
    for expression in ("id", "int(raise_error('read again')) AS id"):
        backfill(spark, make_job(tmp_path, feed.source, [Select([expression])], sink))
    assert values(sink.read(spark, "id int"), "id") == [1]


@pytest.mark.parametrize("refusals", [1, 1000], ids=["once", "for a whole run"])
def test_failing_listener_eventually_receives_all_events_in_order(
    spark, tmp_path, refusals
):
    class FlakyListener(Listener):
        left, got = refusals, []

        def record(self, spark, events):
            self.left -= 1
            if self.left >= 0:
                raise ConnectionError("made-up outage")
            self.got += [json.loads(event)["event"] for event in events]

    listener = FlakyListener()
    feed = Feed(tmp_path / "in", "id int")
    for _ in range(2):
        run_job(spark, make_job(tmp_path, feed.add((1,)).source, listeners=[listener]))
        listener.left = 0
    assert listener.got == ["started", "progress", "terminated"] * 2


def test_file_backed_services_reject_or_warn_on_unsupported_options(caplog):
    for options in (
        {"es.write.operation": "upsert"},
        {"es.mapping.version": "updated_at"},
    ):
        SearchSink("people", nodes="search:9200", options=options)
        with pytest.raises(InvalidJob, match="only a cluster"):
            SearchSink("people", nodes="folder:/bulk", options=options)
    with pytest.raises(InvalidJob, match="only brokers"):
        TopicSource("folder:/topics", {"subscribe": "a", "endingOffsets": "latest"})
    with caplog.at_level(logging.WARNING):
        TopicSource("folder:/topics", {"subscribe": "a", "maxOffsetsPerTrigger": 100})
    assert "ignores ['maxOffsetsPerTrigger']" in caplog.text


def test_check_job_and_run_job_reject_same_invalid_query(spark, tmp_path):
    feed = Feed(tmp_path / "in", "time timestamp")
    window_count = WindowCount("time", "1 hour")
    valid_job = make_job(
        tmp_path, feed.source, [Watermark("time", "1 hour"), window_count]
    )
    assert check_job(spark, valid_job).names == ["window", "count"]
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    for entry_point in (check_job, run_job):
        with pytest.raises(AnalysisException, match="(?i)append"):
            entry_point(spark, make_job(tmp_path, feed.source, [window_count]))
