"""Property tests for built-in jobs with approximate or sampled results, and for side outputs."""

import gzip
import json
import math
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest

from millrace import run_job
from millrace.jobs import (
    counts,
    exports,
    file_feeds,
    file_feeds_sql,
    health,
    indexing,
    indexing_sql,
    joins,
    progress,
    reshaping,
    topic_feeds,
    topic_feeds_sql,
)
from millrace.monitoring import events
from millrace.options import to_folder_address
from millrace.replay import Replay, read_table
from millrace.sinks import TopicSink
from millrace.sinks.files import BATCH_FOLDER
from tests.awkward_archive import TEXTS
from tests.support import assert_matches_sql, at, as_multiset, query_archive, values


@pytest.fixture(params=["sample", "awkward", "empty"])
def archive(request):
    return request.getfixturevalue(request.param)


def fetch(archive, sql):
    return query_archive(archive, sql).fetchall()


def is_quantile(value, samples, probability, tolerance):
    at_or_below = sum(n <= value for n in samples)
    below = sum(n < value for n in samples)
    return (
        value in samples
        and at_or_below >= (probability - tolerance) * len(samples)
        and below <= (probability + tolerance) * len(samples)
    )


def find_run_folder(result_df):
    file = Path(urlparse(result_df.inputFiles()[0]).path)
    return next(
        folder for folder in file.parents if folder.name.startswith("millrace-")
    )


def test_sampling_keeps_ten_percent_of_sessions_with_all_their_events(spark, archive):
    sampled_rows = reshaping.sampled_feed(spark, archive).collect()
    event_counts = dict(
        fetch(archive, "SELECT session_id, count(*) FROM people_events GROUP BY ALL")
    )
    sampled_counts = Counter(row.session_id for row in sampled_rows)
    assert None not in sampled_counts
    assert all(
        count == event_counts[session_id]
        for session_id, count in sampled_counts.items()
    )
    for parities in ({0, 1}, {0}, {1}):
        sessions = {s for s in event_counts if s is not None and s % 2 in parities}
        error = len(sessions & set(sampled_counts)) - len(sessions) / 10
        assert abs(error) <= 1.5 * math.sqrt(len(sessions)) + 1
    assert as_multiset(reshaping.sampled_feed(spark, archive)) == as_multiset(
        sampled_rows
    )


def test_approximate_profile_is_within_tolerance_and_printed(spark, archive, capsys):
    [profile] = counts.feed_profile_estimate(spark, archive).collect()
    rows = fetch(archive, "SELECT name, session_id, amount FROM people_events")
    names, sessions, amounts = (
        [row[i] for row in rows if row[i] is not None] for i in range(3)
    )
    assert "distinct_names" in capsys.readouterr().out
    assert profile.row_count == len(rows)
    assert profile.distinct_names == pytest.approx(len(set(names)), rel=0.05)
    assert profile.distinct_sessions == pytest.approx(len(set(sessions)), rel=0.05)
    for value, probability in [
        (profile.median_amount, 0.5),
        (profile.p95_amount, 0.95),
    ]:
        assert (
            is_quantile(value, amounts, probability, 0.01) if amounts else value is None
        )


def test_duration_percentiles_are_within_tolerance(spark, archive):
    durations = defaultdict(list)
    sql = """SELECT sink, duration_ms.trigger_execution AS ms
        FROM (SELECT DISTINCT * FROM batch_progress) WHERE input_rows > 0 AND ms IS NOT NULL"""
    for sink, duration_ms in fetch(archive, sql):
        durations[sink].append(duration_ms)
    estimates = health.batch_duration_percentiles(spark, archive).collect()
    assert Counter(row.sink for row in estimates) == Counter(list(durations))
    for sink, report_count, *quantiles, max_duration in estimates:
        assert (report_count, max_duration) == (
            len(durations[sink]),
            max(durations[sink]),
        )
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert is_quantile(value, durations[sink], probability, 0.005)


def test_schema_inference_yields_one_row_per_line(spark, archive):
    df = file_feeds.inferred_schema_feed(spark, archive)
    sql = file_feeds_sql.NAMES_OR_CORRUPT_LINES
    actual = [(row.asDict().get("name"), row.unreadable_line) for row in df.collect()]
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert as_multiset(actual) == as_multiset(fetch(archive, sql))


def test_quarantine_job_loads_valid_lines_as_typed_rows(spark, awkward):
    job = file_feeds.quarantine_job(Replay(spark, awkward, "quarantine"))
    valid_df = job.sink.routes[0].read(spark, run_job(spark, job).schema)
    assert_matches_sql(valid_df, awkward, file_feeds_sql.WELL_FORMED_PEOPLE)


def test_corrupt_records_are_quarantined_with_raw_bytes(spark, awkward):
    job = topic_feeds.flattening_job(Replay(spark, awkward, "flatten"))
    corrupt_df = job.sink.routes[1].read(spark, run_job(spark, job).schema)
    assert as_multiset(corrupt_df) == as_multiset(
        fetch(awkward, topic_feeds_sql.CORRUPT_INTAKE)
    )


@pytest.mark.parametrize(
    "job", [indexing.index_upsert_by_id, indexing.index_merge_by_id]
)
def test_changes_without_an_account_are_rejected(spark, awkward, job):
    rejected_df = spark.read.parquet(
        str(find_run_folder(job(spark, awkward)) / "rejected")
    )
    assert_matches_sql(
        rejected_df.drop(BATCH_FOLDER), awkward, indexing_sql.REJECTED_CHANGES
    )


def test_restart_after_failure_writes_each_row_exactly_once(spark, awkward):
    folder = find_run_folder(progress.failed_run_report(spark, awkward))
    output_df = spark.read.parquet(str(folder / "followups")).drop(BATCH_FOLDER)
    assert as_multiset(output_df) == as_multiset(
        read_table(spark, awkward, "people_followups")
    )


def test_topic_enrichment_job_publishes_progress_to_metrics_topic(spark, awkward):
    folder = find_run_folder(topic_feeds.topic_to_enriched_topic(spark, awkward))
    metrics_df = TopicSink(
        to_folder_address(str(folder / "broker")), "metrics"
    ).messages(spark)
    assert values(events.parse_events(metrics_df), "kind") == [
        "progress",
        "started",
        "terminated",
    ]


def test_masked_export_writes_no_extra_columns(spark, awkward):
    export_df = reshaping.masked_feed_export(spark, awkward)
    assert spark.read.parquet(*export_df.inputFiles()).columns == export_df.columns


def test_exported_files_are_gzipped_and_start_with_a_header(spark, awkward):
    files = list(
        find_run_folder(exports.csv_sink_options(spark, awkward)).glob(
            "work/export/part-*"
        )
    )
    header = b'"followup_id"|"namerino"|"surname"|"age"|"outcome"|"event_time"\n'
    assert files and all(
        gzip.decompress(file.read_bytes()).startswith(header) for file in files
    )


@pytest.mark.parametrize(
    "job", [file_feeds.csv_people_to_index, counts.declared_job_run]
)
def test_declarative_jobs_write_checkpoint_and_metrics_file(spark, awkward, job):
    folder = find_run_folder(job(spark, awkward))
    lines = (folder / "work" / "metrics.jsonl").read_text().splitlines()
    event_types = [json.loads(line)["event"] for line in lines]
    assert (event_types[0], set(event_types[1:-1]), event_types[-1]) == (
        "started",
        {"progress"},
        "terminated",
    )
    assert list(folder.glob(f"**/checkpoints/{job.__name__}/commits/0"))


def test_conversion_through_all_formats_is_lossless(spark, tmp_path):
    schema = "first string, time timestamp, last string"
    rows = [(a, at(0, 1), b) for a in TEXTS for b in TEXTS[:-1]] + [(None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "parquet"))
    replay = Replay(spark, str(tmp_path), "conversion")
    for source, target in pairwise(["parquet", "csv", "json", "orc"]):
        job_args = str(tmp_path / source), source, str(tmp_path / target), target
        converted_df = replay.run(
            replay.adopt(file_feeds.conversion_job(schema, *job_args))
        )
    assert as_multiset(converted_df) == as_multiset(rows)


def test_only_events_in_a_later_date_partition_are_late(spark, tmp_path):
    times = {
        1: at(),
        2: at(-12 * 60),
        3: at(-12 * 60, -1),
        4: at(-72 * 60),
        5: at(900),
        6: None,
    }
    rows = [(event_id, "ann", time) for event_id, time in times.items()]
    events_df = spark.createDataFrame(
        rows, "event_id bigint, name string, event_time timestamp"
    )
    events_df.write.parquet(f"{tmp_path}/lake/landed_day={at().date()}")
    replay = Replay(spark, str(tmp_path), "late")
    job = file_feeds.late_arrivals_job(f"{tmp_path}/lake", f"{tmp_path}/late")
    late_df = replay.run(replay.adopt(job)).select("event_id", "days_behind")
    assert as_multiset(late_df) == as_multiset([(3, 1), (4, 3)])


def test_only_sessions_with_all_ten_funnel_stages_in_order_are_complete(
    spark, tmp_path
):
    stages = "open search view compare save cart address pay confirm rate".split()
    sessions = {1: stages, 2: stages[:4] + stages[5:], 3: stages[::-1], None: stages}
    rows = [
        (s, session_id, n, at(n))
        for session_id, activities in sessions.items()
        for n, s in enumerate(activities)
    ]
    schema = "activity string, session_id bigint, event_id bigint, event_time timestamp"
    events_df = spark.createDataFrame(rows, schema).coalesce(1)
    events_df.write.partitionBy("activity").parquet(f"{tmp_path}/stages")
    replay = Replay(spark, str(tmp_path), "visits")
    job = joins.complete_visits_job(f"{tmp_path}/stages", f"{tmp_path}/work")
    assert as_multiset(replay.run(replay.adopt(job))) == as_multiset(
        [(1, 0, at(0), None, 9, at(9))]
    )
