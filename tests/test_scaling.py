"""Query plan properties that matter at scale but do not affect results on small datasets."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from millrace import run_job
from millrace.jobs import file_feeds, health, joins
from millrace.jobs.counts import sliding_count_steps
from millrace.operators import Filter, FlattenJson, Select, SqlMatch
from millrace.operators.timeline import Timeline
from millrace.replay import Replay, landing
from millrace.sources import HistoryJoin, JoinInput
from millrace.streaming.session import (
    STATE_STORE,
    default_partitions,
    create_job_session,
)
from tests.support import Feed, make_job, values

FIXED_PARTITION_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def capture_plan(df_or_query, capsys):
    capsys.readouterr()
    df_or_query.explain()
    return capsys.readouterr().out


def largest_partition_share(df):
    partition_sizes = values(df.groupBy("task").count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def record_job_runs(module, monkeypatch):
    """Patch the module's ``run_job`` and return a list that collects each completed run."""
    runs = []

    def run_and_record(spark, job):
        runs.append(run_job(spark, job))
        return runs[-1]

    monkeypatch.setattr(f"{module}.run_job", run_and_record)
    return runs


def test_count_uses_partial_aggregation_before_single_shuffle(spark, sample, capsys):
    replay = Replay(spark, sample, "plan")
    job = replay.job(
        replay.stream("people_events"), sliding_count_steps("event_time", "name")
    )
    _, pre_shuffle_plan = capture_plan(run_job(spark, job).query, capsys).split(
        "Exchange"
    )
    assert "partial_count" in pre_shuffle_plan


def test_filter_on_json_fields_does_not_reparse_json(spark, sample, capsys):
    messages_df = Replay(spark, sample, "plan").topic("intake").snapshot(spark)
    flattened_df = messages_df.transform(FlattenJson("name string, age int"))
    filtered_df = flattened_df.transform(Filter(["name IS NOT NULL", "age > 17"]))
    assert capture_plan(filtered_df, capsys).count("from_json") == capture_plan(
        flattened_df, capsys
    ).count("from_json")


@pytest.mark.parametrize(
    "report",
    [
        health.hourly_throughput,
        health.metrics_file_split,
        health.offset_continuity,
        health.restart_audit,
        health.state_growth_by_run,
        health.watermark_stall_by_run,
    ],
)
def test_reports_avoid_single_partitions_nested_loop_joins_and_python_udfs(
    spark, sample, capsys, report
):
    plan = capture_plan(report(spark, sample), capsys)
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


def test_timeline_distributes_hot_key_across_partitions(spark):
    seconds_df = create_job_session(spark, FIXED_PARTITION_SETTINGS).range(30_000)
    df = seconds_df.selectExpr("'hot' AS key", "timestamp_seconds(id) AS time", "id")
    lagged_df = Timeline(["key"], "time").with_previous(df, "id", "previous")
    correct_df = lagged_df.filter("previous = id - 1").withColumn(
        "task", spark_partition_id()
    )
    assert correct_df.count() == 29_999
    assert largest_partition_share(correct_df) < 0.4


def test_aqe_splits_skewed_key_in_unsalted_history_join(spark, tmp_path):
    large_feed = Feed(tmp_path / "many", "key int, id int")
    small_feed = Feed(tmp_path / "few", "key int")
    for file_index in range(8):
        large_feed.add(
            *((0, file_index * 2_000 + row_index) for row_index in range(2_000))
        )
    small_feed.add((0,))
    inputs = [JoinInput("many", large_feed.source), JoinInput("few", small_feed.source)]
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.files.maxPartitionBytes": "1MB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    }
    source = HistoryJoin(inputs, [SqlMatch("many.key = few.key", slices=1)])
    steps = [Select(["id", "spark_partition_id() AS task"])]
    job = make_job(tmp_path, source, steps, settings=skew_join_settings)
    joined_df = job.sink.read(spark, run_job(spark, job).schema)
    assert values(joined_df, "id") == list(range(16_000))
    assert largest_partition_share(joined_df) < 0.3


def test_land_files_splits_large_file_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_PIECE", 10)
    columns = ["'a.csv' AS file_name", "id AS line_no", "string(id) AS raw_line"]
    lines_df = spark.range(1, 500).selectExpr(
        *columns, "timestamp_seconds(id) AS landed_at"
    )
    landing.land_files(lines_df, str(tmp_path / "landed"))
    part_files = tmp_path.glob("landed/file=1000@a.csv/piece=*/part-*")
    assert len({path.name.split("-")[1] for path in part_files}) == 4


@pytest.mark.parametrize(
    "job", [file_feeds.quarantine_replay, file_feeds.csv_quarantine]
)
def test_parallel_csv_file_listing_uses_one_task_per_partition(
    spark, tmp_path, monkeypatch, job
):
    # Synthetic malformed lines.
    columns = ["id || '.csv' AS file_name", "1L AS line_no", "'no fields' AS raw_line"]
    lines_df = spark.range(40).selectExpr(
        *columns, "timestamp_seconds(id) AS landed_at"
    )
    lines_df.write.parquet(str(tmp_path / "people_csv.parquet"))
    parallel_listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 32,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.shuffle.partitions": 3,
    }
    runs = record_job_runs("millrace.jobs.file_feeds", monkeypatch)
    result_df = job(create_job_session(spark, parallel_listing_settings), str(tmp_path))
    assert values(result_df, "file_name") == values(lines_df, "file_name")

    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(runs[0].query.runId))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for info in job_infos
            for stage_id in info.stageIds
        )
        == 3
    )


@pytest.mark.parametrize("input_bytes", [1, 2**40])
def test_replay_uses_rocksdb_with_row_tracking_and_configured_partitions_at_any_size(
    spark, sample, monkeypatch, input_bytes
):
    monkeypatch.setattr(
        "millrace.storage.Storage.size_in_bytes", lambda *_: input_bytes
    )
    replay = Replay(
        create_job_session(spark, {"spark.sql.shuffle.partitions": 11}), sample, "sizes"
    )
    job = replay.job(replay.stream("events"), sliding_count_steps("ts", "event_type"))
    [state] = run_job(replay.spark, job).query.recentProgress[0].stateOperators
    assert STATE_STORE not in job.settings and "rocksdbGetCount" in state.customMetrics
    assert state.numShufflePartitions == 11 and state.numRowsTotal > 0


def test_join_then_count_state_stores_do_not_preallocate_disk(spark, sample):
    local_dir = spark._jvm.org.apache.spark.util.Utils.getLocalDir(
        spark._jsc.sc().conf()
    )
    manifest_glob = "StateStoreId*/workingDir*/MANIFEST-*"
    existing_files = set(Path(local_dir).glob(manifest_glob))
    joins.join_then_count(spark, sample)
    allocated = [
        path.stat().st_blocks * 512
        for path in set(Path(local_dir).glob(manifest_glob)) - existing_files
    ]
    assert max(allocated, default=0) < 2**20


def test_join_then_count_writes_state_without_redundant_lookups(
    spark, sample, monkeypatch
):
    runs = record_job_runs("millrace.replay.archive", monkeypatch)
    joins.join_then_count(spark, sample)
    states = [
        state
        for progress in runs[0].query.recentProgress
        for state in progress.stateOperators
    ]
    ingest_state, eviction_state = (
        state for state in states if state.operatorName == "symmetricHashJoin"
    )
    for state in (ingest_state, eviction_state):
        assert (
            state.customMetrics["rocksdbGetCount"]
            < 2 * state.customMetrics["rocksdbPutCount"]
        )
    assert (
        ingest_state.numRowsUpdated > eviction_state.numRowsRemoved > 0
        and eviction_state.memoryUsedBytes > 0
    )


def test_default_partitions_scale_with_input_size(spark):
    assert default_partitions(spark, 2**40) == 8_192
