"""Tests for file and topic sources."""

from decimal import Decimal

import pytest

from millrace import InvalidJob, run_job
from millrace.functions.text import source_file_name
from millrace.operators import Select
from millrace.options import to_folder_address
from millrace.sinks import Batch, TopicSink
from millrace.sources import FileSource, TopicSource
from millrace.sources.topics import RECORD_SCHEMA
from tests.support import Feed, at, as_multiset, make_job, values


def run_stream_and_read(spark, work_dir, source, steps=()):
    job = make_job(work_dir, source, steps)
    return job.sink.read(spark, run_job(spark, job).schema)


@pytest.mark.parametrize("file_format", ["csv", "JSON"])
def test_schemaless_formats_require_schema_or_inference(file_format):
    with pytest.raises(InvalidJob, match="need a schema"):
        FileSource("anywhere", file_format)
    FileSource("anywhere", file_format, options={"inferschema": True})


def test_explicit_schema_preserves_column_names_and_types(spark, tmp_path):
    (tmp_path / "one.csv").write_text("7;1.25\n")
    schema = "user_id2 int, x decimal(4,2)"
    source = FileSource(str(tmp_path / "one.csv"), "csv", schema, {"sep": ";"})
    df = run_stream_and_read(spark, tmp_path, source)
    assert df.dtypes == [("user_id2", "int"), ("x", "decimal(4,2)")]
    assert as_multiset(df) == {(7, Decimal("1.25")): 1}


@pytest.mark.parametrize(
    "file_format, schema", [("text", None), ("csv", "a int"), ("json", "a int")]
)
def test_file_source_filters_by_glob_and_exposes_file_name(
    spark, tmp_path, file_format, schema
):
    (tmp_path / "in").mkdir()
    for name in ("a b+c%.log", "skipped.log.tmp", "SKIPPED.LOG"):
        (tmp_path / "in" / name).write_text("1\n")
    source = FileSource(f"{tmp_path}/in/*.log", file_format, schema, strict=True)
    df = run_stream_and_read(
        spark, tmp_path, source, [Select([source_file_name().alias("file")])]
    )
    assert values(df, "file") == ["a b+c%.log"]


def test_inferred_schema_persists_across_restarts(spark, tmp_path):
    feed = Feed(tmp_path / "in", "id int, extra string").add((1,))
    source = FileSource(str(feed.folder), "json", options={"inferSchema": True})
    run_stream_and_read(spark, tmp_path, source)
    feed.add((2, "new"), ("three", "new"))
    df = run_stream_and_read(spark, tmp_path, source)
    assert df.dtypes == [("id", "bigint")]
    assert values(df, "id") == [None, 1, 2]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    events_df = FileSource(f"{sample}/people_events.parquet", "parquet").snapshot(spark)
    events_df.filter("age > 17").transform(Select(["device.kind"])).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(age,17)" in plan
    assert "ReadSchema: struct<age:int,device:struct<kind:string>>" in plan


@pytest.fixture(scope="module")
def broker(spark, tmp_path_factory):
    broker_dir = str(tmp_path_factory.mktemp("topics") / "broker")
    timestamps_by_offset = {10: at(0), 20: at(9), 30: at(1)}
    records = [
        (
            topic,
            partition,
            offset,
            None,
            f"{topic}/{partition}/{offset}".encode(),
            sent_at,
        )
        for topic, partition in [("in", 0), ("in", 1), ("in_2", 0), ("min", 0)]
        for offset, sent_at in timestamps_by_offset.items()
        if partition == 0 or offset == 10
    ]
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(broker_dir)
    return to_folder_address(broker_dir)


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"subscribe": "in"}, []),
        (
            {"subscribe": "none, min", "startingOffsets": "EARLIEST"},
            ["min/0/10", "min/0/20", "min/0/30"],
        ),
        ({"assign": '{"in": [1]}', "startingOffsets": "earliest"}, ["in/1/10"]),
        (
            {"subscribe": "in", "startingOffsets": '{"in": {"0": 21, "1": -2}}'},
            ["in/0/30", "in/1/10"],
        ),
        (
            {"subscribe": "in", "startingOffsets": '{"in": {"0": -1, "1": 10}}'},
            ["in/1/10"],
        ),
        (
            {"subscribePattern": "in.*", "startingTimestamp": 1741003500000},
            ["in/0/20", "in/0/30", "in_2/0/20", "in_2/0/30"],
        ),
    ],
)
def test_file_backed_topic_source_respects_kafka_options(
    spark, tmp_path, broker, options, expected
):
    assert (
        values(
            run_stream_and_read(spark, tmp_path, TopicSource(broker, options)), "value"
        )
        == expected
    )


def test_latest_offsets_read_only_records_published_after_first_start(spark, tmp_path):
    sink = TopicSink(to_folder_address(str(tmp_path / "broker")), "t")
    source = TopicSource(sink.servers, {"subscribe": "t"})
    sink.write_batch(spark.range(0, 5, numPartitions=1), Batch("w", 0))
    assert run_stream_and_read(spark, tmp_path, source).isEmpty()
    sink.write_batch(spark.range(5, 7, numPartitions=2), Batch("w", 1))
    assert values(run_stream_and_read(spark, tmp_path, source), "value") == [
        '{"id":5}',
        '{"id":6}',
    ]


@pytest.mark.parametrize(
    "options, keep",
    [({}, []), ({"subscribe": "a", "assign": "{}"}, []), ({"subscribe": "a"}, ["x"])],
)
def test_rejects_invalid_topic_source_config(options, keep):
    with pytest.raises(InvalidJob):
        TopicSource("broker:9092", options, keep)
