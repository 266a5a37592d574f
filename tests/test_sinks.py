"""Tests for sinks, including their behavior when a batch is replayed."""

import json
import random
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrameWriter

from millrace import InvalidJob, run_job
from millrace.operators import Filter, WindowCount
from millrace.options import to_folder_address
from millrace.replay.faults import FaultySink
from millrace.sinks import (
    Batch,
    ConsoleSink,
    FileSink,
    KeyedTableSink,
    Route,
    RoutedSink,
    SearchSink,
    SnapshotSink,
    TopicSink,
)
from tests.support import Feed, at, as_multiset, make_job, values

FIRST = Batch("writer", 0)
SECOND = Batch("writer", 1)


@pytest.mark.parametrize(
    "sink, mode",
    [
        (FileSink("out"), "complete"),
        (FileSink("out"), "update"),
        (SearchSink("people"), "update"),
        (SnapshotSink("out"), "append"),
        (RoutedSink([Route(ConsoleSink()), Route(FileSink("out"))]), "complete"),
        (ConsoleSink(), "sideways"),
    ],
)
def test_rejects_unsupported_output_modes(tmp_path, sink, mode):
    with pytest.raises(InvalidJob, match="output mode"):
        make_job(
            tmp_path,
            Feed(tmp_path / "in", "id int").source,
            sink=sink,
            output_mode=mode,
        )


def test_shared_file_sink_is_idempotent_per_writer_and_batch(spark, tmp_path):
    sink = FileSink(
        str(tmp_path / "out"), "json", partition_by=["odd"], batch_column="batch"
    )
    df = spark.range(2).selectExpr("id", "nullif(id, 0) AS odd")
    for batch in (FIRST, FIRST, SECOND, Batch("another", 0)):
        sink.write_batch(df, batch)
    expected = {(0, None, 0): 2, (1, 1, 0): 2, (0, None, 1): 1, (1, 1, 1): 1}
    assert as_multiset(sink.read(spark, df.schema)) == expected


@pytest.mark.parametrize("shared_at_first", [False, True])
def test_file_sink_rejects_directory_layout_change(spark, tmp_path, shared_at_first):
    def build_job(name, shared):
        sink = FileSink(str(tmp_path / "out"), shared=shared)
        return make_job(tmp_path / name, source, sink=sink)

    source = Feed(tmp_path / "in", "id int").add((1,)).source
    run_job(spark, build_job("first", shared_at_first))
    with pytest.raises(
        (InvalidJob, StreamingQueryException), match="rows would be hidden"
    ):
        run_job(spark, build_job("second", not shared_at_first))


def test_failed_write_exposes_no_partial_output(spark, tmp_path):
    sink = FileSink(str(tmp_path / "out"), shared=True)
    with pytest.raises(PySparkException):
        sink.write_batch(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('x')) AS id"), FIRST
        )
    assert sink.read(spark, "id bigint").isEmpty()
    sink.write_batch(spark.range(9), FIRST)
    assert sink.read(spark, "id bigint").count() == 9


def test_topic_sink_omits_message_key_and_null_fields(spark, tmp_path):
    df = spark.createDataFrame([(None, at(0, 1_999))], "name string, time timestamp")
    for exact_times in (False, True):
        TopicSink(
            to_folder_address(str(tmp_path)), "t", exact_times=exact_times
        ).write_batch(df, FIRST)
    records_df = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path))
    assert as_multiset(records_df.selectExpr("record_key", "string(payload)")) == {
        (None, '{"time":"2025-03-03T12:00:00.001Z"}'): 1,
        (None, '{"time":"2025-03-03T12:00:00.001999Z"}'): 1,
    }


@pytest.mark.parametrize(
    "sink, connector, options",
    [
        (
            TopicSink("broker:9092", "enriched", {"kafka.acks": "all"}),
            "kafka",
            {
                "kafka.bootstrap.servers": "broker:9092",
                "topic": "enriched",
                "kafka.acks": "all",
            },
        ),
        (
            SearchSink("spark", "people"),
            "org.elasticsearch.spark.sql",
            {"es.resource": "spark/people"},
        ),
        (
            SearchSink(
                "a-{id}", None, "search:9200", "id", ["id"], {"es.net.ssl": True}
            ),
            "org.elasticsearch.spark.sql",
            {
                "es.resource": "a-{id}",
                "es.nodes": "search:9200",
                "es.mapping.id": "id",
                "es.mapping.exclude": "id",
                "es.net.ssl": "true",
            },
        ),
    ],
)
def test_external_sinks_use_expected_connector_and_options(
    spark, sink, connector, options
):
    def return_writer(writer, *_, **__):
        return writer

    def patch_writer(method):
        return patch.object(
            DataFrameWriter, method, autospec=True, side_effect=return_writer
        )

    with patch_writer("format") as mock_format, patch_writer(
        "options"
    ) as mock_options, patch_writer("save") as mock_save:
        sink.write_batch(spark.range(1), FIRST)
    assert (mock_format.call_args.args[1], mock_options.call_args.kwargs) == (
        connector,
        options,
    )
    mock_save.assert_called_once()


def test_bulk_files_contain_action_and_document_lines_per_row(spark, tmp_path):
    sink = SearchSink(
        "docs-{lang}", None, to_folder_address(str(tmp_path)), "id", exclude=["id"]
    )
    df = spark.createDataFrame(
        [(7, "en", "a\r\nb")], "id int, lang string, text string"
    )
    sink.write_batch(df, FIRST)
    bulk_payload = b"".join(file.read_bytes() for file in tmp_path.glob("*/part-*"))
    assert list(map(json.loads, bulk_payload.splitlines())) == [
        {"index": {"_index": "docs-en", "_id": "7"}},
        {"lang": "en", "text": "a\r\nb"},
    ]
    with pytest.raises(PySparkException, match="no lang"):
        sink.write_batch(df.selectExpr("id", "string(NULL) AS lang"), SECOND)


def test_split_bulk_files_preserve_action_document_pairs(spark, tmp_path):
    sink = SearchSink("docs", nodes=to_folder_address(str(tmp_path)), id_column="id")
    sink.write_batch(spark.range(300, numPartitions=1), FIRST)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 997)
    requests_df = sink.read(session, "id bigint")
    assert requests_df.rdd.getNumPartitions() > 10
    assert as_multiset(requests_df.select("document_id", "id")) == as_multiset(
        (str(n), n) for n in range(300)
    )


def test_console_row_limit_does_not_drop_state(spark, tmp_path, capsys):
    feed = Feed(tmp_path / "in", "time timestamp, key int")
    steps = [WindowCount("time", "1 hour", keys=["key"])]
    for num_rows in (1, 100):
        feed.add(*((at(), key) for key in range(40)))
        sink = ConsoleSink(num_rows)
        run_job(
            spark, make_job(tmp_path, feed.source, steps, sink, output_mode="complete")
        )
    first_output, second_output = capsys.readouterr().out.split("Batch: 1")
    assert "only showing top 1 row" in first_output
    assert second_output.count("|    2|\n") == 40


def test_retry_after_route_failure_does_not_duplicate_rows(spark, tmp_path):
    feed = Feed(tmp_path / "in", "id int").add((1,), (2,), (None,))
    filtered_sink = FileSink(str(tmp_path / "small"))
    unfiltered_sink = FileSink(str(tmp_path / "rest"))
    routes = [
        Route(filtered_sink, [Filter(["id < 2"])]),
        Route(FaultySink(unfiltered_sink, "down", armed=True)),
    ]
    job = make_job(tmp_path, feed.source, sink=RoutedSink(routes))
    with pytest.raises(StreamingQueryException, match="down"):
        run_job(spark, job)
    run = run_job(spark, job)
    assert run.query.lastProgress.numInputRows == 3
    assert values(filtered_sink.read(spark, run.schema), "id") == [1]
    assert values(unfiltered_sink.read(spark, run.schema), "id") == [None, 1, 2]


def test_snapshot_sink_returns_latest_batch(spark, tmp_path):
    sink = SnapshotSink(str(tmp_path / "out"))
    assert sink.read(spark, "id bigint").isEmpty()
    for num_rows, batch in [(5, FIRST), (2, SECOND), (5, FIRST)]:
        sink.write_batch(spark.range(num_rows), batch)
    assert values(sink.read(spark, "id bigint"), "id") == [0, 1]


@pytest.mark.parametrize("sparse", [False, True])
def test_keyed_table_applies_upserts_in_version_order(spark, tmp_path, sparse):
    rng = random.Random(4)
    schema = "key int, version int, a int, b string"
    changes = [
        (
            rng.choice([1, 1, 2, 3, None]),
            version,
            rng.choice([version, None]),
            rng.choice(["", None]),
        )
        for version in range(50)
    ]
    expected = {}
    for change in changes:
        existing = expected.get(change[0], change)
        merged = [old if new is None else new for old, new in zip(existing, change)]
        expected[change[0]] = merged if sparse else change

    sink = KeyedTableSink(str(tmp_path), ["key"], ["version"], sparse, compact_after=3)
    shuffled_changes = rng.sample(changes * 2, 100)
    for batch_id in range(5):
        sink.write_batch(
            spark.createDataFrame(shuffled_changes[batch_id::5], schema),
            Batch("w", batch_id),
        )
    assert as_multiset(sink.read(spark, schema)) == as_multiset(expected.values())
    part_types = [part.name.split("-")[1] for part in sorted(tmp_path.iterdir())]
    assert part_types == ["whole", "changes", "changes", "whole", "changes"]


def test_keyed_table_batch_replay_is_idempotent(spark, tmp_path):
    sink = KeyedTableSink(str(tmp_path), ["key"], writes_column="writes")
    schema = "key int, n int"
    for rows, batch in [
        ([(1, 5), (2, 5)], FIRST),
        ([(1, 3)], SECOND),
        ([(1, 5), (2, 5)], FIRST),
    ]:
        sink.write_batch(spark.createDataFrame(rows, schema), batch)
    assert as_multiset(sink.read(spark, schema)) == as_multiset([(1, 3, 2), (2, 5, 1)])
