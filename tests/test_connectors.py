"""Tests for the Kafka code paths, using a Python data source as a fake connector."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from millrace import start_job
from millrace.sinks import TopicSink
from millrace.sources import TopicSource
from tests.support import make_job

OPTIONS = {"subscribe": "t", "startingOffsets": "earliest", "kafka.client.rack": 4}
SOURCE = TopicSource("broker:9092", OPTIONS, keep=["partition_no", "record_offset"])
OPTIONS_AS_RECEIVED = {
    "kafka.bootstrap.servers": "broker:9092",
    "subscribe": "t",
    "startingoffsets": "earliest",
    "kafka.client.rack": "4",
}


@pytest.fixture(autouse=True)
def connector(spark, monkeypatch):
    """Register a fake connector, using local classes so Spark pickles them by value for workers."""

    def echo_options(options):
        return iter([(None, json.dumps(options).encode(), "t", 3, 99, None, 0)])

    class OptionsMixin:
        def __init__(self, options):
            self.options = dict(options)

    class Reader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return echo_options(self.options)

    class StreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"sent": False}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"sent": True}

        def readBetweenOffsets(self, start, end):
            return iter([]) if start["sent"] else echo_options(self.options)

    class StreamWriter(OptionsMixin, DataSourceStreamWriter):
        def write(self, messages):
            for message in messages:
                received = json.dumps([self.options, message.asDict()])
                Path(self.options["keep_in"]).write_text(received)
            return WriterCommitMessage()

    class Connector(DataSource):
        """Fake connector that emits its options as one message and captures writes in a file."""

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    spark.dataSource.register(Connector)
    for package in ("sources", "sinks"):
        monkeypatch.setattr(f"millrace.{package}.topics.CONNECTOR", Connector.name())


def test_batch_read_passes_options_and_renames_columns(spark):
    [(partition_no, record_offset, value)] = SOURCE.snapshot(spark).collect()
    assert (partition_no, record_offset, json.loads(value)) == (
        3,
        99,
        OPTIONS_AS_RECEIVED,
    )


def test_job_streams_from_kafka_source_to_kafka_sink(spark, tmp_path):
    capture_file = tmp_path / "published.json"
    sink = TopicSink("other:9092", "enriched", {"keep_in": str(capture_file)})
    with start_job(spark, make_job(tmp_path, SOURCE, sink=sink, trigger=None)) as run:
        run.catch_up()

    options, message = json.loads(capture_file.read_text())
    assert (options["kafka.bootstrap.servers"], options["topic"]) == (
        "other:9092",
        "enriched",
    )
    assert list(message) == ["value"]
    row = json.loads(message["value"])
    assert (row["record_offset"], json.loads(row["value"])) == (99, OPTIONS_AS_RECEIVED)
