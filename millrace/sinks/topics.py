"""Sink for Kafka topics and file-backed topics."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    lit,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from millrace.checkpoint import CheckpointMetadataStore
from millrace.functions.json_text import compact_json
from millrace.functions.tasks import row_index_in_partition
from millrace.options import Options, parse_folder_address, merge_options
from millrace.schemas import Schema
from millrace.sinks.base import Sink
from millrace.sources.topics import CONNECTOR, TopicSource
from millrace.storage import Storage
from millrace.streaming.batches import Batch


@dataclass(frozen=True)
class TopicSink(Sink):
    """Publish each row as an unkeyed JSON message with at-least-once delivery.

    Null fields are omitted, and timestamps are truncated to milliseconds unless `exact_times` is
    set. With `value_column`, that column's text is published unchanged instead.

    `servers` lists the Kafka brokers, and `options` are passed to Spark's Kafka connector. If
    `servers` has the form `folder:<path>`, records are written to a directory that a `TopicSource`
    can stream from. In both cases, a batch retried after a crash is published again.
    """

    servers: str
    topic: str
    options: Options = field(default_factory=dict)
    exact_times: bool = False
    value_column: str | None = None

    def _as_messages(self, df: DataFrame) -> DataFrame:
        if self.value_column:
            return df.select(col(self.value_column).alias("value"))
        return df.select(compact_json("*", exact_times=self.exact_times).alias("value"))

    def _to_brokers(self, writer: DataFrameWriter | DataStreamWriter):
        base_options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        return writer.format(CONNECTOR).options(
            **merge_options(base_options, self.options)
        )

    def stream_writer(
        self, df: DataFrame, metadata_store: CheckpointMetadataStore
    ) -> DataStreamWriter:
        if parse_folder_address(self.servers):
            return super().stream_writer(df, metadata_store)
        return self._to_brokers(self._as_messages(df).writeStream)

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        self.publish(self._as_messages(df))

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the strings in the `value` column unchanged."""
        folder = parse_folder_address(self.servers)
        if not folder:
            self._to_brokers(messages_df.write).mode("append").save()
            return
        # Offsets start at the current time in nanoseconds. No task writes more than one row per
        # nanosecond, so offsets increase across writes (with gaps) without writer coordination.
        first_offset = time.time_ns()
        records_df = messages_df.select(
            lit(self.topic).alias("topic"),
            spark_partition_id().cast("bigint").alias("partition_no"),
            (row_index_in_partition() + first_offset).alias("record_offset"),
            lit(None).cast("binary").alias("record_key"),
            col("value").cast("binary").alias("payload"),
            current_timestamp().alias("sent_at"),
        )
        segment_path = f"{folder}/segment-{first_offset}-{uuid.uuid4().hex}"
        Storage(messages_df.sparkSession).publish(
            segment_path, records_df.write.parquet
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read the `topic` and `value` of every message in the topic."""
        subscription = {"subscribe": self.topic, "startingOffsets": "earliest"}
        options = merge_options(self.options, subscription)
        return TopicSource(self.servers, options, keep=["topic"]).snapshot(spark)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        parsed_value = from_json("value", schema).alias("row")
        return self.messages(spark).select(parsed_value).select("row.*")
