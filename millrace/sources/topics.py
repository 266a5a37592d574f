"""Topic source backed by Kafka or a directory of Parquet records."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    timestamp_millis,
    try_element_at,
    when,
)

from millrace.errors import InvalidJob
from millrace.functions.text import utf8_text
from millrace.options import Options, find_option, parse_folder_address, merge_options
from millrace.sources.base import ReadContext, Source
from millrace.sources.files import FileSource

log = logging.getLogger(__name__)

CONNECTOR = "kafka"

# Maps each record column to its data type and its name in the Kafka connector.
RECORD_COLUMNS = {
    "topic": ("string", "topic"),
    "partition_no": ("bigint", "partition"),
    "record_offset": ("bigint", "offset"),
    "record_key": ("binary", "key"),
    "payload": ("binary", "value"),
    "sent_at": ("timestamp", "timestamp"),
}
RECORD_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, (dtype, _) in RECORD_COLUMNS.items()
)
PARTITION_KEYS = ["topic", "partition_no"]
START_OFFSET_SCHEMA = "topic string, partition_no bigint, start_offset bigint"
SUBSCRIPTION_OPTIONS = ("subscribe", "subscribePattern", "assign")
# Options that file-backed topics do not support. Position options are rejected because they change
# which records are read. Pacing options are ignored because they only affect batch size.
POSITION_OPTIONS = (
    "startingOffsetsByTimestamp",
    "endingOffsets",
    "endingOffsetsByTimestamp",
    "endingTimestamp",
)
PACING_OPTIONS = ("maxOffsetsPerTrigger", "minOffsetsPerTrigger", "maxTriggerDelay")
# Sentinel for "latest" in the connector's `startingOffsets` JSON.
LATEST_OFFSET = -1


@dataclass(frozen=True)
class TopicSource(Source):
    """Reads topic messages as the record columns in `keep`, followed by a string `value` column.

    `servers` lists the Kafka brokers, and `options` are passed to Spark's Kafka connector. Set
    `servers` to `folder:<path>` to read records from Parquet files instead, such as an archive or
    the output of a topic sink. File-backed topics also support `subscribe`, `subscribePattern`,
    `assign`, `startingOffsets` and `startingTimestamp`. As with Kafka, a job starts from the latest
    offsets by default, and the starting position only applies to its first run.
    """

    servers: str
    options: Options
    keep: Sequence[str] = ()

    def __post_init__(self):
        if (
            sum(bool(find_option(self.options, name)) for name in SUBSCRIPTION_OPTIONS)
            != 1
        ):
            raise InvalidJob(
                f"a topic source needs exactly one of {SUBSCRIPTION_OPTIONS}"
            )
        if unknown := [name for name in self.keep if name not in RECORD_COLUMNS]:
            raise InvalidJob(
                f"a record has no {unknown}; choose from {list(RECORD_COLUMNS)}"
            )
        if parse_folder_address(self.servers):
            if unsupported := [
                name for name in POSITION_OPTIONS if find_option(self.options, name)
            ]:
                raise InvalidJob(
                    f"a folder of records cannot obey {unsupported}; only brokers do"
                )
            if unsupported := [
                name for name in PACING_OPTIONS if find_option(self.options, name)
            ]:
                log.warning(
                    "a folder of records ignores %s; it obeys maxBytesPerTrigger",
                    unsupported,
                )

    def read(self, context: ReadContext) -> DataFrame:
        folder = parse_folder_address(self.servers)
        records_df = (
            self._from_folder(context, folder)
            if folder
            else self._from_brokers(context)
        )
        return records_df.select(*self.keep, utf8_text(col("payload")).alias("value"))

    @property
    def _starting_time(self) -> str | None:
        return find_option(self.options, "startingTimestamp")

    @property
    def _starting_offsets(self) -> str:
        return find_option(self.options, "startingOffsets", "latest").strip()

    def _from_brokers(self, context: ReadContext) -> DataFrame:
        options = merge_options({"kafka.bootstrap.servers": self.servers}, self.options)
        if not context.streaming and self._starting_offsets.lower() == "latest":
            # No records exist past the latest offsets, so a batch read loads all retained records.
            options = merge_options(options, {"startingOffsets": "earliest"})
        kafka_df = context.reader.format(CONNECTOR).options(**options).load()
        columns = [
            col(kafka_name).cast(dtype).alias(name)
            for name, (dtype, kafka_name) in RECORD_COLUMNS.items()
        ]
        return kafka_df.select(*columns)

    def _from_folder(self, context: ReadContext, folder: str) -> DataFrame:
        options = merge_options(self.options, {"recursiveFileLookup": True})
        file_source = FileSource(folder, "parquet", RECORD_SCHEMA, options)
        records_df = file_source.read(context).filter(self._is_subscribed())
        full_scan_offsets = (
            ("earliest",) if context.streaming else ("earliest", "latest")
        )
        if (
            not self._starting_time
            and self._starting_offsets.lower() in full_scan_offsets
        ):
            return records_df

        def resolve_offsets() -> DataFrame:
            snapshot_df = file_source.read(context.static()).filter(
                self._is_subscribed()
            )
            return snapshot_df.groupBy(*PARTITION_KEYS).agg(
                self._start_offset().alias("start_offset")
            )

        # One row per topic partition. Spark broadcasts this table if it is small enough on disk.
        offsets_df = context.pins.table(
            "starting_offsets", START_OFFSET_SCHEMA, resolve_offsets
        )
        return records_df.join(offsets_df, PARTITION_KEYS, "left").filter(
            "start_offset IS NULL OR record_offset >= start_offset"
        )

    def _is_subscribed(self) -> Column:
        topic = col("topic")
        if topic_names := find_option(self.options, "subscribe"):
            return topic.isin([name.strip() for name in topic_names.split(",")])
        if pattern := find_option(self.options, "subscribePattern"):
            return topic.rlike(rf"\A(?:{pattern})\z")
        assigned = json.loads(find_option(self.options, "assign"))
        partition = col("partition_no")
        return reduce(
            or_, ((topic == name) & partition.isin(assigned[name]) for name in assigned)
        )

    def _start_offset(self) -> Column:
        """Build an aggregate that resolves a partition's start offset from its existing records."""
        end_offset = F.max("record_offset") + 1
        if self._starting_time:
            start_timestamp = timestamp_millis(lit(int(self._starting_time)))
            return coalesce(first_offset_from(start_timestamp), end_offset)
        if self._starting_offsets.lower() == "latest":
            return end_offset
        offset_map = from_json(
            lit(self._starting_offsets), "map<string, map<string, bigint>>"
        )
        topic_offsets = try_element_at(offset_map, col("topic"))
        offset = try_element_at(topic_offsets, col("partition_no").cast("string"))
        return when(offset == LATEST_OFFSET, end_offset).otherwise(offset)


def first_offset_from(timestamp: Column) -> Column:
    """Build an aggregate for a partition's lowest offset sent at or after `timestamp`, or null."""
    return F.min(when(col("sent_at") >= timestamp, col("record_offset")))
