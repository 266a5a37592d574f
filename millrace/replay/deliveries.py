"""Replay an archived feed as a series of incremental deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.types import StructType

from millrace.operators.materialize import materialize
from millrace.sources import FileSource
from millrace.sources.topics import PARTITION_KEYS, first_offset_from
from millrace.storage import Storage

DELIVERY_COLUMN = "delivery"


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def assign_deliveries_by_time(
    df: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Assign delivery 0 to rows before the first cutoff and start a new delivery at each cutoff."""
    return df.withColumn(
        DELIVERY_COLUMN, _count_true([col(time_column) >= cutoff for cutoff in cutoffs])
    )


def assign_deliveries_by_offset(
    df: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Start each delivery at the first offset sent at or after its cutoff, per topic partition.

    Producer timestamps do not always increase with the offset, but partitions are append-only.
    """
    offsets = array(*(first_offset_from(lit(cutoff)) for cutoff in cutoffs))
    start_offsets_df = materialize(
        df.groupBy(*PARTITION_KEYS).agg(offsets.alias("_starts")), "starts"
    )
    conditions = [
        col("record_offset") >= col("_starts")[index] for index in range(len(cutoffs))
    ]
    return (
        df.join(start_offsets_df, PARTITION_KEYS)
        .withColumn(DELIVERY_COLUMN, _count_true(conditions))
        .drop("_starts")
    )


@dataclass(frozen=True)
class Deliveries:
    """Staged data, partitioned by delivery and moved into the inbox one delivery at a time."""

    storage: Storage
    folder: str
    format: str
    schema: StructType
    numbers: range

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        num_deliveries: int,
        folder: str,
        file_format: str = "parquet",
    ) -> Deliveries:
        """Stage all deliveries in a single write and create an empty inbox."""
        df.write.partitionBy(DELIVERY_COLUMN).format(file_format).save(
            f"{folder}/waiting"
        )
        storage = Storage(df.sparkSession)
        deliveries = cls(
            storage,
            folder,
            file_format,
            df.drop(DELIVERY_COLUMN).schema,
            range(num_deliveries),
        )
        storage.make_folder(deliveries.inbox)
        return deliveries

    @property
    def inbox(self) -> str:
        return f"{self.folder}/inbox"

    @property
    def source(self) -> FileSource:
        return FileSource(
            self.inbox, self.format, self.schema, {"recursiveFileLookup": True}
        )

    def _waiting(self, delivery_id: int) -> str:
        return f"{self.folder}/waiting/{DELIVERY_COLUMN}={delivery_id}"

    def held_back(self, delivery_id: int) -> FileSource:
        """Return a source for a staged delivery that is never published, such as historical data."""
        return FileSource(self._waiting(delivery_id), self.format, self.schema)

    def deliver(self, delivery_id: int) -> None:
        """Publish a delivery to the inbox if it has rows. A single rename makes this atomic."""
        if self.storage.exists(self._waiting(delivery_id)):
            self.storage.move(self._waiting(delivery_id), f"{self.inbox}/{delivery_id}")
