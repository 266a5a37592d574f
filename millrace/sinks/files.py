"""File sink that appends rows to a directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from millrace.checkpoint import CheckpointMetadataStore
from millrace.errors import InvalidJob
from millrace.functions.text import quoted
from millrace.options import Options, merge_options
from millrace.schemas import Schema, as_struct
from millrace.sinks.base import APPEND, Sink
from millrace.sources.files import FileSource
from millrace.storage import Storage
from millrace.streaming.batches import Batch, write_idempotently

BATCH_FOLDER = "millrace_batch"
METADATA_LOG_FOLDER = "_spark_metadata"


@dataclass(frozen=True)
class FileSink(Sink):
    """Append rows to a directory with exactly-once semantics. `options` are passed to the writer.

    By default this uses Spark's built-in file sink, whose metadata log hides any other files in the
    directory from readers. With `shared`, each batch is written to its own subdirectory instead, so
    other jobs and backfills can write to the same path. `batch_column` adds the batch number to
    each row and implies `shared`.
    """

    path: str
    format: str = "parquet"
    options: Options = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    shared: bool = False
    batch_column: str | None = None

    @property
    def output_modes(self) -> tuple[str, ...]:
        return (APPEND,)

    @property
    def takes_static_batches(self) -> bool:
        return self.shared or self.batch_column is not None

    def _configure(self, writer: DataFrameWriter | DataStreamWriter):
        writer = writer.format(self.format).options(**merge_options(self.options))
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _refuse_if_present(self, spark: SparkSession, conflicting_glob: str) -> None:
        if Storage(spark).matches_anything(f"{self.path}/{conflicting_glob}"):
            raise InvalidJob(
                f"{self.path} cannot be both shared and not: rows would be hidden"
            )

    def stream_writer(
        self, df: DataFrame, metadata_store: CheckpointMetadataStore
    ) -> DataStreamWriter:
        if self.takes_static_batches:
            return super().stream_writer(df, metadata_store)
        self._refuse_if_present(df.sparkSession, f"{BATCH_FOLDER}=*")
        return self._configure(df.writeStream).option("path", self.path)

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        self._refuse_if_present(df.sparkSession, METADATA_LOG_FOLDER)
        if self.batch_column:
            df = df.withColumn(self.batch_column, lit(batch.number).cast("bigint"))
        batch_path = f"{self.path}/{BATCH_FOLDER}={batch.label}"
        write_idempotently(df, batch, batch_path, self._configure(df.write).save)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the rows written so far, selecting the `schema` columns and any batch column."""
        batch_fields = (
            [StructField(self.batch_column, LongType())] if self.batch_column else []
        )
        output_schema = StructType([*as_struct(schema), *batch_fields])
        df = FileSource(self.path, self.format, output_schema, self.options).snapshot(
            spark
        )
        return df.select(*map(quoted, output_schema.names))
