"""Helpers for `foreachBatch` processing, where any micro-batch may be replayed after a failure."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millrace.checkpoint import CheckpointMetadataStore
from millrace.storage import Storage

# PySpark starts its Py4J callback server on first use, and that initialization is not thread-safe.
callback_registration_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """Identifies a batch write. A replayed batch has the same identity.

    A micro-batch that comes directly from a stream must be fully consumed exactly once to keep
    query state and progress metrics correct. If `from_tables` is set, the data is table-backed and
    may be read partially, repeatedly or not at all.
    """

    writer: str
    number: int
    from_tables: bool = False

    @property
    def label(self) -> str:
        return f"{self.writer}-{self.number}"


def batch_writer(
    df: DataFrame,
    metadata_store: CheckpointMetadataStore,
    write_fn: Callable[[DataFrame, Batch], None],
) -> DataStreamWriter:
    """Return a stream writer that passes each micro-batch to `write_fn` as a static DataFrame."""
    writer_id = metadata_store.writer_id()
    with callback_registration_lock:
        return df.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_fn(batch_df, Batch(writer_id, batch_id))
        )


def discard_batch(df: DataFrame, batch: Batch) -> None:
    """Discard a batch, evaluating it with a no-op write only if it comes directly from a stream."""
    if not batch.from_tables:
        df.write.format("noop").mode("append").save()


def write_idempotently(
    df: DataFrame, batch: Batch, folder: str, write_fn: Callable[[str], None]
) -> None:
    """Write `folder` atomically, unless a previous attempt at this batch already committed it."""
    storage = Storage(df.sparkSession)
    if storage.exists(folder):
        discard_batch(df, batch)
    else:
        storage.publish(folder, write_fn)
