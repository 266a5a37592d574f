"""Checkpoint metadata that is computed on a job's first run and reused on every restart.

Starting offsets, inferred schemas and hot join keys all depend on the data available at the time.
Recomputing them after a restart would skip rows or orphan existing state, so they are persisted
alongside Spark's own offsets and state.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import InvalidJob
from millrace.storage import Storage

Value = TypeVar("Value")


class CheckpointMetadataStore:
    """Persistent metadata for one job. Without a folder, values are recomputed and never stored."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._folder = folder

    @classmethod
    def in_checkpoint(
        cls, spark: SparkSession, checkpoint_dir: str
    ) -> CheckpointMetadataStore:
        return cls(spark, f"{checkpoint_dir}/pinned")

    def within(self, name: str) -> CheckpointMetadataStore:
        """Return a store scoped to the named job component."""
        return CheckpointMetadataStore(
            self._spark, self._folder and f"{self._folder}/{name}"
        )

    def value(self, name: str, compute: Callable[[], Value]) -> Value:
        """Return a small JSON-serializable value, computing and persisting it on first use."""
        if not self._folder:
            return compute()
        storage = Storage(self._spark)
        path = f"{self._folder}/{name}.json"
        if not storage.exists(path):
            storage.create_text(path, json.dumps(compute()))
        return json.loads(storage.read_text(path))

    def require_same(self, name: str, value: object) -> None:
        """Raise `InvalidJob` if `value` differs from the value stored on the first run."""
        stored_value = self.value(name, lambda: value)
        if json.dumps(stored_value) != json.dumps(value):
            raise InvalidJob(
                f"stored rows depend on the {name} {stored_value}, so {value} needs a new checkpoint"
            )

    def table(
        self, name: str, schema: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a table, computing and persisting it as Parquet on first use."""
        if not self._folder:
            return compute()
        storage = Storage(self._spark)
        path = f"{self._folder}/{name}"
        if not storage.exists(path):
            storage.publish(path, compute().write.parquet)
        return self._spark.read.schema(schema).parquet(path)

    def writer_id(self) -> str:
        """Return a stable ID that disambiguates batch IDs across checkpoints."""
        return self.value("writer", lambda: uuid.uuid4().hex)
