"""Fan-out of each batch to multiple sinks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import InvalidJob
from millrace.operators.chain import Step, apply_steps
from millrace.schemas import Schema, no_rows
from millrace.sinks.base import Sink
from millrace.sinks.console import ConsoleSink
from millrace.streaming.batches import Batch


@dataclass(frozen=True)
class Route:
    """A sink and the steps applied to each batch, as a static DataFrame, before it is written."""

    sink: Sink
    steps: Sequence[Step] = ()

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read this route's output. `schema` is the input schema, before the route's steps."""
        return self.sink.read(
            spark, apply_steps(no_rows(spark, schema), self.steps).schema
        )


@dataclass(frozen=True)
class RoutedSink(Sink):
    """Compute each batch once and write it to every route, using a single checkpoint.

    If a route fails, the batch is retried for all routes. Each keeps its own delivery guarantee.
    """

    routes: Sequence[Route]

    def __post_init__(self):
        if not self.routes:
            raise InvalidJob("a routed sink needs at least one route")

    @property
    def output_modes(self) -> tuple[str, ...]:
        return tuple(
            mode
            for mode in super().output_modes
            if all(mode in route.sink.output_modes for route in self.routes)
        )

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        # For a table-backed batch, a console sink computes only the few rows it displays, so it
        # does not count towards the decision to cache.
        preview_count = sum(
            batch.from_tables and isinstance(r.sink, ConsoleSink) for r in self.routes
        )
        if len(self.routes) - preview_count > 1:
            df.persist()
        try:
            for route in self.routes:
                route.sink.write_batch(apply_steps(df, route.steps), batch)
        finally:
            df.unpersist()
