"""Console sink."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from millrace.sinks.base import Sink
from millrace.streaming.batches import Batch

SEPARATOR_LINE = "-" * 43


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Print the first rows of each batch.

    Spark's built-in console sink collects the whole batch before printing a few rows. Here each
    streaming task runs to completion, as state commits require, but returns at most `num_rows`.
    """

    num_rows: int = 20
    truncate: bool = True

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        print(f"{SEPARATOR_LINE}\nBatch: {batch.number}\n{SEPARATOR_LINE}", flush=True)
        if not batch.from_tables:
            df = df.orderBy(monotonically_increasing_id())
        df.show(self.num_rows, self.truncate)
