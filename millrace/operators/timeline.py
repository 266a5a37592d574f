"""Skew-resistant window operations over each key's rows in time order.

A window partitioned only by key sorts all of a key's rows in one task. Here each key is split into
one-minute slices that are processed in parallel, then combined using only a row or two per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, row_number, when

from millrace.functions.times import MINUTE, period_index

SLICE = "_slice"


@dataclass(frozen=True)
class Timeline:
    """Partition by `keys` and order by the timestamp `time`, then `ties`. All must be non-null."""

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()

    def sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SLICE, period_index(col(self.time), MINUTE))

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(self.time, *self.ties)

    @property
    def across_slices(self) -> WindowSpec:
        """Window spec for aggregated data with one row per key and slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    @property
    def earlier_slices(self) -> WindowSpec:
        return self.across_slices.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def opens_slice(self) -> Column:
        return lag(self.time).over(self.within_slice).isNull()

    @property
    def closes_slice(self) -> Column:
        return lead(self.time).over(self.within_slice).isNull()

    def with_previous(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Add the previous value (`lag`) of `column` per key, or null for a key's first row."""
        flagged_df = self.sliced(df).withColumns(
            {
                output_column: lag(column).over(self.within_slice),
                "_opens": self.opens_slice,
                "_inside": when(~self.opens_slice & ~self.closes_slice, col(SLICE)),
            }
        )
        # A key's slice boundary rows share one partition; interior rows stay partitioned by slice.
        boundary_window = Window.partitionBy(*self.keys, "_inside").orderBy(
            self.time, *self.ties
        )
        previous_value = when(
            col("_opens"), lag(column).over(boundary_window)
        ).otherwise(col(output_column))
        return flagged_df.withColumn(output_column, previous_value).drop(
            SLICE, "_opens", "_inside"
        )

    def with_position(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        df = self.sliced(df)
        slice_counts_df = df.groupBy(*self.keys, SLICE).count()
        row_offset = coalesce(F.sum("count").over(self.earlier_slices), lit(0))
        offsets_df = slice_counts_df.select(
            *self.keys, SLICE, row_offset.alias("_rows_before")
        )
        return (
            df.join(offsets_df, [*self.keys, SLICE])
            .withColumn(
                output_column,
                col("_rows_before") + row_number().over(self.within_slice),
            )
            .drop(SLICE, "_rows_before")
        )
