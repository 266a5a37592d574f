"""Materialize a DataFrame so that it is computed once and survives executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.storage import scratch_folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame as Parquet to the shared checkpoint directory and read it back.

    This gives Spark accurate size statistics. It then uses a broadcast join only if the data is
    small, and otherwise shuffles both sides, which lets it split skewed partitions.
    """
    path = f"{scratch_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
