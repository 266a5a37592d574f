"""Chain DataFrame transformation steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

Step = Callable[[DataFrame], DataFrame]


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the steps in order, passing each step's output to the next."""
    for step in steps:
        df = df.transform(step)
    return df
