"""Steps that filter and sample rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from millrace.errors import InvalidJob, require_list

CHUNK_BITS = 32


@dataclass(frozen=True)
class Filter:
    """Keep rows that meet every condition, treating null as false. An empty list keeps all rows."""

    conditions: Sequence[str | Column]

    def __post_init__(self):
        require_list(self.conditions, "the conditions of a filter")

    def __call__(self, rows: DataFrame) -> DataFrame:
        for condition in self.conditions:
            rows = rows.filter(condition)
        return rows


@dataclass(frozen=True)
class SampleByKey:
    """Sample about `fraction` of the keys and keep all of their rows. Null keys are dropped.

    Sampling depends only on the key's hash, so it is stateless and deterministic across replays.
    """

    key: str
    fraction: float

    def __post_init__(self):
        if not 0 <= self.fraction <= 1:
            raise InvalidJob(
                f"a sample fraction lies from 0 to 1, unlike {self.fraction}"
            )

    def __call__(self, rows: DataFrame) -> DataFrame:
        key_hash = shiftrightunsigned(xxhash64(self.key), 64 - CHUNK_BITS)
        return rows.filter(
            col(self.key).isNotNull() & (key_hash < int(self.fraction * 2**CHUNK_BITS))
        )
