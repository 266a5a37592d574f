"""Helpers for drawing bounded training samples and fitting small models to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from millrace.llm.common.frames import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of `rows` and `text_bytes` per class in a training sample."""

    rows: int = 2_000
    text_bytes: int = 4 * 2**20


def bottom_k_sample(df: DataFrame, row_hash: Column, k: int) -> DataFrame:
    """Return the `k` rows with the lowest `row_hash`, which must be a 64-bit hash.

    Hashes well above the expected cutoff are filtered out first. Otherwise every task would emit
    its own bottom `k` rows, which is nearly the whole table when there are many partitions.
    """
    fraction = min(Fraction(2 * k + 100, max(df.count(), 1)), 1)
    return (
        df.filter(row_hash <= int(fraction * (2**64 - 1)) - 2**63)
        .orderBy(row_hash)
        .limit(k)
    )


def sample_texts(
    texts_df: DataFrame, class_dfs: Sequence[DataFrame], limits: SampleLimits, seed: int
) -> list[list[str]]:
    """Randomly sample `texts_df` (`doc_id`, `text`) for each DataFrame of ids in `class_dfs`.

    Ids are sampled by hash, so the result does not depend on partitioning. Texts are added in hash
    order, and any that exceed the remaining byte budget are skipped rather than truncated. Null
    texts are treated as empty, and duplicate ids resolve to the maximum text.
    """
    sampled_id_dfs = []
    for label, ids_df in enumerate(class_dfs):
        columns = {"class": lit(label), "draw": xxhash64("doc_id", lit(seed + label))}
        candidates_df = ids_df.toDF("doc_id").dropna().distinct().withColumns(columns)
        sampled_id_dfs.append(bottom_k_sample(candidates_df, col("draw"), limits.rows))
    sample_df = texts_df.join(
        broadcast(reduce(DataFrame.union, sampled_id_dfs)), "doc_id"
    )
    text = coalesce(F.max("text"), lit("")).cast("binary").alias("text")
    sample_df = materialize(sample_df.groupBy("class", "draw").agg(text), "sample")

    remaining_bytes = [limits.text_bytes] * len(class_dfs)
    selected_hashes = []
    for label, id_hash, size in sorted(
        sample_df.select("class", "draw", length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(f"{id_hash}L")
    samples: list[list[str]] = [[] for _ in class_dfs]
    for row in sorted(
        sample_df.filter(f"draw IN ({', '.join(selected_hashes) or 'NULL'})").collect()
    ):
        samples[row["class"]].append(row["text"].decode(errors="replace"))
    return samples


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def optimize_adam(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update `params` in place using Adam with linear learning rate decay."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(params, grad_fn(), first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
