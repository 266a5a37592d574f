"""Toxicity classification with bag-of-subwords embeddings and a linear softmax layer.

Each text is represented as a bag of the character n-grams in its words. The n-gram embeddings are
mean-pooled and passed to a softmax layer; the embeddings and the layer are trained jointly. An
unseen misspelling shares most of its n-grams with the original word, so its embedding is similar.

Toxicity depends on a few words, whose signal is easily diluted by averaging. Only n-grams whose
frequency clearly differs between the classes get an embedding; all others map to the zero vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from millrace.llm.common.arrays import counts_to_offsets, row_indices, reduce_rows
from millrace.llm.common.tasks import make_text_udf
from millrace.llm.common.texts import slice_by_bytes
from millrace.llm.common.training import (
    SampleLimits,
    optimize_adam,
    sample_texts,
    sigmoid,
)

NGRAM_LENGTHS = range(3, 9)
BUCKET_BITS = 22
# Number of zero vectors added to each bag so that one n-gram cannot dominate a very short text.
PADDING = 500
# Cap on each n-gram's count per text during feature selection.
MAX_NGRAM_COUNT = 3

_NO_NGRAM = 0
_CHUNK_SIZE = 2**16
# The 32-bit FNV prime, and Knuth's constant for multiplicative hashing (uses the high bits).
_STEP = np.uint32(16777619)
_SPREAD = np.uint32(2654435761)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `vocabulary` n-grams get an embedding of size `dimensions`.

    An n-gram is eligible if the G statistic of its association with the label reaches `evidence`.
    """

    sample: SampleLimits = SampleLimits()
    dimensions: int = 16
    vocabulary: int = 20_000
    evidence: float = 12.0
    steps: int = 200
    rate: float = 0.05
    decay: float = 1e-4
    seed: int = 0


def _hash_ngrams(codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets by length and start position, and n-gram counts per position."""
    in_word = codepoints != ord(" ")
    count = len(codepoints) - NGRAM_LENGTHS[-1]
    buckets = np.empty((len(NGRAM_LENGTHS), count), np.uint32)
    hashes = codepoints[:count] * _STEP ^ codepoints[1 : count + 1]
    is_valid = np.ones(count, bool)
    ngram_counts = np.zeros(count, np.uint8)
    for row, length in enumerate(NGRAM_LENGTHS):
        hashes = hashes * _STEP ^ codepoints[length - 1 :][:count]
        is_valid &= in_word[length - 2 :][:count]
        ngram_counts += is_valid
        np.multiply(hashes * _SPREAD >> (32 - BUCKET_BITS), is_valid, out=buckets[row])
    return buckets, ngram_counts


def _iter_ngram_bags(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (hash buckets, text offsets, n-gram counts per text) for each chunk of the texts.

    Spaces mark word boundaries, and n-grams never span words.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw]
    offsets = counts_to_offsets(np.fromiter(map(len, padded), np.int64))
    joined = "".join(padded) + " " * NGRAM_LENGTHS[-1]
    for start in range(0, offsets[-1], _CHUNK_SIZE):
        chunk = joined[start : start + _CHUNK_SIZE + NGRAM_LENGTHS[-1]].encode(
            "utf-32-le"
        )
        buckets, ngram_counts = _hash_ngrams(
            np.maximum(np.frombuffer(chunk, np.uint32), ord(" "))
        )
        chunk_offsets = np.clip(offsets - start, 0, len(ngram_counts))
        yield buckets, chunk_offsets, reduce_rows(
            np.add, ngram_counts, chunk_offsets, np.int64
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Binary softmax classifier over the `embeddings` of the selected n-gram `buckets`."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @cached_property
    def _margins(self) -> np.ndarray:
        # Mean pooling commutes with the linear layer, so each embedding is projected only once.
        margins = np.zeros(2**BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margin_sums = np.zeros(len(texts))
        bag_sizes = np.full(len(texts), PADDING)
        for buckets, offsets, ngram_counts in _iter_ngram_bags(texts):
            position_margins = sum(self._margins.take(row) for row in buckets)
            margin_sums += reduce_rows(np.add, position_margins, offsets, np.float64)
            bag_sizes += ngram_counts
        return sigmoid(margin_sums / bag_sizes + self.biases[1] - self.biases[0])


def _entries(texts: pa.Array, mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse (text index, bucket, count, bag size) arrays for the buckets set in `mask`."""
    for batch_slice in slice_by_bytes(texts, _CHUNK_SIZE):
        keys, bag_sizes = [], PADDING
        for buckets, offsets, ngram_counts in _iter_ngram_bags(texts[batch_slice]):
            keys.append(
                (row_indices(np.diff(offsets)) << BUCKET_BITS | buckets)[mask[buckets]]
            )
            bag_sizes += ngram_counts
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_idx, bucket = np.divmod(unique_keys, 2**BUCKET_BITS)
        yield batch_slice.start + text_idx, bucket, counts, bag_sizes[text_idx]


def _select_discriminative_buckets(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets, sorted by bucket id, and their G statistics."""
    class_counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
    ngram_mask = np.arange(2**BUCKET_BITS, dtype=np.int32) != _NO_NGRAM
    for text_idx, bucket, count, _ in _entries(texts, ngram_mask):
        capped_counts = np.minimum(count, MAX_NGRAM_COUNT).astype(np.int32)
        np.add.at(
            class_counts.reshape(-1),
            labels[text_idx] << BUCKET_BITS | bucket,
            capped_counts,
        )
    candidates = np.flatnonzero(class_counts[0] + class_counts[1] > 1)
    observed = class_counts[:, candidates]
    expected = np.outer(
        class_counts.sum(axis=1) / max(class_counts.sum(), 1), observed.sum(axis=0)
    )
    ratio = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    g_stats = 2 * (observed * np.log(ratio)).sum(axis=0)
    selected = np.argsort(-g_stats, kind="stable")[: config.vocabulary]
    selected = np.sort(selected[g_stats[selected] >= config.evidence])
    return candidates[selected], g_stats[selected]


def fit_texts(
    non_toxic: Sequence[str],
    toxic: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on two text lists with cross-entropy loss."""
    texts = pa.array([*non_toxic, *toxic], pa.large_string())
    labels = np.repeat([0, 1], [len(non_toxic), len(toxic)])
    buckets, g_stats = _select_discriminative_buckets(texts, labels, config)
    vocab_mask = np.zeros(2**BUCKET_BITS, bool)
    vocab_mask[buckets] = True
    empty = (np.empty(0, np.int64),) * 4
    text_idx, bucket, count, size = map(
        np.concatenate, zip(empty, *_entries(texts, vocab_mask))
    )
    vocab_idx = np.searchsorted(buckets, bucket)
    term_freq = count / size

    # Scale embeddings with the G statistic so that weakly associated n-grams decay first.
    scales = 100 * np.sqrt(g_stats / config.evidence)[:, None]
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(buckets), config.dimensions))
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    biases = np.zeros(2)

    def sparse_dot(
        values: np.ndarray, src: np.ndarray, dst: np.ndarray, n_rows: int
    ) -> np.ndarray:
        columns = [
            np.bincount(dst, term_freq * column[src], n_rows) for column in values.T
        ]
        return np.stack(columns, axis=1)

    def compute_gradients() -> list[np.ndarray]:
        logits = (
            sparse_dot(scales * embeddings @ weights, vocab_idx, text_idx, len(labels))
            + biases
        )
        probs = sigmoid(logits - logits[:, ::-1])
        logit_grads = (probs - np.eye(2)[labels]) / max(len(labels), 1)
        bucket_grads = scales * sparse_dot(
            logit_grads, text_idx, vocab_idx, len(buckets)
        )
        return [
            bucket_grads @ weights.T + config.decay * embeddings,
            embeddings.T @ bucket_grads + config.decay * weights,
            logit_grads.sum(axis=0),
        ]

    optimize_adam(
        [embeddings, weights, biases], compute_gradients, config.steps, config.rate
    )
    return ToxicityModel(buckets, scales * embeddings, weights, biases)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on a sample of the documents labeled 0 or 1, bounded by `config.sample`.

    Text is the only feature. Other labels and null ids are ignored, duplicate labels count once,
    and a document with both labels belongs to both classes. If only one class is present, every
    text scores as that class; if neither is, every text scores 0.5.
    """
    texts = docs.select(id_column, text_column).toDF("doc_id", "text")
    class_dfs = [
        labels.filter(col(label_column) == label).select(id_column) for label in (0, 1)
    ]
    return fit_texts(
        *sample_texts(texts, class_dfs, config.sample, config.seed), config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `toxicity` probability column computed from the full text, without a shuffle.

    Rows are scored independently. Null texts and texts without words map to the zero vector, so
    their score depends only on the biases. The broadcast model's size is bounded by its vocabulary.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score = make_text_udf(
        docs.sparkSession, lambda t: pa.array(model_bc.value.score(t)), "double"
    )
    return docs.withColumn("toxicity", score(col(text_column)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Keep the rows with toxicity below `threshold`, leaving their columns unchanged."""
    wrapped = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    return (
        score_toxicity(wrapped, model)
        .filter(col("toxicity") < threshold)
        .select("row.*")
    )
