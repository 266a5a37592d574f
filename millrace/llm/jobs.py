"""Predefined jobs that apply each operator to a corpus, a directory of `<table>.parquet` tables.

`documents` has `doc_id`, `text` and `source`; `labels` has `doc_id`, `quality` and `toxic` for a
subset of the documents; `embeddings` has `vec_id` and `embedding`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    size,
    try_divide,
)

from millrace.llm.embedding_dedup import find_near_duplicate_vectors
from millrace.llm.jaccard_join import find_similar_documents
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.mixing import MixConfig, cycling_weights, plan_mix
from millrace.llm.packing import PackingConfig, pack_documents
from millrace.llm.quality_classifier import score_quality, train_quality_model
from millrace.llm.quality_rules import BASE_RULES, apply_rules
from millrace.llm.sharding import assign_shards, write_shards
from millrace.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from millrace.replay.archive import read_table
from millrace.storage import scratch_folder

SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_CONFIG = PackingConfig(capacity=4096, end_id=1)
TOXIC_FROM, GOOD_FROM = 0.7, 0.3

# (number of folds, fold index) of the labels held out from training to evaluate each classifier.
TOXICITY_HOLD_OUT = (3, 1)
QUALITY_HOLD_OUT = (5, 0)


def quality_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text statistics and its results on the base and full prose rules."""
    evaluated = apply_rules(read_table(spark, corpus, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def sharding(spark: SparkSession, corpus: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal row count and return the written layout."""
    sharded = assign_shards(read_table(spark, corpus, "documents"), SHARDS)
    written = write_shards(sharded, f"{scratch_folder(spark, 'shards')}/documents")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return written.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, score_column: str, threshold: float, held_out: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_column).alias("score"),
        (col(score_column) >= threshold).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the held-out fold."""
    labels = read_table(spark, corpus, "labels").filter(~_in_fold(*TOXICITY_HOLD_OUT))
    return train_toxicity(read_table(spark, corpus, "documents"), labels)


def toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    scored = score_toxicity(
        read_table(spark, corpus, "documents"), toxicity_model(spark, corpus)
    )
    return _select_predictions(
        scored, "toxicity", TOXIC_FROM, _in_fold(*TOXICITY_HOLD_OUT)
    )


def quality_classifier(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score and prediction, using only positive labels to train."""
    docs = read_table(spark, corpus, "documents")
    held_out = _in_fold(*QUALITY_HOLD_OUT)
    positives = read_table(spark, corpus, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    scored = score_quality(docs, train_quality_model(docs, positives))
    return _select_predictions(scored, "quality", GOOD_FROM, held_out)


def embedding_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus, "embeddings"), threshold=0.9
    )


def jaccard_join(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_similar_documents(
        read_table(spark, corpus, "documents"), 0.85, shingle_words=4
    )


def default_mix_config() -> MixConfig:
    """Configure a mix the same size as its input, with source weights cycling through 1, 2 and 3.

    A document's quality drops steeply as its fraction of capitals, digits and symbols grows.
    """
    plain_length = length(regexp_replace("text", r"[A-Z0-9#*$%&|<>!]+", ""))
    return MixConfig(
        cycling_weights([1, 2, 3]),
        quality=try_divide(plain_length, length("text")) ** 8,
    )


def source_mixing(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    return plan_mix(read_table(spark, corpus, "documents"), default_mix_config())


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that are within one word edit of an earlier line in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, corpus, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned.select("doc_id", "text", n_removed, "removed_lines")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents into 4,096-token sequences, with a checksum of each piece's token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_path, PACKING_CONFIG)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def best_fit_packing(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_table(spark, corpus, "documents")).drop("ids")
