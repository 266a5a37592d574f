"""Prepare training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input columns. See each stage's operator for how it
handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from millrace.llm import jobs
from millrace.llm.common.frames import materialize
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.line_dedup import drop_repeated_lines
from millrace.llm.mixing import mix_documents
from millrace.llm.toxicity import drop_toxic
from millrace.replay.archive import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXIC_FROM)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that contained only duplicates."""
    deduped_df = drop_repeated_lines(docs)
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (0.8 Jaccard threshold on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default mix, producing zero to three copies of each."""
    return mix_documents(docs, jobs.default_mix_config())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the token IDs of each document copy into chunks and pack them into sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
