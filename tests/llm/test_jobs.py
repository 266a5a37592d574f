"""Tests for the built-in corpus jobs and the pipeline on the sample corpus."""

import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, when

import corpus_pipeline
from millrace.llm import jobs, jobs_sql
from millrace.llm.common.frames import materialize
from millrace.replay.archive import read_table
from tests.llm import support
from tests.support import assert_matches_sql, as_multiset, query_archive

EXPECTED = {
    jobs.quality_rules: jobs_sql.TEXT_COUNTS,
    jobs.jaccard_join: jobs_sql.SIMILAR_DOCUMENT_GROUPS,
    jobs.embedding_dedup: jobs_sql.SIMILAR_VECTOR_GROUPS,
    jobs.source_mixing: jobs_sql.SOURCE_SIZES,
}


@pytest.fixture(scope="module")
def corpus(sample):
    return str(Path(sample).with_name("sf0.01"))


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus, job):
    sql_columns = [
        name
        for name, *_ in query_archive(corpus, f"DESCRIBE {EXPECTED[job]}").fetchall()
    ]
    assert_matches_sql(job(spark, corpus).select(sql_columns), corpus, EXPECTED[job])


def test_shard_listing_covers_every_document(spark, sample):
    texts = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in texts
    ]
    assert as_multiset(
        jobs.sharding(spark, sample).select("doc_id", "size", "text_crc32")
    ) == as_multiset(expected)


@pytest.mark.parametrize(
    "job, label", [(jobs.toxicity, "toxic"), (jobs.quality_classifier, "quality")]
)
def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path, job, label):
    scored = job(spark, corpus)
    labelled_df = read_table(spark, corpus, "labels").join(scored, "doc_id")
    is_correct = (col("predicted") == col(label)).cast("int")
    assert labelled_df.filter("held_out").agg(avg(is_correct)).first()[0] > 0.95

    flipped_label = when(col("held_out"), 1 - col(label)).otherwise(col(label))
    labelled_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = read_table(spark, corpus, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(scored.collect())


def test_each_pipeline_stage_takes_effect_with_edge_case_rows(spark, corpus):
    source_df = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels").collect()
    tokens = [f"n{number}" for number in range(30_000)]
    # The last two texts differ only in line breaks, so only the Jaccard join detects the duplicate.
    texts = [None, "", " ".join(tokens), " ".join(tokens), "\n".join(tokens)]
    edge_case_rows = [
        (5000 + n, text, None, None, None) for n, text in enumerate(texts)
    ]
    edge_case_rows += [edge_case_rows[1], (None, "no id", None, None, None)]
    docs = support.with_clashing_columns(
        source_df.union(spark.createDataFrame(edge_case_rows, source_df.schema))
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
        assert (
            docs.columns == columns and docs.filter("n_chars != length(text)").isEmpty()
        )

    for toxic, min_rate, max_rate in ((1, 0, 0.1), (0, 0.98, 1)):
        is_retained = [
            row.doc_id in ids_by_stage["toxicity"]
            for row in labels
            if row.toxic == toxic
        ]
        assert min_rate <= sum(is_retained) / len(is_retained) <= max_rate
    edge_case_ids = {row[0] for row in edge_case_rows}
    assert edge_case_ids - set(ids_by_stage["line_dedup"]) == {5003}
    assert edge_case_ids - set(ids_by_stage["jaccard_join"]) == {5003, 5004}
    assert set(ids_by_stage["source_mixing"]) < set(ids_by_stage["jaccard_join"])
    assert 1 < max(ids_by_stage["source_mixing"].values()) <= 3
    first_pieces = corpus_pipeline.pack_sequences(spark, docs, corpus).filter(
        "piece = 0"
    )
    assert (
        Counter(row.doc_id for row in first_pieces.collect())
        == ids_by_stage["source_mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
