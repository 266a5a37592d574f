"""Tests for dataset mixing: per-source targets, epochs and weighted sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from millrace.llm.mixing import (
    MixConfig,
    cycling_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.llm import support

SCHEMA = "doc_id long, text string, source string"


def test_caps_targets_redistributes_excess_and_fills_whole_epochs_first(spark):
    rng = random.Random(1)
    counts = {"Z": 400, "a": 4, "é": 40, "\uffff": 60, "😀": 0, None: 96}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, support.prose(rng, 10), source) for n, source in enumerate(sources)]
    rows += [(1000, None, "😀"), (None, " ", "Z")]
    config = MixConfig(cycling_weights([1, 2, 3]))
    plan = plan_mix(support.table(spark, rows, SCHEMA), config).collect()
    repartitioned_plan = plan_mix(
        support.table(spark, rows[::-1], SCHEMA, 1), config
    ).collect()
    assert Counter(plan) == Counter(repartitioned_plan) and len(plan) == len(rows)

    # Capped sources contribute 120, 1,200 and 0 of the 6,000 words; the remainder is split 1:1:3.
    targets = {"Z": 936, "a": 120, "é": 1200, "\uffff": 936, "😀": 0, None: 2808}
    copies = {
        "Z": {0, 1},
        "a": {3},
        "é": {3},
        "\uffff": {1, 2},
        "😀": {0},
        None: {2, 3},
    }
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        assert {row.source_size for row in source_rows} == {10 * counts[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 5
        assert {row.copies for row in source_rows} == copies[source]


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    quality = expr("CASE doc_id % 3 WHEN 0 THEN 4.0 WHEN 1 THEN 1.0 END")
    config = MixConfig(named_weights({"web": 1}), share=0.05, quality=quality)
    sampled = Counter(
        row.doc_id % 3 for row in plan_mix(docs, config).filter("copies = 1").collect()
    )
    assert (
        sampled.total() == 450 and sampled[2] == 0 and 3 < sampled[0] / sampled[1] < 5
    )


def test_upsamples_weighted_sources_and_preserves_columns(spark):
    rows = [(1, "a b", "web")] * 2 + [
        (None, "c", None),
        (2, "long " * 200_000, "unlisted"),
    ]
    docs = support.with_clashing_columns(support.table(spark, rows, SCHEMA))
    mixed = mix_documents(docs, MixConfig(named_weights({"web": 1, None: 2})))
    actual = mixed.collect()
    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in actual) == {rows[0]: 6, rows[2]: 3}
    support.assert_clashing_columns_intact(actual)


def test_empty_input_returns_empty_plan(spark):
    assert (
        plan_mix(
            support.table(spark, [], SCHEMA), MixConfig(cycling_weights([1]))
        ).collect()
        == []
    )
