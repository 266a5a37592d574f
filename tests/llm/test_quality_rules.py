"""Tests for quality rules, checked against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from millrace.llm.common.texts import WORD_PATTERN
from millrace.llm.quality_rules import COUNT_COLUMNS, Rule, apply_rules
from tests.llm import support
from tests.llm.support import make_documents, prose


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_duplicate_and_long_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "a\n", "\n", " ", "\r\n", "#|", "😀\xa0", "\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(200)]
    long_text = prose(rng, 100_000)
    texts += [None, "", "a a a a a", "a a a a a a", f"{long_text} {long_text[:5000]}"]
    rows = [(None, text) for text in texts] + [(1, "same row")] * 2
    actual = (
        apply_rules(make_documents(spark, rows))
        .select("text", *COUNT_COLUMNS[:5])
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (text, *reference_counts(text)) for _, text in rows
    ]


def test_each_rule_rejects_only_its_target_text(spark):
    rng = random.Random(2)
    lines = [prose(rng, 10) for _ in range(8)]
    texts = {
        "": "\n".join(lines),
        "too_short": "It is short.",
        "repeated_passages": " ".join(lines[:3] * 2),
        "word_length": " ".join(line.replace(" ", "") for line in lines) + " of the",
        "symbols": prose(rng, 30).replace(" ", "## "),
        "stop_words": " ".join(f"item{number}" for number in range(60)),
        "repeated_lines": "\nMenu\n".join(lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    actual = apply_rules(
        make_documents(spark, list(enumerate(texts.values())))
    ).collect()
    assert [(",".join(row.failed_rules), row.kept) for row in actual] == [
        (name, not name) for name in texts
    ]


def test_ratio_threshold_is_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", "n_words", at_most=0.07)]
    docs = make_documents(
        spark, [(count, "#" * count + "x " * 100) for count in (7, 8)]
    )
    assert [row.kept for row in apply_rules(docs, rules).collect()] == [True, False]


def test_preserves_other_columns_and_computes_counts_once_in_jvm_when_filtered(
    spark, sample
):
    docs = support.with_clashing_columns(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    filtered_docs = apply_rules(docs.withColumnRenamed("n_chars", "n_words")).filter(
        "kept"
    )
    plan = support.get_executed_plan(filtered_docs)
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("split(") == 1
    assert filtered_docs.columns.count("n_words") == 1
    support.assert_clashing_columns_intact(filtered_docs.collect())
    assert apply_rules(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "fields", [{"count": "n_wrods", "at_least": 1}, {"count": "n_words"}]
)
def test_rejects_invalid_rules(fields):
    with pytest.raises(ValueError):
        Rule("rule", **fields)
