"""Tests for the toxicity and quality classifiers, including accuracy on held-out texts."""

import random

import numpy as np
import pytest

from millrace.llm import quality_classifier
from millrace.llm.common.training import SampleLimits, sample_texts
from millrace.llm.quality_classifier import score_quality, train_quality_model
from millrace.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm import support
from tests.llm.support import make_documents, prose, words

# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["grobnitz", "schlurfwad", "quaxblight"]
MISSPELT = ["grobnittz", "shlurfwad", "QUAXBLIGHTS"]
EDGE_CASE_ROWS = [(None, None), (-1, ""), (-1, ""), (-2, " \n"), (None, "字")]


def make_toxic_text(rng, count, insults):
    tokens = words(rng, count) + rng.choices(insults, k=2 + count // 25)
    rng.shuffle(tokens)
    return " ".join(tokens)


def junk(rng, count):
    tokens = words(rng, count)
    return rng.choice(
        ["!! ".join(tokens).upper(), " | ".join(tokens), f"{tokens[0]} " * count]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    rows = list(EDGE_CASE_ROWS)
    labels = [(None, 1), (-1, 0), (-2, None)]
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        count = rng.randint(10, 200)
        rows.append(
            (
                doc_id,
                make_toxic_text(rng, count, INSULTS) if is_toxic else prose(rng, count),
            )
        )
        labels.append((doc_id, int(is_toxic)))
    labels_df = support.table(spark, labels * 2, "doc_id long, toxic int")
    return train_toxicity(
        *map(support.with_clashing_columns, (make_documents(spark, rows), labels_df))
    )


def test_toxicity_model_generalizes_to_unseen_texts_and_misspellings(
    spark, toxicity_model
):
    rng, rows = random.Random(2), []
    for count in range(20, 120):
        texts = [
            prose(rng, count),
            *(make_toxic_text(rng, count, i) for i in (INSULTS, MISSPELT)),
        ]
        rows += enumerate(texts)
    scored = score_toxicity(make_documents(spark, rows), toxicity_model).collect()
    clean, toxic, misspelt = np.array([row.toxicity for row in scored]).reshape(-1, 3).T
    assert clean.max() < 0.3 and (toxic >= 0.7).mean() > 0.95
    assert misspelt.min() > clean.max() and (misspelt >= 0.7).mean() > 0.7


def test_drop_toxic_scores_full_text_and_preserves_edge_case_rows(
    spark, toxicity_model
):
    rng = random.Random(3)
    long_text = prose(rng, 150_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} {' '.join(INSULTS * 3000)}"),
    ]
    docs = support.with_clashing_columns(make_documents(spark, rows))
    result = drop_toxic(docs, toxicity_model, 0.7).collect()
    assert [row[:2] for row in result] == rows[:-1]
    support.assert_clashing_columns_intact(result)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(
        spark, [(n, "x" * (10 if n < 50 else 40)) for n in range(100)]
    )
    ids_by_class = [spark.range(50), spark.range(50, 100)]
    samples = sample_texts(
        docs, ids_by_class, SampleLimits(rows=8, text_bytes=130), seed=0
    )
    assert samples == [["x" * 10] * 8, ["x" * 40] * 3]


@pytest.mark.parametrize("good_in_ten", [5, 8])
def test_learns_quality_and_class_prior_without_negative_labels(spark, good_in_ten):
    rng = random.Random(4)
    is_good = np.arange(2000) % 10 < good_in_ten
    texts = [(prose if good else junk)(rng, rng.randint(20, 150)) for good in is_good]
    rows = [*enumerate(texts), (5000, prose(rng, 100_000)), *EDGE_CASE_ROWS]
    docs = support.with_clashing_columns(make_documents(spark, rows))
    trusted_ids = [(None,), (9999,), *[(n,) for n in range(1000) if is_good[n]] * 2]
    model = train_quality_model(docs, support.table(spark, trusted_ids, "doc_id long"))
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.05)

    scored = score_quality(docs, model).collect()
    scores = np.array([row.quality for row in scored])
    assert len(scores) == len(rows) and ((scores >= 0) & (scores <= 1)).all()
    assert ((scores[1000:2000] >= 0.3) == is_good[1000:]).mean() > 0.97
    support.assert_clashing_columns_intact(scored)


def test_negative_class_risk_is_clamped():
    # With more features than rows, an unclamped fit would push the negative-class risk to -prior.
    trusted, unlabelled = np.random.default_rng(5).normal(size=(2, 30, 100))
    config = quality_classifier.TrainingConfig()
    model = quality_classifier.fit_non_negative(trusted, unlabelled, 0.7, config)
    assert model.score(unlabelled).mean() - 0.7 * model.score(trusted).mean() > -0.1


def test_scores_default_to_one_half_without_labels(spark):
    empty_df = make_documents(spark, [])
    docs = make_documents(spark, EDGE_CASE_ROWS)
    toxicity = train_toxicity(
        empty_df, support.table(spark, [], "doc_id long, toxic int")
    )
    quality = train_quality_model(empty_df, empty_df)
    scored = score_quality(score_toxicity(docs, toxicity), quality)
    assert {row[2:] for row in scored.collect()} == {(0.5, 0.5)}
    assert score_quality(score_toxicity(empty_df, toxicity), quality).collect() == []
