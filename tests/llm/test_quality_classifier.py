"""Tests for feature hashing, FTRL updates and quality classification on synthetic text."""

import math

import numpy as np
import pyarrow as pa
from pytest import approx

from oddsmith.llm import quality_classifier
from oddsmith.llm.quality_classifier import (
    Ftrl,
    HashedNgrams,
    fit_quality_model,
    score_quality,
)
from oddsmith.runtime import create_small_df
from tests.llm.corpus import collect_sorted, create_docs_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_example(n: int, syllables: str) -> tuple[str, int]:
    words = generate_text(n, 20 + n % 70, syllables).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[1]} " * len(words),
    ]
    return (
        (low_quality_texts[n % 6], 0)
        if n % 6 < len(low_quality_texts)
        else (" ".join(words), 1)
    )


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(0)
    vectors = [(rng.choice(8, 3, replace=False), rng.random(3)) for _ in range(50)]
    labels = rng.integers(2, size=50)
    weights = np.zeros(8)
    squared_grad_sums = np.zeros(8)
    for (indices, values), label in zip(vectors, labels):
        gradient = (1 / (1 + math.exp(-weights[indices] @ values)) - label) * values
        squared_grad_sums[indices] += gradient**2
        weights[indices] -= 0.5 * gradient / (1.0 + np.sqrt(squared_grad_sums[indices]))
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.0, l2=0.0, epochs=1, min_updates=0)
    assert learner.fit(vectors, labels, 8) == approx(weights)
    assert not Ftrl(l1=50.0, epochs=1, min_updates=0).fit(vectors, labels, 8).any()


def test_word_order_affects_bigrams_but_not_unigrams():
    texts = pa.array(["aa bb cc", "cc bb aa"])
    weights = np.random.default_rng(0).random(1 << 18)
    forward_score, reversed_score = HashedNgrams(max_n=1).vectors(texts).dot(weights)
    assert forward_score == reversed_score
    vectors = HashedNgrams(max_n=2).vectors(texts)
    forward_score, reversed_score = vectors.dot(weights)
    assert forward_score != reversed_score
    assert [forward_score, reversed_score] == approx(
        [weights[indices] @ values for indices, values in vectors.split()]
    )


def test_model_is_independent_of_partitioning_and_generalises_to_unseen_words(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_DOCS_PER_SHARD", 100)
    texts, labels = zip(
        *(make_labelled_example(n, "ka to mi ren sol ba du") for n in range(400))
    )
    docs_df = create_docs_df(spark, texts)
    labels = create_small_df(
        spark, [*enumerate(labels), (5, 1), (6, None), (None, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs_df, labels, max_docs=300)
    assert (
        model.weights
        == fit_quality_model(docs_df.repartition(3), labels, max_docs=300).weights
    ).all()
    texts, expected = zip(
        *(make_labelled_example(n, "zür och pfl en äs wi") for n in range(60))
    )
    rows = collect_sorted(score_quality(create_docs_df(spark, texts), model))
    assert tuple(row.predicted for row in rows) == expected


def test_model_without_labels_scores_half_and_threshold_is_inclusive(spark):
    docs_df = create_docs_df(spark, ["some words", None])
    model = fit_quality_model(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert {row[2:] for row in score_quality(docs_df, model, 0.5).collect()} == {
        (0.5, 1)
    }
