"""Tests for quality metrics against a Python reference, and the CRF against exhaustive enumeration."""

import random
from collections import Counter
from itertools import product

import numpy as np
from pytest import approx

from oddsmith.llm.crf import UNLABELLED, ChainCrf
from oddsmith.llm.quality_rules import (
    DEFAULT_LINE_MODEL,
    remove_boilerplate,
    fit_line_model,
    judge_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs_df,
    generate_text,
    split_on_whitespace,
)


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [x for x in (text or "").split("\n") if split_on_whitespace(x)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeated_words,
        failed,
    )


def path_score(model, features, labels):
    transition_score = sum(model.transitions[a, b] for a, b in zip(labels, labels[1:]))
    return features @ model.weights @ np.array(labels) + transition_score


def make_random_chains(lengths, seed=0):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(sum(lengths), 3))
    return model, features, np.split(np.arange(sum(lengths)), np.cumsum(lengths)[:-1])


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "é* ", "\n", " \n", "A "]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=n)) for n in range(150))]
    texts += [f"a b c d e {generate_text(0, n)} a b c d e" for n in (39, 40)]
    rows = collect_sorted(
        judge_quality(create_docs_df(spark, texts), DEFAULT_LINE_MODEL)
    )
    assert [row[2:8] for row in rows] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert [row.base_failed for row in rows[-2:]] == [True, False]
    assert not any(row.kept and row.base_failed for row in rows)


def test_viterbi_finds_the_best_labelling():
    lengths = np.array([1, 0, 2, 7, 7, 5])
    for seed in range(10):
        model, features, chains = make_random_chains(lengths, seed)
        decoded = model.decode(features, lengths)
        for chain in chains:
            labellings = product((0, 1), repeat=len(chain))
            best = max(
                labellings,
                key=lambda labels: path_score(model, features[chain], labels),
            )
            assert tuple(decoded[chain]) == best


def test_training_maximises_the_likelihood_of_partial_labels():
    lengths = np.array([1, 3, 5, 4])
    prior, features, chains = make_random_chains(lengths)
    partial_labels = np.random.default_rng(1).choice([0, 1, UNLABELLED], len(features))

    def flatten_params(model):
        return np.append(model.weights, model.transitions)

    def objective(params):
        model = ChainCrf(params[:3], params[3:].reshape(2, 2))
        total = -((params - flatten_params(prior)) ** 2).sum() / 2
        for chain in chains:
            paths = np.array(list(product((0, 1), repeat=len(chain))))
            weights = np.exp(
                [path_score(model, features[chain], path) for path in paths]
            )
            matches_labels = (
                (paths == partial_labels[chain]) | (partial_labels[chain] == UNLABELLED)
            ).all(axis=1)
            total += np.log(weights[matches_labels].sum() / weights.sum())
        return total

    optimum = flatten_params(prior.fitted(features, lengths, partial_labels))
    gradient = [
        (objective(optimum + step) - objective(optimum - step)) / 2e-5
        for step in 1e-5 * np.eye(7)
    ]
    assert gradient == approx([0] * 7, abs=1e-5)


def test_content_ratio_determines_whether_document_is_kept(spark):
    def make_menu(seed, n_words):
        return " | ".join(generate_text(seed, n_words).split())

    pages = [
        f"Home\n{generate_text(n, 10 + n)}\n{make_menu(-n, 6)}" for n in range(1, 60)
    ]
    model = fit_line_model(create_docs_df(spark, pages))
    article = f"{generate_text('a', 60)}\n\n{generate_text('b', 30)}"
    texts = [
        f"{make_menu('top', 8)}\n{article}\nAll rights reserved.",
        f"{make_menu('top', 80)}\n{generate_text('c', 15)}\n{generate_text('d', 50).upper()}",
    ]
    quality_df = judge_quality(create_docs_df(spark, texts), model)
    accepted, rejected = collect_sorted(
        quality_df.withColumn("content", remove_boilerplate())
    )
    assert (accepted.kept, accepted.content) == (True, article)
    assert (rejected.kept, rejected.base_failed, rejected.content_lines) == (
        False,
        False,
        [False, True, False],
    )


def test_ambiguous_line_takes_label_of_adjacent_lines(spark):
    texts = [
        f"{generate_text(0, 30)}\nSee also\n{generate_text(1, 30)}",
        "a | b | c\nSee also\nd | e | f",
    ]
    rows = collect_sorted(
        judge_quality(create_docs_df(spark, texts), DEFAULT_LINE_MODEL)
    )
    assert [row.content_lines[1] for row in rows] == [True, False]


def test_fit_returns_default_model_without_training_data(spark):
    for texts in ([], [None, " "]):
        assert fit_line_model(create_docs_df(spark, texts)) is DEFAULT_LINE_MODEL
