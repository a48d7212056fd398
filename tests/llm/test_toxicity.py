"""Tests for fuzzy lexicon matching, context windows and training. All insults here are made up."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.llm.levenshtein import NO_TERM, LexiconAutomaton
from oddsmith.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from oddsmith.runtime import create_small_df
from tests.llm.corpus import collect_sorted, create_docs_df, generate_text

MODEL = ToxicityModel(
    {"grimbox": 1.0, "snarglewort": 1.0, "blug": 1.0}, {"trimbox": "grimbox"}
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéz🙂", max_size=8), max_size=30),
)
@settings(deadline=None)
def test_automaton_finds_nearest_term_within_edit_limit(max_edits, words):
    term_ids, edits = LexiconAutomaton(max_edits).match(pa.array(words, pa.string()))
    for word, actual in zip(words, zip(edits, term_ids), strict=True):
        distances = [
            (edit_distance(word, term), term_id)
            for term_id, term in enumerate(max_edits)
        ]
        candidates = [
            x for x, limit in zip(distances, max_edits.values()) if x[0] <= limit
        ]
        assert actual == min(candidates, default=(0, NO_TERM))


def test_distinguishes_abuse_from_quotations_and_benign_matches(spark):
    expected_labels = {
        "What a grimbox.": 1,
        "You GR1MBOX!": 1,
        "Such a snarglwrt, honestly.": 1,
        'She said "hello" to that grimbox over "there".': 1,
        "I said you grimbox": 1,
        f"{generate_text(0, 30_000)} grimbox": 1,
        'The post read "go away, grimbox" and was removed.': 0,
        "Il a écrit « grimbox » hier dans sa lettre.": 0,
        "The word grimbox was first recorded in a northern dialect.": 0,
        "Put it in the trimbox.": 0,
        "Read my blog.": 0,
        "": 0,
        None: 0,
    }
    rows = collect_sorted(score_toxicity(create_docs_df(spark, expected_labels), MODEL))
    assert {row.text: row.predicted for row in rows} == expected_labels
    assert [row.terms for row in rows[1:3]] == [["grimbox"], ["snarglewort"]]
    assert all(0 <= row.score <= 1 for row in rows)


def test_texts_without_matches_get_bias_only_score(spark):
    rows = score_toxicity(
        create_docs_df(spark, [None, "", " \n", generate_text(0, 50)]), MODEL
    ).collect()
    bias_score = pytest.approx(1 / (1 + math.exp(-MODEL.curve[0])))
    assert [(row.score, row.predicted, row.terms) for row in rows] == [
        (bias_score, 0, [])
    ] * 4


def test_learns_terms_without_overfitting_to_near_duplicates(spark):
    clean = [f"{generate_text(n, 60)} trimbox" for n in range(300)]
    toxic = [
        f"{generate_text(-n, 30)} {('Grimbox!', 'snarglewort')[n % 2]}"
        for n in range(1, 31)
    ]
    near_duplicates = [
        f"{generate_text('copied', 200)} teapot grimbox {n}" for n in range(40)
    ]
    labels_df = create_small_df(
        spark, [(n, int(n >= 300)) for n in range(370)], "doc_id long, toxic int"
    )
    model = fit_toxicity(
        create_docs_df(spark, clean + toxic + near_duplicates),
        labels_df,
        known_terms=["Blug"],
    )
    assert set(model.lexicon) == {"grimbox", "snarglewort", "blug"}
    assert model.innocent == {"trimbox": "grimbox"}
    unseen = [
        f"{generate_text('new', 20)} {word}"
        for word in ("you snarglewart", "trimbox", "teapot")
    ]
    rows = collect_sorted(score_toxicity(create_docs_df(spark, unseen), model))
    assert [row.predicted for row in rows] == [1, 0, 0]


def test_term_variants_require_less_support_than_other_words(spark):
    clean = [f"{generate_text(n, 60)} trimbox" for n in range(300)]
    endings = ["grimbox"] * 20 + ["grimboxe", "grimboxes", "teapot"]
    toxic = [f"{generate_text(-n, 30)} {word}" for n, word in enumerate(endings, 1)]
    labels_df = create_small_df(
        spark, [(n, int(n >= 300)) for n in range(323)], "doc_id long, toxic int"
    )
    docs_df = create_docs_df(spark, clean + toxic)
    assert set(fit_toxicity(docs_df, labels_df).lexicon) == {
        "grimbox",
        "grimboxe",
        "grimboxes",
    }
    assert list(fit_toxicity(docs_df, labels_df, max_terms=2).lexicon) == [
        "grimbox",
        "grimboxe",
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1)], [(0, 0), (0, 0), (1, 0)]]
)
def test_lexicon_is_empty_without_both_classes(spark, labels):
    docs_df = create_docs_df(spark, ["grimbox", None])
    model = fit_toxicity(
        docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )
    assert not model.lexicon
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [0, 0]
