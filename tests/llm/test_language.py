"""Tests for compression-based language identification on synthetic languages."""

import pytest

from oddsmith.llm.language import LanguageModel, fit_language_model, identify_language
from oddsmith.runtime import create_small_df
from tests.llm.corpus import collect_sorted, create_docs_df, generate_text

SYLLABLES = {
    "ka": "ka to mi ren sol ba",
    "zu": "zür och pfl eng äst wi",
    "ру": "ру ска да не мо ли",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_text(n, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows = [(n, text, lang) for n, (lang, text) in enumerate(examples)]
    rows += [
        rows[0],
        (None, "no id", "xx"),
        (90, None, "yy"),
        (91, "no language", None),
    ]
    return fit_language_model(
        create_small_df(spark, rows, LABELLED_SCHEMA), docs_per_language=15
    )


def test_identifies_language_of_unseen_texts(spark, model):
    assert set(model.dictionaries) == set(SYLLABLES)
    lang_by_text = {
        generate_text(-n, n, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for n in (15, 5_000)
    }
    lang_by_text[
        generate_text("loud", 30, SYLLABLES["zu"]).upper().replace(" ", "!! ")
    ] = "zu"
    lang_by_text[
        f"{generate_text(1, 500, SYLLABLES['ka'])} {generate_text(2, 5_000, SYLLABLES['zu'])}"
    ] = "zu"
    rows = collect_sorted(identify_language(create_docs_df(spark, lang_by_text), model))
    assert [row.lang_pred for row in rows] == list(lang_by_text.values())
    assert all(model.min_margin <= row.score <= 1 and not row.rejected for row in rows)


def test_identifies_language_from_one_or_two_words(spark, model):
    lang_by_text = {
        generate_text(-n, n % 2 + 1, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for n in range(1, 21)
    }
    rows = collect_sorted(identify_language(create_docs_df(spark, lang_by_text), model))
    accepted = {row.text: row.lang_pred for row in rows if not row.rejected}
    assert accepted.items() <= lang_by_text.items() and len(accepted) >= 0.9 * len(
        lang_by_text
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_language(
        create_docs_df(spark, [None, "", "12 … 🙂 !"]), model
    ).collect()
    assert {row[2:] for row in rows} == {("und", 0.0, True)}


def test_low_margin_text_is_rejected_but_keeps_predicted_language(spark, model):
    row = identify_language(create_docs_df(spark, ["汉字没有空格"]), model).first()
    assert row.rejected and row.lang_pred in SYLLABLES
    tied_model = LanguageModel(
        dict.fromkeys(["first", "second"], model.dictionaries["ka"])
    )
    row = identify_language(
        create_docs_df(spark, [generate_text(0, 50)]), tied_model
    ).first()
    assert row[2:] == ("first", 0, True)


def test_model_fitted_on_empty_input_rejects_all_texts(spark):
    model = fit_language_model(create_small_df(spark, [], LABELLED_SCHEMA))
    assert identify_language(create_docs_df(spark, ["words"]), model).first()[2:] == (
        "und",
        0.0,
        True,
    )
