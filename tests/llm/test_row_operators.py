"""Contract tests for all row-wise operators on edge-case input."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from oddsmith.llm.language import LanguageModel, identify_language
from oddsmith.llm.quality_classifier import HashedNgrams, QualityModel, score_quality
from oddsmith.llm.quality_rules import DEFAULT_LINE_MODEL, judge_quality
from oddsmith.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from oddsmith.llm.sentence_pieces import PieceModel, encode_documents
from oddsmith.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    create_docs_df_with_ids,
)
from tests.support import get_physical_plan

MODELS = {
    identify_language: lambda: LanguageModel(
        {"a": generate_text(1, 99).encode(), "b": b" other words "}
    ),
    score_quality: lambda: QualityModel(HashedNgrams(bits=8), np.linspace(-1, 1, 256)),
    judge_quality: lambda: DEFAULT_LINE_MODEL,
    score_toxicity: lambda: ToxicityModel({"kato": 0.9, "miren": 0.5}),
    encode_documents: lambda: PieceModel.from_file(resolve_tokenizer_path(PIECE_MODEL)),
}


@pytest.fixture(params=MODELS, ids=lambda operator: operator.__name__)
def operator(request):
    return lambda docs_df, **options: request.param(
        docs_df, MODELS[request.param](), **options
    )


def test_result_is_independent_of_other_rows(spark, operator):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000), generate_text(1, 50)]
    docs_df = create_docs_df_with_ids(
        spark, [(None, text) for text in [*texts, *texts[::-1], *texts]]
    ).coalesce(2)
    rows = operator(docs_df).toArrow().to_pylist()
    first_rows = rows[: len(texts)]
    assert [row["text"] for row in first_rows] == texts
    assert rows == [*first_rows, *first_rows[::-1], *first_rows]


@pytest.mark.parametrize(
    "texts", [[], [None], ["", " "]], ids=["no rows", "null", "blank"]
)
def test_handles_empty_and_blank_input(spark, operator, texts):
    assert len(operator(create_docs_df(spark, texts).coalesce(1)).collect()) == len(
        texts
    )


def test_overwrites_conflicting_columns_and_preserves_others(spark, operator):
    docs_df = create_docs_df(spark, [generate_text(2, 30)]).withColumnRenamed(
        "text", "body"
    )
    baseline = operator(docs_df, text_col="body").first().asDict()
    extra_cols = dict.fromkeys(
        [*baseline.keys() - set(docs_df.columns), "text", "a.b"], lit("mine")
    )
    result_df = operator(docs_df.withColumns(extra_cols), text_col="body")
    assert len(result_df.columns) == len(baseline) + 2
    assert result_df.first().asDict() == baseline | {"text": "mine", "a.b": "mine"}


def test_plan_has_single_python_eval_and_no_shuffle(spark, operator):
    result_df = operator(create_docs_df(spark, ["a"]))
    plan = get_physical_plan(result_df.filter(col(result_df.columns[-1]).isNotNull()))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
