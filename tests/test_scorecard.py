"""Tests for scorecard points, scores, reason codes and persistence, using hand-computed cases."""

import pytest
from pytest import approx

from oddsmith.operators.binning import CandidateFeatures
from oddsmith.operators.logistic import LogisticModel, Objective
from oddsmith.operators.scorecard import ScorecardSettings, ScoreScale, Scorecard
from oddsmith.operators.training import WoeDesignMatrix
from oddsmith.operators.woe import WoeEncoder
from oddsmith.runtime import create_small_df
from tests.support import assert_same_rows, get_physical_plan

FEATURES = ("a", "b", "c", "d")


def add_duplicate_features(df):
    return df.selectExpr("*", "a AS b", "a AS c", "a AS d")


@pytest.fixture(scope="module")
def encoder(spark):
    values = [("A", 0)] * 3 + [("A", 1), ("B", 0), ("B", 1), ("B", 1), (None, 0)]
    df = add_duplicate_features(create_small_df(spark, values, "a string, y int"))
    return WoeEncoder.fit(df, "y", CandidateFeatures(categorical=FEATURES))


def explain(spark, scorecard, values):
    df = add_duplicate_features(create_small_df(spark, zip(values), "a string"))
    return scorecard.explain(scorecard.encode(df), []).collect()


def create_population_df(spark, held_out_x_expr="id"):
    return spark.range(1000).selectExpr(
        "id",
        f"IF(id < 800, nullif(hash(id) / 7, 0), {held_out_x_expr}) AS x",
        "IF(id < 500, 'common', string(id DIV 2)) AS kind",
        "int(hash(id) / 2 + hash(id, 1) > 1e9) AS y",
    )


def train_scorecard(df):
    design = WoeDesignMatrix.prepare(
        df, "id < 800", "y", CandidateFeatures(("x",), ("kind",)), min_iv=0.0
    )
    return design.card(*design.fit(Objective()))


def test_points_sum_to_score(spark, encoder):
    scorecard = Scorecard(encoder, LogisticModel(0.34, {"a": -1.2}))
    assert (scorecard.scale.factor, scorecard.scale.offset) == approx(
        (57.707802, 427.122876)
    )
    assert scorecard.base_points == approx(407.502224)
    rows = explain(spark, scorecard, ["A", "B", "unseen"])
    assert [row.score for row in rows] == approx(
        [440.7124, 346.6632, 407.5022], abs=1e-4
    )
    assert tuple(rows[2])[1:] == ("a", 0.0, None, None, None, None)


def test_only_total_score_is_clipped(spark, encoder):
    low_risk, high_risk = explain(
        spark, Scorecard(encoder, LogisticModel(0.0, {"a": -100.0})), ["A", "B"]
    )
    assert (low_risk.score, high_risk.score) == (850.0, 300.0)
    assert low_risk.points_1 > 850


def test_reason_codes_include_positive_points_and_break_ties_by_feature_order(
    spark, encoder
):
    scorecard = Scorecard(
        encoder, LogisticModel(0.0, dict(zip(FEATURES, [-5.0, 3.0, -5.0, -9.0])))
    )
    known, unseen = explain(spark, scorecard, ["A", "unseen"])
    assert (known.reason_1, known.reason_2, known.reason_3) == ("b", "a", "c")
    assert (unseen.reason_1, unseen.reason_2, unseen.reason_3) == ("a", "b", "c")


def test_scoring_uses_no_shuffle_or_python_udf(spark, encoder):
    scorecard = Scorecard(encoder, LogisticModel(0.0, dict.fromkeys(FEATURES, -1.0)))
    df = add_duplicate_features(spark.range(10).selectExpr("string(id) AS a"))
    plan = get_physical_plan(scorecard.explain(scorecard.encode(df), []))
    assert "Exchange" not in plan and "Python" not in plan


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    df = create_population_df(spark)
    path = str(tmp_path / "card")
    fitted = train_scorecard(df)
    settings = ScorecardSettings(7, 2.0, ScoreScale(700, 50, 20, 0, 1000), n_reasons=1)
    scorecard = Scorecard(fitted.encoder, fitted.model, settings)
    with pytest.raises(FileNotFoundError):
        Scorecard.load(spark, path)
    scorecard.save(path)
    loaded = Scorecard.load(spark, path)
    assert loaded.settings == settings
    assert_same_rows(
        *(x.explain(x.encode(df), ["id"]) for x in (loaded, scorecard)), tolerance=0
    )
    assert_same_rows(loaded.points_table(), scorecard.points_table(), tolerance=0)


def test_held_out_rows_do_not_affect_fit(spark):
    scorecards = [
        train_scorecard(create_population_df(spark, held_out_x_expr))
        for held_out_x_expr in ("id", "NULL")
    ]
    assert_same_rows(*(scorecard.points_table() for scorecard in scorecards))


def test_fit_raises_when_no_features_are_selected(spark):
    design = WoeDesignMatrix.prepare(
        create_population_df(spark), "true", "y", CandidateFeatures(("x",)), min_iv=99.0
    )
    with pytest.raises(ValueError, match="no feature"):
        design.fit(Objective())
