"""Tests for the logistic regression solvers against an in-memory reference and MLlib."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pytest import approx

from oddsmith.operators import (
    calibration,
    descent,
    kernels,
    lookup,
    matrix,
    one_hot_logistic,
)
from oddsmith.operators.calibration import intercept_shift
from oddsmith.operators.logistic import ConvergenceError, Objective, fit_logistic
from oddsmith.operators.preprocess import Vocabulary
from oddsmith.runtime import create_small_df
from tests import brute_force

INPUTS = {f"x{i}": f"x{i}" for i in range(8)}


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 8))
    log_odds = features @ [1.2, -0.8, 0.6, 0.5, -0.4, 0.3, 0, 0] - 2
    return features, (rng.random(len(features)) < brute_force.sigmoid(log_odds)).astype(
        int
    )


@pytest.fixture(scope="module")
def rows(spark, sample):
    features, labels = sample
    schema = ", ".join(["y int", *(f"{name} double" for name in INPUTS)])
    return create_small_df(spark, zip(labels, *features.T), schema)


def get_model_params(model):
    return [model.intercept, *model.coefficients.values()]


def test_each_objective_converges_to_reference_solution(rows, sample):
    features, labels = sample
    objectives = [
        Objective(),
        Objective(l2=500.0, balanced=False),
        Objective(["x2", "x0"]),
    ]
    expected = [
        brute_force.fit_logistic_regression(features, labels),
        brute_force.fit_logistic_regression(features, labels, l2=500.0, balanced=False),
        brute_force.fit_logistic_regression(features[:, [2, 0]], labels),
    ]
    for model, expected_params in zip(
        fit_logistic(rows, INPUTS, "y", objectives), expected
    ):
        assert model.converged and len(model.costs) < 10
        assert get_model_params(model) == approx(expected_params, abs=1e-8)


def test_model_reports_feature_correlations(rows, sample):
    x0, x1, x2 = sample[0].T[:3]
    features = {"a": "x0", "b": "x0 + x1", "c": "x2 - 3 * x0", "constant": "2D"}
    expected = np.corrcoef([x0, x0 + x1, x2 - 3 * x0])
    full_model, sub_model = fit_logistic(
        rows, features, "y", [Objective(), Objective(["c", "a"])]
    )
    actual = [
        full_model.correlations[pair] for pair in [("a", "b"), ("a", "c"), ("b", "c")]
    ]
    assert actual == approx(expected[np.triu_indices(3, 1)], abs=1e-12)
    assert full_model.correlations["a", "constant"] is None
    assert sub_model.correlations == approx({("c", "a"): expected[0, 2]}, abs=1e-12)


def test_fit_matches_mllib(rows, sample):
    _, labels = sample
    good_weight, bad_weight = len(labels) / (2 * np.bincount(labels))
    weighted_df = rows.selectExpr(
        "*", f"IF(y = 1, {bad_weight}D, {good_weight}D) AS weight"
    )
    mllib_model = LogisticRegression(
        labelCol="y",
        weightCol="weight",
        regParam=1 / len(labels),
        standardization=False,
        tol=1e-12,
    ).fit(
        VectorAssembler(inputCols=list(INPUTS), outputCol="features").transform(
            weighted_df
        )
    )
    (model,) = fit_logistic(rows, INPUTS, "y", [Objective(l2=1.0)])
    assert get_model_params(model) == approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )


def test_duplicate_features_split_coefficient_equally(rows):
    features = {"a": "x0", "b": "x0", "constant": "0"}
    full_model, sub_model = fit_logistic(
        rows, features, "y", [Objective(l2=0.0), Objective(["a"], l2=0.0)]
    )
    half_coef = sub_model.coefficients["a"] / 2
    assert full_model.coefficients == approx(
        {"a": half_coef, "b": half_coef, "constant": 0.0}
    )


def test_fit_converges_on_separable_classes(spark):
    df = spark.range(-10, 10, numPartitions=2).selectExpr(
        "id + 0.5D AS x", "int(id >= 0) AS y"
    )
    (model,) = fit_logistic(df, {"x": "x"}, "y")
    assert model.converged and model.coefficients["x"] > 5


def test_unconverged_fit_raises_convergence_error(rows, monkeypatch):
    with pytest.raises(ConvergenceError, match="cost per iteration"):
        fit_logistic(rows, INPUTS, "y", max_passes=2)
    with pytest.raises(ConvergenceError):
        vocabulary = Vocabulary.fit(rows, ["x1"])
        one_hot_logistic.fit_one_hot_logistic(
            rows, ["x0"], vocabulary, "y", max_passes=2
        )
    monkeypatch.setattr(calibration, "_MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        intercept_shift(rows, "x0", "y")


@pytest.mark.parametrize(
    ("condition", "x", "message"),
    [
        ("y = 1", "x0", "lack a class"),
        ("y = 2", "x0", "no rows"),
        ("true", "NULL", "not null"),
    ],
)
def test_fit_rejects_invalid_training_data(rows, condition, x, message):
    with pytest.raises(ValueError, match=message):
        fit_logistic(rows.where(condition), {"x": x}, "y")


@pytest.mark.parametrize("fan_in", [3, matrix.FAN_IN])
def test_tree_aggregation_is_correct_at_any_depth(spark, monkeypatch, fan_in):
    monkeypatch.setattr(matrix, "FAN_IN", fan_in)
    row_matrix = matrix.RowMatrix(spark.range(1000, numPartitions=20), ["1", "id"])
    assert list(row_matrix.sum(kernels.column_sums)) == [1000, 499_500]


def test_groups_are_not_split_across_blocks():
    vectors = [[float(n in (0, 1, 2000, 6500)), float(n)] for n in range(7000)]
    batches = pa.table({"vector": vectors}).to_batches(2500)
    blocks = [
        kernels.as_matrix(block) for block in kernels.iter_blocks(batches, grouped=True)
    ]
    assert len(blocks) > 1 and all(block[0, 0] == 1 for block in blocks)
    assert np.vstack(blocks).tolist() == vectors


def test_gradient_descent_rejects_unbinned_features(rows, monkeypatch):
    monkeypatch.setattr(descent, "MAX_PATTERNS", 10)
    with pytest.raises(ValueError, match="bin them"):
        descent.gradient_descent(rows, ["x0"], "y")


def test_gradient_descent_approximates_reference_solution(rows, sample):
    last_row = descent.gradient_descent(
        rows, list(INPUTS), "y", l2=1e-6, balanced=False
    ).tail(1)[0]
    assert tuple(last_row)[2:] == approx(
        brute_force.fit_logistic_regression(*sample, 0.0, False), abs=0.01
    )


@pytest.mark.parametrize("one_offs", [True, False], ids=["one-offs", "recurring"])
@pytest.mark.parametrize("broadcast_limit", [lookup.MAX_BROADCAST_BYTES, 0])
def test_fit_with_rare_categories_matches_reference(
    spark, monkeypatch, broadcast_limit, one_offs
):
    monkeypatch.setattr(one_hot_logistic, "DENSE_CATEGORIES", 6)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng, n_rows = np.random.default_rng(1), 1500
    pdf = pd.DataFrame({"id": range(n_rows), "x": rng.normal(size=n_rows)})
    for name, rare_share in {"a": 0.08, "b": 0.03, "c": 0.0}.items():
        is_rare = rng.random(n_rows) < rare_share
        pdf[name] = rng.integers(np.where(is_rare, 150, 4)).astype(str)
        if one_offs:
            pdf.loc[is_rare, name] = "only " + pdf.id.astype(str)
    pdf["y"] = (rng.random(n_rows) < brute_force.sigmoid(pdf.x - 2)).astype(int)
    schema = "id long, x double, a string, b string, c string, y int"
    df = create_small_df(spark, pdf.itertuples(index=False), schema)
    is_train = pdf.id < 1200

    train_df = df.where("id < 1200")
    vocabulary = Vocabulary.fit(train_df, ["a", "b", "c"])
    model = one_hot_logistic.fit_one_hot_logistic(train_df, ["x"], vocabulary, "y")
    predictions_pdf = model.predict(df).toPandas().sort_values("id")

    features = pd.get_dummies(pdf[["x", "a", "b", "c"]], dtype=float)
    features = features.loc[:, features[is_train].any()]
    expected_params = brute_force.fit_logistic_regression(
        features[is_train], pdf.y[is_train], l2=1.0
    )
    assert model.n_inputs == features.shape[1]
    expected = brute_force.sigmoid(
        expected_params[0] + features.to_numpy() @ expected_params[1:]
    )
    assert predictions_pdf.p_default.to_numpy() == approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "log_odds", [[-1.0, 0.0, 2.0, 3.0], [-40.0, -40.0, 40.0, 45.0], [1.0] * 4]
)
def test_calibration_matches_observed_default_rate(spark, log_odds):
    df = create_small_df(spark, zip(log_odds, [0, 0, 0, 1]), "z double, y int")
    shift = intercept_shift(df, "z", "y")
    assert brute_force.sigmoid(np.array(log_odds) + shift).mean() == approx(
        0.25, abs=1e-11
    )
    assert intercept_shift(df.where("y = 0"), "z", "y") is None
