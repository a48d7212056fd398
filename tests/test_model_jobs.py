"""Compare the training jobs with in-memory reference fits on the same edge-case tables."""

import hashlib
import logging
import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from oddsmith.operators import logistic
from oddsmith.operators.binning import CandidateFeatures
from oddsmith.operators.rollups import PAYMENT_FEATURES
from oddsmith.plans import (
    cards,
    evidence,
    house_card,
    models,
    monitoring,
    review,
    study,
    upkeep,
    validation,
)
from oddsmith.plans.applications_sql import (
    IMPUTED_AND_SCALED,
    MODELLING_CTES,
    ONE_HOT_SLOTS,
)
from oddsmith.plans.history_sql import INSTALLMENTS_ROLLUP
from oddsmith.plans.portfolio import (
    ALL_CANDIDATES,
    APPLICATION_CANDIDATES,
    APPLICATION_NUMERIC_FEATURES,
)
from oddsmith.sources.schemas import EXTERNAL_SCORES
from tests import brute_force
from tests.brute_force import (
    SCORE_FACTOR,
    ReferenceWoeEncoder,
    ks_distance,
    pairwise_auc,
    sigmoid,
)
from tests.odd_tables import copy_tables
from tests.support import assert_scalable, recorded_plans, run_sql

TOLERANCE = {"abs": 1e-6}


@pytest.fixture(scope="module")
def table(odd_dir) -> pd.DataFrame:
    sql = (
        f"WITH {MODELLING_CTES} SELECT * FROM modelling ORDER BY sk_id_curr, split_name"
    )
    return run_sql(odd_dir, sql).to_pandas()


@pytest.fixture(scope="module")
def expected(table) -> ReferenceWoeEncoder:
    return ReferenceWoeEncoder(table, table.split_name == "train", ALL_CANDIDATES)


@pytest.fixture(scope="module")
def held_out(table) -> np.ndarray:
    return (table.split_name == "validation").to_numpy()


@pytest.fixture(scope="module")
def baseline(odd_dir, table) -> dict:
    return fit_reference_baseline(odd_dir, table)


def fit_reference_baseline(data_dir, table) -> dict:
    labelled = table[table.split_name != "test"].set_index("sk_id_curr")
    numeric_pdf = (
        run_sql(data_dir, IMPUTED_AND_SCALED).to_pandas().set_index("sk_id_curr")
    )
    slots = run_sql(data_dir, ONE_HOT_SLOTS).to_pandas().dropna(subset="slot")
    indicators = pd.crosstab(slots.sk_id_curr, slots.feature + slots.slot.astype(str))
    inputs = (
        numeric_pdf[list(APPLICATION_NUMERIC_FEATURES)]
        .join(indicators)
        .loc[labelled.index]
        .to_numpy()
    )
    labels = labelled.target.to_numpy(int)
    is_train = (labelled.split_name == "train").to_numpy()
    risk = (
        inputs
        @ brute_force.fit_logistic_regression(
            inputs[is_train], labels[is_train], l2=1.0
        )[1:]
    )
    return {
        "n_inputs": inputs.shape[1],
        "train": pairwise_auc(risk[is_train], labels[is_train]),
        "validation": pairwise_auc(risk[~is_train], labels[~is_train]),
    }


def compute_auc_ks(
    reference: ReferenceWoeEncoder, features, mask, **options
) -> tuple[float, float]:
    risk = reference.log_odds(features, **options)[mask]
    labels = reference.labels[mask]
    return pairwise_auc(risk, labels), ks_distance(risk, labels)


def assert_model_summary(row, expected, selected, held_out):
    coef_diffs = np.abs(expected.fit(selected) - expected.fit(selected, l2=1.0))[1:]
    p_main, p_check = (
        sigmoid(expected.log_odds(selected, l2=l2))[held_out] for l2 in (1e-3, 1.0)
    )
    assert (row.n_train, row.n_validation) == (expected.fitting.sum(), held_out.sum())
    assert (row.n_kept, row.kept_features) == (len(selected), ",".join(selected))
    assert (row.val_auc, row.val_ks) == approx(
        compute_auc_ks(expected, selected, held_out), **TOLERANCE
    )
    assert row.val_gini == approx(2 * row.val_auc - 1)
    assert row.check_auc == approx(
        compute_auc_ks(expected, selected, held_out, l2=1.0)[0], **TOLERANCE
    )
    assert row.max_coef_gap == approx(coef_diffs.max(), **TOLERANCE)
    assert row.prediction_corr == approx(
        np.corrcoef(p_main, p_check)[0, 1], **TOLERANCE
    )


def assert_explained_scores(result_df, table, expected, mask):
    selected = expected.kept(0.01)
    scored = result_df.toPandas().sort_values("sk_id_curr")
    points = expected.points(selected)[mask].to_numpy()
    assert list(scored.sk_id_curr) == list(table.sk_id_curr[mask])
    assert scored.score.to_numpy() == approx(expected.scores(selected)[mask], abs=1e-4)
    for rank, expected_points in enumerate(np.sort(points, axis=1).T[:3], 1):
        reason_points = points[
            range(len(points)), scored[f"reason_{rank}"].map(selected.index)
        ]
        assert scored[f"points_{rank}"].to_numpy() == approx(expected_points, abs=1e-4)
        assert reason_points == approx(expected_points, abs=1e-4)


def test_baseline(spark, odd_dir, baseline):
    rows = models.baseline_model_job(spark, odd_dir).collect()
    assert [row.split_name for row in rows] == ["train", "validation"]
    for row in rows:
        assert row.n_inputs == baseline["n_inputs"]
        assert row.auc == approx(baseline[row.split_name], **TOLERANCE)


def test_baseline_scales_to_high_cardinality_feature(spark, odd_dir, table, tmp_path):
    def copy_with_employers(n_employers):
        def set_organization_type(table_name, columns):
            if table_name == "application_train":
                row_indices = range(len(columns["target"]))
                columns["organization_type"] = [
                    f"firm {i % n_employers}" for i in row_indices
                ]

        return copy_tables(odd_dir, tmp_path / str(n_employers), set_organization_type)

    with recorded_plans() as low_cardinality_plans:
        models.baseline_model_job(spark, copy_with_employers(10))
    with recorded_plans() as plans:
        result_df = models.baseline_model_job(
            spark, data_dir := copy_with_employers(1000)
        )
    assert_scalable(plans)
    assert len(plans) <= len(low_cardinality_plans) + 6
    expected = fit_reference_baseline(data_dir, table)
    for row in result_df.collect():
        assert row.n_inputs == expected["n_inputs"] > 1000
        assert row.auc == approx(expected[row.split_name], **TOLERANCE)


def test_job_raises_when_fit_does_not_converge(spark, tiny_dir, monkeypatch):
    original_finished = logistic.NewtonSolver.finished
    monkeypatch.setattr(
        logistic.NewtonSolver,
        "finished",
        lambda solver, _: original_finished(solver, 1),
    )
    with pytest.raises(logistic.ConvergenceError):
        models.application_woe_job(spark, tiny_dir)


def test_application_model(spark, odd_dir, expected, held_out, tmp_path):
    row = models.application_woe_job(spark, odd_dir, str(tmp_path)).first()
    selected = expected.kept(0.02, APPLICATION_CANDIDATES.names)
    p = sigmoid(expected.log_odds(selected))
    assert row.n_candidates == 37
    assert_model_summary(row, expected, selected, held_out)
    assert row.score_psi == approx(
        brute_force.population_stability_index(p[expected.fitting], p[held_out])
    )
    assert list(pd.read_parquet(tmp_path / "top_features").feature) == selected[:15]


def test_full_model(spark, odd_dir, expected, held_out, tmp_path):
    row = models.full_woe_job(spark, odd_dir, str(tmp_path)).first()
    selected = expected.kept(0.01)
    corr = expected.woe.loc[expected.fitting, selected].corr().to_numpy()
    assert row.n_candidates == 65
    assert_model_summary(row, expected, selected, held_out)
    assert row.max_abs_r == approx(np.abs(np.triu(corr, 1)).max())
    expected_row_counts = {
        "top_features": 20,
        "correlated_pairs": 10,
        "coefficient_gaps": 8,
    }
    for report, n_rows in expected_row_counts.items():
        assert len(pd.read_parquet(tmp_path / report)) == n_rows
    assert set(pd.read_parquet(tmp_path / "card").feature) == {*selected, "base"}


def test_coefficients(spark, odd_dir, expected, tmp_path):
    terms = (
        models.logistic_fit(spark, odd_dir, str(tmp_path)).toPandas().set_index("term")
    )
    selected = expected.kept(0.01)
    assert terms.coef_scaled[["intercept", *selected]].to_numpy() == approx(
        expected.fit(selected), **TOLERANCE
    )
    log_odds_from_raw = (
        terms.coef_raw["intercept"] + expected.woe[selected] @ terms.coef_raw[selected]
    )
    assert log_odds_from_raw.to_numpy() == approx(
        expected.log_odds(selected), **TOLERANCE
    )
    history = pd.read_parquet(tmp_path / "cost_history")
    assert history.converged.all() and history.cost[0] == approx(math.log(2))
    assert (history.cost.diff().dropna() < 1e-12).all()


def test_coefficient_gaps(spark, odd_dir, expected):
    selected = expected.kept(0.01)
    coef_diffs = dict(
        zip(
            selected,
            np.abs(expected.fit(selected) - expected.fit(selected, l2=1.0))[1:],
        )
    )
    rows = models.coefficient_gaps(spark, odd_dir).collect()
    assert [row.gap for row in rows] == approx(
        sorted(coef_diffs.values(), reverse=True)[:8], **TOLERANCE
    )
    assert [row.gap for row in rows] == approx(
        [coef_diffs[row.feature] for row in rows], **TOLERANCE
    )


def test_class_weights_shift_predicted_probabilities(
    spark, odd_dir, expected, held_out
):
    row = models.class_weight_agreement(spark, odd_dir).first()
    selected = expected.kept(0.01)
    coef_diffs = expected.fit(selected) - expected.fit(selected, balanced=False)
    p = [
        sigmoid(expected.log_odds(selected, balanced=x))[held_out]
        for x in (True, False)
    ]
    aucs = [pairwise_auc(x, expected.labels[held_out]) for x in p]
    abs_diffs = np.abs(coef_diffs[1:])
    assert tuple(row)[:5] == approx(
        (*aucs, *map(np.mean, p), np.corrcoef(*p)[0, 1]), **TOLERANCE
    )
    assert tuple(row)[5:] == approx(
        (abs_diffs.max(), abs_diffs.mean(), coef_diffs[0]), **TOLERANCE
    )


def test_gradient_descent_trace(spark, odd_dir, expected):
    trace = models.gradient_descent_trace(spark, odd_dir).toPandas()
    labels = expected.labels[expected.fitting]
    inputs = expected.scaled.loc[expected.fitting, list(EXTERNAL_SCORES)]
    x = np.column_stack([np.ones(len(labels)), inputs])
    weights = brute_force.row_weights(labels)
    coefs = trace[["intercept", "coef_1", "coef_2", "coef_3"]].to_numpy()
    prev_coefs = np.vstack([np.zeros(4), coefs[:-1]])
    gradients = (weights * (sigmoid(prev_coefs @ x.T) - labels)) @ x + prev_coefs * [
        0,
        1e-3,
        1e-3,
        1e-3,
    ]
    assert coefs == approx(prev_coefs - 0.5 * gradients / len(labels), abs=1e-12)
    likelihoods = np.abs(1 - labels - sigmoid(coefs @ x.T))
    costs = (
        -np.log(likelihoods + 1e-12) @ weights
        + 1e-3 * (coefs[:, 1:] ** 2).sum(axis=1) / 2
    )
    assert trace.cost.to_numpy() == approx(costs / len(labels), abs=1e-12)
    assert list(trace.step_no[trace.cost.diff().abs() < 1e-10]) == [len(trace)]


def test_pruning_drops_highly_correlated_features(spark, odd_dir, expected):
    rows = evidence.correlation_pruning(spark, odd_dir).collect()
    corr, retained = expected.woe[expected.fitting].corr(), []
    assert [row.feature for row in rows] == expected.kept(0.01)
    for row in rows:
        correlated_feature = next(
            (other for other in retained if abs(corr[other][row.feature]) > 0.7), None
        )
        assert (row.retained, row.dropped_for) == (
            correlated_feature is None,
            correlated_feature,
        )
        assert row.r == (
            approx(corr[correlated_feature][row.feature])
            if correlated_feature
            else None
        )
        retained += [row.feature] * row.retained
    assert len(retained) < len(rows)


def test_scorecard(spark, odd_dir, table, expected, held_out, tmp_path):
    scores_df = cards.scorecard_job(spark, odd_dir, str(tmp_path))
    assert_explained_scores(scores_df, table, expected, held_out)
    assert pd.read_parquet(tmp_path / "card").factor.to_numpy() == approx(SCORE_FACTOR)
    assert sorted(pd.read_parquet(tmp_path / "examples").target) == [0, 1]
    monitoring_df = monitoring.score_summary(
        spark, odd_dir, card_path=str(tmp_path / "card")
    )
    saved_summary = pd.read_parquet(tmp_path / "score_summary").iloc[0]
    assert saved_summary.n_rows == held_out.sum()
    assert monitoring_df.where("split_name = 'validation'").first()[1:-1] == approx(
        list(saved_summary)[:-1]
    )


def test_failed_direction_check_is_reported(spark, caplog):
    scores_df = spark.range(10).selectExpr(
        "id AS sk_id_curr", "int(id > 6) AS target", "id AS score"
    )
    with caplog.at_level(logging.WARNING):
        assert not cards.report_scores(scores_df, cards.JobOutput(spark)).direction_ok
    assert "direction check failed" in caplog.text


def test_new_applicants_are_scored_with_saved_scorecard(
    spark, odd_dir, table, expected, tmp_path
):
    scores_df = cards.score_new_applicants_job(spark, odd_dir, str(tmp_path))
    is_new = (table.split_name == "test").to_numpy()
    assert_explained_scores(scores_df, table, expected, is_new)
    selected = expected.kept(0.01)
    n_unseen = sum(
        ~np.isin(expected.bins[name], list(expected.evidence[name]))
        for name in selected
    )
    assert list(scores_df.toPandas().sort_values("sk_id_curr").n_unseen) == list(
        n_unseen[is_new]
    )

    applicant = scores_df.first()
    card_path = str(tmp_path / "card")
    explanation = cards.explain_applicant(
        spark, odd_dir, card_path, applicant.sk_id_curr
    ).collect()
    assert len(explanation) == len(selected)
    assert (explanation[0].score, explanation[0].feature) == (
        approx(applicant.score),
        applicant.reason_1,
    )

    applications = pd.read_parquet(f"{odd_dir}/application_test.parquet")
    applications.drop(columns="ext_source_2").to_csv(
        tmp_path / "application_test.csv", index=False
    )
    with pytest.raises(ValueError, match="ext_source_2"):
        cards.score_with_card(
            spark, str(tmp_path), str(tmp_path / "card"), str(tmp_path / "out")
        )


def test_custom_lender_settings_are_applied_and_saved(spark, odd_dir, table, tmp_path):
    reasons = cards.lender_scorecard_job(spark, odd_dir, str(tmp_path)).toPandas()
    reasons = reasons.sort_values(["sk_id_curr", "reason_rank"])
    reference = ReferenceWoeEncoder(
        table, table.split_name == "train", ALL_CANDIDATES, n_bins=20, smoothing=1
    )
    selected = reference.kept(0.01)
    is_new = (table.split_name == "test").to_numpy()
    scores = 680 - 25 / math.log(2) * (
        math.log(30) + reference.log_odds(selected)[is_new]
    )
    lowest_points = np.sort(reference.points(selected)[is_new] * 25 / 40, axis=1)[:, :4]
    reason_indices = np.flatnonzero(is_new).repeat(4), reasons.feature.map(
        selected.index
    )
    reason_woe = reference.woe[selected].to_numpy()[reason_indices]
    assert reasons.score.to_numpy() == approx(scores.clip(300, 850).repeat(4), abs=1e-4)
    assert reasons.points.to_numpy() == approx(lowest_points.ravel(), abs=1e-4)
    assert reasons.woe.to_numpy() == approx(reason_woe)
    assert (
        cards.Scorecard.load(spark, tmp_path / "card").settings
        == cards.FINE_SCORECARD_SETTINGS
    )


def test_coefficient_diagnostics(spark, odd_dir, expected):
    rows = review.coefficient_diagnostics(spark, odd_dir).collect()
    selected = expected.kept(0.01)
    labels = expected.labels[expected.fitting]
    x = np.column_stack(
        [np.ones(len(labels)), expected.scaled.loc[expected.fitting, selected]]
    )
    weights = brute_force.row_weights(labels)
    p = sigmoid(x @ expected.fit(selected))
    hessian = x.T * (weights * p * (1 - p)) @ x + np.diag([0] + [1e-3] * len(selected))
    std_errors = np.linalg.norm(
        np.linalg.solve(hessian, x.T * (weights * (labels - p))), axis=1
    )
    assert [row.feature for row in rows] == selected
    assert [row.std_error for row in rows] == approx(std_errors[1:], rel=1e-4)
    for i, row in enumerate(rows, 1):
        other_columns = np.delete(x, i, axis=1)
        residual_variance = (
            x[:, i] - other_columns @ np.linalg.lstsq(other_columns, x[:, i])[0]
        ).var()
        assert row.vif == (
            approx(1 / residual_variance) if residual_variance > 1e-9 else None
        )
        assert row.wrong_sign == (row.coef_scaled > 0)


def test_payment_leakage(spark, odd_dir, table, expected, tmp_path):
    train = table[table.split_name == "train"]
    columns = ["sk_id_curr", "target", "applied_at"]
    payments = pd.read_parquet(f"{odd_dir}/installments_payments.parquet").merge(
        train[columns]
    )
    is_late_arriving = payments.loaded_at > payments.applied_at
    copy_tables(odd_dir, tmp_path, lambda *_: None)
    payments[~is_late_arriving].to_parquet(tmp_path / "installments_payments.parquet")
    as_of_train = train[columns].merge(
        run_sql(tmp_path, INSTALLMENTS_ROLLUP).to_pandas(), how="left"
    )
    combined = pd.concat([train[as_of_train.columns], as_of_train])
    is_as_of = np.arange(len(combined)) >= len(train)
    as_of_encoder = ReferenceWoeEncoder(
        combined, is_as_of, CandidateFeatures(PAYMENT_FEATURES), cut_on=~is_as_of
    )
    rows = review.payment_leakage_audit(spark, odd_dir).collect()
    assert (
        tuple(row.feature for row in rows) == PAYMENT_FEATURES
        and is_late_arriving.any()
    )
    for name, *metrics in rows:
        n_bin_changes = np.not_equal(*np.split(as_of_encoder.bins[name], 2)).sum()
        counts = (
            len(train),
            payments.sk_id_curr[is_late_arriving].nunique(),
            n_bin_changes,
        )
        assert metrics == approx([*counts, expected.iv[name], as_of_encoder.iv[name]])


def test_champion_and_challenger(spark, odd_dir, expected, held_out, tmp_path):
    row = review.champion_challenger_job(spark, odd_dir, str(tmp_path)).first()
    is_bad = expected.labels[held_out] == 1
    feature_sets = expected.kept(0.02, APPLICATION_CANDIDATES.names), expected.kept(
        0.01
    )
    risks = [expected.log_odds(selected)[held_out] for selected in feature_sets]
    concordance = [
        (1 + np.sign(risk[is_bad, None] - risk[~is_bad])) / 2 for risk in risks
    ]
    gains = concordance[1] - concordance[0]
    std_error = math.sqrt(
        sum(d.var(ddof=1) / len(d) for d in (gains.mean(axis=0), gains.mean(axis=1)))
    )
    old_declined, new_declined = (
        (risk > risk[:, None]).sum(axis=1) < len(risk) / 5 for risk in risks
    )
    swap_counts = [
        (swap_set & mask).sum()
        for swap_set in (old_declined & ~new_declined, new_declined & ~old_declined)
        for mask in (True, is_bad)
    ]
    assert row[:6] == approx(
        (len(is_bad), is_bad.sum(), *map(np.mean, [*concordance, gains]), std_error)
    )
    assert row[6:] == (gains.mean() > 1.96 * std_error, *swap_counts)
    assert (
        len(pd.read_parquet(tmp_path / "changed_decisions"))
        == (old_declined != new_declined).sum()
    )


def test_scorecard_without_protected_features(
    spark, odd_dir, expected, held_out, tmp_path
):
    result_df = cards.scorecard_without_protected(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    scores = result_df.toPandas().sort_values("sk_id_curr")
    selected = expected.kept(0.01)
    allowed = [name for name in selected if name not in cards.PROTECTED_FEATURES]
    assert len(allowed) < len(selected)
    for column, features in {
        "score_full": selected,
        "score_restricted": allowed,
    }.items():
        assert scores[column].to_numpy() == approx(
            expected.scores(features)[held_out], abs=1e-4
        )
    assert set(pd.read_parquet(tmp_path / "restricted_card").feature) == {
        *allowed,
        "base",
    }
    with pytest.raises(ValueError, match="gendre"):
        cards.scorecard_without_protected(spark, odd_dir, excluded=["code_gendre"])


def test_interrupted_study_resumes(
    spark, odd_dir, expected, held_out, baseline, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study.Scorecard, "load", raise_interrupted)
        study.model_study_job(spark, odd_dir, str(tmp_path))
    monkeypatch.setattr(study, "baseline_model_job", raise_interrupted)
    monkeypatch.setattr(study.WoeDesignMatrix, "prepare", raise_interrupted)
    row = study.model_study_job(spark, odd_dir, str(tmp_path)).first()

    selected = expected.kept(0.01)
    scores = expected.scores(selected)[held_out]
    labels = expected.labels[held_out]
    assert row.top_features == ",".join(
        expected.kept(0.0, APPLICATION_NUMERIC_FEATURES)[:10]
    )
    assert row.n_kept == len(selected)
    assert row.baseline_auc == approx(baseline["validation"], **TOLERANCE)
    assert row.full_auc == approx(
        compute_auc_ks(expected, selected, held_out)[0], **TOLERANCE
    )
    assert row.auc_gain == approx(row.full_auc - row.baseline_auc)
    means = [scores[labels == label].mean() for label in (0, 1)]
    assert tuple(row)[-4:] == approx((scores.min(), scores.max(), *means), abs=1e-4)


def test_out_of_time_validation(spark, odd_dir, table):
    dated = table[(table.split_name != "test") & table.applied_at.notna()].reset_index()
    before_cutoff = (dated.applied_at < "2024-07-01").to_numpy()
    reference = ReferenceWoeEncoder(dated, before_cutoff, ALL_CANDIDATES)
    selected = reference.kept(0.01)
    p = sigmoid(reference.log_odds(selected))
    rows = validation.out_of_time_validation(spark, odd_dir).collect()
    for row, mask in zip(rows, (before_cutoff, ~before_cutoff), strict=True):
        counts = (mask.sum(), reference.labels[mask].sum(), len(selected))
        psi = brute_force.population_stability_index(p[before_cutoff], p[mask])
        assert tuple(row)[1:] == approx(
            (*counts, *compute_auc_ks(reference, selected, mask), psi), **TOLERANCE
        )


def test_cross_validation(spark, odd_dir, table):
    labelled = table[table.split_name != "test"].reset_index()
    digests = labelled.sk_id_curr.map(
        lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    folds = (digests.groupby(labelled.target).rank().to_numpy() - 1) % 5
    rows = validation.cross_validation(spark, odd_dir).collect()
    assert [row.fold for row in rows] == list(range(5))
    for row in rows:
        in_fold = folds == row.fold
        reference = ReferenceWoeEncoder(labelled, ~in_fold, APPLICATION_CANDIDATES)
        selected = reference.kept(0.02)
        counts = (in_fold.sum(), reference.labels[in_fold].sum(), len(selected))
        assert tuple(row)[1:] == approx(
            (*counts, *compute_auc_ks(reference, selected, in_fold)), **TOLERANCE
        )


def test_iv_threshold_sweep(spark, odd_dir, expected, held_out):
    thresholds = (0.01, 0.1, 0.3, 9.0)
    *rows, no_features_row = validation.iv_threshold_sweep(
        spark, odd_dir, thresholds
    ).collect()
    assert tuple(no_features_row) == (9.0, 0, None, None, None)
    for row in rows:
        selected = expected.kept(row.min_iv)
        train_auc, _ = compute_auc_ks(expected, selected, expected.fitting)
        metrics = (
            len(selected),
            train_auc,
            *compute_auc_ks(expected, selected, held_out),
        )
        assert tuple(row)[1:] == approx(metrics, **TOLERANCE)


def test_history_source_lift(spark, odd_dir, expected, held_out):
    rows = validation.history_source_lift(spark, odd_dir).collect()
    prefixes = [(), "bureau_", "prev_", "pos_", "cc_", "instal_", ""]
    for row, prefix in zip(rows, prefixes, strict=True):
        source_features = (
            name for name in ALL_CANDIDATES.names if name.startswith(prefix)
        )
        candidates = {*APPLICATION_CANDIDATES.names, *source_features}
        selected = expected.kept(0.01, candidates)
        auc, _ = compute_auc_ks(expected, selected, held_out)
        assert (row.n_candidates, row.n_kept) == (len(candidates), len(selected))
        assert (row.val_auc, row.auc_gain) == approx(
            (auc, auc - rows[0].val_auc), **TOLERANCE
        )


def test_boosted_tree_auc_is_comparable_to_scorecard(
    spark, odd_dir, table, expected, held_out
):
    predictions = validation.boosted_tree_benchmark(spark, odd_dir).toPandas()
    scorecard_auc, _ = compute_auc_ks(expected, expected.kept(0.01), held_out)
    assert sorted(predictions.sk_id_curr) == list(table.sk_id_curr[held_out])
    assert predictions.p_default.between(0, 1).all()
    assert (
        pairwise_auc(predictions.p_default, predictions.target) > scorecard_auc - 0.04
    )


def test_calibration_matches_the_default_rate(spark, odd_dir, expected, held_out):
    row = upkeep.calibrate_base_odds(spark, odd_dir).first()
    coefficients = pd.Series(house_card.HOUSE_MODEL.coefficients)
    log_odds = (expected.scaled[coefficients.index] @ coefficients).to_numpy() - 2.4
    p_calibrated = sigmoid(log_odds + row.intercept_shift)
    is_train = expected.fitting
    assert row.default_rate == approx(expected.labels[is_train].mean())
    assert p_calibrated[is_train].mean() == approx(row.default_rate, abs=1e-11)
    assert row.mean_p_before == approx(sigmoid(log_odds[is_train]).mean())
    assert row.points_shift == approx(-SCORE_FACTOR * row.intercept_shift)
    assert row.odds_at_600 == approx(20 * math.exp(-row.intercept_shift))
    assert tuple(row)[-2:] == approx(
        (expected.labels[held_out].mean(), p_calibrated[held_out].mean())
    )


def test_point_shift_after_retraining(spark, odd_dir, table):
    shifts = upkeep.retrain_point_shift(spark, odd_dir).collect()
    is_train = (table.split_name == "train").to_numpy()
    features = list(house_card.HOUSE_FEATURES)
    for version, mask in {
        "old": is_train & (table.applied_at < "2024-01-01"),
        "new": is_train,
    }.items():
        reference = ReferenceWoeEncoder(
            table, mask, house_card.HOUSE_CANDIDATES, cut_on=is_train
        )
        points_per_woe = (
            -SCORE_FACTOR * reference.fit(features)[1:] / reference.std[features]
        )
        for row in shifts:
            points = points_per_woe[row.feature] * reference.evidence[row.feature].get(
                row.bin, 0.0
            )
            assert (
                row[f"n_{version}"]
                == (reference.bins[row.feature][mask] == row.bin).sum()
            )
            assert row[f"{version}_points"] == approx(points, abs=1e-4)
    assert len(shifts) == sum(map(len, reference.evidence.values()))
    assert all(
        row.points_shift == approx(row.new_points - row.old_points) for row in shifts
    )


@pytest.mark.parametrize("job", [models.baseline_model_job, models.application_woe_job])
@pytest.mark.parametrize("n_defaults", [0, 2], ids=["in train", "in validation"])
def test_jobs_fail_when_a_class_is_missing(spark, tiny_dir, tmp_path, job, n_defaults):
    def set_target_labels(_, columns):
        if "target" in columns:
            columns["target"] = [
                int(i < n_defaults) for i in range(len(columns["target"]))
            ]

    with pytest.raises(ValueError, match="lack a class"):
        job(spark, copy_tables(tiny_dir, tmp_path, set_target_labels))
