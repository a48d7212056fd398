"""Train the one-hot baseline and the Weight of Evidence (WoE) models, with and without history."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from oddsmith.functions.numeric import pearson
from oddsmith.functions.sql import aggregate, project
from oddsmith.operators.application import FORM_FEATURES
from oddsmith.operators.binning import CandidateFeatures
from oddsmith.operators.descent import gradient_descent
from oddsmith.operators.drift import DriftBaseline
from oddsmith.operators.logistic import LogisticModel, Objective
from oddsmith.operators.metrics import discrimination
from oddsmith.operators.one_hot_logistic import fit_one_hot_logistic
from oddsmith.operators.preprocess import NumericScaler, Vocabulary
from oddsmith.operators.scorecard import (
    ScorecardSettings,
    Scorecard,
    unstandardize_model,
)
from oddsmith.operators.split import SPLIT_COLUMN, TRAIN, VALIDATION
from oddsmith.operators.training import WoeDesignMatrix, compare_predictions
from oddsmith.operators.woe import WoeEncoder
from oddsmith.plans.evidence import build_collinearity_report
from oddsmith.plans.output import JobOutput
from oddsmith.plans.portfolio import (
    ALL_CANDIDATES,
    APPLICATION_CANDIDATES,
    APPLICATION_MIN_IV,
    APPLICATION_NUMERIC_FEATURES,
    FULL_MIN_IV,
    IS_TRAIN,
    IS_VALIDATION,
    LABELLED_SPLITS,
    materialize_split_features,
    require_both_classes,
    resolve_history_path,
)
from oddsmith.runtime import run_concurrently, create_small_df
from oddsmith.sources.schemas import EXTERNAL_SCORES, APPLICATION_STRING_COLUMNS, TARGET

# The challenger's L2 penalty is 1000x stronger, which should barely affect a stable fit.
MAIN_OBJECTIVE = Objective(l2=0.001)
CHALLENGER_OBJECTIVE = Objective(l2=1.0)
UNWEIGHTED_OBJECTIVE = Objective(l2=0.001, balanced=False)
BASELINE_L2 = 1.0

N_COEFFICIENT_DIFFS = 8

_MODEL_SUMMARY_SCHEMA = (
    "n_train bigint, n_validation bigint, n_candidates int, n_kept int, kept_features string, "
    "val_auc double, val_gini double, val_ks double, check_auc double"
)


def build_design_matrix(
    spark: SparkSession,
    data_dir: str,
    candidates: CandidateFeatures = ALL_CANDIDATES,
    min_iv: float = FULL_MIN_IV,
    splits: Collection[str] = LABELLED_SPLITS,
    history_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> WoeDesignMatrix:
    """WoE-encode the labelled applications, fitting the encoder on the train split only."""
    features_df = materialize_split_features(
        spark, data_dir, candidates.names, splits, history_path
    )
    return WoeDesignMatrix.prepare(
        features_df, IS_TRAIN, TARGET, candidates, min_iv, settings
    )


class ModelAgreement(NamedTuple):
    """Validation discrimination metrics for two models and the correlation of their predictions."""

    main: Row
    other: Row
    prediction_corr: float | None


@dataclass(frozen=True)
class ModelPair:
    """The main model and a comparison model trained on the same design matrix."""

    design: WoeDesignMatrix
    main: LogisticModel
    other: LogisticModel

    @classmethod
    def fit(
        cls, design: WoeDesignMatrix, other: Objective = CHALLENGER_OBJECTIVE
    ) -> ModelPair:
        """Fit both models in shared passes over the data."""
        return cls(design, *design.fit(MAIN_OBJECTIVE, other))

    @property
    def card(self) -> Scorecard:
        """The main model's scorecard: its bins, scaling and coefficients."""
        return self.design.card(self.main)

    @property
    def gaps(self) -> dict[str, float]:
        """Absolute difference between the two models' standardised coefficients, per feature."""
        return {
            name: abs(coef - self.other.coefficients[name])
            for name, coef in self.main.coefficients.items()
        }

    def gap_report(self) -> DataFrame:
        """Return the features with the largest coefficient differences."""
        largest_gaps = sorted(self.gaps.items(), key=lambda entry: -entry[1])[
            :N_COEFFICIENT_DIFFS
        ]
        return create_small_df(
            self.design.rows.sparkSession,
            [
                (
                    rank,
                    name,
                    self.main.coefficients[name],
                    self.other.coefficients[name],
                    gap,
                )
                for rank, (name, gap) in enumerate(largest_gaps, 1)
            ],
            "gap_rank int, feature string, coef_main double, coef_check double, gap double",
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return both models' predicted probabilities in the ``main`` and ``other`` columns."""
        return self.design.predict(
            df, {"main": self.main, "other": self.other}, [SPLIT_COLUMN]
        )

    def summary(self, agreement: ModelAgreement) -> dict[str, object]:
        """Return the training summary metrics. Raises if the validation split lacks a class."""
        require_both_classes({VALIDATION: agreement.main})
        woe_stats = self.design.encoder.evidence
        selected_features = self.design.kept
        return {
            "n_train": woe_stats[selected_features[0]].n_rows,
            "n_validation": agreement.main.n_rows,
            "n_candidates": len(woe_stats),
            "n_kept": len(selected_features),
            "kept_features": ",".join(selected_features),
            "val_auc": agreement.main.auc,
            "val_gini": agreement.main.gini,
            "val_ks": agreement.main.ks,
            "check_auc": agreement.other.auc,
            "max_coef_gap": max(self.gaps.values()),
            "mean_coef_gap": fmean(self.gaps.values()),
            "prediction_corr": agreement.prediction_corr,
        }


def measure_agreement(predictions_df: DataFrame) -> ModelAgreement:
    """Compare the two prediction columns from ``ModelPair.predict`` on the validation split."""
    validation_df = predictions_df.filter(IS_VALIDATION)
    model_metrics, (correlation,) = run_concurrently(
        predictions_df.sparkSession,
        lambda: compare_predictions(validation_df, ["main", "other"], TARGET),
        aggregate(validation_df, [], r=pearson("main", "other")).first,
    )
    return ModelAgreement(model_metrics["main",], model_metrics["other",], correlation)


def baseline_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baseline AUC for a balanced logistic fit on imputed, scaled, one-hot form features."""
    features_df = materialize_split_features(spark, data_dir, FORM_FEATURES)
    train_df = features_df.filter(IS_TRAIN)
    scaler, vocabulary = run_concurrently(
        spark,
        lambda: NumericScaler.fit(train_df, APPLICATION_NUMERIC_FEATURES),
        lambda: Vocabulary.fit(train_df, APPLICATION_STRING_COLUMNS),
    )
    model = fit_one_hot_logistic(
        scaler.transform(train_df),
        APPLICATION_NUMERIC_FEATURES,
        vocabulary,
        TARGET,
        BASELINE_L2,
    )
    predictions_df = project(
        model.predict(scaler.transform(features_df)), SPLIT_COLUMN, TARGET, "p_default"
    )
    metric_rows = discrimination(
        predictions_df, "p_default", TARGET, [SPLIT_COLUMN]
    ).collect()
    split_metrics = dict.fromkeys(LABELLED_SPLITS) | {
        row[SPLIT_COLUMN]: row for row in metric_rows
    }
    require_both_classes(split_metrics)
    return create_small_df(
        spark,
        [
            (name, row.n_rows, row.n_bad, model.n_inputs, row.auc)
            for name, row in split_metrics.items()
        ],
        "split_name string, n_rows bigint, n_bad bigint, n_inputs int, auc double",
    )


def application_woe_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Train the application-only model; report discrimination, PSI and challenger agreement."""
    design = build_design_matrix(
        spark, data_dir, APPLICATION_CANDIDATES, APPLICATION_MIN_IV, settings=settings
    )
    iv_ranking_df = design.encoder.ranking()
    JobOutput(spark, output_dir).report(
        "top_features", iv_ranking_df.filter("iv_rank <= 15")
    )
    pair = ModelPair.fit(design)
    predictions_df = pair.predict(design.rows)

    def measure_score_drift() -> Row:
        baseline = DriftBaseline.fit(predictions_df.filter(IS_TRAIN), ["main"])
        return baseline.measure(predictions_df.filter(IS_VALIDATION)).first()

    agreement, drift = run_concurrently(
        spark, lambda: measure_agreement(predictions_df), measure_score_drift
    )
    return create_small_df(
        spark,
        [pair.summary(agreement) | {"score_psi": drift.psi}],
        f"{_MODEL_SUMMARY_SCHEMA}, score_psi double, max_coef_gap double, prediction_corr double",
    )


def full_woe_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Train on application and history features, report diagnostics and save the ``card``."""
    output = JobOutput(spark, output_dir)
    resolved_path = resolve_history_path(spark, data_dir, history_path)
    pair = ModelPair.fit(
        build_design_matrix(
            spark, data_dir, history_path=resolved_path, settings=settings
        )
    )
    summary_df = report_model_diagnostics(pair, output)
    pair.card.save(output.path("card"))
    return summary_df


def report_model_diagnostics(pair: ModelPair, output: JobOutput) -> DataFrame:
    """Report top features, collinearity and coefficient gaps, and return a one-row summary."""
    design = pair.design
    spark = pair.design.rows.sparkSession
    agreement = measure_agreement(pair.predict(design.held_out_rows))
    correlations = pair.main.correlations
    output.report("top_features", design.encoder.ranking().filter("iv_rank <= 20"))
    output.report(
        "correlated_pairs", build_collinearity_report(design.encoder, correlations)
    )
    output.report("coefficient_gaps", pair.gap_report())
    max_abs_r = max(
        (abs(r) for r in correlations.values() if r is not None), default=None
    )
    return create_small_df(
        spark,
        [pair.summary(agreement) | {"max_abs_r": max_abs_r}],
        f"{_MODEL_SUMMARY_SCHEMA}, max_coef_gap double, mean_coef_gap double, prediction_corr double, "
        "max_abs_r double",
    )


def logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the full model and return its coefficients on the standardised and raw WoE scales."""
    design = build_design_matrix(spark, data_dir, splits=[TRAIN])
    (model,) = design.fit(MAIN_OBJECTIVE)
    costs = [
        (iteration, cost, model.converged) for iteration, cost in enumerate(model.costs)
    ]
    JobOutput(spark, output_dir).report(
        "cost_history",
        create_small_df(spark, costs, "iteration int, cost double, converged boolean"),
    )
    raw_model = unstandardize_model(model, design.encoder)
    woe_stats = design.encoder.evidence
    terms = [
        (
            name,
            coef,
            raw_model.coefficients[name],
            woe_stats[name].mean,
            woe_stats[name].std,
        )
        for name, coef in model.coefficients.items()
    ]
    return create_small_df(
        spark,
        [*terms, ("intercept", model.intercept, raw_model.intercept, None, None)],
        "term string, coef_scaled double, coef_raw double, woe_mean double, woe_std double",
    )


def coefficient_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features whose coefficients change most under a stronger L2 penalty."""
    return ModelPair.fit(
        build_design_matrix(spark, data_dir, splits=[TRAIN])
    ).gap_report()


def class_weight_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class-balanced and unweighted fits, which differ in calibration but rank alike."""
    pair = ModelPair.fit(build_design_matrix(spark, data_dir), UNWEIGHTED_OBJECTIVE)
    balanced, unweighted, correlation = measure_agreement(
        pair.predict(pair.design.held_out_rows)
    )
    gaps = pair.gaps.values()
    comparison = {
        "auc_balanced": balanced.auc,
        "auc_unweighted": unweighted.auc,
        "mean_p_balanced": balanced.mean_score,
        "mean_p_unweighted": unweighted.mean_score,
        "prediction_corr": correlation,
        "max_coef_gap": max(gaps),
        "mean_coef_gap": fmean(gaps),
        "intercept_gap": pair.main.intercept - pair.other.intercept,
    }
    return create_small_df(
        spark, [comparison], ", ".join(f"{name} double" for name in comparison)
    )


def gradient_descent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and coefficients after each gradient descent step on the external scores."""
    train_df = materialize_split_features(
        spark, data_dir, EXTERNAL_SCORES, splits=[TRAIN]
    )
    encoder = WoeEncoder.fit(train_df, TARGET, CandidateFeatures(EXTERNAL_SCORES))
    inputs = [encoder.scaled(name) for name in EXTERNAL_SCORES]
    encoded_df = encoder.encode(train_df, EXTERNAL_SCORES)
    return gradient_descent(encoded_df, inputs, TARGET, l2=MAIN_OBJECTIVE.l2)
