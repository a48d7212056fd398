"""Model validation jobs: alternative splits, IV thresholds, data sources and a tree benchmark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from oddsmith.functions.sql import aggregate, extend, project, timestamp_literal
from oddsmith.operators import rollups
from oddsmith.operators.boosting import BoostedTrees, TreeSettings
from oddsmith.operators.drift import DriftBaseline
from oddsmith.operators.metrics import discrimination
from oddsmith.operators.split import (
    SPLIT_COLUMN,
    TRAIN,
    VALIDATION,
    assign_stratified_folds,
)
from oddsmith.operators.training import (
    EMPTY_METRICS,
    WoeDesignMatrix,
    compare_predictions,
)
from oddsmith.plans import portfolio
from oddsmith.plans.models import MAIN_OBJECTIVE, build_design_matrix
from oddsmith.plans.output import JobOutput
from oddsmith.plans.portfolio import (
    ALL_CANDIDATES,
    APPLICATION_CANDIDATES,
    APPLICATION_MIN_IV,
    FULL_MIN_IV,
    IS_TRAIN,
    IS_VALIDATION,
)
from oddsmith.runtime import run_concurrently, materialize, create_small_df
from oddsmith.sources.schemas import APPLICANT_ID, LABELLED_TABLE, TARGET

_HISTORY_SOURCES = {
    "none": (),
    "bureau": rollups.HISTORY_AGGREGATIONS["bureau"],
    "previous_application": rollups.HISTORY_AGGREGATIONS["previous_application"],
    "pos_cash": rollups.HISTORY_AGGREGATIONS["pos_cash_balance"],
    "credit_card": rollups.HISTORY_AGGREGATIONS["credit_card_balance"],
    "installments": rollups.HISTORY_AGGREGATIONS["installments_payments"],
    "all": rollups.HISTORY_FEATURES,
}


def out_of_time_validation(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2024-07-01"
) -> DataFrame:
    """Train the full model on applications before ``cutoff_date`` and evaluate it on later ones."""
    columns = [*ALL_CANDIDATES.names, "applied_at"]
    dated_df = portfolio.load_table_features(
        spark, data_dir, LABELLED_TABLE, columns
    ).filter("applied_at IS NOT NULL")
    sample_name_sql = f"IF(applied_at < {timestamp_literal(cutoff_date)}, 'development', 'out_of_time')"
    samples_df = materialize(extend(dated_df, sample_name=sample_name_sql))
    is_development = "sample_name = 'development'"
    design = WoeDesignMatrix.prepare(
        samples_df, is_development, TARGET, ALL_CANDIDATES, FULL_MIN_IV
    )
    predictions_df = design.predict(
        design.rows, {"p": design.fit(MAIN_OBJECTIVE)[0]}, ["sample_name"]
    )

    def compute_psi() -> dict[str, float]:
        baseline = DriftBaseline.fit(predictions_df.filter(is_development), ["p"])
        drift_df = baseline.measure(predictions_df, ["sample_name"])
        return {row.sample_name: row.psi for row in drift_df.collect()}

    metrics, psi = run_concurrently(
        spark,
        lambda: compare_predictions(predictions_df, ["p"], TARGET, ["sample_name"]),
        compute_psi,
    )
    sample_metrics = {
        name: metrics["p", name] for name in ("development", "out_of_time")
    }
    portfolio.require_both_classes(sample_metrics)
    return create_small_df(
        spark,
        [
            (name, row.n_rows, row.n_bad, len(design.kept), row.auc, row.ks, psi[name])
            for name, row in sample_metrics.items()
        ],
        "sample_name string, n_rows bigint, n_bad bigint, n_kept int, auc double, ks double, "
        "psi double",
    )


def cross_validation(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Cross-validate the application model on stratified folds, refitting every step per fold."""
    candidates = APPLICATION_CANDIDATES
    applications_df = portfolio.read_applications(
        spark, data_dir, LABELLED_TABLE, candidates.names
    )
    folds_df = materialize(
        assign_stratified_folds(applications_df, APPLICANT_ID, TARGET, n_folds)
    )

    def evaluate_fold(fold: int) -> tuple:
        design = WoeDesignMatrix.prepare(
            folds_df, f"fold != {fold}", TARGET, candidates, APPLICATION_MIN_IV
        )
        if design.kept and design.has_both_classes:
            predictions_df = design.predict(
                design.held_out_rows, {"p": design.fit(MAIN_OBJECTIVE)[0]}
            )
            metrics_df = discrimination(predictions_df, "p", TARGET)
        else:
            count_exprs = {"n_rows": "count(*)", "n_bad": f"count_if({TARGET} = 1)"}
            metrics_df = aggregate(
                design.held_out_rows, [], **count_exprs, auc="NULL", ks="NULL"
            )
        metrics = metrics_df.first()
        return (
            fold,
            metrics.n_rows,
            metrics.n_bad,
            len(design.kept),
            metrics.auc,
            metrics.ks,
        )

    return create_small_df(
        spark,
        run_concurrently(
            spark, *(partial(evaluate_fold, fold) for fold in range(n_folds))
        ),
        "fold int, n_rows bigint, n_bad bigint, n_kept int, auc double, ks double",
    )


def iv_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.01, 0.02, 0.1, 0.3),
) -> DataFrame:
    """Return the full model's feature count, AUC and KS at each Information Value threshold."""
    design = build_design_matrix(spark, data_dir, min_iv=min(thresholds))
    feature_subsets = [design.encoder.ranked(min_iv) for min_iv in thresholds]
    subset_metrics = _evaluate_feature_subsets(design, feature_subsets, design.rows)
    return create_small_df(
        spark,
        [
            (
                min_iv,
                len(features),
                metrics[TRAIN].auc,
                metrics[VALIDATION].auc,
                metrics[VALIDATION].ks,
            )
            for min_iv, features, metrics in zip(
                thresholds, feature_subsets, subset_metrics
            )
        ],
        "min_iv double, n_kept int, train_auc double, val_auc double, val_ks double",
    )


def history_source_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history table's validation AUC gain over application features alone."""
    design = build_design_matrix(spark, data_dir)
    candidate_sets = [
        {*APPLICATION_CANDIDATES.names, *features}
        for features in _HISTORY_SOURCES.values()
    ]
    feature_subsets = [
        [name for name in design.kept if name in names] for names in candidate_sets
    ]
    aucs = [
        metrics[VALIDATION].auc
        for metrics in _evaluate_feature_subsets(
            design, feature_subsets, design.held_out_rows
        )
    ]
    gains = [None if None in (auc, aucs[0]) else auc - aucs[0] for auc in aucs]
    return create_small_df(
        spark,
        zip(
            _HISTORY_SOURCES,
            map(len, candidate_sets),
            map(len, feature_subsets),
            aucs,
            gains,
        ),
        "history_source string, n_candidates int, n_kept int, val_auc double, auc_gain double",
    )


def _evaluate_feature_subsets(
    design: WoeDesignMatrix, subsets: Sequence[Sequence[str]], df: DataFrame
) -> list[Mapping[str, Row]]:
    """Fit a model per feature subset, sharing data passes, and return their metrics by split."""
    model_names = {
        tuple(subset): f"model_{i}" for i, subset in enumerate(subsets) if subset
    }
    metrics = {}
    if model_names and design.has_both_classes:
        models = design.fit(
            *(replace(MAIN_OBJECTIVE, inputs=subset) for subset in model_names)
        )
        predictions_df = design.predict(
            df, dict(zip(model_names.values(), models)), [SPLIT_COLUMN]
        )
        metrics = compare_predictions(
            predictions_df, list(model_names.values()), TARGET, [SPLIT_COLUMN]
        )
    return [
        {
            split: metrics.get((model_names.get(tuple(subset)), split), EMPTY_METRICS)
            for split in (TRAIN, VALIDATION)
        }
        for subset in subsets
    ]


def boosted_tree_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return boosted-tree validation probabilities to benchmark the explainable scorecard."""
    features_df = portfolio.materialize_split_features(spark, data_dir)
    model = BoostedTrees.fit(
        features_df.filter(IS_TRAIN), APPLICANT_ID, TARGET, ALL_CANDIDATES, settings
    )
    predictions_df = materialize(
        project(
            model.predict(features_df.filter(IS_VALIDATION)),
            APPLICANT_ID,
            TARGET,
            "p_default",
        )
    )
    JobOutput(spark, output_dir).report(
        "validation_metrics", discrimination(predictions_df, "p_default", TARGET)
    )
    return predictions_df
