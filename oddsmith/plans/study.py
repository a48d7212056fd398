"""Resumable model study pipeline: baseline, feature ranking, full model, cross-check, scorecard."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from oddsmith.operators.scorecard import ScorecardSettings, Scorecard
from oddsmith.operators.training import WoeDesignMatrix
from oddsmith.plans.cards import report_scores
from oddsmith.plans.models import (
    ModelPair,
    baseline_model_job,
    report_model_diagnostics,
)
from oddsmith.plans.output import JobOutput
from oddsmith.plans.portfolio import (
    ALL_CANDIDATES,
    APPLICATION_NUMERIC_FEATURES,
    FULL_MIN_IV,
    IS_TRAIN,
    IS_VALIDATION,
    materialize_split_features,
    resolve_history_path,
)
from oddsmith.runtime import run_concurrently, create_small_df
from oddsmith.sources.schemas import APPLICANT_ID, TARGET

N_TOP_FEATURES = 10


def model_study_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Run all stages and return a one-row summary of the gain from adding history features.

    Each stage is written to the output directory: ``baseline``, ``feature_ranking``,
    ``full_model``, ``card``, ``scores`` and ``summary``. A rerun on the same directory skips
    completed stages.
    """
    output = JobOutput(spark, output_dir)
    return output.stage(
        "summary",
        _StudyPipeline(spark, data_dir, history_path, settings, output).summary,
    )


class _StudyPipeline:
    """Study stages. Shared inputs are computed lazily, so completed stages never trigger them."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        history_path: str | None,
        settings: ScorecardSettings,
        output: JobOutput,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._history_path = history_path
        self._settings = settings
        self._output = output

    def summary(self) -> DataFrame:
        baseline_auc, (top_features, model_metrics, score_stats) = run_concurrently(
            self._spark, self._baseline_auc, self._full_model_stages
        )
        summary = score_stats.asDict() | {
            "baseline_auc": baseline_auc,
            "top_features": top_features,
            "n_kept": model_metrics.n_kept,
            "full_auc": model_metrics.val_auc,
            "auc_gain": model_metrics.val_auc - baseline_auc,
            "prediction_corr": model_metrics.prediction_corr,
        }
        return create_small_df(
            self._spark,
            [summary],
            "baseline_auc double, top_features string, n_kept int, full_auc double, "
            "auc_gain double, prediction_corr double, min_score double, max_score double, "
            "mean_score_repaid double, mean_score_defaulted double",
        )

    def _baseline_auc(self) -> float:
        baseline_df = self._output.stage(
            "baseline", lambda: baseline_model_job(self._spark, self._data_dir)
        )
        return baseline_df.filter(IS_VALIDATION).first().auc

    def _full_model_stages(self) -> tuple[str, Row, Row]:
        output = self._output
        ranking_df = output.stage(
            "feature_ranking", lambda: self._design.encoder.ranking()
        )
        ranked_features = [
            row.feature
            for row in sorted(ranking_df.collect(), key=lambda row: row.iv_rank)
        ]
        top_features = [
            name for name in ranked_features if name in APPLICATION_NUMERIC_FEATURES
        ][:N_TOP_FEATURES]
        model_metrics = output.stage(
            "full_model", lambda: report_model_diagnostics(self._pair, output)
        ).first()
        if not output.has("card"):
            self._pair.card.save(output.path("card"))
        score_stats = report_scores(output.stage("scores", self._scores), output)
        return ",".join(top_features), model_metrics, score_stats

    def _scores(self) -> DataFrame:
        scorecard = Scorecard.load(self._spark, self._output.path("card"))
        return scorecard.explain(
            scorecard.encode(self._rows.filter(IS_VALIDATION)), [APPLICANT_ID, TARGET]
        )

    @cached_property
    def _rows(self) -> DataFrame:
        history_path = resolve_history_path(
            self._spark, self._data_dir, self._history_path
        )
        return materialize_split_features(
            self._spark, self._data_dir, history_path=history_path
        )

    @cached_property
    def _design(self) -> WoeDesignMatrix:
        return WoeDesignMatrix.prepare(
            self._rows, IS_TRAIN, TARGET, ALL_CANDIDATES, FULL_MIN_IV, self._settings
        )

    @cached_property
    def _pair(self) -> ModelPair:
        return ModelPair.fit(self._design)
