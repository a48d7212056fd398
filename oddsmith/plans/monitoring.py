"""Scorecard monitoring reports by outcome, band, cut-off, decline reason, month and segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.labels import SCORE_BANDS, score_band
from oddsmith.functions.numeric import safe_divide, year_month
from oddsmith.functions.sql import (
    aggregate,
    extend,
    literal,
    name_at,
    over,
    project,
    stack,
)
from oddsmith.operators import metrics, profile
from oddsmith.operators.binning import Binning
from oddsmith.operators.drift import DriftBaseline
from oddsmith.operators.logistic import DEFAULT_L2
from oddsmith.operators.scorecard import summarize_scores
from oddsmith.operators.split import SPLIT_COLUMN, TEST, TRAIN
from oddsmith.plans.house_card import prepare_house_scorecard
from oddsmith.plans.portfolio import IS_TRAIN, IS_VALIDATION, LABELLED_SPLITS
from oddsmith.runtime import materialize
from oddsmith.sources.schemas import TARGET

DECLINE_CUTOFF = SCORE_BANDS[0][0]
CUTOFF_STEP = 10
SEGMENT_COLUMNS = (
    "name_contract_type",
    "code_gender",
    "name_income_type",
    "name_family_status",
)


def score_summary(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Summarise scores by outcome and check that higher scores indicate lower risk."""
    scorecard, df = prepare_house_scorecard(spark, data_dir, card_path, LABELLED_SPLITS)
    return summarize_scores(
        project(df, SPLIT_COLUMN, TARGET, score=scorecard.score()),
        TARGET,
        [SPLIT_COLUMN],
    )


def weighted_log_loss(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Compute unweighted and class-balanced log loss and regularised cost per labelled split."""
    scorecard, df = prepare_house_scorecard(spark, data_dir, card_path, LABELLED_SPLITS)
    scaled_coefs = (
        coef * scorecard.encoder.evidence[name].std
        for name, coef in scorecard.model.coefficients.items()
    )
    penalty = DEFAULT_L2 * sum(coef**2 for coef in scaled_coefs) / 2
    predictions_df = project(df, SPLIT_COLUMN, TARGET, p=scorecard.probability())
    return metrics.compute_log_losses(
        predictions_df, "p", TARGET, [SPLIT_COLUMN], penalty
    )


def score_bands(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Return volume and predicted and observed default rates per split and score band."""
    scorecard, df = prepare_house_scorecard(spark, data_dir, card_path)
    scored_df = project(
        df, SPLIT_COLUMN, TARGET, score=scorecard.score(), p=scorecard.probability()
    )
    return aggregate(
        extend(scored_df, score_band=score_band("score")),
        [SPLIT_COLUMN, "score_band"],
        n_rows="count(*)",
        share=f"count(*) / sum(count(*)) {over([SPLIT_COLUMN])}",
        mean_p_default="avg(p)",
        n_bad=f"sum({TARGET})",
        default_rate=f"avg({TARGET})",
    )


def cutoff_strategy(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Compute approval and default rates on the validation split for each cut-off score."""
    scorecard, df = prepare_house_scorecard(spark, data_dir, card_path, LABELLED_SPLITS)
    min_score = int(scorecard.scale.lowest_score)
    max_score = int(scorecard.scale.highest_score)
    bucket_expr = f"{min_score} + {CUTOFF_STEP} * floor(({scorecard.score()} - {min_score}) / {CUTOFF_STEP})"
    bucketed_df = project(df.filter(IS_VALIDATION), TARGET, reached=bucket_expr)
    counts_df = aggregate(bucketed_df, ["reached"], n="count(*)", bad=f"sum({TARGET})")
    zero_counts_df = project(spark.range(1), reached="0L", n="0L", bad="0L")
    cutoffs_expr = f"explode(sequence({min_score}, {max_score}, {CUTOFF_STEP}))"
    n_approved, n_bad_approved = (
        f"sum(IF(reached >= cutoff, {column}, 0))" for column in ("n", "bad")
    )
    return aggregate(
        extend(counts_df.unionByName(zero_counts_df), cutoff=cutoffs_expr),
        ["cutoff"],
        n_approved=n_approved,
        n_bad_approved=n_bad_approved,
        approval_rate=safe_divide(n_approved, "sum(n)"),
        approved_default_rate=safe_divide(n_bad_approved, n_approved),
        bad_declined_share=safe_divide(f"sum(bad) - {n_bad_approved}", "sum(bad)"),
    )


def decline_reason_counts(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Count how often each decline reason is cited for applicants in the lowest score band."""
    scorecard, df = prepare_house_scorecard(spark, data_dir, card_path)
    declined_df = df.filter(f"{scorecard.score()} < {literal(DECLINE_CUTOFF)}")
    n_top_reason = "count_if(reason_rank = 1)"
    return aggregate(
        scorecard.reasons(declined_df, [SPLIT_COLUMN]),
        [SPLIT_COLUMN, "feature"],
        n_cited="count(*)",
        n_first=n_top_reason,
        cited_share=f"count(*) / sum({n_top_reason}) {over([SPLIT_COLUMN])}",
        mean_points="avg(points)",
    )


def score_shift_by_feature(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Break down the mean score shift from the train split to the test split by feature."""
    scorecard, df = prepare_house_scorecard(spark, data_dir, card_path, [TRAIN, TEST])
    points_df = project(
        df,
        SPLIT_COLUMN,
        **{name: scorecard.points(name) for name in scorecard.features},
    )
    mean_exprs = {
        name: {
            f"mean_points_{split}": f"avg(IF({SPLIT_COLUMN} = '{split}', {name}, NULL))"
            for split in (TRAIN, TEST)
        }
        for name in scorecard.features
    }
    means_df = profile.aggregate_per_column(points_df, mean_exprs).withColumnRenamed(
        "column_name", "feature"
    )
    return extend(means_df, points_shift="mean_points_test - mean_points_train")


def monthly_score_psi(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Compute each month's score Population Stability Index (PSI) against the train split."""
    scorecard, df = prepare_house_scorecard(
        spark, data_dir, card_path, carry=["applied_at"]
    )
    scored_df = materialize(
        project(
            df,
            SPLIT_COLUMN,
            app_month=year_month("applied_at"),
            score=scorecard.score(),
        )
    )
    dated_df = scored_df.filter("app_month IS NOT NULL")
    drift_df = DriftBaseline.fit(scored_df.filter(IS_TRAIN), ["score"]).measure(
        dated_df, ["app_month"]
    )
    monthly_df = drift_df.join(
        aggregate(dated_df, ["app_month"], mean_score="avg(score)"), "app_month"
    )
    return project(monthly_df, "app_month", "n_rows", "mean_score", "psi", "verdict")


def segment_discrimination(
    spark: SparkSession,
    data_dir: str,
    card_path: str | None = None,
    segment_columns: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute validation AUC and KS per segment, such as contract type, gender or income type."""
    scorecard, df = prepare_house_scorecard(
        spark, data_dir, card_path, LABELLED_SPLITS, carry=segment_columns
    )
    scored_df = materialize(
        project(
            df.filter(IS_VALIDATION), TARGET, *segment_columns, score=scorecard.score()
        )
    )
    segment_exprs = Binning({}, tuple(segment_columns)).labels(
        scored_df, segment_columns
    )
    unpivoted_df = stack(
        scored_df, segment_exprs.values(), "place", "segment", [TARGET, "score"]
    )
    metrics_df = metrics.discrimination(
        unpivoted_df, "score", TARGET, ["place", "segment"], higher_is_riskier=False
    )
    report_df = extend(metrics_df, segment_column=name_at(segment_exprs, "place"))
    return project(
        report_df,
        "segment_column",
        "segment",
        "n_rows",
        "n_bad",
        "mean_score",
        "auc",
        "ks",
    )
