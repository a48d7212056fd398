"""Jobs that train a scorecard from raw tables and score new applications with a saved one."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from oddsmith.functions.sql import (
    array_of,
    extend,
    ident,
    project,
    string_array_literal,
)
from oddsmith.operators import rollups
from oddsmith.operators.scorecard import (
    ScorecardSettings,
    ScoreScale,
    Scorecard,
    get_first_row_per_label,
    summarize_scores,
)
from oddsmith.operators.split import TRAIN
from oddsmith.operators.woe import woe_column
from oddsmith.plans import portfolio
from oddsmith.plans.models import MAIN_OBJECTIVE, build_design_matrix
from oddsmith.plans.output import JobOutput
from oddsmith.runtime import run_concurrently
from oddsmith.sources.schemas import APPLICANT_ID, TARGET, UNLABELLED_TABLE
from oddsmith.sources.storage import write_table

logger = logging.getLogger(__name__)

PROTECTED_FEATURES = ("code_gender", "name_family_status", "age_years")

# Settings for a lender that wants finer bins, a narrower score scale and four reason codes.
FINE_SCORECARD_SETTINGS = ScorecardSettings(20, 1.0, ScoreScale(680.0, 30.0, 25.0), 4)


def scorecard_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Train the full model, scale it to points, then score and explain the validation applicants.

    Writes ``card`` (the points table with factor, offset and base points) and ``scores``.
    """
    output = JobOutput(spark, output_dir)
    resolved_history_path = portfolio.resolve_history_path(
        spark, data_dir, history_path
    )
    design = build_design_matrix(
        spark, data_dir, history_path=resolved_history_path, settings=settings
    )
    scorecard = design.card(*design.fit(MAIN_OBJECTIVE))
    scaling_params = (
        scorecard.base_points,
        scorecard.scale.factor,
        scorecard.scale.offset,
    )
    logger.info("base points %.1f, factor %.2f, offset %.1f", *scaling_params)

    def score_validation_set() -> DataFrame:
        scores = output.table(
            "scores", scorecard.explain(design.held_out_rows, [APPLICANT_ID, TARGET])
        )
        report_scores(scores, output)
        return scores

    return run_concurrently(
        spark, score_validation_set, lambda: scorecard.save(output.path("card"))
    )[0]


def report_scores(scores: DataFrame, output: JobOutput) -> Row:
    """Report the score summary and one example applicant per class, and return the summary."""
    (summary,), examples = run_concurrently(
        scores.sparkSession,
        lambda: output.report("score_summary", summarize_scores(scores, TARGET)),
        lambda: output.report(
            "examples", get_first_row_per_label(scores, APPLICANT_ID, TARGET)
        ),
    )
    if len(examples) < 2:
        raise ValueError("the validation rows lack a class")
    if not summary.direction_ok:
        logger.warning(
            "direction check failed: score and default correlate at %s",
            summary.point_biserial,
        )
    return summary


def score_with_card(
    spark: SparkSession,
    data_dir: str,
    card_path: str,
    output_path: str,
    history_path: str | None = None,
) -> DataFrame:
    """Score and explain the unlabelled applications with a saved scorecard, and write the result.

    Nothing is fitted and no labels are read. Only the columns and tables that the scorecard needs
    are loaded, and the job fails if any is missing.
    """
    scorecard = Scorecard.load(spark, card_path)
    df = portfolio.load_table_features(
        spark, data_dir, UNLABELLED_TABLE, scorecard.features, history_path
    )
    scores = scorecard.explain(
        scorecard.encode(df), [APPLICANT_ID], n_unseen=scorecard.n_unseen()
    )
    return write_table(scores, output_path)


def explain_applicant(
    spark: SparkSession,
    data_dir: str,
    card_path: str,
    applicant: int | str,
    table: str = UNLABELLED_TABLE,
    history_path: str | None = None,
) -> DataFrame:
    """Return one applicant's score with every feature's bin and points, most adverse first."""
    scorecard = Scorecard.load(spark, card_path)
    df = portfolio.load_table_features(
        spark, data_dir, table, scorecard.features, history_path
    )
    applicant_df = scorecard.encode(df.filter(f"{APPLICANT_ID} = {int(applicant)}"))
    return scorecard.reasons(
        extend(applicant_df, score=scorecard.score()),
        [APPLICANT_ID, "score"],
        len(scorecard.features),
    )


def score_new_applicants_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Train and save the ``card``, then score the unlabelled applications with the saved copy."""
    output = JobOutput(spark, output_dir)
    resolved_history_path = _save_scorecard(
        spark, data_dir, output, history_path, settings
    )
    return score_with_card(
        spark,
        data_dir,
        output.path("card"),
        output.path("scores"),
        resolved_history_path,
    )


def custom_scorecard_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Train and save a ``card`` with custom settings, and write ``reasons`` for new applicants.

    Each row has an applicant's score and one of their most adverse features, with its WoE and
    points, all computed from the saved scorecard.
    """
    output = JobOutput(spark, output_dir)
    resolved_history_path = _save_scorecard(
        spark, data_dir, output, history_path, settings
    )
    scorecard = Scorecard.load(spark, output.path("card"))
    encoded = scorecard.encode(
        portfolio.load_table_features(
            spark, data_dir, UNLABELLED_TABLE, scorecard.features, resolved_history_path
        )
    )
    woe_array = array_of(ident(woe_column(name)) for name in scorecard.features)
    scored = extend(encoded, score=scorecard.score(), evidence=woe_array)
    reasons = scorecard.reasons(scored, [APPLICANT_ID, "score", "evidence"])
    feature_woe = f"element_at(evidence, int(array_position({string_array_literal(scorecard.features)}, feature)))"
    columns = [APPLICANT_ID, "reason_rank", "score", "feature"]
    return output.table(
        "reasons",
        project(reasons, *columns, woe=f"coalesce({feature_woe}, 0D)", points="points"),
    )


def lender_scorecard_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``custom_scorecard_job`` with ``FINE_SCORECARD_SETTINGS``.

    Uses 20 bins, 680 points at odds of 30, 25 points to double the odds (PDO) and 4 reason codes.
    """
    return custom_scorecard_job(
        spark, data_dir, output_dir, settings=FINE_SCORECARD_SETTINGS
    )


def _save_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput,
    history_path: str | None,
    settings: ScorecardSettings,
) -> str:
    """Train and save a scorecard, and return the history features path for reuse in scoring."""
    if history_path in (None, portfolio.RAW_HISTORY):
        output.table(
            "history",
            rollups.outer_join_rollups(
                portfolio.build_history_rollups(spark, data_dir)
            ),
        )
        history_path = output.path("history")
    design = build_design_matrix(
        spark, data_dir, splits=[TRAIN], history_path=history_path, settings=settings
    )
    design.card(*design.fit(MAIN_OBJECTIVE)).save(output.path("card"))
    return history_path


def scorecard_without_protected(
    spark: SparkSession,
    data_dir: str,
    excluded: Sequence[str] = PROTECTED_FEATURES,
    output_dir: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Score the validation set with the full scorecard and one refitted without ``excluded``.

    Features are binned and selected independently, so both scorecards can share the encoding. The
    refitted one is saved as ``restricted_card``.
    """
    allowed_features = portfolio.ALL_CANDIDATES.without(excluded).names
    design = build_design_matrix(spark, data_dir, settings=settings)
    restricted_objective = replace(
        MAIN_OBJECTIVE,
        inputs=[name for name in design.kept if name in allowed_features],
    )
    full_scorecard, restricted_scorecard = map(
        design.card, design.fit(MAIN_OBJECTIVE, restricted_objective)
    )
    restricted_scorecard.save(JobOutput(spark, output_dir).path("restricted_card"))
    return project(
        design.held_out_rows,
        APPLICANT_ID,
        TARGET,
        score_full=full_scorecard.score(),
        score_restricted=restricted_scorecard.score(),
    )
