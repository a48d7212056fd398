"""Jobs that score applications and explain the scores using the active scorecard.

The scorecard is loaded from ``card_path`` if given, or built from the house model otherwise. The
house model has fixed coefficients; its bins, Weight of Evidence and scaling are fitted on the train
split, using ``settings`` where a job accepts them. A saved scorecard already includes all of these.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.numeric import sigmoid
from oddsmith.functions.sql import extend, project
from oddsmith.operators.logistic import LogisticModel
from oddsmith.operators.scorecard import (
    ScorecardSettings,
    Scorecard,
    get_first_row_per_label,
)
from oddsmith.operators.split import SPLIT_COLUMN, TRAIN
from oddsmith.plans.portfolio import (
    ALL_CANDIDATES,
    ALL_SPLITS,
    IS_TRAIN,
    IS_VALIDATION,
    LABELLED_SPLITS,
    load_split_features,
)
from oddsmith.runtime import materialize
from oddsmith.sources.schemas import APPLICANT_ID, TARGET
from oddsmith.sources.storage import join_path, is_complete

# Predicts the log-odds of default from standardised Weight of Evidence features.
HOUSE_MODEL = LogisticModel(
    intercept=-2.4,
    coefficients={
        "ext_source_2": -0.7,
        "ext_source_3": -0.6,
        "ext_source_1": -0.4,
        "instal_days_late_mean": -0.4,
        "employed_years": -0.35,
        "occupation_type": -0.3,
        "bureau_active_share": -0.25,
        "prev_refused_share": -0.2,
    },
)
HOUSE_FEATURES = tuple(HOUSE_MODEL.coefficients)
HOUSE_CANDIDATES = ALL_CANDIDATES.only(HOUSE_FEATURES)

PINNED_SCORECARD_DIR = "_card"


def prepare_house_scorecard(
    spark: SparkSession,
    data_dir: str,
    card_path: str | None = None,
    splits: Collection[str] = ALL_SPLITS,
    carry: Sequence[str] = (),
    history_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> tuple[Scorecard, DataFrame]:
    """Return the scorecard and the encoded applications in ``splits``, keeping the ``carry`` columns."""
    scorecard = Scorecard.load(spark, card_path) if card_path else None
    columns = list(
        dict.fromkeys([*(scorecard.features if scorecard else HOUSE_FEATURES), *carry])
    )
    features_df = load_split_features(spark, data_dir, columns, splits, history_path)
    if scorecard is None:
        features_df = materialize(features_df)
        encoder = settings.fit_encoder(
            features_df.filter(IS_TRAIN), TARGET, HOUSE_CANDIDATES
        )
        scorecard = Scorecard.of(encoder, HOUSE_MODEL, settings)
    return scorecard, scorecard.encode(features_df)


def get_or_pin_scorecard(
    spark: SparkSession, table_path: str, scorecard_factory: Callable[[], Scorecard]
) -> Scorecard:
    """Return the scorecard pinned in a score table's directory, so all rows use the same one.

    ``scorecard_factory`` is called on the first run only. To change scorecards, create a new table.
    """
    path = join_path(table_path, PINNED_SCORECARD_DIR)
    if not is_complete(spark, path):
        scorecard_factory().save(path)
    return Scorecard.load(spark, path)


def scorecard_points(
    spark: SparkSession,
    data_dir: str,
    card_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Return the points table that a loan officer can use for manual scoring."""
    scorecard, _ = prepare_house_scorecard(
        spark, data_dir, card_path, [TRAIN], settings=settings
    )
    return scorecard.points_table()


def predict_default(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Return the log-odds and probability of default for each application."""
    scorecard, encoded_df = prepare_house_scorecard(spark, data_dir, card_path)
    predictions_df = project(
        encoded_df, SPLIT_COLUMN, APPLICANT_ID, log_odds=scorecard.log_odds()
    )
    return extend(predictions_df, p_default=sigmoid("log_odds"))


def score_applicants(
    spark: SparkSession,
    data_dir: str,
    card_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Return each application's total points and its score, clipped to the range 300 to 850."""
    scorecard, encoded_df = prepare_house_scorecard(
        spark, data_dir, card_path, settings=settings
    )
    scored_df = project(
        encoded_df,
        SPLIT_COLUMN,
        APPLICANT_ID,
        TARGET,
        total_points=scorecard.total_points(),
    )
    return extend(scored_df, score=scorecard.scale.clip("total_points"))


def reason_codes(
    spark: SparkSession,
    data_dir: str,
    card_path: str | None = None,
    settings: ScorecardSettings = ScorecardSettings(),
) -> DataFrame:
    """Return each applicant's three lowest-scoring features, for adverse-action notices."""
    scorecard, encoded_df = prepare_house_scorecard(
        spark, data_dir, card_path, settings=settings
    )
    return scorecard.reasons(encoded_df, [SPLIT_COLUMN, APPLICANT_ID])


def example_per_outcome(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Score and explain the first repaid and the first defaulted applicant in the validation split."""
    scorecard, encoded_df = prepare_house_scorecard(
        spark, data_dir, card_path, LABELLED_SPLITS
    )
    examples_df = get_first_row_per_label(
        encoded_df.filter(IS_VALIDATION), APPLICANT_ID, TARGET
    )
    return scorecard.explain(examples_df, [TARGET, APPLICANT_ID])
