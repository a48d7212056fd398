"""Maintenance jobs for the production scorecard: calibration, rescoring and retraining."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.numeric import sigmoid
from oddsmith.functions.sql import (
    aggregate,
    extend,
    literal,
    project,
    timestamp_literal,
)
from oddsmith.operators import rollups
from oddsmith.operators.binning import Binning
from oddsmith.operators.calibration import intercept_shift, shifted_probability
from oddsmith.operators.logistic import fit_logistic
from oddsmith.operators.refresh import LOAD_CHECKSUM, loaded_before
from oddsmith.operators.scorecard import Scorecard
from oddsmith.operators.split import SPLIT_COLUMN, TRAIN
from oddsmith.operators.woe import WoeEncoder, woe_column
from oddsmith.plans.history import LOAD_DATES, read_payments
from oddsmith.plans.house_card import (
    HOUSE_CANDIDATES,
    HOUSE_FEATURES,
    prepare_house_scorecard,
    get_or_pin_scorecard,
)
from oddsmith.plans.portfolio import (
    ALL_SPLITS,
    IS_TRAIN,
    IS_VALIDATION,
    LABELLED_SPLITS,
    materialize_split_features,
)
from oddsmith.runtime import run_concurrently, materialize, make_scratch_path
from oddsmith.sources.merge_table import MergeTable
from oddsmith.sources.schemas import APPLICANT_ID, TARGET

_PAYMENT_FEATURE = "instal_days_late_mean"


def calibrate_base_odds(
    spark: SparkSession, data_dir: str, card_path: str | None = None
) -> DataFrame:
    """Compute the intercept shift matching the observed default rate and the odds at score 600."""
    scorecard, encoded_df = prepare_house_scorecard(
        spark, data_dir, card_path, LABELLED_SPLITS
    )
    predictions_df = materialize(
        project(encoded_df, SPLIT_COLUMN, TARGET, log_odds=scorecard.log_odds())
    )
    shift = intercept_shift(predictions_df.filter(IS_TRAIN), "log_odds", TARGET)
    shift_sql = f"double({literal(shift)})"
    return aggregate(
        predictions_df,
        [],
        default_rate=f"avg({TARGET}) FILTER (WHERE {IS_TRAIN})",
        mean_p_before=f"avg({sigmoid('log_odds')}) FILTER (WHERE {IS_TRAIN})",
        intercept_shift=shift_sql,
        points_shift=f"{literal(-scorecard.scale.factor)} * {shift_sql}",
        odds_at_600=f"{literal(scorecard.scale.base_odds)} * exp(-{shift_sql})",
        val_default_rate=f"avg({TARGET}) FILTER (WHERE {IS_VALIDATION})",
        val_mean_p_after=(
            f"avg({shifted_probability('log_odds', shift)}) FILTER (WHERE {IS_VALIDATION})"
        ),
    )


def rescore_after_payments(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    load_date: str = LOAD_DATES[0],
    card_path: str | None = None,
) -> DataFrame:
    """Update stored scores with newly loaded payments and return applicants whose bin changed.

    The first run pins the current scorecard and stores all scores as of ``load_date``. If the
    payments checksum differs from the last batch's, new and changed scores are upserted. Otherwise
    the table is left unchanged and the last batch's bin changes are returned again.
    """
    table = MergeTable(
        spark, table_path or make_scratch_path(spark, "scores"), latest_scores
    )
    scorecard = get_or_pin_scorecard(
        spark,
        table.path,
        lambda: prepare_house_scorecard(spark, data_dir, card_path, [TRAIN])[0],
    )
    if _PAYMENT_FEATURE not in scorecard.features:
        raise ValueError(f"the card does not use {_PAYMENT_FEATURE}")
    key_columns = [SPLIT_COLUMN, APPLICANT_ID]
    payments_df = read_payments(spark, data_dir)
    non_payment_features = [
        name for name in scorecard.features if name not in rollups.PAYMENT_FEATURES
    ]
    get_applications = cache(
        lambda: materialize_split_features(
            spark, data_dir, non_payment_features, ALL_SPLITS
        )
    )

    def compute_scores(loaded_payments_df: DataFrame) -> DataFrame:
        encoded_df = scorecard.encode(
            rollups.attach(
                get_applications(),
                [rollups.aggregate_payment_totals(loaded_payments_df)],
            )
        )
        (payment_bin,) = scorecard.encoder.binning.labels(
            encoded_df, [_PAYMENT_FEATURE]
        ).values()
        batch_index = str(len(table.batches()))
        return project(
            encoded_df,
            *key_columns,
            bin=payment_bin,
            score=scorecard.score(),
            turn=batch_index,
        )

    if not table.batches():
        initial_df = compute_scores(payments_df.filter(loaded_before(load_date)))
        table.replace(
            "start",
            extend(initial_df, old_bin="string(NULL)", old_score="double(NULL)"),
        )
    (checksum,) = aggregate(payments_df, [], census=LOAD_CHECKSUM).first()
    if not table.batches()[-1].endswith(f"_{checksum}"):
        stored_df = project(
            table.read(), *key_columns, old_bin="bin", old_score="score"
        )
        joined_df = compute_scores(payments_df).join(stored_df, key_columns, "left")
        changed_df = joined_df.filter("NOT (bin <=> old_bin AND score <=> old_score)")
        table.merge(f"{len(table.batches())}_{checksum}", changed_df)
    *previous_batches, last_batch = table.batches()
    bin_changes_df = table.written_by(last_batch).filter(
        f"turn = {len(previous_batches)} AND bin != old_bin"
    )
    return project(
        bin_changes_df,
        *key_columns,
        "old_bin",
        new_bin="bin",
        old_score="old_score",
        new_score="score",
    )


def latest_scores(versions: DataFrame) -> DataFrame:
    """Return the latest stored score for each application."""
    latest_sql = "max_by(struct(bin, score, turn, old_bin, old_score), turn)"
    latest_df = aggregate(versions, [SPLIT_COLUMN, APPLICANT_ID], latest=latest_sql)
    return latest_df.selectExpr(SPLIT_COLUMN, APPLICANT_ID, "latest.*")


def retrain_point_shift(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2024-01-01"
) -> DataFrame:
    """Compare points per bin between scorecards fitted on pre-cutoff and on all training data."""
    train_df = materialize_split_features(
        spark, data_dir, [*HOUSE_FEATURES, "applied_at"], [TRAIN]
    )
    binning = Binning.fit(train_df, HOUSE_CANDIDATES)

    def fit_bin_points(df: DataFrame, version: str) -> DataFrame:
        encoder = WoeEncoder.fit_bins(df, TARGET, binning)
        inputs = {name: encoder.scaled(name) for name in HOUSE_FEATURES}
        encoded_df = project(
            encoder.encode(df, HOUSE_FEATURES), TARGET, *map(woe_column, inputs)
        )
        scorecard = Scorecard.of(
            encoder, *fit_logistic(materialize(encoded_df), inputs, TARGET)
        )
        columns = {f"n_{version}": "n_rows", f"{version}_points": "points"}
        return project(scorecard.bins(), "feature", "bin", **columns)

    pre_cutoff_df = train_df.filter(f"applied_at < {timestamp_literal(cutoff_date)}")
    old_df, new_df = run_concurrently(
        spark,
        lambda: fit_bin_points(pre_cutoff_df, "old"),
        lambda: fit_bin_points(train_df, "new"),
    )
    joined_df = new_df.join(old_df, ["feature", "bin"], "left").fillna(
        0, ["n_old", "old_points"]
    )
    columns = ["feature", "bin", "n_old", "n_new", "old_points", "new_points"]
    return project(joined_df, *columns, points_shift="new_points - old_points")
