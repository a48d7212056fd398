"""Pre-deployment checks: coefficient diagnostics, data leakage and champion/challenger testing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.numeric import replace_nan_with_null
from oddsmith.functions.sql import aggregate, extend, literal, project
from oddsmith.operators import profile, rollups
from oddsmith.operators.binning import Binning, CandidateFeatures
from oddsmith.operators.diagnostics import (
    compute_placement_values,
    compute_coefficient_diagnostics,
)
from oddsmith.operators.rollups import HISTORY_AGGREGATIONS, PAYMENT_FEATURES
from oddsmith.operators.salting import add_salt, salted_left_join
from oddsmith.operators.scorecard import Scorecard
from oddsmith.operators.split import TRAIN, VALIDATION
from oddsmith.operators.training import WoeDesignMatrix
from oddsmith.operators.woe import build_woe_table
from oddsmith.plans import portfolio
from oddsmith.plans.history import PAYMENTS_TABLE, read_payments
from oddsmith.plans.models import MAIN_OBJECTIVE, build_design_matrix
from oddsmith.plans.output import JobOutput
from oddsmith.runtime import run_concurrently, materialize, create_small_df
from oddsmith.sources.schemas import APPLICANT_ID, TARGET

DECLINED_SHARE = 0.2

# The z-score an AUC gain must exceed to be significant (95% confidence, two-sided).
_CRITICAL_VALUE = 1.96


def coefficient_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VIF, standard error and a wrong-sign flag for each feature of the full model.

    A positive coefficient deducts points from lower-risk bins, which only collinearity can cause.
    """
    design = build_design_matrix(spark, data_dir, splits=[TRAIN])
    (model,) = design.fit(MAIN_OBJECTIVE)
    stats = compute_coefficient_diagnostics(
        design.fitting_rows, design.inputs, TARGET, model, MAIN_OBJECTIVE
    )
    return create_small_df(
        spark,
        [
            (name, stats[name].vif, coef, stats[name].std_error, coef > 0)
            for name, coef in model.coefficients.items()
        ],
        "feature string, vif double, coef_scaled double, std_error double, wrong_sign boolean",
    )


def payment_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each payment feature's IV comes from rows loaded after the application.

    On the train split, each feature is computed and binned twice: from all rows (``full``) and
    point-in-time, from only the rows available when the applicant applied (``known``).
    """
    train_df = portfolio.materialize_split_features(
        spark, data_dir, ["applied_at"], [TRAIN]
    )
    payments_df = replace_nan_with_null(read_payments(spark, data_dir))
    applied_at_df = project(train_df, APPLICANT_ID, "applied_at", is_train="true")
    joined_df = salted_left_join(
        add_salt(payments_df, *payments_df.columns), applied_at_df, [APPLICANT_ID]
    ).filter("is_train")
    flagged_df = extend(joined_df, is_late="coalesce(loaded_at > applied_at, false)")
    exploded_df = extend(
        flagged_df, is_full="explode(IF(is_late, array(true), array(true, false)))"
    )
    rollup_df = aggregate(
        exploded_df,
        [APPLICANT_ID, "is_full"],
        exposed="max(is_late)",
        **HISTORY_AGGREGATIONS[PAYMENTS_TABLE],
    )
    pivoted_df = aggregate(
        rollup_df,
        [APPLICANT_ID],
        exposed="max(exposed)",
        **{name: f"max({name}) FILTER (WHERE is_full)" for name in PAYMENT_FEATURES},
        **{
            f"known_{name}": f"max({name}) FILTER (WHERE NOT is_full)"
            for name in PAYMENT_FEATURES
        },
    )
    features_df = materialize(rollups.attach(train_df, [pivoted_df]))

    bin_edges = Binning.fit(features_df, CandidateFeatures(PAYMENT_FEATURES)).cuts
    binning = Binning(
        {
            prefix + name: bin_edges[name]
            for name in bin_edges
            for prefix in ("", "known_")
        }
    )
    woe_df = build_woe_table(features_df, TARGET, binning)
    iv_by_feature = dict(aggregate(woe_df, ["feature"], iv="sum(iv_contrib)").collect())
    bin_exprs = binning.labels(features_df, binning.features)
    agg_exprs = {
        name: {
            "n_rows": "count(*)",
            "n_exposed": "count_if(exposed)",
            "n_moved": f"count_if({bin_exprs[name]} != {bin_exprs[f'known_{name}']})",
            "iv_full": f"double({literal(iv_by_feature.get(name))})",
            "iv_known": f"double({literal(iv_by_feature.get(f'known_{name}'))})",
        }
        for name in PAYMENT_FEATURES
    }
    return profile.aggregate_per_column(features_df, agg_exprs).withColumnRenamed(
        "column_name", "feature"
    )


def champion_challenger_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    declined_share: float = DECLINED_SHARE,
) -> DataFrame:
    """Train, save and compare the application-only ``champion`` and the full ``challenger``."""
    output = JobOutput(spark, output_dir)
    train_df = portfolio.materialize_split_features(spark, data_dir, splits=[TRAIN])

    def train_and_save(name: str, candidates: CandidateFeatures, min_iv: float) -> str:
        features_df = project(train_df, TARGET, *candidates.names)
        design = WoeDesignMatrix.prepare(
            features_df, "true", TARGET, candidates, min_iv
        )
        design.card(*design.fit(MAIN_OBJECTIVE)).save(output.path(name))
        return output.path(name)

    paths = run_concurrently(
        spark,
        partial(
            train_and_save,
            "champion",
            portfolio.APPLICATION_CANDIDATES,
            portfolio.APPLICATION_MIN_IV,
        ),
        partial(
            train_and_save,
            "challenger",
            portfolio.ALL_CANDIDATES,
            portfolio.FULL_MIN_IV,
        ),
    )
    return compare_cards(spark, data_dir, *paths, declined_share, output.folder)


def compare_cards(
    spark: SparkSession,
    data_dir: str,
    champion_path: str,
    challenger_path: str,
    declined_share: float = DECLINED_SHARE,
    output_dir: str | None = None,
) -> DataFrame:
    """Test a saved challenger's AUC gain for significance and run a swap set analysis.

    Each scorecard declines its lowest-scoring ``declined_share`` of the validation applicants.
    Swap-ins are declined only by the champion and swap-outs only by the challenger. Both sets are
    written to ``changed_decisions`` with their unclipped scores.
    """
    paths = {"champion": champion_path, "challenger": challenger_path}
    scorecards = {name: Scorecard.load(spark, path) for name, path in paths.items()}
    features = list(
        dict.fromkeys(
            feature
            for scorecard in scorecards.values()
            for feature in scorecard.features
        )
    )
    validation_df = portfolio.load_split_features(
        spark, data_dir, features, [VALIDATION]
    )
    for name, scorecard in scorecards.items():
        validation_df = project(
            scorecard.encode(validation_df),
            *validation_df.columns,
            **{name: scorecard.total_points()},
        )
    scores_df = materialize(project(validation_df, APPLICANT_ID, TARGET, *scorecards))
    count_exprs = {"n_rows": "count(*)", "n_bad": f"count_if({TARGET} = 1)"}
    portfolio.require_both_classes(
        {VALIDATION: aggregate(scores_df, [], **count_exprs).first()}
    )

    pivot_exprs = {}
    for position, name in enumerate(scorecards):
        scorecard_filter = f"FILTER (WHERE place = {position})"
        pivot_exprs[f"{name}_placement"] = f"max(placement) {scorecard_filter}"
        pivot_exprs[f"{name}_declines"] = (
            f"max(share_below) {scorecard_filter} < {literal(float(declined_share))}"
        )
    placements_df = compute_placement_values(
        scores_df, APPLICANT_ID, TARGET, list(scorecards)
    )
    comparison_df = materialize(
        aggregate(placements_df, [APPLICANT_ID, TARGET], **pivot_exprs)
    )
    swap_set_df = comparison_df.filter("champion_declines != challenger_declines")
    JobOutput(spark, output_dir).table(
        "changed_decisions",
        scores_df.join(
            project(swap_set_df, APPLICANT_ID, swapped_in="champion_declines"),
            APPLICANT_ID,
        ),
    )

    gain = "challenger_placement - champion_placement"
    good_filter, bad_filter = (f"FILTER (WHERE {TARGET} = {label})" for label in (0, 1))
    variance = " + ".join(
        f"var_samp({gain}) {clause} / count(*) {clause}"
        for clause in (good_filter, bad_filter)
    )
    swap_in, swap_out = (f"champion_declines {op} challenger_declines" for op in "><")
    return aggregate(
        comparison_df,
        [],
        **count_exprs,
        **{f"auc_{name}": f"avg({name}_placement) {bad_filter}" for name in scorecards},
        auc_gain=f"avg({gain}) {bad_filter}",
        gain_se=f"sqrt({variance})",
        challenger_wins=f"(avg({gain}) {bad_filter} > {_CRITICAL_VALUE} * sqrt({variance})) IS TRUE",
        n_swap_in=f"count_if({swap_in})",
        n_bad_swap_in=f"count_if({swap_in}) {bad_filter}",
        n_swap_out=f"count_if({swap_out})",
        n_bad_swap_out=f"count_if({swap_out}) {bad_filter}",
    )
