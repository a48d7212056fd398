"""Compare every report expressible in SQL with its DuckDB reference query on edge-case tables."""

import pytest

from oddsmith.plans import (
    applications,
    applications_sql,
    evidence,
    evidence_sql,
    history,
    history_sql,
    house_card,
    house_card_sql,
    intake,
    intake_sql,
    monitoring,
    monitoring_sql,
    screening,
    screening_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_same_rows, assert_scalable, recorded_plans, run_sql

REFERENCE_QUERIES = {
    intake.application_files_load: intake_sql.ACCEPTED_RECORDS,
    intake.application_files_audit: intake_sql.FILE_AUDIT,
    applications.application_features: applications_sql.APPLICATION_FEATURES,
    applications.modelling_table: applications_sql.MODELLING_TABLE,
    applications.class_balance: applications_sql.CLASS_BALANCE,
    applications.describe_features: applications_sql.FEATURE_DESCRIPTIONS,
    applications.stratified_split: applications_sql.STRATIFIED_SPLIT,
    applications.impute_and_scale: applications_sql.IMPUTED_AND_SCALED,
    applications.one_hot_encode: applications_sql.ONE_HOT_SLOTS,
    history.bureau_balance_rollup: history_sql.BUREAU_BALANCE_ROLLUP,
    history.bureau_rollup: history_sql.BUREAU_ROLLUP,
    history.previous_application_rollup: history_sql.PREVIOUS_APPLICATION_ROLLUP,
    history.pos_cash_rollup: history_sql.POS_CASH_ROLLUP,
    history.credit_card_rollup: history_sql.CREDIT_CARD_ROLLUP,
    history.installments_rollup: history_sql.INSTALLMENTS_ROLLUP,
    history.history_features_job: history_sql.HISTORY_FEATURES,
    history.history_features_refresh: history_sql.REFRESHED_HISTORY_FEATURES,
    history.history_missing_share: history_sql.HISTORY_MISSING_SHARE,
    history.history_coverage: history_sql.HISTORY_COVERAGE,
    history.delinquency_roll_rates: history_sql.DELINQUENCY_ROLL_RATES,
    history.key_integrity_audit: history_sql.KEY_INTEGRITY_AUDIT,
    screening.average_rank: screening_sql.AVERAGE_RANK,
    screening.cumulative_class_shares: screening_sql.CUMULATIVE_CLASS_SHARES,
    screening.external_score_metrics: screening_sql.EXTERNAL_SCORE_METRICS,
    screening.monthly_discrimination: screening_sql.MONTHLY_DISCRIMINATION,
    screening.gains_table: screening_sql.GAINS_TABLE,
    screening.feature_discrimination: screening_sql.FEATURE_DISCRIMINATION,
    screening.feature_psi: screening_sql.FEATURE_PSI,
    screening.category_psi: screening_sql.CATEGORY_PSI,
    evidence.quantile_cuts: evidence_sql.QUANTILE_CUTS,
    evidence.feature_bins: evidence_sql.FEATURE_BINS,
    evidence.woe_tables: evidence_sql.WOE_TABLES,
    evidence.woe_monotonicity: evidence_sql.WOE_MONOTONICITY,
    evidence.monotone_binning: evidence_sql.MONOTONE_POOLS,
    evidence.iv_ranking: evidence_sql.IV_RANKING,
    evidence.woe_encode: evidence_sql.WOE_MATRIX,
    evidence.unseen_bin_audit: evidence_sql.UNSEEN_BIN_AUDIT,
    evidence.woe_correlations: evidence_sql.WOE_CORRELATIONS,
    evidence.top_correlated_pairs: evidence_sql.TOP_CORRELATED_PAIRS,
    house_card.scorecard_points: house_card_sql.SCORECARD_POINTS,
    house_card.predict_default: house_card_sql.DEFAULT_PROBABILITIES,
    house_card.score_applicants: house_card_sql.APPLICANT_SCORES,
    house_card.reason_codes: house_card_sql.REASON_CODES,
    house_card.example_per_outcome: house_card_sql.EXAMPLE_PER_OUTCOME,
    monitoring.score_summary: monitoring_sql.SCORE_SUMMARY,
    monitoring.weighted_log_loss: monitoring_sql.WEIGHTED_LOG_LOSS,
    monitoring.score_bands: monitoring_sql.SCORE_BANDS,
    monitoring.cutoff_strategy: monitoring_sql.CUTOFF_STRATEGY,
    monitoring.decline_reason_counts: monitoring_sql.DECLINE_REASON_COUNTS,
    monitoring.score_shift_by_feature: monitoring_sql.SCORE_SHIFT_BY_FEATURE,
    monitoring.monthly_score_psi: monitoring_sql.MONTHLY_SCORE_PSI,
    monitoring.segment_discrimination: monitoring_sql.SEGMENT_DISCRIMINATION,
    upkeep.rescore_after_payments: upkeep_sql.MOVED_AFTER_PAYMENTS,
}


@pytest.mark.parametrize(
    "report", REFERENCE_QUERIES, ids=lambda report: report.__name__
)
def test_report_matches_reference_sql(spark, odd_dir, report):
    with recorded_plans() as plans:
        result = report(spark, odd_dir).toArrow()
    assert_scalable(plans)
    assert "EvalPython" not in "".join(plans)
    assert_same_rows(result, run_sql(odd_dir, REFERENCE_QUERIES[report]))
