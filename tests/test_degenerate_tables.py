"""Tests for reports on data with no history, new applications or defaults and an all-null score."""

import pytest

from oddsmith.plans import (
    applications,
    history,
    monitoring,
    screening,
    upkeep,
    validation,
)
from tests.odd_tables import copy_tables
from tests.support import assert_same_rows, run_sql
from tests.test_results_against_sql import REFERENCE_QUERIES

REPORTS = [
    applications.describe_features,
    history.history_missing_share,
    history.key_integrity_audit,
    screening.external_score_metrics,
    screening.gains_table,
    screening.category_psi,
    monitoring.cutoff_strategy,
    monitoring.score_shift_by_feature,
    monitoring.weighted_log_loss,
]


@pytest.fixture(scope="module")
def bare_dir(tiny_dir, tmp_path_factory):
    def make_degenerate(table, columns):
        if table == "application_train":
            n_rows = len(columns["target"])
            columns.update(target=[0] * n_rows, ext_source_1=[None] * n_rows)
        else:
            columns.update(dict.fromkeys(columns, []))

    return copy_tables(tiny_dir, tmp_path_factory.mktemp("bare"), make_degenerate)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, bare_dir, report):
    assert_same_rows(
        report(spark, bare_dir), run_sql(bare_dir, REFERENCE_QUERIES[report])
    )


def test_metrics_are_null_when_no_model_can_be_fitted(spark, bare_dir):
    assert upkeep.calibrate_base_odds(spark, bare_dir).first().odds_at_600 is None
    lifts = validation.history_source_lift(spark, bare_dir).collect()
    assert [row.val_auc for row in lifts] == [None] * 7
    folds = validation.cross_validation(spark, bare_dir, n_folds=2).collect()
    assert [(fold.n_rows > 0, fold.n_bad, fold.auc) for fold in folds] == [
        (True, 0, None)
    ] * 2
