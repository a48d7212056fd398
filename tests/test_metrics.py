"""Tests for ranks, AUC, KS, log loss and PSI against hand-computed and brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from oddsmith.operators import metrics, ordering
from oddsmith.operators.drift import DriftBaseline
from oddsmith.plans import screening, screening_sql
from oddsmith.runtime import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, recorded_plans, run_sql

TIED_SCORES = [0.1, 0.4, 0.4, 0.4, 0.8, 0.9]
TIED_LABELS = [0, 0, 1, 0, 1, 1]


def create_scores_df(spark, scores, labels=None):
    labels = [0] * len(scores) if labels is None else labels
    return create_small_df(
        spark, zip(range(len(scores)), scores, labels), "id long, x double, y int"
    )


def sample(kind, size=5000):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, size)
    scores = rng.normal(size=size) + 0.8 * labels
    extremes = rng.choice([-math.inf, math.inf, 0.0, -0.0], size)
    return (
        labels,
        {
            "two decimals": scores.round(2),
            "narrow range": 1e9 + scores * 1e-4,
            "heavy ties at the extremes": np.where(
                rng.random(size) < 0.6, extremes, scores
            ),
        }[kind],
    )


SCORE_DISTRIBUTIONS = ["two decimals", "narrow range", "heavy ties at the extremes"]


def test_tied_scores_share_one_threshold(spark):
    df = create_scores_df(
        spark, [*TIED_SCORES, None, math.nan, 0.5], [*TIED_LABELS, 1, 0, None]
    )
    result = metrics.discrimination(df, "x", "y").first()
    assert (result.n_rows, result.n_bad) == (6, 3)
    assert (result.auc, result.gini, result.ks) == approx((8 / 9, 7 / 9, 2 / 3))
    inverted = metrics.discrimination(df, "x", "y", higher_is_riskier=False).first()
    assert inverted.auc == approx(1 / 9)


@pytest.mark.parametrize(
    "measure", [metrics.discrimination, metrics.approx_discrimination]
)
@pytest.mark.parametrize(
    ("scores", "labels", "auc_and_ks"),
    [
        ([], [], (None, None)),
        ([1.0, 2.0], [1, 1], (None, None)),
        ([3.0] * 3, [0, 1, 0], (0.5, 0)),
    ],
    ids=["no rows", "one class", "constant"],
)
def test_degenerate_samples(spark, measure, scores, labels, auc_and_ks):
    result = measure(create_scores_df(spark, scores, labels), "x", "y").first()
    assert (result.n_rows, result.auc, result.ks) == (len(scores), *auc_and_ks)


@pytest.mark.parametrize("kind", SCORE_DISTRIBUTIONS)
def test_auc_and_ks_match_brute_force(spark, kind):
    labels, scores = sample(kind)
    df = create_scores_df(spark, scores, labels).repartition(5)
    expected = (
        brute_force.pairwise_auc(scores, labels),
        brute_force.ks_distance(scores, labels),
    )
    tolerances = {metrics.discrimination: 1e-12, metrics.approx_discrimination: 0.0015}
    for metric_fn, tolerance in tolerances.items():
        result = metric_fn(df, "x", "y").first()
        assert (result.n_rows, result.n_bad) == (len(labels), labels.sum())
        assert (result.auc, result.ks) == approx(expected, abs=tolerance)


def test_approx_external_score_metrics_are_within_tolerance(spark, odd_dir):
    exact = run_sql(odd_dir, screening_sql.EXTERNAL_SCORE_METRICS).drop(
        ["gini", "point_biserial"]
    )
    assert_same_rows(
        screening.approx_auc_ks(spark, odd_dir).drop("gini"), exact, tolerance=0.001
    )


@pytest.mark.parametrize("kind", SCORE_DISTRIBUTIONS)
def test_ranks_match_pandas(spark, kind):
    _, scores = sample(kind)
    ranked_pdf = (
        ordering.average_rank(create_scores_df(spark, scores), ["x"], "id")
        .toPandas()
        .sort_values("id")
    )
    values = pd.Series(scores)
    assert list(ranked_pdf.avg_rank) == list(values.rank())
    assert list(ranked_pdf.n_tied) == list(values.groupby(values).transform("size"))


def test_distinct_scores_are_distributed_across_buckets(spark):
    df = spark.range(200_000).selectExpr("IF(id < 70000, 0D, 1e9D + id / 1e6D) AS x")
    bucket_counts_df = (
        ordering.bucket_by_quantiles(df, "x")
        .distinct()
        .groupBy(ordering.BUCKET_COLUMN)
        .count()
    )
    assert max(row["count"] for row in bucket_counts_df.collect()) < 200_000 / 16


def test_score_window_is_partitioned_by_bucket(spark):
    cdf_df = metrics.compute_class_cdfs(
        create_scores_df(spark, TIED_SCORES, TIED_LABELS), "x", "y"
    )
    windows = [
        line for line in get_physical_plan(cdf_df).splitlines() if "Window [" in line
    ]
    (score_window,) = (window for window in windows if "score#" in window)
    assert f"windowspecdefinition({ordering.BUCKET_COLUMN}" in score_window


def test_metrics_scan_input_once(spark, tmp_path):
    create_scores_df(spark, TIED_SCORES, TIED_LABELS).write.parquet(
        str(tmp_path / "scores")
    )
    df = spark.read.parquet(str(tmp_path / "scores"))
    for metric_fn in (metrics.discrimination, metrics.approx_discrimination):
        with recorded_plans() as plans:
            metric_fn(df, "x", "y").collect()
        assert "".join(plans).count("FileScan") == 1 and "Coalesce" not in "".join(
            plans
        )


def test_null_grouping_key_forms_its_own_group(spark):
    df = create_scores_df(spark, TIED_SCORES, TIED_LABELS).selectExpr(
        "*", "explode(array('a', NULL)) AS g"
    )
    results = metrics.discrimination(df, "x", "y", by=["g"]).collect()
    assert {row.g: row.auc for row in results} == approx({"a": 8 / 9, None: 8 / 9})


def test_log_loss_is_log_two_for_uniform_predictions(spark):
    df = create_scores_df(spark, [0.5] * 8, [1, 1] + [0] * 6)
    losses = metrics.compute_log_losses(df, "x", "y", penalty=4.0).first()
    assert tuple(losses) == approx(
        (8, math.log(2), math.log(2), 0.5, math.log(2) + 0.5)
    )


def test_psi_assigns_boundary_values_to_upper_bin_and_includes_empty_bins(spark):
    baseline = DriftBaseline.fit(
        create_scores_df(spark, [1, 2, 3, 4, 5]), ["x"], n_bins=4
    )
    drift = baseline.measure(
        create_scores_df(spark, [4, 4, 5, math.inf, math.nan])
    ).first()
    assert (drift.expected, drift.actual) == ([1, 1, 1, 2], [0, 0, 0, 4])
    assert (drift.psi, drift.verdict) == (approx(5.108036), "review")


@pytest.mark.parametrize(
    ("shift", "verdict"), [(0.0, "stable"), (0.45, "moderate"), (1.5, "review")]
)
def test_psi_increases_with_distribution_shift(spark, shift, verdict):
    _, scores = sample("two decimals")
    baseline = DriftBaseline.fit(create_scores_df(spark, scores), ["x"])
    drift = baseline.measure(create_scores_df(spark, scores + shift)).first()
    assert drift.psi == approx(
        brute_force.population_stability_index(scores, scores + shift)
    )
    assert drift.verdict == verdict


def test_all_null_baseline_returns_no_drift_rows(spark):
    baseline = DriftBaseline.fit(create_scores_df(spark, [None]), ["x"])
    assert baseline.measure(create_scores_df(spark, [1.0])).collect() == []
