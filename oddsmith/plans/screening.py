"""Univariate screening of external scores and features, and drift of application features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.numeric import year_month, present
from oddsmith.functions.sql import extend, name_at, project, stack
from oddsmith.operators import metrics, ordering
from oddsmith.operators.drift import DriftBaseline, compute_category_drift
from oddsmith.plans import portfolio
from oddsmith.runtime import materialize
from oddsmith.sources.schemas import (
    APPLICANT_ID,
    EXTERNAL_SCORES,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    LABELLED_TABLE,
    TARGET,
    UNLABELLED_TABLE,
)
from oddsmith.sources.tables import read_table, read_tables


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labelled applicants by each external score, giving ties their average rank."""
    applications_df = read_table(
        spark, data_dir, LABELLED_TABLE, [APPLICANT_ID, *EXTERNAL_SCORES]
    )
    ranked_df = ordering.average_rank(applications_df, EXTERNAL_SCORES, APPLICANT_ID)
    return ranked_df.withColumnsRenamed({"feature": "score_name", "value": "score"})


def cumulative_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class CDFs used for ROC and KS at every distinct external score value."""
    cdf_df = metrics.compute_class_cdfs(
        _load_external_scores(spark, data_dir), "score", TARGET, ["place"]
    )
    return _select_with_score_name(cdf_df, *cdf_df.columns[1:])


def external_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, Gini, KS and correlation with default for each external score."""
    scores_df = _load_external_scores(spark, data_dir)
    metrics_df = metrics.discrimination(
        scores_df, "score", TARGET, ["place"], higher_is_riskier=False
    )
    filled_df = _fill_missing_positions(metrics_df, len(EXTERNAL_SCORES))
    return _select_with_score_name(
        filled_df, "n_rows", "n_bad", "auc", "gini", "ks", "point_biserial"
    )


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each external score's AUC and KS to within 0.0015 using single-pass sketches."""
    metrics_df = metrics.approx_discrimination(
        _load_external_scores(spark, data_dir),
        "score",
        TARGET,
        ["place"],
        higher_is_riskier=False,
    )
    filled_df = _fill_missing_positions(metrics_df, len(EXTERNAL_SCORES))
    return _select_with_score_name(filled_df, "n_rows", "n_bad", "auc", "gini", "ks")


def monthly_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and KS for each external score by application month."""
    scores_df = _load_external_scores(spark, data_dir, [TARGET, "applied_at"])
    dated_df = extend(
        scores_df.filter("applied_at IS NOT NULL"),
        month="trunc(date(applied_at), 'month')",
    )
    metrics_df = metrics.discrimination(
        dated_df, "score", TARGET, ["place", "month"], higher_is_riskier=False
    )
    report_df = extend(metrics_df, app_month=year_month("month"))
    return _select_with_score_name(
        report_df, "app_month", "n_rows", "n_bad", "mean_score", "auc", "ks"
    )


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, lift and capture rate per external score decile, riskiest first."""
    gains_df = metrics.compute_gains_table(
        _load_external_scores(spark, data_dir), "score", TARGET, ["place"]
    )
    return _select_with_score_name(gains_df, *gains_df.columns[1:]).withColumnRenamed(
        "tile", "decile"
    )


def feature_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact univariate AUC and KS for each numeric candidate feature.

    An AUC below 0.5 means that higher values indicate lower risk.
    """
    features = portfolio.NUMERIC_CANDIDATES.names
    features_df = materialize(
        portfolio.load_table_features(spark, data_dir, LABELLED_TABLE, features)
    )
    unpivoted_df = stack(
        features_df, (f"double({name})" for name in features), "place", "x", [TARGET]
    )
    metrics_df = _fill_missing_positions(
        metrics.discrimination(unpivoted_df, "x", TARGET, ["place"]), len(features)
    )
    report_df = extend(metrics_df, feature=name_at(features, "place"))
    return project(report_df, "feature", "n_rows", "n_bad", "auc", "ks")


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI and bin counts per numeric column from labelled to unlabelled applications."""
    tables = read_tables(
        spark,
        data_dir,
        dict.fromkeys([LABELLED_TABLE, UNLABELLED_TABLE], APPLICATION_NUMERIC_COLUMNS),
    )
    drift_df = DriftBaseline.fit(
        tables[LABELLED_TABLE], APPLICATION_NUMERIC_COLUMNS
    ).measure(tables[UNLABELLED_TABLE])
    bins_df = drift_df.selectExpr(
        "*", "posexplode_outer(expected) AS (bin_no, n_expected)"
    )
    bin_counts_df = extend(bins_df, n_actual="get(actual, bin_no)")
    return project(
        bin_counts_df, "feature", "bin_no", "n_expected", "n_actual", "psi", "verdict"
    )


def category_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per string column from labelled to unlabelled applications."""
    tables = read_tables(
        spark,
        data_dir,
        dict.fromkeys([LABELLED_TABLE, UNLABELLED_TABLE], APPLICATION_STRING_COLUMNS),
    )
    return compute_category_drift(
        tables[LABELLED_TABLE], tables[UNLABELLED_TABLE], APPLICATION_STRING_COLUMNS
    )


def _load_external_scores(
    spark: SparkSession, data_dir: str, passthrough_columns: Sequence[str] = (TARGET,)
) -> DataFrame:
    """Unpivot the external scores to one row per labelled application and non-missing score."""
    applications_df = read_table(
        spark, data_dir, LABELLED_TABLE, [*passthrough_columns, *EXTERNAL_SCORES]
    )
    scores_df = stack(
        applications_df,
        map(present, EXTERNAL_SCORES),
        "place",
        "score",
        passthrough_columns,
    )
    return scores_df.filter("score IS NOT NULL")


def _select_with_score_name(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(f"{name_at(EXTERNAL_SCORES, 'place')} AS score_name", *columns)


def _fill_missing_positions(metrics_df: DataFrame, n_positions: int) -> DataFrame:
    """Add a zero-count row for each input column that had no values."""
    positions_df = project(
        metrics_df.sparkSession.range(n_positions, numPartitions=1), place="int(id)"
    )
    joined_df = positions_df.join(metrics_df, "place", "left")
    return extend(joined_df, n_rows="coalesce(n_rows, 0)", n_bad="coalesce(n_bad, 0)")
