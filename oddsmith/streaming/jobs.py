"""Entry points that process the available files in a directory, update a table and stop.

Each job resumes from its checkpoint. Static inputs (a scorecard, history features, bureau records,
a drift baseline) are snapshotted in the table's directory on the first run, so a restart is not
affected by changes to the data directory. For a long-running job, use ``follow`` on the classes
in ``oddsmith.streaming.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import rollups
from oddsmith.operators.drift import DriftBaseline
from oddsmith.operators.scorecard import Scorecard
from oddsmith.operators.split import TRAIN
from oddsmith.plans import portfolio
from oddsmith.plans.house_card import prepare_house_scorecard, get_or_pin_scorecard
from oddsmith.sources.schemas import (
    APPLICANT_ID,
    BUREAU_RECORD_ID,
    EXTERNAL_SCORES,
    APPLICATION_STRING_COLUMNS,
    HISTORY_COLUMNS,
    LABELLED_TABLE,
    TARGET,
    UNLABELLED_TABLE,
)
from oddsmith.sources.storage import join_path, is_complete
from oddsmith.sources.tables import read_table
from oddsmith.streaming import tables
from oddsmith.streaming.keyed_table import RangePartitionedTable
from oddsmith.streaming.live_table import read_parquet_stream

FILES_PER_BATCH = 1000


def stream_installments_rollup(
    spark: SparkSession,
    arrivals_dir: str,
    table_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each applicant's payment features from new payments, including late-arriving ones."""
    source_table = "installments_payments"
    payments = read_parquet_stream(
        spark,
        arrivals_dir,
        source_table,
        HISTORY_COLUMNS[source_table],
        files_per_batch,
    )
    return tables.StreamingPaymentFeatures(spark, table_path).catch_up(payments)


def stream_bureau_delinquency(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    table_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each applicant's bureau delinquency share from new monthly statuses."""
    source_table = "bureau_balance"
    bureau_lookup = RangePartitionedTable(
        spark,
        join_path(table_path, "_bureau"),
        BUREAU_RECORD_ID,
        lambda: read_table(spark, data_dir, "bureau", [BUREAU_RECORD_ID, APPLICANT_ID]),
    )
    statuses = read_parquet_stream(
        spark,
        arrivals_dir,
        source_table,
        HISTORY_COLUMNS[source_table],
        files_per_batch,
    )
    return tables.StreamingBureauDelinquency(spark, table_path, bureau_lookup).catch_up(
        statuses
    )


def stream_category_woe(
    spark: SparkSession,
    arrivals_dir: str,
    table_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the Weight of Evidence of the string columns from new labelled applications."""
    labelled = read_parquet_stream(
        spark,
        arrivals_dir,
        LABELLED_TABLE,
        [TARGET, *APPLICATION_STRING_COLUMNS],
        files_per_batch,
    )
    return tables.StreamingCategoricalWoe(
        spark, table_path, APPLICATION_STRING_COLUMNS
    ).catch_up(labelled)


def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    table_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor incoming applications for monthly drift in the external scores."""
    baseline_path = join_path(table_path, "_baseline")
    if not is_complete(spark, baseline_path):
        labelled = read_table(spark, data_dir, LABELLED_TABLE, EXTERNAL_SCORES)
        DriftBaseline.fit(labelled, EXTERNAL_SCORES).save(spark, baseline_path)
    drift_table = tables.StreamingMonthlyDrift(
        spark, table_path, DriftBaseline.load(spark, baseline_path)
    )
    columns = ["applied_at", *EXTERNAL_SCORES]
    applications = read_parquet_stream(
        spark, arrivals_dir, UNLABELLED_TABLE, columns, files_per_batch
    )
    return drift_table.catch_up(applications).withColumnRenamed("feature", "score_name")


def stream_score_applicants(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    table_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    card_path: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """Score and explain new applications with a saved scorecard (default: the house scorecard)."""
    scorecard = get_or_pin_scorecard(
        spark,
        table_path,
        lambda: (
            Scorecard.load(spark, card_path)
            if card_path
            else prepare_house_scorecard(
                spark, data_dir, splits=[TRAIN], history_path=history_path
            )[0]
        ),
    )

    def build_history_features() -> DataFrame:
        rollup_dfs = portfolio.load_or_build_history(
            spark, data_dir, scorecard.features, history_path
        )
        return rollups.outer_join_rollups(rollup_dfs)

    history = None
    if rollups.get_source_tables(scorecard.features):
        history = RangePartitionedTable(
            spark,
            join_path(table_path, "_history"),
            APPLICANT_ID,
            build_history_features,
        )
    scores_table = tables.StreamingScores(spark, table_path, scorecard, history)
    columns = portfolio.get_required_columns(UNLABELLED_TABLE, scorecard.features)
    return scores_table.catch_up(
        read_parquet_stream(
            spark, arrivals_dir, UNLABELLED_TABLE, columns, files_per_batch
        )
    )
