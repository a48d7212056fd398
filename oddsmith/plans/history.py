"""Loan history jobs: per-applicant features, incremental refresh and data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import aggregate, extend, literal, project
from oddsmith.operators import profile, rollups
from oddsmith.operators.integrity import audit_foreign_keys
from oddsmith.operators.refresh import IncrementalHistory
from oddsmith.operators.roll_rates import roll_rates
from oddsmith.operators.rollups import (
    HISTORY_FEATURES,
    HISTORY_AGGREGATIONS,
    PAYMENT_FEATURES,
)
from oddsmith.plans.output import JobOutput
from oddsmith.plans.portfolio import build_history_rollups
from oddsmith.runtime import make_scratch_path
from oddsmith.sources.schemas import (
    APPLICANT_ID,
    BUREAU_RECORD_ID,
    HISTORY_COLUMNS,
    LABELLED_TABLE,
    LOAN_ID,
    TABLE_SCHEMAS,
    TARGET,
    UNLABELLED_TABLE,
)
from oddsmith.sources.storage import write_table
from oddsmith.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)

PAYMENTS_TABLE = "installments_payments"

# Start date of each incremental batch of payments.
LOAD_DATES = ("2024-07-01", "2025-01-01")

_FOREIGN_KEYS = {
    "bureau": [APPLICANT_ID],
    "bureau_balance": [BUREAU_RECORD_ID],
    "previous_application": [APPLICANT_ID],
    "pos_cash_balance": [APPLICANT_ID, LOAN_ID],
    "credit_card_balance": [APPLICANT_ID, LOAN_ID],
    PAYMENTS_TABLE: [APPLICANT_ID, LOAN_ID],
}
_PRIMARY_KEYS = {"bureau": BUREAU_RECORD_ID, "previous_application": LOAN_ID}


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months of history and an ever-delinquent flag for each bureau record."""
    balance_df = read_table(
        spark, data_dir, "bureau_balance", HISTORY_COLUMNS["bureau_balance"]
    )
    return rollups.aggregate_by_bureau_record(balance_df)


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits with other lenders per applicant, with delinquency from monthly statuses."""
    return _build_table_rollup(spark, data_dir, "bureau")


def previous_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous application counts, decisions and amounts per applicant."""
    return _build_table_rollup(spark, data_dir, "previous_application")


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate days past due and terms of point-of-sale and cash loans per applicant."""
    return _build_table_rollup(spark, data_dir, "pos_cash_balance")


def credit_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card balances, utilisation and days past due per applicant."""
    return _build_table_rollup(spark, data_dir, "credit_card_balance")


def installments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instalment payment delays and shortfalls per applicant."""
    return _build_table_rollup(spark, data_dir, PAYMENTS_TABLE)


def _build_table_rollup(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    (rollup_df,) = build_history_rollups(spark, data_dir, HISTORY_AGGREGATIONS[table])
    return rollup_df


def history_features_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Write the 28 history features for applicants with any history; report shape and missing values.

    When written to ``history_features.parquet`` in the data directory, the table is used by
    ``full_woe_job``, ``scorecard_job`` and ``model_study_job``.
    """
    path = output_path or make_scratch_path(spark, "history-features")
    features_df = write_table(
        rollups.outer_join_rollups(build_history_rollups(spark, data_dir)), path
    )
    column_stats = JobOutput(spark, report_dir).report(
        "missing_share", profile.profile_missing_values(features_df)
    )
    logger.info(
        "stored %d rows and %d columns at %s",
        column_stats[0].n_rows,
        len(column_stats),
        path,
    )
    return features_df


def history_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing rate of each history feature among applicants with any history."""
    return profile.profile_missing_values(
        rollups.outer_join_rollups(build_history_rollups(spark, data_dir))
    )


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment columns needed for features, plus the ``loaded_at`` timestamp."""
    return read_table(
        spark, data_dir, PAYMENTS_TABLE, [*HISTORY_COLUMNS[PAYMENTS_TABLE], "loaded_at"]
    )


def history_features_refresh(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    load_dates: Sequence[str] = LOAD_DATES,
) -> DataFrame:
    """Incrementally refresh stored history features with payments loaded since the last run.

    The first run writes the features as of the first load date. Each date starts a batch of
    payments, and the last batch is open-ended. Later runs checksum the payments in one scan and
    recompute only the batches with inserted, deleted or updated rows, so late-arriving payments
    are included regardless of ``loaded_at``. Add a date periodically to keep the last batch small.
    ``last_batch`` is each applicant's latest batch. The other history tables are not checked for
    changes: they are read only when the first batch is written or recomputed.
    """
    history = IncrementalHistory(
        spark, table_path or make_scratch_path(spark, "history-features")
    )
    non_payment_features = set(HISTORY_FEATURES) - set(PAYMENT_FEATURES)
    payments_df = read_payments(spark, data_dir)
    history.update(
        payments_df,
        load_dates,
        lambda: build_history_rollups(spark, data_dir, non_payment_features),
    )
    return project(history.read(), APPLICANT_ID, *HISTORY_FEATURES, "last_batch")


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicant counts and default rates for each combination of available history sources."""
    flag_names = {
        "bureau": "has_bureau",
        "previous_application": "has_previous",
        "pos_cash_balance": "has_pos_cash",
        "credit_card_balance": "has_credit_card",
        PAYMENTS_TABLE: "has_installments",
    }
    columns = {LABELLED_TABLE: [APPLICANT_ID, TARGET]} | dict.fromkeys(
        [UNLABELLED_TABLE, *flag_names], [APPLICANT_ID]
    )
    tables = read_tables(spark, data_dir, columns)
    source_bit_dfs = (
        project(tables[table], APPLICANT_ID, bit=str(1 << i))
        for i, table in enumerate(flag_names)
    )
    bitmask_df = aggregate(
        reduce(DataFrame.unionByName, source_bit_dfs),
        [APPLICANT_ID],
        bits="bit_or(bit)",
    )
    labelled_df, unlabelled_df = (
        extend(tables[x], source_table=literal(x))
        for x in (LABELLED_TABLE, UNLABELLED_TABLE)
    )
    applications_df = labelled_df.unionByName(unlabelled_df, allowMissingColumns=True)
    flag_exprs = {
        name: f"getbit(coalesce(bits, 0), {i}) = 1"
        for i, name in enumerate(flag_names.values())
    }
    return aggregate(
        extend(applications_df.join(bitmask_df, APPLICANT_ID, "left"), **flag_exprs),
        ["source_table", *flag_exprs],
        n_applicants="count(*)",
        n_bad=f"sum({TARGET})",
        default_rate=f"avg({TARGET})",
    )


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates between 0 to 5 months past due for bureau records, loans and cards."""
    status_level_expr = (
        f"IF(status IS NULL, NULL, IF({rollups.IS_DELINQUENT}, int(status), 0))"
    )
    dpd_level_expr = (
        "IF(sk_dpd IS NULL, NULL, int(least(greatest(ceil(sk_dpd / 30), 0), 5)))"
    )
    sources = {
        "bureau_balance": (BUREAU_RECORD_ID, "status", status_level_expr),
        "pos_cash_balance": (LOAN_ID, "sk_dpd", dpd_level_expr),
        "credit_card_balance": (LOAN_ID, "sk_dpd", dpd_level_expr),
    }
    status_dfs = (
        project(
            read_table(
                spark,
                data_dir,
                table,
                [account_column, "months_balance", status_column],
            ),
            table_name=literal(table),
            account=account_column,
            month="months_balance",
            level=level_expr,
        )
        for table, (account_column, status_column, level_expr) in sources.items()
    )
    return roll_rates(reduce(DataFrame.unionByName, status_dfs), ["table_name"])


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, orphans, duplicate rows and maximum rows per key for each foreign key."""
    columns = {
        LABELLED_TABLE: [APPLICANT_ID],
        UNLABELLED_TABLE: [APPLICANT_ID],
    } | dict.fromkeys(_FOREIGN_KEYS)
    tables = read_tables(spark, data_dir, columns)
    parent_tables = {
        APPLICANT_ID: tables[LABELLED_TABLE].unionByName(tables[UNLABELLED_TABLE]),
        BUREAU_RECORD_ID: tables["bureau"],
        LOAN_ID: tables["previous_application"],
    }
    return audit_foreign_keys(tables, _FOREIGN_KEYS, parent_tables, _PRIMARY_KEYS)


def approx_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles and applicant counts for each history table's amount columns."""
    amount_columns = {
        table: [x for x in TABLE_SCHEMAS[table] if x.startswith("amt_")]
        for table in HISTORY_AGGREGATIONS
    }
    amount_columns = {
        table: columns for table, columns in amount_columns.items() if columns
    }
    tables = read_tables(
        spark, data_dir, {x: [APPLICANT_ID, *amount_columns[x]] for x in amount_columns}
    )
    profile_dfs = (
        profile.sketch(df, amount_columns[table], APPLICANT_ID).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profile_dfs).withColumnRenamed(
        "n_keys", "n_applicants"
    )
