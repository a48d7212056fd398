"""Jobs that ingest CSV exports and branch files into typed tables, with control totals."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import (
    aggregate,
    extend,
    literal,
    project,
    string_array_literal,
)
from oddsmith.operators import profile
from oddsmith.operators.salting import add_salt, salted_left_join
from oddsmith.plans.output import JobOutput
from oddsmith.runtime import run_concurrently, materialize, create_small_df
from oddsmith.sources.csv_text import REJECTION_REASONS, parse_header_sql, parse_records
from oddsmith.sources.merge_table import MergeTable
from oddsmith.sources.schemas import (
    APPLICANT_ID,
    BRANCH_RECORD_SCHEMA,
    HISTORY_COLUMNS,
    ID_COLUMNS,
    LABELLED_TABLE,
    TABLE_SCHEMAS,
    TARGET,
)
from oddsmith.sources.tables import (
    infer_type_sql,
    find_table_path,
    read_csv,
    read_table,
)

logger = logging.getLogger(__name__)

_FILES_TABLE = "application_files"
_VALUE_COLUMNS = [name for name in BRANCH_RECORD_SCHEMA if name != APPLICANT_ID]
_CONTROL_TOTALS_SCHEMA = "column_name string, n_rows bigint, n_missing bigint, value_sum double, n_categories bigint"


def load_application_csv(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[str] = ("train", "test"),
    output_dir: str | None = None,
    keep_undeclared: bool = True,
) -> DataFrame:
    """Ingest ``application_<split>.csv`` as typed Parquet and profile every loaded column.

    The ``target`` column is optional; its mean is the default rate. By default, columns not
    declared in the schema are kept, with an inferred integer, floating-point or string type.
    """
    output = JobOutput(spark, output_dir)

    def load_table(table: str) -> DataFrame:
        path = find_table_path(spark, data_dir, table, ["csv"])
        typed_df = read_csv(
            spark,
            path,
            TABLE_SCHEMAS[LABELLED_TABLE],
            (TARGET, "applied_at"),
            keep_undeclared,
        )
        undeclared_types = {
            name: dtype
            for name, dtype in typed_df.dtypes
            if name not in TABLE_SCHEMAS[LABELLED_TABLE]
        }
        logger.info("undeclared columns kept in %s: %s", table, undeclared_types)
        profile_df = extend(
            profile.profile_columns(output.table(table, typed_df)),
            mean_value=f"IF(column_name = '{APPLICANT_ID}', NULL, mean_value)",
        )
        return profile_df.selectExpr(f"{literal(table)} AS table_name", "*")

    load_tasks = (partial(load_table, f"application_{split}") for split in splits)
    return reduce(DataFrame.unionByName, run_concurrently(spark, *load_tasks))


def load_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the required columns of the six history CSV exports as Parquet; return control totals.

    Numeric totals are collected during the write. Only string columns are read back, because an
    exact distinct count requires a shuffle.
    """
    output = JobOutput(spark, output_dir)

    def load_table(table: str, columns: Sequence[str]) -> DataFrame:
        typed_df = read_table(spark, data_dir, table, columns, formats=["csv"])
        string_exprs = {
            x: _control_total_exprs(x, dtype)
            for x, dtype in typed_df.dtypes
            if dtype == "string"
        }
        numeric_exprs = {
            x: _control_total_exprs(x, dtype)
            for x, dtype in typed_df.dtypes
            if dtype != "string"
        }
        observed_df, get_numeric_totals = profile.observe_per_column(
            typed_df, numeric_exprs
        )
        stored_df = output.table(table, observed_df)
        totals_df = create_small_df(spark, get_numeric_totals(), _CONTROL_TOTALS_SCHEMA)
        if string_exprs:
            totals_df = totals_df.unionByName(
                profile.aggregate_per_column(stored_df, string_exprs)
            )
        return totals_df.selectExpr(f"{literal(table)} AS table_name", "*")

    load_tasks = (
        partial(load_table, *table_spec) for table_spec in HISTORY_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *load_tasks))


def _control_total_exprs(column: str, dtype: str) -> dict[str, str]:
    is_string = dtype == "string"
    return {
        "n_rows": "count(*)",
        "n_missing": f"count(*) - count({column})",
        "value_sum": (
            "double(NULL)"
            if is_string or column in ID_COLUMNS
            else f"sum(double({column}))"
        ),
        "n_categories": f"count(DISTINCT {column})" if is_string else "bigint(NULL)",
    }


def application_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse branch files, writing valid records to ``accepted`` and invalid lines to ``quarantine``."""
    output = JobOutput(spark, output_dir)
    records_df = parse_records(
        read_table(spark, data_dir, _FILES_TABLE), BRANCH_RECORD_SCHEMA, APPLICANT_ID
    )
    records_df = materialize(extend(records_df, text="IF(reason IS NULL, NULL, text)"))
    accepted_df = project(
        records_df.filter("reason IS NULL"), "file_id", "line_no", *BRANCH_RECORD_SCHEMA
    )
    rejected_df = project(
        records_df.filter("reason IS NOT NULL"), "file_id", "line_no", "text", "reason"
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: output.table("accepted", accepted_df),
        lambda: output.table("quarantine", rejected_df),
    )
    return stored_df


def undeclared_columns_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load branch files, preserving columns not declared in the schema, and return their values.

    Writes ``accepted``, which holds those values in its ``undeclared`` column, and
    ``column_types``, the narrowest type that fits all values of each column. For a single CSV file
    with a header, see ``load_application_csv``.
    """
    output = JobOutput(spark, output_dir)
    files_df = read_table(spark, data_dir, _FILES_TABLE)
    records_df = parse_records(
        files_df, BRANCH_RECORD_SCHEMA, APPLICANT_ID, keep_undeclared=True
    )
    accepted_df = output.table(
        "accepted", records_df.filter("reason IS NULL").drop("text", "reason")
    )
    values_df = accepted_df.selectExpr(
        "file_id", "line_no", APPLICANT_ID, "inline(undeclared)"
    )
    types_df = aggregate(
        values_df, ["column_name"], column_type=infer_type_sql("value_text")
    )
    typed_df = salted_left_join(
        add_salt(values_df, "file_id", "line_no"),
        output.table("column_types", types_df),
        ["column_name"],
    )
    key_columns = ["file_id", "line_no", "column_no", APPLICANT_ID]
    return project(typed_df, *key_columns, "column_name", "value_text", "column_type")


def application_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's record counts by outcome, its missing columns and whether it is a duplicate."""
    files_df = read_table(spark, data_dir, _FILES_TABLE)
    count_exprs = {
        "n_records": "count(*)",
        "n_accepted": "count_if(reason IS NULL)",
        **{
            f"n_{reason}": f"count_if(reason = '{reason}')"
            for reason in REJECTION_REASONS
        },
    }
    counts_df = aggregate(
        parse_records(files_df, BRANCH_RECORD_SCHEMA, APPLICANT_ID),
        ["file_id"],
        **count_exprs,
    )

    missing_expr = f"array_except({string_array_literal(sorted(BRANCH_RECORD_SCHEMA))}, {parse_header_sql('csv_text')})"
    metadata_df = project(
        files_df,
        "file_id",
        "received_at",
        absent_columns=f"IF(csv_text != '', array_join({missing_expr}, ','), NULL)",
        content="IF(csv_text != '', sha2(csv_text, 256), NULL)",
    )
    metadata_df = materialize(metadata_df)
    earliest_file_expr = "min_by(file_id, struct(received_at, file_id))"
    originals_df = aggregate(
        metadata_df, ["content"], file_id=earliest_file_expr, is_original="true"
    )
    joined_df = metadata_df.join(counts_df, "file_id", "left").join(
        originals_df.drop("content"), "file_id", "left"
    )
    return project(
        joined_df,
        "file_id",
        **{name: f"coalesce({name}, 0)" for name in count_exprs},
        absent_columns="absent_columns",
        is_resend="content IS NOT NULL AND is_original IS NULL",
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate by applicant, keeping the entire record from their last line in the latest file."""
    order_columns = "received_at, file_id, line_no"
    record_expr = f"struct({order_columns}, {', '.join(_VALUE_COLUMNS)})"
    latest_df = aggregate(
        records,
        [APPLICANT_ID],
        record=f"max_by({record_expr}, struct({order_columns}))",
    )
    return latest_df.selectExpr(APPLICANT_ID, "record.*")


def upsert_applications(
    spark: SparkSession, batches: Mapping[str, DataFrame], table_path: str
) -> DataFrame:
    """Upsert named batches of branch files into the current applications table.

    Batches may arrive in any order. Batches that have already been merged are skipped.
    """
    table = MergeTable(spark, table_path, latest_records)
    for batch_name, files_df in batches.items():
        records_df = parse_records(
            files_df, BRANCH_RECORD_SCHEMA, APPLICANT_ID, keep=["received_at"]
        )
        table.merge(
            batch_name, records_df.filter("reason IS NULL").drop("text", "reason")
        )
    return project(table.read(), APPLICANT_ID, "file_id", "line_no", *_VALUE_COLUMNS)


def upsert_delivery(
    spark: SparkSession, data_dir: str, table_path: str, batch: str
) -> DataFrame:
    """Upsert a directory's branch files into the current applications table as one named batch."""
    return upsert_applications(
        spark, {batch: read_table(spark, data_dir, _FILES_TABLE)}, table_path
    )
