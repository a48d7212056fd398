"""Schemas of the lender's source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

APPLICANT_ID = "sk_id_curr"
BUREAU_RECORD_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
TARGET = "target"

LABELLED_TABLE = "application_train"
UNLABELLED_TABLE = "application_test"

# Application columns used directly as model features.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
APPLICATION_NUMERIC_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "region_population_relative",
    "days_registration",
    "days_id_publish",
    "own_car_age",
    "cnt_fam_members",
    "cnt_children",
    "region_rating_client",
    "region_rating_client_w_city",
    "hour_appr_process_start",
    *EXTERNAL_SCORES,
)
APPLICATION_STRING_COLUMNS = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "occupation_type",
    "organization_type",
)
APPLICATION_SCHEMA = {
    "days_birth": "bigint",
    "days_employed": "bigint",
    **dict.fromkeys(APPLICATION_NUMERIC_COLUMNS, "double"),
    **dict.fromkeys(APPLICATION_STRING_COLUMNS, "string"),
}

# Record schema for application files sent by branches.
BRANCH_RECORD_SCHEMA = {APPLICANT_ID: "bigint", TARGET: "int", **APPLICATION_SCHEMA}

TABLE_SCHEMAS = {
    LABELLED_TABLE: {
        APPLICANT_ID: "bigint",
        TARGET: "int",
        "applied_at": "timestamp_ntz",
        **APPLICATION_SCHEMA,
    },
    UNLABELLED_TABLE: {
        APPLICANT_ID: "bigint",
        "applied_at": "timestamp_ntz",
        **APPLICATION_SCHEMA,
    },
    "application_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "bureau": {
        BUREAU_RECORD_ID: "bigint",
        APPLICANT_ID: "bigint",
        "credit_active": "string",
        "days_credit": "bigint",
        "credit_day_overdue": "bigint",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "creditor_remark": "string",
    },
    "bureau_balance": {
        BUREAU_RECORD_ID: "bigint",
        "months_balance": "int",
        "status": "string",
    },
    "previous_application": {
        LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "name_contract_type": "string",
        "name_contract_status": "string",
        "amt_application": "double",
        "amt_credit": "double",
        "days_decision": "bigint",
    },
    "pos_cash_balance": {
        LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "months_balance": "int",
        "cnt_instalment": "double",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
    },
    "credit_card_balance": {
        LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "months_balance": "int",
        "amt_balance": "double",
        "amt_credit_limit_actual": "double",
        "sk_dpd": "bigint",
    },
    "installments_payments": {
        LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "num_instalment_number": "int",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
        "loaded_at": "timestamp_ntz",
    },
}

# Columns of each history table used to derive applicant features.
HISTORY_COLUMNS = {
    "bureau": (
        APPLICANT_ID,
        BUREAU_RECORD_ID,
        "credit_active",
        "days_credit",
        "credit_day_overdue",
        "amt_credit_sum",
        "amt_credit_sum_debt",
    ),
    "bureau_balance": (BUREAU_RECORD_ID, "status"),
    "previous_application": (
        APPLICANT_ID,
        LOAN_ID,
        "name_contract_status",
        "amt_application",
        "amt_credit",
        "days_decision",
    ),
    "pos_cash_balance": (APPLICANT_ID, "sk_dpd", "sk_dpd_def", "cnt_instalment"),
    "credit_card_balance": (
        APPLICANT_ID,
        "amt_balance",
        "amt_credit_limit_actual",
        "sk_dpd",
    ),
    "installments_payments": (
        APPLICANT_ID,
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    ),
}

ID_COLUMNS = (APPLICANT_ID, BUREAU_RECORD_ID, LOAN_ID)


def get_column_types(
    table: str, columns: Iterable[str] | None = None
) -> dict[str, str]:
    """Return a name-to-type mapping for the given columns of a table (all columns by default)."""
    schema = TABLE_SCHEMAS[table]
    return {name: schema[name] for name in (schema if columns is None else columns)}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
