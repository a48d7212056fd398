"""Loan history aggregated to one row per applicant.

Every aggregation is a count, sum, mean, minimum or maximum, which Spark partially aggregates before
the shuffle. Even an applicant with a third of a table's rows therefore shuffles one row per task,
and all joins are between tables that are unique on their key.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from oddsmith.functions.numeric import flag, safe_divide, replace_nan_with_null
from oddsmith.functions.sql import aggregate, ident, project
from oddsmith.sources.schemas import APPLICANT_ID, BUREAU_RECORD_ID

# Predicates for the status flags. Status strings must match exactly.
IS_DELINQUENT = "status IN ('1', '2', '3', '4', '5')"
IS_ACTIVE = "credit_active = 'Active'"
IS_APPROVED = "name_contract_status = 'Approved'"
IS_REFUSED = "name_contract_status = 'Refused'"

DAYS_LATE = "(days_entry_payment - days_instalment)"
SHORTFALL = "(amt_instalment - amt_payment)"
UTILIZATION = safe_divide("amt_balance", "amt_credit_limit_actual")

DELINQUENT_SHARE = "bureau_ever_delinquent_share"

# The features that each table contributes, in the column order of the stored feature table.
HISTORY_AGGREGATIONS = {
    "bureau": {
        "bureau_count": "count(sk_id_bureau)",
        "bureau_active_share": f"avg({flag(IS_ACTIVE)})",
        "bureau_days_credit_min": "min(days_credit)",
        "bureau_days_credit_mean": "avg(days_credit)",
        "bureau_overdue_max": "max(credit_day_overdue)",
        "bureau_overdue_mean": "avg(credit_day_overdue)",
        "bureau_credit_sum_total": "coalesce(sum(amt_credit_sum), 0D)",
        "bureau_credit_sum_debt_total": "coalesce(sum(amt_credit_sum_debt), 0D)",
        DELINQUENT_SHARE: "avg(bb_ever_delinquent)",
    },
    "previous_application": {
        "prev_app_count": "count(sk_id_prev)",
        "prev_approved_share": f"avg({flag(IS_APPROVED)})",
        "prev_refused_share": f"avg({flag(IS_REFUSED)})",
        "prev_amt_application_mean": "avg(amt_application)",
        "prev_amt_credit_mean": "avg(amt_credit)",
        "prev_days_decision_max": "max(days_decision)",
    },
    "pos_cash_balance": {
        "pos_dpd_max": "max(sk_dpd)",
        "pos_dpd_mean": "avg(sk_dpd)",
        "pos_dpd_def_max": "max(sk_dpd_def)",
        "pos_cnt_instalment_mean": "avg(cnt_instalment)",
    },
    "credit_card_balance": {
        "cc_balance_mean": "avg(amt_balance)",
        "cc_balance_max": "max(amt_balance)",
        "cc_utilization_mean": f"avg({UTILIZATION})",
        "cc_dpd_max": "max(sk_dpd)",
    },
    "installments_payments": {
        "instal_count": "count(amt_instalment)",
        "instal_days_late_mean": f"avg({DAYS_LATE})",
        "instal_days_late_max": f"max({DAYS_LATE})",
        "instal_shortfall_mean": f"avg({SHORTFALL})",
        "instal_shortfall_sum": f"coalesce(sum({SHORTFALL}), 0D)",
    },
}

HISTORY_FEATURES = tuple(
    name for aggs in HISTORY_AGGREGATIONS.values() for name in aggs
)
PAYMENT_FEATURES = tuple(HISTORY_AGGREGATIONS["installments_payments"])

# Additional sums and counts needed to merge the payment means across batches.
_PAYMENT_PARTIAL_AGGREGATIONS = {
    "days_late_sum": f"sum({DAYS_LATE})",
    "days_late_count": f"count({DAYS_LATE})",
    "shortfall_count": f"count({SHORTFALL})",
}
_PAYMENT_MERGE_AGGREGATIONS = {
    "instal_count": "sum(instal_count)",
    "instal_days_late_mean": safe_divide("sum(days_late_sum)", "sum(days_late_count)"),
    "instal_shortfall_mean": safe_divide(
        "sum(instal_shortfall_sum)", "sum(shortfall_count)"
    ),
    "instal_shortfall_sum": "sum(instal_shortfall_sum)",
    **{name: f"sum({name})" for name in _PAYMENT_PARTIAL_AGGREGATIONS},
}


def aggregate_by_applicant(history: DataFrame, aggs: Mapping[str, str]) -> DataFrame:
    """Aggregate by applicant, treating NaN as null and dropping rows with a null applicant ID."""
    valid_df = replace_nan_with_null(history.filter(f"{APPLICANT_ID} IS NOT NULL"))
    return aggregate(valid_df, [APPLICANT_ID], **aggs)


def aggregate_by_bureau_record(monthly_statuses: DataFrame) -> DataFrame:
    """Count the months with a status and flag any delinquency for each bureau record."""
    return aggregate(
        monthly_statuses.filter(f"{BUREAU_RECORD_ID} IS NOT NULL"),
        [BUREAU_RECORD_ID],
        bb_months_count="count(status)",
        bb_ever_delinquent=f"max({flag(IS_DELINQUENT)})",
    )


def get_source_tables(features: Collection[str]) -> list[str]:
    """Return the history tables required to compute ``features``."""
    tables = [
        table
        for table, aggs in HISTORY_AGGREGATIONS.items()
        if aggs.keys() & set(features)
    ]
    return [*tables, "bureau_balance"] if DELINQUENT_SHARE in features else tables


def build_rollups(
    tables: Mapping[str, DataFrame], features: Collection[str] = HISTORY_FEATURES
) -> list[DataFrame]:
    """Build a per-applicant rollup for each history table that provides a requested feature."""
    rollups = []
    for table, aggs in HISTORY_AGGREGATIONS.items():
        selected_aggs = {name: expr for name, expr in aggs.items() if name in features}
        if not selected_aggs:
            continue
        df = tables[table]
        if DELINQUENT_SHARE in selected_aggs:
            df = df.join(
                aggregate_by_bureau_record(tables["bureau_balance"]),
                BUREAU_RECORD_ID,
                "left",
            )
        rollups.append(aggregate_by_applicant(df, selected_aggs))
    return rollups


def outer_join_rollups(rollups: Sequence[DataFrame]) -> DataFrame:
    """Full outer join per-applicant rollups, leaving nulls where an applicant is missing.

    Chained outer joins would reshuffle on each coalesced key. A union needs only one aggregation.
    """
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rollups)
    value_columns = [name for name in union_df.columns if name != APPLICANT_ID]
    return aggregate(
        union_df, [APPLICANT_ID], **{name: f"max({name})" for name in value_columns}
    )


def attach(applications: DataFrame, rollups: Sequence[DataFrame]) -> DataFrame:
    """Left join rollups to applications. Without history, all features are null, even counts.

    The rollups are already partitioned by applicant, so only the applications are shuffled. Each
    side goes through the joins as one struct, which is copied whole instead of field by field.
    """
    if not rollups:
        return applications
    struct_dfs = []
    for i, df in enumerate([applications, *rollups]):
        fields_sql = ", ".join(
            ident(name) for name in df.columns if name != APPLICANT_ID
        )
        struct_dfs.append(
            project(df, APPLICANT_ID, **{f"side_{i}": f"struct({fields_sql})"})
        )
    joined_df = reduce(
        lambda left, right: left.join(right, APPLICANT_ID, "left"), struct_dfs
    )
    return joined_df.selectExpr(
        APPLICANT_ID, *(f"side_{i}.*" for i in range(len(struct_dfs)))
    )


def aggregate_payment_totals(payments: DataFrame) -> DataFrame:
    """Compute payment features and the partial aggregates that ``combine_totals`` merges."""
    return aggregate_by_applicant(
        payments,
        HISTORY_AGGREGATIONS["installments_payments"] | _PAYMENT_PARTIAL_AGGREGATIONS,
    )


def combine_totals(stacked: DataFrame) -> DataFrame:
    """Merge unioned ``aggregate_payment_totals`` results by applicant; other columns use max."""
    value_columns = [name for name in stacked.columns if name != APPLICANT_ID]
    aggs = {
        name: _PAYMENT_MERGE_AGGREGATIONS.get(name, f"max({name})")
        for name in value_columns
    }
    return aggregate(stacked, [APPLICANT_ID], **aggs)
