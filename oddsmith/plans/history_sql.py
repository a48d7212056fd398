"""DuckDB SQL equivalents of the jobs in ``history``."""


def nan_to_null_sql(column: str) -> str:
    """Return SQL that maps NaN to null. Comparing with NaN is unsafe, as Parquet statistics omit it."""
    return f"if(isnan({column}), NULL, {column})"


ROLLUP_CTES = f"""
record_statuses AS (
    SELECT sk_id_bureau,
           count(status) AS bb_months_count,
           max(if(status IN ('1', '2', '3', '4', '5'), 1, 0)) AS bb_ever_delinquent
    FROM bureau_balance GROUP BY sk_id_bureau
),
bureau_features AS (
    SELECT sk_id_curr,
           count(*) AS bureau_count,
           count(*) FILTER (credit_active = 'Active') / count(*) AS bureau_active_share,
           min(days_credit) AS bureau_days_credit_min,
           avg(days_credit::DOUBLE) AS bureau_days_credit_mean,
           max(credit_day_overdue) AS bureau_overdue_max,
           avg(credit_day_overdue::DOUBLE) AS bureau_overdue_mean,
           coalesce(sum({nan_to_null_sql("amt_credit_sum")}), 0) AS bureau_credit_sum_total,
           coalesce(sum({nan_to_null_sql("amt_credit_sum_debt")}), 0) AS bureau_credit_sum_debt_total,
           avg(bb_ever_delinquent::DOUBLE) AS bureau_ever_delinquent_share
    FROM bureau LEFT JOIN record_statuses USING (sk_id_bureau) GROUP BY sk_id_curr
),
previous_features AS (
    SELECT sk_id_curr,
           count(*) AS prev_app_count,
           count(*) FILTER (name_contract_status = 'Approved') / count(*) AS prev_approved_share,
           count(*) FILTER (name_contract_status = 'Refused') / count(*) AS prev_refused_share,
           avg({nan_to_null_sql("amt_application")}) AS prev_amt_application_mean,
           avg({nan_to_null_sql("amt_credit")}) AS prev_amt_credit_mean,
           max(days_decision) AS prev_days_decision_max
    FROM previous_application GROUP BY sk_id_curr
),
pos_features AS (
    SELECT sk_id_curr,
           max(sk_dpd) AS pos_dpd_max,
           avg(sk_dpd::DOUBLE) AS pos_dpd_mean,
           max(sk_dpd_def) AS pos_dpd_def_max,
           avg({nan_to_null_sql("cnt_instalment")}) AS pos_cnt_instalment_mean
    FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
),
card_features AS (
    SELECT sk_id_curr,
           avg({nan_to_null_sql("amt_balance")}) AS cc_balance_mean,
           max({nan_to_null_sql("amt_balance")}) AS cc_balance_max,
           avg({nan_to_null_sql("amt_balance")} / nullif({nan_to_null_sql("amt_credit_limit_actual")}, 0))
               AS cc_utilization_mean,
           max(sk_dpd) AS cc_dpd_max
    FROM credit_card_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
),
payments AS (
    SELECT sk_id_curr, loaded_at,
           {nan_to_null_sql("amt_instalment")} AS due,
           {nan_to_null_sql("days_entry_payment")} - {nan_to_null_sql("days_instalment")} AS days_late,
           {nan_to_null_sql("amt_instalment")} - {nan_to_null_sql("amt_payment")} AS shortfall
    FROM installments_payments WHERE sk_id_curr IS NOT NULL
),
payment_features AS (
    SELECT sk_id_curr,
           count(due) AS instal_count,
           avg(days_late) AS instal_days_late_mean,
           max(days_late) AS instal_days_late_max,
           avg(shortfall) AS instal_shortfall_mean,
           coalesce(sum(shortfall), 0) AS instal_shortfall_sum
    FROM payments GROUP BY sk_id_curr
),
history AS (
    SELECT * FROM bureau_features
    FULL JOIN previous_features USING (sk_id_curr)
    FULL JOIN pos_features USING (sk_id_curr)
    FULL JOIN card_features USING (sk_id_curr)
    FULL JOIN payment_features USING (sk_id_curr)
)"""

BUREAU_BALANCE_ROLLUP = f"WITH {ROLLUP_CTES} SELECT * FROM record_statuses"
BUREAU_ROLLUP = f"WITH {ROLLUP_CTES} SELECT * FROM bureau_features"
PREVIOUS_APPLICATION_ROLLUP = f"WITH {ROLLUP_CTES} SELECT * FROM previous_features"
POS_CASH_ROLLUP = f"WITH {ROLLUP_CTES} SELECT * FROM pos_features"
CREDIT_CARD_ROLLUP = f"WITH {ROLLUP_CTES} SELECT * FROM card_features"
INSTALLMENTS_ROLLUP = f"WITH {ROLLUP_CTES} SELECT * FROM payment_features"
HISTORY_FEATURES = f"WITH {ROLLUP_CTES} SELECT * FROM history"

REFRESHED_HISTORY_FEATURES = f"""
WITH {ROLLUP_CTES},
batches AS (
    SELECT sk_id_curr,
           max(CASE WHEN loaded_at >= '2025-01-01' THEN 2 WHEN loaded_at >= '2024-07-01' THEN 1 END)
               AS batch
    FROM payments GROUP BY sk_id_curr
)
SELECT history.*, coalesce(batch, 0) AS last_batch FROM history LEFT JOIN batches USING (sk_id_curr)
"""

HISTORY_MISSING_SHARE = f"""
WITH {ROLLUP_CTES},
filled AS (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM history)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled
)
SELECT column_name, n_rows, n_rows - n_filled AS n_missing,
       round_even(1000 * (n_rows - n_filled) / nullif(n_rows, 0), 0) / 10 AS missing_pct
FROM filled
"""

HISTORY_COVERAGE = """
WITH applications AS (
    SELECT 'application_train' AS source_table, sk_id_curr AS id, target FROM application_train
    UNION ALL
    SELECT 'application_test', sk_id_curr, NULL FROM application_test
),
flagged AS (
    SELECT source_table, target,
           EXISTS (FROM bureau WHERE sk_id_curr = id) AS has_bureau,
           EXISTS (FROM previous_application WHERE sk_id_curr = id) AS has_previous,
           EXISTS (FROM pos_cash_balance WHERE sk_id_curr = id) AS has_pos_cash,
           EXISTS (FROM credit_card_balance WHERE sk_id_curr = id) AS has_credit_card,
           EXISTS (FROM installments_payments WHERE sk_id_curr = id) AS has_installments
    FROM applications
)
SELECT * EXCLUDE (target), count(*) AS n_applicants, sum(target)::BIGINT AS n_bad,
       avg(target) AS default_rate
FROM flagged GROUP BY ALL
"""

_APPLICANTS = "(FROM application_train UNION ALL BY NAME FROM application_test)"
_LOAN_TABLES = ("pos_cash_balance", "credit_card_balance", "installments_payments")
_FOREIGN_KEYS = [
    *(
        (table, "sk_id_curr", _APPLICANTS)
        for table in ("bureau", "previous_application")
    ),
    *((table, "sk_id_curr", _APPLICANTS) for table in _LOAN_TABLES),
    ("bureau_balance", "sk_id_bureau", "bureau"),
    *((table, "sk_id_prev", "previous_application") for table in _LOAN_TABLES),
]

KEY_INTEGRITY_AUDIT = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column,
           count(*) AS n_rows,
           count(*) - count({key}) AS n_null_keys,
           count({key}) FILTER (is_orphan) AS n_orphan_rows,
           count(DISTINCT {key}) FILTER (is_orphan) AS n_orphan_keys,
           coalesce(max(n_sharing), 0) AS max_rows_per_key,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated_rows
    FROM (
        SELECT {key}, {key} NOT IN (SELECT {key} FROM {parent}) AS is_orphan,
               count({key}) OVER (PARTITION BY {key}) AS n_sharing
        FROM {table}
    )
    """ for table, key, parent in _FOREIGN_KEYS)

_DPD_LEVELS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}', sk_id_prev, months_balance, least(greatest(ceil(sk_dpd / 30), 0), 5)::INT
    FROM {table} WHERE sk_dpd IS NOT NULL"""
    for table in ("pos_cash_balance", "credit_card_balance")
)

DELINQUENCY_ROLL_RATES = f"""
WITH levels(table_name, account, month_no, level) AS (
    SELECT 'bureau_balance', sk_id_bureau, months_balance,
           CASE WHEN status IN ('1', '2', '3', '4', '5') THEN status::INT ELSE 0 END
    FROM bureau_balance WHERE status IS NOT NULL
    UNION ALL {_DPD_LEVELS_SQL}
),
months AS (SELECT table_name, account, month_no, max(level) AS level FROM levels GROUP BY ALL)
SELECT a.table_name, a.level AS from_level, b.level AS to_level, count(*) AS n_moves,
       count(DISTINCT a.account) AS n_accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY a.table_name, a.level) AS roll_rate
FROM months a JOIN months b
  ON a.table_name = b.table_name AND a.account = b.account AND a.month_no + 1 = b.month_no
GROUP BY a.table_name, a.level, b.level
"""
