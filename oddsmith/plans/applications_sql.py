"""DuckDB reference queries for ``applications``."""

from collections.abc import Iterable

from oddsmith.plans.history_sql import ROLLUP_CTES, nan_to_null_sql
from oddsmith.plans.portfolio import ALL_CANDIDATES, APPLICATION_NUMERIC_FEATURES
from oddsmith.sources.schemas import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
)


def unpivot_sql(columns: Iterable[str], sql_type: str) -> str:
    """Return select expressions that unpivot ``columns`` into ``feature`` and ``x``."""
    values = ", ".join(f"{name}::{sql_type}" for name in columns)
    return f"unnest({list(columns)}) AS feature, unnest([{values}]) AS x"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator}
                WHEN {denominator} = 0 AND {numerator} > 0 THEN 'Infinity'::DOUBLE
                WHEN {denominator} = 0 AND {numerator} < 0 THEN '-Infinity'::DOUBLE END"""


APPLICATION_CTES = f"""
split AS (
    SELECT sk_id_curr, target,
           CASE WHEN row_number() OVER (of_class ORDER BY md5('42:' || sk_id_curr), sk_id_curr)
                     <= round(count(*) OVER of_class / 5)
                THEN 'validation' ELSE 'train' END AS split_name
    FROM application_train WINDOW of_class AS (PARTITION BY target)
),
clean_forms AS (
    SELECT * REPLACE ({", ".join(f"{nan_to_null_sql(col)} AS {col}" for col in APPLICATION_NUMERIC_COLUMNS)})
    FROM (
        SELECT application_train.*, split_name FROM application_train JOIN split USING (sk_id_curr)
        UNION ALL BY NAME
        SELECT *, 'test' AS split_name FROM application_test
    )
),
forms AS (
    SELECT split_name, applied_at, target, sk_id_curr, {", ".join(APPLICATION_NUMERIC_COLUMNS + APPLICATION_STRING_COLUMNS)},
           -days_birth / 365.25::DOUBLE AS age_years,
           CASE WHEN days_employed = 365243 THEN 1 ELSE 0 END AS days_employed_anom,
           -nullif(days_employed, 365243) / 365.25::DOUBLE AS employed_years,
           {_ratio_sql("amt_credit", "amt_income_total")} AS credit_income_ratio,
           {_ratio_sql("amt_annuity", "amt_income_total")} AS annuity_income_ratio,
           {_ratio_sql("amt_annuity", "amt_credit")} AS credit_term,
           {_ratio_sql("amt_credit", "amt_goods_price")} AS credit_goods_ratio,
           amt_income_total / nullif(cnt_fam_members, 0) AS income_per_fam_member,
           centre AS ext_source_mean,
           CASE WHEN len(known) > 1
                THEN sqrt(list_sum([(s - centre) * (s - centre) FOR s IN known]) / (len(known) - 1))
           END AS ext_source_std,
           len(known)::INT AS ext_source_count
    FROM (
        SELECT *, [s FOR s IN [ext_source_1, ext_source_2, ext_source_3] IF s IS NOT NULL] AS known,
               list_avg([ext_source_1, ext_source_2, ext_source_3]) AS centre
        FROM clean_forms
    )
)"""

MODELLING_CTES = f"""{APPLICATION_CTES}, {ROLLUP_CTES},
modelling AS (SELECT * FROM forms LEFT JOIN history USING (sk_id_curr))"""

_NUMERIC_FEATURE_CTES = f"""{APPLICATION_CTES},
quantities AS (
    SELECT *, CASE WHEN isfinite(x) THEN x END AS usable
    FROM (
        SELECT split_name, sk_id_curr, {unpivot_sql(APPLICATION_NUMERIC_FEATURES, "DOUBLE")}
        FROM forms WHERE split_name <> 'test'
    )
)"""

APPLICATION_FEATURES = f"""
WITH {APPLICATION_CTES}
SELECT CASE WHEN split_name = 'test' THEN 'application_test' ELSE 'application_train' END
           AS source_table,
       * EXCLUDE (split_name, applied_at)
FROM forms
"""

MODELLING_TABLE = f"""
WITH {MODELLING_CTES}
SELECT split_name, sk_id_curr, target, {", ".join(ALL_CANDIDATES.names)} FROM modelling
"""

STRATIFIED_SPLIT = f"WITH {APPLICATION_CTES} SELECT * FROM split"

CLASS_BALANCE = """
SELECT target, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (2 * count(*)) AS balanced_weight
FROM application_train GROUP BY target
"""

FEATURE_DESCRIPTIONS = f"""
WITH {_NUMERIC_FEATURE_CTES}
SELECT feature, count(usable) AS n_values, count(*) - count(x) AS n_missing,
       count(x) - count(usable) AS n_infinite, avg(usable) AS mean_value,
       stddev_samp(usable) AS std_value, min(usable) AS min_value,
       quantile_cont(usable, 0.25) AS q25, quantile_cont(usable, 0.5) AS q50,
       quantile_cont(usable, 0.75) AS q75, max(usable) AS max_value
FROM quantities GROUP BY feature
"""

IMPUTED_AND_SCALED = f"""
WITH {_NUMERIC_FEATURE_CTES},
medians AS (
    SELECT feature, median(usable) AS middle FROM quantities WHERE split_name = 'train' GROUP BY ALL
),
filled AS (
    SELECT split_name, sk_id_curr, feature,
           CASE WHEN middle IS NULL THEN 0 ELSE coalesce(usable, middle) END AS x
    FROM quantities JOIN medians USING (feature)
),
scales AS (
    SELECT feature, avg(x) AS m, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS s
    FROM filled WHERE split_name = 'train' GROUP BY feature
)
SELECT sk_id_curr, split_name,
       {", ".join(f"max((x - m) / s) FILTER (feature = '{name}') AS {name}" for name in APPLICATION_NUMERIC_FEATURES)}
FROM filled JOIN scales USING (feature) GROUP BY sk_id_curr, split_name
"""

ONE_HOT_SLOTS = f"""
WITH {APPLICATION_CTES},
fields AS (
    SELECT split_name, sk_id_curr, {unpivot_sql(APPLICATION_STRING_COLUMNS, "VARCHAR")}
    FROM forms WHERE split_name <> 'test'
),
vocabulary AS (
    SELECT feature, x AS category, count(*) AS n,
           row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS slot
    FROM fields WHERE split_name = 'train' AND x IS NOT NULL GROUP BY feature, x
),
modes AS (
    SELECT feature, count(*) AS n_slots, first(category ORDER BY n DESC, category) AS commonest
    FROM vocabulary GROUP BY feature
),
filled AS (
    SELECT *, coalesce(x, commonest) AS category FROM fields LEFT JOIN modes USING (feature)
)
SELECT sk_id_curr, feature, split_name, category, slot::INT AS slot,
       coalesce(n_slots, 0)::INT AS n_slots
FROM filled LEFT JOIN vocabulary USING (feature, category)
"""
