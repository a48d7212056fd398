"""Model features derived only from the application form."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from oddsmith.functions import numeric
from oddsmith.functions.hints import project_wide
from oddsmith.sources.schemas import (
    EXTERNAL_SCORES,
    APPLICATION_SCHEMA,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
)

# Sentinel value of days_employed for unemployed applicants.
DAYS_EMPLOYED_SENTINEL = 365243

EMPLOYMENT_ANOMALY_FLAG = "days_employed_anom"

DERIVED_FEATURES = {
    "age_years": numeric.days_to_years_ago("days_birth"),
    EMPLOYMENT_ANOMALY_FLAG: numeric.flag(f"days_employed = {DAYS_EMPLOYED_SENTINEL}"),
    "employed_years": numeric.days_to_years_ago(
        f"nullif(days_employed, {DAYS_EMPLOYED_SENTINEL})"
    ),
    "credit_income_ratio": numeric.divide_or_infinity("amt_credit", "amt_income_total"),
    "annuity_income_ratio": numeric.divide_or_infinity(
        "amt_annuity", "amt_income_total"
    ),
    "credit_term": numeric.divide_or_infinity("amt_annuity", "amt_credit"),
    "credit_goods_ratio": numeric.divide_or_infinity("amt_credit", "amt_goods_price"),
    "income_per_fam_member": numeric.safe_divide("amt_income_total", "cnt_fam_members"),
    "ext_source_mean": numeric.row_mean(EXTERNAL_SCORES),
    "ext_source_std": numeric.row_std(EXTERNAL_SCORES),
    "ext_source_count": numeric.row_non_null_count(EXTERNAL_SCORES),
}

FORM_FEATURES = (
    *APPLICATION_NUMERIC_COLUMNS,
    *APPLICATION_STRING_COLUMNS,
    *DERIVED_FEATURES,
)


def get_source_fields(features: Collection[str]) -> list[str]:
    """Return the form fields that the given features depend on."""
    referenced = set(
        re.findall(
            r"\w+", " ".join(DERIVED_FEATURES.get(name, name) for name in features)
        )
    )
    return [field for field in APPLICATION_SCHEMA if field in referenced]


def build_form_features(
    applications: DataFrame, features: Sequence[str] = FORM_FEATURES
) -> DataFrame:
    """Select the non-form columns followed by the requested features, replacing NaN with null."""
    passthrough_cols = [
        name for name in applications.columns if name not in APPLICATION_SCHEMA
    ]
    feature_exprs = {name: DERIVED_FEATURES.get(name, name) for name in features}
    return project_wide(
        numeric.replace_nan_with_null(applications), *passthrough_cols, **feature_exprs
    )
