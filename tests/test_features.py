"""Hand-computed test cases for application and history features, and the wide feature search."""

import math

import pandas as pd
from pytest import approx

from oddsmith.operators import rollups
from oddsmith.operators.application import get_source_fields, build_form_features
from oddsmith.plans import portfolio
from oddsmith.runtime import create_small_df
from tests.support import get_physical_plan


def test_external_score_statistics_ignore_missing_values(spark):
    applications_df = create_small_df(
        spark,
        [(0.2, None, 0.6), (0.2, math.nan, None), (None, None, None)],
        "ext_source_1 double, ext_source_2 double, ext_source_3 double",
    )
    rows = build_form_features(
        applications_df, ["ext_source_mean", "ext_source_std", "ext_source_count"]
    ).collect()
    assert rows == [
        (0.4, approx(0.282843, abs=1e-6), 2),
        (0.2, None, 1),
        (None, None, 0),
    ]


def test_days_employed_sentinel_is_flagged(spark):
    applications_df = create_small_df(
        spark, [(365243,), (-1461,), (None,)], "days_employed bigint"
    )
    rows = build_form_features(
        applications_df, ["days_employed_anom", "employed_years"]
    ).collect()
    assert rows == [(1, None), (0, 4.0), (0, None)]


def test_features_resolve_to_source_fields_and_tables():
    assert get_source_fields(["credit_term", "code_gender", "bureau_count"]) == [
        "amt_credit",
        "amt_annuity",
        "code_gender",
    ]
    assert rollups.get_source_tables(["bureau_count", "age_years"]) == ["bureau"]
    assert rollups.get_source_tables([rollups.DELINQUENT_SHARE]) == [
        "bureau",
        "bureau_balance",
    ]


def test_rollups_distinguish_no_history_from_missing_values(spark):
    tables = {
        "bureau": create_small_df(
            spark,
            [(1, 10, "Active", None), (1, 11, None, math.nan)],
            "sk_id_curr long, sk_id_bureau long, credit_active string, amt_credit_sum_debt double",
        ),
        "bureau_balance": create_small_df(
            spark,
            [(10, "0"), (10, "2"), (10, None), (99, " 1")],
            "sk_id_bureau long, status string",
        ),
    }
    assert sorted(
        rollups.aggregate_by_bureau_record(tables["bureau_balance"]).collect()
    ) == [
        (10, 2, 1),
        (99, 1, 0),
    ]
    features = ["bureau_count", "bureau_active_share", "bureau_credit_sum_debt_total"]
    rollup_dfs = rollups.build_rollups(tables, [*features, rollups.DELINQUENT_SHARE])
    applicants_df = create_small_df(spark, [(1,), (2,)], "sk_id_curr long")
    assert sorted(rollups.attach(applicants_df, rollup_dfs).collect()) == [
        (1, 2, 0.5, 0.0, 1.0),
        (2, None, None, None, None),
    ]


def test_rollups_are_joined_without_extra_shuffle(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = portfolio.load_split_features(
        session, tiny_dir, portfolio.ALL_CANDIDATES.names
    )
    assert get_physical_plan(df).count("Exchange hashpartitioning(sk_id_curr") == 1 + 5
