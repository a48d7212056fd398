"""Compare exact and approximate quantiles with a sort-based reference."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.operators import quantiles as module
from oddsmith.operators.quantiles import quantile_cuts, quantiles
from oddsmith.plans import evidence, history
from oddsmith.plans.applications_sql import MODELLING_TABLE
from oddsmith.runtime import create_small_df
from tests import brute_force
from tests.support import run_sql

ANY_VALUE = st.floats(-1e307, 1e307) | st.sampled_from(
    [None, math.nan, math.inf, -math.inf, 1.0]
)


def column(spark, values):
    return create_small_df(spark, zip(values), "x double")


def make_edge_case_columns(size=6000):
    rng = np.random.default_rng(0)
    return {
        "normal": rng.normal(size=size),
        "narrow": 1e9 + rng.random(size),
        "any_magnitude": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-320, 307, size),
        "a_third_tied": np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size)),
        "neighbours": 1 + rng.integers(0, 50, size) * 2.0**-52,
        "zeros": rng.choice([0.0, -0.0, 5e-324], size),
    }


def assert_rank_within(estimate, values, p, relative_error=0.001):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (p + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - relative_error) * len(values) - 1


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(values=st.lists(ANY_VALUE, max_size=40), n_parts=st.sampled_from([2, 4, 10]))
def test_quantiles_match_reference_for_arbitrary_values(spark, values, n_parts):
    actual = quantiles(column(spark, values), ["x"], n_parts)
    assert actual.get("x", []) == brute_force.quantiles(values, n_parts)


@pytest.mark.parametrize("fan_out", [16, module._FAN_OUT])
def test_quantiles_match_reference_for_edge_case_distributions(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(module, "_FAN_OUT", fan_out)
    columns = make_edge_case_columns()
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{x} double" for x in columns)
    )
    expected = {
        name: brute_force.quantiles(values, 10) for name, values in columns.items()
    }
    assert quantiles(df, list(columns), 10) == expected


@pytest.mark.parametrize(
    ("values", "n_bins", "cuts"),
    [
        ([1, 2, 3, 4, 5], 4, (2, 3, 4)),
        ([0] * 19 + [30], 10, ()),
        ([None], 10, ()),
        ([], 10, ()),
    ],
)
def test_cut_points_exclude_min_and_max(spark, values, n_bins, cuts):
    assert quantile_cuts(
        create_small_df(spark, zip(values), "x int"), ["x"], n_bins
    ) == {"x": cuts}


def test_approximate_quantiles_are_within_rank_error(spark):
    values = make_edge_case_columns(50_000)["a_third_tied"]
    estimates = module.sketched_quantiles(column(spark, values), ["x"], 10)["x"]
    assert (estimates[0], estimates[-1]) == (values.min(), values.max())
    for k, estimate in enumerate(estimates):
        assert_rank_within(estimate, values, k / 10)


def test_approximate_woe_tables_have_exact_bin_counts(spark, odd_dir):
    train = run_sql(odd_dir, MODELLING_TABLE).to_pandas().query("split_name == 'train'")
    woe_tables = evidence.approx_woe_tables(spark, odd_dir).toPandas()
    assert woe_tables.feature.nunique() == 54
    for feature, woe_table in woe_tables.groupby("feature"):
        values = train[feature].astype(float)
        for row in woe_table.fillna({"upper_cut": math.inf}).itertuples():
            in_bin = ~(values <= row.lower_cut) & (values <= row.upper_cut)
            labels = train.target[values.isna() if row.bin == "Missing" else in_bin]
            assert (row.n_rows, row.n_bad) == (len(labels), labels.sum())
        assert woe_table.n_rows.sum() == len(train)


def test_history_profile_is_within_error_bounds(spark, odd_dir):
    rows = history.approx_history_profile(spark, odd_dir).collect()
    assert len(rows) == 8
    for row in rows:
        table = pd.read_parquet(f"{odd_dir}/{row.table_name}.parquet")
        non_null = table.dropna(subset=row.column_name)
        values = non_null[row.column_name]
        assert (row.n_values, row.n_missing) == (
            len(non_null),
            len(table) - len(non_null),
        )
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert row.n_applicants == pytest.approx(
            non_null.sk_id_curr.nunique(), rel=0.05
        )
        for percentile in (25, 50, 75, 99):
            assert_rank_within(row[f"q{percentile}"], values, percentile / 100)
