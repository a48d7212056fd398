"""Tests for SQL literal round trips and for null and zero handling in numeric expressions."""

import math

import pytest
from pytest import approx

from oddsmith.functions import labels, numeric
from oddsmith.functions.sql import (
    aggregate,
    array_of,
    double_array_literal,
    ident,
    literal,
    project,
    string_array_literal,
)
from oddsmith.runtime import create_small_df
from tests.odd_tables import EDGE_CASE_TEXTS


def evaluate(spark, expression):
    return spark.sql(f"SELECT {expression}").first()[0]


def evaluate_each(spark, build_expr, values):
    return evaluate(
        spark, array_of(build_expr(f"double({literal(value)})") for value in values)
    )


def test_string_literals_round_trip(spark):
    assert evaluate(spark, string_array_literal(EDGE_CASE_TEXTS)) == EDGE_CASE_TEXTS


def test_numeric_literals_round_trip(spark):
    values = [0.1 + 0.2, -1e-320, 1.7976931348623157e308, -math.inf, math.inf, 1e22]
    assert evaluate(spark, array_of(map(literal, values))) == values
    assert evaluate(spark, double_array_literal(values)) == values
    assert evaluate(spark, double_array_literal([])) == []


def test_special_characters_in_column_names_are_escaped(spark):
    name = "a `b`.c"
    assert project(project(spark.range(1), **{name: "7"}), x=ident(name)).first().x == 7


@pytest.mark.parametrize(
    ("top", "bottom", "unbounded", "guarded"),
    [
        (6.0, 3.0, 2.0, 2.0),
        (6.0, -0.0, math.inf, None),
        (-6.0, 0.0, -math.inf, None),
        (0.0, 0.0, None, None),
        (None, 0.0, None, None),
        (6.0, None, None, None),
    ],
)
def test_division_handles_zeros_and_nulls(spark, top, bottom, unbounded, guarded):
    operands = [f"double({literal(x)})" for x in (top, bottom)]
    assert evaluate(spark, numeric.divide_or_infinity(*operands)) == unbounded
    assert evaluate(spark, numeric.safe_divide(*operands)) == guarded


def test_sigmoid_stays_strictly_between_zero_and_one(spark):
    lowest, midpoint, highest = evaluate_each(
        spark, numeric.sigmoid, [-1000.0, 0.0, 1000.0]
    )
    assert lowest == approx(1 / (1 + math.exp(35)), abs=0)
    assert midpoint == 0.5 and highest < 1


def test_correlation_is_null_for_constant_column(spark):
    df = create_small_df(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], "x double, y double"
    )
    agg_exprs = {
        "constant": numeric.pearson("x", "y"),
        "opposed": numeric.pearson("y", "-y"),
    }
    assert tuple(aggregate(df, [], **agg_exprs).first()) == (None, approx(-1.0))


def test_labels_at_threshold_boundaries(spark):
    strengths = evaluate_each(
        spark, labels.iv_strength, [0.0199, 0.02, 0.1, 0.3, 0.5, None]
    )
    assert strengths[:4] == ["useless", "weak", "medium", "strong"]
    assert "leakage" in strengths[4] and strengths[5] is None
    verdicts = evaluate_each(spark, labels.psi_verdict, [0.099, 0.1, 0.25, 0.251])
    assert verdicts == ["stable", "moderate", "moderate", "review"]
    assert evaluate_each(spark, labels.score_band, [519.9, 520.0, 640.0]) == [
        "<520",
        "520-560",
        "640+",
    ]


def test_year_month_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert (
        evaluate(session, numeric.year_month("TIMESTAMP_NTZ '2024-03-31 23:59:59'"))
        == "2024-03"
    )
