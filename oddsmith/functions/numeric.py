"""Arithmetic with explicit rules for missing values, zero denominators and infinities.

Null and NaN both mean missing. Results do not depend on whether ANSI mode is on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.functions.hints import disable_codegen_if_wide
from oddsmith.functions.sql import ident, literal

INFINITY = "double('inf')"
DAYS_PER_YEAR = 365.25
LOG_ODDS_LIMIT = 35.0
LOG_EPSILON = 1e-12


def present(x: str) -> str:
    """Cast ``x`` to double, replacing NaN with null."""
    return f"nanvl(double({x}), NULL)"


def is_finite(x: str) -> str:
    """Check that ``x`` is finite. Spark orders NaN above infinity, so one test excludes both."""
    return f"abs({x}) < {INFINITY}"


def finite_or_null(x: str) -> str:
    """Return ``x``, or null if it is NaN or infinite."""
    return f"IF({is_finite(x)}, {x}, NULL)"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.selectExpr(
        *(
            (
                f"{present(ident(name))} AS {ident(name)}"
                if dtype in ("double", "float")
                else ident(name)
            )
            for name, dtype in df.dtypes
        )
    )


def flag(condition: str) -> str:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def days_to_years_ago(day_offset: str) -> str:
    """Convert a negative day offset to a positive number of years."""
    return f"(0D - {day_offset}) / {literal(DAYS_PER_YEAR)}"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null for a zero denominator."""
    return f"try_divide({numerator}, {denominator})"


def divide_or_infinity(numerator: str, denominator: str) -> str:
    """Divide, returning infinity with the numerator's sign for x/0 and null for 0/0."""
    zero_div_result = f"IF({numerator} = 0, NULL, signum({numerator}) * {INFINITY})"
    return f"IF({denominator} = 0, {zero_div_result}, {safe_divide(numerator, denominator)})"


def row_non_null_count(values: Sequence[str]) -> str:
    """Count the non-null values in a row."""
    return "(" + " + ".join(flag(f"{x} IS NOT NULL") for x in values) + ")"


def row_mean(values: Sequence[str]) -> str:
    """Compute the row-wise mean, ignoring nulls."""
    return safe_divide(
        " + ".join(f"coalesce({x}, 0D)" for x in values), row_non_null_count(values)
    )


def row_std(values: Sequence[str]) -> str:
    """Compute the sample standard deviation of a row's non-null values; null if fewer than two."""
    mean = row_mean(values)
    count = row_non_null_count(values)
    sum_squares = " + ".join(
        f"coalesce(({x} - {mean}) * ({x} - {mean}), 0D)" for x in values
    )
    return f"IF({count} > 1, sqrt({safe_divide(sum_squares, f'{count} - 1')}), NULL)"


def clip(x: str, low: float, high: float) -> str:
    """Clip a non-null ``x`` to [low, high]."""
    return f"least(greatest({x}, {literal(low)}), {literal(high)})"


def sigmoid(log_odds: str) -> str:
    """Convert non-null log-odds to a probability, clipped so that it is never exactly 0 or 1."""
    return f"1D / (1D + exp(-{clip(log_odds, -LOG_ODDS_LIMIT, LOG_ODDS_LIMIT)}))"


def log_loss(probability: str, label: str) -> str:
    """Compute the per-row cross-entropy for a 0/1 label."""
    return f"-ln(IF({label} = 1, {probability}, 1D - {probability}) + {literal(LOG_EPSILON)})"


def pearson(x: str, y: str) -> str:
    """Aggregate two non-null columns into their Pearson correlation; null if either is constant."""
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    non_constant = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({non_constant}, {safe_divide(f'covar_pop({x}, {y})', stddev_product)}, NULL)"


def total(start: float, terms: Sequence[str]) -> str:
    """Sum ``start`` and the terms in a fixed order, so equal inputs give identical results."""
    return (
        "(" + " + ".join([literal(float(start)), *disable_codegen_if_wide(terms)]) + ")"
    )


def year_month(timestamp: str) -> str:
    """Extract the stored year and month, e.g. ``2024-03``, regardless of the session time zone."""
    return f"substring_index(string(date({timestamp})), '-', 2)"
