"""Intercept calibration to match a model's mean prediction to the observed default rate."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from oddsmith.functions.sql import aggregate, ident, literal, project
from oddsmith.operators.logistic import ConvergenceError

_RATE_TOLERANCE = 1e-12
_MAX_PASSES = 100


def shifted_probability(log_odds: str, shift: float | None) -> str:
    """Return SQL for the probability after adding ``shift`` to the log-odds."""
    return f"1D / (1D + exp(-({log_odds} + {literal(shift)})))"


def intercept_shift(rows: DataFrame, log_odds: str, label: str) -> float | None:
    """Solve for the shift that makes the mean probability equal the mean label.

    Applies Newton's method to the logit of the mean probability, which is nearly linear in the
    shift, so it converges in about four passes. Falls back to bisection if a step leaves the
    current bracket. Returns None if either class is absent.
    """
    z = ident(log_odds)
    target_rate, z_min, z_mean, z_max = aggregate(
        rows,
        [],
        rate=f"avg({ident(label)})",
        low=f"min({z})",
        mean=f"avg({z})",
        high=f"max({z})",
    ).first()
    if target_rate in (None, 0.0, 1.0):
        return None
    target_logit = _logit(target_rate)
    low = target_logit - z_max
    shift = target_logit - z_mean
    high = target_logit - z_min
    for _ in range(_MAX_PASSES):
        predictions_df = project(rows, p=shifted_probability(z, shift))
        mean_prob, slope = aggregate(
            predictions_df, [], mean="avg(p)", slope="avg(p * (1 - p))"
        ).first()
        if abs(mean_prob - target_rate) <= _RATE_TOLERANCE:
            return shift
        low, high = (shift, high) if mean_prob < target_rate else (low, shift)
        if slope > 0 and 0 < mean_prob < 1:
            shift += (
                (target_logit - _logit(mean_prob)) * mean_prob * (1 - mean_prob) / slope
            )
        if not low < shift < high:
            shift = (low + high) / 2
    raise ConvergenceError(
        f"the intercept shift did not converge in {_MAX_PASSES} passes"
    )


def _logit(p: float) -> float:
    return math.log(p / (1 - p))
