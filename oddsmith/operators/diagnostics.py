"""Model diagnostics: collinearity, standard errors and placement values for the DeLong AUC test."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions.sql import ident, project, stack
from oddsmith.operators import kernels
from oddsmith.operators.logistic import (
    LogisticModel,
    Objective,
    normalised_class_weights,
)
from oddsmith.operators.matrix import RowMatrix
from oddsmith.operators.metrics import cumulative_class_counts
from oddsmith.operators.salting import add_salt, salted_left_join

# Below this share of unexplained variance, an input counts as a linear combination of the others.
_MIN_UNEXPLAINED_VARIANCE_RATIO = 1e-9


class CoefficientDiagnostics(NamedTuple):
    """Variance inflation factor (None for a perfectly collinear input) and standard error."""

    vif: float | None
    std_error: float


def compute_coefficient_diagnostics(
    df: DataFrame,
    inputs: Mapping[str, str],
    label: str,
    model: LogisticModel,
    objective: Objective,
) -> dict[str, CoefficientDiagnostics]:
    """Compute the VIF and sandwich standard error for each centred input in one pass."""
    params = np.array([model.intercept, *(model.coefficients[name] for name in inputs)])
    matrix = RowMatrix(df, [ident(label), "1", *inputs.values()])
    sums = matrix.sum(partial(kernels.reliability_sums, params))
    gram, hessian, meat = sums.reshape(3, 2, len(params), len(params))
    class_sizes = gram[:, 0, 0]
    weights = (
        normalised_class_weights(class_sizes, objective.balanced) * class_sizes.sum()
    )

    ridge = np.diag([0.0, *[objective.l2] * len(inputs)])
    bread = np.linalg.pinv(np.tensordot(weights, hessian, 1) + ridge, hermitian=True)
    eigenvalues, eigenvectors = np.linalg.eigh(np.tensordot(weights**2, meat, 1))
    # Zero out rounding noise from duplicated inputs, which the weakly penalised inverse Hessian
    # (bread) would amplify.
    eigenvalues[eigenvalues < 1e-12 * eigenvalues.max()] = 0.0
    std_errors = np.sqrt((bread @ eigenvectors) ** 2 @ eigenvalues)[1:]

    moments = gram.sum(axis=0) / class_sizes.sum()
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return {
        name: CoefficientDiagnostics(
            _variance_inflation_factor(covariance, idx), float(std_errors[idx])
        )
        for idx, name in enumerate(inputs)
    }


def compute_placement_values(
    df: DataFrame, key: str, label: str, score_cols: list[str]
) -> DataFrame:
    """Compute the placement value of each row for each score column.

    ``df`` should be materialized, and higher scores must indicate lower risk.

    Returns ``key``, ``label``, ``place`` (the index in ``score_cols``), ``share_below`` (the share
    of rows scoring strictly lower) and ``placement`` (the share of the opposite class that forms a
    concordant pair with the row, counting ties as half). The mean placement of either class is the
    AUC (DeLong et al., 1988).
    """
    long_df = stack(df, map(ident, score_cols), "place", "score", [key, label])
    counts_df = cumulative_class_counts(long_df, "score", label, ["place"])
    goods_above = "(n_good_total - n_good_before - n_good / 2) / n_good_total"
    bads_below = "(n_bad_before + n_bad / 2) / n_bad_total"
    return project(
        salted_left_join(add_salt(long_df, key), counts_df, ["place", "score"]),
        key,
        label,
        "place",
        share_below="(n_bad_before + n_good_before) / (n_bad_total + n_good_total)",
        placement=f"IF({ident(label)} = 1, {goods_above}, {bads_below})",
    )


def _variance_inflation_factor(covariance: np.ndarray, idx: int) -> float | None:
    others_mask = np.arange(len(covariance)) != idx
    variance = covariance[idx, idx]
    cross_cov = covariance[idx, others_mask]
    slopes = np.linalg.lstsq(
        covariance[others_mask][:, others_mask], cross_cov, rcond=1e-12
    )[0]
    residual_var = variance - cross_cov @ slopes
    return (
        float(variance / residual_var)
        if residual_var > _MIN_UNEXPLAINED_VARIANCE_RATIO * variance
        else None
    )
