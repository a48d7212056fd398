"""Pairwise correlations between model inputs and detection of redundant features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.operators import kernels
from oddsmith.operators.matrix import RowMatrix

# Correlations that agree to this many decimals count as tied.
R_DECIMALS = 9

Correlations = Mapping[tuple[str, str], float | None]


def correlations(df: DataFrame, inputs: Mapping[str, str]) -> Correlations:
    """Compute Pearson's r for every pair of SQL inputs in one pass.

    Pairs are keyed in input order, and r is None if either input is constant. Inputs must not be
    null, and should be centred to avoid precision loss in their variances.
    """
    cross_products = RowMatrix(df, ["1", *inputs.values()]).sum(kernels.cross_products)
    return correlations_from_cross_products(list(inputs), cross_products)


def correlations_from_cross_products(
    names: Sequence[str], cross_products: np.ndarray
) -> Correlations:
    """Compute correlations from any multiple of the flattened Gram matrix of ``[1, inputs...]``."""
    moments = cross_products.reshape(len(names) + 1, -1) / cross_products[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    has_variance = covariance.diagonal() > 1e-12 * moments.diagonal()[1:]
    std_devs = np.sqrt(np.where(has_variance, covariance.diagonal(), 1.0))
    r = np.clip(covariance / np.outer(std_devs, std_devs), -1.0, 1.0)
    return {
        (names[i], names[j]): (
            float(r[i, j]) if has_variance[i] and has_variance[j] else None
        )
        for i, j in combinations(range(len(names)), 2)
    }


def strongest_pairs(pairs: Correlations, limit: int) -> list[tuple[str, str, float]]:
    """Return the top ``limit`` pairs by absolute correlation, breaking ties by input order."""
    valid_pairs = [(a, b, r) for (a, b), r in pairs.items() if r is not None]
    return sorted(valid_pairs, key=lambda pair: -round(abs(pair[2]), R_DECIMALS))[
        :limit
    ]


def find_redundant_features(
    ranked_features: Sequence[str], pairs: Correlations, max_abs_r: float
) -> dict[str, str]:
    """Greedily find features that are too correlated with a higher-ranked, retained feature.

    Maps each one to the first retained feature whose absolute r with it exceeds ``max_abs_r``.
    """
    retained, redundant = [], {}
    for feature in ranked_features:
        correlated = [
            other for other in retained if abs(pairs[other, feature] or 0.0) > max_abs_r
        ]
        if correlated:
            redundant[feature] = correlated[0]
        else:
            retained.append(feature)
    return redundant
