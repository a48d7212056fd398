"""Naive in-memory reference implementations of the statistics, used to verify the Spark results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd

SCORE_FACTOR = 40 / math.log(2)


def quantiles(values, n_parts: int) -> list[float]:
    sorted_values = sorted(x for x in values if x is not None and math.isfinite(x))
    result = []
    for k in range(n_parts + 1 if sorted_values else 0):
        index, remainder = divmod(k * (len(sorted_values) - 1), n_parts)
        lower = sorted_values[index]
        result.append(
            lower + (sorted_values[index + 1] - lower) * (remainder / n_parts)
            if remainder
            else lower
        )
    return result


def inner_cuts(values, n_bins: int = 10) -> list[float]:
    return sorted(set(quantiles(values, n_bins)))[1:-1]


def pairwise_auc(risk, labels) -> float:
    risk = np.asarray(risk)
    labels = np.asarray(labels)
    bad = risk[labels == 1, None]
    good = risk[None, labels == 0]
    return float((bad > good).mean() + (bad == good).mean() / 2)


def ks_distance(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    bad = scores[labels == 1]
    good = scores[labels == 0]
    return max(abs((bad <= x).mean() - (good <= x).mean()) for x in set(scores))


def population_stability_index(expected, actual) -> float:
    cuts = inner_cuts(expected)
    histograms = [
        Counter(bisect_right(cuts, x) for x in sample) for sample in (expected, actual)
    ]
    proportions = (
        [counts[k] / counts.total() or 1e-4 for counts in histograms]
        for k in range(len(cuts) + 1)
    )
    return sum((a - e) * math.log(a / e) for e, a in proportions)


def sigmoid(z):
    return 0.5 * (1 + np.tanh(z / 2))


def row_weights(labels: np.ndarray, balanced: bool = True) -> np.ndarray:
    return (
        len(labels) / (2 * np.bincount(labels))[labels]
        if balanced
        else np.ones(len(labels))
    )


def fit_logistic_regression(
    inputs, labels, l2: float = 1e-3, balanced: bool = True
) -> np.ndarray:
    """Fit with damped Newton steps until convergence and return the intercept and coefficients."""
    labels = np.asarray(labels)
    x = np.column_stack([np.ones(len(labels)), inputs])
    weights = row_weights(labels, balanced)
    ridge = np.diag([0.0] + [l2] * (x.shape[1] - 1))
    coefficients = np.zeros(x.shape[1])
    for _ in range(200):
        p = sigmoid(x @ coefficients)
        gradient = x.T @ (weights * (p - labels)) + ridge @ coefficients
        if np.abs(gradient).max() < 1e-10:
            return coefficients
        coefficients -= 0.7 * np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + ridge, gradient
        )
    raise AssertionError("the brute-force fit did not converge")


class ReferenceWoeEncoder:
    """Binning, WoE encoding and standardization of a pandas DataFrame, fitted on ``train_mask``."""

    def __init__(
        self,
        df: pd.DataFrame,
        train_mask,
        candidates,
        cut_on=None,
        n_bins=10,
        smoothing=0.5,
    ) -> None:
        self.labels = df["target"].fillna(0).to_numpy(int)
        self.fitting = np.asarray(train_mask)
        self.bins, self.evidence, self.iv = {}, {}, {}
        for name in candidates.names:
            values = df[name]
            if name in candidates.numeric:
                values = values.astype(float)
                cuts = inner_cuts(
                    values[self.fitting if cut_on is None else cut_on], n_bins
                )
                values = [
                    None if math.isnan(x) else bisect_left(cuts, x) for x in values
                ]
            bin_labels = ["Missing" if pd.isna(x) else str(x) for x in values]
            self.bins[name] = np.array(bin_labels, dtype=object)
            self._fit_evidence(name, smoothing)
        self.woe = pd.DataFrame(
            {
                name: [self.evidence[name].get(bin_, 0.0) for bin_ in self.bins[name]]
                for name in self.bins
            }
        )
        train_woe = self.woe[self.fitting]
        self.mean = train_woe.mean()
        self.std = train_woe.std(ddof=0).where(train_woe.nunique() > 1, 1.0)
        self.scaled = (self.woe - self.mean) / self.std

    def _fit_evidence(self, name: str, smoothing: float) -> None:
        counts = Counter(zip(self.bins[name][self.fitting], self.labels[self.fitting]))
        bins = sorted({bin_ for bin_, _ in counts})
        good, bad = (
            np.array([counts[bin_, label] + smoothing for bin_ in bins])
            for label in (0, 1)
        )
        good, bad = good / good.sum(), bad / bad.sum()
        self.evidence[name] = dict(zip(bins, np.log(good / bad)))
        self.iv[name] = float((good - bad) @ np.log(good / bad))

    def kept(self, min_iv: float, candidates: Sequence[str] | None = None) -> list[str]:
        selected = [
            name
            for name in self.iv
            if self.iv[name] >= min_iv and (candidates is None or name in candidates)
        ]
        return sorted(selected, key=lambda name: -round(self.iv[name], 12))

    def fit(self, features: Sequence[str], **options) -> np.ndarray:
        inputs = self.scaled.loc[self.fitting, list(features)]
        return fit_logistic_regression(inputs, self.labels[self.fitting], **options)

    def log_odds(self, features: Sequence[str], **options) -> np.ndarray:
        coefficients = self.fit(features, **options)
        return (
            coefficients[0]
            + (self.scaled[list(features)] * coefficients[1:]).sum(axis=1).to_numpy()
        )

    def scores(self, features: Sequence[str]) -> np.ndarray:
        return np.clip(
            600 - SCORE_FACTOR * (math.log(20) + self.log_odds(features)), 300, 850
        )

    def points(self, features: Sequence[str]) -> pd.DataFrame:
        features = list(features)
        return (
            -SCORE_FACTOR
            * self.woe[features]
            * self.fit(features)[1:]
            / self.std[features]
        )
