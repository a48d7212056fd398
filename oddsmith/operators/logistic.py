"""Distributed L2-penalised logistic regression using Newton's method.

The cost is the weighted mean cross-entropy plus ``l2 * sum(w ** 2) / (2 * n)``; the intercept is
not penalised. Scorecard inputs are tall and narrow, so passes over the data dominate the runtime.
Newton's method needs about five where L-BFGS needs dozens, and any number of models can share them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions.numeric import total
from oddsmith.functions.sql import ident, literal
from oddsmith.operators import kernels
from oddsmith.operators.correlation import (
    Correlations,
    correlations_from_cross_products,
)
from oddsmith.operators.matrix import RowMatrix

logger = logging.getLogger(__name__)

DEFAULT_L2 = 1e-3
GRADIENT_TOLERANCE = 1e-6
MAX_ITERATIONS = 100

_DECREMENT_TOLERANCE = 1e-11
_COST_TOLERANCE = 1e-12
# Splits a step evenly across identical inputs, even without a penalty. The minimum is unaffected.
_DAMPING = 1e-10


class ConvergenceError(ArithmeticError):
    """Raised when a solver does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class Objective:
    """Settings for one model. ``inputs`` defaults to all; ``balanced`` weights classes equally."""

    inputs: Sequence[str] | None = None
    l2: float = DEFAULT_L2
    balanced: bool = True


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients by input name, with the cost at the start of each accepted step.

    ``correlations`` holds the input correlations on the training data, a by-product of the fit.
    """

    intercept: float
    coefficients: Mapping[str, float]
    costs: Sequence[float] = ()
    converged: bool = True
    correlations: Correlations = field(default_factory=dict, compare=False, repr=False)

    def log_odds(self, inputs: Mapping[str, str]) -> str:
        """Return SQL for the log-odds of label 1, given a SQL expression for each input."""
        terms = [
            f"{literal(w)} * {inputs[name]}" for name, w in self.coefficients.items()
        ]
        return total(self.intercept, terms)


def normalised_class_weights(
    class_sizes: Sequence[float], balanced: bool
) -> np.ndarray:
    """Return the per-row weight of each class, normalised to sum to 1 over all rows."""
    sizes = np.asarray(class_sizes, dtype=float)
    if not sizes.all():
        raise ValueError("cannot fit on rows that lack a class")
    return 0.5 / sizes if balanced else np.full(2, 1.0 / sizes.sum())


class NewtonSolver:
    """Newton solver state for one model. ``point`` is the intercept followed by the coefficients."""

    def __init__(self, start: np.ndarray, l2: float, balanced: bool) -> None:
        self.point = start
        self.costs: list[float] = []
        self.converged = False
        self.balanced = balanced
        self._n_passes = 0
        self._accepted = start
        self._ridge = np.append(0.0, np.full(len(start) - 1, float(l2)))

    def finished(self, max_passes: int) -> bool:
        """Return whether the fit converged. Raise ``ConvergenceError`` if it is out of passes."""
        if not self.converged and self._n_passes >= max_passes:
            raise ConvergenceError(f"logistic fit did not converge; {self._history()}")
        return self.converged

    def advance(self, mean_stats: np.ndarray, n_rows: float) -> None:
        """Take a Newton step, or backtrack if the cost increased.

        ``mean_stats`` holds the mean loss, gradient and flattened Hessian at ``point``.
        """
        n_params = len(self.point)
        ridge = self._ridge / n_rows
        cost = float(mean_stats[0] + ridge @ self.point**2 / 2)
        self._n_passes += 1
        if self.costs and cost > self.costs[-1] + _COST_TOLERANCE:
            self.point, self.converged = (self.point + self._accepted) / 2, False
            return
        if not np.isfinite(mean_stats).all():
            raise ValueError("model inputs must be finite and not null")
        gradient = mean_stats[1 : n_params + 1] + ridge * self.point
        hessian = mean_stats[n_params + 1 :].reshape(n_params, n_params) + np.diag(
            ridge + _DAMPING
        )
        step = np.linalg.solve(hessian, gradient)
        if self.balanced and not self.point.any():
            # The step from zero is a least-squares fit. Dividing by its unexplained variance gives
            # the linear discriminant, which lies close enough to the minimum to save two passes.
            step /= max(1.0 - gradient @ step, 0.25)
        self.costs.append(cost)
        self._accepted, self.point = self.point, self.point - step
        self.converged = bool(
            np.abs(gradient).max() <= GRADIENT_TOLERANCE
            and gradient @ step <= _DECREMENT_TOLERANCE
        )
        if self.converged:
            logger.info("logistic fit converged; %s", self._history())

    def _history(self) -> str:
        return f"cost per iteration: {', '.join(f'{cost:.10f}' for cost in self.costs)}"


def fit_logistic(
    df: DataFrame,
    inputs: Mapping[str, str],
    label: str,
    objectives: Sequence[Objective] = (Objective(),),
    max_passes: int = MAX_ITERATIONS,
) -> list[LogisticModel]:
    """Fit one model per objective on SQL ``inputs`` and a 0/1 ``label``.

    ``df`` is scanned once per step, so it should be materialized. Raises ``ValueError`` if either
    class is absent, and ``ConvergenceError`` rather than returning an unconverged model.
    """
    matrix = RowMatrix(df, [ident(label), "1", *inputs.values()])
    column_index = {name: idx for idx, name in enumerate(inputs, 2)}
    model_inputs = [
        list(inputs if objective.inputs is None else objective.inputs)
        for objective in objectives
    ]
    solver_columns, initial_hessians = {}, {}
    for input_names, objective in zip(model_inputs, objectives):
        solver = NewtonSolver(
            np.zeros(1 + len(input_names)), objective.l2, objective.balanced
        )
        solver_columns[solver] = [1, *(column_index[name] for name in input_names)]
    while active_solvers := [
        solver for solver in solver_columns if not solver.finished(max_passes)
    ]:
        models = [(solver_columns[solver], solver.point) for solver in active_solvers]
        sums = matrix.sum(partial(kernels.logistic_sums, models)).reshape(2, -1)
        end_offsets = np.cumsum(
            [2 + len(point) + len(point) ** 2 for _, point in models]
        )
        for solver, model_sums in zip(
            active_solvers, np.split(sums, end_offsets, axis=1)
        ):
            class_weights = normalised_class_weights(model_sums[:, 0], solver.balanced)
            solver.advance(class_weights @ model_sums[:, 1:], model_sums[:, 0].sum())
            # At zero every row has the same curvature, so the Hessian is a scaled Gram matrix.
            initial_hessians.setdefault(
                solver, model_sums[:, 2 + len(solver.point) :].sum(axis=0)
            )

    fitted_models = []
    for input_names, solver in zip(model_inputs, solver_columns):
        intercept, *weights = solver.point.tolist()
        coefficients = dict(zip(input_names, weights))
        costs = tuple(solver.costs)
        correlations = correlations_from_cross_products(
            input_names, initial_hessians[solver]
        )
        fitted_models.append(
            LogisticModel(
                intercept, coefficients, costs, solver.converged, correlations
            )
        )
    return fitted_models
