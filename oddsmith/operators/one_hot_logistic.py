"""Logistic regression on numeric features and one-hot encoded features of any cardinality.

With free-text features, the number of categories and coefficients grows with the data. Only
frequent categories are included in the Newton steps. Rows of rare categories are co-located by
category once; on each pass, the task holding a category solves for its optimal coefficient and
adjusts the sums accordingly. The steps match those of a joint fit, with no category dropped or pooled.

Multiple features with rare categories are fitted by block coordinate descent: each outer iteration
fits one with the others' coefficients held fixed, until all converge. With at most one such
feature, a single outer iteration is enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions.numeric import sigmoid, total
from oddsmith.functions.sql import (
    aggregate,
    case_when,
    double_array_literal,
    extend,
    ident,
    literal,
    project,
)
from oddsmith.operators import kernels
from oddsmith.operators.logistic import (
    MAX_ITERATIONS,
    NewtonSolver,
    ConvergenceError,
    normalised_class_weights,
)
from oddsmith.operators.lookup import INLINE_ENTRIES, Lookup, top_k_per_feature
from oddsmith.operators.matrix import RowMatrix, vector_of
from oddsmith.operators.preprocess import Vocabulary, slot_column, with_category_indices
from oddsmith.runtime import run_concurrently, materialize

DENSE_CATEGORIES = INLINE_ENTRIES

_OUTER_ITERATION_TOLERANCE = 1e-6


class DenseInputs:
    """Layout of the Newton coefficient vector: intercept, numeric features, then dense categories.

    A feature's dense categories are its ``DENSE_CATEGORIES`` most frequent ones, plus any others
    with too many rows for a single task.
    """

    def __init__(self, numeric_cols: Sequence[str], vocabulary: Vocabulary) -> None:
        self.numbers = list(numeric_cols)
        self.size = 1 + len(numeric_cols)
        self.spans: dict[str, slice] = {}
        self.long_tailed: list[str] = []
        for name, n_categories in vocabulary.sizes.items():
            n_dense = min(n_categories, max(DENSE_CATEGORIES, vocabulary.n_heavy[name]))
            self.spans[name] = slice(self.size, self.size + n_dense)
            self.size += n_dense
            self.long_tailed += [name] * (n_dense < n_categories)
        slot_expr = case_when(
            (
                f"feature = {literal(name)} AND popularity <= {span.stop - span.start}",
                f"popularity + {span.start - 1}",
            )
            for name, span in self.spans.items()
        )
        max_dense = max([DENSE_CATEGORIES, *vocabulary.n_heavy.values()])
        top_categories = extend(
            top_k_per_feature(vocabulary.table, "category", max_dense), slot=slot_expr
        )
        self._slots = Lookup(
            materialize(top_categories.filter("slot IS NOT NULL")), "category", "slot"
        )

    @property
    def columns(self) -> list[str]:
        """The columns in the output of ``place`` that the dense coefficients apply to."""
        return [*self.numbers, *map(slot_column, self.spans)]

    def place(self, rows: DataFrame) -> DataFrame:
        """Add slot columns with each dense category's coefficient index, or null for the rest."""
        return with_category_indices(rows, self._slots, list(self.spans))

    def log_odds(self, coefs: np.ndarray) -> str:
        """Build SQL for the dense part of the log-odds, evaluated on the output of ``place``."""
        numeric_terms = [
            f"{literal(w)} * {ident(x)}" for w, x in zip(coefs[1:], self.numbers)
        ]
        categorical_terms = [
            f"coalesce(get({double_array_literal(coefs[span])}, {ident(slot_column(x))} - {span.start}), 0D)"
            for x, span in self.spans.items()
        ]
        return total(coefs[0], [*numeric_terms, *categorical_terms])


@dataclass(frozen=True)
class OneHotModel:
    """A fitted model. ``rare`` holds a table of coefficients for each long-tailed feature.

    Unseen categories contribute zero to the log-odds.
    """

    vocabulary: Vocabulary
    dense: DenseInputs
    point: np.ndarray
    rare: Mapping[str, DataFrame]

    @property
    def n_inputs(self) -> int:
        return len(self.dense.numbers) + sum(self.vocabulary.sizes.values())

    def predict(self, rows: DataFrame) -> DataFrame:
        """Impute missing categories and add ``p_default``, the probability of label 1."""
        indexed = _with_offset(self.dense.place(self.vocabulary.fill(rows)), self.rare)
        log_odds = f"({self.dense.log_odds(self.point)} + _offset)"
        return project(indexed, *rows.columns, p_default=sigmoid(log_odds))


def fit_one_hot_logistic(
    rows: DataFrame,
    numeric_cols: Sequence[str],
    vocabulary: Vocabulary,
    label: str,
    l2: float = 1.0,
    balanced: bool = True,
    max_passes: int = MAX_ITERATIONS,
) -> OneHotModel:
    """Fit on finite ``numeric_cols`` and the categories of a vocabulary fitted on the same rows.

    Raises ``ConvergenceError`` if the fit needs more than ``max_passes`` outer iterations, or any
    outer iteration needs more than ``max_passes`` passes.
    """
    count_exprs = {
        name: f"count_if({ident(label)} = {y})"
        for y, name in enumerate(["good", "bad"])
    }
    dense, class_counts = run_concurrently(
        rows.sparkSession,
        lambda: DenseInputs(numeric_cols, vocabulary),
        aggregate(rows, [], **count_exprs).first,
    )
    n_rows = sum(class_counts)
    indexed = dense.place(vocabulary.fill(rows))
    cost = kernels.OneHotCost(
        1 + len(numeric_cols),
        normalised_class_weights(class_counts, balanced) * n_rows,
        l2,
    )
    columns = ["_opens", "_category IS NOT NULL", ident(label), "_offset", "1"]
    columns += map(ident, dense.columns)

    dense_coefs = np.zeros(dense.size)
    rare_coefs = {}
    n_converged = 0
    for feature in islice(cycle(dense.long_tailed or [None]), max_passes):
        before = rare_coefs.pop(feature, None)
        grouped = _colocate_rare_categories(
            _with_offset(indexed, rare_coefs), feature, [label, *dense.columns]
        )
        matrix = RowMatrix(grouped, columns, True)
        solver = NewtonSolver(dense_coefs, l2, balanced)
        while not solver.finished(max_passes):
            solver.advance(
                matrix.sum(partial(cost.sums, solver.point)) / n_rows, n_rows
            )
        dense_coefs = solver.point
        if feature:
            rare_coefs[feature] = _solve_rare_coefficients(
                grouped, columns, partial(cost.coefficients, dense_coefs)
            )
        n_converged = (
            n_converged + 1
            if before is not None and _has_converged(before, rare_coefs[feature])
            else 0
        )
        if n_converged >= len(dense.long_tailed) - 1:
            return OneHotModel(vocabulary, dense, dense_coefs, rare_coefs)
    raise ConvergenceError(f"rare categories did not converge in {max_passes} turns")


def _with_offset(indexed: DataFrame, rare_coefs: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``_offset``, the sum of each row's rare-category coefficients."""
    rows = extend(indexed, _offset="0D")
    for feature, table in rare_coefs.items():
        lookup = Lookup(extend(table, feature=literal(feature)), "category", "value")
        joined, coef_exprs = lookup.attach(rows, {feature: ident(feature)})
        rows = project(
            joined,
            *indexed.columns,
            _offset=f"_offset + coalesce({coef_exprs[feature]}, 0D)",
        )
    return rows


def _colocate_rare_categories(
    indexed: DataFrame, feature: str | None, keep: Sequence[str]
) -> DataFrame:
    """Materialize the rows with each rare ``_category`` contiguous. Other rows are not shuffled."""
    rare_category = "NULL"
    if feature:
        rare_category = (
            f"IF({ident(slot_column(feature))} IS NULL, {ident(feature)}, NULL)"
        )
    rows = project(indexed, *keep, "_offset", _category=f"string({rare_category})")
    is_first = "row_number() OVER (PARTITION BY _category ORDER BY _offset) = 1"
    dense_rows = extend(rows.filter("_category IS NULL"), _opens="true")
    return materialize(
        dense_rows.union(extend(rows.filter("_category IS NOT NULL"), _opens=is_first))
    )


def _solve_rare_coefficients(
    grouped: DataFrame, columns: Sequence[str], solve_fn: partial
) -> DataFrame:
    rows = project(
        grouped.filter("_category IS NOT NULL"), "_category", vector=vector_of(columns)
    )
    return materialize(
        rows.mapInArrow(solve_fn, "category string, n_rows long, value double")
    )


def _has_converged(before: DataFrame, after: DataFrame) -> bool:
    joined = project(before, "category", earlier="value").join(after, "category")
    return joined.filter(
        f"abs(value - earlier) > {_OUTER_ITERATION_TOLERANCE}"
    ).isEmpty()
