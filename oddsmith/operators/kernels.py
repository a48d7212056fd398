"""NumPy kernels that compute partial sums over the partitions of a ``RowMatrix``."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from oddsmith.functions.numeric import LOG_EPSILON, LOG_ODDS_LIMIT

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a block and its products to fit in the CPU cache.
_BLOCK_ROWS = 2000
_MAX_CATEGORY_STEPS = 500
_CATEGORY_TOLERANCE = 1e-8


def iter_blocks(batches: Iterable[pa.RecordBatch], grouped: bool) -> Iterator[pa.Table]:
    """Yield a partition in small blocks. If ``grouped``, split only before vectors starting with 1."""
    buffer = []
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            chunk = batch.slice(start, _BLOCK_ROWS)
            boundaries = (
                np.flatnonzero(as_matrix(chunk)[:, 0]) if grouped else [len(chunk)]
            )
            if len(boundaries):
                if table := pa.Table.from_batches([*buffer, chunk[: boundaries[-1]]]):
                    yield table
                buffer, chunk = [], chunk[boundaries[-1] :]
            buffer.append(chunk)
    if any(buffer):
        yield pa.Table.from_batches(buffer)


def as_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column of equal-length lists to a 2D array, with nulls as NaN."""
    return np.asarray(pc.list_flatten(table["vector"])).reshape(len(table), -1)


def sum_batches(
    summarize: Callable[[np.ndarray], np.ndarray],
    grouped: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum ``summarize`` over a partition's blocks and yield the total as a single vector."""
    total = None
    for block in iter_blocks(batches, grouped):
        partial_sum = summarize(as_matrix(block)).ravel()
        total = partial_sum if total is None else total + partial_sum
    if total is not None:
        yield pa.record_batch(
            [pa.ListArray.from_arrays([0, len(total)], total)], ["vector"]
        )


def column_sums(block: np.ndarray) -> np.ndarray:
    """Return the sum of each column."""
    return block.sum(axis=0)


def cross_products(block: np.ndarray) -> np.ndarray:
    """Return the Gram matrix: the dot product of every pair of columns."""
    return block.T @ block


def logistic_sums(
    models: Sequence[tuple[Sequence[int], np.ndarray]], block: np.ndarray
) -> np.ndarray:
    """Concatenate ``_newton_sums`` by class, then by model.

    Rows are ``[label, 1, inputs...]``, and ``models`` holds (columns, coefficients) pairs.
    """
    sums = []
    for label in (0, 1):
        class_rows = block[block[:, 0] == label]
        for columns, point in models:
            inputs = class_rows.take(columns, axis=1)
            sums.append(_newton_sums(inputs, label, inputs @ point))
    return np.concatenate(sums)


def reliability_sums(point: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return per-class cross products: unweighted, curvature-weighted and squared-error-weighted.

    Rows are ``[label, 1, inputs...]``.
    """
    label, inputs = block[:, 0], block[:, 1:]
    p = _sigmoid(inputs @ point)
    weights = (1.0, p * (1 - p), (label - p) ** 2)
    return np.array(
        [inputs.T * (w * (label == y)) @ inputs for w in weights for y in (0, 1)]
    )


class OneHotCost:
    """Weighted, penalised logistic cost with the rare-category coefficients profiled out.

    Rows are ``[is_group_start, is_rare, label, offset, numeric values..., one-hot indices...]``.
    A group is either all rows of a rare category or a single other row. Each one-hot index is the
    position of an active indicator, counted from the first numeric value; NaN means none is active.
    """

    def __init__(self, n_numeric: int, class_weights: np.ndarray, l2: float) -> None:
        self._n_numbers = n_numeric
        self._class_weights = class_weights
        self._l2 = l2

    def sums(self, point: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Return the cost, gradient and flattened Hessian with respect to the dense coefficients.

        The penalty on the dense coefficients is not included.
        """
        numeric, indices = self._inputs(point, block)
        category_ids, rare_coefs, log_odds = self._solved(point, block)
        label, p = block[:, 2], _sigmoid(log_odds)
        weight = self._class_weights[label.astype(np.intp)]
        loss = (
            weight @ np.logaddexp(0.0, (1 - 2 * label) * log_odds)
            + self._l2 * rare_coefs @ rare_coefs / 2
        )
        curvature = weight * p * (1 - p)
        n_numeric = self._n_numbers
        n_params = len(point)

        def sum_inputs_by_group(
            weights: np.ndarray, group_ids: np.ndarray, n_groups: int
        ) -> np.ndarray:
            """Return the weighted sum of the input vectors in each group."""
            flat_indices = np.hstack(
                [np.broadcast_to(np.arange(n_numeric), numeric.shape), indices]
            )
            values = np.hstack([numeric, np.ones(indices.shape)]) * weights[:, None]
            flat_indices += group_ids[:, None] * (n_params + 1)
            sums = np.bincount(
                flat_indices.ravel(), values.ravel(), n_groups * (n_params + 1)
            )
            return sums.reshape(n_groups, -1)[:, :n_params]

        pair_indices = (
            indices[:, :, None] * (n_params + 1) + indices[:, None, :]
        ).ravel()
        hessian = np.bincount(
            pair_indices, curvature.repeat(indices.shape[1] ** 2), (n_params + 1) ** 2
        )
        hessian = hessian.reshape(n_params + 1, -1).astype(float)
        for idx, column in enumerate(numeric.T * curvature):
            cross_terms = np.bincount(
                indices.ravel(), column.repeat(indices.shape[1]), n_params + 1
            )
            hessian[idx] = hessian[:, idx] = cross_terms
        hessian[:n_numeric, :n_numeric] = numeric.T * curvature @ numeric
        # Schur complement: rare coefficients are refitted after each dense step, reducing curvature.
        cross_hessian = sum_inputs_by_group(curvature, category_ids, len(rare_coefs))[
            1:
        ]
        hessian = (
            hessian[:n_params, :n_params]
            - cross_hessian.T / (cross_hessian[:, 0] + self._l2) @ cross_hessian
        )
        gradient = sum_inputs_by_group(
            weight * (p - label), np.zeros_like(category_ids), 1
        )[0]
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def coefficients(
        self, point: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each rare category's row count and coefficient from its (category, vector) rows."""
        for table in iter_blocks(batches, grouped=True):
            block = as_matrix(table)
            category_ids, rare_coefs, _ = self._solved(point, block)
            categories = table.column(0).filter(block[:, 0] == 1).combine_chunks()
            columns = {
                "category": categories,
                "n_rows": np.bincount(category_ids)[1:],
                "value": rare_coefs[1:],
            }
            yield pa.record_batch(columns)

    def _inputs(
        self, point: np.ndarray, block: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        numeric, indices = np.hsplit(block[:, 4:], [self._n_numbers])
        return numeric, np.nan_to_num(indices, nan=len(point)).astype(np.intp)

    def _solved(self, point: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return per-row rare-category IDs (0 for none), their optimal coefficients and the log-odds."""
        numeric, indices = self._inputs(point, block)
        is_group_start, is_rare, label, offset = block[:, :4].T
        dense_log_odds = numeric @ point[: self._n_numbers] + np.append(point, 0.0)[
            indices
        ].sum(axis=1)
        category_ids = (np.cumsum(is_group_start * is_rare) * is_rare).astype(np.intp)
        weight = self._class_weights[label.astype(np.intp)] * is_rare
        rare_coefs = np.zeros(category_ids.max() + 1)
        for _ in range(_MAX_CATEGORY_STEPS):
            p = _sigmoid(dense_log_odds + offset + rare_coefs[category_ids])
            gradient = (
                np.bincount(category_ids, weight * (p - label)) + self._l2 * rare_coefs
            )
            curvature = np.bincount(category_ids, weight * p * (1 - p)) + self._l2
            step = gradient[1:] / curvature[1:]
            # Damp the Newton step just enough that the logistic loss cannot increase.
            rare_coefs[1:] -= np.sign(step) * np.log1p(np.abs(step))
            if not (np.abs(step) > _CATEGORY_TOLERANCE).any():
                return (
                    category_ids,
                    rare_coefs,
                    dense_log_odds + offset + rare_coefs[category_ids],
                )
        raise ArithmeticError("a rare category's coefficient did not converge")


def descent_sums(point: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return the loss and its gradient, guarding against overflow and log(0).

    Rows are ``[bad weight, good weight, 1, inputs...]``.
    """
    bad_weight = block[:, 0]
    good_weight = block[:, 1]
    inputs = block[:, 2:]
    p = 1.0 / (1.0 + np.exp(-np.clip(inputs @ point, -LOG_ODDS_LIMIT, LOG_ODDS_LIMIT)))
    loss = -(
        bad_weight @ np.log(p + LOG_EPSILON)
        + good_weight @ np.log(1.0 - p + LOG_EPSILON)
    )
    return np.append(loss, ((bad_weight + good_weight) * p - bad_weight) @ inputs)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _newton_sums(inputs: np.ndarray, label: int, log_odds: np.ndarray) -> np.ndarray:
    """Return the row count, loss, gradient and flattened Hessian for rows of one class."""
    sign = 1.0 - 2.0 * label
    loss = np.logaddexp(0.0, sign * log_odds)
    error = np.exp(sign * log_odds - loss)
    weighted_inputs = inputs * np.sqrt(error * np.exp(-loss))[:, None]
    return np.concatenate(
        [
            [len(inputs), loss.sum()],
            sign * (error @ inputs),
            (weighted_inputs.T @ weighted_inputs).ravel(),
        ]
    )
