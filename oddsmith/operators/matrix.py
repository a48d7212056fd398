"""Distributed sums of small matrix products over the rows of a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from oddsmith.functions.hints import disable_codegen_if_wide
from oddsmith.functions.sql import array_of, project
from oddsmith.operators import kernels

FAN_IN = 64

_VECTOR_SCHEMA = StructType().add("vector", ArrayType(DoubleType()))


def vector_of(expressions: Sequence[str]) -> str:
    """Build SQL for an array of doubles, which converts to Arrow much faster than separate columns."""
    return array_of(disable_codegen_if_wide([f"double({x})" for x in expressions]))


class RowMatrix:
    """A tall-and-skinny distributed matrix with one column per SQL expression and NaN for null.

    Each task reduces its Arrow batches to one small array. These partial sums are combined by tree
    aggregation with a fan-in of up to roughly ``FAN_IN``. If ``grouped``, the first column must be
    1 on the first row of each contiguous group, and groups are never split across blocks.
    """

    def __init__(
        self, rows: DataFrame, expressions: Sequence[str], grouped: bool = False
    ) -> None:
        self._vectors = project(rows, vector=vector_of(expressions))
        self._grouped = grouped
        self._n_tasks = rows.select().rdd.getNumPartitions()

    def sum(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``block_fn(block)`` over disjoint blocks covering all rows."""
        partial_sums = _sum_per_partition(self._vectors, block_fn, self._grouped)
        n_partitions = self._n_tasks
        while (n_partitions := math.ceil(n_partitions / FAN_IN)) > 1:
            partial_sums = _sum_per_partition(
                partial_sums.repartition(n_partitions), kernels.column_sums, False
            )
        collected = partial_sums.toArrow()
        if not len(collected):
            raise ValueError("there are no rows to fit on")
        return kernels.as_matrix(collected).sum(axis=0)


def _sum_per_partition(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray], grouped: bool
) -> DataFrame:
    return vectors.mapInArrow(
        partial(kernels.sum_batches, block_fn, grouped), _VECTOR_SCHEMA
    )
