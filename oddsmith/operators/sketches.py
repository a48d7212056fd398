"""Mergeable aggregates and sketches computed in a single, fully parallel scan.

Uses two-level tree aggregation: each task's partial results are merged into one of several buckets,
and the buckets are then merged. No task therefore merges more than a small fraction of the partial
results, however many tasks the scan has.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from oddsmith.functions.sql import aggregate, double_array_literal, extend, ident
from oddsmith.runtime import stage_width

# Quantile rank error is below 0.04% with 99% confidence; 0.1% is seven standard deviations away.
# Distinct counts have a typical relative error of 0.8%.
_QUANTILE_SKETCH_SIZE = 8192
_DISTINCT_SKETCH_BITS = 14


class MergeableAggregate(NamedTuple):
    """A SQL aggregate expression and the name of the function that merges its partial results."""

    aggregate: str
    merge: str


def compute_aggregates(
    rows: DataFrame, by: Sequence[str], /, **aggs: MergeableAggregate
) -> DataFrame:
    """Compute the named aggregates in two stages, returning one row per ``by`` group."""
    n_buckets = math.isqrt(stage_width(rows.sparkSession))
    bucketed_df = extend(rows, _lane=f"spark_partition_id() % {n_buckets}")
    partial_df = aggregate(
        bucketed_df, [*by, "_lane"], **{name: x.aggregate for name, x in aggs.items()}
    )
    merge_exprs = {name: f"{x.merge}({ident(name)})" for name, x in aggs.items()}
    return aggregate(partial_df, by, **merge_exprs)


def build_distribution_aggregates(
    expr: str, prefix: str = ""
) -> dict[str, MergeableAggregate]:
    """Build aggregates for a double's exact ``size``, ``low`` and ``high``, and a KLL ``sketch``."""
    sketch = f"kll_sketch_agg_double({expr}, {_QUANTILE_SKETCH_SIZE})"
    return {
        f"{prefix}size": MergeableAggregate(f"count({expr})", "sum"),
        f"{prefix}low": MergeableAggregate(f"min({expr})", "min"),
        f"{prefix}high": MergeableAggregate(f"max({expr})", "max"),
        f"{prefix}sketch": MergeableAggregate(sketch, "kll_merge_agg_double"),
    }


def approx_quantiles_sql(probabilities: Iterable[float], prefix: str = "") -> str:
    """Build SQL for an array of approximate quantiles, or null if there are no values.

    The expression reads the columns defined by ``build_distribution_aggregates``.
    """
    size = ident(f"{prefix}size")
    sketch = ident(f"{prefix}sketch")
    return f"IF({size} > 0, kll_sketch_get_quantile_double({sketch}, {double_array_literal(probabilities)}), NULL)"


def build_hll_aggregate(expr: str) -> MergeableAggregate:
    """Build a HyperLogLog sketch aggregate for use with ``hll_sketch_estimate``."""
    return MergeableAggregate(
        f"hll_sketch_agg({expr}, {_DISTINCT_SKETCH_BITS})", "hll_union_agg"
    )
