"""Column profiling: shape, missing values, moments and quantiles."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from oddsmith.functions.numeric import INFINITY, finite_or_null, safe_divide, present
from oddsmith.functions.sql import (
    aggregate,
    array_of,
    extend,
    ident,
    literal,
    name_at,
    project,
    stack,
)
from oddsmith.operators.quantiles import quantiles
from oddsmith.operators.sketches import (
    MergeableAggregate,
    build_hll_aggregate,
    build_distribution_aggregates,
    approx_quantiles_sql,
    compute_aggregates,
)
from oddsmith.runtime import run_concurrently, create_small_df

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


class Moments(NamedTuple):
    """A column's counts, and the mean and population variance of its finite values."""

    n_values: int = 0
    n_missing: int = 0
    n_infinite: int = 0
    mean: float | None = None
    variance: float | None = None


def moments_and_quantiles(
    rows: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, tuple[Moments, list[float] | None]]:
    """Return each column's moments and, if it has finite values, its exact quantiles, min and max."""
    unpivoted = stack(
        rows, (present(ident(name)) for name in columns), "place", "value"
    )
    column_stats = aggregate(
        extend(unpivoted, usable=finite_or_null("value")),
        ["place"],
        n_values="count(usable)",
        n_missing="count(*) - count(value)",
        n_infinite=f"count_if(abs(value) = {INFINITY})",
        mean="avg(usable)",
        variance="var_pop(usable)",
    )
    stats_rows, column_quantiles = run_concurrently(
        rows.sparkSession,
        column_stats.collect,
        lambda: quantiles(rows, columns, n_bins),
    )
    moments = {columns[col_index]: Moments(*stats) for col_index, *stats in stats_rows}
    return {
        name: (moments.get(name, Moments()), column_quantiles.get(name))
        for name in columns
    }


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-column counts and the mean, sample stddev and exact quartiles of finite values."""
    records = []
    for name, (moments, quartiles) in moments_and_quantiles(rows, columns, 4).items():
        n = moments.n_values
        std = (moments.variance * n / (n - 1)) ** 0.5 if n > 1 else None
        counts = (n, moments.n_missing, moments.n_infinite)
        records.append((name, *counts, moments.mean, std, *(quartiles or [None] * 5)))
    return create_small_df(
        rows.sparkSession,
        records,
        "feature string, n_values bigint, n_missing bigint, n_infinite bigint, mean_value double, "
        "std_value double, min_value double, q25 double, q50 double, q75 double, max_value double",
    )


def aggregate_per_column(
    rows: DataFrame, agg_exprs: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute one row of named aggregates per ``column_name`` in one pass, even for empty input."""
    return aggregate(rows, [], records=_column_stats_array(agg_exprs)).selectExpr(
        "inline(records)"
    )


def observe_per_column(
    rows: DataFrame, agg_exprs: Mapping[str, Mapping[str, str]]
) -> tuple[DataFrame, Callable[[], list[Row]]]:
    """Return the observed DataFrame and a callable that fetches its aggregates after it is written.

    The results match ``aggregate_per_column`` but are collected during the write, which saves a
    scan but does not support ``DISTINCT``.
    """
    observation = Observation()
    observed = rows.observe(
        observation, F.expr(_column_stats_array(agg_exprs)).alias("records")
    )
    return observed, lambda: observation.get["records"]


def _column_stats_array(agg_exprs: Mapping[str, Mapping[str, str]]) -> str:
    structs = []
    for name, column_aggs in agg_exprs.items():
        fields = ", ".join(
            f"{expr} AS {ident(field)}" for field, expr in column_aggs.items()
        )
        structs.append(f"struct({literal(name)} AS column_name, {fields})")
    return array_of(structs)


def profile_missing_values(rows: DataFrame) -> DataFrame:
    """Return each column's count and percentage (to one decimal place) of null or NaN values."""
    agg_exprs = {}
    for name, dtype in rows.dtypes:
        x = present(ident(name)) if dtype in ("double", "float") else ident(name)
        agg_exprs[name] = {"n_rows": "count(*)", "n_missing": f"count(*) - count({x})"}
    missing_pct = f"bround({safe_divide('1000D * n_missing', 'n_rows')}) / 10"
    return extend(aggregate_per_column(rows, agg_exprs), missing_pct=missing_pct)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return the table shape and each column's null count, exact distinct count and mean (if numeric)."""
    structs = []
    for col_index, (name, dtype) in enumerate(rows.dtypes):
        x = ident(name)
        numeric_expr = f"double({x})" if dtype in _NUMERIC_TYPES else "double(NULL)"
        string_expr = "string(NULL)" if dtype == "double" else f"string({x})"
        structs.append(
            f"struct({col_index} AS place, {numeric_expr} AS number, {string_expr} AS text)"
        )
    unpivoted = rows.selectExpr(f"inline({array_of(structs)})")
    counts = aggregate(unpivoted, ["place", "number", "text"], n="count(*)")
    zero_counts = project(
        rows.sparkSession.range(len(structs)), place="int(id)", n="0L"
    )
    is_missing = "number IS NULL AND text IS NULL"
    column_stats = aggregate(
        counts.unionByName(zero_counts, allowMissingColumns=True),
        ["place"],
        column_name=name_at(rows.columns, "place"),
        n_rows="sum(n)",
        n_columns=str(len(structs)),
        n_missing=f"sum(IF({is_missing}, n, 0))",
        n_distinct=f"count_if(NOT ({is_missing}))",
        mean_value=safe_divide("sum(number * n)", "sum(IF(number IS NULL, 0, n))"),
    )
    return column_stats.drop("place")


def sketch(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Profile numeric columns in one pass that shuffles only sketches.

    Counts, min and max are exact. The quartiles, the 99th percentile and the number of distinct
    keys with a non-missing value are approximate.
    """
    probabilities = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
    aggregates = {"n_rows": MergeableAggregate("count(*)", "sum")}
    structs = []
    for col_index, name in enumerate(columns):
        x = present(ident(name))
        prefix = f"column_{col_index}_"
        aggregates |= build_distribution_aggregates(x, prefix)
        aggregates[f"{prefix}keys"] = build_hll_aggregate(
            f"IF({x} IS NULL, NULL, {ident(key)})"
        )
        structs.append(
            f"struct({literal(name)} AS column_name, coalesce({prefix}size, 0) AS n_values, "
            f"{prefix}low AS low, {prefix}high AS high, {prefix}keys AS keys, "
            f"{approx_quantiles_sql(probabilities.values(), prefix)} AS estimates)"
        )
    return project(
        compute_aggregates(rows, [], **aggregates).selectExpr(
            "n_rows", f"inline({array_of(structs)})"
        ),
        "column_name",
        "n_values",
        n_missing="coalesce(n_rows, 0) - n_values",
        min_value="low",
        max_value="high",
        **{field: f"estimates[{i}]" for i, field in enumerate(probabilities)},
        n_keys="coalesce(hll_sketch_estimate(keys), 0)",
    )


def class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Return the row count, proportion and balanced weight for each class of a binary label."""
    class_counts = aggregate(
        rows.filter(f"{ident(label)} IS NOT NULL"), [label], n_rows="count(*)"
    )
    classes_expr = f"collect_list(struct({ident(label)}, n_rows))"
    counts_with_total = aggregate(
        class_counts, [], classes=classes_expr, n="sum(n_rows)"
    )
    return project(
        counts_with_total.selectExpr("inline(classes)", "n"),
        label,
        "n_rows",
        share="n_rows / n",
        balanced_weight="n / (2 * n_rows)",
    )
