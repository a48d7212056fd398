"""Running totals and ranks over groups of any size.

A window over a whole group runs in a single task. To avoid that, rows are first assigned a bucket
ID that is non-decreasing in sort order. Windows run within buckets, and a small table of bucket
totals provides each bucket's offset. Bucket boundaries affect only load balancing, never results.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oddsmith.functions.numeric import present
from oddsmith.functions.sql import (
    aggregate,
    extend,
    ident,
    name_at,
    over,
    project,
    stack,
)
from oddsmith.runtime import materialize, stage_width

BUCKET_COLUMN = "_bucket"

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 20_000


def bucket_by_quantiles(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is missing and assign the rest to roughly equal-sized buckets.

    Each boundary value gets its own bucket, which isolates heavily tied values.
    """
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
    valid_rows = extend(rows, **{column: f"{present(ident(column))} + 0D"})
    valid_rows = valid_rows.filter(f"{ident(column)} IS NOT NULL")
    n_buckets = min(_BUCKETS_PER_TASK * stage_width(rows.sparkSession), _MAX_BUCKETS)
    boundaries = approx_quantile_boundaries(valid_rows, column, n_buckets)
    upper_bounds = [math.nextafter(boundary, math.inf) for boundary in boundaries]
    return bucket_by_boundaries(valid_rows, column, [*boundaries, *upper_bounds])


def approx_quantile_boundaries(
    rows: DataFrame, column: str, n_buckets: int
) -> list[float]:
    """Estimate equal-frequency bucket boundaries with a single-pass quantile sketch."""
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    return (
        rows.approxQuantile(column, probabilities, 0.25 / n_buckets)
        if probabilities
        else []
    )


def bucket_by_boundaries(
    rows: DataFrame, column: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add the bucket ID of a non-null double: the number of distinct boundaries at or below it."""
    splits = sorted({-math.inf, sys.float_info.max, math.inf, *boundaries})
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET_COLUMN
    ).transform(rows)
    return extend(bucketed, **{BUCKET_COLUMN: f"int({BUCKET_COLUMN})"})


def bucket_by_range(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Bucket distinct keys of any type by range, materializing because bounds are resampled per run."""
    return materialize(
        extend(
            rows.repartitionByRange(*order_by),
            **{BUCKET_COLUMN: "spark_partition_id()"},
        )
    )


def with_running_totals(
    bucketed: DataFrame, by: Sequence[str], order_by: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<count>_before`` (exclusive prefix sum) and ``<count>_total`` within each group."""
    bucket_totals = aggregate(
        bucketed, [*by, BUCKET_COLUMN], **{name: f"sum({name})" for name in count_cols}
    )
    # A struct key makes the join null-safe on the grouping columns.
    join_key = f"struct({', '.join(map(ident, [*by, BUCKET_COLUMN]))})"
    offsets = extend(
        _compute_bucket_offsets(bucket_totals, by, count_cols), _key=join_key
    ).drop(*by, BUCKET_COLUMN, *count_cols)
    with_offsets = extend(bucketed, _key=join_key).join(offsets, "_key", "left")
    prefix_sum_exprs = {
        f"{name}_before": f"{name}_before + sum({name}) {over([BUCKET_COLUMN, '_key'], order_by)} - {name}"
        for name in count_cols
    }
    return extend(with_offsets, **prefix_sum_exprs).drop(BUCKET_COLUMN, "_key")


def with_row_numbers(
    bucketed: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``rows_before`` (0-based row number within the group) and ``rows_total`` (group size)."""
    return with_running_totals(
        extend(bucketed, rows="1L"), by, order_by, ["rows"]
    ).drop("rows")


def average_rank(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return each non-missing value's 1-based ascending rank within its column, averaging ties.

    Rows are shuffled once. A single-valued bucket needs no sorting, so its rows are salted by key
    and ranked from the bucket totals, regardless of its size. The totals table is bounded by the
    number of buckets, so it is broadcast.
    """
    unpivoted = stack(
        rows, (f"double({ident(name)})" for name in columns), "place", "value", [key]
    )
    bucketed = bucket_by_quantiles(unpivoted, "value")
    bucket_keys = ["place", BUCKET_COLUMN]
    bucket_stats = aggregate(
        bucketed, bucket_keys, _size="count(*)", _all_tied="min(value) = max(value)"
    )
    with_offsets = bucketed.join(
        broadcast(_compute_bucket_offsets(bucket_stats, ["place"], ["_size"])),
        bucket_keys,
        "left",
    )
    salted = extend(with_offsets, _lane=f"IF(_all_tied, hash({ident(key)}) >> 16, 0)")
    window_spec = f"PARTITION BY place, {BUCKET_COLUMN}, _lane ORDER BY value"
    ranked = extend(
        salted,
        _below=f"rank() OVER ({window_spec}) - 1",
        _up_to=f"IF(_all_tied, _size, count(*) OVER ({window_spec} RANGE UNBOUNDED PRECEDING))",
    )
    return project(
        ranked,
        feature=name_at(columns, "place"),
        **{key: ident(key)},
        value="value",
        n_tied="_up_to - _below",
        avg_rank="_size_before + (_below + _up_to + 1) / 2D",
    )


def _compute_bucket_offsets(
    bucket_totals: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add bucket offsets and group totals. The windows hold one row per bucket at any group size."""
    return extend(
        bucket_totals,
        **{
            f"{name}_before": f"sum({name}) {over(by, BUCKET_COLUMN)} - {name}"
            for name in count_cols
        },
        **{f"{name}_total": f"sum({name}) {over(by)}" for name in count_cols},
    )
