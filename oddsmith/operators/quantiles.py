"""Exact quantiles of many columns at once, without sorting or shuffling their values.

Spark's ``percentile`` collects all distinct values of a column in one buffer. Here the first pass
builds a coarse histogram to locate the cell containing each target rank. Each further pass splits
only those cells, about 30,000-fold, until the rank's value is known. Two passes resolve millions of
rows and three resolve hundreds of billions. Only cell counts are shuffled, so duplicate values
cause no skew, and at most two cells per quantile are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oddsmith.functions.numeric import clip, is_finite
from oddsmith.functions.sql import (
    aggregate,
    array_of,
    extend,
    ident,
    literal,
    over,
    project,
    stack,
)
from oddsmith.operators.sketches import (
    build_distribution_aggregates,
    approx_quantiles_sql,
    compute_aggregates,
)
from oddsmith.runtime import create_small_df

_COARSE_BITS = 10
_FAN_OUT = 32_768


@dataclass(frozen=True)
class _HistogramCell:
    """A histogram cell covering [low, high] for the column at index ``place``.

    Of the column's ``total`` values, ``size`` fall in the cell and ``start`` fall below it.
    """

    place: int
    low: float
    high: float
    start: int
    size: int
    total: int

    def wanted_ranks(self, n_parts: int) -> set[int]:
        """Return the ranks in this cell that are at or adjacent to a quantile position."""
        positions = (divmod(k * (self.total - 1), n_parts) for k in range(n_parts + 1))
        ranks = {
            rank + offset
            for rank, remainder in positions
            for offset in (0, bool(remainder))
        }
        return {rank for rank in ranks if self.start <= rank < self.start + self.size}

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the cell bounds do not determine it."""
        if rank == self.start + self.size - 1:
            return self.high
        if rank == self.start or self.low == self.high:
            return self.low
        return None


_CELL_SCHEMA = (
    "place int, low double, high double, start bigint, size bigint, total bigint"
)


def quantiles(
    rows: DataFrame, columns: Sequence[str], n_parts: int
) -> dict[str, list[float]]:
    """Compute ``n_parts + 1`` quantiles, minimum to maximum, for each column with finite values.

    Quantile k lies at position ``k * (n - 1) / n_parts`` of the n sorted finite values and is
    interpolated linearly.
    """
    if not columns:
        return {}
    totals, values_by_rank = {}, {}
    cells = _find_quantile_cells(_build_coarse_histogram(rows, columns), n_parts)
    while cells:
        unresolved_cells = []
        for cell in cells:
            totals[cell.place] = cell.total
            cell_values = {
                rank: cell.value_at(rank) for rank in cell.wanted_ranks(n_parts)
            }
            values_by_rank.setdefault(cell.place, {}).update(cell_values)
            if None in cell_values.values():
                unresolved_cells.append(cell)
        if not unresolved_cells:
            break
        cells = _find_quantile_cells(
            _refine_histogram(rows, columns, unresolved_cells), n_parts
        )
    return {
        columns[i]: [
            _interpolate(values_by_rank[i], n, k, n_parts) for k in range(n_parts + 1)
        ]
        for i, n in sorted(totals.items())
    }


def sketched_quantiles(
    rows: DataFrame, columns: Sequence[str], n_parts: int
) -> dict[str, list[float]]:
    """Approximate ``quantiles`` in one pass, with rank error within 0.1% and exact min and max."""
    if not columns:
        return {}
    values = _stack_finite_values(rows, columns, range(len(columns)))
    inner_sql = approx_quantiles_sql(k / n_parts for k in range(1, n_parts))
    sketches = compute_aggregates(
        values, ["place"], **build_distribution_aggregates("value + 0D")
    )
    result_df = project(
        sketches, "place", quantiles=f"concat(array(low), {inner_sql}, array(high))"
    )
    return {
        columns[i]: column_quantiles
        for i, column_quantiles in sorted(result_df.collect())
    }


def quantile_cuts(
    rows: DataFrame, columns: Sequence[str], n_bins: int = 10, exact: bool = True
) -> dict[str, tuple[float, ...]]:
    """Return each column's bin boundaries: its distinct quantiles, excluding the min and max."""
    column_quantiles = (quantiles if exact else sketched_quantiles)(
        rows, columns, n_bins
    )
    return {
        name: tuple(sorted(set(column_quantiles.get(name, ())))[1:-1])
        for name in columns
    }


def _coarse_cell_id(x: str) -> str:
    """Build SQL for an ID shared by a column's values with equal leading bits, at any magnitude.

    Veltkamp splitting rounds a double to ``_COARSE_BITS`` significant bits in three operations and
    preserves order. Hashing one 64-bit value is one-to-one, and gives aggregation a dense key.
    """
    clipped = clip(x, -1e290, 1e290)
    scaled = f"{clipped} * {literal(2.0 ** (53 - _COARSE_BITS) + 1)}"
    return f"xxhash64({scaled} - ({scaled} - {clipped})) ^ place"


def _stack_finite_values(
    rows: DataFrame, columns: Sequence[str], places: Sequence[int]
) -> DataFrame:
    """Unpivot the columns at indices ``places``, keep finite values and add coarse cell IDs."""
    values = stack(rows, (f"double({ident(columns[i])})" for i in places), "i", "value")
    finite_df = extend(values, place=f"get({array_of(map(str, places))}, i)").filter(
        is_finite("value")
    )
    return project(finite_df, "place", "value", coarse=_coarse_cell_id("value"))


def _build_coarse_histogram(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = _build_histogram(
        _stack_finite_values(rows, columns, range(len(columns))), ["place", "coarse"]
    )
    return extend(counts, start="0L", total=f"sum(size) {over(['place'])}")


def _refine_histogram(
    rows: DataFrame, columns: Sequence[str], parents: Sequence[_HistogramCell]
) -> DataFrame:
    """Split each parent cell into equal-width cells, or by distinct value if it is small enough."""
    values = _stack_finite_values(
        rows, columns, sorted({parent.place for parent in parents})
    )
    bounds = create_small_df(rows.sparkSession, map(astuple, parents), _CELL_SCHEMA)
    bounds = extend(bounds, coarse=_coarse_cell_id("low")).withColumnRenamed(
        "place", "parent_place"
    )
    # Only the cell ID is a join key, since Spark probes a single long key several times faster.
    in_parent = "place - parent_place = 0 AND value BETWEEN low AND high"
    matched_df = values.join(broadcast(bounds), "coarse").filter(in_parent)
    subcell = f"IF(size <= {_FAN_OUT}, value, floor((value - low) / (high - low) * {_FAN_OUT}))"
    subcells = project(
        matched_df, "place", "start", "total", "value", part=f"xxhash64({subcell})"
    )
    return _build_histogram(subcells, ["place", "start", "total", "part"])


def _build_histogram(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return aggregate(values, by, low="min(value)", high="max(value)", size="count(*)")


def _find_quantile_cells(histogram: DataFrame, n_parts: int) -> list[_HistogramCell]:
    """Collect the cells containing a rank less than one away from a quantile position."""
    start = f"start + sum(size) {over(['place', 'start'], 'low')} - size"
    cells = project(
        histogram, "place", "low", "high", start=start, size="size", total="total"
    )
    first_quantile = f"IF(start = 0, 0, ((start - 1) * {n_parts}) DIV (total - 1) + 1)"
    target_cells = cells.filter(
        f"{first_quantile} * (total - 1) < (start + size) * {n_parts}"
    )
    return [_HistogramCell(*row) for row in target_cells.collect()]


def _interpolate(
    values_by_rank: dict[int, float], n: int, k: int, n_parts: int
) -> float:
    rank, remainder = divmod(k * (n - 1), n_parts)
    low = values_by_rank[rank] + 0.0
    return (
        low + (values_by_rank[rank + 1] - low) * (remainder / n_parts)
        if remainder
        else low
    )
