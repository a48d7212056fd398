"""Drift detection against an expected distribution using the Population Stability Index (PSI)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from oddsmith.functions.labels import psi_verdict
from oddsmith.functions.sql import (
    aggregate,
    array_of,
    case_when,
    extend,
    ident,
    literal,
    name_at,
    project,
    stack,
)
from oddsmith.operators.binning import Binning, stacked_bin_number
from oddsmith.operators.quantiles import quantile_cuts
from oddsmith.runtime import materialize, create_small_df
from oddsmith.sources.storage import write_table

# Substitute share for empty bins, to avoid log(0).
EMPTY_BIN_SHARE = 1e-4


def psi_term(
    n_expected: str, expected_total: str, n_actual: str, actual_total: str
) -> str:
    """Return SQL for one bin's contribution to the PSI."""
    expected, actual = (
        f"IF({n} = 0, {literal(EMPTY_BIN_SHARE)}, try_divide({n}, {total}))"
        for n, total in ((n_expected, expected_total), (n_actual, actual_total))
    )
    return f"({actual} - {expected}) * ln({actual} / {expected})"


@dataclass(frozen=True)
class DriftBaseline:
    """Left-inclusive quantile bins and row counts of the expected distribution.

    Missing values are excluded, and features with no expected values produce no results.
    """

    cuts: Mapping[str, tuple[float, ...]]
    counts: Mapping[str, Sequence[int]]

    @classmethod
    def fit(
        cls, expected: DataFrame, features: Sequence[str], n_bins: int = 10
    ) -> DriftBaseline:
        """Compute the baseline bins and counts that new data is compared against."""
        cuts = quantile_cuts(expected, features, n_bins)
        counts = {}
        for feature, bin_no, n_rows in cls(cuts, {}).count(expected).collect():
            counts.setdefault(feature, [0] * (len(cuts[feature]) + 1))[bin_no] = n_rows
        return cls(cuts, counts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the baseline as a Parquet table with one row per feature."""
        rows = [(name, cuts, self.counts.get(name)) for name, cuts in self.cuts.items()]
        schema = "feature string, cuts array<double>, counts array<bigint>"
        write_table(create_small_df(spark, rows, schema).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DriftBaseline:
        """Load a baseline written by ``save``."""
        rows = spark.read.parquet(str(path)).collect()
        counts = {row.feature: row.counts for row in rows if row.counts}
        return cls({row.feature: tuple(row.cuts) for row in rows}, counts)

    def count(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return ``n_rows`` per group, ``feature`` and non-empty ``bin_no``. Results can be unioned."""
        long_df = stack(
            df, (f"double({ident(x)})" for x in self.cuts), "place", "value", by
        )
        bin_expr = stacked_bin_number(list(self.cuts.values()), on_cut_goes_up=True)
        non_missing_df = long_df.filter("value IS NOT NULL AND NOT isnan(value)")
        counts_df = aggregate(
            extend(non_missing_df, bin_no=bin_expr),
            [*by, "place", "bin_no"],
            n="count(*)",
        )
        feature_expr = name_at(self.cuts, "place")
        return project(
            counts_df, *by, feature=feature_expr, bin_no="bin_no", n_rows="n"
        )

    def judge(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute ``n_rows``, ``psi`` and ``verdict`` per group and feature from ``count`` output.

        The ``expected`` and ``actual`` arrays hold the row count of every bin, including empty ones.
        """
        max_bins = max(map(len, self.counts.values()), default=1)
        actual_expr = array_of(
            f"sum(IF(bin_no = {bin_no}, n_rows, 0))" for bin_no in range(max_bins)
        )
        grouped_df = aggregate(
            counts_df, [*by, "feature"], n_rows="sum(n_rows)", actual=actual_expr
        )
        expected_expr = case_when(
            (
                (f"feature = {literal(name)}", array_of(f"{n}L" for n in bin_counts))
                for name, bin_counts in self.counts.items()
            ),
            "CAST(NULL AS ARRAY<BIGINT>)",
        )
        aligned_df = extend(
            extend(grouped_df, expected=expected_expr).filter("expected IS NOT NULL"),
            actual="slice(actual, 1, size(expected))",
            _total="aggregate(expected, 0L, (total, n) -> total + n)",
        )
        terms = f"zip_with(expected, actual, (e, a) -> {psi_term('e', '_total', 'a', 'n_rows')})"
        psi_df = extend(
            aligned_df, psi=f"aggregate({terms}, 0D, (total, term) -> total + term)"
        )
        return extend(psi_df, verdict=psi_verdict("psi")).drop("_total")

    def measure(self, actual: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Bin ``actual`` and compute its PSI and verdict against the baseline."""
        return self.judge(self.count(actual, by), by)


def compute_category_drift(
    expected: DataFrame, actual: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the PSI and the total, new and vanished category counts per categorical feature."""
    combined_df = project(expected, *features, is_actual="false").unionByName(
        project(actual, *features, is_actual="true")
    )
    counts_df = aggregate(
        Binning({}, tuple(features)).count(combined_df, by=["is_actual"]),
        ["feature", "bin"],
        n_expected="sum(IF(is_actual, 0, n_rows))",
        n_actual="sum(IF(is_actual, n_rows, 0))",
    )
    counts_df = materialize(counts_df)
    totals_df = aggregate(
        counts_df,
        ["feature"],
        expected_total="sum(n_expected)",
        actual_total="sum(n_actual)",
    )
    term = psi_term("n_expected", "expected_total", "n_actual", "actual_total")
    psi_df = aggregate(
        counts_df.join(broadcast(totals_df), "feature"),
        ["feature"],
        n_categories="count(*)",
        n_new="count_if(n_expected = 0)",
        n_vanished="count_if(n_actual = 0)",
        psi=f"sum({term})",
    )
    return extend(psi_df, verdict=psi_verdict("psi"))
