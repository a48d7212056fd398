"""Weight of Evidence (WoE) and Information Value (IV).

A bin's WoE is the log of its share of the good rows (label 0) over its share of the bad rows
(label 1), so positive values mean lower risk. A feature's IV is the sum of its bins' contributions
and measures how well it separates the two classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oddsmith.functions.hints import project_wide
from oddsmith.functions.labels import iv_strength
from oddsmith.functions.sql import (
    aggregate,
    double_array_literal,
    extend,
    ident,
    literal,
    project,
    string_array_literal,
)
from oddsmith.operators.binning import Binning, CandidateFeatures
from oddsmith.operators.lookup import Lookup
from oddsmith.runtime import run_concurrently, materialize, create_small_df

SMOOTHING = 0.5

# Round IVs to this many decimals when comparing, so ties do not depend on summation order.
IV_DECIMALS = 12


def add_woe_columns(
    counts: DataFrame,
    group_cols: Sequence[str] = ("feature",),
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Add ``woe`` and ``iv_contrib``, computed from per-bin ``n_bad`` and ``n_good``.

    ``smoothing`` is added to both counts of every bin, which keeps WoE finite for single-class
    bins. A feature may have any number of bins, so its totals (one row per feature) are
    broadcast-joined instead of computed with a window.
    """
    counts = materialize(counts)
    smoothing_sql = literal(float(smoothing))
    totals = aggregate(counts, group_cols, **_smoothed_total_exprs(smoothing_sql))
    joined = counts.join(broadcast(totals), list(group_cols))
    return project(
        joined, *counts.columns, **_woe_exprs("_goods", "_bads", smoothing_sql)
    )


def build_woe_table(
    rows: DataFrame, label: str, binning: Binning, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return bounds, counts, ``woe`` and ``iv_contrib`` for each feature and non-empty bin.

    The result is a projection of materialized counts, so it is cheap to read repeatedly.
    """
    counts = materialize(binning.count(rows, label=label))
    smoothing_sql = literal(float(smoothing))
    totals = aggregate(
        counts, ["feature"], **_smoothed_total_exprs(smoothing_sql)
    ).collect()
    feature_index = f"int(array_position({string_array_literal(row.feature for row in totals)}, feature)) - 1"
    total_exprs = [
        f"get({double_array_literal(row[col] for row in totals)}, {feature_index})"
        for col in ("_goods", "_bads")
    ]
    return extend(counts, **_woe_exprs(*total_exprs, smoothing_sql))


def _smoothed_total_exprs(smoothing_sql: str) -> dict[str, str]:
    return {
        f"_{outcome}s": f"sum(n_{outcome}) + {smoothing_sql} * count(*)"
        for outcome in ("good", "bad")
    }


def _woe_exprs(total_good: str, total_bad: str, smoothing_sql: str) -> dict[str, str]:
    good_share = f"((n_good + {smoothing_sql}) / {total_good})"
    bad_share = f"((n_bad + {smoothing_sql}) / {total_bad})"
    woe = f"ln({good_share} / {bad_share})"
    return {"woe": woe, "iv_contrib": f"({good_share} - {bad_share}) * {woe}"}


def woe_column(feature: str) -> str:
    """Return the name of a feature's WoE-encoded column."""
    return f"{feature}_woe"


@dataclass(frozen=True)
class WoeStats:
    """WoE statistics for one feature over the training rows.

    ``std`` is the population standard deviation, or 1 if the WoE is constant.
    """

    iv: float
    mean: float
    std: float
    n_rows: int
    n_bad: int


class WoeEncoder:
    """Encoder that applies fitted bins and WoE values to any rows without refitting."""

    def __init__(self, binning: Binning, woe_table: DataFrame) -> None:
        self.binning = binning
        self.table = woe_table
        max_numeric_bins = max(map(len, binning.cuts.values()), default=0) + 2
        self.evidence, self._lookup = run_concurrently(
            woe_table.sparkSession,
            lambda: _collect_woe_stats(woe_table),
            lambda: Lookup(woe_table, "bin", "woe", min_inlined=max_numeric_bins),
        )

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        label: str,
        candidates: CandidateFeatures,
        n_bins: int = 10,
        smoothing: float = SMOOTHING,
    ) -> WoeEncoder:
        """Fit bins and WoE for all candidate features together.

        ``rows`` is scanned several times, so it should be materialized.
        """
        return cls.fit_bins(
            rows, label, Binning.fit(rows, candidates, n_bins), smoothing
        )

    @classmethod
    def fit_bins(
        cls, rows: DataFrame, label: str, binning: Binning, smoothing: float = SMOOTHING
    ) -> WoeEncoder:
        """Fit WoE values for the given bins in a single pass."""
        encoder = cls(binning, build_woe_table(rows, label, binning, smoothing))
        if not encoder.evidence:
            raise ValueError("there are no labelled rows to fit on")
        return encoder

    def ranked(self, min_iv: float = 0.0) -> list[str]:
        """Return the features with an IV of at least ``min_iv``, highest first."""
        selected = (
            name for name in self.binning.features if self.evidence[name].iv >= min_iv
        )
        return sorted(
            selected, key=lambda name: -round(self.evidence[name].iv, IV_DECIMALS)
        )

    def ranking(self) -> DataFrame:
        """Return ``feature``, ``iv``, ``iv_rank`` and ``strength`` for every feature."""
        records = [
            (name, self.evidence[name].iv, rank)
            for rank, name in enumerate(self.ranked(), 1)
        ]
        ranking_df = create_small_df(
            self.table.sparkSession, records, "feature string, iv double, iv_rank int"
        )
        return project(ranking_df, *ranking_df.columns, strength=iv_strength("iv"))

    def encode(
        self, rows: DataFrame, features: Sequence[str], unseen: float | None = 0.0
    ) -> DataFrame:
        """Add ``<feature>_woe`` for each feature. Bins not seen in training map to ``unseen``."""
        missing_cols = [name for name in features if name not in rows.columns]
        if missing_cols:
            raise ValueError(f"the input lacks the columns {', '.join(missing_cols)}")
        default = f"double({literal(unseen)})"
        categorical = [name for name in features if name not in self.binning.cuts]
        joined, lookup_exprs = self._lookup.attach(
            rows, self.binning.labels(rows, categorical)
        )
        woe_exprs = {}
        for name in features:
            if name in lookup_exprs:
                woe_exprs[woe_column(name)] = (
                    f"coalesce({lookup_exprs[name]}, {default})"
                )
            else:
                woe_by_bin = {
                    bin_label: literal(woe)
                    for bin_label, woe in self._lookup.inlined[name].items()
                }
                woe_exprs[woe_column(name)] = self.binning.by_bin(
                    name, woe_by_bin, default
                )
        return project_wide(
            joined, *(col for col in rows.columns if col not in woe_exprs), **woe_exprs
        )

    def scaled(self, feature: str) -> str:
        """Return SQL that standardises a feature's WoE column with the training mean and std."""
        stats = self.evidence[feature]
        return f"(({ident(woe_column(feature))} - {literal(stats.mean)}) / {literal(stats.std)})"


def _collect_woe_stats(woe_table: DataFrame) -> dict[str, WoeStats]:
    is_constant = "min(woe) = max(woe)"
    mean = "sum(n_rows * woe) / sum(n_rows)"
    variance = f"sum(n_rows * woe * woe) / sum(n_rows) - pow({mean}, 2)"
    stats_df = aggregate(
        woe_table,
        ["feature"],
        iv="sum(iv_contrib)",
        mean=f"IF({is_constant}, min(woe), {mean})",
        std=f"IF({is_constant} OR {variance} <= 0, 1D, sqrt({variance}))",
        n_rows="sum(n_rows)",
        n_bad="sum(n_bad)",
    )
    return {feature: WoeStats(*values) for feature, *values in stats_df.collect()}
