"""Feature binning and per-bin outcome counts."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from oddsmith.functions.numeric import flag
from oddsmith.functions.sql import (
    aggregate,
    case_when,
    double_array_literal,
    ident,
    literal,
    name_at,
    project,
    stack,
)
from oddsmith.operators.quantiles import quantile_cuts

MISSING_BIN = "Missing"


@dataclass(frozen=True)
class CandidateFeatures:
    """Candidate feature names by type. Their order (numeric first) breaks ties in rankings."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    def only(self, names: Collection[str]) -> CandidateFeatures:
        """Return only the candidates listed in ``names``."""
        self._require(names)
        return CandidateFeatures(
            tuple(name for name in self.numeric if name in names),
            tuple(name for name in self.categorical if name in names),
        )

    def without(self, names: Collection[str]) -> CandidateFeatures:
        """Exclude ``names``. Unknown names raise, so a typo cannot silently keep a feature."""
        self._require(names)
        return self.only(set(self.names) - set(names))

    def _require(self, names: Collection[str]) -> None:
        unknown = sorted(set(names) - set(self.names))
        if unknown:
            raise ValueError(f"not candidate features: {', '.join(unknown)}")


def stacked_bin_number(
    cuts: Sequence[Sequence[float]], on_cut_goes_up: bool = False
) -> str:
    """Return SQL for the bin index of a long-format ``value``, using the cuts of column ``place``.

    A single compact expression handles any number of columns. Missing values yield null.
    """
    cut_flags = []
    for k in range(max(map(len, cuts), default=0)):
        # Pad with NaN: Spark orders it above every number, so no value exceeds the padding.
        kth_cuts = double_array_literal(
            col_cuts[k] if k < len(col_cuts) else math.nan for col_cuts in cuts
        )
        cut_flags.append(
            flag(f"value {'>=' if on_cut_goes_up else '>'} get({kth_cuts}, place)")
        )
    return f"IF(value IS NULL OR isnan(value), NULL, {' + '.join(cut_flags) or '0'})"


@dataclass(frozen=True)
class Binning:
    """Fitted bins for numeric and categorical features.

    A numeric value's bin label is the number of cuts strictly below it, as a string, so bins are
    right-inclusive. A category is its own bin label. Null and NaN map to ``Missing``.
    """

    cuts: Mapping[str, tuple[float, ...]]
    categorical: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        candidates: CandidateFeatures,
        n_bins: int = 10,
        exact: bool = True,
    ) -> Binning:
        """Fit equal-frequency bins for the numeric candidates."""
        cuts = quantile_cuts(rows, candidates.numeric, n_bins, exact)
        return cls(cuts, tuple(candidates.categorical))

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.cuts, *self.categorical)

    def by_bin(
        self, feature: str, bin_exprs: Mapping[str, str], default: str = "NULL"
    ) -> str:
        """Return a CASE expression that maps a numeric feature to ``bin_exprs[bin]``."""
        column, cuts = ident(feature), self.cuts[feature]
        branches = [
            (
                f"{column} IS NULL OR isnan({column})",
                bin_exprs.get(MISSING_BIN, default),
            )
        ]
        for bin_no, cut in enumerate(cuts):
            branches.append(
                (f"{column} <= {literal(cut)}", bin_exprs.get(str(bin_no), default))
            )
        return case_when(branches, bin_exprs.get(str(len(cuts)), default))

    def labels(self, rows: DataFrame, features: Sequence[str]) -> dict[str, str]:
        """Return a SQL expression over ``rows`` for each feature's bin label."""
        dtypes, label_exprs = dict(rows.dtypes), {}
        for name in features:
            if name in self.cuts:
                bins = [MISSING_BIN, *map(str, range(len(self.cuts[name]) + 1))]
                label_exprs[name] = self.by_bin(
                    name, {label: literal(label) for label in bins}
                )
            else:
                may_be_nan = dtypes[name] in ("double", "float")
                value_expr = (
                    f"nanvl({ident(name)}, NULL)" if may_be_nan else ident(name)
                )
                label_exprs[name] = f"coalesce(string({value_expr}), '{MISSING_BIN}')"
        return label_exprs

    def assign(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per input row and ``feature``, with its assigned ``bin``."""
        assigned_dfs = [
            project(
                binned_df,
                *keep,
                feature=output_exprs["feature"],
                bin=output_exprs["bin"],
            )
            for binned_df, output_exprs in self._long_forms(rows, keep)
        ]
        return reduce(DataFrame.unionByName, assigned_dfs)

    def count(
        self, rows: DataFrame, by: Sequence[str] = (), label: str | None = None
    ) -> DataFrame:
        """Count rows per ``by`` group, feature and non-empty bin, for all features in one job.

        Returns ``feature``, ``bin``, ``lower_cut``, ``upper_cut`` and ``n_rows``, plus ``n_bad``
        and ``n_good`` if a 0/1 ``label`` is given.
        """
        agg_exprs, keep = {"n_rows": "count(*)"}, list(by)
        if label:
            n_bad = f"sum({flag(f'{ident(label)} = 1')})"
            agg_exprs |= {"n_bad": n_bad, "n_good": f"count(*) - {n_bad}"}
            rows = rows.filter(f"{ident(label)} IS NOT NULL")
            keep.append(label)
        count_dfs = [
            project(
                aggregate(binned_df, [*by, "place", "code"], **agg_exprs),
                *by,
                **output_exprs,
                **{name: name for name in agg_exprs},
            )
            for binned_df, output_exprs in self._long_forms(rows, keep)
        ]
        return reduce(DataFrame.unionByName, count_dfs)

    def _long_forms(
        self, rows: DataFrame, keep: Sequence[str]
    ) -> Iterator[tuple[DataFrame, dict[str, str]]]:
        """Yield unpivoted ``place`` and bin ``code`` rows per feature type, with SQL to decode them."""
        if self.cuts:
            cuts = list(self.cuts.values())
            long_df = stack(
                rows, (f"double({ident(x)})" for x in self.cuts), "place", "value", keep
            )
            code_expr = f"coalesce({stacked_bin_number(cuts)}, -1)"
            stride = max(map(len, cuts)) + 3
            edges = double_array_literal(
                col_cuts[k - 2] if 0 <= k - 2 < len(col_cuts) else math.nan
                for col_cuts in cuts
                for k in range(stride)
            )
            output_exprs = {
                "feature": name_at(self.cuts, "place"),
                "bin": f"IF(code < 0, '{MISSING_BIN}', string(code))",
                "lower_cut": f"nanvl(get({edges}, place * {stride} + code + 1), NULL)",
                "upper_cut": f"nanvl(get({edges}, place * {stride} + code + 2), NULL)",
            }
            yield project(long_df, *keep, "place", code=code_expr), output_exprs
        if self.categorical:
            label_exprs = self.labels(rows, self.categorical).values()
            output_exprs = {
                "feature": name_at(self.categorical, "place"),
                "bin": "code",
                "lower_cut": "double(NULL)",
                "upper_cut": "double(NULL)",
            }
            yield stack(rows, label_exprs, "place", "code", keep), output_exprs
