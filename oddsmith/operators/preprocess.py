"""Imputation, scaling and one-hot encoding, fitted on one DataFrame and applicable to any other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from oddsmith.functions.hints import disable_codegen_if_wide
from oddsmith.functions.numeric import is_finite
from oddsmith.functions.sql import (
    aggregate,
    extend,
    ident,
    literal,
    name_at,
    project,
    stack,
)
from oddsmith.operators.lookup import Lookup
from oddsmith.operators.ordering import bucket_by_range, with_row_numbers
from oddsmith.operators.profile import moments_and_quantiles
from oddsmith.runtime import materialize

# Categories above this row count are too large for a single task to hold at once.
HOT_CATEGORY_ROWS = 250_000


class ScalingStats(NamedTuple):
    """A column's median, and its mean and population standard deviation after median imputation."""

    median: float
    mean: float
    std: float


@dataclass(frozen=True)
class NumericScaler:
    """Imputes null, NaN and infinite values with the exact median, then standardises.

    Constant columns are only centred. Columns with no finite values are set to 0.
    """

    scalings: Mapping[str, ScalingStats | None]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> NumericScaler:
        """Fit the scaler, deriving imputed moments from finite-value moments to avoid an extra pass."""
        scalings = dict.fromkeys(columns)
        for name, (moments, quantiles) in moments_and_quantiles(
            rows, columns, 2
        ).items():
            if quantiles is None:
                continue
            min_value, median, max_value = quantiles
            finite_frac = moments.n_values / (
                moments.n_values + moments.n_missing + moments.n_infinite
            )
            mean_offset = moments.mean - median
            std = (
                finite_frac * moments.variance
                + finite_frac * (1 - finite_frac) * mean_offset**2
            ) ** 0.5
            if min_value < max_value and std > 0:
                scalings[name] = ScalingStats(
                    median, median + finite_frac * mean_offset, std
                )
            else:
                scalings[name] = ScalingStats(median, median, 1.0)
        return cls(scalings)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace each fitted column with its imputed and standardised values."""
        scaled_exprs = []
        for name, stats in self.scalings.items():
            if stats is None:
                scaled_exprs.append("0D")
            else:
                x, (median, mean, std) = ident(name), map(literal, stats)
                scaled_exprs.append(
                    f"(IF({is_finite(x)}, {x}, {median}) - {mean}) / {std}"
                )
        return extend(
            rows, **dict(zip(self.scalings, disable_codegen_if_wide(scaled_exprs)))
        )


def slot_column(feature: str) -> str:
    """Return the name of the column that holds a feature's one-hot index."""
    return f"{feature}_slot"


@dataclass(frozen=True)
class Vocabulary:
    """The distinct categories (by exact match) and the mode of each string feature.

    ``table`` has columns ``feature``, ``category`` and ``n_rows``. It can be as large as the input,
    so it is not collected to the driver.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    n_heavy: Mapping[str, int]
    modes: Mapping[str, str | None]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Vocabulary:
        """Build the vocabulary, breaking ties for the mode by ascending code point order."""
        unpivoted = stack(
            rows, (f"string({ident(name)})" for name in features), "place", "category"
        )
        non_null = unpivoted.filter("category IS NOT NULL")
        counts = aggregate(non_null, ["place", "category"], n="count(*)")
        table = materialize(
            project(
                counts,
                feature=name_at(features, "place"),
                category="category",
                n_rows="n",
            )
        )
        feature_stats = aggregate(
            table,
            ["feature"],
            size="count(*)",
            n_heavy=f"count_if(n_rows > {HOT_CATEGORY_ROWS})",
            mode="min(struct(-n_rows AS rarity, category)).category",
        ).collect()

        def get_stat_by_feature(field: str, default: int | None) -> dict:
            return dict.fromkeys(features, default) | {
                row.feature: row[field] for row in feature_stats
            }

        return cls(
            table,
            get_stat_by_feature("size", 0),
            get_stat_by_feature("n_heavy", 0),
            get_stat_by_feature("mode", None),
        )

    def fill(self, rows: DataFrame) -> DataFrame:
        """Impute nulls with each feature's mode."""
        imputed_exprs = {
            name: f"coalesce(string({ident(name)}), {literal(mode)})"
            for name, mode in self.modes.items()
        }
        return extend(rows, **imputed_exprs)

    def one_hot(self, rows: DataFrame) -> DataFrame:
        """Impute nulls and add ``<feature>_slot``, the category's 0-based index in code point order.

        The slot identifies the active one-hot indicator. It is null for unseen categories.
        """
        bucketed = bucket_by_range(self.table, ["feature", "category"])
        indexed = materialize(with_row_numbers(bucketed, ["feature"], "category"))
        return with_category_indices(
            self.fill(rows), Lookup(indexed, "category", "rows_before"), self.sizes
        )


def with_category_indices(
    rows: DataFrame, slot_lookup: Lookup, features: Sequence[str]
) -> DataFrame:
    """Add each feature's slot column by looking up its category index."""
    joined, slot_exprs = slot_lookup.attach(
        rows, {name: ident(name) for name in features}
    )
    return project(
        joined,
        *rows.columns,
        **{slot_column(x): f"int({slot_exprs[x]})" for x in features},
    )
