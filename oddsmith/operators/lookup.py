"""Per-category lookups of fitted values for high-cardinality features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oddsmith.functions.sql import aggregate, extend, ident, literal, project
from oddsmith.operators.salting import add_salt, salted_left_join
from oddsmith.runtime import run_concurrently, materialize

INLINE_ENTRIES = 64
MAX_INLINE_KEY_BYTES = 16_384
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_ENTRY = 64


def top_k_per_feature(table: DataFrame, key: str, limit: int) -> DataFrame:
    """Return each feature's ``limit`` most frequent entries, with a 1-based ``popularity`` rank.

    Spark applies the limit within each task before the shuffle, so the window stays small.
    """
    order = f"n_rows DESC, length({ident(key)}), {ident(key)}"
    ranked = extend(
        table, popularity=f"row_number() OVER (PARTITION BY feature ORDER BY {order})"
    )
    return ranked.filter(f"popularity <= {limit}")


class Lookup:
    """A lookup backed by a materialized table of ``feature``, string key, ``n_rows`` and value.

    Each feature's most frequent entries are inlined as a map literal. Features with additional
    entries also use a join: a broadcast join if their measured size allows, otherwise a salted
    shuffle join, which prevents skew from both matched and unmatched keys.
    """

    def __init__(
        self, table: DataFrame, key: str, value: str, min_inlined: int = 0
    ) -> None:
        self._entries = project(
            table, "feature", "n_rows", key=ident(key), value=ident(value)
        )
        inlinable = self._entries.filter(f"octet_length(key) <= {MAX_INLINE_KEY_BYTES}")
        top_entries = top_k_per_feature(
            inlinable, "key", max(INLINE_ENTRIES, min_inlined)
        )
        n_bytes = f"sum(octet_length(key) + {_BYTES_PER_ENTRY})"
        sizes = aggregate(
            self._entries, ["feature"], n_entries="count(*)", n_bytes=n_bytes
        )
        inlined, sizes = run_concurrently(
            table.sparkSession, top_entries.collect, sizes.collect
        )
        self._sizes = {row.feature: row for row in sizes}
        self.inlined: dict[str, dict[str, float]] = defaultdict(dict)
        for row in sorted(inlined, key=lambda row: row.popularity):
            self.inlined[row.feature][row.key] = row.value

    def attach(
        self, rows: DataFrame, key_exprs: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Look up each feature's SQL key, returning the rows and a value expression per feature.

        Unmatched keys evaluate to null. The returned DataFrame may include helper columns.
        """
        hashable_cols = [
            ident(name) for name, dtype in rows.dtypes if "map<" not in dtype
        ]
        value_exprs = {}
        for i, (feature, key) in enumerate(key_exprs.items()):
            inlined, size = self.inlined[feature], self._sizes.get(feature)
            map_args = ", ".join(
                f"{literal(k)}, {literal(v)}" for k, v in inlined.items()
            )
            value_exprs[feature] = (
                f"try_element_at(map({map_args}), {key})" if inlined else "NULL"
            )
            if size is None or size.n_entries == len(inlined):
                continue
            join_key, value_col = f"_key_{i}", f"_value_{i}"
            entries = self._entries.filter(f"feature = {literal(feature)}")
            entries = project(entries, **{join_key: "key", value_col: "value"})
            rows = extend(rows, **{join_key: key})
            if size.n_bytes <= MAX_BROADCAST_BYTES:
                rows = rows.join(broadcast(entries), join_key, "left")
            else:
                # Materialize so that both passes over the rows use the same salts.
                rows = salted_left_join(
                    materialize(add_salt(rows, *hashable_cols)), entries, [join_key]
                )
            value_exprs[feature] = f"coalesce({value_exprs[feature]}, {value_col})"
        return rows, value_exprs
