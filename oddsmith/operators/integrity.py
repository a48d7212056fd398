"""Referential integrity checks between tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from oddsmith.functions.sql import (
    aggregate,
    array_of,
    extend,
    ident,
    name_at,
    project,
    stack,
)
from oddsmith.runtime import materialize, stage_width


def audit_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[str]],
    parent_tables: Mapping[str, DataFrame],
    record_id_cols: Mapping[str, str],
) -> DataFrame:
    """Report nulls, orphans, maximum rows per key and duplicate rows per table and foreign key.

    ``parent_tables`` maps each key column to a table of its valid values. Each task pre-aggregates
    to one row per key before matching against them, so hot keys cause no skew. For tables in
    ``record_id_cols``, full rows are compared only where the record ID is duplicated.
    """
    key_names = list(parent_tables)
    child_dfs = []
    for source_idx, (table, keys) in enumerate(foreign_keys.items()):
        counts_df = _count_rows_and_duplicates(
            tables[table], keys, record_id_cols.get(table)
        )
        long_df = stack(counts_df, map(ident, keys), "place", "key", ["n", "n_repeats"])
        domains = array_of(str(key_names.index(key)) for key in keys)
        child_dfs.append(
            extend(long_df, source=str(source_idx), domain=f"get({domains}, place)")
        )
    parent_dfs = [
        project(parent_tables[key], domain=str(idx), key=ident(key), is_known="true")
        for idx, key in enumerate(key_names)
    ]
    zero_counts = array_of(
        f"struct({source_idx} AS source, {key_names.index(key)} AS domain, 0L AS n, 0L AS n_repeats)"
        for source_idx, keys in enumerate(foreign_keys.values())
        for key in keys
    )
    zero_counts_df = (
        child_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .selectExpr(f"inline({zero_counts})")
    )
    key_counts_df = _aggregate_by_key(
        _union_by_name([*child_dfs, *parent_dfs]), len(foreign_keys)
    )

    is_orphan = "key IS NOT NULL AND is_known IS NULL"
    return aggregate(
        _union_by_name([key_counts_df, zero_counts_df]),
        ["source", "domain"],
        table_name=name_at(foreign_keys, "source"),
        key_column=name_at(key_names, "domain"),
        n_rows="sum(n)",
        n_null_keys="sum(IF(key IS NULL, n, 0))",
        n_orphan_rows=f"sum(IF({is_orphan}, n, 0))",
        n_orphan_keys=f"count_if({is_orphan})",
        max_rows_per_key="max(IF(key IS NULL, 0, n))",
        n_repeated_rows="sum(n_repeats)",
    ).drop("source", "domain")


def _aggregate_by_key(df: DataFrame, n_sources: int) -> DataFrame:
    """Sum the counts per source and key, and flag keys that exist in the parent table.

    Conditional aggregation lets all sources and the parent keys share a single shuffle.
    """
    totals_expr = array_of(
        f"struct(sum(n) FILTER (WHERE source = {source_idx}) AS n, "
        f"sum(n_repeats) FILTER (WHERE source = {source_idx}) AS n_repeats)"
        for source_idx in range(n_sources)
    )
    per_key_df = aggregate(
        df, ["domain", "key"], is_known="any(is_known)", totals=totals_expr
    )
    per_source_df = per_key_df.selectExpr("*", "posexplode(totals) AS (source, own)")
    return per_source_df.select("source", "domain", "key", "is_known", "own.*").filter(
        "n IS NOT NULL"
    )


def _count_rows_and_duplicates(
    df: DataFrame, keys: Sequence[str], record_id_col: str | None
) -> DataFrame:
    """Return the keys with partial counts of rows (``n``) and duplicate rows (``n_repeats``)."""
    agg_exprs = {"n": "count(*)", "n_repeats": "count(*) - 1"}
    if record_id_col is None:
        return aggregate(_repartition_by_key_range(df, keys), df.columns, **agg_exprs)
    row_counts_df = project(df, *keys, n="1L", n_repeats="0L")
    id_counts_df = aggregate(
        project(df, _id=ident(record_id_col)), ["_id"], _n="count(*)"
    )
    duplicate_ids_df = materialize(id_counts_df.filter("_n > 1"))
    if duplicate_ids_df.isEmpty():
        return row_counts_df
    candidates_df = df.join(
        duplicate_ids_df,
        df[record_id_col].eqNullSafe(duplicate_ids_df["_id"]),
        "left_semi",
    )
    duplicate_counts_df = aggregate(candidates_df, df.columns, **agg_exprs)
    return row_counts_df.unionByName(
        project(duplicate_counts_df, *keys, "n_repeats", n="0L")
    )


def _repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by key so that counts are combined map-side before the next shuffle.

    Sampling the range bounds costs an extra scan. Unlike hash partitioning on the key, it splits
    a hot key by the remaining columns while keeping identical rows in the same partition.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    # Double the partition count: a task holds each group twice, as a partial and a final aggregate.
    return df.repartitionByRange(2 * stage_width(df.sparkSession), *keys, *non_key_cols)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
