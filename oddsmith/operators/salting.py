"""Salted joins between a skewed DataFrame and a table with one row per key.

Each row gets one of 64 salts, and a key's lookup row is replicated once for each salt in use. A hot
key is therefore spread over 64 tasks, which adaptive execution may split further, while a rare key
needs almost no replication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod

SALT_COLUMN = "_salt"

# Each salt takes one bit of a 64-bit mask.
_N_SALTS = 64


def add_salt(df: DataFrame, *hash_columns: Column | str) -> DataFrame:
    """Add ``SALT_COLUMN`` by hashing ``hash_columns``, which should vary within a key."""
    return df.withColumn(SALT_COLUMN, pmod(F.hash(*hash_columns), lit(_N_SALTS)))


def aggregate_salted(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Aggregate a salted DataFrame by key and replicate each result for every salt in use."""
    return _explode_salts(_aggregate_with_salt_mask(df, keys, *aggs))


def join_salted_aggregates(
    df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Add per-key aggregates to a salted DataFrame, like a window function. Drops null keys."""
    aggregated_df = aggregate_salted(df, keys, *aggs).hint("shuffle_hash")
    return df.join(aggregated_df, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a salted DataFrame to a lookup table of any size."""
    replicated_df = _explode_salts(
        _aggregate_with_salt_mask(df, keys).join(lookup_df.hint("merge"), list(keys))
    )
    return df.join(replicated_df.hint("merge"), [*keys, SALT_COLUMN], "left").drop(
        SALT_COLUMN
    )


def _aggregate_with_salt_mask(
    df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *aggs, expr(f"bit_or(shiftleft(1L, {SALT_COLUMN})) AS _salts")
    )


def _explode_salts(df: DataFrame) -> DataFrame:
    used_salts = (
        f"filter(sequence(0, {_N_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    return df.withColumn(SALT_COLUMN, explode(expr(used_salts))).drop("_salts")
