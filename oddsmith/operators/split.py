"""Deterministic stratified splits and folds.

Within each class, rows are ordered by the MD5 digest of ``<seed>:<key>``. Assignment thus depends
only on keys and labels, never on row order or partitioning, and class sizes are exact. Keys must be
unique and not null.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame

from oddsmith.functions.sql import aggregate, case_when, extend, ident, literal, project
from oddsmith.operators.ordering import BUCKET_COLUMN, with_row_numbers

SPLIT_COLUMN = "split_name"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

DEFAULT_SEED = 42

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3
_EXPECTED_DIGITS = 8


def _digest_sql(key: str, seed: int) -> str:
    return f"md5(concat('{int(seed)}:', string({ident(key)})))"


def fit_split(
    df: DataFrame,
    key: str,
    label: str,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> str:
    """Build SQL that assigns the first ``validation_fraction`` of each class to ``validation``.

    No rows are sorted or shuffled. Counting digests by prefix locates each class's split boundary,
    and each row's digest is compared with it. The first pass uses the longest prefixes near the
    expected boundary, so one or two passes suffice at any scale.
    """
    digest = _digest_sql(key, seed)
    digests = project(
        df.filter(f"{ident(label)} IS NOT NULL"), label=ident(label), digest=digest
    )
    fraction = Fraction(str(validation_fraction))
    histograms = _count_prefixes(digests, _common_prefix_length_sql(fraction))
    half = Fraction(1, 2)
    remaining = {
        value: math.floor(fraction * sum(counts.values()) + half)
        for value, counts in histograms.items()
    }
    bounds = {}
    while histograms:
        unresolved = []
        for value, counts in histograms.items():
            prefix, remaining[value] = _find_boundary_prefix(counts, remaining[value])
            bounds[value] = prefix
            if remaining[value] and len(prefix) < _DIGEST_LENGTH:
                matches_prefix = (
                    f"label = {literal(value)} AND startswith(digest, '{prefix}')"
                )
                unresolved.append((matches_prefix, str(len(prefix))))
        histograms = unresolved and _count_prefixes(digests, case_when(unresolved))
    bound = case_when(
        (f"{ident(label)} = {literal(v)}", literal(bounds[v])) for v in sorted(bounds)
    )
    return f"IF({digest} < {bound}, '{VALIDATION}', '{TRAIN}')"


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name`` (``train`` or ``validation``), preserving class proportions in both."""
    return extend(
        df, **{SPLIT_COLUMN: fit_split(df, key, label, validation_fraction, seed)}
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, assigned round-robin within each class in the same order as the split."""
    hashed_df = extend(df, _digest=_digest_sql(key, seed))
    bucketed_df = extend(hashed_df, **{BUCKET_COLUMN: "substr(_digest, 1, 4)"})
    numbered_df = with_row_numbers(bucketed_df, [label], f"_digest, {ident(key)}")
    return project(
        numbered_df, *df.columns, fold=f"int(pmod(rows_before, {int(n_folds)}))"
    )


def _common_prefix_length_sql(fraction: Fraction) -> str:
    """Build SQL for the common prefix length of a digest and the one expected at ``fraction``."""
    expected = f"{math.floor(fraction * 16**_EXPECTED_DIGITS):0{_EXPECTED_DIGITS}x}"
    mismatches = (
        (f"substr(digest, {n + 1}, 1) != '{x}'", str(n)) for n, x in enumerate(expected)
    )
    return case_when(mismatches, str(len(expected)))


def _count_prefixes(
    digests: DataFrame, known_length: str
) -> dict[object, dict[str, int]]:
    """Count rows per class and prefix, extending ``known_length`` by ``_DIGITS_PER_PASS`` digits.

    Rows where ``known_length`` evaluates to null are skipped.
    """
    prefix = f"substr(digest, 1, {known_length} + {_DIGITS_PER_PASS})"
    counts = aggregate(
        project(digests, "label", prefix=prefix), ["label", "prefix"], n="count(*)"
    )
    histograms = defaultdict(dict)
    for row in counts.toArrow().to_pylist():
        if row["prefix"] is not None:
            histograms[row["label"]][row["prefix"]] = row["n"]
    return histograms


def _find_boundary_prefix(counts: dict[str, int], remaining: int) -> tuple[str, int]:
    """Return the first prefix whose cumulative count exceeds ``remaining``.

    Also returns the number of rows still needed from that prefix.
    """
    for prefix in sorted(counts):
        if counts[prefix] > remaining:
            return prefix, remaining
        remaining -= counts[prefix]
    return "f" * (_DIGEST_LENGTH + 1), 0
