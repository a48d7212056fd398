"""Identifier and literal quoting, plus projections and aggregations over named expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .,:()<+/-]*")


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a value as an exact SQL literal.

    Strings with special characters are hex-encoded, so the SQL parser never interprets quotes,
    backslashes or ``${...}`` in the data.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_safe = _SAFE_LITERAL_PATTERN.fullmatch(value)
        return f"'{value}'" if is_safe else f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, int):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def timestamp_literal(timestamp: str | datetime) -> str:
    """Render a datetime or ISO date string as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{datetime.fromisoformat(str(timestamp))}'"


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal."""
    return f"CAST({array_of(map(literal, values))} AS ARRAY<STRING>)"


def double_array_literal(values: Iterable[float]) -> str:
    """Build an ``array<double>`` literal from one SQL token, so long arrays stay cheap to plan."""
    csv_values = ",".join(repr(float(value)) for value in values)
    items = f"split('{csv_values}', ',')" if csv_values else "array()"
    return f"CAST({items} AS ARRAY<DOUBLE>)"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def over(partition_names: Sequence[str], order: str | None = None) -> str:
    """Build a window clause over the whole partition, or up to the current row with ``order``."""
    partition = (
        f"PARTITION BY {', '.join(map(ident, partition_names))}"
        if partition_names
        else ""
    )
    frame = f" ORDER BY {order} ROWS UNBOUNDED PRECEDING" if order else ""
    return f"OVER ({partition}{frame})"


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {ident(name)}" for name, expression in expressions.items()
    ]


def project(rows: DataFrame, /, *keep: str, **derived: str) -> DataFrame:
    """Select the columns named in ``keep``, followed by the derived columns."""
    return rows.selectExpr(*map(ident, keep), *_alias_expressions(derived))


def extend(rows: DataFrame, /, **derived: str) -> DataFrame:
    """Add the derived columns, replacing existing columns of the same name."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in derived.items()}
    )


def aggregate(rows: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the ``by`` columns and compute the named measures."""
    return rows.groupBy(*by).agg(*map(expr, _alias_expressions(measures)))


def stack(
    rows: DataFrame,
    expressions: Iterable[str],
    index: str,
    value: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and expression, with the expression's 0-based index.

    Shuffling the index instead of a name keeps keys narrow; ``name_at`` restores the name later.
    """
    # Exploding the columns directly would pass them all to one Java method, which the JVM does not
    # optimise beyond a few dozen parameters.
    packed_df = project(rows, *keep, _stack=array_of(expressions))
    explode_expr = f"posexplode_outer(_stack) AS ({ident(index)}, {ident(value)})"
    return packed_df.selectExpr(*map(ident, keep), explode_expr).filter(
        f"{ident(index)} IS NOT NULL"
    )


def name_at(names: Iterable[str], index: str) -> str:
    """Look up a name by 0-based index. It is non-nullable, so joins on it add no null filter."""
    return f"coalesce(get({string_array_literal(names)}, {index}), '')"
