"""Optimizer workarounds that speed up wide or expensive projections without changing results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from oddsmith.functions.sql import extend, ident, project

_MAX_CODEGEN_EXPRESSIONS = 12


def disable_codegen(expr: str) -> str:
    """Wrap an expression in a no-op that excludes its projection from whole-stage codegen.

    Whole-stage codegen emits one Java method per stage, and the JVM interprets methods above 8 kB
    instead of JIT-compiling them, which is about five times slower. A projection that contains a
    lambda is still compiled, but into many small methods.
    """
    return f"IF(exists(array(true), yes -> yes), {expr}, NULL)"


def disable_codegen_if_wide(expressions: Iterable[str]) -> list[str]:
    """Apply ``disable_codegen`` to the first expression if the count exceeds the codegen limit."""
    exprs = list(expressions)
    return (
        exprs
        if len(exprs) <= _MAX_CODEGEN_EXPRESSIONS
        else [disable_codegen(exprs[0]), *exprs[1:]]
    )


def project_wide(rows: DataFrame, /, *keep: str, **derived: str) -> DataFrame:
    """Apply ``project``, disabling whole-stage codegen when there are many derived columns."""
    return project(
        rows, *keep, **dict(zip(derived, disable_codegen_if_wide(derived.values())))
    )


def prevent_inlining(rows: DataFrame, name: str) -> DataFrame:
    """Prevent Spark from inlining a column's expression into downstream filters or lambdas."""
    return extend(rows, **{name: f"explode(array({ident(name)}))"})
