"""Helpers for comparing Spark results with DuckDB's."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from oddsmith.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match in any row order, with floats within tolerance."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    sort_keys = [(name, "ascending") for name in [*exact_cols, *float_cols]]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        np.testing.assert_array_equal(
            *(np.array(x[name].to_pylist(), dtype=object) for x in (actual, expected)),
            name,
        )
    for name in float_cols:
        np.testing.assert_array_equal(
            actual[name].is_null(), expected[name].is_null(), name
        )
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            tolerance,
            tolerance,
            err_msg=name,
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the row count of each shuffle. ``df`` must have been collected with AQE disabled."""

    def iter_shuffle_counts(plan) -> Iterator[int]:
        if plan.nodeName() == "Exchange":
            yield plan.metrics().apply("shuffleRecordsWritten").value()
        for index in range(plan.children().size()):
            yield from iter_shuffle_counts(plan.children().apply(index))

    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame checkpointed, collected or written in a block."""
    plans = []

    def with_plan_recording(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    target if isinstance(target, DataFrame) else target._df
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions = [
        (ClassicDataFrame, name) for name in ("checkpoint", "collect", "toArrow")
    ]
    with pytest.MonkeyPatch.context() as patch:
        for cls, name in [*actions, (DataFrameWriter, "parquet")]:
            patch.setattr(cls, name, with_plan_recording(getattr(cls, name)))
        yield plans


def assert_scalable(plans: list[str]) -> None:
    """Assert that no plan has a row-at-a-time Python UDF, Cartesian product or nested loop join."""
    assert plans
    for operator in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in "".join(plans)
