"""Read typed input tables from a directory of Parquet files or CSV files with headers.

Columns are resolved by name, regardless of case or order. A missing table or column raises an
error instead of producing nulls.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.hints import project_wide
from oddsmith.functions.numeric import finite_or_null
from oddsmith.functions.sql import (
    aggregate,
    case_when,
    ident,
    literal,
    project,
    string_array_literal,
)
from oddsmith.runtime import run_concurrently
from oddsmith.sources.schemas import get_column_types
from oddsmith.sources.storage import join_path, exists

# CSV values that are read as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Alternative file names used by some table exports.
_FILE_NAME_ALIASES = {"pos_cash_balance": ("POS_CASH_balance",)}

FORMATS = ("parquet", "csv")

_INTEGER_PATTERN = r"r'\A[+-]?[0-9]++\z'"
_DECIMAL_PATTERN = r"r'\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+\z'"
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")


def find_table_path(
    spark: SparkSession, data_dir: str, table: str, formats: Iterable[str] = FORMATS
) -> str:
    """Return the first ``<data_dir>/<table>.<format>`` that exists as a file or directory."""
    stems = (table, *_FILE_NAME_ALIASES.get(table, ()))
    paths = [
        join_path(data_dir, f"{stem}.{suffix}") for suffix in formats for stem in stems
    ]
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"no input for {table}: expected {' or '.join(paths)}")


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Iterable[str] | None = None,
    formats: Iterable[str] = FORMATS,
) -> DataFrame:
    """Read the given columns of an input table (all by default) with their declared types."""
    path = find_table_path(spark, data_dir, table, formats)
    reader = read_csv if path.endswith(".csv") else read_parquet
    return reader(spark, path, get_column_types(table, columns))


def read_tables(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Iterable[str] | None]
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by table name, listing files and validating columns concurrently."""
    read_tasks = (
        partial(read_table, spark, data_dir, *table_spec)
        for table_spec in columns.items()
    )
    return dict(zip(columns, run_concurrently(spark, *read_tasks)))


def read_parquet(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read the declared columns of a Parquet table and cast them to ``types``."""
    raw_df = spark.read.parquet(path)
    resolved_columns = _resolve_columns(raw_df, path, types, optional=())
    return project(
        raw_df,
        **{
            name: f"CAST({field} AS {types[name]})"
            for name, field in resolved_columns.items()
        },
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    optional: Collection[str] = (),
    keep_undeclared: bool = False,
) -> DataFrame:
    """Read the declared columns of a CSV file with a header, or a directory of such files.

    Spark applies a CSV schema by position, so fields are read as strings and cast by name. The job
    fails on mismatched headers, a row with the wrong number of fields, or a value that cannot be
    parsed as its type. Columns in ``optional`` are omitted if they are missing from the header.
    ``keep_undeclared`` includes all other columns, inferring their types with an extra scan.
    """
    # Column pruning would prevent the parser from validating each row's field count.
    reader = spark.read.options(mode="FAILFAST", columnPruning=False)
    raw_df = reader.csv(path, header=True, escape='"', enforceSchema=False)
    if keep_undeclared:
        undeclared_columns = [
            name.lower() for name in raw_df.columns if name.lower() not in types
        ]
        types = {**types, **_infer_column_types(raw_df, undeclared_columns)}
    resolved_columns = _resolve_columns(raw_df, path, types, optional)
    return project_wide(
        raw_df,
        **{
            name: _parse_field_sql(field, name, types[name])
            for name, field in resolved_columns.items()
        },
    )


def is_missing_token(field: str) -> str:
    """Return a SQL predicate that checks whether a CSV field is one of ``MISSING_TOKENS``."""
    return f"{field} IN ({', '.join(map(literal, MISSING_TOKENS))})"


def parse_number_sql(field: str, data_type: str) -> str:
    """Return SQL that parses a field as a finite number of ``data_type``, or null if invalid.

    The format is validated first because Spark's casts also accept padded strings, ``1d``,
    ``Infinity`` and hex floats.
    """
    if data_type == "double":
        return f"IF({field} RLIKE {_DECIMAL_PATTERN}, {finite_or_null(f'try_cast({field} AS double)')}, NULL)"
    return (
        f"IF({field} RLIKE {_INTEGER_PATTERN}, try_cast({field} AS {data_type}), NULL)"
    )


def infer_type_sql(field: str) -> str:
    """Return a SQL aggregate for the narrowest of bigint, double and string (double if all null)."""
    type_cases = [
        (f"{parse_number_sql(field, data_type)} IS NOT NULL", str(i))
        for i, data_type in enumerate(_TYPE_WIDENING_ORDER[:-1])
    ]
    type_index = case_when(
        [(f"{field} IS NULL", "NULL"), *type_cases], str(len(type_cases))
    )
    return f"coalesce(get({string_array_literal(_TYPE_WIDENING_ORDER)}, max({type_index})), 'double')"


def _infer_column_types(df: DataFrame, names: Collection[str]) -> dict[str, str]:
    type_exprs = {
        name: infer_type_sql(_parse_field_sql(ident(name), name, "string"))
        for name in names
    }
    return aggregate(df, [], **type_exprs).first().asDict() if names else {}


def _resolve_columns(
    df: DataFrame, path: str, types: Mapping[str, str], optional: Collection[str]
) -> dict[str, str]:
    source_names = {name.lower(): name for name in df.columns}
    missing_columns = [
        name for name in types if name not in source_names and name not in optional
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return {name: ident(source_names[name]) for name in types if name in source_names}


def _parse_field_sql(field: str, name: str, data_type: str) -> str:
    if data_type == "string":
        return f"IF({is_missing_token(field)}, NULL, {field})"
    if data_type == "double":
        value_expr = parse_number_sql(field, data_type)
    elif data_type in ("int", "bigint"):
        # Exports often write integers as 12.0 when the column contains nulls.
        value_expr = parse_number_sql(
            f"regexp_replace({field}, '[.]0+$', '')", data_type
        )
    else:
        value_expr = f"try_cast({field} AS {data_type})"
    error_expr = (
        f"raise_error(concat({literal(f'{name} is not a {data_type}: ')}, {field}))"
    )
    return f"IF({field} IS NULL OR {is_missing_token(field)}, NULL, coalesce({value_expr}, {error_expr}))"
