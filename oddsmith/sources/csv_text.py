"""Parse typed records from CSV files stored in a string column, each with its own header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddsmith.functions.hints import prevent_inlining, project_wide
from oddsmith.functions.sql import (
    case_when,
    extend,
    ident,
    project,
    string_array_literal,
)
from oddsmith.sources.tables import parse_number_sql, is_missing_token

REJECTION_REASONS = ("field_count", "missing_id", "bad_number")

_LINES_PER_CHUNK = 1000
_FIELD_AND_COMMA = """r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'"""


def split_fields_sql(line: str) -> str:
    """Build SQL to split a line into unquoted fields, with a fast path for lines without quotes."""
    is_quoted = """length(f) > 1 AND startswith(f, '"') AND endswith(f, '"')"""
    unquoted = (
        f"""IF({is_quoted}, replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    raw_fields = f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1)"
    quote_aware_split = f"transform({raw_fields}, f -> {unquoted})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def parse_header_sql(text: str) -> str:
    """Build SQL to extract lowercase column names from the first line of a file."""
    first_line = rf"regexp_extract({text}, r'\A\x{{FEFF}}?([^\n]*?)(?:\r?\n|\z)', 1)"
    return split_fields_sql(f"lower({first_line})")


def parse_records(
    files_df: DataFrame,
    column_types: Mapping[str, str],
    key_column: str,
    keep: Sequence[str] = (),
    keep_undeclared: bool = False,
) -> DataFrame:
    """Parse each ``csv_text`` into one row per non-empty line after the header.

    Returns ``file_id``, the ``keep`` columns, ``line_no`` (the header is line 1), the raw ``text``,
    the typed columns and ``reason``: null for a valid record, otherwise the first of
    ``REJECTION_REASONS`` that applies. Missing columns are null. Undeclared columns are ignored or,
    with ``keep_undeclared``, listed in ``undeclared`` by ``column_no``, ``column_name`` and
    ``value_text``.
    """
    passthrough_columns = ["file_id", *keep, "line_no", "text"]
    fields_df = extend(
        _explode_lines(files_df, list(column_types), keep),
        fields=split_fields_sql("text"),
    )
    if keep_undeclared:
        entry_sql = f"struct(x.column_no, x.column_name, {_field_value_sql('x.column_no - 1')} AS value_text)"
        fields_df = extend(fields_df, undeclared=f"transform(others, x -> {entry_sql})")
        passthrough_columns.append("undeclared")
    raw_df = project_wide(
        fields_df,
        *passthrough_columns,
        fits_header="size(fields) = n_fields",
        **{
            name: _field_value_sql(f"places[{i}]")
            for i, name in enumerate(column_types)
        },
    )
    numeric_aliases = {
        name: f"{name}_parsed"
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    parsed_df = project_wide(
        raw_df,
        *raw_df.columns,
        **{
            numeric_aliases[name]: parse_number_sql(ident(name), column_types[name])
            for name in numeric_aliases
        },
    )
    has_invalid_number = " OR ".join(
        f"({ident(name)} IS NOT NULL AND {ident(alias)} IS NULL)"
        for name, alias in numeric_aliases.items()
    )
    reject_conditions = (
        "NOT fits_header",
        f"{ident(key_column)} IS NULL",
        has_invalid_number or "false",
    )
    reason_sql = case_when(
        (condition, f"'{name}'")
        for condition, name in zip(reject_conditions, REJECTION_REASONS)
    )
    typed_columns = {
        name: ident(numeric_aliases.get(name, name)) for name in column_types
    }
    return prevent_inlining(
        project_wide(
            parsed_df, *passthrough_columns, **typed_columns, reason=reason_sql
        ),
        "reason",
    )


def _field_value_sql(index: str) -> str:
    return (
        f"IF({is_missing_token(f'get(fields, {index})')}, NULL, get(fields, {index}))"
    )


def _explode_lines(
    files_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode files into data lines with each column's header index, repartitioned by chunk."""
    passthrough_columns = ["file_id", *keep]
    header_df = project(
        files_df, *passthrough_columns, "csv_text", header=parse_header_sql("csv_text")
    )
    indexed_header = "transform(header, (name, i) -> struct(i + 1 AS column_no, name AS column_name))"
    layout_df = project(
        header_df,
        *passthrough_columns,
        "csv_text",
        n_fields="size(header)",
        places=f"transform({string_array_literal(columns)}, name -> int(array_position(header, name)) - 1)",
        others=f"filter({indexed_header}, x -> NOT array_contains({string_array_literal(columns)}, x.column_name))",
    )
    lines_df = layout_df.selectExpr(
        *map(ident, passthrough_columns),
        "n_fields",
        "places",
        "others",
        r"posexplode(split(replace(csv_text, '\r\n', '\n'), '\n')) AS (line_index, text)",
    ).filter("line_index > 0 AND text != ''")
    repartitioned_df = lines_df.repartition(
        "file_id", expr(f"line_index DIV {_LINES_PER_CHUNK}")
    )
    return extend(repartitioned_df, line_no="line_index + 1")
