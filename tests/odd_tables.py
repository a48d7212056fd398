"""Helpers that copy the loan tables and inject edge-case data."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from oddsmith.sources.schemas import TABLE_SCHEMAS

# Synthetic test strings that expose quoting, trimming and comparison bugs.
EDGE_CASE_TEXTS = [
    *("", " ", "Missing", "it's", 'a "b", c', "back\\", "${env:HOME}"),
    *("é", "é", "\U0001f642", "～"),
]
EDGE_CASE_NUMBERS = [float("nan"), 0.0, -0.0, -250.0]

_NON_NULLABLE_COLUMNS = {
    "sk_id_bureau",
    "sk_id_prev",
    "target",
    "file_id",
    "file_name",
    "received_at",
}
_TABLES_ALLOWING_DUPLICATES = (
    "bureau_balance",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)


def copy_tables(source: Path, target: Path, mutate: Callable[[str, dict], None]) -> str:
    """Copy all tables, calling ``mutate`` to modify each table's column value lists in place."""
    target.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(Path(source, f"{name}.parquet"))
        columns = table.to_pydict()
        mutate(name, columns)
        pq.write_table(pa.table(columns, table.schema), target / f"{name}.parquet")
    return str(target)


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Inject nulls, edge-case values, duplicate rows and key skew (a third of history on one applicant)."""
    rng = np.random.default_rng(7)
    labelled_ids = pq.read_table(source / "application_train.parquet")[
        "sk_id_curr"
    ].to_pylist()

    def replace_at_random(values: list, replacements: list, fraction: float) -> None:
        for row_index in np.flatnonzero(rng.random(len(values)) < fraction):
            values[row_index] = replacements[rng.integers(len(replacements))]

    def inject_edge_cases(table: str, columns: dict) -> None:
        for name, dtype in TABLE_SCHEMAS[table].items():
            if name in _NON_NULLABLE_COLUMNS or (
                name == "sk_id_curr" and table not in _TABLES_ALLOWING_DUPLICATES
            ):
                continue
            replace_at_random(columns[name], [None], 0.02)
            if dtype in ("double", "string") and name != "csv_text":
                replace_at_random(
                    columns[name],
                    EDGE_CASE_NUMBERS if dtype == "double" else EDGE_CASE_TEXTS,
                    0.02,
                )
        if table in ("application_train", "application_test"):
            columns["cnt_children"] = [2.0] * len(columns["sk_id_curr"])
        elif "sk_id_curr" in columns:
            replace_at_random(columns["sk_id_curr"], labelled_ids[:1], 1 / 3)
        if table == "application_train":
            for name in ("own_car_age", "flag_own_realty"):
                columns[name] = [None] * len(labelled_ids)
        if table == "application_test":
            columns["sk_id_curr"][:5] = labelled_ids[:5]
        if table in _TABLES_ALLOWING_DUPLICATES:
            for values in columns.values():
                values.extend(values[:200])

    copy_tables(source, target, inject_edge_cases)
