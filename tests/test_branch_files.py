"""Tests for parsing, auditing and upserting the application files sent by branches."""

from datetime import datetime
from itertools import permutations

import pandas as pd
import pytest

from oddsmith.plans import intake, intake_sql
from oddsmith.runtime import create_small_df
from oddsmith.sources.csv_text import parse_records
from oddsmith.sources.schemas import BRANCH_RECORD_SCHEMA, TABLE_SCHEMAS, to_ddl
from oddsmith.sources.tables import read_table
from tests.support import assert_same_rows, run_sql

TYPES = {"id": "bigint", "flag": "int", "amount": "double", "note": "string"}

# Synthetic CSV lines, several of them deliberately malformed.
LINES = {
    "1,0,2.5, padded ": (1, 0, 2.5, " padded ", None),
    '"2",-1,"1e3","a ""b"", c"': (2, -1, 1000.0, 'a "b", c', None),
    '+3,NA,"nan",""': (3, None, None, None, None),
    '4,,.5,5" disk': (4, None, 0.5, '5" disk', None),
    "5,0,1": "field_count",
    ",x,1,note,more": "field_count",
    " ": "field_count",
    "None,x,1,note": "missing_id",
    "x,0,1,note": "bad_number",
    "6,1.0,1,note": "bad_number",
    "7,3000000000,1,note": "bad_number",
    "8,0,1e999,note": "bad_number",
    "9,0,inf,note": "bad_number",
    "10,0,1d,note": "bad_number",
    '11,0,"12 500,00",note': "bad_number",
}


def create_files_df(spark, *day_text_pairs):
    records = [
        (file_id, "branch.csv", datetime(2024, 1, day), text)
        for file_id, (day, text) in enumerate(day_text_pairs)
    ]
    return create_small_df(spark, records, to_ddl(TABLE_SCHEMAS["application_files"]))


def parse_csv_text(spark, text):
    records_df = parse_records(create_files_df(spark, (1, text)), TYPES, "id")
    return sorted(records_df.collect(), key=lambda record: record.line_no)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parser_returns_values_or_first_rejection_reason(spark, line_end):
    records = parse_csv_text(
        spark, line_end.join(['ID,"Flag",amount,NOTE', *LINES, ""])
    )
    assert {row.text: row.reason or tuple(row)[3:] for row in records} == LINES


def test_parser_handles_reordered_extra_and_missing_columns(spark):
    (record,) = parse_csv_text(spark, "note,desk,id\n\nhello,7,1\n")
    assert (record.line_no, *tuple(record)[3:]) == (3, 1, None, None, "hello", None)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'one "word", ' * 20_000
    (record,) = parse_csv_text(spark, 'id,note\n1,"' + note.replace('"', '""') + '"')
    assert record.note == note


def test_audit_and_quarantine(spark, tmp_path):
    text = "sk_id_curr,target\n1,0\n,1\n2,x\n3"
    header_only = ",".join(BRANCH_RECORD_SCHEMA)
    contents = [
        (2, text),
        (1, text),
        (1, text),
        (1, None),
        (1, ""),
        (2, ""),
        (1, header_only),
    ]
    create_files_df(spark, *contents).write.parquet(
        str(tmp_path / "application_files.parquet")
    )
    audit = sorted(intake.application_files_audit(spark, str(tmp_path)).collect())
    assert [row.is_resend for row in audit] == [
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert tuple(audit[0])[1:6] == (4, 1, 1, 1, 1)
    assert audit[0].absent_columns.startswith("amt_annuity,amt_credit,")
    assert [(row.n_records, row.absent_columns) for row in audit[3:]] == [
        (0, None)
    ] * 3 + [(0, "")]

    assert (
        intake.application_files_load(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 3
    )
    quarantine_pdf = pd.read_parquet(tmp_path / "out" / "quarantine").query(
        "file_id == 0"
    )
    assert sorted(quarantine_pdf.itertuples(index=False)) == [
        (0, 3, ",1", "missing_id"),
        (0, 4, "2,x", "bad_number"),
        (0, 5, "3", "field_count"),
    ]


def test_upsert_keeps_latest_valid_record_in_any_batch_order(spark, tmp_path):
    header = "sk_id_curr,target,amt_credit\n"
    files_df = create_files_df(
        spark, (2, header + "1,0,5\n1,,6\n2,0,x"), (1, header + "1,1,7\n2,1,8")
    )
    for i, order in enumerate(permutations(range(2))):
        batches = {
            f"file-{file_id}": files_df.where(f"file_id = {file_id}")
            for file_id in order
        }
        current_df = intake.upsert_applications(spark, batches, str(tmp_path / str(i)))
        actual_df = current_df.select(
            "sk_id_curr", "file_id", "line_no", "target", "amt_credit"
        )
        assert sorted(actual_df.collect()) == [(1, 0, 3, None, 6.0), (2, 1, 3, 1, 8.0)]


def test_upsert_is_idempotent_across_restart_and_redelivery(spark, odd_dir, tmp_path):
    expected = run_sql(odd_dir, intake_sql.CURRENT_APPLICATIONS)
    files_df = read_table(spark, odd_dir, "application_files")
    path = str(tmp_path)
    batches = {
        "late": files_df.where("file_id > 30"),
        "early": files_df.where("file_id <= 30"),
    }
    intake.upsert_applications(spark, {"late": batches["late"]}, path)
    assert_same_rows(intake.upsert_applications(spark, batches, path), expected)
    assert_same_rows(intake.upsert_delivery(spark, odd_dir, path, "again"), expected)


def test_undeclared_columns_are_preserved_with_inferred_types(spark, tmp_path):
    texts = [
        'Floor,SK_ID_CURR,note,NOTE,unused\n3,1," a, ""b""",7,\nx,not an id,,,',
        "sk_id_curr,floor, target\n2,NA,1\n3,-4,2.5",
        "sk_id_curr\n4",
    ]
    files_df = create_files_df(spark, *((1, text) for text in texts))
    files_df.write.parquet(str(tmp_path / "application_files.parquet"))
    rows = intake.undeclared_columns_load(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert [row[1:] for row in sorted(rows)] == [
        (2, 1, 1, "floor", "3", "bigint"),
        (2, 3, 1, "note", ' a, "b"', "string"),
        (2, 4, 1, "note", "7", "string"),
        (2, 5, 1, "unused", None, "double"),
        (2, 2, 2, "floor", None, "bigint"),
        (2, 3, 2, " target", "1", "double"),
        (3, 2, 3, "floor", "-4", "bigint"),
        (3, 3, 3, " target", "2.5", "double"),
    ]
    assert sorted(pd.read_parquet(tmp_path / "out" / "accepted").sk_id_curr) == [
        1,
        2,
        3,
        4,
    ]
