"""Tests for reading CSV and Parquet inputs by column name and overwriting tables safely."""

import re

import pandas as pd
import pytest

from oddsmith.plans import evidence, house_card, intake, portfolio
from oddsmith.plans.history import history_features_job
from oddsmith.sources import storage
from oddsmith.sources.schemas import HISTORY_COLUMNS
from oddsmith.sources.storage import write_table
from oddsmith.sources.tables import read_table
from tests.odd_tables import copy_tables
from tests.support import assert_same_rows, get_physical_plan

COLUMNS = ["sk_id_bureau", "status"]


def export_csv(source_dir, output_dir, tables):
    for table in tables:
        pdf = pd.read_parquet(f"{source_dir}/{table}.parquet").rename(columns=str.upper)
        pdf[sorted(pdf.columns)].to_csv(output_dir / f"{table}.csv", index=False)
    return str(output_dir)


def test_csv_resolves_columns_by_name_and_preserves_strings(spark, tmp_path):
    lines = [
        "STATUS,Extra,SK_ID_BUREAU",
        " 1,x,1",
        '"a ""b"", c\\",x,2.0',
        "N/A,x,3",
        '"",x,nan',
    ]
    (tmp_path / "bureau_balance.csv").write_text("\n".join(lines))
    df = read_table(spark, str(tmp_path), "bureau_balance", COLUMNS)
    assert df.dtypes == [("sk_id_bureau", "bigint"), ("status", "string")]
    assert df.collect() == [(1, " 1"), (2, 'a "b", c\\'), (3, None), (None, None)]


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/bureau_balance.csv"):
        read_table(spark, str(tmp_path), "bureau_balance")
    pd.DataFrame({"sk_id_bureau": [1]}).to_parquet(tmp_path / "bureau_balance.parquet")
    with pytest.raises(ValueError, match="lacks the columns status"):
        read_table(spark, str(tmp_path), "bureau_balance", COLUMNS)


def test_invalid_integer_fails_load(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text("SK_ID_BUREAU,STATUS\n1.5,C\n")
    with pytest.raises(Exception, match="sk_id_bureau is not a bigint: 1.5"):
        read_table(spark, str(tmp_path), "bureau_balance", COLUMNS).collect()


# Each case pairs a function that corrupts a CSV line with the expected error message.
CORRUPTION_CASES = {
    "too many fields": (lambda line: f"1,{line}", "MALFORMED"),
    "too few fields": (lambda line: line.rpartition(",")[0], "MALFORMED"),
    "type suffix": (lambda line: f"1d,{line.partition(',')[2]}", "is not a double: 1d"),
    "infinity": (
        lambda line: f"Infinity,{line.partition(',')[2]}",
        "is not a double: Infinity",
    ),
}


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
@pytest.mark.parametrize("table", ["application_train", "installments_payments"])
def test_corrupt_record_fails_both_loaders(spark, tiny_dir, tmp_path, table, damage):
    csv_dir = export_csv(tiny_dir, tmp_path, ["application_train", *HISTORY_COLUMNS])
    corrupt_line, expected_error = CORRUPTION_CASES[damage]
    *lines, last_line = (tmp_path / f"{table}.csv").read_text().splitlines()
    (tmp_path / f"{table}.csv").write_text("\n".join([*lines, corrupt_line(last_line)]))
    with pytest.raises(Exception, match=expected_error):
        if table in HISTORY_COLUMNS:
            intake.load_history_csv(spark, csv_dir)
        else:
            intake.load_application_csv(spark, csv_dir, ["train"])


def test_undeclared_application_columns_are_kept_with_inferred_types(
    spark, tiny_dir, tmp_path
):
    extra_columns = {
        "Floors": ["3", "NA"],
        "Area.m2": ["1", "2.5"],
        "Note": ["1d", "7"],
        "Unused": "",
    }
    source_pdf = pd.read_parquet(f"{tiny_dir}/application_test.parquet")[:2].assign(
        **extra_columns
    )
    source_pdf.to_csv(tmp_path / "application_test.csv", index=False)
    profile_df = intake.load_application_csv(
        spark, str(tmp_path), ["test"], str(tmp_path / "out")
    )
    stored_df = spark.read.parquet(str(tmp_path / "out" / "application_test"))
    expected_types = {
        "floors": "bigint",
        "area.m2": "double",
        "note": "string",
        "unused": "double",
    }
    assert (
        dict(stored_df.dtypes[-4:]) == expected_types
        and profile_df.count() == source_pdf.shape[1]
    )
    assert [row[-4:] for row in stored_df.collect()] == [
        (3, 1.0, "1d", None),
        (None, 2.5, "7", None),
    ]


def test_rejects_csv_files_with_inconsistent_column_order(spark, tmp_path):
    csv_dir = tmp_path / "bureau_balance.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text("SK_ID_BUREAU,STATUS\n1,2\n")
    (csv_dir / "b.csv").write_text("STATUS,SK_ID_BUREAU\n3,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_table(spark, str(tmp_path), "bureau_balance", COLUMNS).collect()


def test_application_csv_round_trip(spark, tiny_dir, tmp_path):
    csv_dir = export_csv(tiny_dir, tmp_path, ["application_train", "application_test"])
    profile_pdf = intake.load_application_csv(
        spark, csv_dir, output_dir=f"{csv_dir}/out"
    ).toPandas()
    for table, column_stats in profile_pdf.groupby("table_name"):
        source_pdf = pd.read_parquet(f"{tiny_dir}/{table}.parquet").replace({"": None})
        pd.testing.assert_frame_equal(
            pd.read_parquet(f"{csv_dir}/out/{table}"), source_pdf
        )
        column_stats = column_stats.set_index("column_name").loc[source_pdf.columns]
        assert set(zip(column_stats.n_rows, column_stats.n_columns)) == {
            source_pdf.shape
        }
        assert list(column_stats.n_missing) == list(source_pdf.isna().sum())
        assert list(column_stats.n_distinct) == list(source_pdf.nunique())
        means = source_pdf.drop(columns="sk_id_curr").mean(numeric_only=True)
        assert column_stats.mean_value.dropna().to_dict() == pytest.approx(
            means.to_dict()
        )


def test_history_from_csv_equals_history_from_parquet(spark, tiny_dir, tmp_path):
    csv_dir = export_csv(tiny_dir, tmp_path, HISTORY_COLUMNS)
    assert_same_rows(
        history_features_job(spark, csv_dir), history_features_job(spark, tiny_dir)
    )
    totals = intake.load_history_csv(spark, csv_dir).collect()
    assert len(totals) == 28
    for row in totals:
        source_values = pd.read_parquet(f"{tiny_dir}/{row.table_name}.parquet")[
            row.column_name
        ]
        assert (row.n_rows, row.n_missing) == (
            len(source_values),
            source_values.isna().sum(),
        )
        if source_values.dtype == object:
            assert (row.value_sum, row.n_categories) == (None, source_values.nunique())
        elif not row.column_name.startswith("sk_id"):
            assert (row.value_sum, row.n_categories) == (
                pytest.approx(source_values.sum()),
                None,
            )


def test_control_totals_rescan_only_string_columns(spark, tiny_dir, tmp_path):
    totals_df = intake.load_history_csv(
        spark, export_csv(tiny_dir, tmp_path, HISTORY_COLUMNS)
    )
    read_schemas = re.findall(r"ReadSchema: struct<(.*)", get_physical_plan(totals_df))
    assert read_schemas == [
        f"{column}:string>"
        for column in ("credit_active", "status", "name_contract_status")
    ]


def test_control_totals_handle_empty_tables_nulls_and_duplicates(spark, tmp_path):
    csv_lines = {
        "bureau_balance": ["1,C", "1,C", "1,c", ", C", "2,NA"],
        "previous_application": [",,,,,"],
        "pos_cash_balance": ["1,2,,1.5", "1,2,,1.5", "null,-7,N/A,NaN"],
    }
    for table, columns in HISTORY_COLUMNS.items():
        csv_text = "\n".join([",".join(columns), *csv_lines.get(table, [])])
        (tmp_path / f"{table}.csv").write_text(csv_text)
    category_counts = {"credit_active": 0, "name_contract_status": 0}
    expected = {
        (table, column): (
            *[len(csv_lines.get(table, []))] * 2,
            None,
            category_counts.get(column),
        )
        for table, columns in HISTORY_COLUMNS.items()
        for column in columns
    } | {
        ("bureau_balance", "sk_id_bureau"): (5, 1, None, None),
        ("bureau_balance", "status"): (5, 1, None, 3),
        ("pos_cash_balance", "sk_id_curr"): (3, 1, None, None),
        ("pos_cash_balance", "sk_dpd"): (3, 0, -3.0, None),
        ("pos_cash_balance", "cnt_instalment"): (3, 1, 3.0, None),
    }
    for _ in ("first load", "replacing it"):
        totals_df = intake.load_history_csv(spark, str(tmp_path), str(tmp_path / "out"))
        assert {row[:2]: row[2:] for row in totals_df.collect()} == expected
        for table, columns in HISTORY_COLUMNS.items():
            stored_pdf = pd.read_parquet(tmp_path / "out" / table)
            assert stored_pdf.shape == (len(csv_lines.get(table, [])), len(columns))


def test_stored_history_is_overwritten_and_reused(spark, tiny_dir, tmp_path):
    path = str(tmp_path / portfolio.HISTORY_FEATURES_FILE)
    expected = history_features_job(spark, tiny_dir, path).toArrow()
    assert_same_rows(history_features_job(spark, tiny_dir, path), expected)
    assert portfolio.resolve_history_path(spark, str(tmp_path), None) == path
    (stored_df,) = portfolio.load_or_build_history(
        spark, "nowhere", expected.column_names, path
    )
    assert_same_rows(stored_df, expected)


def test_stale_history_table_is_ignored_unless_requested(spark, tiny_dir, tmp_path):
    data_dir = copy_tables(tiny_dir, tmp_path, lambda *_: None)
    write_table(
        history_features_job(spark, data_dir).limit(3),
        tmp_path / portfolio.HISTORY_FEATURES_FILE,
    )
    for job in (evidence.woe_tables, house_card.score_applicants):
        assert_same_rows(job(spark, data_dir), job(spark, tiny_dir))
    with pytest.raises(FileNotFoundError, match="misspelt"):
        portfolio.load_or_build_history(
            spark, data_dir, ["cc_dpd_max"], f"{data_dir}/misspelt"
        )


def test_overwrites_single_parquet_file_but_not_other_files(spark, tmp_path):
    pd.DataFrame({"id": [7]}).to_parquet(tmp_path / "table")
    assert write_table(spark.range(3), tmp_path / "table").count() == 3
    (tmp_path / "notes").write_text("not a table")
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), tmp_path / "notes")


def test_overwrite_recovers_from_failure_between_renames(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_rename = storage._rename

    def fail_after_first_rename(*args):
        original_rename(*args)
        raise InterruptedError

    write_table(spark.range(3), path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "_rename", fail_after_first_rename)
        write_table(spark.range(5), path)
    assert not storage.exists(spark, path)
    assert storage.is_complete(spark, path) and len(pd.read_parquet(path)) == 5


def test_overwrite_does_not_lose_data(spark, tmp_path):
    path = tmp_path / "table"
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"), path
        )
    assert len(pd.read_parquet(path)) == 3
    assert write_table(spark.read.parquet(str(path)).where("id > 0"), path).count() == 2
    (backup_path,) = tmp_path.glob("_table.replaced-*")
    assert len(pd.read_parquet(backup_path)) == 3
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), tmp_path)


def test_incomplete_history_table_is_ignored(spark, tmp_path):
    (tmp_path / portfolio.HISTORY_FEATURES_FILE).mkdir()
    assert portfolio.resolve_history_path(spark, str(tmp_path), None) is None


def test_rollups_prune_unused_columns(spark, tiny_dir):
    (rollup_df,) = portfolio.build_history_rollups(spark, tiny_dir, ["cc_dpd_max"])
    plan = get_physical_plan(rollup_df)
    assert "ReadSchema: struct<sk_id_curr:bigint,sk_dpd:bigint>" in plan
    assert "PushedFilters: [IsNotNull(sk_id_curr)]" in plan
    assert "partial_max" in plan and plan.count("Exchange") == 1
