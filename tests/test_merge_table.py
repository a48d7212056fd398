"""Tests that batches are applied exactly once, including after failures and retries."""

from datetime import datetime
from itertools import compress
from unittest.mock import Mock

import pytest

from oddsmith.functions.sql import aggregate
from oddsmith.plans import history, history_sql, house_card, portfolio, upkeep
from oddsmith.sources import merge_table
from oddsmith.sources.merge_table import MergeTable
from tests.odd_tables import copy_tables
from tests.support import assert_same_rows, run_sql


def add_up(rows):
    return aggregate(rows, ["id"], n="sum(n)")


def create_ones_df(spark, n_keys):
    return spark.range(n_keys).selectExpr("id", "1L AS n")


def read_as_dict(table):
    return dict(table.read().collect())


def test_batch_is_applied_exactly_once(spark, tmp_path):
    table = MergeTable(spark, tmp_path, add_up)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.merge("a", create_ones_df(spark, 1)) and table.merge(
        "b", create_ones_df(spark, 2)
    )
    reopened = MergeTable(spark, tmp_path, add_up)
    assert not reopened.merge("a", create_ones_df(spark, 1))
    assert (reopened.batches(), read_as_dict(reopened)) == (["a", "b"], {0: 2, 1: 1})


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = MergeTable(spark, tmp_path, add_up)
    table.merge("a", create_ones_df(spark, 2))
    failing_df = spark.range(2).selectExpr(
        "id", "IF(id = 1, raise_error('stopped'), 1L) AS n"
    )
    with pytest.raises(Exception, match="stopped"):
        table.merge("b", failing_df)
    uncommitted_dir = tmp_path / "0000000005-changes-b"
    uncommitted_dir.mkdir()
    create_ones_df(spark, 1).toPandas().to_parquet(uncommitted_dir / "part-0.parquet")
    assert read_as_dict(table) == {0: 1, 1: 1}
    assert table.merge("b", create_ones_df(spark, 2))
    assert read_as_dict(table) == {0: 2, 1: 2}


def test_snapshots_limit_files_read_and_preserve_batch_history(spark, tmp_path):
    table = MergeTable(spark, tmp_path, add_up, max_changes=1)
    for batch_id in range(4):
        table.merge(str(batch_id), create_ones_df(spark, batch_id + 1))
    assert read_as_dict(table) == {0: 4, 1: 3, 2: 2, 3: 1}
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_dirs == {"0000000002-snapshot-2", "0000000003-changes-3"}
    assert not table.merge("0", create_ones_df(spark, 1))
    assert [path[-9:] for path in table.superseded()] == ["changes-0", "changes-1"]


def test_appends_are_compacted_and_remain_idempotent(spark, tmp_path):
    table = MergeTable(spark, tmp_path, max_changes=2)
    dir_counts = []
    for batch_id in range(10):
        if batch_id == 5:
            (tmp_path / "0000000005-since0000000003-5").mkdir()
        assert table.append(str(batch_id), create_ones_df(spark, 1))
        assert not MergeTable(spark, tmp_path, max_changes=2).append(
            "0", create_ones_df(spark, 1)
        )
        assert table.read().count() == batch_id + 1
        dir_counts.append(
            len({path.split("/")[-2] for path in table.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert len(table.superseded()) == 9


def test_listings_of_full_directories_are_cached(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "PARTS_PER_SHELF", 2)
    writers = [MergeTable(spark, tmp_path, add_up, max_changes=2) for _ in range(2)]
    for batch_id in range(6):
        writers[batch_id % 2].merge(str(batch_id), create_ones_df(spark, 1))
    listing_spy = Mock(wraps=merge_table.names_in)
    monkeypatch.setattr(merge_table, "names_in", listing_spy)
    assert writers[1].merge("6", create_ones_df(spark, 1)) and not writers[1].merge(
        "0", create_ones_df(spark, 1)
    )
    listed_dirs = {call.args[1].split("/")[-1] for call in listing_spy.call_args_list}
    assert listed_dirs == {"shelf-00000002", "shelf-00000003"}
    for table in (*writers, MergeTable(spark, tmp_path, add_up)):
        assert (table.batches(), read_as_dict(table)) == (list("0123456"), {0: 7})


def test_merge_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        MergeTable(spark, tmp_path).merge("../outside", create_ones_df(spark, 1))


def test_refresh_resumes_after_interruption(spark, tiny_dir, tmp_path, monkeypatch):
    original_merge = MergeTable.merge

    def merge_then_interrupt(*args):
        original_merge(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "merge", merge_then_interrupt)
        history.history_features_refresh(spark, tiny_dir, str(tmp_path))
    expected = run_sql(tiny_dir, history_sql.REFRESHED_HISTORY_FEATURES)
    for _ in range(2):
        assert_same_rows(
            history.history_features_refresh(spark, tiny_dir, str(tmp_path)), expected
        )
    assert len(MergeTable(spark, tmp_path).batches()) == 3


def copy_with_filtered_payments(source_dir, target_dir, predicate):
    """Copy the tables, keeping only payments where ``predicate(row_index, loaded_at)`` is true."""

    def filter_payments(_, columns):
        if "loaded_at" in columns:
            mask = [predicate(*payment) for payment in enumerate(columns["loaded_at"])]
            columns.update(
                {name: list(compress(values, mask)) for name, values in columns.items()}
            )

    return copy_tables(source_dir, target_dir, filter_payments)


def make_loaded_before_filter(*date_parts):
    return lambda _, loaded_at: loaded_at is None or loaded_at < datetime(*date_parts)


EARLIER_LOADS = {
    "into the last batch": (make_loaded_before_filter(2025, 3, 1), 1),
    "into the middle batch": (make_loaded_before_filter(2024, 10, 1), 2),
    "before the first date": (make_loaded_before_filter(2024, 3, 1), 3),
    "without a part of every load": (lambda row_index, _: row_index % 7 > 0, 3),
    "without undated rows": (lambda _, loaded_at: loaded_at is not None, 1),
}


@pytest.mark.parametrize("earlier", EARLIER_LOADS)
def test_incremental_refresh_includes_all_new_payments(
    spark, odd_dir, tmp_path, earlier
):
    path, (predicate, n_reprocessed) = str(tmp_path / "table"), EARLIER_LOADS[earlier]
    history.history_features_refresh(
        spark, copy_with_filtered_payments(odd_dir, tmp_path, predicate), path
    )
    refreshed_df = history.history_features_refresh(spark, odd_dir, path)
    assert_same_rows(
        refreshed_df, run_sql(odd_dir, history_sql.REFRESHED_HISTORY_FEATURES)
    )
    assert len(MergeTable(spark, path).batches()) == 3 + n_reprocessed


def copy_with_corrected_payments(source_dir, target_dir, get_updates):
    """Copy the tables, updating each payment in the last batch with ``get_updates(payment)``."""

    def apply_corrections(_, columns):
        for row_index, loaded_at in enumerate(columns.get("loaded_at", [])):
            if loaded_at and loaded_at >= datetime.fromisoformat(
                history.LOAD_DATES[-1]
            ):
                payment = {name: values[row_index] for name, values in columns.items()}
                for name, value in get_updates(payment).items():
                    columns[name][row_index] = value

    return copy_tables(source_dir, target_dir, apply_corrections)


def paid_late(payment):
    return {"days_entry_payment": (payment["days_instalment"] or 0.0) + 400}


CORRECTIONS = {
    "day paid": paid_late,
    "amount paid": lambda _: {"amt_payment": None},
    "applicant": lambda _: {"sk_id_curr": 1},
}


@pytest.mark.parametrize("value", CORRECTIONS)
def test_refresh_reprocesses_only_corrected_batch(spark, tiny_dir, tmp_path, value):
    path = str(tmp_path / "table")
    corrected_dir = copy_with_corrected_payments(tiny_dir, tmp_path, CORRECTIONS[value])
    history.history_features_refresh(spark, tiny_dir, path)
    refreshed_df = history.history_features_refresh(spark, corrected_dir, path)
    assert_same_rows(
        refreshed_df, run_sql(corrected_dir, history_sql.REFRESHED_HISTORY_FEATURES)
    )
    assert len(MergeTable(spark, path).batches()) == 4


def test_stored_scores_reflect_corrected_payments(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "scores")
    columns = ["split_name", "sk_id_curr", "score"]
    corrected_dir = copy_with_corrected_payments(tiny_dir, tmp_path, paid_late)
    upkeep.rescore_after_payments(spark, tiny_dir, path)
    assert upkeep.rescore_after_payments(spark, corrected_dir, path).count() > 0
    expected_df = house_card.score_applicants(
        spark, corrected_dir, f"{path}/{house_card.PINNED_SCORECARD_DIR}"
    )
    stored_df = MergeTable(spark, path, upkeep.latest_scores).read()
    assert_same_rows(stored_df[columns], expected_df[columns])


def test_stored_history_stays_correct_when_load_dates_change(spark, tiny_dir, tmp_path):
    expected = run_sql(tiny_dir, history_sql.HISTORY_FEATURES)
    path = str(tmp_path)
    for load_dates in (["2024-07-01"], ["2024-07-01", "2025-01-01"], ["2025-01-01"]):
        history.history_features_refresh(spark, tiny_dir, path, load_dates)
        (history_df,) = portfolio.load_or_build_history(
            spark, "none", expected.column_names, path
        )
        assert_same_rows(history_df, expected)


def test_successive_loads_are_rescored_with_pinned_scorecard(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "scores")
    columns = ["split_name", "sk_id_curr", "score"]
    scorecard_files = []
    for data_dir in (
        copy_with_filtered_payments(
            tiny_dir, tmp_path, make_loaded_before_filter(2024, 10, 1)
        ),
        tiny_dir,
    ):
        assert upkeep.rescore_after_payments(spark, data_dir, path).count() > 0
        expected_df = house_card.score_applicants(
            spark, data_dir, f"{path}/{house_card.PINNED_SCORECARD_DIR}"
        )
        stored_df = MergeTable(spark, path, upkeep.latest_scores).read()
        assert_same_rows(stored_df[columns], expected_df[columns])
        scorecard_files.append(
            sorted((tmp_path / "scores" / house_card.PINNED_SCORECARD_DIR).iterdir())
        )
    assert scorecard_files[0] == scorecard_files[1]


def test_rescoring_is_idempotent(spark, tiny_dir, tmp_path):
    score_changes = upkeep.rescore_after_payments(
        spark, tiny_dir, str(tmp_path)
    ).toArrow()
    assert score_changes.num_rows > 0
    assert_same_rows(
        upkeep.rescore_after_payments(spark, tiny_dir, str(tmp_path)), score_changes
    )
    columns = ["split_name", "sk_id_curr", "score"]
    stored_df = MergeTable(spark, tmp_path, upkeep.latest_scores).read()
    assert_same_rows(
        stored_df[columns], house_card.score_applicants(spark, tiny_dir)[columns]
    )
