"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from oddsmith.operators.binning import CandidateFeatures
from oddsmith.plans import history_sql, house_card_sql
from oddsmith.plans.house_card import prepare_house_scorecard
from oddsmith.runtime import create_small_df
from oddsmith.sources.merge_table import MergeTable
from oddsmith.sources.schemas import EXTERNAL_SCORES, APPLICATION_STRING_COLUMNS
from oddsmith.streaming import jobs, keyed_table
from oddsmith.streaming.live_table import read_parquet_stream
from oddsmith.streaming.tables import StreamingPaymentFeatures
from tests.brute_force import ReferenceWoeEncoder, population_stability_index
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table through a job as three shuffled files, injecting a failure and restarting.

    The failure occurs after the second batch is written but before Spark commits it to the
    checkpoint, so the restarted query reprocesses that batch.
    """

    def run_with_restart(table_name, job, *args, **kwargs):
        rows = pq.read_table(Path(odd_dir, f"{table_name}.parquet"))
        batch_indices = np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 3
        )
        input_dir = tmp_path / "arrivals"
        output_path = str(tmp_path / "table")
        input_dir.mkdir()
        for batch_id in (0, 1):
            pq.write_table(
                rows.take(batch_indices[batch_id]), input_dir / f"{batch_id}.parquet"
            )
        original_add = MergeTable._add

        def fail_after_second_batch(self, kind, batch, changes):
            original_add(self, kind, batch, changes)
            if batch == "batch-1":
                raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(MergeTable, "_add", fail_after_second_batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(
                    spark,
                    *args,
                    str(input_dir),
                    output_path,
                    files_per_batch=1,
                    **kwargs,
                )
        pq.write_table(rows.take(batch_indices[2]), input_dir / "2.parquet")
        result_df = job(
            spark, *args, str(input_dir), output_path, files_per_batch=1, **kwargs
        )
        assert MergeTable(spark, output_path).batches() == [
            "batch-0",
            "batch-1",
            "batch-2",
        ]
        return result_df

    return run_with_restart


def test_installments_rollup_matches_batch(replay, odd_dir):
    result_df = replay("installments_payments", jobs.stream_installments_rollup)
    assert_same_rows(result_df, run_sql(odd_dir, history_sql.INSTALLMENTS_ROLLUP))


def test_bureau_delinquency_matches_batch(replay, odd_dir):
    result_pdf = replay(
        "bureau_balance", jobs.stream_bureau_delinquency, odd_dir
    ).toPandas()
    rollup_pdf = run_sql(odd_dir, history_sql.BUREAU_BALANCE_ROLLUP).to_pandas()
    joined_pdf = rollup_pdf.merge(
        pq.read_table(Path(odd_dir, "bureau.parquet")).to_pandas()
    )
    expected_pdf = joined_pdf.groupby("sk_id_curr", as_index=False).agg(
        n_records=("sk_id_bureau", "size"),
        n_delinquent=("bb_ever_delinquent", "sum"),
        n_months=("bb_months_count", "sum"),
        bureau_ever_delinquent_share=("bb_ever_delinquent", "mean"),
    )
    assert result_pdf.sort_values("sk_id_curr").to_dict("list") == expected_pdf.to_dict(
        "list"
    )


def test_category_woe_matches_reference(replay, odd_dir):
    rows = replay("application_train", jobs.stream_category_woe).collect()
    train_pdf = pd.read_parquet(Path(odd_dir, "application_train.parquet"))
    reference = ReferenceWoeEncoder(
        train_pdf,
        train_pdf.target >= 0,
        CandidateFeatures(categorical=APPLICATION_STRING_COLUMNS),
    )
    for feature, expected_woe in reference.evidence.items():
        assert {row.bin: row.woe for row in rows if row.feature == feature} == approx(
            expected_woe
        )


def test_monthly_score_drift_matches_reference(replay, odd_dir):
    rows = replay("application_test", jobs.stream_score_drift, odd_dir).collect()
    train_pdf, test_pdf = (
        pd.read_parquet(f"{odd_dir}/application_{split}.parquet")
        for split in ("train", "test")
    )
    expected_psi = {
        (column, month, scores.count()): population_stability_index(
            train_pdf[column].dropna(), scores.dropna()
        )
        for column in EXTERNAL_SCORES
        for month, scores in test_pdf[column].groupby(
            test_pdf.applied_at.dt.strftime("%Y-%m")
        )
        if scores.count()
    }
    assert {row[:3]: row.psi for row in rows} == approx(expected_psi)


def test_restart_reuses_scorecard_and_history(spark, tiny_dir, tmp_path):
    applications = pq.read_table(Path(tiny_dir, "application_test.parquet"))
    input_dir = tmp_path / "arrivals"
    output_path = str(tmp_path / "table")
    input_dir.mkdir()
    for batch_id, data_dir in enumerate(
        [tiny_dir, str(tmp_path / "no tables any more")]
    ):
        pq.write_table(applications, input_dir / f"{batch_id}.parquet")
        scores = jobs.stream_score_applicants(
            spark, data_dir, str(input_dir), output_path
        ).collect()
    assert len(scores) == 2 * len(set(scores)) == 2 * len(applications)


def test_static_table_lookup_reads_only_matching_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_RANGE", 100)
    static_df = spark.range(3000).selectExpr("id", "-id AS value")
    keyed_table.RangePartitionedTable(spark, tmp_path, "id", lambda: static_df)
    reopened = keyed_table.RangePartitionedTable(spark, tmp_path, "id", pytest.fail)
    matched_df = reopened.rows_for(
        create_small_df(spark, zip([5, 5, None, 2999, 10**18]), "id long")
    )
    assert sorted(matched_df.collect()) == [(5, -5), (2999, -2999)]
    assert (
        len(matched_df.inputFiles()) == 2
        and len(list(tmp_path.glob("ranges/*=*"))) == 30
    )
    assert reopened.rows_for(static_df.limit(0)).collect() == []


@pytest.mark.parametrize("from_stored_card", [False, True])
def test_applicant_scores_match_batch(
    spark, replay, odd_dir, tmp_path, from_stored_card
):
    card_path = str(tmp_path / "card") if from_stored_card else None
    if card_path:
        prepare_house_scorecard(spark, odd_dir)[0].save(card_path)
    result_df = replay(
        "application_test", jobs.stream_score_applicants, odd_dir, card_path=card_path
    )
    reference_sql = (
        f"WITH {house_card_sql.SCORING_CTES} FROM explained WHERE split_name = 'test'"
    )
    assert_same_rows(
        result_df, run_sql(odd_dir, reference_sql).select(result_df.columns)
    )


def test_empty_input_directory_returns_no_rows(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    assert jobs.stream_installments_rollup(
        spark, str(input_dir), str(tmp_path / "table")
    ).isEmpty()


def test_running_stream_output_is_readable_after_each_batch(spark, tiny_dir, tmp_path):
    payments = pq.read_table(Path(tiny_dir, "installments_payments.parquet"))
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    table = StreamingPaymentFeatures(spark, str(tmp_path / "table"))
    query = table.follow(
        read_parquet_stream(spark, input_dir, "installments_payments"),
        "200 milliseconds",
    )
    totals = []
    try:
        for batch_id in range(2):
            pq.write_table(payments, tmp_path / "next.parquet")
            (tmp_path / "next.parquet").rename(input_dir / f"{batch_id}.parquet")
            while len(table.table.batches()) <= batch_id:
                query.processAllAvailable()
            totals.append(table.read().toPandas().instal_count.sum())
    finally:
        query.stop()
    assert totals[1] == 2 * totals[0] > 0
