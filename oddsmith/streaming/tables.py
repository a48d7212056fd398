"""Streaming table implementations. Each uses the same operators as its batch counterpart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.numeric import year_month
from oddsmith.functions.sql import aggregate, extend, project
from oddsmith.operators import rollups
from oddsmith.operators.application import FORM_FEATURES, build_form_features
from oddsmith.operators.binning import Binning
from oddsmith.operators.drift import DriftBaseline
from oddsmith.operators.scorecard import Scorecard
from oddsmith.operators.woe import add_woe_columns
from oddsmith.sources.merge_table import MergeTable
from oddsmith.sources.schemas import APPLICANT_ID, BUREAU_RECORD_ID, TARGET
from oddsmith.streaming.keyed_table import RangePartitionedTable
from oddsmith.streaming.live_table import StreamingTable


class StreamingPaymentFeatures(StreamingTable):
    """Per-applicant payment features, aggregated from a stream of payments."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(MergeTable(spark, path, rollups.combine_totals))

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.table.merge(batch_id, rollups.aggregate_payment_totals(batch_df))

    def read(self) -> DataFrame:
        return project(self.table.read(), APPLICANT_ID, *rollups.PAYMENT_FEATURES)


class StreamingBureauDelinquency(StreamingTable):
    """Per-applicant share of ever-delinquent bureau records, aggregated from a stream of statuses.

    Aggregates are stored per bureau record, so a record that spans several batches is counted once.
    """

    def __init__(
        self, spark: SparkSession, path: str, bureau_lookup: RangePartitionedTable
    ) -> None:
        super().__init__(MergeTable(spark, path, self._per_record))
        self._owners = bureau_lookup

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        record_totals = rollups.aggregate_by_bureau_record(batch_df)
        self.table.merge(
            batch_id,
            record_totals.join(self._owners.rows_for(record_totals), BUREAU_RECORD_ID),
        )

    def read(self) -> DataFrame:
        return aggregate(
            self.table.read(),
            [APPLICANT_ID],
            n_records="count(*)",
            n_delinquent="sum(bb_ever_delinquent)",
            n_months="sum(bb_months_count)",
            bureau_ever_delinquent_share="avg(bb_ever_delinquent)",
        )

    @staticmethod
    def _per_record(partial_totals: DataFrame) -> DataFrame:
        return aggregate(
            partial_totals,
            [APPLICANT_ID, BUREAU_RECORD_ID],
            bb_months_count="sum(bb_months_count)",
            bb_ever_delinquent="max(bb_ever_delinquent)",
        )


class StreamingCategoricalWoe(StreamingTable):
    """Weight of Evidence (WoE) of categorical features, from a stream of labelled applications.

    New totals change the WoE of every bin, so each batch overwrites the whole table.
    """

    def __init__(self, spark: SparkSession, path: str, features: Sequence[str]) -> None:
        super().__init__(MergeTable(spark, path))
        self._binning = Binning({}, tuple(features))

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        columns = ["feature", "bin", "n_bad", "n_good"]
        counts = project(self._binning.count(batch_df, label=TARGET), *columns)
        if self.table.batches():
            counts = counts.unionByName(project(self.table.read(), *columns))
        totals = aggregate(
            counts, ["feature", "bin"], n_bad="sum(n_bad)", n_good="sum(n_good)"
        )
        self.table.replace(batch_id, add_woe_columns(totals))

    def read(self) -> DataFrame:
        return self.table.read()


class StreamingMonthlyDrift(StreamingTable):
    """Monthly drift against a static baseline, computed from a stream of applications."""

    def __init__(self, spark: SparkSession, path: str, baseline: DriftBaseline) -> None:
        super().__init__(MergeTable(spark, path))
        self._baseline = baseline

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        with_month_df = extend(
            batch_df.filter("applied_at IS NOT NULL"),
            app_month=year_month("applied_at"),
        )
        counts = self._baseline.count(with_month_df, ["app_month"])
        if self.table.batches():
            existing_df = self.table.read()
            explode_bins_expr = "posexplode(actual) AS (bin_no, n_rows)"
            counts = counts.unionByName(
                existing_df.selectExpr("app_month", "feature", explode_bins_expr)
            )
        self.table.replace(batch_id, self._baseline.judge(counts, ["app_month"]))

    def read(self) -> DataFrame:
        return project(
            self.table.read(), "feature", "app_month", "n_rows", "psi", "verdict"
        )


class StreamingScores(StreamingTable):
    """Scores and reasons for a stream of applications, using a static scorecard and history."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorecard: Scorecard,
        history: RangePartitionedTable | None,
    ) -> None:
        super().__init__(MergeTable(spark, path))
        self._card = scorecard
        self._history = history

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        applications = build_form_features(
            batch_df, [name for name in self._card.features if name in FORM_FEATURES]
        )
        history_dfs = [self._history.rows_for(batch_df)] if self._history else []
        encoded_df = self._card.encode(rollups.attach(applications, history_dfs))
        self.table.append(batch_id, self._card.explain(encoded_df, [APPLICANT_ID]))

    def read(self) -> DataFrame:
        return self.table.read()
