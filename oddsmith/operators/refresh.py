"""History features stored per load-time window, so that only changed windows are recomputed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import aggregate, case_when, extend, timestamp_literal
from oddsmith.operators import rollups
from oddsmith.sources.merge_table import MergeTable
from oddsmith.sources.schemas import APPLICANT_ID

_PAYMENT_COLUMNS = (
    APPLICANT_ID,
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
    "loaded_at",
)
# ``hash`` skips nulls, so without the null flags a value could shift columns undetected.
_PAYMENT_HASH = "hash({})".format(
    ", ".join(f"{x}, {x} IS NULL" for x in _PAYMENT_COLUMNS)
)

# Aggregate that changes when payments are added, removed or corrected. Shuffles no payment rows.
LOAD_CHECKSUM = f"concat(count(*), '.', coalesce(sum(decimal({_PAYMENT_HASH})), 0))"

_OPEN_BOUND = "open"
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


def loaded_before(moment: str | datetime) -> str:
    """Build a SQL predicate for payments loaded before ``moment`` or with a null load time."""
    return f"(loaded_at IS NULL OR loaded_at < {timestamp_literal(moment)})"


class LoadWindow(NamedTuple):
    """A stored window's bounds, payment checksum (``census``) and sequence number (``turn``)."""

    start: str
    end: str
    census: str
    turn: str

    @property
    def batch(self) -> str:
        return "_".join(self)


class IncrementalHistory:
    """A history feature table that is refreshed incrementally by load window.

    Each window stores its applicants' payment totals; the first also stores all other features.
    The table is the contiguous chain of the latest stored windows. They never overlap, so an
    interrupted update leaves a table that is consistent as of the end of its chain.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(spark, path)

    def windows(self) -> list[LoadWindow]:
        """Return the windows that make up the table, in chronological order."""
        stored = (LoadWindow(*batch.split("_")) for batch in self._table.batches())
        latest_by_start = {window.start: window for window in stored}
        chain = []
        while window := latest_by_start.pop(
            chain[-1].end if chain else _OPEN_BOUND, None
        ):
            chain.append(window)
        return chain

    def read(self) -> DataFrame:
        """Return one row per applicant, with the index of their latest window as ``last_batch``."""
        window_dfs = (
            extend(self._table.written_by(window.batch), last_batch=str(index))
            for index, window in enumerate(self.windows())
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), window_dfs
        )
        return rollups.combine_totals(union_df)

    def update(
        self,
        payments: DataFrame,
        load_dates: Sequence[str],
        build_other_features: Callable[[], list[DataFrame]],
    ) -> None:
        """Recompute and store each window between ``load_dates`` whose payments have changed."""
        dates = sorted(set(map(datetime.fromisoformat, load_dates)))
        bounds = [
            _OPEN_BOUND,
            *(date.strftime(_TIMESTAMP_FORMAT) for date in dates),
            _OPEN_BOUND,
        ]
        is_before = ["false", *map(loaded_before, dates), "true"]
        indexed_df = extend(
            payments, number=case_when((x, str(n)) for n, x in enumerate(is_before[1:]))
        )
        checksums = dict(
            aggregate(indexed_df, ["number"], census=LOAD_CHECKSUM).collect()
        )
        for index in range(len(dates) + 1):
            window_key = (*bounds[index : index + 2], checksums.get(index, "none"))
            if window_key in (window[:3] for window in self.windows()):
                continue
            window_payments = payments.filter(
                f"{is_before[index + 1]} AND NOT {is_before[index]}"
            )
            df = rollups.aggregate_payment_totals(window_payments)
            if index == 0:
                df = rollups.outer_join_rollups([*build_other_features(), df])
            self._table.merge(
                LoadWindow(*window_key, str(len(self._table.batches()))).batch, df
            )
