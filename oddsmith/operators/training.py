"""Training and evaluation of Weight of Evidence (WoE) models on a table of candidate features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from oddsmith.functions.sql import ident, project, stack
from oddsmith.operators.binning import CandidateFeatures
from oddsmith.operators.logistic import LogisticModel, Objective, fit_logistic
from oddsmith.operators.metrics import discrimination
from oddsmith.operators.scorecard import ScorecardSettings, Scorecard
from oddsmith.operators.woe import WoeEncoder, woe_column
from oddsmith.runtime import materialize

EMPTY_METRICS = Row(n_rows=0, n_bad=0, mean_score=None, auc=None, gini=None, ks=None)


@dataclass(frozen=True)
class WoeDesignMatrix:
    """A dataset encoded once, with binning, selection and scaling fitted on training rows only.

    ``rows`` holds the WoE of the selected (``kept``) features and all non-candidate columns.
    ``is_fitting`` is the SQL predicate that selects the training rows.
    """

    encoder: WoeEncoder
    kept: Sequence[str]
    rows: DataFrame
    is_fitting: str
    label: str
    settings: ScorecardSettings

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        train_filter: str,
        label: str,
        candidates: CandidateFeatures,
        min_iv: float,
        settings: ScorecardSettings = ScorecardSettings(),
    ) -> WoeDesignMatrix:
        """Select and encode the candidates with Information Value >= ``min_iv``, highest first."""
        encoder = settings.fit_encoder(df.filter(train_filter), label, candidates)
        features = encoder.ranked(min_iv)
        other_columns = [name for name in df.columns if name not in candidates.names]
        encoded_df = project(
            encoder.encode(df, features), *other_columns, *map(woe_column, features)
        )
        return cls(
            encoder, features, materialize(encoded_df), train_filter, label, settings
        )

    @property
    def fitting_rows(self) -> DataFrame:
        return self.rows.filter(self.is_fitting)

    @property
    def held_out_rows(self) -> DataFrame:
        return self.rows.filter(f"NOT ({self.is_fitting})")

    @property
    def has_both_classes(self) -> bool:
        """Whether the training rows contain both good and bad outcomes, as fitting requires."""
        return all(
            0 < stats.n_bad < stats.n_rows for stats in self.encoder.evidence.values()
        )

    @property
    def inputs(self) -> dict[str, str]:
        """SQL for the standardized WoE of each selected feature."""
        return {name: self.encoder.scaled(name) for name in self.kept}

    def fit(self, *objectives: Objective) -> list[LogisticModel]:
        """Fit one model per objective, sharing the passes over the training rows."""
        if not self.has_both_classes:
            raise ValueError("cannot fit on rows that lack a class")
        if not self.kept:
            raise ValueError("no feature reaches the Information Value threshold")
        return fit_logistic(self.fitting_rows, self.inputs, self.label, objectives)

    def card(self, model: LogisticModel) -> Scorecard:
        """Convert the model to a scorecard whose SQL applies directly to ``rows``."""
        return Scorecard.of(self.encoder, model, self.settings)

    def predict(
        self,
        df: DataFrame,
        models: Mapping[str, LogisticModel],
        keep_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Materialize the label, ``keep_columns`` and one probability column per named model."""
        predictions = {
            name: self.card(model).probability() for name, model in models.items()
        }
        return materialize(project(df, self.label, *keep_columns, **predictions))


def compare_predictions(
    predictions: DataFrame, models: Sequence[str], label: str, by: Sequence[str] = ()
) -> Mapping[tuple, Row]:
    """Compute ``discrimination`` metrics for several probability columns in one job.

    Results are keyed by model name followed by the values of the ``by`` columns, which must have
    low cardinality (e.g. the split name).
    """
    stacked_df = stack(
        predictions, map(ident, models), "place", "probability", [label, *by]
    )
    metrics = defaultdict(lambda: EMPTY_METRICS)
    for row in discrimination(
        stacked_df, "probability", label, ["place", *by]
    ).collect():
        metrics[(models[row.place], *(row[name] for name in by))] = row
    return metrics
