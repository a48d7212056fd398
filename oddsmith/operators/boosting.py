"""Gradient-boosted trees on the candidate features, used to benchmark scorecard accuracy."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddsmith.functions.hints import disable_codegen_if_wide
from oddsmith.functions.numeric import clip, present
from oddsmith.functions.sql import (
    aggregate,
    array_of,
    extend,
    ident,
    literal,
    over,
    project,
)
from oddsmith.operators.binning import Binning, CandidateFeatures
from oddsmith.operators.lookup import Lookup
from oddsmith.runtime import materialize

logger = logging.getLogger(__name__)

_N_FOLDS = 5
# Pseudo-count that shrinks each category's default rate towards the overall rate.
_SMOOTHING_WEIGHT = 100
_MAX_ABS_VALUE = 1e30
_MISSING_SENTINEL = -1e35


@dataclass(frozen=True)
class TreeSettings:
    """GBT hyperparameters. With ``tune``, a 20% holdout picks the tree count, up to ``n_trees``."""

    n_trees: int = 60
    depth: int = 2
    learning_rate: float = 0.3
    tune: bool = True
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted GBT classifier and its feature encoding.

    Numeric features are unscaled. Missing values get a sentinel below all other values, so a
    single split isolates them.

    Categories are target-encoded as their smoothed default rate minus the overall rate, so unseen
    categories are neutral. Training rows use out-of-fold rates, because a rare category's rate
    would otherwise leak the row's own label.
    """

    candidates: CandidateFeatures
    rates: Lookup | None
    model: GBTClassificationModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: str,
        label: str,
        candidates: CandidateFeatures,
        settings: TreeSettings = TreeSettings(),
    ) -> BoostedTrees:
        """Fit on all rows. Each tree takes one pass per level."""
        rows = extend(
            rows, _fold=f"pmod(xxhash64({settings.seed}, {ident(key)}), {_N_FOLDS})"
        )
        encoding = (
            _fit_target_encoding(rows, label, candidates)
            if candidates.categorical
            else None
        )
        assembled_df = _assemble_features(rows, candidates, encoding, "_fold")
        features_df = materialize(
            project(assembled_df, "_fold", label=ident(label), features="_inputs")
        )
        gbt = GBTClassifier(
            maxIter=settings.n_trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            minWeightFractionPerNode=0.02,
            seed=settings.seed,
        )
        train_df = features_df.filter("_fold > 0")
        validation_df = features_df.filter("_fold = 0")
        if settings.tune and not (train_df.isEmpty() or validation_df.isEmpty()):
            losses = gbt.fit(train_df).evaluateEachIteration(validation_df)
            gbt.setMaxIter(1 + int(np.argmin(losses)))
            logger.info(
                "%d of at most %d trees do best", gbt.getMaxIter(), settings.n_trees
            )
        return cls(candidates, encoding, gbt.fit(features_df).setFeaturesCol("_inputs"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the predicted probability of default as ``p_default``."""
        predictions_df = self.model.transform(
            _assemble_features(rows, self.candidates, self.rates, "'*'")
        )
        scored_df = predictions_df.withColumn(
            "p_default", vector_to_array("probability")[1]
        )
        return project(scored_df, *rows.columns, "p_default")


def _fit_target_encoding(
    rows: DataFrame, label: str, candidates: CandidateFeatures
) -> Lookup:
    """Build a target-encoding lookup keyed by held-out fold (``*`` for none) plus category."""
    (overall_rate,) = aggregate(rows, [], rate=f"avg({ident(label)})").first()
    counts_df = Binning({}, candidates.categorical).count(rows, ["_fold"], label)
    total_exprs = {
        f"all_{x}": f"sum(n_{x}) {over(['feature', 'bin'])}" for x in ("rows", "bad")
    }
    folds_df = project(
        counts_df,
        "feature",
        "bin",
        "n_rows",
        "n_bad",
        _fold="string(_fold)",
        **total_exprs,
    )
    no_holdout_df = extend(folds_df, n_rows="0L", n_bad="0L", _fold="'*'").distinct()
    n_rows = "(all_rows - n_rows)"
    n_bad = "(all_bad - n_bad)"
    encoding_df = project(
        folds_df.union(no_holdout_df),
        "feature",
        n_rows="all_rows",
        entry="concat(_fold, bin)",
        excess=f"({n_bad} - {n_rows} * {literal(overall_rate)}) / ({n_rows} + {_SMOOTHING_WEIGHT})",
    )
    return Lookup(materialize(encoding_df), "entry", "excess")


def _assemble_features(
    rows: DataFrame,
    candidates: CandidateFeatures,
    encoding: Lookup | None,
    fold_expr: str,
) -> DataFrame:
    inputs = [
        f"IF({present(x)} IS NULL, {literal(_MISSING_SENTINEL)}, {clip(x, -_MAX_ABS_VALUE, _MAX_ABS_VALUE)})"
        for x in map(ident, candidates.numeric)
    ]
    if encoding:
        label_exprs = Binning({}).labels(rows, candidates.categorical)
        lookup_keys = {
            name: f"concat({fold_expr}, {label})" for name, label in label_exprs.items()
        }
        rows, encoded_exprs = encoding.attach(rows, lookup_keys)
        inputs += [f"coalesce({x}, 0D)" for x in encoded_exprs.values()]
    return rows.withColumn(
        "_inputs", array_to_vector(expr(array_of(disable_codegen_if_wide(inputs))))
    )
