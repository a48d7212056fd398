"""Additive points scorecards derived from logistic models on Weight of Evidence (WoE)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.hints import disable_codegen
from oddsmith.functions.numeric import clip, flag, pearson, sigmoid, total
from oddsmith.functions.sql import (
    aggregate,
    array_of,
    case_when,
    double_array_literal,
    extend,
    ident,
    literal,
    project,
    string_array_literal,
)
from oddsmith.operators.binning import Binning, CandidateFeatures
from oddsmith.operators.logistic import LogisticModel
from oddsmith.operators.woe import SMOOTHING, WoeEncoder, woe_column
from oddsmith.runtime import materialize, create_small_df
from oddsmith.sources.storage import is_complete, write_table

BASE_ROW = "base"

# Scores pass the direction check if their correlation with default is below this threshold.
DIRECTION_LIMIT = -0.2

_POINTS_COLUMNS = (
    "feature",
    "bin",
    "lower_cut",
    "upper_cut",
    "woe",
    "coef_raw",
    "points",
)


@dataclass(frozen=True)
class ScoreScale:
    """Scaling from log-odds to points.

    ``base_score`` corresponds to good-to-bad odds of ``base_odds`` to 1, and the odds double every
    ``points_to_double`` points (PDO).
    """

    base_score: float = 600.0
    base_odds: float = 20.0
    points_to_double: float = 40.0
    lowest_score: float = 300.0
    highest_score: float = 850.0

    @property
    def factor(self) -> float:
        """Points per unit of log-odds."""
        return self.points_to_double / math.log(2)

    @property
    def offset(self) -> float:
        """The score at even odds."""
        return self.base_score - self.factor * math.log(self.base_odds)

    def clip(self, points: str) -> str:
        """Build SQL that clips total points to the score range."""
        return clip(points, self.lowest_score, self.highest_score)


@dataclass(frozen=True)
class ScorecardSettings:
    """Lender-specific settings, saved with the scorecard."""

    n_bins: int = 10
    smoothing: float = SMOOTHING
    scale: ScoreScale = ScoreScale()
    n_reasons: int = 3

    def __post_init__(self) -> None:
        scale = self.scale.base_odds, self.scale.points_to_double
        if min(self.n_bins, self.smoothing, self.n_reasons, *scale) <= 0:
            raise ValueError(
                "bins, smoothing, reasons, odds and points to double must be positive"
            )

    def fit_encoder(
        self, df: DataFrame, label: str, candidates: CandidateFeatures
    ) -> WoeEncoder:
        """Fit a WoE encoder using these binning and smoothing settings."""
        return WoeEncoder.fit(df, label, candidates, self.n_bins, self.smoothing)

    def as_numbers(self) -> dict[str, float]:
        """Return all settings, including the scale's, as a flat dict."""
        settings = asdict(self)
        return settings.pop("scale") | settings

    @classmethod
    def from_numbers(cls, overrides: Mapping[str, float]) -> ScorecardSettings:
        """Build settings from an ``as_numbers`` dict, using defaults for missing keys."""
        settings = cls().as_numbers() | dict(overrides)
        scale = ScoreScale(*(settings[field.name] for field in fields(ScoreScale)))
        return cls(
            int(settings["n_bins"]),
            settings["smoothing"],
            scale,
            int(settings["n_reasons"]),
        )


def unstandardize_model(model: LogisticModel, encoder: WoeEncoder) -> LogisticModel:
    """Convert a model fitted on standardized WoE to the equivalent model on raw WoE."""
    coefs = {
        name: w / encoder.evidence[name].std for name, w in model.coefficients.items()
    }
    intercept = model.intercept - sum(
        w * encoder.evidence[name].mean for name, w in coefs.items()
    )
    return LogisticModel(intercept, coefs, model.costs, model.converged)


@dataclass(frozen=True)
class Scorecard:
    """A WoE encoder, a logistic model on raw WoE, and a score scale. Unseen bins score 0 points."""

    encoder: WoeEncoder
    model: LogisticModel
    settings: ScorecardSettings = ScorecardSettings()

    @classmethod
    def of(
        cls,
        encoder: WoeEncoder,
        scaled_model: LogisticModel,
        settings: ScorecardSettings = ScorecardSettings(),
    ) -> Scorecard:
        """Build a scorecard from a model fitted on standardized WoE."""
        return cls(encoder, unstandardize_model(scaled_model, encoder), settings)

    @property
    def scale(self) -> ScoreScale:
        return self.settings.scale

    @property
    def features(self) -> list[str]:
        return list(self.model.coefficients)

    @property
    def base_points(self) -> float:
        return self.scale.offset - self.scale.factor * self.model.intercept

    def bins(self) -> DataFrame:
        """Return the scorecard's WoE rows with ``place``, ``cuts``, ``coef_raw`` and ``points``."""
        cuts = self.encoder.binning.cuts
        cuts_sql = case_when(
            (
                (f"feature = {literal(x)}", double_array_literal(cuts[x]))
                for x in self.features
                if x in cuts
            ),
            "CAST(NULL AS ARRAY<DOUBLE>)",
        )
        feature_index = (
            f"int(array_position({string_array_literal(self.features)}, feature)) - 1"
        )
        coefficient = (
            f"get({double_array_literal(self.model.coefficients.values())}, place)"
        )
        return extend(
            extend(self.encoder.table, place=feature_index).filter("place >= 0"),
            cuts=cuts_sql,
            coef_raw=coefficient,
            points=f"{literal(-self.scale.factor)} * {coefficient} * woe + 0D",
        )

    def points_table(self) -> DataFrame:
        """Return the points for every bin, plus a ``base`` row with the base points."""
        return project(self._with_base_row(), *_POINTS_COLUMNS)

    def encode(self, df: DataFrame) -> DataFrame:
        """WoE-encode raw feature values for use with the SQL built by the methods below."""
        return self.encoder.encode(df, self.features, unseen=None)

    def log_odds(self) -> str:
        """Build SQL over encoded rows for the log-odds of default."""
        return self.model.log_odds(
            {name: _woe_or_zero_sql(name) for name in self.features}
        )

    def probability(self) -> str:
        """Build SQL over encoded rows for the probability of default."""
        return sigmoid(self.log_odds())

    def points(self, feature: str) -> str:
        """Build SQL over encoded rows for one feature's points contribution."""
        slope = -self.scale.factor * self.model.coefficients[feature]
        return f"({literal(slope)} * {_woe_or_zero_sql(feature)} + 0D)"

    def total_points(self) -> str:
        """Build SQL over encoded rows for the base points plus all feature contributions."""
        return total(self.base_points, [self.points(name) for name in self.features])

    def score(self) -> str:
        """Build SQL over encoded rows for the total points, clipped to the score range."""
        return self.scale.clip(self.total_points())

    def n_unseen(self) -> str:
        """Build SQL over encoded rows that counts the features in bins unseen during training."""
        return " + ".join(
            flag(f"{ident(woe_column(name))} IS NULL") for name in self.features
        )

    def explain(
        self, encoded_df: DataFrame, keep_columns: Sequence[str], **extra: str
    ) -> DataFrame:
        """Select ``keep_columns``, ``score``, any extra SQL, ``reason_<n>`` and ``points_<n>``.

        Reason codes are the lowest contributions in ascending order, with ties in feature order.
        """
        n_reasons = self.settings.n_reasons
        scored_df = project(
            encoded_df,
            *keep_columns,
            score=self.score(),
            **extra,
            _lowest=self._lowest(n_reasons),
        )
        reasons = {}
        for n in range(n_reasons):
            reasons[f"reason_{n + 1}"] = (
                f"get({string_array_literal(self.features)}, get(_lowest, {n}).place)"
            )
            reasons[f"points_{n + 1}"] = f"get(_lowest, {n}).points"
        return project(scored_df, *keep_columns, "score", *extra, **reasons)

    def reasons(
        self,
        encoded_df: DataFrame,
        keep_columns: Sequence[str],
        n_reasons: int | None = None,
    ) -> DataFrame:
        """Return a row per ``explain`` reason: ``reason_rank``, ``feature``, ``bin``, ``points``."""
        n_reasons = n_reasons or self.settings.n_reasons
        bins = array_of(self.encoder.binning.labels(encoded_df, self.features).values())
        ranked_df = project(
            encoded_df,
            *keep_columns,
            _bins=disable_codegen(bins),
            _lowest=self._lowest(n_reasons),
        )
        exploded_df = ranked_df.selectExpr(
            "*", "posexplode_outer(_lowest) AS (_rank, _reason)"
        )
        return project(
            exploded_df,
            *keep_columns,
            reason_rank="_rank + 1",
            feature=f"get({string_array_literal(self.features)}, _reason.place)",
            bin="get(_bins, _reason.place)",
            points="_reason.points",
        )

    def save(self, path: str) -> None:
        """Save the scorecard as a single Parquet table, overwriting any existing one."""
        constants = self.settings.as_numbers() | {
            "factor": self.scale.factor,
            "offset": self.scale.offset,
            "base_points": self.base_points,
        }
        columns = {name: literal(float(value)) for name, value in constants.items()}
        write_table(extend(self._with_base_row(), **columns), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load a saved scorecard, which reproduces the original's scores exactly."""
        if not is_complete(spark, path):
            raise FileNotFoundError(f"no complete scorecard at {path}")
        stored_df = spark.read.parquet(str(path))
        settings = [
            name
            for name in ScorecardSettings().as_numbers()
            if name in stored_df.columns
        ]
        terms = project(
            stored_df, "place", "feature", "cuts", "coef_raw", *settings
        ).distinct()
        base, *features = sorted(terms.collect(), key=lambda term: term.place)
        binning = Binning(
            {
                term.feature: tuple(term.cuts)
                for term in features
                if term.cuts is not None
            },
            tuple(term.feature for term in features if term.cuts is None),
        )
        return cls(
            WoeEncoder(binning, materialize(stored_df.filter("place >= 0"))),
            LogisticModel(
                base.coef_raw, {term.feature: term.coef_raw for term in features}
            ),
            ScorecardSettings.from_numbers({name: base[name] for name in settings}),
        )

    def _lowest(self, n_reasons: int) -> str:
        contributions = array_of(
            f"struct({self.points(name)} AS points, {i} AS place)"
            for i, name in enumerate(self.features)
        )
        return f"slice(sort_array({contributions}), 1, {int(n_reasons)})"

    def _with_base_row(self) -> DataFrame:
        base_df = create_small_df(
            self.encoder.table.sparkSession,
            [(BASE_ROW, BASE_ROW, -1, self.model.intercept, self.base_points)],
            "feature string, bin string, place int, coef_raw double, points double",
        )
        return self.bins().unionByName(base_df, allowMissingColumns=True)


def _woe_or_zero_sql(feature: str) -> str:
    return f"coalesce({ident(woe_column(feature))}, 0D)"


def summarize_scores(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``score`` range and mean per outcome, and check that higher means lower risk."""
    y = ident(label)
    summary = aggregate(
        scored_df.filter(f"{y} IS NOT NULL"),
        by,
        n_rows="count(*)",
        min_score="min(score)",
        max_score="max(score)",
        mean_score_repaid=f"avg(IF({y} = 0, score, NULL))",
        mean_score_defaulted=f"avg(IF({y} = 1, score, NULL))",
        point_biserial=pearson("score", y),
    )
    direction_check = f"point_biserial < {literal(DIRECTION_LIMIT)}"
    return extend(summary, direction_ok=f"coalesce({direction_check}, false)")


def get_first_row_per_label(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return the row with the lowest key for each label value."""
    fields_sql = ", ".join(ident(name) for name in df.columns if name != label)
    first_rows = aggregate(
        df, [label], _first=f"min_by(struct({fields_sql}), {ident(key)})"
    )
    return first_rows.selectExpr(ident(label), "_first.*")
