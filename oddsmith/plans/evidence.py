"""Binning, Weight of Evidence (WoE) and feature selection on the train split, with diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import (
    aggregate,
    double_array_literal,
    extend,
    name_at,
    project,
    stack,
    string_array_literal,
)
from oddsmith.operators import correlation, monotone
from oddsmith.operators.binning import Binning, CandidateFeatures
from oddsmith.operators.split import SPLIT_COLUMN, TRAIN
from oddsmith.operators.woe import WoeEncoder, woe_column, build_woe_table
from oddsmith.plans.portfolio import (
    ALL_CANDIDATES,
    ALL_SPLITS,
    APPLICATION_CANDIDATES,
    APPLICATION_MIN_IV,
    FULL_MIN_IV,
    IS_TRAIN,
    NUMERIC_CANDIDATES,
    materialize_split_features,
)
from oddsmith.runtime import create_small_df
from oddsmith.sources.schemas import APPLICANT_ID, TARGET

MAX_CORRELATION = 0.7
N_CORRELATED_PAIRS = 10


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact decile cut points of every numeric candidate feature."""
    binning = Binning.fit(
        _load_train_rows(spark, data_dir, NUMERIC_CANDIDATES), NUMERIC_CANDIDATES
    )
    records = [
        (name, *indexed_cut)
        for name, cuts in binning.cuts.items()
        for indexed_cut in enumerate(cuts, 1)
    ]
    return create_small_df(
        spark, records, "feature string, cut_no int, cut_value double"
    )


def feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application to a bin for every candidate feature."""
    df = materialize_split_features(spark, data_dir, splits=ALL_SPLITS)
    return Binning.fit(df.filter(IS_TRAIN), ALL_CANDIDATES).assign(
        df, [SPLIT_COLUMN, APPLICANT_ID]
    )


def woe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and WoE for every bin of every candidate feature."""
    return _build_train_woe_table(spark, data_dir, ALL_CANDIDATES)


def approx_woe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE for the numeric candidate features using approximate deciles.

    These are cheaper than exact deciles but have a rank error of up to 0.1%.
    """
    woe_table = _build_train_woe_table(spark, data_dir, NUMERIC_CANDIDATES, exact=False)
    return woe_table.drop("n_good")


def woe_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each numeric candidate feature's WoE is monotonic across its bins."""
    return monotone.compute_woe_trends(
        _build_train_woe_table(spark, data_dir, NUMERIC_CANDIDATES)
    )


def monotone_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool adjacent bins of each numeric candidate feature until its default rate is monotonic."""
    return monotone.pool_monotone_bins(
        _build_train_woe_table(spark, data_dir, NUMERIC_CANDIDATES)
    )


def iv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates by Information Value, with strength labels and per-model selection flags."""
    encoder = WoeEncoder.fit(
        _load_train_rows(spark, data_dir, ALL_CANDIDATES), TARGET, ALL_CANDIDATES
    )
    is_application_feature = (
        f"array_contains({string_array_literal(APPLICATION_CANDIDATES.names)}, feature)"
    )
    return extend(
        encoder.ranking(),
        kept_full=f"iv >= {FULL_MIN_IV}",
        kept_application=f"{is_application_feature} AND iv >= {APPLICATION_MIN_IV}",
    )


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix in long format: raw and standardised WoE per selected feature."""
    df = materialize_split_features(spark, data_dir, splits=ALL_SPLITS)
    encoder = WoeEncoder.fit(df.filter(IS_TRAIN), TARGET, ALL_CANDIDATES)
    selected = encoder.ranked(FULL_MIN_IV)
    long_df = stack(
        encoder.encode(df, selected),
        map(woe_column, selected),
        "i",
        "x",
        [SPLIT_COLUMN, APPLICANT_ID],
    )
    means = double_array_literal(encoder.evidence[name].mean for name in selected)
    stddevs = double_array_literal(encoder.evidence[name].std for name in selected)
    return project(
        long_df,
        SPLIT_COLUMN,
        APPLICANT_ID,
        feature=name_at(selected, "i"),
        iv_rank="i + 1",
        woe="double(x)",
        scaled=f"(x - get({means}, i)) / get({stddevs}, i)",
    )


def unseen_bin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation and test applications in bins not seen in training, which get zero WoE."""
    df = materialize_split_features(spark, data_dir, splits=ALL_SPLITS)
    counts = Binning.fit(df.filter(IS_TRAIN), ALL_CANDIDATES).count(
        df, by=[SPLIT_COLUMN]
    )
    flagged_counts = extend(
        counts, is_unseen=f"NOT max({IS_TRAIN}) OVER (PARTITION BY feature, bin)"
    )
    n_unseen = "sum(IF(is_unseen, n_rows, 0))"
    return aggregate(
        flagged_counts.filter(f"NOT {IS_TRAIN}"),
        [SPLIT_COLUMN, "feature"],
        n_rows="sum(n_rows)",
        n_unseen=n_unseen,
        n_unseen_bins="count_if(is_unseen)",
        unseen_share=f"{n_unseen} / sum(n_rows)",
    )


def woe_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the selected WoE-encoded features."""
    _, correlations = _compute_selected_correlations(spark, data_dir)
    records = [(*pair, r) for pair, r in correlations.items()]
    return create_small_df(
        spark, records, "feature_a string, feature_b string, r double"
    )


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most collinear pairs of selected features, with their Information Values."""
    return build_collinearity_report(*_compute_selected_correlations(spark, data_dir))


def build_collinearity_report(
    encoder: WoeEncoder, correlations: correlation.Correlations
) -> DataFrame:
    """Return the top feature pairs, ranked by absolute correlation."""
    top_pairs = correlation.strongest_pairs(correlations, N_CORRELATED_PAIRS)
    return create_small_df(
        encoder.table.sparkSession,
        [
            (rank, a, b, r, encoder.evidence[a].iv, encoder.evidence[b].iv)
            for rank, (a, b, r) in enumerate(top_pairs, 1)
        ],
        "pair_rank int, feature_a string, feature_b string, r double, iv_a double, iv_b double",
    )


def correlation_pruning(
    spark: SparkSession, data_dir: str, max_abs_r: float = MAX_CORRELATION
) -> DataFrame:
    """Flag which selected features to retain, in IV order, so that no two are highly correlated."""
    encoder, correlations = _compute_selected_correlations(spark, data_dir)
    selected = encoder.ranked(FULL_MIN_IV)
    redundant_with = correlation.find_redundant_features(
        selected, correlations, max_abs_r
    )
    return create_small_df(
        spark,
        [
            (
                name,
                rank,
                name not in redundant_with,
                redundant_with.get(name),
                correlations.get((redundant_with.get(name), name)),
            )
            for rank, name in enumerate(selected, 1)
        ],
        "feature string, iv_rank int, retained boolean, dropped_for string, r double",
    )


def _load_train_rows(
    spark: SparkSession, data_dir: str, candidates: CandidateFeatures
) -> DataFrame:
    return materialize_split_features(spark, data_dir, candidates.names, splits=[TRAIN])


def _build_train_woe_table(
    spark: SparkSession,
    data_dir: str,
    candidates: CandidateFeatures,
    exact: bool = True,
) -> DataFrame:
    train_df = _load_train_rows(spark, data_dir, candidates)
    return build_woe_table(
        train_df, TARGET, Binning.fit(train_df, candidates, exact=exact)
    )


def _compute_selected_correlations(
    spark: SparkSession, data_dir: str
) -> tuple[WoeEncoder, correlation.Correlations]:
    train_df = _load_train_rows(spark, data_dir, ALL_CANDIDATES)
    encoder = WoeEncoder.fit(train_df, TARGET, ALL_CANDIDATES)
    selected = encoder.ranked(FULL_MIN_IV)
    scaled_exprs = {name: encoder.scaled(name) for name in selected}
    return encoder, correlation.correlations(
        encoder.encode(train_df, selected), scaled_exprs
    )
