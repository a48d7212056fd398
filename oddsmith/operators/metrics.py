"""Metrics for how well a score separates bads (label 1) from goods (label 0).

Rows with a missing score or label are excluded. Rows are first aggregated by distinct score, so
tied scores form a single step on the curves and shuffle only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.functions import numeric
from oddsmith.functions.numeric import flag, safe_divide
from oddsmith.functions.sql import aggregate, extend, ident, literal, over, project
from oddsmith.operators.ordering import bucket_by_quantiles, with_running_totals
from oddsmith.operators.sketches import (
    build_distribution_aggregates,
    approx_quantiles_sql,
    compute_aggregates,
)
from oddsmith.runtime import materialize

_CLASS_COUNT_COLUMNS = ("n_bad", "n_good")
_CUMULATIVE_BAD_SHARE = safe_divide("n_bad_before + n_bad", "n_bad_total")
_CUMULATIVE_GOOD_SHARE = safe_divide("n_good_before + n_good", "n_good_total")

_SKETCH_POINTS = 1000


def compute_class_cdfs(
    rows: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return class counts and each class's empirical CDF per group and distinct score."""
    return project(
        cumulative_class_counts(rows, score, label, by),
        *by,
        "score",
        *_CLASS_COUNT_COLUMNS,
        cum_bad_share=_CUMULATIVE_BAD_SHARE,
        cum_good_share=_CUMULATIVE_GOOD_SHARE,
    )


def discrimination(
    rows: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    higher_is_riskier: bool = True,
) -> DataFrame:
    """Return ``n_rows``, ``n_bad``, ``mean_score`` and exact ``auc``, ``gini`` and ``ks`` per group.

    AUC is the fraction of (bad, good) pairs in which the bad row is scored as riskier, with ties
    counted as half. ``point_biserial`` is the correlation between score and label. AUC, Gini, KS
    and the correlation are null for groups missing either class.
    """
    return aggregate(
        cumulative_class_counts(rows, score, label, by),
        by,
        n_rows="coalesce(sum(n_bad + n_good), 0)",
        n_bad="coalesce(sum(n_bad), 0)",
        mean_score="sum(score * (n_bad + n_good)) / sum(n_bad + n_good)",
        **_discrimination_metrics(higher_is_riskier),
        point_biserial=_point_biserial(),
    )


def approx_discrimination(
    rows: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    higher_is_riskier: bool = True,
) -> DataFrame:
    """Approximate ``discrimination`` in one pass, with exact counts and AUC and KS within 0.0015.

    Each class is approximated by 1,000 evenly spaced quantiles from a mergeable sketch. Its CDF
    error is at most 1/2000 plus the small sketch error, regardless of score range or ties.
    """
    quantiles_expr = approx_quantiles_sql(
        (i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)
    )
    class_sketches = compute_aggregates(
        _prepare_scores(rows, score, label, by),
        [*by, "is_bad"],
        **build_distribution_aggregates("score"),
    )
    class_quantiles = project(
        class_sketches, *by, "is_bad", "size", points=quantiles_expr
    )
    counts = aggregate(
        extend(class_quantiles, score="explode(points)"),
        [*by, "score"],
        n_bad="sum(is_bad)",
        n_good="sum(1 - is_bad)",
        bad_rows="max(size * is_bad)",
        good_rows="max(size * (1 - is_bad))",
    )
    cumulative_counts = extend(
        counts,
        **{
            f"{name}_before": f"sum({name}) {over(by, 'score')} - {name}"
            for name in _CLASS_COUNT_COLUMNS
        },
        **{f"{name}_total": f"sum({name}) {over(by)}" for name in _CLASS_COUNT_COLUMNS},
    )
    return aggregate(
        cumulative_counts,
        by,
        n_rows="coalesce(max(bad_rows) + max(good_rows), 0)",
        n_bad="coalesce(max(bad_rows), 0)",
        **_discrimination_metrics(higher_is_riskier),
    )


def compute_gains_table(
    rows: DataFrame, score: str, label: str, by: Sequence[str] = (), n_tiles: int = 10
) -> DataFrame:
    """Return default rate, lift and cumulative bad capture rate per tile of ascending score.

    Tied scores always share a tile, so tiles may be oversized or absent.
    """
    n_total = "(n_bad_total + n_good_total)"
    tile = f"int(1 + ({int(n_tiles)} * (n_bad_before + n_good_before)) DIV {n_total})"
    default_rate = "sum(n_bad) / sum(n_bad + n_good)"
    return aggregate(
        extend(cumulative_class_counts(rows, score, label, by), tile=tile),
        [*by, "tile"],
        n_rows="sum(n_bad + n_good)",
        n_bad="sum(n_bad)",
        min_score="min(score)",
        max_score="max(score)",
        default_rate=default_rate,
        lift=safe_divide(default_rate, f"max(n_bad_total / {n_total})"),
        cum_bad_share=f"max({_CUMULATIVE_BAD_SHARE})",
    )


def compute_log_losses(
    rows: DataFrame,
    probability: str,
    label: str,
    by: Sequence[str] = (),
    penalty: float = 0.0,
) -> DataFrame:
    """Return the unweighted log loss, class-balanced log loss and training objective per group.

    ``penalty`` is ``l2 * sum(coefficient ** 2) / 2``. Like the loss, it is divided by the row count.
    """
    losses = extend(
        _select_labelled_rows(rows, probability, label, by),
        loss=numeric.log_loss("score", "is_bad"),
    )
    class_means = [f"avg(IF(is_bad = {is_bad}, loss, NULL))" for is_bad in (0, 1)]
    balanced_loss = numeric.row_mean(class_means)
    penalty_per_row = safe_divide(literal(penalty), "count(*)")
    return aggregate(
        losses,
        by,
        n_rows="count(*)",
        plain_loss="avg(loss)",
        balanced_loss=balanced_loss,
        penalty=penalty_per_row,
        cost=f"{balanced_loss} + {penalty_per_row}",
    )


def _select_labelled_rows(
    rows: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    labelled = rows.filter(f"{ident(label)} IS NOT NULL")
    return project(
        labelled, *by, score=ident(score), is_bad=flag(f"{ident(label)} = 1")
    )


def _prepare_scores(
    rows: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Select labelled rows, keeping missing scores as null: a filter would recompute a costly score."""
    return extend(
        _select_labelled_rows(rows, score, label, by),
        score=f"{numeric.present('score')} + 0D",
    )


def cumulative_class_counts(
    rows: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return class counts per group and distinct ``score``, with ``_before`` and ``_total`` sums.

    The input is scanned once; later steps use the aggregated counts.
    """
    counts = aggregate(
        _prepare_scores(rows, score, label, by),
        [*by, "score"],
        n_bad="sum(is_bad)",
        n_good="sum(1 - is_bad)",
        mass="sum(score)",
    )
    bucketed = bucket_by_quantiles(materialize(counts), "score")
    return with_running_totals(bucketed, by, "score", [*_CLASS_COUNT_COLUMNS, "mass"])


def _point_biserial() -> str:
    centred = "(score - mass_total / (n_bad_total + n_good_total))"
    variance = f"sum((n_bad + n_good) * pow({centred}, 2)) / sum(n_bad + n_good)"
    denominator = f"sqrt({variance} * sum(n_bad) * sum(n_good))"
    return f"IF(min(score) < max(score), {safe_divide(f'sum(n_bad * {centred})', denominator)}, NULL)"


def _discrimination_metrics(higher_is_riskier: bool) -> dict[str, str]:
    n_lower_risk_goods = (
        "n_good_before"
        if higher_is_riskier
        else "n_good_total - n_good_before - n_good"
    )
    concordant_pairs = f"sum(n_bad * ({n_lower_risk_goods} + n_good / 2D))"
    auc = safe_divide(concordant_pairs, "double(sum(n_bad)) * sum(n_good)")
    return {
        "auc": auc,
        "gini": f"2 * {auc} - 1",
        "ks": f"max(abs({_CUMULATIVE_BAD_SHARE} - {_CUMULATIVE_GOOD_SHARE}))",
    }
