"""Check and enforce monotonic risk across the bins of numeric features.

Both operators take the Weight of Evidence (WoE) table for numeric features. With decile binning
it has at most a dozen rows per feature, so window partitions stay small at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmith.functions.sql import aggregate, case_when, extend, literal, over, project
from oddsmith.operators.binning import MISSING_BIN
from oddsmith.operators.woe import IV_DECIMALS, add_woe_columns

LEVEL_TOLERANCE = 1e-12

_BIN_NUMBER = "try_cast(bin AS int)"


def compute_woe_trends(woe_table: DataFrame) -> DataFrame:
    """Count WoE increases and decreases between adjacent bins and classify each feature's trend."""
    bins = project(
        woe_table,
        "feature",
        number=_BIN_NUMBER,
        woe=f"IF(bin = '{MISSING_BIN}', NULL, woe)",
    )
    woe_deltas = extend(
        bins, step="woe - lag(woe) OVER (PARTITION BY feature ORDER BY number)"
    )
    counts = aggregate(
        woe_deltas,
        ["feature"],
        n_bins="int(count(woe))",
        n_rises=f"int(count_if(step > {literal(LEVEL_TOLERANCE)}))",
        n_falls=f"int(count_if(step < {literal(-LEVEL_TOLERANCE)}))",
    )
    trend_cases = [
        ("n_rises > 0 AND n_falls > 0", "'mixed'"),
        ("n_rises > 0", "'rising'"),
        ("n_falls > 0", "'falling'"),
    ]
    return extend(counts, trend=case_when(trend_cases, "'flat'"))


def pool_monotone_bins(woe_table: DataFrame) -> DataFrame:
    """Pool adjacent bins until the default rate is monotonic.

    Fits weighted isotonic regression in both directions and selects the one with the higher
    Information Value, preferring ``rising`` on a tie. The ``Missing`` bin is never merged.
    """
    group_keys = ["feature", "risk_trend"]
    pools = aggregate(
        _assign_pool_ids(woe_table),
        [*group_keys, "pool"],
        first_bin=f"coalesce(string(min(number)), '{MISSING_BIN}')",
        last_bin=f"coalesce(string(max(number)), '{MISSING_BIN}')",
        n_bad="sum(n_bad)",
        n_good="sum(n_rows - n_bad)",
    )
    iv = f"round(sum(iv_contrib) {over(group_keys)}, {IV_DECIMALS})"
    with_iv = extend(add_woe_columns(pools, group_keys), n_rows="n_bad + n_good", iv=iv)
    iv_window = over(["feature"], "iv DESC, risk_trend DESC")
    with_best_trend = extend(with_iv, best=f"first(risk_trend) {iv_window}")
    columns = [
        "feature",
        "first_bin",
        "last_bin",
        "n_rows",
        "n_bad",
        "woe",
        "iv_contrib",
    ]
    return project(with_best_trend.filter("risk_trend = best"), *columns, "risk_trend")


def _assign_pool_ids(woe_table: DataFrame) -> DataFrame:
    """Return one row per bin and trend direction, with its pool ID (null for ``Missing``).

    A bin starts a new pool if and only if every contiguous range of bins ending just before it has
    a strictly lower rate (higher, for ``falling``) than every range starting at it. Rates are
    compared by integer cross-multiplication, so equal rates are always pooled.
    """
    bins = project(woe_table, "feature", "n_rows", "n_bad", number=_BIN_NUMBER)
    bins = extend(bins, is_missing="number IS NULL")
    partition_keys = ["feature", "is_missing"]
    cumulative_counts = extend(
        bins,
        n=f"CAST(sum(n_rows) {over(partition_keys, 'number')} AS DECIMAL(17, 0))",
        bad=f"CAST(sum(n_bad) {over(partition_keys, 'number')} AS DECIMAL(17, 0))",
    )
    with_bounds = extend(
        cumulative_counts, here="struct(n - n_rows AS n, bad - n_bad AS bad)"
    )
    with_bounds = extend(
        with_bounds,
        starts=f"collect_list(here) {over(partition_keys)}",
        ends=f"collect_list(struct(n, bad)) {over(partition_keys)}",
    )
    with_trends = extend(with_bounds, risk_trend="explode(array('rising', 'falling'))")
    scaled_rate_diff = (
        "(e.bad - here.bad) * (here.n - s.n) - (here.bad - s.bad) * (e.n - here.n)"
    )
    matches_trend = f"signum({scaled_rate_diff}) = IF(risk_trend = 'rising', 1, -1)"
    is_pool_start = f"forall(starts, s -> s.n >= here.n OR forall(ends, e -> e.n <= here.n OR {matches_trend}))"
    with_start_flags = extend(with_trends, opens=f"int({is_pool_start})")
    pool_id = f"IF(is_missing, NULL, sum(opens) {over([*partition_keys, 'risk_trend'], 'number')})"
    return extend(with_start_flags, pool=pool_id)
