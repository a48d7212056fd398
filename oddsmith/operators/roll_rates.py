"""Roll rates: month-over-month transitions of accounts between levels.

Time is divided into 63-month spans, and the months an account spent at one level within a span are
encoded as a bitmask in one long. Tasks therefore hold and shuffle one entry per account, span and
level rather than per month. Duplicate rows merge before the first shuffle. However many rows an
account has, the task that counts its transitions gets only one mask per level for every five years
of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, desc

from oddsmith.functions.sql import aggregate, extend, over, project
from oddsmith.runtime import stage_width

# The remaining bit of the long holds the first month of the next span.
_SPAN_MONTHS = 63


def roll_rates(statuses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the transition count, account count and roll rate for each pair of levels.

    Expects ``account``, ``month`` and ``level`` columns. Each month counts once, at its highest
    level, and transitions are not counted across a missing month.
    """
    span_key = ["account", *by, "_span"]
    transition_key = [*by, "from_level", "to_level"]
    masks = aggregate(
        _encode_month_bits(statuses, by), [*span_key, "level"], _months="bit_or(_bit)"
    )
    # Partitioning by account avoids a separate shuffle for the distinct account count.
    # Masks compress so well that adaptive execution would sort them in a few large tasks.
    repartitioned_df = masks.repartition(
        stage_width(statuses.sparkSession), "account", *by
    )
    transitions = _moves(_keep_highest_level(repartitioned_df, span_key), span_key)
    is_first = f"row_number() {over(['account', *transition_key], '_span')} = 1"
    counts = aggregate(
        extend(transitions, _is_first=is_first),
        transition_key,
        n_moves="sum(n_moves)",
        n_accounts="count(account) FILTER (WHERE _is_first)",
    )
    return extend(
        counts, roll_rate=f"n_moves / sum(n_moves) {over([*by, 'from_level'])}"
    )


def _encode_month_bits(statuses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Encode each month as a bit in its span. A span's first month is also bit 63 of the previous.

    A span is identified by its first month. Histories count back from month 0, so a span ends there.
    """
    first, last = (
        f"{x} - pmod({x} - 1L, {_SPAN_MONTHS})" for x in ("month - 1L", "month")
    )
    spans = f"explode(sequence({first}, {last}, {_SPAN_MONTHS}))"
    valid_df = statuses.filter("month IS NOT NULL AND level IS NOT NULL")
    return extend(
        project(valid_df, *by, "account", "month", "level", _span=spans),
        _bit="shiftleft(1L, int(month - _span))",
    )


def _keep_highest_level(masks: DataFrame, span_key: Sequence[str]) -> DataFrame:
    """Clear the month bits that are also set at a higher level, and drop empty masks."""
    window = Window.partitionBy(*span_key).orderBy(desc("level"))
    higher_mask = bit_or("_months").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = extend(
        masks.withColumn("_higher", higher_mask),
        _months="_months & ~coalesce(_higher, 0L)",
    )
    return df.filter("_months != 0").drop("_higher")


def _moves(masks: DataFrame, span_key: Sequence[str]) -> DataFrame:
    """Count the transitions between each pair of levels within each span."""
    previous_months = "shiftrightunsigned(_months, 1)"
    to_levels = (
        f"collect_list(struct(level AS to_level, {previous_months} AS _months_before))"
    )
    from_levels_df = extend(
        masks, from_level="level", _ends=f"{to_levels} {over(span_key)}"
    )
    pairs = from_levels_df.selectExpr("*", "inline(_ends)")
    return extend(pairs, n_moves="bit_count(_months & _months_before)").filter(
        "n_moves > 0"
    )
