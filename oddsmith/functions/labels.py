"""Conventional labels for Information Value, population stability index (PSI) and score ranges."""

from __future__ import annotations

from collections.abc import Sequence

from oddsmith.functions.sql import case_when, literal

# (exclusive upper bound, label) pairs; the last label covers all remaining values.
IV_STRENGTHS = (
    (0.02, "useless"),
    (0.1, "weak"),
    (0.3, "medium"),
    (0.5, "strong"),
    (None, "suspiciously strong (check for leakage)"),
)
SCORE_BANDS = (
    (520.0, "<520"),
    (560.0, "520-560"),
    (600.0, "560-600"),
    (640.0, "600-640"),
    (None, "640+"),
)

# PSI is stable below the first threshold and needs review above the second.
PSI_STABLE_BELOW = 0.1
PSI_REVIEW_ABOVE = 0.25


def _label_by_threshold(x: str, thresholds: Sequence[tuple[float | None, str]]) -> str:
    *bounded, (_, default_label) = thresholds
    branches = [(f"{x} < {literal(bound)}", literal(label)) for bound, label in bounded]
    return case_when([*branches, (f"{x} IS NOT NULL", literal(default_label))])


def iv_strength(iv: str) -> str:
    """Map an Information Value to its predictive strength label."""
    return _label_by_threshold(iv, IV_STRENGTHS)


def score_band(score: str) -> str:
    """Map a score to its band. Lower bounds are inclusive."""
    return _label_by_threshold(score, SCORE_BANDS)


def psi_verdict(psi: str) -> str:
    """Classify a PSI value as ``stable``, ``moderate`` or ``review``."""
    return case_when(
        [
            (f"{psi} < {literal(PSI_STABLE_BELOW)}", "'stable'"),
            (f"{psi} > {literal(PSI_REVIEW_ABOVE)}", "'review'"),
            (f"{psi} IS NOT NULL", "'moderate'"),
        ]
    )
