"""DuckDB SQL equivalents of the jobs in ``house_card``."""

from oddsmith.plans.evidence_sql import build_encoding_ctes
from oddsmith.plans.house_card import HOUSE_CANDIDATES

SCORING_CTES = f"""{build_encoding_ctes(HOUSE_CANDIDATES)},
model AS (
    SELECT *, coefficient / s AS coef_raw
    FROM (
        VALUES (1, 'ext_source_2', -0.7::DOUBLE), (2, 'ext_source_3', -0.6),
               (3, 'ext_source_1', -0.4), (4, 'instal_days_late_mean', -0.4),
               (5, 'employed_years', -0.35), (6, 'occupation_type', -0.3),
               (7, 'bureau_active_share', -0.25), (8, 'prev_refused_share', -0.2)
    ) terms(place, feature, coefficient) JOIN scaling USING (feature)
),
base AS (
    SELECT coef_raw, 600 - 40 / ln(2) * (ln(20) + coef_raw) AS points
    FROM (SELECT -2.4 - sum(coef_raw * m) AS coef_raw FROM model)
),
card AS (
    SELECT feature, bin, lower_cut, upper_cut, woe, coef_raw, -40 / ln(2) * coef_raw * woe AS points
    FROM evidence JOIN model USING (feature)
),
contributions AS (
    SELECT split_name, sk_id_curr, target, place, feature, bin, coefficient * scaled AS term,
           coalesce(points, 0) AS points
    FROM encoded JOIN model USING (feature) LEFT JOIN card USING (feature, bin)
),
scored AS MATERIALIZED (
    SELECT *, least(greatest(total_points, 300), 850) AS score,
           1 / (1 + exp(-least(greatest(log_odds, -35), 35))) AS p_default
    FROM (
        SELECT split_name, sk_id_curr, target,
               -2.4 + list_sum(list(term ORDER BY place)) AS log_odds,
               (SELECT points FROM base) + list_sum(list(points ORDER BY place)) AS total_points
        FROM contributions GROUP BY split_name, sk_id_curr, target
    )
),
reasons AS (
    SELECT split_name, sk_id_curr,
           row_number() OVER (PARTITION BY split_name, sk_id_curr ORDER BY points, place)::INT
               AS reason_rank,
           feature, bin, points
    FROM contributions QUALIFY reason_rank <= 3
),
explained AS (
    SELECT split_name, target, sk_id_curr, score,
           max(feature) FILTER (reason_rank = 1) AS reason_1,
           max(points) FILTER (reason_rank = 1) AS points_1,
           max(feature) FILTER (reason_rank = 2) AS reason_2,
           max(points) FILTER (reason_rank = 2) AS points_2,
           max(feature) FILTER (reason_rank = 3) AS reason_3,
           max(points) FILTER (reason_rank = 3) AS points_3
    FROM scored JOIN reasons USING (split_name, sk_id_curr) GROUP BY ALL
)"""

SCORECARD_POINTS = f"""
WITH {SCORING_CTES}
SELECT * FROM card UNION ALL BY NAME SELECT 'base' AS feature, 'base' AS bin, * FROM base
"""

DEFAULT_PROBABILITIES = f"""
WITH {SCORING_CTES} SELECT split_name, sk_id_curr, log_odds, p_default FROM scored
"""

APPLICANT_SCORES = f"""
WITH {SCORING_CTES} SELECT split_name, sk_id_curr, target, total_points, score FROM scored
"""

REASON_CODES = f"WITH {SCORING_CTES} SELECT * FROM reasons"

EXAMPLE_PER_OUTCOME = f"""
WITH {SCORING_CTES}
SELECT * EXCLUDE (split_name) FROM explained WHERE split_name = 'validation'
QUALIFY sk_id_curr = min(sk_id_curr) OVER (PARTITION BY target)
"""
