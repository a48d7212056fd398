"""DuckDB SQL equivalents of the ``monitoring`` reports."""

from oddsmith.plans.applications_sql import unpivot_sql
from oddsmith.plans.house_card_sql import SCORING_CTES
from oddsmith.plans.monitoring import SEGMENT_COLUMNS
from oddsmith.plans.screening_sql import auc_ks_sql, psi_sql

SCORE_SUMMARY = f"""
WITH {SCORING_CTES}
SELECT split_name, count(*) AS n_rows, min(score) AS min_score, max(score) AS max_score,
       avg(score) FILTER (target = 0) AS mean_score_repaid,
       avg(score) FILTER (target = 1) AS mean_score_defaulted,
       nullif(corr(score, target), 'NaN') AS point_biserial,
       coalesce(corr(score, target) < -0.2, false) AS direction_ok
FROM scored WHERE split_name <> 'test' GROUP BY split_name
"""

WEIGHTED_LOG_LOSS = f"""
WITH {SCORING_CTES},
losses AS (
    SELECT split_name,
           -target * ln(p_default + 1e-12) - (1 - target) * ln(1 - p_default + 1e-12) AS loss,
           count(*) OVER (PARTITION BY split_name)
               / (2 * count(*) OVER (PARTITION BY split_name, target)) AS weight
    FROM scored WHERE split_name <> 'test'
)
SELECT *, balanced_loss + penalty AS cost
FROM (
    SELECT split_name, count(*) AS n_rows, avg(loss) AS plain_loss,
           sum(weight * loss) / sum(weight) AS balanced_loss,
           0.001 * (SELECT sum(coefficient ** 2) FROM model) / (2 * count(*)) AS penalty
    FROM losses GROUP BY split_name
)
"""

SCORE_BANDS = f"""
WITH {SCORING_CTES},
banded AS (
    SELECT *, CASE WHEN score < 520 THEN '<520' WHEN score < 560 THEN '520-560'
                   WHEN score < 600 THEN '560-600' WHEN score < 640 THEN '600-640' ELSE '640+'
              END AS score_band
    FROM scored
)
SELECT split_name, score_band, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share,
       avg(p_default) AS mean_p_default, sum(target)::BIGINT AS n_bad, avg(target) AS default_rate
FROM banded GROUP BY split_name, score_band
"""

CUTOFF_STRATEGY = f"""
WITH {SCORING_CTES},
held_out AS (SELECT * FROM scored WHERE split_name = 'validation'),
approvals AS (
    SELECT cutoff::INT AS cutoff, count(score) AS n_approved,
           count(*) FILTER (target = 1) AS n_bad_approved
    FROM range(300, 851, 10) cutoffs(cutoff) LEFT JOIN held_out ON score >= cutoff GROUP BY ALL
)
SELECT *, n_approved / (SELECT nullif(count(*), 0) FROM held_out) AS approval_rate,
       n_bad_approved / nullif(n_approved, 0) AS approved_default_rate,
       1 - n_bad_approved / (SELECT nullif(sum(target), 0) FROM held_out) AS bad_declined_share
FROM approvals
"""

DECLINE_REASON_COUNTS = f"""
WITH {SCORING_CTES},
declined AS (
    SELECT split_name, sk_id_curr, count(*) OVER (PARTITION BY split_name) AS n_declined
    FROM scored WHERE score < 520
)
SELECT split_name, feature, count(*) AS n_cited, count(*) FILTER (reason_rank = 1) AS n_first,
       count(*) / max(n_declined) AS cited_share, avg(points) AS mean_points
FROM declined JOIN reasons USING (split_name, sk_id_curr) GROUP BY ALL
"""

SCORE_SHIFT_BY_FEATURE = f"""
WITH {SCORING_CTES}
SELECT feature, avg(points) FILTER (split_name = 'train') AS mean_points_train,
       avg(points) FILTER (split_name = 'test') AS mean_points_test,
       mean_points_test - mean_points_train AS points_shift
FROM contributions GROUP BY feature
"""

MONTHLY_SCORE_PSI = f"""
WITH {SCORING_CTES},
dated AS (
    SELECT split_name, 'score' AS feature, score AS x, strftime(applied_at, '%Y-%m') AS cohort
    FROM scored JOIN forms USING (split_name, sk_id_curr)
),
months AS (SELECT cohort, count(*) AS n_rows, avg(x) AS mean_score FROM dated GROUP BY cohort)
SELECT cohort AS app_month, n_rows, mean_score, psi, verdict
FROM months JOIN ({psi_sql("(FROM dated WHERE split_name = 'train')", "dated")}) USING (cohort)
WHERE bin_no = 0
"""

SEGMENT_DISCRIMINATION = f"""
WITH {SCORING_CTES},
members AS (
    SELECT feature AS segment_column, coalesce(fields.x, 'Missing') AS segment, target, score AS x
    FROM (SELECT split_name, sk_id_curr, {unpivot_sql(SEGMENT_COLUMNS, "VARCHAR")} FROM forms) fields
    JOIN scored USING (split_name, sk_id_curr) WHERE split_name = 'validation'
)
{auc_ks_sql("members", "segment_column, segment")}
"""
