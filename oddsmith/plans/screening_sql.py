"""DuckDB SQL equivalents of the ``screening`` jobs."""

from oddsmith.plans.applications_sql import MODELLING_CTES, unpivot_sql
from oddsmith.plans.evidence_sql import decile_cuts_sql
from oddsmith.plans.portfolio import ALL_CANDIDATES
from oddsmith.sources.schemas import (
    EXTERNAL_SCORES,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
)

PSI_VERDICT_SQL = "CASE WHEN psi < 0.1 THEN 'stable' WHEN psi > 0.25 THEN 'review' ELSE 'moderate' END"


def auc_ks_sql(scores: str, group_by: str) -> str:
    """Build a query for rank-sum AUC and KS over ``x`` and ``target`` (lower ``x`` is riskier)."""
    return f"""
    SELECT {group_by}, count(*) AS n_rows, sum(target)::BIGINT AS n_bad, avg(x) AS mean_score,
           1 - (sum(target * mid_rank) - sum(target) * (sum(target) + 1) / 2)
               / nullif(sum(target) * sum(1 - target), 0) AS auc,
           max(abs(bad_share - good_share)) AS ks
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               sum(target) OVER rising / nullif(sum(target) OVER own, 0) AS bad_share,
               sum(1 - target) OVER rising / nullif(sum(1 - target) OVER own, 0) AS good_share
        FROM {scores} WHERE NOT isnan(x)
        WINDOW own AS (PARTITION BY {group_by}), rising AS (PARTITION BY {group_by} ORDER BY x)
    ) GROUP BY {group_by}"""


def psi_sql(expected: str, actual: str) -> str:
    """Build a query for the bin counts and PSI of ``x`` per ``feature`` and actual ``cohort``."""
    return f"""
    WITH limits AS ({decile_cuts_sql(expected)}),
    expected_bins AS (
        SELECT feature, len([c FOR c IN cuts IF c <= x]) AS bin_no
        FROM {expected} JOIN limits USING (feature) WHERE NOT isnan(x)
    ),
    actual_bins AS (
        SELECT feature, cohort, len(cuts) AS n_cuts, len([c FOR c IN cuts IF c <= x]) AS bin_no
        FROM {actual} JOIN limits USING (feature) WHERE NOT isnan(x)
    ),
    cells AS (
        SELECT feature, cohort, bin_no, coalesce(e.n, 0) AS n_expected, coalesce(a.n, 0) AS n_actual
        FROM (
            SELECT feature, cohort, unnest(range(n_cuts + 1)) AS bin_no
            FROM (SELECT DISTINCT feature, cohort, n_cuts FROM actual_bins)
        )
        LEFT JOIN (SELECT *, count(*) AS n FROM expected_bins GROUP BY ALL) e
            USING (feature, bin_no)
        LEFT JOIN (SELECT *, count(*) AS n FROM actual_bins GROUP BY ALL) a
            USING (feature, cohort, bin_no)
    ),
    shares AS (
        SELECT *, coalesce(nullif(n_expected, 0) / sum(n_expected) OVER own, 0.0001) AS e,
                  coalesce(nullif(n_actual, 0) / sum(n_actual) OVER own, 0.0001) AS a
        FROM cells WINDOW own AS (PARTITION BY feature, cohort)
    )
    SELECT *, {PSI_VERDICT_SQL} AS verdict
    FROM (
        SELECT *, sum((a - e) * ln(a / e)) OVER (PARTITION BY feature, cohort) AS psi FROM shares
    )"""


_EXTERNAL_SCORE_CTES = f"""
scores AS (
    SELECT sk_id_curr, target, strftime(applied_at, '%Y-%m') AS app_month, feature AS score_name, x
    FROM (SELECT *, {unpivot_sql(EXTERNAL_SCORES, "DOUBLE")} FROM application_train)
    WHERE NOT isnan(x)
)"""

AVERAGE_RANK = f"""
WITH {_EXTERNAL_SCORE_CTES}
SELECT score_name, sk_id_curr, x AS score, count(*) OVER tied AS n_tied,
       avg(place) OVER tied AS avg_rank
FROM (SELECT *, row_number() OVER (PARTITION BY score_name ORDER BY x) AS place FROM scores)
WINDOW tied AS (PARTITION BY score_name, x)
"""

CUMULATIVE_CLASS_SHARES = f"""
WITH {_EXTERNAL_SCORE_CTES},
steps AS (
    SELECT score_name, x AS score, sum(target)::BIGINT AS n_bad, sum(1 - target)::BIGINT AS n_good
    FROM scores GROUP BY ALL
)
SELECT *, sum(n_bad) OVER rising / nullif(sum(n_bad) OVER own, 0) AS cum_bad_share,
          sum(n_good) OVER rising / nullif(sum(n_good) OVER own, 0) AS cum_good_share
FROM steps
WINDOW own AS (PARTITION BY score_name), rising AS (PARTITION BY score_name ORDER BY score)
"""

EXTERNAL_SCORE_METRICS = f"""
WITH {_EXTERNAL_SCORE_CTES},
correlations AS (
    SELECT score_name, nullif(corr(x, target), 'NaN') AS point_biserial FROM scores GROUP BY ALL
)
SELECT score_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_bad, 0) AS n_bad, auc,
       2 * auc - 1 AS gini, ks, point_biserial
FROM (SELECT unnest({list(EXTERNAL_SCORES)}) AS score_name)
LEFT JOIN ({auc_ks_sql("scores", "score_name")}) USING (score_name)
LEFT JOIN correlations USING (score_name)
"""

MONTHLY_DISCRIMINATION = f"""
WITH {_EXTERNAL_SCORE_CTES}
{auc_ks_sql("(FROM scores WHERE app_month IS NOT NULL)", "score_name, app_month")}
"""

GAINS_TABLE = f"""
WITH {_EXTERNAL_SCORE_CTES},
tiles AS (
    SELECT score_name, decile, count(*) AS n_rows, sum(target)::BIGINT AS n_bad,
           min(x) AS min_score, max(x) AS max_score, avg(target) AS default_rate
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (PARTITION BY score_name ORDER BY x) - 1)
                       // count(*) OVER (PARTITION BY score_name))::INT AS decile
        FROM scores
    ) GROUP BY ALL
)
SELECT *, default_rate * sum(n_rows) OVER own / nullif(sum(n_bad) OVER own, 0) AS lift,
       sum(n_bad) OVER (own ORDER BY decile) / nullif(sum(n_bad) OVER own, 0) AS cum_bad_share
FROM tiles WINDOW own AS (PARTITION BY score_name)
"""

FEATURE_DISCRIMINATION = f"""
WITH {MODELLING_CTES},
numbers AS (
    SELECT target, {unpivot_sql(ALL_CANDIDATES.numeric, "DOUBLE")}
    FROM modelling WHERE split_name <> 'test'
)
SELECT feature, coalesce(n_rows, 0) AS n_rows, coalesce(n_bad, 0) AS n_bad, 1 - auc AS auc, ks
FROM (SELECT unnest({list(ALL_CANDIDATES.numeric)}) AS feature)
LEFT JOIN ({auc_ks_sql("numbers", "feature")}) USING (feature)
"""

FEATURE_PSI = f"""
WITH labelled AS (SELECT {unpivot_sql(APPLICATION_NUMERIC_COLUMNS, "DOUBLE")} FROM application_train),
unlabelled AS (SELECT 0 AS cohort, {unpivot_sql(APPLICATION_NUMERIC_COLUMNS, "DOUBLE")} FROM application_test)
SELECT feature, bin_no::INT AS bin_no, n_expected, n_actual, psi, verdict
FROM ({psi_sql("labelled", "unlabelled")})
"""

CATEGORY_PSI = f"""
WITH fields AS (
    SELECT 0 AS is_new, {unpivot_sql(APPLICATION_STRING_COLUMNS, "VARCHAR")} FROM application_train
    UNION ALL
    SELECT 1, {unpivot_sql(APPLICATION_STRING_COLUMNS, "VARCHAR")} FROM application_test
),
categories AS (
    SELECT feature, sum(1 - is_new) AS n_expected, sum(is_new) AS n_actual
    FROM fields GROUP BY feature, coalesce(x, 'Missing')
),
shares AS (
    SELECT *, coalesce(nullif(n_expected, 0) / sum(n_expected) OVER own, 0.0001) AS e,
              coalesce(nullif(n_actual, 0) / sum(n_actual) OVER own, 0.0001) AS a
    FROM categories WINDOW own AS (PARTITION BY feature)
)
SELECT *, {PSI_VERDICT_SQL} AS verdict
FROM (
    SELECT feature, count(*) AS n_categories, count(*) FILTER (n_expected = 0) AS n_new,
           count(*) FILTER (n_actual = 0) AS n_vanished, sum((a - e) * ln(a / e)) AS psi
    FROM shares GROUP BY feature
)
"""
