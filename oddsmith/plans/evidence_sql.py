"""DuckDB reference queries for ``evidence``."""

from oddsmith.operators.binning import CandidateFeatures
from oddsmith.plans.applications_sql import MODELLING_CTES, unpivot_sql
from oddsmith.plans.portfolio import ALL_CANDIDATES, APPLICATION_CANDIDATES


def decile_cuts_sql(relation: str) -> str:
    """Return a query for per-feature decile ``cuts`` from a relation of ``feature`` and ``x``."""
    return f"""
    WITH ordered AS (
        SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS place
        FROM {relation} WHERE isfinite(x)
    ),
    positions AS (
        SELECT feature, unnest(range(11)) * last_place AS tenths
        FROM (SELECT feature, max(place) AS last_place FROM ordered GROUP BY feature)
    ),
    deciles AS (
        SELECT DISTINCT p.feature, lo.x + (hi.x - lo.x) * ((tenths - 10 * lo.place) / 10) AS decile
        FROM positions p
        JOIN ordered lo ON lo.feature = p.feature AND lo.place = tenths // 10
        JOIN ordered hi ON hi.feature = p.feature AND hi.place = (tenths + 9) // 10
    )
    SELECT feature, list(decile ORDER BY decile)[2:-2] AS cuts FROM deciles GROUP BY feature"""


def smoothed_woe_sql(relation: str, partition_by: str = "feature") -> str:
    """Return a query that adds ``woe`` and ``iv_contrib`` to a relation of per-bin class counts."""
    return f"""
    SELECT * EXCLUDE (g, b), ln(g / b) AS woe, (g - b) * ln(g / b) AS iv_contrib
    FROM (
        SELECT *, (n_good + 0.5::DOUBLE) / sum(n_good + 0.5::DOUBLE) OVER own AS g,
                  (n_bad + 0.5::DOUBLE) / sum(n_bad + 0.5::DOUBLE) OVER own AS b
        FROM {relation} WINDOW own AS (PARTITION BY {partition_by})
    )"""


def build_encoding_ctes(candidates: CandidateFeatures) -> str:
    """Build the CTEs that derive ``bins``, ``evidence`` and ``encoded`` from the raw tables."""
    return f"""{MODELLING_CTES},
numbers AS (
    SELECT split_name, sk_id_curr, target, {unpivot_sql(candidates.numeric, "DOUBLE")} FROM modelling
),
edges AS ({decile_cuts_sql("(FROM numbers WHERE split_name = 'train')")}),
bins AS (
    SELECT split_name, sk_id_curr, target, feature, coalesce(k::VARCHAR, 'Missing') AS bin,
           cuts[k] AS lower_cut, cuts[k + 1] AS upper_cut
    FROM (
        SELECT *, CASE WHEN x IS NOT NULL THEN coalesce(len([c FOR c IN cuts IF c < x]), 0) END AS k
        FROM numbers LEFT JOIN edges USING (feature)
    )
    UNION ALL
    SELECT split_name, sk_id_curr, target, feature, coalesce(x, 'Missing'), NULL, NULL
    FROM (
        SELECT split_name, sk_id_curr, target, {unpivot_sql(candidates.categorical, "VARCHAR")}
        FROM modelling
    )
),
bin_counts AS (
    SELECT feature, bin, lower_cut, upper_cut, count(*) AS n_rows,
           count(*) FILTER (target = 1) AS n_bad, count(*) FILTER (target = 0) AS n_good
    FROM bins WHERE split_name = 'train' GROUP BY ALL
),
evidence AS ({smoothed_woe_sql("bin_counts")}),
looked_up AS (
    SELECT split_name, sk_id_curr, target, feature, bin, coalesce(woe, 0) AS woe,
           evidence.woe IS NULL AS is_unseen
    FROM bins LEFT JOIN evidence USING (feature, bin)
),
scaling AS (
    SELECT feature, avg(woe) AS m, min(woe) = max(woe) AS is_constant,
           CASE WHEN min(woe) = max(woe) THEN 1 ELSE stddev_pop(woe) END AS s
    FROM looked_up WHERE split_name = 'train' GROUP BY feature
),
encoded AS (SELECT *, (woe - m) / s AS scaled FROM looked_up JOIN scaling USING (feature))"""


_RANKING_CTES = f"""{build_encoding_ctes(ALL_CANDIDATES)},
ranking AS (
    SELECT feature, iv,
           row_number() OVER (
               ORDER BY round(iv, 12) DESC, list_position({list(ALL_CANDIDATES.names)}, feature)
           )::INT AS iv_rank
    FROM (SELECT feature, sum(iv_contrib) AS iv FROM evidence GROUP BY feature)
),
kept AS (SELECT * FROM encoded JOIN ranking USING (feature) WHERE iv >= 0.01),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.iv AS iv_a, b.iv AS iv_b,
           a.iv_rank AS rank_a, b.iv_rank AS rank_b,
           corr(a.woe, b.woe) FILTER (NOT a.is_constant AND NOT b.is_constant) AS r
    FROM kept a JOIN kept b USING (split_name, sk_id_curr)
    WHERE split_name = 'train' AND a.iv_rank < b.iv_rank GROUP BY ALL
),
numeric_evidence AS (
    SELECT *, try_cast(bin AS INT) AS k FROM evidence WHERE feature IN {ALL_CANDIDATES.numeric}
)"""

QUANTILE_CUTS = f"""
WITH {_RANKING_CTES}
SELECT feature, generate_subscripts(cuts, 1)::INT AS cut_no, unnest(cuts) AS cut_value FROM edges
"""

FEATURE_BINS = (
    f"WITH {_RANKING_CTES} SELECT split_name, sk_id_curr, feature, bin FROM bins"
)

WOE_TABLES = f"WITH {_RANKING_CTES} SELECT * FROM evidence"

WOE_MATRIX = f"""
WITH {_RANKING_CTES} SELECT split_name, sk_id_curr, feature, iv_rank, woe, scaled FROM kept
"""

WOE_CORRELATIONS = f"WITH {_RANKING_CTES} SELECT feature_a, feature_b, r FROM pairs"

IV_RANKING = f"""
WITH {_RANKING_CTES}
SELECT feature, iv, iv_rank,
       CASE WHEN iv < 0.02 THEN 'useless' WHEN iv < 0.1 THEN 'weak' WHEN iv < 0.3 THEN 'medium'
            WHEN iv < 0.5 THEN 'strong' ELSE 'suspiciously strong (check for leakage)'
       END AS strength,
       iv >= 0.01 AS kept_full,
       iv >= 0.02 AND feature IN {APPLICATION_CANDIDATES.names} AS kept_application
FROM ranking
"""

TOP_CORRELATED_PAIRS = f"""
WITH {_RANKING_CTES}
SELECT row_number() OVER (ORDER BY round(abs(r), 9) DESC, rank_a, rank_b)::INT AS pair_rank,
       feature_a, feature_b, r, iv_a, iv_b
FROM pairs WHERE r IS NOT NULL QUALIFY pair_rank <= 10
"""

UNSEEN_BIN_AUDIT = f"""
WITH {_RANKING_CTES}
SELECT split_name, feature, count(*) AS n_rows, count(*) FILTER (is_unseen) AS n_unseen,
       count(DISTINCT bin) FILTER (is_unseen) AS n_unseen_bins, avg(is_unseen::INT) AS unseen_share
FROM looked_up WHERE split_name <> 'train' GROUP BY ALL
"""

WOE_MONOTONICITY = f"""
WITH {_RANKING_CTES},
steps AS (
    SELECT feature, k, woe - lag(woe) OVER (PARTITION BY feature, k IS NULL ORDER BY k) AS step
    FROM numeric_evidence
),
tallies AS (
    SELECT feature, count(k)::INT AS n_bins, (count(*) FILTER (step > 1e-12))::INT AS n_rises,
           (count(*) FILTER (step < -1e-12))::INT AS n_falls
    FROM steps GROUP BY feature
)
SELECT *, CASE WHEN n_rises > 0 AND n_falls > 0 THEN 'mixed' WHEN n_rises > 0 THEN 'rising'
               WHEN n_falls > 0 THEN 'falling' ELSE 'flat' END AS trend
FROM tallies
"""

MONOTONE_POOLS = f"""
WITH {_RANKING_CTES},
runs AS (
    SELECT feature, a.k AS first_k, z.k AS last_k, sum(m.n_bad) / sum(m.n_rows) AS rate
    FROM numeric_evidence a
    JOIN numeric_evidence z USING (feature) JOIN numeric_evidence m USING (feature)
    WHERE m.k BETWEEN a.k AND z.k GROUP BY ALL
),
directed AS (SELECT *, unnest([1, -1]) AS direction FROM numeric_evidence),
fitted AS (
    SELECT feature, direction, k, max(lowest) AS fit
    FROM (
        SELECT feature, direction, k, first_k, min(direction * rate) AS lowest
        FROM directed JOIN runs USING (feature) WHERE k BETWEEN first_k AND last_k GROUP BY ALL
    ) GROUP BY ALL
),
pools AS (
    SELECT feature, direction, coalesce(min(k)::VARCHAR, 'Missing') AS first_bin,
           coalesce(max(k)::VARCHAR, 'Missing') AS last_bin, sum(n_rows)::BIGINT AS n_rows,
           sum(n_bad)::BIGINT AS n_bad, sum(n_good)::BIGINT AS n_good
    FROM directed LEFT JOIN fitted USING (feature, direction, k) GROUP BY feature, direction, fit
),
pool_evidence AS ({smoothed_woe_sql("pools", "feature, direction")}),
winners AS (
    SELECT feature, direction FROM pool_evidence GROUP BY feature, direction
    QUALIFY row_number() OVER (
        PARTITION BY feature ORDER BY round(sum(iv_contrib), 12) DESC, direction DESC
    ) = 1
)
SELECT feature, first_bin, last_bin, n_rows, n_bad, woe, iv_contrib,
       CASE direction WHEN 1 THEN 'rising' ELSE 'falling' END AS risk_trend
FROM pool_evidence JOIN winners USING (feature, direction)
"""
