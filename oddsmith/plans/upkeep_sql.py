"""DuckDB SQL equivalent of the rescoring job in ``upkeep``."""

from oddsmith.plans.house_card_sql import SCORING_CTES

MOVED_AFTER_PAYMENTS = f"""
WITH {SCORING_CTES},
earlier AS (
    SELECT sk_id_curr, avg(days_late) AS x FROM payments
    WHERE loaded_at IS NULL OR loaded_at < '2024-07-01' GROUP BY sk_id_curr
),
moves AS (
    SELECT split_name, sk_id_curr, feature, bin AS new_bin, points AS new_points,
           CASE WHEN x IS NULL THEN 'Missing'
                ELSE coalesce(len([c FOR c IN cuts IF c < x]), 0)::VARCHAR END AS old_bin
    FROM contributions LEFT JOIN earlier USING (sk_id_curr) LEFT JOIN edges USING (feature)
    WHERE feature = 'instal_days_late_mean'
)
SELECT split_name, sk_id_curr, old_bin, new_bin,
       least(greatest(total_points - new_points + coalesce(points, 0), 300), 850) AS old_score,
       score AS new_score
FROM moves JOIN scored USING (split_name, sk_id_curr)
LEFT JOIN card ON card.feature = moves.feature AND card.bin = old_bin
WHERE old_bin <> new_bin
"""
