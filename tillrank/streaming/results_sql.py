"""DuckDB reference queries for each streaming job's expected result after processing all input."""

from tillrank.plans.ingestion_sql import PARSED_FEED
from tillrank.plans.periods_sql import PERIODS

DAILY_VOLUMES = f"""
WITH {PARSED_FEED}
SELECT t_dat, count(*) AS n_purchases,
    count(*) FILTER (epoch(written_at) >= epoch(t_dat + 2)) AS n_late,
    coalesce(sum(price), 0) AS revenue
FROM accepted GROUP BY t_dat
"""

CURRENT_POPULARITY = f"""
WITH {PERIODS},
totals AS (
    SELECT article_id, sum(exp(-0.1 * age_days)) AS weighted_purchases,
        count(DISTINCT customer_id) AS unique_buyers,
        0.7 * weighted_purchases + 0.3 * unique_buyers AS appeal
    FROM complete WHERE age_days <= 14 GROUP BY article_id
)
SELECT * EXCLUDE (appeal), appeal / max(appeal) OVER () AS popularity_score FROM totals
"""

PAIR_COUNTS = f"""
WITH {PERIODS}
SELECT a.article_id, b.article_id AS other_id, count(*) AS pair_count
FROM complete a JOIN complete b USING (customer_id, t_dat)
WHERE a.article_id < b.article_id GROUP BY ALL HAVING count(*) >= 3
"""
