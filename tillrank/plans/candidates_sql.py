"""DuckDB reference queries for the candidate pool jobs."""

from tillrank.operators.candidates import STRATEGY_SCORE_COLS
from tillrank.plans.periods_sql import PERIODS

_MAX_SCORE_COLUMNS = ", ".join(
    f"coalesce(max(score) FILTER (strategy = '{strategy}'), 0) AS {name}"
    for strategy, name in STRATEGY_SCORE_COLS.items()
)

MERGED_CANDIDATES = f"""
SELECT customer_id, article_id, {_MAX_SCORE_COLUMNS},
    (count(DISTINCT strategy) FILTER (score > 0))::INT AS n_strategies
FROM nominations GROUP BY customer_id, article_id
"""

STRATEGY_OVERLAP = f"""
SELECT n_strategies, count(*) AS n_candidates, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM ({MERGED_CANDIDATES}) GROUP BY n_strategies
"""

POOL_RECALL = f"""
WITH {PERIODS},
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY n_strategies DESC, article_id) AS place
    FROM ({MERGED_CANDIDATES})
),
recalls AS (
    SELECT customer_id, k, count(*) FILTER (place <= k) / count(*) AS recall
    FROM (SELECT *, unnest([12, 50, 100]) AS k FROM truth)
    LEFT JOIN placed USING (customer_id, article_id) GROUP BY customer_id, k
)
SELECT k, count(recall) AS n_customers, coalesce(avg(recall), 0) AS mean_recall
FROM (SELECT unnest([12, 50, 100]) AS k) LEFT JOIN recalls USING (k) GROUP BY k
"""

CANDIDATE_COVERAGE = f"""
WITH {PERIODS}, pool AS (SELECT DISTINCT customer_id, article_id FROM nominations)
SELECT customer_id, count(truth.article_id) AS purchased_count,
    count(pool.article_id) AS candidates_count,
    count(*) FILTER (truth.article_id = pool.article_id) AS items_in_candidates,
    items_in_candidates / purchased_count AS coverage
FROM truth FULL JOIN pool USING (customer_id, article_id)
GROUP BY customer_id HAVING purchased_count > 0
"""
