"""DuckDB reference queries for the evaluation jobs."""

from tillrank.plans.periods_sql import PERIODS

ALIGNED_SCORES = """
slots AS (
    SELECT *, unnest((SELECT list(DISTINCT model) FROM model_scores)) AS model
    FROM (SELECT DISTINCT * FROM eval_pairs)
),
scores AS (
    SELECT model, customer_id, article_id, label,
        coalesce(max(pred_score) FILTER (NOT isnan(pred_score)), 0) AS score
    FROM slots LEFT JOIN model_scores USING (model, customer_id, article_id) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER list AS place, sum(label) OVER list AS hits_so_far FROM scores
    WINDOW list AS (PARTITION BY model, customer_id ORDER BY score DESC, article_id)
)"""

MODEL_METRICS = f"""
WITH {ALIGNED_SCORES},
cut AS (
    SELECT *, sum(label) OVER (PARTITION BY model, customer_id) AS p, unnest([1, 3, 5, 10, 12]) AS k
    FROM ranked
),
lists AS (
    SELECT model, k, customer_id, p, count(*) AS shown, sum(label) AS hits,
        sum(label * hits_so_far / place) AS precisions, sum(label / log2(place + 1)) AS gain,
        sum(1 / log2(place + 1)) FILTER (place <= p) AS ideal
    FROM cut WHERE place <= k GROUP BY model, k, customer_id, p
)
SELECT model, k, coalesce(avg(precisions / p) FILTER (hits > 0), 0) AS map_at_k,
    avg(hits / shown) AS precision_at_k, coalesce(avg(hits / p) FILTER (p > 0), 0) AS recall_at_k,
    coalesce(avg(gain / ideal), 0) AS ndcg_at_k
FROM lists GROUP BY model, k
"""

MAP_VARIANTS = f"""
WITH {ALIGNED_SCORES},
lists AS (
    SELECT model, customer_id, sum(label) AS p, sum(label) FILTER (place <= 12) AS h,
        sum(label * hits_so_far / place) FILTER (place <= 12) AS s
    FROM ranked GROUP BY model, customer_id
)
SELECT model, count(*) FILTER (p > 0) AS n_with_positive, count(*) FILTER (h > 0) AS n_with_hit,
    coalesce(avg(s / least(p, 12)) FILTER (h > 0), 0) AS map_min_k,
    coalesce(avg(s / greatest(h, 1)) FILTER (p > 0), 0) AS map_hits,
    coalesce(avg(s / p) FILTER (h > 0), 0) AS map_truth,
    coalesce(avg(s / h) FILTER (h > 0), 0) AS map_hits_skip
FROM lists GROUP BY model
"""

METRICS_AGAINST_PURCHASES = f"""
WITH {PERIODS}, {ALIGNED_SCORES},
hits AS (
    SELECT model, customer_id,
        row_number() OVER (PARTITION BY model, customer_id ORDER BY place) / place AS share
    FROM ranked SEMI JOIN truth USING (customer_id, article_id) WHERE place <= 12
),
buyers AS (
    SELECT customer_id, count(DISTINCT article_id) FILTER (age_days <= 7) AS bought,
        if(count(*) FILTER (age_days > 7) > 1, 'regular', 'cold_start') AS segment
    FROM windowed GROUP BY customer_id HAVING bought > 0
),
lists AS (
    SELECT model, segment, coalesce(sum(share), 0) / least(bought, 12) AS ap,
        count(share) / bought AS recall
    FROM (SELECT DISTINCT model, customer_id FROM scores) JOIN buyers USING (customer_id)
    LEFT JOIN hits USING (model, customer_id) GROUP BY model, customer_id, segment, bought
)
SELECT model, segment, count(*) AS n_customers, avg(ap) AS map_at_12, avg(recall) AS recall_at_12
FROM lists GROUP BY model, segment
"""
