"""DuckDB reference queries for the ensemble jobs."""

from tillrank.plans.evaluation_sql import ALIGNED_SCORES

RESCALED_SCORES = f"""{ALIGNED_SCORES},
rescaled AS (
    SELECT * REPLACE (coalesce(
        (score - min(score) OVER m) / nullif(max(score) OVER m - min(score) OVER m, 0),
        score) AS score)
    FROM scores WINDOW m AS (PARTITION BY model)
)"""


def _map_by_model_sql(table: str) -> str:
    return f"""
    SELECT model, coalesce(avg(ap) FILTER (p > 0), 0) AS quality FROM (
        SELECT model, sum(label) AS p,
            coalesce(avg(hits_so_far / place) FILTER (label = 1 AND place <= 12), 0) AS ap
        FROM (
            SELECT *, row_number() OVER list AS place, sum(label) OVER list AS hits_so_far
            FROM {table} WINDOW list AS (
                PARTITION BY model, customer_id ORDER BY round(score, 9) DESC, article_id)
        ) GROUP BY model, customer_id
    ) GROUP BY model"""


BLENDED_SCORES = f"""
WITH {RESCALED_SCORES}
SELECT customer_id, article_id, avg(score) AS equal_score,
    sum(score * if(model IN ('pairwise_ranker', 'neural_tower'), 0.3, 0.2)) AS preset_score,
    coalesce(sum(score * quality) / nullif(sum(quality), 0), avg(score)) AS performance_score,
    first(score ORDER BY round(quality, 9) DESC, model) AS best_only_score
FROM rescaled JOIN ({_map_by_model_sql("scores")}) USING (model) GROUP BY customer_id, article_id
"""

FUSED_RANKS = f"""
WITH {ALIGNED_SCORES}
SELECT customer_id, article_id, 1 / (sum(place - 1) + 1) AS borda_score,
    sum(1 / place) AS reciprocal_score
FROM ranked GROUP BY customer_id, article_id
"""

_ENSEMBLE_NAMES = (
    "['equal', 'preset', 'performance', 'best_only', 'borda', 'reciprocal']"
)

ENSEMBLE_COMPARISON = f"""
WITH {ALIGNED_SCORES},
combined AS (
    SELECT customer_id, article_id, label,
        unnest({_ENSEMBLE_NAMES}) AS model,
        unnest([
            equal_score, preset_score, performance_score, best_only_score,
            borda_score, reciprocal_score
        ]) AS score
    FROM (SELECT DISTINCT * FROM eval_pairs)
    JOIN ({BLENDED_SCORES}) USING (customer_id, article_id)
    JOIN ({FUSED_RANKS}) USING (customer_id, article_id)
),
singles AS ({_map_by_model_sql("scores")}),
methods AS (
    SELECT *, 'model' AS kind FROM singles
    UNION ALL SELECT model, coalesce(quality, 0), 'ensemble'
    FROM (SELECT unnest({_ENSEMBLE_NAMES}) AS model)
    LEFT JOIN ({_map_by_model_sql("combined")}) USING (model)
)
SELECT model AS method, kind, quality AS map_at_12,
    100 * (quality / (SELECT nullif(max(quality), 0) FROM singles) - 1) AS improvement_pct,
    row_number() OVER (PARTITION BY kind ORDER BY round(quality, 9) DESC, model) = 1 AS is_best
FROM methods
"""

RECOMMENDATIONS = f"""
WITH {RESCALED_SCORES},
blended AS (
    SELECT customer_id, article_id,
        coalesce(avg(score) FILTER (model <> 'listwise_ranker'), avg(score)) AS score
    FROM rescaled GROUP BY customer_id, article_id
)
SELECT customer_id,
    array_to_string(list(article_id ORDER BY round(score, 9) DESC, article_id)[:12], ' ')
        AS prediction,
    least(count(*), 12)::INT AS n_articles
FROM blended GROUP BY customer_id
"""
