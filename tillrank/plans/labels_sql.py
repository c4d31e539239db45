"""DuckDB reference queries for the labelling jobs."""

from tillrank.plans.periods_sql import PERIODS

SUBSETS = """
subsets AS (SELECT 'train' AS subset, * FROM train_pairs UNION SELECT 'eval', * FROM eval_pairs)"""

LABELLED_CANDIDATES = f"""
WITH {PERIODS}
SELECT customer_id, article_id, (units IS NOT NULL)::INT AS train_label,
    (truth.article_id IS NOT NULL)::INT AS val_label,
    if(came_back, 'validation', 'training_only') AS user_type,
    if(came_back, val_label, train_label) AS label
FROM (SELECT DISTINCT customer_id, article_id FROM nominations)
LEFT JOIN held USING (customer_id, article_id) LEFT JOIN truth USING (customer_id, article_id)
LEFT JOIN (SELECT DISTINCT customer_id, true AS came_back FROM validation) USING (customer_id)
"""

LABELLED_SET_SUMMARY = f"""
WITH {SUBSETS}
SELECT subset, count(*) AS n_pairs, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT article_id) AS n_articles, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative, n_positive / n_pairs AS positive_ratio,
    n_pairs / n_customers AS pairs_per_customer, n_positive / n_customers AS positives_per_customer,
    if(n_positive = 0, 1.35, 0.9 * n_negative / n_positive) AS positive_weight
FROM subsets GROUP BY subset
"""

LABEL_RATES = f"""
WITH {SUBSETS}
SELECT subset, entity, entity_id, count(*) AS n_pairs, sum(label)::BIGINT AS n_positive,
    avg(label) AS positive_ratio
FROM (
    SELECT subset, label, unnest(['customer', 'article']) AS entity,
        unnest([customer_id, article_id::TEXT]) AS entity_id
    FROM subsets
) GROUP BY ALL
"""
