"""DuckDB reference queries for the exploration jobs."""

from tillrank.plans.periods_sql import PERIODS

DATASET_OVERVIEW = f"""
WITH {PERIODS}
SELECT count(*) AS n_purchases, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT article_id) AS n_articles,
    n_purchases / nullif(n_customers, 0) AS purchases_per_customer,
    n_purchases / nullif(n_articles, 0) AS purchases_per_article,
    min(t_dat) AS first_date, max(t_dat) AS last_date,
    (SELECT count(*) FROM shoppers) AS n_listed_customers,
    (SELECT count(*) FROM articles) AS n_listed_articles
FROM complete
"""

PURCHASE_VOLUME = """
SELECT grain, bucket, count(*) AS n_purchases FROM (
    SELECT unnest(['day', 'iso_week']) AS grain,
        unnest([strftime(t_dat, '%Y-%m-%d'), printf('%02d', weekofyear(t_dat))]) AS bucket
    FROM purchases WHERE t_dat IS NOT NULL
) GROUP BY ALL
"""

CUSTOMER_BEHAVIOUR = f"""
WITH {PERIODS}
SELECT customer_id, count(*) AS total_purchases, count(DISTINCT article_id) AS unique_items,
    min(t_dat) AS first_purchase, max(t_dat) AS last_purchase,
    (last_purchase - first_purchase)::INT AS purchase_span_days,
    total_purchases / unique_items AS purchases_per_item
FROM complete GROUP BY customer_id
"""

PURCHASE_HISTOGRAMS = f"""
WITH {PERIODS}, behaviour AS ({CUSTOMER_BEHAVIOUR}),
measures AS (
    SELECT unnest(['customer_purchases', 'customer_articles', 'customer_span']) AS measure,
        unnest([total_purchases, unique_items, purchase_span_days]) AS v
    FROM behaviour
    UNION ALL SELECT 'article_purchases', count(*) FROM complete GROUP BY article_id
),
ranges AS (
    SELECT measure, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        greatest(max(v) - min(v), 1) AS span
    FROM measures GROUP BY measure
),
bins AS (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
SELECT b.measure, bin_no, low + span * bin_no / 50 AS lower_edge,
    low + span * (bin_no + 1) / 50 AS upper_edge, count(v) AS n
FROM bins b LEFT JOIN measures m ON m.measure = b.measure AND (v - low) * 50 >= span * bin_no
    AND (bin_no = 49 OR (v - low) * 50 < span * (bin_no + 1))
GROUP BY ALL
"""

TOP_PRODUCT_CATEGORIES = """
WITH names AS (
    SELECT unnest(['product_type', 'product_group']) AS dimension,
        unnest([product_type_name, product_group_name]) AS category_name
    FROM purchases JOIN articles USING (article_id)
)
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, category_name)::INT AS place,
    category_name, count(*) AS n_purchases
FROM names WHERE category_name IS NOT NULL GROUP BY dimension, category_name QUALIFY place <= 15
"""

QUALITY_CHECKS = f"""
WITH {PERIODS},
buyers AS (SELECT customer_id, count(*) AS n FROM validation GROUP BY ALL)
SELECT 'rows' AS check_name, count(*) AS n FROM purchases
UNION ALL SELECT 'null_date', count(*) FROM purchases WHERE t_dat IS NULL
UNION ALL SELECT 'null_customer', count(*) FROM purchases WHERE customer_id IS NULL
UNION ALL SELECT 'null_article', count(*) FROM purchases WHERE article_id IS NULL
UNION ALL SELECT 'null_price', count(*) FROM purchases WHERE price IS NULL
UNION ALL SELECT 'unknown_customer', count(customer_id)
    FROM purchases ANTI JOIN shoppers USING (customer_id)
UNION ALL SELECT 'unknown_article', count(article_id)
    FROM purchases ANTI JOIN articles USING (article_id)
UNION ALL SELECT 'train_rows', count(*) FROM training
UNION ALL SELECT 'val_rows', count(*) FROM validation
UNION ALL SELECT 'train_customers', count(DISTINCT customer_id) FROM training
UNION ALL SELECT 'val_customers', count(*) FROM buyers
UNION ALL SELECT 'val_only_customers', count(*) FROM buyers ANTI JOIN training USING (customer_id)
UNION ALL SELECT 'val_1', count(*) FROM buyers WHERE n = 1
UNION ALL SELECT 'val_2_to_5', count(*) FROM buyers WHERE n BETWEEN 2 AND 5
UNION ALL SELECT 'val_6_plus', count(*) FROM buyers WHERE n > 5
"""

EXACT_ARTICLE_BUYERS = f"""
WITH {PERIODS}
SELECT article_id, count(*) AS n_purchases, count(DISTINCT customer_id) AS buyers_all,
    count(DISTINCT customer_id) FILTER (age_days BETWEEN 8 AND 168) AS buyers_training,
    count(DISTINCT customer_id) FILTER (t_dat IN (SELECT t_dat FROM training WHERE days_ago <= 7))
        AS buyers_last_week
FROM complete GROUP BY article_id
"""
