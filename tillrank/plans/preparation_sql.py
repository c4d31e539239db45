"""DuckDB reference queries for the preparation jobs."""

from tillrank.plans.periods_sql import PERIODS

CUSTOMER_ACTIVITY = f"""
WITH {PERIODS}
SELECT customer_id, count(*) AS total_purchases, min(week) AS first_week, max(week) AS last_week,
    count(DISTINCT week)::INT AS active_weeks, last_week - first_week + 1 AS week_span,
    CASE WHEN count(*) <= 5 THEN 'low' WHEN count(*) <= 10 THEN 'medium'
        WHEN count(*) <= 20 THEN 'high' WHEN count(*) <= 50 THEN 'very_high'
        ELSE 'extreme' END AS activity_level
FROM windowed GROUP BY customer_id
"""

ACTIVITY_STRATA = f"""
WITH activity AS ({CUSTOMER_ACTIVITY})
SELECT activity_level, count(*) AS n_customers, count(*) / (SELECT count(*) FROM activity) AS share,
    count(*) FILTER (total_purchases = 1) AS n_cold_start, avg(total_purchases) AS mean_purchases,
    median(total_purchases) AS median_purchases, min(total_purchases) AS min_purchases,
    max(total_purchases) AS max_purchases, stddev_samp(total_purchases) AS std_purchases,
    avg(active_weeks) AS mean_active_weeks
FROM (FROM activity UNION ALL SELECT * REPLACE ('all' AS activity_level) FROM activity)
GROUP BY activity_level
"""

WEEKLY_ACTIVITY = f"""
WITH {PERIODS}
SELECT week, min(t_dat) AS first_date, max(t_dat) AS last_date, count(*) AS n_purchases,
    count(DISTINCT customer_id) AS n_customers
FROM training GROUP BY week
"""

ACTIVE_DATASET = f"""
WITH {PERIODS}
SELECT * EXCLUDE (age_days), if(age_days <= 7, 'val', 'train') AS period,
    ((91 - age_days) // 7)::INT AS week
FROM complete
WHERE age_days <= 91 AND customer_id IN (SELECT customer_id FROM complete WHERE age_days <= 29)
QUALIFY count(*) FILTER (age_days > 7) OVER (PARTITION BY article_id) >= 2
    OR min(age_days) OVER (PARTITION BY article_id) <= 7
"""

GROUND_TRUTH = f"""
WITH {PERIODS}
SELECT customer_id, article_id, count(*) AS units FROM validation GROUP BY customer_id, article_id
"""

PURCHASE_HISTORIES = f"""
WITH {PERIODS}
SELECT customer_id, list(DISTINCT article_id ORDER BY article_id) AS purchased_articles,
    list(article_id ORDER BY t_dat DESC, article_id) AS recent_articles
FROM training GROUP BY customer_id
"""

INTERACTION_MATRIX = f"""
WITH {PERIODS}
SELECT customer_id, article_id, dense_rank() OVER (ORDER BY customer_id) - 1 AS user_idx,
    dense_rank() OVER (ORDER BY article_id) - 1 AS item_idx, units,
    (days_ago <= 28)::INT AS is_recent
FROM held
"""
