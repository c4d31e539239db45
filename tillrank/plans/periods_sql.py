"""Shared CTEs that split the purchase log into training and validation periods."""

PERIODS = """
complete AS (
    SELECT *, max(t_dat) OVER () - t_dat AS age_days FROM purchases
    WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
),
windowed AS (SELECT *, ((168 - age_days) // 7)::INT AS week FROM complete WHERE age_days <= 168),
training AS (
    SELECT *, (max(t_dat) OVER () - t_dat)::INT AS days_ago FROM windowed WHERE age_days > 7
),
validation AS (SELECT * FROM windowed WHERE age_days <= 7),
truth AS (SELECT DISTINCT customer_id, article_id FROM validation),
held AS (
    SELECT customer_id, article_id, count(*) AS units, min(days_ago) AS days_ago
    FROM training GROUP BY ALL
)"""
