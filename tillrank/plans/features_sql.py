"""DuckDB reference queries for the feature jobs."""

from tillrank.operators.features import (
    ARTICLE_CODE_COLS,
    RANKED_SCORE_COLS,
    feature_names,
)
from tillrank.plans.candidates_sql import MERGED_CANDIDATES
from tillrank.plans.labels_sql import SUBSETS
from tillrank.plans.periods_sql import PERIODS
from tillrank.plans.recall_sql import ARTICLE_POPULARITY, CUSTOMER_TOP_CATEGORIES

_TREND_EXPR = """(count(*) FILTER (days_ago <= 15) - count(*) FILTER (days_ago BETWEEN 16 AND 30))
    / (count(*) FILTER (days_ago BETWEEN 16 AND 30) + 1)"""


def _coalesce_with_mode(column: str, table: str) -> str:
    return f"""coalesce({column}, (
        SELECT {column} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, {column} LIMIT 1), 0)"""


CUSTOMER_FEATURES = f"""
WITH {PERIODS}
SELECT customer_id, count(*) AS n_purchases, avg(price) AS user_avg_price,
    stddev_samp(price) AS user_std_price,
    min(price) AS user_min_price, max(price) AS user_max_price,
    max(days_ago) AS days_since_first_purchase, min(days_ago) AS days_since_last_purchase,
    count(*) / (max(days_ago) + 1) AS purchase_frequency,
    count(*) FILTER (days_ago <= 7) AS n_purchases_last_week,
    coalesce(avg(price) FILTER (days_ago <= 7), 0) AS avg_price_last_week,
    (min(days_ago) <= 7)::INT AS is_active_last_week,
    count(DISTINCT article_id) AS n_unique_articles,
    count(DISTINCT product_type_no) AS n_unique_categories,
    n_unique_articles / count(*) AS exploration_rate,
    coalesce(min(s.age)::DOUBLE, median(min(s.age)::DOUBLE) OVER ()) AS age,
    coalesce(min(s.fn), 0)::DOUBLE AS fn, coalesce(min(s.active), 0)::DOUBLE AS active,
    {_TREND_EXPR} AS purchase_trend
FROM training LEFT JOIN articles USING (article_id) LEFT JOIN shoppers s USING (customer_id)
GROUP BY customer_id
"""

ARTICLE_FEATURES = f"""
WITH {PERIODS},
sales AS (
    SELECT article_id, count(*) AS total_sales, count(DISTINCT customer_id) AS n_unique_buyers,
        avg(price) AS item_avg_price, stddev_samp(price) AS item_std_price,
        max(days_ago) AS days_since_first_sale, min(days_ago) AS days_since_last_sale,
        count(*) / (max(days_ago) + 1) AS sales_frequency,
        count(*) FILTER (days_ago <= 7) AS sales_last_week,
        count(DISTINCT customer_id) FILTER (days_ago <= 7) AS buyers_last_week,
        {_TREND_EXPR} AS sales_trend
    FROM training GROUP BY article_id
)
SELECT sales.*, coalesce(popularity_score, 0) AS item_popularity_score, {", ".join(ARTICLE_CODE_COLS)}
FROM sales LEFT JOIN ({ARTICLE_POPULARITY}) USING (article_id) LEFT JOIN articles USING (article_id)
"""

PAIR_HISTORY_FEATURES = f"""
WITH {PERIODS},
bought AS (
    SELECT customer_id, article_id, min(place) AS place, min(days_ago) AS days_ago FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id ORDER BY t_dat DESC, article_id) - 1 AS place
        FROM training
    ) GROUP BY ALL
),
buyers AS (SELECT customer_id, avg(price) AS u, stddev_samp(price) AS s FROM training GROUP BY ALL),
favourites AS (
    SELECT customer_id, product_type_no AS favourite
    FROM ({CUSTOMER_TOP_CATEGORIES}) WHERE place = 1
),
sold AS (
    SELECT article_id, product_type_no, avg(price) AS a
    FROM training LEFT JOIN articles USING (article_id) GROUP BY ALL
)
SELECT customer_id, article_id, (place IS NOT NULL)::INT AS has_purchased_item,
    least(coalesce(place, 365), 365)::INT AS purchase_position,
    coalesce(days_ago, 365) AS days_since_item_purchase,
    if(product_type_no = favourite, 1, 0) AS category_match,
    coalesce((a - u) / (s + 0.01), 0) AS price_vs_user_avg,
    if(u - a > 1e-9, 1, 0) AS is_cheaper_than_usual
FROM (SELECT DISTINCT customer_id, article_id FROM nominations)
LEFT JOIN bought USING (customer_id, article_id) LEFT JOIN buyers USING (customer_id)
LEFT JOIN favourites USING (customer_id) LEFT JOIN sold USING (article_id)
"""

_SCORE_RANK_COLUMNS = ", ".join(
    f"dense_rank() OVER (PARTITION BY customer_id ORDER BY {score} DESC)::INT AS {score}_rank"
    for score in RANKED_SCORE_COLS
)

PAIR_RANK_FEATURES = f"""
SELECT customer_id, article_id,
    coalesce(copurchase_score / nullif(
        max(copurchase_score) OVER (PARTITION BY customer_id) + 0.001, 0), 0
    ) AS copurchase_score_normalized,
    (copurchase_score > 0)::INT AS has_copurchase_signal, {_SCORE_RANK_COLUMNS},
    dense_rank() OVER (PARTITION BY customer_id ORDER BY n_strategies DESC)::INT AS overall_rank
FROM ({MERGED_CANDIDATES})
"""

_IMPUTED_FEATURE_COLUMNS = ", ".join(
    f"{_coalesce_with_mode(name, 'joined') if name in ARTICLE_CODE_COLS else f'coalesce({name}, 0)'} AS {name}"
    for name in feature_names()
)

FEATURE_MATRIX = f"""
WITH joined AS MATERIALIZED (
    FROM ({MERGED_CANDIDATES})
    JOIN ({PAIR_HISTORY_FEATURES}) USING (customer_id, article_id)
    JOIN ({PAIR_RANK_FEATURES}) USING (customer_id, article_id)
    LEFT JOIN ({CUSTOMER_FEATURES}) USING (customer_id)
    LEFT JOIN ({ARTICLE_FEATURES}) USING (article_id)
)
SELECT customer_id, article_id, {_IMPUTED_FEATURE_COLUMNS} FROM joined
"""

_PROFILED_FEATURES = feature_names("customer", "article")

FEATURE_STATISTICS = f"""
WITH cells AS (
    SELECT label, unnest({_PROFILED_FEATURES}) AS feature,
        coalesce(unnest([{", ".join(_PROFILED_FEATURES)}]), 0) AS x
    FROM (SELECT DISTINCT * FROM train_pairs)
    LEFT JOIN ({CUSTOMER_FEATURES}) USING (customer_id)
    LEFT JOIN ({ARTICLE_FEATURES}) USING (article_id)
)
SELECT feature, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    var_samp(x) AS variance,
    if(min(x) < max(x) AND min(label) < max(label), abs(corr(x, label)), NULL) AS abs_correlation
FROM cells GROUP BY feature
"""

_CODE_INDEX_COLUMNS = ", ".join(
    f"(dense_rank() OVER (ORDER BY {_coalesce_with_mode(column, 'voters')}) - 1)::INT AS {column}_idx"
    for column in ARTICLE_CODE_COLS
)

IMPUTED_AND_ENCODED = f"""
WITH {SUBSETS},
joined AS (
    FROM subsets LEFT JOIN shoppers USING (customer_id) LEFT JOIN articles USING (article_id)
),
voters AS (FROM joined WHERE subset = 'train')
SELECT subset, customer_id, article_id,
    coalesce(age::DOUBLE, (SELECT median(age::DOUBLE) FROM voters), 0) AS age, {_CODE_INDEX_COLUMNS}
FROM joined
"""

STANDARDISED_FEATURES = f"""
WITH {SUBSETS},
cells AS (
    SELECT subset, customer_id, article_id, unnest(range(67)) AS i,
        coalesce(unnest(list_concat([age, fn, active], embedding))::DOUBLE, 0) AS x
    FROM subsets LEFT JOIN shoppers USING (customer_id) LEFT JOIN article_vectors USING (article_id)
),
scales AS (
    SELECT i, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE subset = 'train' GROUP BY i
),
scaled AS (
    SELECT *, coalesce((x - centre) / deviation, x) AS z FROM cells LEFT JOIN scales USING (i)
)
SELECT subset, customer_id, article_id, list(z ORDER BY i) FILTER (i < 3) AS user_values,
    list(z ORDER BY i) FILTER (i >= 3) AS image_values
FROM scaled GROUP BY subset, customer_id, article_id
"""
