"""DuckDB reference queries for the recall jobs, using brute-force pairwise comparison."""

from tillrank.plans.periods_sql import PERIODS

REPURCHASE_CANDIDATES = f"""
WITH {PERIODS}
SELECT customer_id, article_id, exp(-0.05 * days_ago) AS repurchase_score FROM held
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY days_ago, article_id) <= 25
"""

ARTICLE_POPULARITY = f"""
WITH {PERIODS},
totals AS (
    SELECT article_id, sum(exp(-0.1 * days_ago)) AS weighted_purchases,
        count(DISTINCT customer_id) AS unique_buyers,
        0.7 * weighted_purchases + 0.3 * unique_buyers AS appeal
    FROM training WHERE days_ago <= 14 GROUP BY article_id
)
SELECT * EXCLUDE (appeal), appeal / max(appeal) OVER () AS popularity_score FROM totals
"""

POPULAR_CANDIDATES = f"""
WITH {PERIODS},
placed AS (
    SELECT *, row_number() OVER (ORDER BY round(popularity_score, 9) DESC, article_id) - 1 AS place
    FROM ({ARTICLE_POPULARITY})
),
offers AS (
    SELECT article_id, popularity_score * (1 - 0.01 * place) AS popularity_score
    FROM placed WHERE place < 25
)
SELECT customer_id, unnest((SELECT list(offers) FROM offers), recursive := true)
FROM (SELECT DISTINCT customer_id FROM training)
"""

COPURCHASE_NEIGHBOURS = f"""
WITH {PERIODS},
counts AS (
    SELECT a.article_id, b.article_id AS neighbour_id, count(*) AS pair_count
    FROM training a JOIN training b USING (customer_id, t_dat)
    WHERE a.article_id <> b.article_id GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, pair_count / max(pair_count) OVER (PARTITION BY article_id) AS score FROM counts
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY pair_count DESC, neighbour_id) <= 30
"""

JACCARD_NEIGHBOURS = f"""
WITH {PERIODS},
lines AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS baskets
    FROM (SELECT DISTINCT customer_id, t_dat, article_id FROM training)
),
counts AS (
    SELECT a.article_id, b.article_id AS neighbour_id, count(*) AS shared_baskets,
        count(*) / (min(a.baskets + b.baskets) - count(*)) AS jaccard
    FROM lines a JOIN lines b USING (customer_id, t_dat)
    WHERE a.article_id <> b.article_id GROUP BY ALL HAVING count(*) >= 3
)
SELECT * FROM counts
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY jaccard DESC, neighbour_id) <= 30
"""

COPURCHASE_CANDIDATES = f"""
WITH {PERIODS},
seeds AS (
    FROM held
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY days_ago, article_id) <= 10
),
scored AS (
    SELECT customer_id, neighbour_id AS article_id, sum(score) AS copurchase_score
    FROM seeds JOIN ({COPURCHASE_NEIGHBOURS}) USING (article_id) GROUP BY customer_id, neighbour_id
)
SELECT * FROM scored ANTI JOIN seeds USING (customer_id, article_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY round(copurchase_score, 9) DESC, article_id) <= 15
"""

SIMILAR_RECENT_BUYERS = f"""
WITH {PERIODS},
recent AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size FROM held WHERE days_ago <= 28
),
shared AS (
    SELECT a.customer_id, b.customer_id AS neighbour_id, count(*) AS n_common,
        count(*) / sqrt(min(a.size * b.size)) AS similarity
    FROM recent a JOIN recent b USING (article_id) WHERE a.customer_id <> b.customer_id GROUP BY ALL
)
SELECT * FROM shared WHERE round(similarity, 9) >= 0.01
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY round(similarity, 9) DESC, neighbour_id) <= 20
"""

RECENT_BUYER_SIMILARITIES = (
    f"SELECT * EXCLUDE (n_common) FROM ({SIMILAR_RECENT_BUYERS})"
)

SIMILAR_CUSTOMERS = f"""
WITH {PERIODS}
SELECT * FROM ({SIMILAR_RECENT_BUYERS}) SEMI JOIN validation USING (customer_id)
"""

NEIGHBOUR_CANDIDATES = f"""
WITH {PERIODS},
scored AS (
    SELECT n.customer_id, article_id, sum(similarity) AS userknn_score
    FROM ({SIMILAR_CUSTOMERS}) n JOIN held ON held.customer_id = neighbour_id GROUP BY ALL
)
SELECT * FROM scored ANTI JOIN held USING (customer_id, article_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY round(userknn_score, 9) DESC, article_id) <= 15
"""

CUSTOMER_TOP_CATEGORIES = f"""
WITH {PERIODS}
SELECT customer_id, product_type_no, count(*) AS n_purchases, row_number() OVER (
    PARTITION BY customer_id ORDER BY count(*) DESC, product_type_no)::INT AS place
FROM training JOIN articles USING (article_id) WHERE product_type_no IS NOT NULL
GROUP BY customer_id, product_type_no QUALIFY place <= 3
"""

CATEGORY_BESTSELLERS = f"""
WITH {PERIODS}
SELECT product_type_no, article_id, count(*) AS n_purchases, row_number() OVER (
    PARTITION BY product_type_no ORDER BY count(*) DESC, article_id)::INT AS place
FROM training JOIN articles USING (article_id) WHERE product_type_no IS NOT NULL AND days_ago <= 14
GROUP BY product_type_no, article_id QUALIFY place <= 10
"""

CATEGORY_CANDIDATES = f"""
WITH {PERIODS}, favourites AS ({CUSTOMER_TOP_CATEGORIES}), leaders AS ({CATEGORY_BESTSELLERS})
SELECT customer_id, article_id, 1 / leaders.place AS category_score
FROM favourites JOIN leaders USING (product_type_no) ANTI JOIN held USING (customer_id, article_id)
"""

CLOSEST_VECTORS = f"""
WITH {PERIODS},
elements AS (
    SELECT article_id, unnest(range(64)) AS i, unnest(embedding)::DOUBLE AS x
    FROM article_vectors WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0
),
profiles AS (
    SELECT customer_id, i, avg(x) AS p FROM training JOIN elements USING (article_id) GROUP BY ALL
),
scored AS (
    SELECT customer_id, article_id,
        coalesce(sum(p * x) / nullif(sqrt(sum(p * p) * sum(x * x)), 0), 0) AS similarity
    FROM profiles JOIN elements USING (i) GROUP BY ALL
)
SELECT * FROM scored ANTI JOIN held USING (customer_id, article_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY round(similarity, 9) DESC, article_id) <= 15
"""
