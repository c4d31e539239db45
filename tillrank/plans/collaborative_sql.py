"""DuckDB reference queries for the neighbourhood scorers, using full similarity tables."""

from tillrank.plans.periods_sql import PERIODS


def _cosine_ctes(row_col: str, feature_col: str) -> str:
    return f"""
    pairs AS (SELECT DISTINCT * FROM eval_pairs),
    cells AS (SELECT *, units / sqrt(sum(units * units) OVER (PARTITION BY {row_col})) AS x FROM held),
    cosines AS (
        SELECT a.{row_col}, b.{row_col} AS other, sum(a.x * b.x) AS cosine
        FROM cells a JOIN cells b USING ({feature_col}) GROUP BY ALL
    ),
    neighbours AS (
        SELECT *,
            row_number() OVER (PARTITION BY {row_col} ORDER BY round(cosine, 9) DESC, other) AS place
        FROM cosines WHERE other <> {row_col}
    )"""


POPULARITY_SCORES = f"""
WITH {PERIODS}
SELECT customer_id, article_id, label, coalesce(sales, 0)::DOUBLE AS pred_score
FROM (SELECT DISTINCT * FROM eval_pairs)
LEFT JOIN (SELECT article_id, count(*) AS sales FROM training GROUP BY ALL) USING (article_id)
"""

CUSTOMER_NEIGHBOUR_SCORES = f"""
WITH {PERIODS}, {_cosine_ctes("customer_id", "article_id")}
SELECT p.*, coalesce(sum(units), 0)::DOUBLE AS sum_score,
    coalesce(sum(cosine * units) FILTER (place < 50) / (sum(cosine) FILTER (place < 50) + 1e-8), 0)
        AS weighted_score
FROM pairs p LEFT JOIN neighbours n ON n.customer_id = p.customer_id AND place <= 50
LEFT JOIN held h ON h.customer_id = other AND h.article_id = p.article_id GROUP BY ALL
"""

MEAN_SIMILARITY_SCORES = f"""
WITH {PERIODS}, {_cosine_ctes("article_id", "customer_id")}
SELECT p.*, avg(coalesce(cosine, 0)) AS pred_score
FROM pairs p LEFT JOIN held h ON h.customer_id = p.customer_id
LEFT JOIN cosines c ON c.article_id = p.article_id AND other = h.article_id GROUP BY ALL
"""

ARTICLE_NEIGHBOUR_SCORES = f"""
WITH {PERIODS}, {_cosine_ctes("article_id", "customer_id")}
SELECT p.*, coalesce(sum(cosine * units) / (sum(cosine) + 1e-8), 0) AS pred_score
FROM pairs p LEFT JOIN neighbours n ON n.article_id = p.article_id AND place < 50
LEFT JOIN held h ON h.customer_id = p.customer_id AND h.article_id = other GROUP BY ALL
"""
