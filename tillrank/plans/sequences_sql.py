"""DuckDB reference queries for the sequence jobs."""

from tillrank.plans.periods_sql import PERIODS

ARTICLE_VOCABULARY = f"""
WITH {PERIODS}
SELECT article_id, (row_number() OVER (ORDER BY article_id) + 2)::INT AS token
FROM windowed GROUP BY article_id
"""

_LATEST_TOKENS = f"""
WITH {PERIODS}
SELECT customer_id, count(*) AS n_purchases,
    list_reverse(list(token ORDER BY t_dat DESC, article_id DESC)[:100]) AS tokens
FROM training JOIN ({ARTICLE_VOCABULARY}) USING (article_id) GROUP BY customer_id
"""

PURCHASE_SEQUENCES = f"""
SELECT *, customer_id IN (SELECT customer_id FROM nominations) AS has_candidates
FROM ({_LATEST_TOKENS}) WHERE n_purchases >= 5
"""

SCORING_CONTEXTS = f"""
SELECT customer_id,
    list_reverse(list_resize(list_reverse(if(n_purchases >= 5, tokens, [])), 100, 0)) AS context,
    list_append(context[:99], (n_purchases >= 5)::INT) AS masked_context
FROM ({_LATEST_TOKENS}) SEMI JOIN eval_pairs USING (customer_id)
"""
