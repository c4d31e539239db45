"""DuckDB reference queries for the text, category, photo and embedding jobs."""

from tillrank.operators.encoding import ENCODED_CATEGORIES
from tillrank.operators.text import TEXT_COLUMNS, TOKEN
from tillrank.plans.periods_sql import PERIODS

_WHITE_SPACE = r"[\p{Z}\t-\r\x{85}]+"

ARTICLE_CORPUS = f"""
WITH trimmed AS (
    SELECT article_id, [
        regexp_replace(part, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g')
        FOR part IN [{", ".join(TEXT_COLUMNS)}]
    ] AS parts
    FROM articles
)
SELECT article_id,
    coalesce(lower(array_to_string([part FOR part IN parts IF part <> ''], ' ')), '') AS corpus_text
FROM trimmed
"""

ARTICLE_TFIDF = f"""
WITH texts AS (SELECT *, count(*) OVER () AS n FROM ({ARTICLE_CORPUS}) WHERE corpus_text <> ''),
tokens AS (
    SELECT article_id, n, unnest(found) AS word, generate_subscripts(found, 1) AS i
    FROM (SELECT *, regexp_extract_all(corpus_text, '{TOKEN}') AS found FROM texts)
),
words AS (
    SELECT *, lead(word) OVER (PARTITION BY article_id ORDER BY i) AS next_word
    FROM tokens ANTI JOIN stop_words USING (word)
),
counts AS (
    SELECT article_id, n, term, count(*) AS tf
    FROM (SELECT *, unnest([word, word || ' ' || next_word]) AS term FROM words)
    WHERE term IS NOT NULL GROUP BY ALL
),
vocabulary AS (
    SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf FROM counts GROUP BY term, n
    HAVING count(*) BETWEEN 5 AND n / 2 ORDER BY sum(tf) DESC, term LIMIT 100
)
SELECT article_id, term, tf::INT AS tf,
    tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY article_id)) AS weight
FROM counts JOIN vocabulary USING (term)
"""

_FREQUENCY_COLUMNS = ", ".join(
    f"nullif(count({name}) OVER (PARTITION BY {name}), 0) AS {name}_count, "
    f"{name}_count / count({name}) OVER () AS {name}_frequency"
    for name in ENCODED_CATEGORIES
)

CATEGORY_FREQUENCIES = f"SELECT article_id, {_FREQUENCY_COLUMNS} FROM articles"

VECTOR_PROFILES = f"""
WITH {PERIODS},
means AS (
    SELECT customer_id, i, count(*) AS n_purchases, avg(x) AS x FROM (
        SELECT customer_id, generate_subscripts(embedding, 1) AS i, unnest(embedding)::DOUBLE AS x
        FROM training JOIN article_vectors USING (article_id)
    ) GROUP BY ALL
)
SELECT customer_id, n_purchases, list(x ORDER BY i) AS profile FROM means GROUP BY ALL
"""

SEMANTIC_DIVERSITY = f"""
WITH {PERIODS},
units AS MATERIALIZED (
    SELECT customer_id, row_number() OVER () AS unit, embedding::DOUBLE[] AS v,
        sqrt(list_dot_product(v, v)) AS size
    FROM training LEFT JOIN article_vectors USING (article_id)
),
cosines AS (
    SELECT customer_id,
        if(a.size * b.size = 0, 0, list_dot_product(a.v, b.v) / a.size / b.size) AS c
    FROM units a JOIN units b USING (customer_id) WHERE a.unit < b.unit
)
SELECT customer_id, n_vectors, coalesce(1 - avg(c), 0) AS semantic_diversity,
    coalesce(max(c) - min(c), 0) AS semantic_range
FROM (SELECT customer_id, count(v) AS n_vectors FROM units GROUP BY ALL)
LEFT JOIN cosines USING (customer_id) GROUP BY customer_id, n_vectors
"""

SEMANTIC_FEATURES = f"""
SELECT customer_id, article_id,
    coalesce(list_dot_product(profile, embedding::DOUBLE[]), 0) AS user_item_similarity,
    coalesce(semantic_diversity, 0) AS semantic_diversity,
    coalesce(semantic_range, 0) AS semantic_range, codes.* EXCLUDE (article_id)
FROM (SELECT DISTINCT customer_id, article_id FROM nominations)
LEFT JOIN ({VECTOR_PROFILES}) USING (customer_id) LEFT JOIN article_vectors USING (article_id)
LEFT JOIN ({SEMANTIC_DIVERSITY}) USING (customer_id)
LEFT JOIN ({CATEGORY_FREQUENCIES}) codes USING (article_id)
"""

PHOTO_PATHS = """
WITH names AS (
    SELECT article_id, unnest([1, 2, 3]) AS pattern_no,
        unnest([p[:3] || '/' || p, p, article_id::TEXT]) || '.jpg' AS path
    FROM (SELECT article_id, printf('%010d', article_id) AS p FROM articles)
),
found AS (FROM names SEMI JOIN article_photos USING (path))
SELECT article_id, arg_min(path, pattern_no) AS path, min(pattern_no) AS pattern_no
FROM articles LEFT JOIN found USING (article_id) GROUP BY article_id
"""

CANDIDATE_IMAGE_VECTORS = """
WITH pairs AS (
    FROM (SELECT DISTINCT customer_id, article_id FROM nominations)
    LEFT JOIN article_vectors USING (article_id)
),
means AS (
    SELECT i, coalesce(avg(x), 0) AS x
    FROM (SELECT unnest(range(64)) AS i, unnest(embedding)::DOUBLE AS x FROM pairs) GROUP BY i
)
SELECT customer_id, article_id, embedding IS NULL AS imputed,
    coalesce(embedding::DOUBLE[], (SELECT list(x ORDER BY i) FROM means)) AS embedding
FROM pairs
"""
