"""DuckDB reference queries for the ingestion jobs."""

from tillrank.plans.periods_sql import PERIODS

PARSED_FEED = """
fields AS (
    SELECT file_name, line_no, written_at,
        [trim(part, ' ' || chr(9) || chr(13)) FOR part IN string_split(line, ',')] AS f
    FROM (SELECT DISTINCT * FROM purchase_feed) WHERE line_no <> 1 AND line <> ''
),
judged AS (
    SELECT *, CASE
        WHEN len(f) <> 5 THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR f[1] LIKE '0000%' OR try_cast(f[1] AS DATE) IS NULL THEN 'bad_date'
        WHEN f[2] = '' THEN 'bad_customer'
        WHEN NOT regexp_full_match(f[3], '[0-9]{1,18}') THEN 'bad_article'
        WHEN NOT regexp_full_match(f[5], '[0-9]{1,2}') THEN 'bad_channel'
        ELSE 'ok' END AS status
    FROM fields
),
accepted AS (
    SELECT file_name, line_no, written_at, try_cast(f[1] AS DATE) AS t_dat, f[2] AS customer_id,
        try_cast(f[3] AS BIGINT) AS article_id,
        if(regexp_full_match(f[4], '-?[0-9]+([.][0-9]+)?'), try_cast(f[4] AS DOUBLE), NULL)
            AS price,
        try_cast(f[5] AS INT) AS sales_channel_id
    FROM judged WHERE status = 'ok'
)"""

LINE_STATUSES = f"""
WITH {PARSED_FEED}
SELECT file_name, line_no, status, t_dat, customer_id, article_id, price, sales_channel_id
FROM judged LEFT JOIN accepted USING (file_name, line_no)
"""

MERGED_HISTORY = f"""
WITH {PERIODS}, {PARSED_FEED},
history AS (
    SELECT customer_id, article_id, count(*) AS units, min(t_dat) AS first_date,
        max(t_dat) AS last_date
    FROM (FROM complete UNION ALL BY NAME FROM accepted) GROUP BY ALL
)
SELECT *, exp(-0.05 * (max(last_date) OVER () - last_date)) AS repurchase_score FROM history
"""
