import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql
from tillrank.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.nearest_embeddings: ("embeddings", queries_sql.NEAREST_EMBEDDINGS),
    queries.archived_pages: ("pages", queries_sql.ARCHIVED_PAGES),
    queries.near_duplicates: ("documents", queries_sql.NEAR_DUPLICATES),
    queries.url_verdicts: ("pages", queries_sql.URL_VERDICTS),
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, shop, job):
    table_name, sql = SQL_BY_QUERY[job]
    expected = run_sql(
        shop, sql, **{table_name: pq.read_table(f"{shop}/{table_name}.parquet")}
    )
    assert_same_rows(job(spark, shop).toArrow(), expected)
