"""Similarity search minimises shuffles of vectors and long customer IDs."""

import re

import pyarrow as pa
import pytest
from tillrank.operators.skew import split_hot_keys

HOLDINGS_SCHEMA = "customer_id string, article_id bigint, units bigint"
EMBEDDINGS_SCHEMA = "article_id bigint, embedding array<float>"


def test_split_hot_keys_colocates_only_regular_keys_and_preserves_all_rows(spark):
    key_expr = (
        "CASE WHEN id < 40 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 5) END AS key"
    )
    regular_df, hot_df = split_hot_keys(
        spark.range(60, numPartitions=6).selectExpr("id", key_expr), "key", 10
    )
    assert sorted(row.id for row in hot_df.collect()) == [*range(40)]
    assert sorted(row.id for row in regular_df.collect()) == [*range(40, 60)]
    assert len(set(regular_df.selectExpr("key", "spark_partition_id()").collect())) == 5
