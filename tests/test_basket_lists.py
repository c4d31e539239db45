"""Tests that typical baskets are expanded into pairs locally and only very large ones are tiled."""

from datetime import date

import numpy as np
import pytest

from tests.support import recorded_plans
from tillrank.operators import recall
from tillrank.operators.similarity import TilingConfig, find_nearest_neighbours
from tillrank.session import create_small_dataframe


@pytest.fixture
def purchases(spark):
    baskets = {"a": [1, 1, 2, 3], "b": [1, 2], "c": [2]}
    rows = [
        (date(2024, 3, 1), customer_id, article_id)
        for customer_id in baskets
        for article_id in baskets[customer_id]
    ]
    return create_small_dataframe(
        spark, rows, "t_dat date, customer_id string, article_id bigint"
    )


def test_copurchase_edges_avoid_python_workers_for_small_baskets(spark, purchases):
    with recorded_plans(spark) as plans:
        actual = recall.copurchase_edges(purchases, min_pairs=2).collect()
    assert sorted(actual) == [
        (1, 2, 3, 1),
        (1, 3, 2, 2 / 3),
        (2, 1, 3, 1),
        (3, 1, 2, 1),
    ]
    assert plans and not any("InArrow" in plan for plan in plans)


def test_rows_with_high_frequency_feature_get_complete_neighbour_lists(spark):
    matrix = np.hstack([np.eye(8) + 2 * np.eye(8, k=1), np.arange(8)[:, None] < 5])
    rows = [(i, f"basket {j}", matrix[i, j]) for i, j in np.argwhere(matrix)]
    entries_df = create_small_dataframe(
        spark, rows, "row bigint, feature string, weight double"
    )
    tiling = TilingConfig(list_cells=2, lists_first=True)
    result_df = find_nearest_neighbours(
        entries_df, 3, "product", probes=spark.range(1, 7), tiling=tiling
    )
    expected = []
    for i, dot_products in enumerate((matrix @ matrix.T)[1:7], 1):
        neighbours = sorted(
            (-dot_products[j], j) for j in np.flatnonzero(dot_products) if j != i
        )
        expected += [
            (i, rank, j, dot_products[j])
            for rank, (_, j) in enumerate(neighbours[:3], 1)
        ]
    assert (
        sorted(result_df.select("row", "place", "neighbour", "product").collect())
        == expected
    )


def test_jaccard_edges_skip_tiling_for_small_baskets(spark, purchases):
    with recorded_plans(spark) as plans:
        actual = recall.jaccard_edges(purchases, count=1, min_baskets=1).collect()
    assert sorted(actual) == [(1, 2, 2, 2 / 3), (2, 1, 2, 2 / 3), (3, 1, 1, 1 / 2)]
    assert plans and not any("InArrow" in plan for plan in plans)


def test_copurchase_candidates_avoid_collect_list_by_customer(spark):
    rows = [("a", 1, 0), ("a", 2, 1), ("a", 4, 2), ("b", 4, 0)]
    history_df = create_small_dataframe(
        spark, rows, "customer_id string, article_id bigint, days_ago int"
    )
    rows = [(1, 2, 1.0), (1, 3, 0.5), (1, 4, 0.5), (2, 3, 0.25)]
    edges_df = create_small_dataframe(
        spark, rows, "article_id bigint, neighbour_id bigint, score double"
    )
    result_df = recall.copurchase_candidates(history_df, edges_df)
    assert result_df.collect() == [("a", 3, 0.75)]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate(keys=[customer_id" not in plan
