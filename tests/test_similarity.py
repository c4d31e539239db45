"""Compare tiled sparse matrix multiplication with dense NumPy results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tillrank.functions.batches import rebatch_by_group
from tillrank.functions.sparse import SparseTile, top_k_per_row, chunks
from tillrank.operators.similarity import (
    TilingConfig,
    added_products,
    sum_cosines_by_feature,
    find_nearest_neighbours,
)
from tillrank.session import create_small_dataframe

TILINGS = {
    "one tile": TilingConfig(),
    "copied cells": TilingConfig(block_cells=400),
    "routed cells and hubs": TilingConfig(block_cells=170, hub_rows=30),
    "one of several hubs": TilingConfig(hub_rows=30, max_hubs=1),
}
parametrize_tilings = pytest.mark.parametrize("tiling", TILINGS.values(), ids=TILINGS)
small_matrices = arrays(float, (6, 9), elements=st.sampled_from([0.0, 0.0, 1.0, 3.0]))


@pytest.fixture(scope="module")
def matrix():
    """Return a matrix with three frequent features, one dense row and many duplicate rows."""
    rng = np.random.default_rng(1)
    feature_probs = np.array([0.7, 0.4, 0.3, *[0.02] * 77])
    counts = (rng.random((240, 80)) < feature_probs) * rng.geometric(0.7, (240, 80))
    counts[5] = 1
    return counts[counts.any(axis=1)].astype(float)


def matrix_to_entries_df(spark, matrix):
    rows = [(i, j, matrix[i, j]) for i, j in np.argwhere(matrix)]
    return create_small_dataframe(
        spark, rows, "row bigint, feature bigint, weight double"
    )


def matrix_to_tile(matrix):
    return SparseTile.of(*matrix.nonzero(), matrix[matrix.nonzero()], matrix.shape)


@parametrize_tilings
@pytest.mark.parametrize(
    "measure, min_product, min_score",
    [("cosine", 0, 0.3), ("product", 3, 0), ("jaccard", 2, 0)],
)
def test_nearest_neighbours_match_numpy(
    spark, matrix, tiling, measure, min_product, min_score
):
    matrix = np.sign(matrix) if measure == "jaccard" else matrix
    dot_products = matrix @ matrix.T
    squared_norms = np.diag(dot_products)
    scores = {
        "product": dot_products,
        "cosine": dot_products / np.sqrt(np.outer(squared_norms, squared_norms)),
        "jaccard": dot_products
        / (np.add.outer(squared_norms, squared_norms) - dot_products),
    }[measure].round(9)
    query_ids, expected = range(1, len(matrix), 2), []
    for i in query_ids:
        is_eligible = (dot_products[i] >= max(min_product, 1)) & (
            scores[i] >= min_score
        )
        neighbours = [
            j
            for j in np.argsort(-scores[i], kind="stable")
            if is_eligible[j] and j != i
        ]
        expected += [
            (i, rank, j, dot_products[i, j]) for rank, j in enumerate(neighbours[:4], 1)
        ]
    actual_df = find_nearest_neighbours(
        matrix_to_entries_df(spark, matrix),
        4,
        measure,
        probes=create_small_dataframe(spark, zip(query_ids), "id bigint"),
        min_product=min_product,
        min_score=min_score,
        tiling=tiling,
    )
    assert (
        sorted(actual_df.select("row", "place", "neighbour", "product").collect())
        == expected
    )


@parametrize_tilings
def test_cosine_sums_match_numpy(spark, matrix, tiling):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    query_mask = np.random.default_rng(2).random(matrix.shape) < 0.02
    queries_df = create_small_dataframe(
        spark, [*np.argwhere(query_mask), (999, 0), (0, 999)], "i bigint, j bigint"
    )
    actual = np.zeros(matrix.shape)
    for i, j, total in sum_cosines_by_feature(
        matrix_to_entries_df(spark, matrix), queries_df, tiling
    ).collect():
        actual[i, j] = total
    np.testing.assert_allclose(
        actual, unit_vectors @ unit_vectors.T @ np.sign(matrix) * query_mask, atol=1e-12
    )


def test_dot_product_deltas_match_numpy(spark, matrix):
    previous = np.random.default_rng(3).integers(0, matrix + 1)
    rows = [
        (i, j, matrix[i, j], matrix[i, j] - previous[i, j])
        for i, j in np.argwhere(matrix)
    ]
    entries_df = create_small_dataframe(
        spark, rows, "row bigint, feature bigint, weight double, added double"
    )
    actual = np.zeros((len(matrix), len(matrix)))
    for i, j, delta in added_products(
        entries_df, TilingConfig(block_cells=170, max_hubs=0)
    ).collect():
        actual[i, j] += delta
    assert (actual == np.triu(matrix @ matrix.T - previous @ previous.T, 1)).all()


@settings(deadline=None, database=None)
@given(small_matrices, small_matrices)
def test_tile_arithmetic_matches_numpy(left, right):
    product = np.zeros((6, 6))
    for chunk in matrix_to_tile(left).times(matrix_to_tile(right).transposed()):
        product[chunk.rows, chunk.columns] = chunk.values
    i, j = np.divmod(np.arange(36), 6)
    assert (product == left @ right.T).all()
    assert (matrix_to_tile(left).times_dense(right.T) == product).all()
    assert (
        matrix_to_tile(left).row_dots(i, matrix_to_tile(right), j) == product.ravel()
    ).all()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300), max_size=5), st.integers(1, 40))
def test_top_k_per_row_is_stable_and_chunks_cover_all_rows(lengths, k):
    lengths = np.array(lengths, int)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    scores = np.random.default_rng(k).integers(0, 9, len(rows))
    sort_order = np.argsort(-scores, kind="stable")
    expected = [
        i
        for row in range(len(lengths))
        for i in sort_order[rows[sort_order] == row][:k]
    ]
    assert top_k_per_row(rows, scores, k).tolist() == expected
    assert [size for chunk in chunks(lengths, k) for size in lengths[chunk]] == [
        *lengths
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 6))
def test_rebatching_never_splits_groups(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    group_sizes = [
        size
        for _, bounds in rebatch_by_group(batches, ["key"])
        for size in np.diff(bounds)
    ]
    assert group_sizes == np.unique(keys, return_counts=True)[1].tolist()
