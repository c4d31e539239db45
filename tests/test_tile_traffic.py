"""Matrix entries are replicated to many tiles, so they must be shuffled in a compact form."""

import numpy as np
import pytest

from tillrank.operators import similarity
from tillrank.session import create_small_dataframe

MATRIX = np.random.default_rng(8).poisson(0.7, (12, 9)).astype(float)


@pytest.fixture
def sent(monkeypatch):
    """Capture the DataFrames of matrix entries passed to the tiled multiplication."""
    captured_dfs = []
    original_fn = similarity.multiply_cells

    def spy(left_df, right_df, *args):
        captured_dfs.extend([left_df, right_df])
        return original_fn(left_df, right_df, *args)

    monkeypatch.setattr(similarity, "multiply_cells", spy)
    return captured_dfs


@pytest.fixture
def cells(spark):
    rows = [(i, f"basket {j}", MATRIX[i, j]) for i, j in np.argwhere(MATRIX)]
    return create_small_dataframe(
        spark, rows, "row bigint, feature string, weight double"
    )


def have_no_string_columns(dfs):
    return dfs and all(dtype != "string" for df in dfs for _, dtype in df.dtypes)


def test_dot_product_deltas_send_no_strings_to_tiles(cells, sent):
    actual = similarity.added_products(
        cells.withColumn("added", cells.weight)
    ).collect()
    dot_products = np.triu(MATRIX @ MATRIX.T, 1)
    assert sorted(actual) == [
        (i, j, dot_products[i, j]) for i, j in np.argwhere(dot_products)
    ]
    assert have_no_string_columns(sent)


def test_neighbour_search_sends_no_strings_to_tiles_and_breaks_ties_lexicographically(
    cells, sent
):
    string_keyed_df = cells.withColumn("row", cells.row.cast("string"))
    actual_df = similarity.find_nearest_neighbours(
        string_keyed_df, 3, "product"
    ).select("row", "place", "neighbour")
    expected = []
    for i, dot_products in enumerate(MATRIX @ MATRIX.T):
        neighbours = sorted(
            (-dot_products[j], str(j)) for j in np.flatnonzero(dot_products) if j != i
        )
        expected += [
            (str(i), rank, neighbour_id)
            for rank, (_, neighbour_id) in enumerate(neighbours[:3], 1)
        ]
    assert sorted(actual_df.collect()) == sorted(expected)
    assert have_no_string_columns(sent)


def test_cosine_sums_send_no_strings_to_tiles(spark, cells, sent):
    queries_df = create_small_dataframe(
        spark, [(0, "basket 1"), (0, "unknown")], "row bigint, feature string"
    )
    unit_vectors = MATRIX / np.linalg.norm(MATRIX, axis=1, keepdims=True)
    expected_sum = unit_vectors[0] @ unit_vectors.T @ np.sign(MATRIX[:, 1])
    actual = similarity.sum_cosines_by_feature(cells, queries_df).collect()
    assert actual == [(0, "basket 1", pytest.approx(expected_sum))]
    assert have_no_string_columns(sent)


def test_entry_includes_only_hub_features_present_in_its_row(cells, sent):
    similarity.find_nearest_neighbours(
        cells, 3, "cosine", tiling=similarity.TilingConfig(hub_rows=0)
    )
    hub_counts = {entry.row: len(entry.hubs) for entry in sent[0].collect()}
    assert hub_counts == dict(enumerate(np.count_nonzero(MATRIX, axis=1)))


def test_neighbour_count_per_tile_is_bounded(cells, monkeypatch):
    partition_sizes = []
    original_fn = similarity.multiply_cells

    def spy(*args):
        result_df = original_fn(*args)
        partition_sizes.extend(result_df.rdd.glom().map(len).collect())
        return result_df

    monkeypatch.setattr(similarity, "multiply_cells", spy)
    actual_df = similarity.find_nearest_neighbours(
        cells, 3, "product", tiling=similarity.TilingConfig(tile_results=9)
    )
    assert actual_df.count() == sum(partition_sizes) == 36
    assert max(partition_sizes) <= 2 * 9


@pytest.fixture
def with_bestseller(spark):
    """Return a matrix with a dense first row, its entries, and a tiling too small for that row."""
    matrix = np.vstack([np.full(12, 2.0), np.eye(12)[:6] + np.eye(12)[1:7]])
    rows = [(i, j, matrix[i, j]) for i, j in np.argwhere(matrix)]
    entries_df = create_small_dataframe(
        spark, rows, "row bigint, feature bigint, weight double"
    )
    return matrix, entries_df, similarity.TilingConfig(block_cells=40)


def test_oversized_row_bypasses_tiles_but_contributes_to_cosine_sums(
    spark, with_bestseller, sent
):
    matrix, entries_df, tiling = with_bestseller
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected_sums = unit_vectors @ unit_vectors.T @ np.sign(matrix)
    pairs = [(0, 1), (0, 11), (2, 1), (2, 11)]
    queries_df = create_small_dataframe(spark, pairs, "row bigint, feature bigint")
    actual = similarity.sum_cosines_by_feature(entries_df, queries_df, tiling).collect()
    assert sorted(actual) == [
        (*pair, pytest.approx(expected_sums[pair])) for pair in pairs
    ]
    assert sent and all(df.filter("row = 0").isEmpty() for df in sent)


def test_oversized_row_bypasses_tiles_but_appears_as_query_and_neighbour(
    with_bestseller, sent
):
    matrix, entries_df, tiling = with_bestseller
    actual_df = similarity.find_nearest_neighbours(
        entries_df, 6, "product", tiling=tiling
    )
    dot_products = matrix @ matrix.T
    expected = [
        (i, j, dot_products[i, j]) for i, j in np.argwhere(dot_products) if i != j
    ]
    assert sorted(actual_df.select("row", "neighbour", "product").collect()) == expected
    assert sent and all(df.filter("row = 0").isEmpty() for df in sent)
