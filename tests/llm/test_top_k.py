import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted_rows, table
from tillrank.llm.top_k import SortedListIndex, quantise, top_k_search

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return sorted(results, key=repr)


def test_multiple_blocks_with_ties_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (600, 3))
    vectors[::3], vectors[50] = [4, 4, -4], 0
    rows = list(enumerate(vectors.tolist(), -100))
    queries = table(spark, rows[::5], EMBEDDINGS_SCHEMA)
    vectors = table(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = top_k_search(queries, vectors, block_cells=150)
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::5], rows, 5)


def test_threshold_algorithm_terminates_early():
    rows = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3)).astype(float)
    index = SortedListIndex(np.arange(len(rows)), rows)
    queries = np.vstack([rows[:9], np.zeros(3)])
    top_scores = index.best_grades(np.full(10, -1), queries, 5)
    all_scores = queries @ rows.T * len(rows) - np.arange(len(rows))
    assert np.array_equal(np.sort(top_scores), np.sort(all_scores)[:, -5:])
    assert index.rows_scored < 0.5 * all_scores.size


def test_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid_rows = [(1, [2**31 + 1, 3]), (2, [2**31 + 3, 1]), (3, [7]), (4, [])]
    edge_case_rows = [(5, None), (6, [1, None]), (None, [1, 1]), (3, [7]), (3, [8, 8])]
    vectors_df = table(spark, valid_rows + edge_case_rows, EMBEDDINGS_SCHEMA)
    assert collect_sorted_rows(
        top_k_search(vectors_df, vectors_df)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_quantise_floors_values_and_rejects_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, float("nan")], [float("-inf")], [1.0, None], None]
    vectors_df = table(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
    )
    actual = dict(vectors_df.select("vec_id", quantise(F.col("embedding"))).collect())
    assert actual == {0: [128, -1], 1: None, 2: None, 3: None, 4: None}


def test_empty_tables(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = table(spark, [(1, [1])], EMBEDDINGS_SCHEMA)
    assert (
        top_k_search(empty_df, single_row_df).count()
        == top_k_search(single_row_df, empty_df).count()
        == 0
    )
