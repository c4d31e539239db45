"""Exact top-k inner-product search with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Rows are hash-partitioned into blocks of bounded size, each with one sorted list per dimension. A
query scans each list from the end given by its sign in that dimension and scores the rows it
visits. The last values read give an upper bound on the score of any unvisited row, so the scan
stops as soon as that bound cannot beat the kth result. The per-block results are then merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.batches import to_numbers
from tillrank.llm.tables import checkpoint
from tillrank.operators.ranking import top_n_per_group
from tillrank.session import get_parallelism

MAX_SCORES_PER_BATCH = 1 << 21
INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    components = vector.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


class SortedListIndex:
    """An index over a block's rows (sorted by id), with one ascending list per dimension.

    Rows are ranked by the composite key ``grade = score * num_rows - position``. The id order thus
    acts as one more sorted list, and ties need no special handling.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.lists = np.argsort(rows, axis=0).astype(np.int32)
        self.rows_scored = 0

    def _values(self, depth: int) -> np.ndarray:
        return self.rows[self.lists[depth], np.arange(self.rows.shape[1])]

    def best_grades(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's top k grades, excluding self-matches and padded with ``-inf``.

        Queries scan the lists together in doubling steps, so the rows visited in a step are scored
        in one matrix product. Each query terminates as soon as it reaches its own threshold.
        """
        num_rows = len(self.rows)
        top_grades = np.full((len(queries), k), -np.inf, queries.dtype)
        active = np.arange(len(queries))
        seen = np.zeros(num_rows, bool)
        depth = 0
        while len(active) and not seen.all():
            step = slice(depth, 2 * depth + 1)
            depth = min(2 * depth + 1, num_rows)
            positive = np.maximum(queries[active], 0)
            negative = np.minimum(queries[active], 0)
            in_step = np.zeros(num_rows, bool)
            in_step[step] = True
            in_step[self.lists[::-1][step, (positive != 0).any(axis=0)]] = True
            in_step[self.lists[step, (negative != 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(in_step & ~seen)
            seen |= in_step

            grades = (queries[active] * num_rows) @ self.rows[new_rows].T - new_rows
            grades[query_ids[active, None] == self.ids[new_rows]] = -np.inf
            self.rows_scored += grades.size
            top_grades[active] = np.partition(
                np.hstack([top_grades[active], grades]), -k, axis=1
            )[:, -k:]
            threshold = (
                positive @ self._values(-depth) + negative @ self._values(depth - 1)
            ) * num_rows - depth
            active = active[top_grades[active, 0] < threshold]
        return top_grades


def _to_dense_matrix(
    vectors: pa.ChunkedArray, num_dims: int, dtype: type
) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    has_value = np.arange(num_dims) < to_numbers(pc.list_value_length(vectors))[:, None]
    matrix[has_value] = to_numbers(pc.list_flatten(vectors))
    return matrix.astype(dtype)


def _max_abs_value(vectors: pa.ChunkedArray) -> int:
    return max(
        abs(x or 0) for x in pc.min_max(pc.list_flatten(vectors)).as_py().values()
    )


def _search_tile(queries: pa.Table, rows: pa.Table, k: int, num_dims: int) -> pa.Table:
    """Return the top k rows of one block for a block of queries, using float64 where it is exact."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(rows):
        rows, num_rows = rows.sort_by("id"), len(rows)
        score_bound = (
            num_dims
            * _max_abs_value(queries["vector"])
            * _max_abs_value(rows["vector"])
        )
        dtype = np.float64 if (score_bound + 1) * num_rows < 2**53 else object
        index = SortedListIndex(
            to_numbers(rows["id"]), _to_dense_matrix(rows["vector"], num_dims, dtype)
        )
        for batch in queries.to_batches(max(MAX_SCORES_PER_BATCH // num_rows, 1)):
            query_ids = to_numbers(batch["id"])
            grades = index.best_grades(
                query_ids, _to_dense_matrix(batch["vector"], num_dims, dtype), k
            )
            query_idx, match_idx = np.nonzero(grades > -np.inf)
            positions = -grades[query_idx, match_idx] % num_rows
            scores = np.clip(
                (grades[query_idx, match_idx] + positions) // num_rows,
                INT64_INFO.min,
                INT64_INFO.max,
            )
            results.append(
                [
                    query_ids[query_idx],
                    index.ids[positions.astype(int)],
                    scores.astype(np.int64),
                ]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<bigint>").alias("vector")
    vectors_df = df.select(F.col("vec_id").cast("bigint").alias("id"), vector)
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return checkpoint(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def top_k_search(
    queries: DataFrame, rows: DataFrame, k: int = 5, *, block_cells: int = 1 << 22
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product, as query_id, rank, vec_id and score.

    Both inputs need an integer ``vec_id`` and an integer array ``embedding`` (see ``quantise``).
    Ties go to the smaller id, and a query never matches its own id. Scores are exact, but clamped
    to the int64 range. Each block holds about ``block_cells`` vector components.

    Rows with a null id, vector or component are ignored, and short vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. Empty input returns no rows.
    """
    queries, rows = _prepare_vectors(queries), _prepare_vectors(rows)
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (queries, rows)
    ]
    num_dims = max(max_length or 0 for _, max_length in shapes)
    num_query_blocks, num_row_blocks = (
        1 + count * num_dims // block_cells for count, _ in shapes
    )
    num_row_blocks = max(num_row_blocks, get_parallelism(rows))

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(block_col, F.pmod(F.hash("id"), F.lit(num_blocks)))
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.groupBy("query_block", "row_block")

    def search(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_rows, k, num_dims)

    candidates_df = (
        group_by_tile(
            queries, "query_block", num_query_blocks, "row_block", num_row_blocks
        )
        .cogroup(
            group_by_tile(
                rows, "row_block", num_row_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
