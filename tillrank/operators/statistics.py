"""Exact medians, modes and vector moments. Only bounded-size results are collected."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.batches import to_matrix, to_list_array

MAX_COLLECTED_VALUES = 10_000


def with_global_aggregate(summary_df: DataFrame, agg_expr: Column) -> DataFrame:
    """Add a global aggregate to every row as ``overall``. The input must be small by design."""
    aggregated_df = summary_df.agg(
        F.collect_list(F.struct("*")).alias("rows"), agg_expr.alias("overall")
    )
    return aggregated_df.select(F.inline("rows"), "overall")


def exact_median(
    df: DataFrame, column: str, max_values: int = MAX_COLLECTED_VALUES
) -> float | None:
    """Return the exact median of the non-null values, or None if there are none.

    For an even count, the two middle values are averaged.
    """
    counts_df = df.select(F.col(column).cast("double").alias("value")).dropna()
    counts_df = counts_df.groupBy("value").count()
    value_counts = counts_df.orderBy("value").limit(max_values).collect()
    if not value_counts:
        return None
    if len(value_counts) < max_values:
        total = sum(count for _, count in value_counts)
        middle_values = [
            _value_at_rank(value_counts, rank)
            for rank in ((total + 1) // 2, total // 2 + 1)
        ]
    else:
        total = counts_df.agg(F.sum("count")).first()[0]
        middle_values = [
            _quickselect(counts_df, rank, max_values)
            for rank in {(total + 1) // 2, total // 2 + 1}
        ]
    return sum(middle_values) / len(middle_values)


def _value_at_rank(value_counts: Sequence[tuple[float, int]], rank: int) -> float:
    return value_counts[
        np.searchsorted(np.cumsum([count for _, count in value_counts]), rank)
    ][0]


def _quickselect(counts_df: DataFrame, rank: int, max_values: int) -> float:
    """Find the value at a 1-based rank, bisecting until few enough values remain to collect."""
    while counts_df.count() > max_values:
        (pivot,) = counts_df.approxQuantile("value", [0.5], 0.01)
        lower_df = counts_df.filter(F.col("value") <= pivot)
        lower_count = lower_df.agg(F.sum("count")).first()[0]
        if rank <= lower_count:
            counts_df = lower_df
        else:
            counts_df = counts_df.filter(F.col("value") > pivot)
            rank = rank - lower_count
    return _value_at_rank(sorted(counts_df.collect()), rank)


def compute_modes(
    df: DataFrame, columns: Sequence[str], weight_col: str
) -> dict[str, int]:
    """Return the weighted mode of each integer-encoded column, ignoring nulls.

    Ties go to the smallest value. A column with no positively weighted value defaults to 0.
    """
    modes_df = (
        df.unpivot(weight_col, list(columns), "name", "code")
        .filter(F.isnotnull("code") & (F.col(weight_col) > 0))
        .groupBy("name", "code")
        .agg((-F.sum(weight_col)).alias("against"))
        .groupBy("name")
        .agg(F.min(F.struct("against", "code"))["code"])
    )
    return dict.fromkeys(columns, 0) | dict(modes_df.collect())


def mean_vector(
    df: DataFrame, vector_col: str, dim: int, weight: Column | int = 1
) -> list[float]:
    """Return the weighted element-wise mean of the non-null vectors, or zeros if there are none."""
    elements_df = df.select(
        F.posexplode(vector_col), F.lit(weight).cast("double").alias("weight")
    )
    weighted_mean = F.sum(F.col("col") * F.col("weight")) / F.sum("weight")
    means = dict(elements_df.groupBy("pos").agg(weighted_mean).collect())
    return [means.get(position, 0.0) for position in range(dim)]


@dataclass(frozen=True)
class Moments:
    """The count, sum and Gram matrix (sum of outer products) of a vector column."""

    count: float
    total: np.ndarray
    gram: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / max(self.count, 1)

    @property
    def scatter(self) -> np.ndarray:
        return self.gram - np.outer(self.total, self.mean)

    def explained_by(self, components: np.ndarray) -> float:
        """Return the explained variance ratio of the given orthonormal column vectors."""
        variance = np.trace(self.scatter)
        if variance <= 1e-12 * np.trace(self.gram):
            return 0.0
        return float(np.trace(components.T @ self.scatter @ components) / variance)


def vector_moments(df: DataFrame, vector_col: str, dim: int) -> Moments:
    """Compute the moments of the non-null vectors in a single pass."""
    num_cells = (dim + 1) ** 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_cells)
        for batch in filter(len, batches):
            augmented = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch[vector_col])]
            )
            sums += (augmented.T @ augmented).ravel()
        yield pa.record_batch({"cell": np.arange(num_cells), "value": sums})

    partial_sums_df = (
        df.select(vector_col)
        .dropna()
        .mapInArrow(compute_partial_sums, "cell bigint, value double")
    )
    totals = partial_sums_df.groupBy("cell").sum("value").toArrow()
    sums = np.zeros(num_cells)
    sums[totals[0].to_numpy()] = totals[1].to_numpy()
    sums = sums.reshape(dim + 1, dim + 1)
    return Moments(sums[0, 0], sums[0, 1:], sums[1:, 1:])


def top_eigenvectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` eigenvectors of a symmetric matrix as columns, zero beyond its rank.

    Each eigenvector's largest-magnitude element is made positive, so signs are deterministic.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    components = np.zeros((len(matrix), k))
    for position, index in enumerate(
        np.flatnonzero(eigenvalues > 1e-12 * eigenvalues.max())[::-1][:k]
    ):
        component = eigenvectors[:, index]
        components[:, position] = component * np.sign(
            component[np.abs(component).round(9).argmax()]
        )
    return components


def project_vector(
    vector_col: Column | str, components: np.ndarray, origin: np.ndarray | float = 0.0
) -> Column:
    """Project non-null vectors onto the components. Equal vectors give identical results."""

    @F.arrow_udf("array<double>")
    def project_batch(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            np.einsum("ri,ij->rj", to_matrix(vectors) - origin, components)
        )

    return project_batch(vector_col)
