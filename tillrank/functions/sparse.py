"""Sparse arithmetic on one tile of a distributed matrix, in bounded working memory."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

MAX_PRODUCTS_PER_CHUNK = 1_000_000
# Sparse-sparse multiplication needs about a dozen intermediate values per scalar product.
MAX_SPARSE_PRODUCTS_PER_CHUNK = 200_000


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range index and position, one element per position."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return range_indices, np.arange(len(range_indices)) + shifts


def chunks(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices that each cost at most the budget plus one item."""
    chunk_ids = (np.cumsum(costs) - costs) // budget
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return map(slice, starts, [*starts[1:], len(costs)])


class SparseTile:
    """A sparse matrix in coordinate (COO) format, with unique entries sorted by row and column."""

    def __init__(self, rows, columns, values, shape: tuple[int, int]):
        self.rows = rows
        self.columns = columns
        self.values = values
        self.shape = shape

    @classmethod
    def of(cls, rows, columns, values, shape: tuple[int, int]) -> "SparseTile":
        """Build a tile from unique entries in any order."""
        order = np.argsort(rows * shape[1] + columns)
        return cls(rows[order], columns[order], values[order], shape)

    @cached_property
    def starts(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.shape[0] + 1))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @cached_property
    def addresses(self) -> np.ndarray:
        return self.rows * self.shape[1] + self.columns

    def between(self, rows: slice) -> "SparseTile":
        """Slice the tile to the given row range."""
        entries = slice(self.starts[rows.start], self.starts[rows.stop])
        shape = rows.stop - rows.start, self.shape[1]
        return SparseTile(
            self.rows[entries] - rows.start,
            self.columns[entries],
            self.values[entries],
            shape,
        )

    def narrowed(self) -> tuple["SparseTile", np.ndarray]:
        """Drop empty columns. Return the new tile and the original indices of its columns."""
        used_columns, columns = np.unique(self.columns, return_inverse=True)
        return (
            SparseTile(
                self.rows, columns, self.values, (self.shape[0], len(used_columns))
            ),
            used_columns,
        )

    def transposed(self) -> "SparseTile":
        return SparseTile.of(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, other: "SparseTile") -> Iterator["SparseTile"]:
        """Multiply by another tile of positive values, yielding chunks of complete rows."""
        width = other.shape[1]
        costs = np.bincount(self.rows, other.lengths[self.columns], self.shape[0])
        for chunk in chunks(costs, MAX_SPARSE_PRODUCTS_PER_CHUNK):
            entries = slice(self.starts[chunk.start], self.starts[chunk.stop])
            other_rows = self.columns[entries]
            left_idx, right_idx = expand_ranges(
                other.starts[other_rows], other.lengths[other_rows]
            )
            flat_idx = ((self.rows[entries] - chunk.start) * width)[
                left_idx
            ] + other.columns[right_idx]
            products = self.values[entries][left_idx] * other.values[right_idx]
            if (chunk.stop - chunk.start) * width <= 8 * len(flat_idx):
                sums = np.bincount(flat_idx, products)
                flat_idx = np.flatnonzero(sums > 0)
                sums = sums[flat_idx]
            else:
                flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
                sums = np.bincount(inverse, products).astype(np.float64)
            rows = flat_idx // width
            shape = (self.shape[0], width)
            yield SparseTile(rows + chunk.start, flat_idx - rows * width, sums, shape)

    def equal_rows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of rows with the same entry count, each with its matrix of entry indices."""
        for nnz in np.unique(self.lengths[self.lengths > 0]):
            rows = np.flatnonzero(self.lengths == nnz)
            for chunk in chunks(
                np.full(len(rows), nnz * width), MAX_PRODUCTS_PER_CHUNK
            ):
                yield rows[chunk], self.starts[rows[chunk], None] + np.arange(nnz)

    def times_dense(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        result = np.zeros((self.shape[0], matrix.shape[1]), matrix.dtype)
        for rows, entries in self.equal_rows(matrix.shape[1]):
            weights = self.values[entries][:, None, :].astype(matrix.dtype)
            result[rows] = (weights @ matrix[self.columns[entries]])[:, 0]
        return result

    def row_dots(
        self, rows: np.ndarray, other: "SparseTile", other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of each row pair, scanning only the row with fewer entries."""
        dots = np.zeros(len(rows))
        is_shorter = self.lengths[rows] <= other.lengths[other_rows]
        dots[is_shorter] = self._probe(rows[is_shorter], other, other_rows[is_shorter])
        dots[~is_shorter] = other._probe(
            other_rows[~is_shorter], self, rows[~is_shorter]
        )
        return dots

    def _probe(
        self, rows: np.ndarray, other: "SparseTile", other_rows: np.ndarray
    ) -> np.ndarray:
        dots = np.zeros(len(rows))
        for chunk in chunks(self.lengths[rows], MAX_PRODUCTS_PER_CHUNK):
            pair_idx, left_idx = expand_ranges(
                self.starts[rows[chunk]], self.lengths[rows[chunk]]
            )
            keys = other_rows[chunk][pair_idx] * other.shape[1] + self.columns[left_idx]
            right_idx = np.searchsorted(other.addresses, keys).clip(
                max=len(other.values) - 1
            )
            products = (
                self.values[left_idx]
                * other.values[right_idx]
                * (other.addresses[right_idx] == keys)
            )
            dots[chunk] = np.bincount(pair_idx, products, chunk.stop - chunk.start)
        return dots


def top_k_per_row(rows: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest keys per row. Rows must be sorted; ties are stable."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    lengths = np.diff(starts, append=len(rows))
    is_long = lengths > max(2 * k, 128)
    candidates = [expand_ranges(starts[~is_long], lengths[~is_long])[1]]
    for start, length in zip(starts[is_long], lengths[is_long], strict=True):
        row_keys = keys[start : start + length]
        threshold = np.partition(row_keys, -k)[-k]
        candidates += [
            start + np.flatnonzero(row_keys > threshold),
            start + np.flatnonzero(row_keys == threshold)[:k],
        ]
    indices = np.concatenate(candidates)
    indices = indices[np.lexsort((-keys[indices], rows[indices]))]
    ranks = np.arange(len(indices)) - np.searchsorted(rows[indices], rows[indices])
    return indices[ranks < k]
