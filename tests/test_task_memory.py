"""A task's peak memory usage stays small relative to its input block."""

import tracemalloc

import numpy as np
import pyarrow as pa
from tillrank.functions.sparse import SparseTile


def measure_peak_memory(fn):
    tracemalloc.start()
    try:
        return fn(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sparse_tile_multiplication_uses_bounded_memory():
    rows = np.arange(4_000)
    tile = SparseTile(rows, rows % 4, np.ones(len(rows)), (len(rows), 4))
    product_chunks = tile.times(tile.transposed())
    total, peak_bytes = measure_peak_memory(
        lambda: sum(chunk.values.sum() for chunk in product_chunks)
    )
    assert total == 4 * 1_000**2
    assert peak_bytes < 40_000_000
