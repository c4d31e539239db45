"""Conversions between the Arrow batches that Spark passes to a task and NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numbers(values: ArrowColumn) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. Nulls become NaN."""
    return values.to_numpy(zero_copy_only=False)


def to_matrix(vectors: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix. Null elements become NaN.

    A binary column must be in the format written by ``pack_vectors``.
    """
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
        return np.concatenate(
            [_unpack_vectors(chunk) for chunk in chunks if len(chunk)], dtype=dtype
        )
    return to_numbers(pc.list_flatten(vectors)).astype(dtype).reshape(len(vectors), -1)


def stack_columns(columns: Sequence[ArrowColumn], dtype: type) -> np.ndarray:
    """Stack non-empty scalar and array columns horizontally into a matrix. Nulls become NaN."""
    arrays = [
        (
            to_numbers(column)
            if pa.types.is_primitive(column.type)
            else to_matrix(column, dtype).T
        )
        for column in columns
    ]
    return np.vstack(arrays, dtype=dtype).T


def take_matrix_rows(vectors: pa.ChunkedArray, row_indices: np.ndarray) -> np.ndarray:
    """Select rows of ``to_matrix(vectors)`` by ascending index, without copying the other rows."""
    matrix = np.empty((len(row_indices), to_matrix(vectors[:1]).shape[1]))
    offset = 0
    for chunk in vectors.chunks:
        start, stop = row_indices.searchsorted([offset, offset + len(chunk)])
        if start < stop:
            matrix[start:stop] = to_matrix(chunk.take(row_indices[start:stop] - offset))
        offset += len(chunk)
    return matrix


def _unpack_vectors(vectors: pa.Array) -> np.ndarray:
    _, offsets_buffer, data_buffer = vectors.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(vectors.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, vectors.offset + len(vectors) + 1
    )
    return np.frombuffer(data_buffer[offsets[vectors.offset] : offsets[-1]]).reshape(
        len(vectors), -1
    )


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value of float64 bytes, which Spark copies in bulk."""
    matrix = np.ascontiguousarray(matrix, np.float64)
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes, which pass through Spark without row conversion."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(data: bytes | pa.Buffer) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(data).read_all()


def index_in(values: ArrowColumn, labels: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``labels``, or -1 if it is missing."""
    return to_numbers(pc.index_in(values, labels).fill_null(-1)).astype(np.int64)


def encode(values: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ids, preserving sort order. Return the codes and the distinct ids."""
    labels = pc.unique(values).sort()
    return index_in(values, labels), labels


def find_group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys in a non-empty table, then the row count."""
    key_changed = np.zeros(len(table) - 1, dtype=bool)
    for key in keys:
        key_changed |= to_numbers(pc.not_equal(table[key][1:], table[key][:-1]))
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch key-sorted input so that no group is split. Yield tables with their group offsets.

    This amortizes one NumPy conversion over many small groups; a grouped map converts each one.
    """
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        offsets = find_group_offsets(table, keys)
        if len(offsets) > 2:
            yield table.slice(0, offsets[-2]), offsets[:-1]
        pending_batches = table.slice(offsets[-2]).to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])
