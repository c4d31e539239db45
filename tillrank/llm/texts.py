"""Convert batches of texts to flat NumPy arrays of bytes, word hashes and shingle hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillrank.functions.batches import to_numbers

TEXT_BATCH_BYTES = 1 << 18
HASH_BASE = 0x9E3779B97F4A7C15


def _build_alphabet_table(is_word_byte) -> np.ndarray:
    """Build a lookup table from each byte to its lowercase value plus one, or 0 for delimiters."""
    all_bytes = [bytes([value]) for value in range(256)]
    return np.array(
        [b.lower()[0] + 1 if is_word_byte(b) else 0 for b in all_bytes], dtype=np.uint16
    )


NON_WHITESPACE = _build_alphabet_table(lambda byte: not byte.isspace())
ALPHANUMERIC = _build_alphabet_table(lambda byte: byte.isalnum() or not byte.isascii())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, so that working arrays fit the CPU cache."""
    offsets = sizes_to_offsets(to_numbers(pc.binary_length(texts).fill_null(0)) + 16)
    start = 0
    while start < len(texts):
        stop = max(
            np.searchsorted(offsets, offsets[start] + target_bytes, "right") - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``TEXT_BATCH_BYTES`` of the given column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column]):
            yield batch[row_slice]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Computes polynomial rolling hashes of arbitrary array spans, each from two prefix sums."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def spans(self, symbols: np.ndarray, starts, stops) -> np.ndarray:
        """Return one hash per span. ``starts`` and ``stops`` are index arrays or slices."""
        size = len(symbols)
        if size >= len(self._powers):
            capacity = max(size + 1, 2 * TEXT_BATCH_BYTES)
            self._powers = np.cumprod(np.full(capacity, HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(symbols, self._inverses[:size], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = prefix_sums[stops] - prefix_sums[starts]
        hashes *= self._powers[stops]
        return hashes

    def windows(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` symbols."""
        return self.spans(symbols, slice(0, -width), slice(width, len(symbols) + 1))

    def words(
        self, texts: pa.Array, alphabet: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into words and return the concatenated word hashes and per-text offsets."""
        content, offsets = flatten_to_bytes(texts)
        symbols = np.insert(alphabet.take(content), offsets, 0)
        in_word = symbols != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, stops = boundaries[::2], boundaries[1::2]
        hashes = np.empty(len(starts), np.uint64)
        chunk_offsets = starts.searchsorted(
            range(0, len(symbols) + TEXT_BATCH_BYTES, TEXT_BATCH_BYTES)
        )
        for first, stop in pairwise(np.unique(chunk_offsets)):
            word_slice = slice(first, stop)
            base = starts[first]
            chunk = symbols[base : stops[stop - 1]]
            hashes[word_slice] = splitmix64(
                self.spans(chunk, starts[word_slice] - base, stops[word_slice] - base)
            )
        return hashes, starts.searchsorted(offsets + np.arange(len(offsets)))


def shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles and their per-text offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        hashes *= np.uint64(HASH_BASE)
        hashes += word_hashes[i : i + len(hashes)]
    return splitmix64(hashes[concat_ranges(offsets[:-1], counts)]), sizes_to_offsets(
        counts
    )
