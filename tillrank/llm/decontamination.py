"""Detect benchmark contamination in documents using SimHash over sliding windows.

Benchmark items of similar length share a window size, and every window of that size in a document
gets a 64-bit SimHash of its word shingles. Multi-index hashing (Norouzi, Punjani and Fleet, 2012)
finds all item fingerprints within a Hamming radius of it: one of their four 16-bit blocks must
be within a quarter of that radius. Each candidate is then verified exactly against the full item.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.llm.tables import checkpoint, repartition_texts, exclude_documents
from tillrank.llm.texts import (
    ALPHANUMERIC,
    SpanHasher,
    sizes_to_offsets,
    concat_ranges,
    shingles,
    rebatch_by_bytes,
)

BLOCKS, BLOCK_VALUES = 4, 1 << 16
MIN_WINDOW_FRACTION = 0.8
WINDOWS_PER_BATCH = 1 << 14
# Non-ASCII whitespace and punctuation: the Latin-1, General Punctuation and CJK ranges.
UNICODE_PUNCTUATION_PATTERN = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}]"
LEAKS_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, distance bigint, similarity double"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: maximum Hamming ``radius`` and minimum weighted Jaccard ``similarity``.

    A copy that differs only in case, whitespace and punctuation has distance 0 and is always found.
    At a similarity of 0.8, edits change a window's fingerprint by about ten bits.
    """

    shingle_words: int = 5
    radius: int = 11
    similarity: float = 0.8

    def shingles(
        self, texts: pa.Array, hasher: SpanHasher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all texts, concatenated in order, and each text's offsets."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
        )
        return shingles(*hasher.words(normalized, ALPHANUMERIC), self.shingle_words)


def compute_window_simhashes(
    hashes: np.ndarray, window_sizes: list[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the SimHash (bitwise majority) of every sliding window.

    Bit counts are packed into narrow lanes of 64-bit prefix sums. Carries between lanes cancel
    out when the sums are subtracted.
    """
    lane_dtype = np.min_scalar_type(max(window_sizes))
    bits = np.zeros((len(hashes) + 1, 64), lane_dtype)
    bits[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.cumsum(bits.view(np.uint64), axis=0)
    for size in window_sizes:
        yield np.packbits(
            (prefix_sums[size:] - prefix_sums[:-size]).view(lane_dtype) > size // 2
        ).view(np.uint64)


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the Jaccard similarity with shingles weighted by frequency, as in the SimHash."""
    intersection_size = (Counter(left.tolist()) & Counter(right.tolist())).total()
    return intersection_size / (len(left) + len(right) - intersection_size)


class HammingIndex:
    """A multi-index hash table that stores each fingerprint under all nearby block values."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        block_values = np.arange(BLOCK_VALUES)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // BLOCKS]
        keys = (self._keys(fingerprints)[:, None] ^ flip_masks).ravel()
        counts = np.bincount(keys, minlength=BLOCKS * BLOCK_VALUES)
        self.fingerprints = fingerprints
        self.radius = radius
        self.counts = counts.astype(np.min_scalar_type(counts.max()))
        self.starts = sizes_to_offsets(counts).astype(np.int32)
        self.entries = (np.argsort(keys) // len(flip_masks) % len(fingerprints)).astype(
            np.int32
        )

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        blocks = (
            fingerprints.view(np.uint16)
            .reshape(-1, BLOCKS)
            .T.astype(np.intp, order="C")
        )
        blocks += BLOCK_VALUES * np.arange(BLOCKS)[:, None]
        return blocks.ravel()

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, entry and distance for pairs within the radius, once per block hit."""
        keys = self._keys(queries)
        counts = self.counts.take(keys)
        hits = np.flatnonzero(counts != 0)
        counts = counts.take(hits).astype(np.intp)
        entries = self.entries.take(
            concat_ranges(self.starts.take(keys.take(hits)), counts)
        )
        key_indices = np.repeat(hits, counts)
        diff_bits = np.tile(queries, BLOCKS).take(key_indices) ^ self.fingerprints.take(
            entries
        )
        distances = np.bitwise_count(diff_bits)
        matches = np.flatnonzero(distances <= self.radius)
        return (
            key_indices[matches] % max(len(queries), 1),
            entries[matches],
            distances[matches],
        )


class _BenchmarkIndex:
    """An index of benchmark items, keyed by the fingerprints of their near-full-length windows."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        self.matching, self.hasher = config, SpanHasher()
        hashes, offsets = config.shingles(texts, self.hasher)
        self.items = [hashes[start:stop] for start, stop in pairwise(offsets)]
        entries_by_size, size = {}, 0
        for item in sorted(
            np.flatnonzero(np.diff(offsets)), key=lambda i: len(self.items[i])
        ):
            if size < MIN_WINDOW_FRACTION * len(self.items[item]):
                size = len(self.items[item])
            (fingerprints,) = compute_window_simhashes(self.items[item], [size])
            fingerprints, window_offsets = np.unique(fingerprints, return_index=True)
            entries_by_size.setdefault(size, []).append(
                (fingerprints, np.full(len(fingerprints), item), window_offsets)
            )
        self.indexes = {}
        for size, entries in entries_by_size.items():
            fingerprints, items, window_offsets = map(np.concatenate, zip(*entries))
            self.indexes[size] = (
                HammingIndex(fingerprints, config.radius),
                items,
                window_offsets,
            )

    def _candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return sorted, distinct candidates as (text row, item, distance, implied item start)."""
        candidates = [np.empty((0, 4), np.int64)]
        sizes = [size for size in self.indexes if size <= np.diff(offsets).max()]
        for batch_start in range(0, len(hashes) if sizes else 0, WINDOWS_PER_BATCH):
            batch_hashes = hashes[
                batch_start : batch_start + WINDOWS_PER_BATCH + sizes[-1] - 1
            ]
            for size, fingerprints in zip(
                sizes, compute_window_simhashes(batch_hashes, sizes)
            ):
                index, items, window_offsets = self.indexes[size]
                starts, entries, distances = index.within_radius(
                    fingerprints[:WINDOWS_PER_BATCH]
                )
                starts += batch_start
                rows = offsets.searchsorted(starts, "right") - 1
                hits = np.column_stack(
                    [rows, items[entries], distances, starts - window_offsets[entries]]
                )
                candidates.append(hits[starts + size <= offsets[rows + 1]])
        return np.unique(np.vstack(candidates), axis=0)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (row, item, first word, distance, similarity) of each pair's nearest verified match."""
        hashes, offsets = self.matching.shingles(texts, self.hasher)
        last_match = None
        for row, item, distance, position in self._candidates(hashes, offsets).tolist():
            if (row, item) != last_match:
                start, stop = np.clip(
                    [position, position + len(self.items[item])],
                    *offsets[row : row + 2],
                )
                similarity = weighted_jaccard(hashes[start:stop], self.items[item])
                if similarity >= self.matching.similarity:
                    last_match = row, item
                    yield row, item, start - offsets[row], distance, similarity


def _match_benchmark_shard(
    texts: DataFrame, items: pa.Table, config: MatchConfig
) -> DataFrame:
    """Match all texts against one size-bounded shard of the benchmark."""
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_texts, item_ids = (
            broadcast_items.value[name].combine_chunks() for name in ("text", "item_id")
        )
        index = _BenchmarkIndex(item_texts, config)
        for batch in rebatch_by_bytes(batches, "text"):
            if matches := list(index.matches(batch["text"])):
                rows, item_indices, *match_columns = map(pa.array, zip(*matches))
                columns = [
                    batch["doc_id"].take(rows),
                    item_ids.take(item_indices),
                    *match_columns,
                ]
                yield pa.record_batch(
                    columns, [field.split()[0] for field in LEAKS_SCHEMA.split(",")]
                )

    leaks = checkpoint(texts.mapInArrow(scan_partition, LEAKS_SCHEMA))
    broadcast_items.unpersist()
    return leaks


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    pass_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item found anywhere in the document's ``text``.

    The result has ``doc_id``, ``item_id``, the zero-based ``first_word`` of the match, its Hamming
    ``distance`` and its exact ``similarity``. If a pair has several matches, the nearest is kept,
    with ties broken by position. The benchmark is broadcast in shards of about ``pass_bytes``,
    with one scan of the documents per shard, and the documents are never shuffled.

    Texts on either side that are null or shorter than a shingle match nothing. Duplicate items
    count once, under their smallest id. Each document row is matched independently, even if its id
    is null or duplicated. If either input is empty, so is the result.
    """
    text = F.make_valid_utf8("text").alias("text")
    texts = repartition_texts(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text)
    )
    items = benchmark.groupBy(text).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    items = checkpoint(items)
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / pass_bytes
    )
    shards = (
        items.filter(F.pmod(F.hash("text"), F.lit(num_shards)) == n)
        for n in range(num_shards)
    )
    return reduce(
        DataFrame.union,
        (_match_benchmark_shard(texts, shard.toArrow(), config) for shard in shards),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents whose ids are reported by ``find_leaks``, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, config))
