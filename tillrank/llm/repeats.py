"""Exact substring deduplication of a corpus using suffix arrays.

A corpus is too large for one suffix array, so the text is partitioned into blocks such that equal
windows always share a block. A window's *anchor* (minimizer) is its half-window substring with the
smallest hash. It depends only on the window's bytes, and adjacent windows usually share it.

1. Shuffle only the anchors first. A window whose anchor occurs once cannot be a duplicate.
2. Assign the remaining windows, as contiguous *pieces* of text, to the block of their anchor's
   first occurrence. A passage and each of its copies are therefore shuffled once, in one piece.
3. Give each hot (``crowded``) anchor its own block and deduplicate its pieces. If the block is
   still too large, repartition it by longer anchors, up to the whole window.
4. Build a suffix array per block so that equal windows are adjacent, then compare their bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.batches import to_numbers, rebatch_by_group
from tillrank.llm.suffix_array import build_suffix_array
from tillrank.llm.tables import broadcast_if_small, checkpoint, repartition_texts
from tillrank.llm.texts import (
    SpanHasher,
    sizes_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    rebatch_by_bytes,
)
from tillrank.operators.skew import lookup_join, find_oversized_groups

POSITION_BITS = 20
STRIDE = 1 << 15
PIECE_SPLIT_BYTES = 1 << 13
SUFFIX_SORT_BYTES = 1 << 20

TEXT_KEY = ["doc", "version"]
RUNS_SCHEMA = (
    "doc bigint, version int, start int, windows int, anchor bigint, periodic boolean"
)
PIECES_SCHEMA = (
    "doc bigint, version int, start int, block bigint, crowded boolean, piece binary"
)
SPANS_SCHEMA = "doc bigint, version int, start int, stop int"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_changes(
    content: np.ndarray, length: int, choices: int, hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor hash of each window where the anchor position changes.

    Each window has ``choices`` candidate positions. The position is packed into the low bits of
    the hash, so ties resolve to the leftmost anchor.
    """
    window_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    last_position = -1
    for offset in range(0, len(content) - length + 1, STRIDE):
        hashes = hasher.windows(
            content[offset : offset + STRIDE + length - 1], length - choices + 1
        )
        packed = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(packed, choices)
        changes = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        positions = (minima[changes] % (1 << POSITION_BITS)).astype(np.int64)
        skip = int(offset + positions[0] == last_position)
        last_position = offset + positions[-1]
        window_starts.append(offset + changes[skip:])
        anchors.append(hashes[positions[skip:]])
    return np.concatenate(window_starts), np.concatenate(anchors).view(np.int64)


def _split_into_anchor_runs(
    content: np.ndarray,
    offsets: np.ndarray,
    length: int,
    choices: int,
    hasher: SpanHasher,
) -> tuple[np.ndarray, ...]:
    """Split each text into runs of at most ``length`` consecutive windows that share an anchor.

    Returns each run's row index, start in ``content``, window count and anchor, and whether the
    anchor recurs within the run.
    """
    changes, anchors = _find_anchor_changes(content, length, choices, hasher)
    ends = offsets[1:] - length + 1
    starts = np.union1d(changes, offsets[:-1][offsets[:-1] < ends])
    rows = offsets.searchsorted(starts, "right") - 1
    starts, rows = starts[starts < ends[rows]], rows[starts < ends[rows]]
    anchors = anchors[changes.searchsorted(starts, "right") - 1]

    run_heads = np.flatnonzero(
        (np.diff(rows, prepend=-1) > 0) | (np.diff(anchors, prepend=0) != 0)
    )
    is_periodic = np.diff(run_heads, append=len(starts)) > 1
    stops = np.minimum(
        np.append(starts[run_heads], len(content))[1:], ends[rows[run_heads]]
    )
    split_counts = -((starts[run_heads] - stops) // length)
    run_indices = run_heads.repeat(split_counts)
    starts = starts[run_indices] + length * concat_ranges(
        np.zeros_like(split_counts), split_counts
    )
    window_counts = np.minimum(stops.repeat(split_counts) - starts, length)
    return (
        rows[run_indices],
        starts,
        window_counts,
        anchors[run_indices],
        is_periodic.repeat(split_counts),
    )


def _build_location_batch(
    batch, rows: np.ndarray, start: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch from the text keys of the given rows, start offsets and extra columns."""
    keys = {name: batch[name].take(rows) for name in TEXT_KEY}
    return pa.record_batch({**keys, "start": start.astype(np.int32), **columns})


def _slice_to_binary_array(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    return pa.array(
        [content[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()
    )


def _find_runs(batches: Iterable[pa.RecordBatch], length: int, choices: int):
    hasher = SpanHasher()
    for batch in rebatch_by_bytes(batches, "text"):
        content, offsets = flatten_to_bytes(batch["text"])
        runs = _split_into_anchor_runs(content, offsets, length, choices, hasher)
        rows, starts, window_counts, anchors, is_periodic = runs
        columns = {
            "windows": window_counts.astype(np.int32),
            "anchor": anchors,
            "periodic": is_periodic,
        }
        yield _build_location_batch(batch, rows, starts - offsets[rows], **columns)


def _extract_pieces(batches: Iterable[pa.RecordBatch], length: int):
    """Extract each text's runs as pieces, merging adjacent runs in the same non-hot block."""
    for batch in rebatch_by_bytes(batches, "text"):
        content, offsets = flatten_to_bytes(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)), to_numbers(batch["runs"].value_lengths())
        )
        starts, window_counts, blocks, is_hot = map(
            to_numbers, batch["runs"].flatten().flatten()
        )
        run_starts = offsets[rows] + starts
        run_stops = run_starts + window_counts
        is_boundary = (
            (run_starts[1:] != run_stops[:-1])
            | (np.diff(rows) > 0)
            | (blocks[1:] != blocks[:-1])
        )
        is_first = np.r_[True, is_boundary | is_hot[1:]]
        is_last = np.r_[is_boundary | is_hot[1:], True]
        pieces = _slice_to_binary_array(
            content, run_starts[is_first], run_stops[is_last] + length - 1
        )
        columns = {
            "block": blocks[is_first],
            "crowded": is_hot[is_first],
            "piece": pieces,
        }
        yield _build_location_batch(batch, rows[is_first], starts[is_first], **columns)


def _split_by_longer_anchor(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
):
    """Split pieces by a longer anchor and use that anchor as the new block id."""
    hasher = SpanHasher()
    for batch in rebatch_by_bytes(batches, "piece"):
        content, offsets = flatten_to_bytes(batch["piece"])
        shifts = to_numbers(batch["start"]) - offsets[:-1]
        rows, starts, window_counts, anchors, _ = _split_into_anchor_runs(
            content, offsets, length, choices, hasher
        )
        pieces = _slice_to_binary_array(
            content, starts, starts + window_counts + length - 1
        )
        columns = {
            "block": anchors,
            "crowded": np.ones(len(rows), bool),
            "piece": pieces,
        }
        yield _build_location_batch(batch, rows, starts + shifts[rows], **columns)


def _find_repeated_windows(
    symbols: np.ndarray, is_window: np.ndarray, length: int, hasher: SpanHasher
) -> np.ndarray:
    """Return a mask of the ``is_window`` positions whose ``length`` symbols match another window.

    Equal windows are adjacent in suffix order. Adjacent pairs with equal hashes are compared in
    full to rule out collisions. A matching pair shifted by one symbol needs no comparison: only
    its last symbol is new, and equal hashes prove that it matches.
    """
    order = build_suffix_array(symbols)
    order = order[is_window[order]]
    hashes = hasher.windows(symbols, length)[order]
    candidates = np.flatnonzero(hashes[1:] == hashes[:-1])
    candidates = candidates[order[candidates].argsort()]
    left, right = order[candidates], order[candidates + 1]
    windows = sliding_window_view(symbols, length)
    while len(left):
        to_verify = np.flatnonzero(
            np.r_[True, (np.diff(left) != 1) | (np.diff(right) != 1)]
        )
        chunks = np.array_split(
            to_verify, 1 + len(to_verify) * length // SUFFIX_SORT_BYTES
        )
        collisions = np.hstack(
            [c[(windows[left[c]] != windows[right[c]]).any(1)] for c in chunks]
        )
        if not len(collisions):
            break
        left, right = np.delete(left, collisions), np.delete(right, collisions)
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated


def _find_repeats_in_pieces(
    pieces: pa.RecordBatch, length: int, hasher: SpanHasher
) -> pa.RecordBatch:
    content, offsets = flatten_to_bytes(pieces["piece"])
    symbols = np.insert(content + np.uint16(1), offsets[1:], 0)
    piece_starts = offsets[:-1] + np.arange(len(pieces))
    is_window = np.zeros(len(symbols), bool)
    is_window[concat_ranges(piece_starts, np.diff(offsets) - length + 1)] = True
    is_repeated = _find_repeated_windows(symbols, is_window, length, hasher)
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    rows = piece_starts.searchsorted(starts, "right") - 1
    shifts = (to_numbers(pieces["start"]) - piece_starts)[rows]
    return _build_location_batch(
        pieces, rows, starts + shifts, stop=np.int32(stops + shifts + length - 1)
    )


def _find_repeats_in_blocks(batches: Iterable[pa.RecordBatch], length: int):
    """Find the repeats in pieces sorted by block. Small blocks share one suffix array."""
    hasher = SpanHasher()
    for table, row_offsets in rebatch_by_group(batches, ["block"]):
        byte_offsets = sizes_to_offsets(to_numbers(pc.binary_length(table["piece"])))[
            row_offsets[:-1]
        ]
        chunk_starts = row_offsets[
            np.unique(byte_offsets // SUFFIX_SORT_BYTES, return_index=True)[1]
        ]
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(table)]):
            yield _find_repeats_in_pieces(
                pa.concat_batches(table[start:stop].to_batches()), length, hasher
            )


def _find_candidate_pieces(
    texts_df: DataFrame, length: int, choices: int, crowd: int
) -> DataFrame:
    """Return the pieces of text whose anchors occur more than once, with their block ids."""
    find_runs = partial(_find_runs, length=length, choices=choices)
    runs_df = checkpoint(repartition_texts(texts_df).mapInArrow(find_runs, RUNS_SCHEMA))
    local_block = F.col("doc").bitwiseAND(-1 << POSITION_BITS) + F.floor(
        F.col("start") / PIECE_SPLIT_BYTES
    )
    repeated_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            F.max("periodic").alias("recurs"),
            F.min(local_block).alias("home"),
        )
        .filter((F.col("n") > 1) | F.col("recurs"))
    )
    is_hot = F.col("n") > crowd
    block = F.when(is_hot, F.col("anchor")).otherwise(F.col("home"))
    run = F.struct("start", "windows", block.alias("block"), is_hot.alias("crowded"))
    candidates_df = (
        lookup_join(runs_df, repeated_anchors_df, "anchor", "inner")
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )
    extract = partial(_extract_pieces, length=length)
    return checkpoint(
        texts_df.join(candidates_df.hint("shuffle_hash"), TEXT_KEY).mapInArrow(
            extract, PIECES_SCHEMA
        )
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, crowd: int, block_pieces: int
) -> DataFrame:
    """Return possibly overlapping byte spans that cover exactly the repeated windows."""
    choices = min((length + 1) // 2, STRIDE)
    pieces_df = _find_candidate_pieces(texts_df, length, choices, crowd)
    hot_df = pieces_df.filter("crowded")
    block_dfs = [pieces_df.filter("NOT crowded")]
    span_dfs = []
    digest = F.unhex(F.sha2("piece", 256)).alias("digest")
    stop = (F.col("start") + F.length("piece")).alias("stop")
    # A duplicated piece is a repeat in full. Keep one copy with a null key for others to match.
    key_if_unique = [
        F.when(F.count("*") == 1, F.min(name)).alias(name) for name in TEXT_KEY
    ]
    while True:
        distinct_df = checkpoint(
            hot_df.groupBy("block", "crowded", "piece").agg(
                *key_if_unique, F.min("start").alias("start")
            )
        )
        duplicates_df = distinct_df.filter(F.col("doc").isNull()).select(digest)
        locations_df = hot_df.select(digest, *TEXT_KEY, "start", stop)
        span_dfs.append(
            lookup_join(locations_df, duplicates_df, "digest", "left_semi").drop(
                "digest"
            )
        )
        oversized_df = checkpoint(
            find_oversized_groups(distinct_df, ["block"], block_pieces)
        )
        if choices == 1 or oversized_df.isEmpty():
            block_dfs.append(distinct_df)
            break
        oversized_df = broadcast_if_small(oversized_df)
        choices = max(choices // 4, 1)
        block_dfs.append(distinct_df.join(oversized_df, "block", "left_anti"))
        split_pieces = partial(_split_by_longer_anchor, length=length, choices=choices)
        hot_df = distinct_df.join(oversized_df, "block", "left_semi")
        hot_df = checkpoint(hot_df.mapInArrow(split_pieces, PIECES_SCHEMA))

    partitioned_df = (
        reduce(DataFrame.unionByName, block_dfs)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    span_dfs.append(
        partitioned_df.mapInArrow(
            partial(_find_repeats_in_blocks, length=length), SPANS_SCHEMA
        )
    )
    return reduce(DataFrame.unionByName, span_dfs).filter(F.col("doc").isNotNull())


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per text."""
    window_spec = Window.partitionBy(TEXT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*TEXT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def find_repeats(
    documents: DataFrame,
    length: int = 400,
    *,
    crowd: int = 64,
    block_pieces: int = 2048
) -> DataFrame:
    """Find all spans covered by ``length``-byte substrings that occur more than once.

    Reads ``doc_id`` and ``text``. Returns each input row as the struct ``document``, with its
    maximal repeated ``spans`` as ascending (start, stop) offsets into the text's UTF-8 bytes.
    All occurrences count, including overlapping ones within a text. Matches never cross texts.

    Null, empty and short texts have no spans, and long texts are not truncated. Each row is a
    separate text even if its id is null or duplicated, so identical rows match each other. Empty
    input returns no rows.

    ``crowd`` is the occurrence count above which an anchor is hot and gets its own block.
    ``block_pieces`` is the piece count above which such a block is split. Neither affects the
    result.
    """
    if length < 1:
        raise ValueError("A repeat is at least one byte long.")
    key_cols = [F.xxhash64("doc_id").alias("doc"), F.hash("text").alias("version")]
    texts_df = documents.select(*key_cols, F.col("text").cast("binary").alias("text"))
    spans_df = _merge_overlapping_spans(
        _find_repeated_spans(texts_df, length, crowd, block_pieces)
    )
    return (
        documents.select(*key_cols, F.struct("*").alias("document"))
        .join(spans_df.hint("shuffle_hash"), TEXT_KEY, "left")
        .select("document", F.coalesce("spans", F.array()).alias("spans"))
    )


def _iter_parts_outside_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        offsets = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        yield [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def _rebuild_texts_with_spans(join_parts, text: Column, spans: Column) -> Column:
    """Rebuild each text from the parts outside its spans. Texts without spans stay in the JVM."""

    def rebuild(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(join_parts, _iter_parts_outside_spans(texts, span_lists)), pa.binary()
        )

    content = text.cast("binary")
    has_spans = F.size(spans) > 0
    rebuilt = F.arrow_udf(rebuild, "binary")(F.when(has_spans, content), spans)
    return F.when(has_spans, rebuilt).otherwise(content)


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of a text outside its spans. Spans may split a multi-byte character."""
    return _rebuild_texts_with_spans(b"".join, text, spans)


def _join_valid_utf8(parts: list[bytes]) -> bytes:
    return "".join(part.decode(errors="ignore") for part in parts).encode()


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document, preserving all columns.

    A character is removed entirely if any of its bytes is in a span. Documents that consist only
    of repeats are dropped; those whose text was already null or empty are unchanged.
    """
    text = F.col("document.text")
    spans = F.col("spans")
    first_span = F.get(spans, 0)
    is_fully_repeated = F.coalesce(
        first_span["stop"] - first_span["start"] == F.octet_length(text), F.lit(False)
    )
    deduplicated_text = _rebuild_texts_with_spans(_join_valid_utf8, text, spans).cast(
        "string"
    )
    return (
        find_repeats(documents, length)
        .filter(~is_fully_repeated)
        .select(
            F.col("document").withField("text", deduplicated_text).alias("document")
        )
        .select("document.*")
    )
