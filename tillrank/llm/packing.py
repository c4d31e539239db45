"""Pack tokenized documents into fixed-length training sequences with minimal padding.

Each document is split into full-length pieces and a shorter remainder. Only the histogram of piece
lengths is collected to the driver to build the plan (see ``packing_plan``). Each piece is then
assigned a position based on its index among the pieces of the same length.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.llm.packing_plan import PackingSlot, plan_slots
from tillrank.llm.tables import checkpoint, repartition_texts
from tillrank.llm.texts import concat_ranges, slice_by_bytes
from tillrank.llm.tokens import TextEncoder, read_tokenizer_definition
from tillrank.session import create_small_dataframe

ENCODE_BATCH_BYTES = 4 << 20
PIECES_PER_BATCH = 2048
MAX_SLICES = 50_000
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def _tokenize_and_split(
    texts: DataFrame, tokenizer_definition: str, window: int, separator: int
) -> DataFrame:
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for sub_batch in (
            b[rows]
            for b in batches
            for rows in slice_by_bytes(b["text"], ENCODE_BATCH_BYTES)
        ):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(sub_batch["text"])
            ids, token_counts = (
                np.insert(ids, offsets[1:], separator),
                np.diff(offsets) + 1,
            )
            piece_counts = -(-token_counts // window)
            rows = np.repeat(np.arange(len(sub_batch)), piece_counts)
            starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(token_counts[rows] - starts, window)
            pieces = [
                piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
            ]
            columns = [
                sub_batch["doc_id"].take(rows),
                starts,
                lengths,
                token_counts[rows],
                pieces,
            ]
            table = pa.table(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )
            yield from table.to_batches(PIECES_PER_BATCH)

    return repartition_texts(texts).mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _add_index_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add ``number``, a zero-based index among the pieces of the same length.

    Frequent lengths are hash-partitioned into slices to avoid skew. The slice count exceeds the
    number of lengths by at most ``MAX_SLICES``, which bounds the size of the broadcast.
    """
    rows_per_slice = max(64, -(-int(histogram.sum()) // MAX_SLICES))
    slice_counts = enumerate((1 + histogram // rows_per_slice).tolist())
    slice_counts_df = create_small_dataframe(
        pieces.sparkSession, slice_counts, "length bigint, slices bigint"
    )
    sliced = pieces.join(F.broadcast(slice_counts_df), "length").withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "start"), F.col("slices"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        sliced.groupBy("length", "slice").count().withColumn("earlier", preceding_count)
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    return sliced.join(F.broadcast(slice_offsets), ["length", "slice"]).select(
        *pieces.columns,
        (F.col("earlier") + F.row_number().over(slice_window) - 1).alias("number"),
    )


def _split_at_sequence_boundaries(
    positioned_pieces: DataFrame, window: int
) -> DataFrame:
    """Convert ``position`` to a sequence id and offset, splitting pieces that cross a boundary."""
    length = F.col("length")
    skipped = F.col("skipped")
    capacity = window - F.col("position") % window
    split_offsets = F.when(length > capacity, F.array(F.lit(0), capacity)).otherwise(
        F.array(F.lit(0))
    )
    split_length = F.when(skipped == 0, F.least(length, capacity)).otherwise(
        length - skipped
    )
    bytes_per_id = F.expr("octet_length(ids) DIV length")
    ids = F.substring(
        "ids",
        (skipped * bytes_per_id + 1).cast("int"),
        (split_length * bytes_per_id).cast("int"),
    )
    return positioned_pieces.withColumn("skipped", F.explode(split_offsets)).select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        split_length.alias("length"),
        "doc_tokens",
        F.expr(f"(position + skipped) DIV {window}").alias("sequence_id"),
        ((F.col("position") + skipped) % window).alias("offset"),
        ids.alias("ids"),
    )


def pack_documents(
    documents: DataFrame,
    window: int = 1024,
    *,
    tokenizer: str | None = None,
    separator: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``separator`` and pack into ``window``-token sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as
    little-endian uint16 (uint32 for vocabularies larger than 65,536). Sequences are numbered
    from 0 and filled contiguously; all but the last need at most about 1% padding.
    ``tokenizer`` is the path to a tokenizer file (see ``read_tokenizer_definition``).

    A null or empty text yields only the separator. Rows with null or duplicate ids are packed
    too. The result is independent of partitioning, and empty input returns no rows.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    texts = documents.select(doc_id, F.make_valid_utf8("text").alias("text"))
    pieces = checkpoint(
        _tokenize_and_split(
            texts, read_tokenizer_definition(tokenizer), window, separator
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    schema = ", ".join(f"{name} bigint" for name in PackingSlot._fields)
    slots = create_small_dataframe(
        documents.sparkSession, plan_slots(histogram), schema
    )
    position = F.expr("position + n DIV together * stride + n % together * length")
    positioned_pieces = (
        _add_index_within_length(pieces, histogram)
        .join(F.broadcast(slots), "length")
        .filter("number >= first AND number < stop")
        .withColumn("n", F.col("number") - F.col("first"))
        .withColumn("position", position)
    )
    return _split_at_sequence_boundaries(positioned_pieces, window)


def token_ids_checksum(ids: Column, length: Column) -> Column:
    """Compute the CRC-32 of a piece's ids as little-endian uint32, regardless of stored width."""

    def compute_checksums(pieces: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(pieces.to_pylist(), lengths.to_pylist())
        id_arrays = (np.frombuffer(piece, f"<u{len(piece) // n}") for piece, n in rows)
        return pa.array(
            [zlib.crc32(piece.astype("<u4")) for piece in id_arrays], pa.int64()
        )

    return F.arrow_udf(compute_checksums, "bigint")(ids, length)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and ordered ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
