"""Read WARC archives in parallel byte ranges, with verified record boundaries.

A payload may contain a record header or even a whole archive, so pattern matching alone yields
false positives. Each task therefore only lists the *candidate* records in its range, along with
their successor offsets. A candidate is a real record if the successor chain from the start of the
file reaches it. Pointer jumping resolves that chain in O(log n) steps, first within each range and
then across the ranges of all files.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillrank.llm.tables import checkpoint
from tillrank.operators.skew import lookup_join
from tillrank.session import get_parallelism

GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"
VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r\n")
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
MAX_HEADER_BYTES = 16 << 20
READ_BYTES = 1 << 13
RANGES_PER_TASK = 8
RECORDS_PER_BATCH = 1024
RANGE_EXITS_SCHEMA = "path string, offset bigint, successor bigint"
RECORDS_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, refers_to string, "
    "url string, headers map<string, string>, payload binary"
)


def _parse_record_size(head: bytes) -> int | None:
    """Return the declared record size, including header and trailing CRLFs, or None if invalid."""
    header_size = head.find(HEADER_TERMINATOR) + len(HEADER_TERMINATOR)
    length_match = VERSION_LINE_PATTERN.match(head) and CONTENT_LENGTH_PATTERN.search(
        head, 0, header_size
    )
    return (
        header_size + int(length_match[1]) + len(HEADER_TERMINATOR)
        if length_match
        else None
    )


class _ArchiveReader:
    """Random-access reader for an open archive that buffers one byte range in memory."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.file = file
        self.size = file.size()
        self.start = start
        self.stop = stop
        self.compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self.held = file.read_at(stop - start + READ_BYTES, start)

    def read(self, offset: int, size: int) -> bytes:
        if offset + size <= self.start + len(self.held):
            return self.held[offset - self.start : offset - self.start + size]
        return self.file.read_at(size, offset) if offset < self.size else b""

    def candidates(self) -> list[int]:
        magic = re.escape(GZIP_MAGIC) if self.compressed else VERSION_LINE_PATTERN
        offsets = (
            self.start + match.start() for match in re.finditer(magic, self.held)
        )
        return [offset for offset in offsets if offset < self.stop]

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int | None]]:
        """Decompress the gzip member at ``offset``, yielding ``(data, end)`` in bounded chunks.

        ``end`` is the member's end offset on the last chunk of a complete member, otherwise None.
        """
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof and (chunk := self.read(offset, READ_BYTES)):
            try:
                data = decompressor.decompress(chunk)
            except zlib.error:
                return
            offset += len(chunk)
            yield data, (
                offset - len(decompressor.unused_data) if decompressor.eof else None
            )

    def _member_end(self, offset: int) -> int | None:
        """Return the gzip member's end offset if it is empty or contains exactly one record.

        A payload may contain a decompression bomb, so only the header is buffered and
        decompression stops once the output exceeds the declared record size.
        """
        head, size, declared_size = b"", 0, None
        for data, end in self._inflate(offset):
            size += len(data)
            if declared_size is None:
                head += data
                if end or HEADER_TERMINATOR in head or len(head) >= MAX_HEADER_BYTES:
                    declared_size = _parse_record_size(head) or 0
            if end or (declared_size is not None and size > declared_size):
                return end if size == declared_size else None
        return None

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or None if it is malformed."""
        if self.compressed:
            return self._member_end(offset)
        read_size = READ_BYTES
        while (
            HEADER_TERMINATOR not in (head := self.read(offset, read_size))
            and read_size < MAX_HEADER_BYTES
        ):
            read_size *= 4
        size = _parse_record_size(head)
        is_terminated = (
            size
            and self.read(
                offset + size - len(HEADER_TERMINATOR), len(HEADER_TERMINATOR)
            )
            == HEADER_TERMINATOR
        )
        return offset + size if is_terminated else None

    def record(self, offset: int, end: int) -> bytes:
        if self.compressed:
            return b"".join(data for data, _ in self._inflate(offset))
        return self.read(offset, end - offset)


def _open_archives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, _ArchiveReader]]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        uri = re.sub(r"^s3[an]:", "s3:", quote(byte_range["path"], safe=":/@"))
        filesystem, path = FileSystem.from_uri(uri)
        with filesystem.open_input_file(path) as file:
            yield byte_range, _ArchiveReader(
                file, byte_range["start"], byte_range["stop"]
            )


def _find_exit_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the offset where each candidate's chain exits its range, skipping broken chains."""
    for byte_range, reader in _open_archives(batches):
        links = [
            (offset, end)
            for offset in reader.candidates()
            if (end := reader.successor(offset))
        ]
        if links:
            offsets, successors = np.array(links).T
            next_idx = np.minimum(offsets.searchsorted(successors), len(links) - 1)
            tail_idx = np.where(
                offsets[next_idx] == successors, next_idx, np.arange(len(links))
            )
            for _ in range(len(links).bit_length()):
                tail_idx = tail_idx[tail_idx]
            exit_mask = successors[tail_idx] >= byte_range["stop"]
            paths = pa.repeat(byte_range["path"], int(exit_mask.sum()))
            columns = [paths, offsets[exit_mask], successors[tail_idx][exit_mask]]
            yield pa.record_batch(columns, ["path", "offset", "successor"])


def _resolve_entry_offsets(ranges: DataFrame, max_ranges_per_file: int) -> DataFrame:
    """Return the ``offset`` where the record chain from the start of a file enters each range."""
    reachable = ranges.filter("start = 0").select(
        "path", F.col("start").alias("offset")
    )
    if max_ranges_per_file < 2:
        return reachable
    join_keys = ["path", "offset"]
    exits = checkpoint(ranges.mapInArrow(_find_exit_offsets, RANGE_EXITS_SCHEMA))
    candidate_entries = (
        exits.select("path", F.col("successor").alias("offset"))
        .union(reachable)
        .distinct()
    )
    jumps = checkpoint(exits.join(candidate_entries, join_keys, "left_semi"))
    for remaining_rounds in reversed(range((max_ranges_per_file - 1).bit_length())):
        next_offsets = jumps.join(reachable, join_keys).select(
            "path", F.col("successor").alias("offset")
        )
        reachable = checkpoint(reachable.union(next_offsets).hint("rebalance"))
        if remaining_rounds:
            next_hops = jumps.toDF("path", "successor", "beyond")
            two_hops = jumps.join(next_hops, ["path", "successor"])
            jumps = checkpoint(
                two_hops.select(*join_keys, F.col("beyond").alias("successor"))
            )
    return reachable


def _parse_record(record: bytes) -> dict:
    header, _, block = record[: -len(HEADER_TERMINATOR)].partition(HEADER_TERMINATOR)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": block.partition(HEADER_TERMINATOR)[2] if is_http else block,
    }


def _iter_range_records(
    byte_range: dict, reader: _ArchiveReader, strict: bool
) -> Iterator[dict]:
    """Yield the records that start in a byte range, beginning at its verified entry offset."""
    offset = byte_range["offset"]
    while offset < byte_range["stop"] and (end := reader.successor(offset)):
        if record := reader.record(offset, end):
            yield {
                "path": byte_range["path"],
                "offset": offset,
                **_parse_record(record),
            }
        offset = end
    if strict and offset < byte_range["stop"]:
        raise ValueError(
            f"{byte_range['path']} holds no whole WARC record at byte {offset}."
        )


def _read_ranges(batches: Iterable[pa.RecordBatch], schema: pa.Schema, strict: bool):
    for byte_range, reader in _open_archives(batches):
        for records in batched(
            _iter_range_records(byte_range, reader, strict), RECORDS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(records, schema)


def read_warc(
    spark: SparkSession,
    input_dir: str,
    *,
    range_bytes: int = 4 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read a directory of WARC archives, uncompressed or gzipped per record, one row per record.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``headers`` keyed by lowercase name, and ``payload`` with any HTTP header stripped. Records may
    exceed ``range_bytes``. Missing fields are null, and empty files produce no rows. A malformed or
    truncated record fails the read if ``strict``; otherwise the rest of that file is skipped.
    Executors open the files with PyArrow, so they must be on a filesystem it supports.
    """
    archives = spark.read.format("binaryFile").load(input_dir).filter("length > 0")
    archives = checkpoint(archives.select("path", "length"))
    ranges_per_file = F.ceil(F.col("length") / range_bytes)
    total_ranges, max_ranges_per_file = (
        n or 0
        for n in archives.agg(F.sum(ranges_per_file), F.max(ranges_per_file)).first()
    )
    num_partitions = max(
        total_ranges // RANGES_PER_TASK,
        min(total_ranges, 2 * get_parallelism(archives)),
        1,
    )

    stop = F.least(F.col("start") + range_bytes, "length").alias("stop")
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes)
    )
    ranges = archives.withColumn("start", F.explode(starts)).select(
        "path", "start", stop
    )
    resolved_ranges = (
        _resolve_entry_offsets(ranges.repartition(num_partitions), max_ranges_per_file)
        .join(archives, "path")
        .filter("offset < length")
        .withColumn("start", F.col("offset") - F.col("offset") % range_bytes)
        .select("path", "start", stop, "offset")
    )
    read_partition = partial(
        _read_ranges,
        schema=to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA)),
        strict=strict,
    )
    return resolved_ranges.repartition(num_partitions).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the record it refers to, or with null if not found.

    ``records`` is scanned three times, so materialize it first if it is expensive to compute.
    """
    join_key = F.struct(
        F.col("record_id"), F.col("headers")["warc-payload-digest"].alias("digest")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.filter(~is_revisit)
        .groupBy(join_key.alias("key"))
        .agg(F.first(F.struct(*columns)).alias("original"))
    )
    revisits = records.filter(is_revisit).select(
        join_key.withField("record_id", F.col("refers_to")).alias("key"),
        F.struct("*").alias("own"),
    )
    resolved = lookup_join(revisits, originals, "key").select(
        [
            F.col("original" if c in columns else "own")[c].alias(c)
            for c in records.columns
        ]
    )
    return records.filter(~is_revisit).union(resolved)
