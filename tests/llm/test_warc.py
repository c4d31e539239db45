import gzip
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, collect_sorted_rows, table
from tillrank.llm import tables
from tillrank.llm.warc_reader import _ArchiveReader, read_warc, resolve_revisits
from tillrank.llm.warc_writer import parse_page_id, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(payload: bytes, record_id: str = "forged") -> bytes:
    """Build a synthetic WARC record, as written by another tool or embedded in a page."""
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n"
    )
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_ignores_records_embedded_in_payloads(
    spark, tmp_path, monkeypatch, compress
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10 * compress)
    nested_records = record(b"inner").decode() * 40
    htmls = [
        None,
        "",
        nested_records,
        nested_records[:-4],
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
    ]
    htmls += [random_text(30_000, 1), *(random_text(n, n) for n in range(40))]
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (-1, None, "no url"),
        (-2, "http://a/\r\n\r\nWARC/1.1", "odd url"),
        rows[4],
        rows[6],
    ]
    pages_df = table(spark, [*rows, (None, "http://a/", "no id")], PAGES_SCHEMA)
    warc_dir = write_warc(pages_df, str(tmp_path / "crawl 1"), compress=compress)

    records_df = resolve_revisits(read_warc(spark, warc_dir, range_bytes=1500))
    result_df = records_df.select(
        parse_page_id(F.col("record_id")),
        parse_page_id(F.col("refers_to")),
        F.col("payload").cast("string"),
    )
    expected = [(i, 6 if i in (4, 5) else None, html or "") for i, _, html in rows]
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)
    warc_bytes = b"".join(
        path.read_bytes() for path in Path(warc_dir).glob("part-*.warc*")
    )
    assert (gzip.decompress(warc_bytes) if compress else warc_bytes).count(
        "é".encode() * 500
    ) == 2


def test_ignores_gzip_members_embedded_in_uncompressed_payload(spark, tmp_path):
    inner_members = gzip.compress(record(b"inner")) * 50
    outer_members = [
        gzip.compress(record(inner_members, f"outer{i}"), compresslevel=0)
        for i in range(3)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(outer_members))
    result_df = read_warc(spark, str(tmp_path), range_bytes=4096).select(
        "record_id", "payload"
    )
    assert collect_sorted_rows(result_df) == [
        (f"<urn:outer{i}>", inner_members) for i in range(3)
    ]


@pytest.mark.parametrize(
    "opening", [b"", b"WARC/1.0\r\nContent-Length: 999999999\r\n\r\n"]
)
def test_rejects_invalid_gzip_member_with_bounded_memory(opening):
    # Synthetic payload with a ~1000x compression ratio, with or without a forged WARC header.
    uncompressed_size = 128 << 20
    compressed = gzip.compress(opening + bytes(uncompressed_size))
    reader = _ArchiveReader(pa.BufferReader(compressed), 0, len(compressed))
    tracemalloc.start()
    try:
        assert reader.successor(0) is None
        assert tracemalloc.get_traced_memory()[1] < uncompressed_size / 2
    finally:
        tracemalloc.stop()


def test_truncated_record_raises_in_strict_mode(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "a.warc").write_bytes(record(b"whole") + record(b"x" * 300)[:-50])
    assert read_warc(spark, str(tmp_path), range_bytes=256, strict=False).count() == 1
    with pytest.raises(Exception, match="no whole WARC record"):
        read_warc(spark, str(tmp_path), range_bytes=256).count()


def test_empty_table_and_existing_output_path(spark, tmp_path):
    assert read_warc(spark, write_warc(table(spark, [], PAGES_SCHEMA))).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))
