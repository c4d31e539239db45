"""Write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

import gzip
import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.llm.tables import broadcast_if_small, checkpoint
from tillrank.session import get_shared_dir
from tillrank.sources import files

CRLF = "\r\n"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: Column) -> Column:
    """Return the WARC record ID for a page."""
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def parse_page_id(warc_record_id: Column) -> Column:
    """Extract the page ID from a ``record_id``, returning null for IDs from other writers."""
    return F.regexp_extract(warc_record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def _escape_line_breaks(url: Column) -> Column:
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _format_record(captured_at: datetime) -> Column:
    """Serialize a page as a WARC record, excluding the two trailing CRLFs."""
    is_revisit = F.coalesce(F.col("original") > F.col("page_id"), F.lit(False))
    block = F.concat(
        F.lit(HTTP_HEADER), F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(F.col("page_id")),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_line_breaks(F.coalesce("url", F.lit("about:blank"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, record_id(F.col("original"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(CRLF))
    return F.concat(header.cast("binary"), block)


def _to_gzip_members(records: pa.Array) -> pa.Array:
    """Terminate each record and compress it as a gzip member, dropping the final zero byte.

    The text writer restores that byte as its line separator. It is the high byte of the gzip size
    field and can be nonzero from 16 MiB up, in which case an empty member is appended to supply it.
    """
    members = (
        gzip.compress(r + 2 * CRLF.encode(), 6, mtime=0) for r in records.to_pylist()
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(m + empty_member if m[-1] else m)[:-1] for m in members], pa.binary()
    )


def write_warc(
    pages: DataFrame,
    output_dir: str | None = None,
    *,
    min_revisit_bytes: int = 1000,
    compress: bool = False,
    captured_at: datetime | None = None,
) -> str:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the output directory.

    ``output_dir`` must not exist and defaults to a new path under the shared directory. Spark's
    text writer produces one archive per task, so a lost executor leaves no partial file. With
    ``compress``, each record is a gzip member. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest ID is written as a response and the rest as revisits.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs
    is percent-encoded. Duplicate rows are preserved, and rows with a null ID are dropped. Empty
    input produces an empty archive.
    """
    spark = pages.sparkSession
    output_dir = output_dir or f"{get_shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    ).dropna(subset="page_id")
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    record = _format_record(captured_at or datetime.now(UTC))
    line_sep, suffix = ("\0", ".warc.gz") if compress else (2 * CRLF, ".warc")
    content = F.arrow_udf(_to_gzip_members, "binary")(record) if compress else record
    joined = hashed_pages.join(
        broadcast_if_small(checkpoint(originals)), "digest", "left"
    )
    joined.select(content.cast("string")).write.text(output_dir, "none", line_sep)
    for path in files.matching(spark, f"{output_dir}/part-*.txt"):
        files.rename(spark, path, path.removesuffix(".txt") + suffix)
    return output_dir
