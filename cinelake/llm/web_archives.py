"""Write web pages as WARC archives in which each payload is stored once.

Only headers are compared: pages are grouped by the SHA-1 of their payload, the
smallest page id of a group becomes the response, and the others become revisit
records that refer to it.  Every record gets fresh headers and is a gzip member of
its own, so that readers can start at any record.  Spark writes the files, so they
land in any storage it reaches, and a lost task leaves no half-written archive behind.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import text_slices
from cinelake.llm.storage import scratch_path, stored
from cinelake.sources.lake import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
# The text writer ends each value with a separator.  A gzip member ends with the upper byte of its
# content's length, which is zero below 16 MiB, so that byte can be the separator.
MEMBER_END = "\0"
RECORDS_PER_ARCHIVE = 5_000


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every 5 hexadecimal digits are 4 base32 digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: str, digest: str) -> Column:
    """A record name that depends only on the page and its payload."""
    name = F.md5(F.concat_ws(" ", F.col(page).cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``original``, the page that a revisit repeats (null for responses).

    ``headers`` has ``page_id``, ``url``, ``digest`` and ``bytes``.  Payloads of fewer
    than ``min_bytes`` are always stored.
    """
    originals = headers.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("original"))
    repeats = F.when((F.col("bytes") >= min_bytes) & (F.col("page_id") != F.col("original")), F.col("original"))
    return headers.join(originals, "digest", "left").withColumn("original", repeats)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is ``MEMBER_END``."""
    for batch in text_slices(batches, "record"):
        members = []
        for record in batch.column("record").to_pylist():
            member = gzip.compress(record, 6, mtime=0)
            if member[-1]:  # a record of 16 MiB or more; an empty member behind it ends with zero
                member += gzip.compress(b"", mtime=0)
            members.append(member[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0, written: dt.datetime | None = None
) -> None:
    """Write ``pages`` as gzip-compressed WARC 1.1 files to the new folder ``path``.

    Page ids must be unique; a page without one is always stored in full.  Null pages
    have an empty payload.  Line breaks in a URL are dropped.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("html"))
    described = source.select("page_id", "url", base32_sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("bytes"))
    resolved = resolve_revisits(stored(described, "page-headers"), min_bytes).where("original is not null").select("page_id", "original")
    page = source.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).join(resolved, "page_id", "left")

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length("html").cast("string")),
        F.lit("\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    date = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id("page_id", "digest")),
        line("WARC-Date", date),
        F.coalesce(line("WARC-Target-URI", F.translate("url", "\r\n", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id("original", "digest")), line("WARC-Profile", REVISIT_PROFILE))).otherwise(""),
        F.coalesce(line("X-Page-ID", F.col("page_id").cast("string")), F.lit("")),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        "block",
        F.lit(RECORD_END),
    )
    records = page.withColumn("block", block).select(record.cast("binary").alias("record"))
    members = records.mapInArrow(_compress, "member binary").select(F.col("member").cast("string"))  # the bytes stay as they are
    members.write.option("lineSep", MEMBER_END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's headers (names in lower case) and block."""

    def headers() -> dict[str, str]:
        lines = iter(lambda: archive.readline().rstrip(b"\r\n"), b"")
        return {name.lower(): value.strip() for name, _, value in (line.decode().partition(":") for line in lines)}

    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        found = headers()
        block = archive.read(int(found["content-length"]))
        archive.readline(), archive.readline()
        yield found, block


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "record_id", "record_type", "refers_to_id", "payload_bytes", "payload_digest"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for head, block in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                payload, page = block.partition(b"\r\n\r\n")[2], head.get("x-page-id")
                whole = head["warc-type"] == "response"
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else None
                rows.append((page and int(page), head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"), len(payload) if whole else None, digest))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, with revisits resolved to the response they refer to.

    Sizes and digests are computed from the payloads read, a revisit's from that of
    its response; ``refers_to`` is the response's page id.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = stored(
        files.mapInArrow(_read, "page_id long, record_id string, record_type string, refers_to_id string, payload_bytes long, payload_digest string"),
        "archive-records",
    )
    responses = records.where("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "refers_to_id", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("long")).select(columns).unionByName(revisits.select(columns))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
