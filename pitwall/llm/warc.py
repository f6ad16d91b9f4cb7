"""WARC archives in which repeated payloads are stored once.

Only headers are shuffled by payload digest to find the first capture of each payload. That one
becomes a ``response`` record with its payload; later ones become ``revisit`` records that name it.
Every record is a gzip member of its own, so a reader can start at any of them. Spark's text writer joins
the members, so archives have the usual guarantees of a Spark write: a task that fails or runs twice leaves
no partial or repeated records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.shared import in_small_batches

HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
READ_BYTES = 1 << 20
#: About how much text of pages one archive holds.
FILE_BYTES = 256 << 20
#: The writer puts this after every record. It is the last byte of each gzip member, whose size field ends with it.
LAST_BYTE = b"\0"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32, as WARC headers carry it."""
    text = F.upper(F.sha1(payload))
    parts = [F.lpad(F.conv(F.substring(text, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def resolve_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Per page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Of pages with equal payloads of at least ``min_payload_bytes``, the one with the smallest
    ``page_id`` is the response and the others revisit it. A null ``html`` is an empty payload. Rows
    that repeat the smallest ``page_id`` are all responses; a page without an id revisits others only.
    """
    payload = F.coalesce("html", F.lit(""))
    heads = pages.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"),
                         payload_digest(payload).alias("payload_digest"))
    first = heads.groupBy("payload_digest").agg(F.min("page_id").alias("_first"))
    again = (F.col("payload_bytes") >= min_payload_bytes) & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return heads.join(first, "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("_first")).alias("refers_to"),
    )


@F.arrow_udf(T.BinaryType())
def _members(records: pa.Array) -> pa.Array:
    """Each record as a gzip member, without the last byte."""
    out = []
    for record in records.cast(pa.binary()):
        member = gzip.compress(record.as_py(), 6, mtime=0)
        # The size of a record of 16 MB or more ends with another byte; an empty member after it doesn't.
        out.append((member if member.endswith(LAST_BYTE) else member + EMPTY_MEMBER)[:-1])
    return pa.array(out, pa.binary())


def write_archives(pages: DataFrame, path: str, min_payload_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives in ``path``.

    See ``resolve_revisits`` for which pages become revisits. Line breaks in a URL are escaped, and a
    page without a URL gets no target header. An archive gets as many records as hold ``file_bytes`` of payload on
    average; pages come in the order of a hash, so archives differ little. Spark names the files, ``part-*.txt``,
    though each is a gzipped archive. An empty table gives an empty folder.
    """
    mean = pages.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)))).first()[0] or 0
    records_per_file = max(1, round(file_bytes / (mean + 500)))  # with about 500 bytes of headers
    kinds = resolve_revisits(pages, min_payload_bytes).select(
        F.col("page_id").alias("_id"), "payload_bytes", "payload_digest", "record_type", "refers_to").distinct()
    digest = payload_digest(F.coalesce("html", F.lit("")))
    rows = pages.select("page_id", "url", "html").join(
        kinds,
        F.col("page_id").eqNullSafe(F.col("_id")) & (digest == F.col("payload_digest")))
    revisit = F.col("record_type") == "revisit"
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("payload_bytes"), F.lit(END + END))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.col("record_type"),
        F.lit(f"{END}WARC-Record-ID: "), urn(F.col("page_id")),
        F.lit(f"{END}WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit(f"{END}WARC-Target-URI: "), address), F.lit("")),
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"{END}WARC-Profile: {PROFILE}{END}WARC-Refers-To: "), urn(F.col("refers_to"))))
        .otherwise(""),
        F.lit(f"{END}Content-Type: application/http; msgtype=response{END}Content-Length: "), length,
        F.lit(END + END), http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))), F.lit(END + END),
    )
    (in_small_batches(rows).select(_members(record).cast("string").alias("value")).write.option("lineSep", LAST_BYTE.decode())
     .option("maxRecordsPerFile", records_per_file).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """The header lines up to the next empty line, by lower-case name; the first line is under ''."""
    out = {}
    for line in iter(stream.readline, b""):
        if not (line := line.rstrip(b"\r\n").decode("utf-8", "replace")):
            break
        name, _, value = line.partition(": ")
        out[name.lower() if out else ""] = value if out else line
    return out


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _records(content: bytes) -> Iterator[dict]:
    """The records of one archive, read by their lengths, with digests taken from the payloads read."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), READ_BYTES)
    while head := _headers(stream):
        http = _headers(stream)
        size = int(http["content-length"])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response":
            payload = stream.read(size)
            size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
        stream.read(4)
        yield {"page_id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
               "refers_to": _page(head.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; each file is read as a stream by one task."""
    def read(batches):
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(list(_records(content.as_py())), schema=kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, FIELDS)
