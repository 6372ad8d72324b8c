"""WARC archives of page payloads, written and read as a table of chunks.

Spark cuts every payload into rows of a record's id, a chunk's number and the chunk, of bounded size.
Python sees only these rows, and carries the digest from one to the next.
Each chunk is a WARC record: a long payload becomes a first segment and ``continuation``
records, as the format provides.  Spark's text writer and reader move the records, so archives
can lie in any store that Spark reaches, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
# The reader splits archives where a line with the version begins.  A payload that holds such a
# line is cut inside it, so that no segment does; one at its end is completed by the record's end.
SPLIT = b"\n" + VERSION
VERSION_LINE = re.compile(rb"(?<![^\n])WARC/1\.0(?:\r\n|\Z)")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32, as WARC headers write it."""
    digits = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to ``(page_id, url, html)``: for pages whose payload equals that of a
    page with a larger id, the largest such id; else null.

    Payloads of fewer than ``least_bytes`` bytes are never referred to.  A null payload is empty.
    A page without an id neither refers to others nor is referred to; rows that repeat an id
    are records of their own.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("n_bytes"))
    digests = digests.filter(F.col("n_bytes") >= least_bytes)
    latest = digests.groupBy("digest", "n_bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(latest, ["digest", "n_bytes"]).filter("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def chunk_table(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``page_id, url, refers_to, n_bytes, number, chunk``: the payloads of ``(page_id, url, html, refers_to)``
    in rows of at most ``chunk_bytes``, numbered from 0.

    The rows of a page follow one another in one partition.  An empty or null payload has one empty chunk.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    rows = pages.select("page_id", "url", "refers_to", payload).withColumn("n_bytes", F.octet_length("payload"))
    last = F.floor(F.greatest(F.col("n_bytes") - 1, F.lit(0)) / chunk_bytes).cast("int")
    rows = rows.withColumn("number", F.explode(F.sequence(F.lit(0), last)))
    chunk = F.substring("payload", F.col("number") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("chunk")
    return rows.select("page_id", "url", "refers_to", "n_bytes", "number", chunk)


def segments(chunk: bytes) -> Iterator[bytes]:
    """The chunk, cut inside every line that the reader would take for the start of a record."""
    cuts = [0, *(found.start() + 4 for found in VERSION_LINE.finditer(chunk)), len(chunk)]
    return (chunk[start:end] for start, end in pairwise(cuts))


def page_records(rows: Iterable[tuple], date: str) -> Iterator[bytes]:
    """The WARC records of the rows of a :func:`chunk_table`, without the blank lines behind each."""

    def record(kind: str, name: str, url: str | None, block: bytes, **more: object) -> bytes:
        headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": date}
        headers |= {"WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%")}
        headers |= {key.replace("_", "-"): value for key, value in more.items()} | {"Content-Length": len(block)}
        return VERSION + "".join(f"{key}: {value}\r\n" for key, value in headers.items()).encode() + b"\r\n" + block

    digest, read, segment = hashlib.sha1(), 0, 0
    for page_id, url, refers_to, n_bytes, number, chunk in rows:
        if number == 0:
            digest, read, segment = hashlib.sha1(), 0, 0
        name = "" if page_id is None else str(page_id)
        if refers_to is not None:
            digest.update(chunk)
            read += len(chunk)
            if read == n_bytes:
                yield record(
                    "revisit", name, url, b"", WARC_Refers_To=f"<urn:page:{refers_to}>", WARC_Payload_Digest=text_of(digest), X_Payload_Length=n_bytes,
                    WARC_Profile="http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                )
            continue
        for part in segments(chunk):
            digest.update(part)
            read += len(part)
            segment += 1
            # The digest so far; in the last segment it is that of the payload.
            more: dict[str, object] = {"WARC_Segment_Number": segment, "WARC_Payload_Digest": text_of(digest)}
            if read == n_bytes:
                more["WARC_Segment_Total_Length"] = n_bytes + len(HTTP)
            if segment == 1:
                yield record("response", name, url, HTTP + part, Content_Type="application/http;msgtype=response", **more)
            else:
                yield record("continuation", f"{name}:{segment}", url, part, WARC_Segment_Origin_ID=f"<urn:page:{name}>", **more)


def text_of(digest: hashlib._Hash) -> str:
    return "sha1:" + base64.b32encode(digest.digest()).decode()


def write_archives(pages: DataFrame, folder: str, date: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write ``(page_id, url, html, refers_to)`` as gzipped WARC files into a new folder."""

    def to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        for record in page_records(rows, date):
            held.append(record)
            size += len(record)
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pydict({"record": pa.array(held, pa.binary())})
                held, size = [], 0
        yield pa.RecordBatch.from_pydict({"record": pa.array(held, pa.binary())})

    records = chunk_table(pages, chunk_bytes).mapInArrow(to_records, "record binary")
    lines = records.select(F.col("record").cast("string"))
    lines.write.text(folder, compression="gzip", lineSep=RECORD_END)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Digests are taken anew from the chunks in the order of the archive, and an archive whose
    payload does not agree with its headers is an error.
    """
    # A gzipped file is read by one task from its start, so the chunks of a record arrive in order.
    lines = spark.read.text(folder, lineSep=SPLIT.decode()).select(F.col("value").cast("binary"))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return lines.mapInArrow(read_records, schema)


def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, n_bytes = hashlib.sha1(), 0
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for batch in batches:
        found = []
        for line in batch.column(0):
            head, _, rest = line.as_py().partition(b"\r\n\r\n")
            headers = dict(x.split(": ", 1) for x in head.decode().removeprefix(VERSION.decode()).split("\r\n"))
            block = rest[: int(headers["Content-Length"])]
            kind, claimed = headers["WARC-Type"], headers["WARC-Payload-Digest"]
            if kind == "revisit":
                found.append((number_in(headers["WARC-Record-ID"]), int(headers["X-Payload-Length"]), claimed[5:], kind, number_in(headers["WARC-Refers-To"])))
                continue
            if kind == "response":
                digest, n_bytes, page_id = hashlib.sha1(), 0, number_in(headers["WARC-Record-ID"])
                block = block[len(HTTP) :]
            digest.update(block)
            n_bytes += len(block)
            if text_of(digest) != claimed:
                raise ValueError(f"damaged archive record: {headers['WARC-Record-ID']}")
            if "WARC-Segment-Total-Length" in headers:
                found.append((page_id, n_bytes, claimed[5:], "response", None))
        columns = zip(*found) if found else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


def number_in(record_id: str) -> int | None:
    found = re.search(r"-?\d+", record_id)
    return int(found[0]) if found else None
