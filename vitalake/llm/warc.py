"""WARC archives of web pages, written and read with Spark.

Each capture is three records: a request, a response and a metadata record.
Request and metadata name the response in WARC-Concurrent-To.  A page whose
payload was already captured is written as a revisit that refers to the first
capture.  Reading joins the records of a capture into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.common import stored, with_looked_up
from vitalake.session import new_workspace

LEAST_REVISIT_BYTES = 100  # smaller payloads are always written in full
CAPTURED_AT = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, concurrent_to string, refers_to string, "
    "block string, payload_bytes long, payload_digest string, payload binary"
)


def _record(kind: str | Column, record_id: Column, uri: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the empty lines that end it; headers whose value is null are left out."""
    fields = [
        ("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", F.lit(CAPTURED_AT)),
        ("WARC-Target-URI", uri),
        *headers,
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"), block)


def _id(kind: str, *of: Column) -> Column:
    name = F.md5(F.concat_ws("\n", F.lit(kind), *of))
    return F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write pages (page_id, url, html) as gzipped WARC files into the folder ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest page_id is a response and the others revisit it.  A
    null html is an empty payload.  A null url leaves the target out; line
    breaks in a url are percent-encoded.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    size, digest = F.octet_length("html"), F.sha2(F.col("html").cast("binary"), 256)
    marks = stored(pages.select("page_id", size.alias("size"), digest.alias("digest")), "page-digests")
    first = (
        marks.where(F.col("size") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first <> last")
        .drop("last")
    )
    marked = with_looked_up(marks, first, "digest", "page_id").select(
        "page_id", "digest", F.coalesce("first", "page_id").alias("first")
    )
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    capture = _id("capture", F.col("page_id").cast("string"), F.col("digest"))
    original = _id("capture", F.col("first").cast("string"), F.col("digest"))
    again = F.col("first") != F.col("page_id")
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit("\r\n\r\n")
    )
    hashed = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    with_capture = [("WARC-Concurrent-To", capture)]
    records = F.array(
        _record("request", _id("request", capture), uri, with_capture, F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(
            F.when(again, "revisit").otherwise("response"),
            capture,
            uri,
            [hashed, ("WARC-Refers-To", F.when(again, original))],
            F.when(again, head).otherwise(F.concat(head, F.col("html"))),
        ),
        _record("metadata", _id("metadata", capture), uri, with_capture, F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n"))),
    )
    (
        pages.join(marked.distinct(), "page_id")
        .select(F.explode(records).alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .text(path)
    )


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers in lower case, block) of each record of an open WARC file."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


def _rows(with_payload: bool):
    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind = headers["warc-type"]
        payload, size, digest = None, None, None
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            block = block[: len(block) - size]
        elif kind == "revisit":
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
        return (
            headers["warc-record-id"],
            kind,
            headers.get("warc-target-uri"),
            headers.get("warc-concurrent-to"),
            headers.get("warc-refers-to"),
            block.decode("utf-8", "replace"),
            size,
            digest,
            payload if with_payload else None,
        )

    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content)
                archive = gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
                rows, held = [], 0
                for headers, block in parse_records(archive):
                    rows.append(row(headers, block))
                    held += len(block)
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    return run


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files in ``path``, gzipped or not.

    ``payload_bytes`` and ``payload_digest`` are worked out from the payload
    read; revisits have the digest from their header.  A file is one task's
    input, so archives should be of moderate size.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_rows(with_payload), RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join request, response and metadata records into one nested row per capture.

    Columns: capture_id, uri, request, response, metadata (structs; null where
    an archive lacks the record) and original (the capture that a revisit
    refers to).  Records that an archive holds twice count once.
    """
    unique = records.dropDuplicates(["record_id"])

    def part(kind: str) -> DataFrame:
        return unique.where(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("capture_id"), F.struct("record_id", "block").alias(kind)
        )

    responses = unique.where("record_type in ('response', 'revisit')").withColumn("capture_id", F.col("record_id"))
    originals = (
        responses.where("record_type = 'response'")
        .join(part("metadata"), "capture_id", "left")
        .select(
            F.col("capture_id").alias("refers_to"),
            F.struct("capture_id", "metadata", "payload_bytes").alias("original"),
        )
    )
    response = F.struct("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
    return (
        with_looked_up(responses, originals, "refers_to", "record_id")
        .select("capture_id", "uri", response.alias("response"), "original")
        .join(part("request"), "capture_id", "left")
        .join(part("metadata"), "capture_id", "left")
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages as WARC files, read them back, and describe each page's payload.

    Returns page_id, payload_bytes, payload_digest (SHA-256), record_type, and
    refers_to (the page that a revisit repeats).
    """
    path = new_workspace(pages.sparkSession, "warc")
    write_archives(pages, path)
    captures = assemble_captures(stored(read_records(pages.sparkSession, path, with_payload=False), "records"))

    def page(metadata: str) -> Column:
        return F.regexp_extract(F.col(f"{metadata}.block"), r"page-id: (-?\d+)", 1).cast("long")

    return captures.select(
        page("metadata").alias("page_id"),
        F.coalesce("response.payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        page("original.metadata").alias("refers_to"),
    )
