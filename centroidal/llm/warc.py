"""Web archives: write pages as WARC files and put segmented records together again.

Spark's text writer stores the records, so archives can lie on any file
system that Spark writes to. A record block longer than ``segment_bytes``
is stored as a first segment and ``continuation`` records, as the WARC
standard has it; the segments of one record may lie in different files.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.rows import with_row_key
from centroidal.session import fresh_dir
from centroidal.sources.tables import read_table

VERSION = b"WARC/1.1"
END = b"\r\n\r\n"
CHUNK_BYTES = 8192
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema(
    [
        ("origin", pa.string()),
        ("segment", pa.int64()),
        ("total_bytes", pa.int64()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("block", pa.binary()),
    ]
)
PAGES = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("complete", pa.bool_()),
        ("payload", pa.binary()),
    ]
)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame a payload in HTTP chunked transfer coding."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes | None:
    """The payload in a chunked body, or None if the framing is broken or cut short."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2 : at])
        at += 2
    return None


def _header(fields: dict) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in fields.items() if v is not None)]
    return b"\r\n".join(lines) + b"\r\n\r\n"


def _record_id(row: int) -> str:
    return f"<urn:x-archive:page:{row}>"


def _field_text(value: str | None) -> str | None:
    """A header value on one line: line ends and per cent signs are escaped."""
    return value and value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _page_records(row: dict, segment_bytes: int, date: str) -> Iterator[bytes]:
    """The records of one page, each without the blank lines that end it."""
    payload = (row["html"] or "").encode()
    revisit = row["first_row"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["_row"]),
        "WARC-Date": date,
        "WARC-Target-URI": _field_text(row["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(row["first_row"]) if revisit else None,
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": row["refers_to"],
        "Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if not revisit:
        block += to_chunks(payload)
    cuts = range(0, len(block), segment_bytes)
    for n, at in enumerate(cuts, 1):
        if n > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"{_record_id(row['_row'])[:-1]}:{n}>",
                "WARC-Date": date,
                "WARC-Target-URI": _field_text(row["url"]),
                "WARC-Segment-Origin-ID": _record_id(row["_row"]),
            }
        if len(cuts) > 1:
            fields["WARC-Segment-Number"] = n
            fields["WARC-Segment-Total-Length"] = len(block) if n == len(cuts) else None
        part = block[at : at + segment_bytes]
        yield _header(fields | {"Content-Length": len(part)}) + part


def first_copies(pages: DataFrame) -> DataFrame:
    """``_row, first_row, refers_to`` of each page whose payload an earlier row has too."""
    light = pages.select("_row", "page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    firsts = (
        light.groupBy("digest")
        .agg(F.min(F.struct("_row", "page_id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    return (
        light.join(firsts, "digest")
        .where(F.col("_row") > F.col("first._row"))
        .select("_row", F.col("first._row").alias("first_row"), F.col("first.page_id").alias("refers_to"))
    )


def write_archive(
    pages: DataFrame, path: str, segment_bytes: int = 32768, records_per_file: int = 2048, written: datetime | None = None
) -> None:
    """Write ``page_id, url, html`` rows as gzipped WARC files under ``path``.

    Of pages with equal html (null counts as empty) the one with the least
    page_id is a ``response``; the others are ``revisit`` records that name it.
    Pages with a null or repeated page_id are archived too; among equal ids
    the order is that of :func:`with_row_key`. A file holds at most
    ``records_per_file`` blocks of ``segment_bytes``. All records bear the
    date ``written``, by default now.
    """
    spark = pages.sparkSession
    date = (written or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed = with_row_key(pages.select("page_id", "url", "html"), "page_id")
    # Stored, so that its size is known: a short list is broadcast, a long one makes Spark shuffle the pages.
    copies = fresh_dir(spark, "page-copies")
    first_copies(keyed).write.parquet(copies)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            held = 0
            for i in range(batch.num_rows):
                for record in _page_records(batch.slice(i, 1).to_pylist()[0], segment_bytes, date):
                    found.append(record)
                    held += len(record)
                if held > 4 << 20 or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])
                    found, held = [], 0

    (
        keyed.join(spark.read.parquet(copies), "_row", "left")
        .mapInArrow(records, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", END.decode())
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _unzipped(data: bytes, piece: int = 1 << 20) -> Iterator[bytes]:
    """The content of gzip members, piece by piece."""
    while data:
        reader = zlib.decompressobj(31)
        part = reader.decompress(data, piece)
        while part:
            yield part
            part = reader.decompress(reader.unconsumed_tail, piece)
        data = reader.unused_data


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in a gzipped archive file."""
    pieces, held = _unzipped(data), bytearray()

    def fill(n: int) -> bool:
        while len(held) < n:
            part = next(pieces, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while fill(1):
        while (end := held.find(END)) < 0:
            if not fill(len(held) + 1):
                raise ValueError("an archive ends within a record header")
        lines = held[:end].decode().split("\r\n")
        if lines[0] != VERSION.decode():
            raise ValueError(f"no WARC record where one should start: {lines[0][:40]!r}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        stop = end + 4 + int(fields["Content-Length"])
        if not fill(stop + 4):
            raise ValueError("an archive ends within a record block")
        yield fields, bytes(held[end + 4 : stop])
        del held[: stop + 4]


def _number(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _record_row(fields: dict[str, str], block: bytes) -> dict:
    url = fields.get("WARC-Target-URI")
    return {
        "origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
        "segment": _number(fields, "WARC-Segment-Number"),
        "total_bytes": _number(fields, "WARC-Segment-Total-Length"),
        "page_id": _number(fields, "Page-ID"),
        "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "record_type": fields["WARC-Type"],
        "refers_to": _number(fields, "Refers-To-Page-ID"),
        "payload_bytes": _number(fields, "Payload-Length"),
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
        "block": block,
    }


def _page_row(record: dict, block: bytes | None) -> dict:
    """A page from its first record and its whole block (None if segments are missing)."""
    row = {f: record[f] for f in PAGES.names if f in record} | {"complete": block is not None, "payload": None}
    if block is not None and record["record_type"] != "revisit":
        head, _, body = block.partition(END)
        payload = from_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body
        row |= {"complete": payload is not None, "payload": payload}
        if payload is not None:
            row |= {"payload_bytes": len(payload), "payload_digest": payload_digest(payload)}
            row["complete"] = row["payload_digest"] == record["payload_digest"]
    return row


def _batches(rows: Iterator[dict], schema: pa.Schema, content: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[content] or b"")
        if size > limit or len(held) >= 5000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _joined(parts: list[dict]) -> bytes | None:
    """The block of ordered segments if they are 1, 2, ... and as long as the last one says."""
    block = b"".join(p["block"] for p in parts)
    whole = [p["segment"] for p in parts] == list(range(1, len(parts) + 1))
    return block if whole and parts[-1]["total_bytes"] == len(block) else None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from gzipped WARC files: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, complete, payload``.

    Whole records are decoded where they are read. Segments are grouped by
    the id of the record they belong to, ordered by segment number, checked
    against the stated total length and then decoded, so only segmented
    records are shuffled. ``complete`` is false, and the payload null or
    unproven, where a segment is missing or repeated or the payload does not
    match its digest. Revisits have no payload; length and digest are those
    their record states.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")

    def rows(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[dict]:
        for batch in batches:
            for content in batch.column(0):
                for fields, block in parse_records(content.as_py()):
                    if ("WARC-Segment-Number" in fields) == segmented:
                        yield _record_row(fields, block)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_page_row(r, r["block"]) for r in rows(batches, False)), PAGES, "payload")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(rows(batches, True), RECORDS, "block")

    def reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (batch.slice(i, 1).to_pylist()[0]["parts"] for batch in batches for i in range(batch.num_rows))
        yield from _batches((_page_row(parts[0], _joined(parts)) for parts in groups), PAGES, "payload")

    first: list[Column] = [F.col("segment"), *(F.col(c) for c in RECORDS.names if c not in ("segment", "origin"))]
    grouped = (
        files.mapInArrow(segments, _ddl(RECORDS))
        .groupBy("origin")
        .agg(F.sort_array(F.collect_list(F.struct(*first))).alias("parts"))
        .select("parts")
    )
    return files.mapInArrow(whole, _ddl(PAGES)).unionByName(grouped.mapInArrow(reassembled, _ddl(PAGES)))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the ``pages`` table as WARC files and list what the archives hold, one row per page."""
    path = fresh_dir(spark, "warc")
    write_archive(read_table(spark, base, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "complete"
    )
