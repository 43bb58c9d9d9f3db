"""Write web pages to WARC archives and read archives back.

Long records are cut into segments.  When an archive is read, the segments of a
record are grouped by the record they continue, ordered by number, checked
against the total length and joined; then the HTTP response's chunked framing
is decoded.  Archives are gzip files written and read through Spark's text
source, so they work on any storage that Spark knows and a lost task leaves no
half-written archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.session import work_dir
from cellar.sources.tables import read_table

# What every record begins with, whichever 1.x version follows.
VERSION = b"WARC/1."
RECORD_END = "\r\n\r\n"
SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024

PARSED = (
    "record_id string, record_type string, segment int, total_length long, page_id long, refers_to long,"
    " digest string, block binary"
)
RECORD = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, complete boolean"


def header_lines(fields: dict[str, object]) -> bytes:
    """``name: value`` lines; line breaks inside values become spaces, missing values are left out."""
    lines = (f"{name}: {' '.join(str(value).splitlines())}\r\n" for name, value in fields.items() if value is not None)
    return "".join(lines).encode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP chunked framing of a payload."""
    parts = [payload[at : at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def dechunked(body: bytes) -> bytes | None:
    """The payload inside chunked framing, or None if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def records_of(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, or a response in one or more segments."""
    payload = page["payload"]
    about = {
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    record_id = f"<{uuid.uuid4().urn}>"
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"] is not None:
        block = status + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": record_id, **about,
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      "WARC-Refers-To-Page-ID": page["refers_to"]}, block)
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    for number, segment in enumerate(segments, 1):
        fields: dict[str, object] = {"WARC-Segment-Number": number} if len(segments) > 1 else {}
        if number == len(segments) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        if number == 1:
            yield record({"WARC-Type": "response", "WARC-Record-ID": record_id, **about, **fields}, segment)
        else:
            yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date,
                          "WARC-Segment-Origin-ID": record_id, **fields}, segment)


def record(fields: dict[str, object], block: bytes) -> bytes:
    return VERSION + b"1\r\n" + header_lines(fields | {"Content-Length": len(block)}) + b"\r\n" + block


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) as gzip files below ``path``.

    Of pages with equal html the one with the smallest page_id is written in
    full (a NULL page_id comes last) and the others refer to it.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copies = rows.groupBy("sha1").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first_id"))
    copies = staged(copies.where("n > 1").select(F.col("sha1").alias("copied"), "first_id"), "payload_copies")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [piece for page in batch.to_pylist() for piece in records_of(page, date, segment_bytes)]
            yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    first = F.when(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    linked = rows.join(copies, rows.sha1 == copies.copied, "left").select(
        "page_id", "url", "payload", "sha1", first.alias("refers_to")
    )
    records = linked.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def whole_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record.

    ``pieces`` are an archive's bytes between the beginnings of version lines.  A
    block may hold such a beginning itself; then it goes on in the next piece, as
    its declared length tells.  Anything but line breaks behind a block is an error.
    """
    held = b""
    for piece in pieces:
        text = held + VERSION + piece if held else piece
        if not text:
            continue
        head, _, block = text.partition(b"\r\n\r\n")
        if not head[:1].isdigit() or b"\r\n" not in head:
            raise ValueError(f"an archive does not begin with a record: {text[:200]!r}")
        names = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
        fields = {name.strip().lower(): value.strip() for name, _, value in names}
        length = int(fields.get("content-length", 0))
        held = text if len(block) < length else b""
        if not held:
            if block[length:].strip(b"\r\n"):
                raise ValueError(f"an archive has bytes that belong to no record: {block[length:][:200]!r}")
            yield fields, block[:length]
    if held:
        raise ValueError(f"an archive ends inside a record: {held[:200]!r}")


def number(text: str | None) -> int | None:
    return None if text is None else int(text)


def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
        ("page_id", pa.int64()), ("refers_to", pa.int64()), ("digest", pa.string()), ("block", pa.binary()),
    ])
    pieces = (piece for batch in batches for piece in batch.column(0).to_pylist())
    rows: list[dict] = []
    size = 0
    for fields, block in whole_records(pieces):
        rows.append({
            "record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
            "record_type": fields.get("warc-type"),
            "segment": number(fields.get("warc-segment-number")),
            "total_length": number(fields.get("warc-segment-total-length")),
            "page_id": number(fields.get("warc-page-id")),
            "refers_to": number(fields.get("warc-refers-to-page-id")),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "block": block,
        })
        size += len(block)
        if size > 8_000_000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each record's segments and take the payload out of its HTTP response."""
    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("complete", pa.bool_()),
    ])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            block = b"".join(row["blocks"])
            head, _, body = block.partition(b"\r\n\r\n")
            payload: bytes | None = body
            length, digest = None, row["digest"]
            if row["record_type"] == "revisit":
                payload = None
                length = int(head.lower().partition(b"content-length:")[2].split(b"\r\n")[0] or 0)
            elif b"transfer-encoding: chunked" in head.lower():
                payload = dechunked(body)
            complete = row["complete"]
            if payload is not None:
                length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if row["record_type"] == "response":
                complete = complete and payload is not None and digest == (row["digest"] or digest)
            rows.append({
                "page_id": row["page_id"], "record_type": row["record_type"], "refers_to": row["refers_to"],
                "payload_digest": digest, "payload_bytes": length, "payload": payload, "complete": complete,
            })
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The page records below ``path``, segments joined and payloads decoded.

    ``complete`` is false where segments are missing, their length differs from
    the total, the chunked framing is broken or the payload does not match its
    digest.  A revisit has no payload of its own, but tells its length.
    """
    pieces = spark.read.option("lineSep", VERSION.decode()).text(path).select(F.col("value").cast("binary"))
    parsed = pieces.mapInArrow(parse, PARSED)
    facts = ["record_type", "page_id", "refers_to", "digest"]
    undivided = parsed.where(F.col("segment").isNull()).select(
        *facts, F.array("block").alias("blocks"), F.lit(True).alias("complete")
    )
    divided = (
        parsed.where(F.col("segment").isNotNull())
        .groupBy("record_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"),
            F.max("total_length").alias("total_length"),
            *(F.min_by(name, "segment").alias(name) for name in facts),
        )
        .select(
            *facts,
            F.col("segments.block").alias("blocks"),
            F.coalesce(
                (F.element_at("segments", -1).segment == F.size("segments"))
                & (F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.length(s.block)) == F.col("total_length")),
                F.lit(False),
            ).alias("complete"),
        )
    )
    return undivided.unionByName(divided).mapInArrow(decode, RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every crawled page and list what the archives hold.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1), record_type
    (response or revisit), refers_to and complete.  A NULL html is an empty
    payload; repeated page_ids stay separate records; an empty table gives no rows.
    """
    path = work_dir(spark, "page_archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"
    )
