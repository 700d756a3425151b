"""Write web pages as WARC archives and read them back.

Long records are written in segments, as archives must when a record does not
fit in one file: the first has the record's headers, continuation records name
it as their origin and carry a segment number, and the last one carries the
total length. Segments may land in different files. Reading groups them by
origin, puts them in order, checks that none is missing and that the lengths
add up, and then takes the page out of its chunked HTTP response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.llm.arrays import pieces
from mandicast.llm.storage import new_folder, saved

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8192
# Archives are read one at a time by a task.
ARCHIVE_BYTES = 16 << 20

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

RECORD = (
    "record_id string, type string, uri string, digest string, refers_to string, "
    "segment int, origin string, total_length bigint, content binary"
)


def _record(headers: dict[str, object], content: bytes) -> bytes:
    """A record without its last line feed, which the text writer adds."""
    head = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = ["WARC/1.1", *head, f"Content-Length: {len(content)}", "", ""]
    return "\r\n".join(lines).encode() + content + b"\r\n\r"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer coding."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None where its framing is broken."""
    parts, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        try:
            size = int(body[at:line_end].split(b";")[0], 16) if line_end >= 0 else -1
        except ValueError:
            return None
        part, at = body[line_end + 2 : line_end + 2 + size], line_end + 4 + size
        if size < 0 or len(part) < size or size and body[at - 2 : at] != b"\r\n":
            return None
        if not size:
            return b"".join(parts)
        parts.append(part)


def payload_digest(sha1: bytes) -> str:
    """A SHA-1 as archives write it."""
    return "sha1:" + base64.b32encode(sha1).decode()


def _serialised(segment_bytes: int):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows, _, _ in pieces(batch, "html")):
            for page in rows.to_pylist():
                first = page["first_id"]
                digest = payload_digest(bytes.fromhex(page["sha1"]))
                uri = (page["url"] or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
                record_id = f"<urn:page:{page['page_id']}>"
                headers = {
                    "WARC-Type": "response" if first is None else "revisit",
                    "WARC-Record-ID": record_id,
                    "WARC-Target-URI": uri,
                    "WARC-Payload-Digest": digest,
                    "WARC-Profile": None if first is None else SAME_PAYLOAD,
                    "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
                    "Content-Type": "application/http;msgtype=response",
                }
                content = HTTP_HEAD + b"\r\n"
                if first is None:
                    body = chunked((page["html"] or "").encode())
                    content = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + body
                parts = [content[i : i + segment_bytes] for i in range(0, len(content), segment_bytes)]
                records = [_record(headers | ({"WARC-Segment-Number": 1} if parts[1:] else {}), parts[0])]
                for n, part in enumerate(parts[1:], 2):
                    continuation = {
                        "WARC-Type": "continuation",
                        "WARC-Record-ID": f"<urn:page:{page['page_id']}:{n}>",
                        "WARC-Segment-Number": n,
                        "WARC-Segment-Origin-ID": record_id,
                        "WARC-Segment-Total-Length": len(content) if n == len(parts) else None,
                    }
                    records.append(_record(continuation, part))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    return over


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, least_revisit: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files under ``path``.

    Among pages with equal html of at least ``least_revisit`` bytes the one
    with the smallest ``page_id`` is stored; the others refer to it. Null html
    counts as empty. Rows without a ``page_id`` cannot be named and are left out.
    Ids name the records, so they must differ between pages of more than one segment.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.filter("page_id is not null").select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("sha1"))
    # Copies are found by digest alone, so that the html moves once, by page.
    digests = pages.filter(F.octet_length(html) >= least_revisit).select("page_id", "sha1")
    shared = digests.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("_n")).filter("_n > 1")
    revisits = digests.join(shared, "sha1").filter("page_id != first_id").dropDuplicates(["page_id", "sha1"])
    revisits = revisits.select("page_id", "sha1", "first_id")
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    files = pages.repartition(size // ARCHIVE_BYTES + 1, "page_id", "sha1")
    files = files.join(revisits, ["page_id", "sha1"], "left")
    records = files.select("page_id", "url", "html", "sha1", "first_id").mapInArrow(_serialised(segment_bytes), "record binary")
    # The writer copies the bytes of a string as they are.
    records.select(F.col("record").cast("string")).write.text(path, compression="gzip")


def _parsed(archive: bytes) -> Iterator[tuple]:
    at = archive.find(b"WARC/")
    while 0 <= at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start, length = head_end + 4, int(headers["content-length"])
        total = headers.get("warc-segment-total-length")
        yield (
            headers["warc-record-id"],
            headers["warc-type"],
            headers.get("warc-target-uri"),
            headers.get("warc-payload-digest"),
            headers.get("warc-refers-to"),
            int(headers.get("warc-segment-number", 0)),
            headers.get("warc-segment-origin-id", headers["warc-record-id"]),
            int(total) if total else None,
            archive[start : start + length],
        )
        at = start + length + 4


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.string()] * 5 + [pa.int32(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            for row in _parsed(gzip.decompress(archive.as_py())):
                rows.append(row)
                size += len(row[-1])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def reassemble(records: DataFrame) -> DataFrame:
    """Join continuation records to their origin; ``complete`` says if all is there.

    A record is complete when its segments are numbered from 1 without gaps or
    rival versions and their lengths add up to the total that the last one
    states. Records that were never segmented are complete as they are.
    """
    kept = ["record_id", "type", "uri", "digest", "refers_to"]
    whole = records.filter("segment = 0").select(*kept, "content", F.lit(True).alias("complete"))
    segments = records.filter("segment > 0").groupBy("origin").agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept],
        F.max("total_length").alias("total"),
        F.sort_array(F.collect_set(F.struct("segment", "content"))).alias("parts"),
    )
    content = F.expr("aggregate(parts.content, binary(''), (a, b) -> concat(a, b))")
    joined = segments.withColumn("content", content)
    numbered = F.expr("parts.segment = sequence(1, size(parts))")
    complete = numbered & (F.octet_length("content") == F.coalesce("total", F.lit(-1)))
    return whole.unionByName(joined.select(*kept, "content", complete.alias("complete")))


def _payload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        known = (batch.column(name).to_pylist() for name in ("complete", "type", "digest"))
        for content, complete, kind, digest in zip(batch.column("content"), *known):
            head, _, body = content.as_py().partition(b"\r\n\r\n") if complete else (b"", b"", None)
            coded = b"\r\ntransfer-encoding: chunked" in head.lower()
            payload = unchunked(body) if coded else body
            # A revisit record bears the digest of a payload stored elsewhere.
            if payload is not None and kind == "response" and (digest or "").startswith("sha1:"):
                payload = payload if payload_digest(hashlib.sha1(payload).digest()) == digest else None
            payloads.append(payload)
        columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "content"]
        names = [name for name in batch.schema.names if name != "content"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.binary())], [*names, "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``, segments joined.

    ``payload`` is the HTTP body without its framing. It is null where segments
    are missing, the framing is broken or a response does not match its SHA-1
    digest, and empty for revisit records.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    schema = "record_id string, type string, uri string, digest string, refers_to string, complete boolean, payload binary"
    records = saved(archives.mapInArrow(_read_records, RECORD), "warc-records")
    return reassemble(records).mapInArrow(_payload, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report what each page became.

    Length and digest are null where the stored payload did not come back intact.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = new_folder(pages, "warc")
    write_archives(pages, path)
    number = F.regexp_extract("record_id", r"(-?\d+)>$", 1).cast("long")
    origin = F.regexp_extract("refers_to", r"(-?\d+)>$", 1).cast("long")
    records = read_archives(spark, path).select(
        number.alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", origin).alias("refers_to"),
    )
    records = saved(records, "archived-pages")
    stored = records.filter("record_type = 'response'")
    stored = stored.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_stored"))
    length = F.when(F.col("record_type") == "revisit", F.col("_stored")).otherwise(F.col("payload_bytes"))
    digest = F.when(length.isNotNull(), F.col("payload_digest")).alias("payload_digest")
    columns = ["page_id", length.alias("payload_bytes"), digest, "record_type", "refers_to"]
    return records.join(stored, "refers_to", "left").select(*columns)
