"""Web pages in WARC archives, and whole records read back from their segments.

A page is an HTTP response with chunked framing in a gzipped WARC record.  A record
longer than ``SEGMENT`` is cut: its first segment is the response, and
continuation records, in this or another archive, hold the rest with their number
and the id of the first.  Pages with equal content share one response; the others are revisits that name it.

Reading groups continuations by origin, puts them in order, checks the total
length that the last one states, and undoes the chunked framing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.llm.storage import scratch_folder

#: Bytes of a record's block in one segment.
SEGMENT = 32_768
#: Bytes of payload in one chunk of the HTTP framing.
CHUNK = 8_192
#: Bytes of blocks that a reader hands on at once.
BATCH = 8_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, type string, refers_to string, payload_digest string, segment int, "
           "origin string, total_length long, block binary")


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """``payload`` in HTTP's chunked framing."""
    parts = (payload[at:at + size] for at in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are left out."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        if len(parts[-1]) < size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        at = line + 4 + size


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers have it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    """A page's record id; it can be told from the page alone, so that revisits can name it."""
    return f"<urn:page:{'' if page_id is None else page_id}:{payload_digest}>"


def page_of(name: str | None) -> int | None:
    """The page in a record id."""
    page = name.split(":")[2] if name else ""
    return int(page) if page else None


def page_records(page_id: int | None, url: str | None, html: str | None, original: int | None,
                 segment: int = SEGMENT) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records, headers and block, of a page that is a response or revisits ``original``."""
    payload = (html or "").encode("utf-8", "replace")
    payload_digest = digest(payload)
    name = record_id(page_id, payload_digest)
    headers = {"WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{payload_digest}",
               "Content-Type": "application/http; msgtype=response"}
    if url:
        headers["WARC-Target-URI"] = url.replace("\r", "").replace("\n", "")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is not None:
        yield ({"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": record_id(original, payload_digest)} | headers,
               http + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    headers = {"WARC-Type": "response"} | headers
    if len(block) <= segment:
        yield headers, block
        return
    yield headers | {"WARC-Segment-Number": "1"}, block[:segment]
    for number, at in enumerate(range(segment, len(block), segment), 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": headers["WARC-Date"],
                "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": str(number)}
        if at + segment >= len(block):
            more["WARC-Segment-Total-Length"] = str(len(block))
        yield more, block[at:at + segment]


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip()] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if len(block) < int(headers["Content-Length"]):
            raise ValueError("a record is cut short")
        yield headers, block


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC archives in ``folder``, one for each task; returns their paths.

    Of pages with equal content of at least ``least_bytes`` bytes, that with the
    largest page_id is the response, and the others revisit it.  Missing html is
    empty.  Pages without page_id are responses if no other page has their content.  The list
    of archives in ``folder``/archives leaves out files of tasks that failed.
    """
    content = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select("page_id", "url", "html", content.alias("content"))
    shared = (rows.filter(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes)
              .groupBy("content").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1"))
    rows = rows.join(shared, "content", "left").select(
        "page_id", "url", "html", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = None
        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                if stream is None:
                    filesystem, base = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
                    filesystem.create_dir(base, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    stream = filesystem.open_output_stream(f"{base}/{name}", compression=None)
                for headers, block in page_records(*page):
                    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
                    stream.write(gzip.compress(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block), 5))
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    rows.mapInArrow(write, "path string").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema("path string").parquet(f"{folder}/archives")


def read_records(archives: DataFrame, segmented: bool) -> DataFrame:
    """The records of ``archives`` (path): either those that are segments or those that are whole."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()),
                            ("payload_digest", pa.string()), ("segment", pa.int32()), ("origin", pa.string()),
                            ("total_length", pa.int64()), ("block", pa.binary())])
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            filesystem, name = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
            with filesystem.open_input_stream(name, compression=None) as source:
                rows, size = [], 0
                for headers, block in read_archive(io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20)):
                    if ("WARC-Segment-Number" in headers) != segmented:
                        continue
                    total = headers.get("WARC-Segment-Total-Length")
                    rows.append((headers["WARC-Record-ID"], headers["WARC-Type"], headers.get("WARC-Refers-To"),
                                 headers.get("WARC-Payload-Digest"), int(headers.get("WARC-Segment-Number", 1)),
                                 headers.get("WARC-Segment-Origin-ID", headers["WARC-Record-ID"]),
                                 int(total) if total else None, block))
                    size += len(block)
                    if size > BATCH:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks).mapInArrow(read, RECORDS)


def whole_records(archives: DataFrame) -> DataFrame:
    """(record_id, type, refers_to, payload_digest, total_length, blocks) for each record, segments put together.

    Only segments are shuffled.  total_length is null if the last segment, which states it, is missing.  If a record was written several times under one id, it comes back as often.
    """
    whole = read_records(archives, segmented=False).select(
        "record_id", "type", "refers_to", "payload_digest", F.octet_length("block").cast("long").alias("total_length"),
        F.array("block").alias("blocks"))
    first = F.col("segment") == 1
    parts = (read_records(archives, segmented=True).groupBy(F.col("origin").alias("record_id"))
             .agg(F.max(F.when(first, F.col("type"))).alias("type"), F.max("refers_to").alias("refers_to"),
                  F.max("payload_digest").alias("payload_digest"), F.max("total_length").alias("total_length"),
                  F.sum(first.cast("int")).alias("copies"),
                  F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("segments")))
    again = parts.select("record_id", "type", "refers_to", "payload_digest", "total_length",
                         F.transform("segments", lambda x: x["block"]).alias("blocks"),
                         F.explode(F.array_repeat(F.lit(1), F.greatest("copies", F.lit(1)).cast("int")))).drop("col")
    return whole.union(again)


def page_payloads(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, intact) for each whole record.

    A revisit has the size and digest of the page it stands for.  ``intact`` is false,
    and the size and digest are those stated or null, if a segment is missing or
    the payload doesn't match its digest.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, kind, refers_to, stated, total, blocks in zip(*(column.to_pylist() for column in batch.columns)):
                block, stated = b"".join(blocks), (stated or "").removeprefix("sha1:") or None
                head, _, body = block.partition(b"\r\n\r\n")
                size, found = None, None
                if kind == "revisit":
                    size, found = int(head.lower().split(b"content-length:")[1].split(b"\r\n")[0]), stated
                elif total == len(block):
                    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                    size, found = len(payload), digest(payload)
                rows.append((page_of(name), size, found or stated, kind, page_of(refers_to), found is not None and found == stated))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, of) for values, of in zip(zip(*rows) if rows else [[]] * 6, (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()))],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"])

    return records.select("record_id", "type", "refers_to", "payload_digest", "total_length", "blocks").mapInArrow(
        decode, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean")


def archived_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as read back from the archives that they were written to."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return page_payloads(whole_records(write_archives(pages, scratch_folder(spark, "warc"))))
