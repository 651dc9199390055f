"""Writing pages to WARC archives and reading them back.

Long responses are written as segments: the first record carries the start of
the block and its continuations refer to it by identifier and number. Reading
groups continuations by their origin, puts them in order, checks the total
length and decodes the chunked transfer framing of the response.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
END = "\r\n\r\n"
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")
_CHUNKED = re.compile(rb"^transfer-encoding:[^\r\n]*chunked", re.I | re.M)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def encode_chunks(payload: bytes, size: int = 8192) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def decode_chunks(body: bytes) -> bytes:
    """Payload of chunked framing; raises ValueError where it is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2 + size
        if not size:
            return b"".join(parts)
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where it should")
        parts.append(body[end + 2:at])
        at += 2


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record(archive: str, fields: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, f"WARC-Warcinfo-ID: {archive}",
             *(f"{k}: {v}" for k, v in fields.items() if v is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END.encode() + block


def page_records(archive: str, date: str, page_id, url, html, first, segment: int):
    """The records of one page: a response in segments, or a revisit."""
    payload = html or b""
    common = {"WARC-Date": date, "WARC-Target-URI": url and quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
              "Page-ID": page_id}
    about = common | {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                      "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                      "Payload-Length": len(payload)}
    if first is not None and first != page_id:
        yield _record(archive, about | {
            "WARC-Type": "revisit", "WARC-Profile": REVISIT, "Refers-To-Page-ID": first}, b"")
        return
    block = HTTP_HEAD + encode_chunks(payload)
    count = -(-len(block) // segment)
    for number in range(1, count + 1):
        fields = about | {"WARC-Type": "response"} if number == 1 else common | {
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": about["WARC-Record-ID"]}
        if count > 1:
            fields["WARC-Segment-Number"] = number
            if number == count:
                fields["WARC-Segment-Total-Length"] = len(block)
        yield _record(archive, fields, block[(number - 1) * segment:number * segment])


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   segment: int = 32_768) -> str:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of equal pages of ``min_revisit_bytes`` or more, the one with the smallest
    ``page_id`` is stored as a response and the others as revisits of it.
    Blocks over ``segment`` bytes are split. Null pages count as empty, and
    rows without a ``page_id`` are stored in full where no equal page has one.

    Returns the identifier that opens every record of this archive, by which
    :func:`read_archives` tells records from the pages' own text.
    """
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    copied = (rows.where(F.octet_length("html") >= min_revisit_bytes)
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first")),
                           strict=True):
                records = list(page_records(archive, date, *(v.as_py() for v in row), segment))
                yield pa.record_batch([pa.array(records, pa.binary())], names=["record"])

    # The text writer stores the bytes as they are and ends each record.
    (rows.join(copied, "digest", "left").select("page_id", "url", "html", "first")
     .mapInArrow(render, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))
    return archive


_PARSED = ("record_id string, origin string, number int, total long, record_type string, "
           "page_id long, url string, refers_to long, payload_digest string, "
           "payload_bytes long, block binary, intact boolean")


def _parse(head: bytes, block: bytes) -> tuple:
    """Fields of a record; header names may come in any order and case."""
    fields = {k.strip().lower(): v.strip() for k, _, v in (
        line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
    number = lambda k: int(fields[k]) if k in fields else None
    size, own = number("content-length") or 0, fields.get("warc-record-id")
    return (own, fields.get("warc-segment-origin-id", own), number("warc-segment-number"),
            number("warc-segment-total-length"), fields.get("warc-type"), number("page-id"),
            fields.get("warc-target-uri"), number("refers-to-page-id"),
            fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
            number("payload-length"), block[:size], len(block) >= size)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [f.strip().split(" ") for f in _PARSED.split(",")]
    return pa.record_batch([pa.array(c, _ARROW[t]) for c, (_, t) in zip(
        zip(*rows, strict=True), types, strict=True)], names=[n for n, _ in types])


def split_records(data: IO[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Head and block of every record of an archive, by the lengths it states."""
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        head = []
        while (line := data.readline()).strip():
            head.append(line.rstrip(b"\r\n"))
        size = next((int(h.partition(b":")[2]) for h in head
                     if h.lower().startswith(b"content-length:")), 0)
        yield b"\r\n".join(head), data.read(size)


def read_archives(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """Read the pages of an archive that :func:`write_archives` made.

    Its files are split among tasks at the identifier ``archive``. Returns what
    :func:`join_segments` does.
    """
    opening = f"{VERSION}\r\nWARC-Warcinfo-ID: {archive}\r\n"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_parse(*r.as_py().partition(END.encode())[::2]) for r in batch.column("record")]
            if rows:
                yield _batch(rows)

    return join_segments(spark.read.option("lineSep", opening).text(path).where("value <> ''")
                         .select(F.col("value").cast("binary").alias("record"))
                         .mapInArrow(parse, _PARSED))


def read_warc_files(spark: SparkSession, path: str, batch_bytes: int = 1 << 24) -> DataFrame:
    """Read the pages of archives from other tools, plain or gzip, a task for each file.

    A file must fit into an executor's memory as it is stored. Returns what
    :func:`join_segments` does; ``page_id`` and ``refers_to`` are null.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = io.BytesIO(content.as_py())
                if data.getbuffer()[:2] == b"\x1f\x8b":
                    data = gzip.open(data)
                rows, size = [], 0
                for head, block in split_records(data):
                    rows.append(_parse(head, block))
                    size += len(block)
                    if size > batch_bytes:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return join_segments(files.mapInArrow(parse, _PARSED).where(
        "record_type in ('response', 'revisit', 'continuation')"))


def join_segments(records: DataFrame) -> DataFrame:
    """Join the segments of records and decode them, a row for each response or revisit.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page a
    revisit repeats), ``payload_digest``, ``payload_bytes``, ``payload`` (null
    for revisits) and ``intact``: that all segments are there, their total
    length is right, the framing decodes and a stated digest matches.
    """
    # Only split records are shuffled; a record's segments are as long as its page.
    part = F.struct("number", "block", "total", "intact")
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    names = ["record_type", "page_id", "url", "refers_to", "payload_digest", "payload_bytes"]
    joined = (records.where("number is not null").groupBy("origin")
              .agg(*map(first, names), F.sort_array(F.collect_list(part)).alias("parts"))
              .select(*names, F.col("parts.block").alias("blocks"),
                      F.expr("forall(parts, p -> p.intact) and size(parts) = parts[size(parts) - 1].number "
                             "and parts[size(parts) - 1].total = "
                             "aggregate(parts, 0L, (a, p) -> a + octet_length(p.block))")
                      .alias("intact")))
    whole = records.where("number is null").select(*names, F.array("block").alias("blocks"), "intact")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, sizes, intact = [], [], []
            for kind, blocks, digest, size, good in zip(*(batch.column(c) for c in (
                    "record_type", "blocks", "payload_digest", "payload_bytes", "intact")), strict=True):
                payload, good, size = None, bool(good.as_py()), size.as_py()
                if kind.as_py() == "response":
                    try:
                        payload = _payload(b"".join(blocks.as_py()))
                        good = good and digest.as_py() in (None, payload_digest(payload))
                        size = len(payload) if size is None else size
                    except ValueError:
                        good = False
                payloads.append(payload)
                sizes.append(size)
                intact.append(good)
            yield pa.record_batch(
                [*(batch.column(c) for c in names[:-1]), pa.array(sizes, pa.int64()),
                 pa.array(payloads, pa.binary()), pa.array(intact, pa.bool_())],
                names=[*names, "payload", "intact"])

    return whole.union(joined).mapInArrow(
        decode, "record_type string, page_id long, url string, refers_to long, "
                "payload_digest string, payload_bytes long, payload binary, intact boolean")


def _payload(response: bytes) -> bytes:
    """Payload of an HTTP response, without its transfer framing."""
    head, _, body = response.partition(END.encode())
    return decode_chunks(body) if _CHUNKED.search(head) else body


_ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(),
          "boolean": pa.bool_()}
