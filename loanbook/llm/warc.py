"""Web archives: write pages as gzipped WARC records and read archives back in byte ranges.

Every record is its own gzip member, so an archive can be read from any member on. A reading task takes a byte
range, looks for the gzip magic, accepts a place only when the member there decodes to a WARC header, and owns
the records whose first byte lies in its range, reading past the range's end to finish the last one. Ranges can be
read by any executor and again after a loss.

Files are reached through Arrow's file systems, which take the same URIs as the cluster's shared folder.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.text import map_texts, to_batch
from loanbook.session import new_work_dir, read_table

#: Payloads of at least this many bytes are stored once; 0 also covers the empty payload.
MIN_SHARED_BYTES = 0
RANGE_BYTES = 8 << 20
_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_FILES = pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())])
_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("url", pa.string()), ("payload", pa.binary()),
])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the page holding the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{original}>"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns their paths and sizes.

    Of pages with equal payloads, the one with the smallest id is stored and the others refer to it. A page without
    html has an empty payload. A page without an id is always stored. A task that is repeated writes a new
    file, and only the files in the returned table, which is stored beside them, count.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = f"{folder}/shared_payloads"
    large = rows.where((F.length("payload") >= min_shared_bytes) & F.col("page_id").isNotNull())
    large.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").select("digest", "original").write.parquet(shared)
    # The stored list has one row per digest, so a payload that very many pages share is split among tasks.
    marked = rows.join(spark.read.parquet(shared), "digest", "left").select(
        "page_id", "url", "payload", F.when(F.length("payload") >= min_shared_bytes, F.nullif("original", "page_id")).alias("original")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for page_id, url, body, original in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system, inner = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
                    out = system.open_output_stream(inner, compression=None)  # records are compressed one by one
                member = record(page_id, url, body, original if page_id is not None else None)
                out.write(member)
                size, count = size + len(member), count + 1
        if out is not None:
            out.close()
            yield to_batch([(path, size, count)], _FILES)

    marked.mapInArrow(write, "path string, bytes long, records long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class Member:
    """Decodes the gzip member at an offset, reading the file in chunks as needed."""

    def __init__(self, file, offset: int, size: int):
        self.file, self.offset, self.size, self.end = file, offset, size, None

    def inflate(self, at_most: int | None = None) -> bytes | None:
        """The member's content, or its first ``at_most`` bytes; None if it does not decode."""
        unpack, out, place = zlib.decompressobj(31), [], self.offset
        got = 0
        while not unpack.eof and (at_most is None or got < at_most):
            raw = self.file.read_at(min(_CHUNK if at_most is None else 4096, self.size - place), place)
            if not raw:
                return None if at_most is None else b"".join(out)
            try:
                out.append(unpack.decompress(raw))
            except zlib.error:
                return None
            got, place = got + len(out[-1]), place + len(raw)
        if unpack.eof:
            self.end = place - len(unpack.unused_data)
        return b"".join(out)


def owned_records(file, size: int, start: int, stop: int) -> Iterator[bytes]:
    """Contents of the WARC members whose first byte lies in ``[start, stop)``.

    Bytes that only look like a gzip member, and damaged members, are stepped over to the next place that decodes.
    """
    place = start
    while place < stop:
        window = file.read_at(min(_CHUNK, stop - place) + len(_MAGIC) - 1, place)
        found = window.find(_MAGIC)
        if found < 0:
            place += min(_CHUNK, stop - place)
            continue
        place += found
        if place >= stop:
            return
        member = Member(file, place, size)
        content = member.inflate() if (member.inflate(5) or b"").startswith(b"WARC/") else None
        if content is None:
            place += 1
        else:
            yield content
            place = member.end


def parse_record(content: bytes) -> tuple:
    """A record's page, payload size and digest, type and reference; the digest of a stored payload is recomputed."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    url, kind = fields["WARC-Target-URI"], fields["WARC-Type"]
    if kind == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        return number("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, number("WARC-Refers-To"), url, None
    return number("WARC-Record-ID"), len(payload), payload_digest(payload), kind, None, url, payload


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """Read the archives listed in ``files`` (path, bytes), one task input per byte range.

    An empty listing gives no records. ``payload`` is null for revisits, and always without ``with_payload``.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))).alias("start"))

    def make():
        def one(path, size, start):
            system, inner = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
            with system.open_input_file(inner) as file:
                for content in owned_records(file, size, start, min(start + range_bytes, size)):
                    row = parse_record(content)
                    yield row if with_payload else (*row[:-1], None)

        return one

    # A range is a tiny row but much work, so every range gets a task of its own.
    return map_texts(ranges.repartition(max(1, ranges.count())), make, _RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page of ``pages`` and list the records that the archives hold."""
    files = write_archives(read_table(spark, base_dir, "pages"), new_work_dir(spark, "warc"))
    return read_archives(files, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
