"""WARC archives: writing pages, and reading archives in byte ranges that tasks share.

An archive is a series of gzip members, one per record.  A reading task gets a
byte range of a file.  It looks for the gzip magic, accepts a place as a record
only if the member's first bytes decode to a WARC header, and owns the records
that start inside its range, reading beyond its end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import common
from ringlake.session import new_work_dir

FILE_BYTES = 64 << 20
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20
HEAD_BYTES = 512
PIECE_BYTES = 16 << 10
BATCH_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"
DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("page_id long, url string, record_type string, refers_to long, payload binary, "
          "payload_bytes long, payload_digest string")


def record_id(page_id: int | None) -> str:
    """A record's urn:uuid, which holds the page's id; no id has a mark of its own."""
    return f"<urn:uuid:{uuid.UUID(int=1 << 64 if page_id is None else page_id % (1 << 64))}>"


def page_of(record: str) -> int | None:
    value = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    return None if value >> 64 else value - (value >> 63 << 64)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One gzip member with a response record, or a revisit record that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
             f"WARC-Date: {DATE}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> tuple | None:
    """The FIELDS of a record's bytes; None if they aren't a whole response or revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode(errors="replace").split("\r\n")[1:] if ": " in line)
    block = rest[:int(fields["Content-Length"])]
    kind = fields["WARC-Type"]
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    url = fields.get("WARC-Target-URI")
    url = url and re.sub(r"%([01][0-9A-F]|2[05])", lambda m: chr(int(m[1], 16)), url)
    page_id = page_of(fields["WARC-Record-ID"])
    if kind == "response":
        return page_id, url, kind, None, payload, len(payload), base32_sha1(payload)
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (page_id, url, kind, page_of(fields["WARC-Refers-To"]), None, length,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"))


def write_archives(pages: DataFrame, id_column: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page to new archives in the shared work folder; returns (address, size) of each file.

    Of pages with equal payloads of at least least_bytes, that with the smallest
    id becomes a response and the others revisits of it.  A null payload counts
    as empty.  Rows that repeat a response's id are responses too, and so are
    all pages of a group without any id.
    """
    folder = f"{new_work_dir(pages.sparkSession, 'warc')}/archives"
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    first = (rows.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("same"))
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    marked = rows.join(first, rows.digest == first.same, "left").select(
        "page_id", "url", "payload", "first", F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False)).alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def file(members: list[bytes]) -> pa.RecordBatch:
            data = b"".join(members)
            return pa.RecordBatch.from_pydict({"address": [common.write_file(folder, "pages.warc.gz", data)], "size": [len(data)]})

        members, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                members.append(record(*row))
                size += len(members[-1])
                if size >= file_bytes:
                    yield file(members)
                    members, size = [], 0
        if members:
            yield file(members)

    return common.saved(marked.mapInArrow(run, "address string, size long"), "warc-files")


def _records(address: str, start: int, end: int) -> Iterator[tuple]:
    with common.open_file(address) as file:
        file.seek(start)
        data, at = bytearray(file.read(end - start + READ_BYTES)), 0
        while True:
            at = data.find(MAGIC, at)
            if at < 0 or start + at >= end:
                return
            member = zlib.decompressobj(31)
            try:
                used = min(at + HEAD_BYTES, len(data))
                text = [member.decompress(data[at:used], 64)]
                if not text[0].startswith(b"WARC/1."):
                    raise zlib.error("not a record")
                text.append(member.decompress(member.unconsumed_tail))
                while not member.eof:
                    if used == len(data):
                        data += file.read(READ_BYTES)
                    piece = data[used:used + PIECE_BYTES]
                    if not piece:
                        raise zlib.error("the file ends inside a record")
                    text.append(member.decompress(piece))
                    used += len(piece)
            except zlib.error:
                at += 1
                continue
            if (found := parsed(b"".join(text))) is not None:
                yield found
            at = used - len(member.unused_data)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The response and revisit records (FIELDS) of archives given as (address, size).

    A revisit has no payload of its own, but the size and digest of the one it
    repeats.  Places that look like a record but don't decode are skipped.
    """
    ranges = files.select("address", "size", F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes))).alias("start"))
    ranges = ranges.select("address", "start", F.least("size", F.col("start") + split_bytes).alias("end"))
    names = [f.split()[0] for f in FIELDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for given in batches:
            for address, start, end in zip(*(column.to_pylist() for column in given.columns)):
                rows, size = [], 0
                for row in _records(address, start, end):
                    rows.append(row)
                    size += len(row[4] or b"") + 200
                    if size >= BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return common.spread(ranges).mapInArrow(run, FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest and kind of each record."""
    files = write_archives(common.table(spark, data_dir, "pages"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
