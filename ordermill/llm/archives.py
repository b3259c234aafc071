"""Web archives packed in ZIP files, written and read back by byte ranges.

A package holds two members stored without compression: the records, each its
own gzip member of a ``.warc.gz``, and an index with the place of every record.
Because members are stored, a reader that knows the ZIP directory can fetch any
record by range, and nothing is ever extracted. Packages may exceed 4 GB; their
directories are then ZIP64.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import create_file, file_size, read_range
from ordermill.session import checkpointed

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PACKAGE_BYTES = 512 << 20
RANGE_BYTES = 8 << 20


def with_revisits(pages: DataFrame, least: int = 100) -> DataFrame:
    """Pages with payload, digest and refers_to, the smallest page_id with the same payload.

    Payloads are the html as UTF-8, a null html empty. Those under ``least``
    bytes, and the first of equal ones, refer to nothing.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    read = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = (read.where(F.octet_length("payload") >= least).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first != last").select("digest", "first"))
    return (read.join(firsts, "digest", "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")))


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers is not None else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def write_packages(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record per row of ``with_revisits`` to packages under ``folder``; returns their names."""
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(0, len(batch), 100)
                for row in zip(*(c.to_pylist() for c in batch.slice(k, 100).columns), strict=True))
        row = next(rows, None)
        while row is not None:
            name, stream = create_file(folder, "pages")
            with stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
                at, index = 0, []
                with package.open(RECORDS, "w", force_zip64=True) as records:
                    while row is not None and at < PACKAGE_BYTES:
                        record = _record(*row, stamp)
                        records.write(record)
                        index.append(json.dumps({"url": row[1], "digest": f"sha256:{row[3]}", "offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["package"])

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "package string").transform(checkpointed)


@dataclass
class Member:
    """A file inside a package: compression method, start of its bytes, number of bytes."""

    method: int
    start: int
    size: int


def zip_members(uri: str) -> dict[str, Member]:
    """Members by name, from the central directory of a ZIP or ZIP64 file."""
    total = file_size(uri)
    tail_at = max(0, total - 66_000)
    tail = read_range(uri, tail_at, total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError(f"{uri} has no ZIP directory")
    count, size, at = struct.unpack("<HII", tail[end + 10:end + 20])
    if tail[end - 20:end - 16] == b"PK\x06\x07":
        large = read_range(uri, struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)
        count, size, at = struct.unpack("<QQQ", large[32:56])
    directory, members, pos = read_range(uri, at, size), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[pos + 10:pos + 12])
        packed, full, name, extra, comment = struct.unpack("<IIHHH", directory[pos + 20:pos + 34])
        start, = struct.unpack("<I", directory[pos + 42:pos + 46])
        title = directory[pos + 46:pos + 46 + name].decode("utf-8")
        more, pos = directory[pos + 46 + name:pos + 46 + name + extra], pos + 46 + name + extra + comment
        while len(more) >= 4:
            kind, length = struct.unpack("<HH", more[:4])
            if kind == 1:  # 64-bit values of just those fields that are full above, in this order
                values = iter(struct.unpack(f"<{length // 8}Q", more[4:4 + length // 8 * 8]))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                start = next(values) if start == 0xFFFFFFFF else start
            more = more[4 + length:]
        name, extra = struct.unpack("<HH", read_range(uri, start + 26, 4))
        members[title] = Member(method, start + 30 + name + extra, packed)
    return members


def _parse(record: bytes) -> tuple:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    else:
        size = len(payload)
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"), payload


def read_packages(packages: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of every record.

    ``packages`` has one column of file names. Directories and indexes are read
    first; then tasks share out ranges of records, so that one large package
    is read by many. A damaged payload raises an error.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                members = zip_members(uri)
                index, records = members[INDEX], members[RECORDS]
                if index.method or records.method:
                    raise ValueError(f"{uri} holds compressed members; ranges need stored ones")
                lines = read_range(uri, index.start, index.size).decode("utf-8").split("\n")
                held: list[int] = []
                start = 0
                for entry in (json.loads(line) for line in lines if line):
                    held.append(entry["length"])
                    if sum(held) >= RANGE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([records.start + start]), pa.array([held])],
                                                         ["package", "start", "lengths"])
                        start, held = start + sum(held), []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([records.start + start]), pa.array([held])],
                                                     ["package", "start", "lengths"])

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, at, rows = read_range(uri, start, sum(lengths)), 0, []
                for length in lengths:
                    rows.append(_parse(data[at:at + length]))
                    at += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    parts = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (packages.mapInArrow(ranges, "package string, start long, lengths array<long>").repartition(parts)
            .mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long, payload binary"))
