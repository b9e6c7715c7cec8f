"""Write web pages as WARC records packed in ZIP files, and read such packages without unpacking them.

A package holds its WARC records, each compressed on its own, as one stored (uncompressed) member,
and an index member with the place of every record. Reading parses the end of the ZIP file, its
ZIP64 form included, and the central directory, finds where the stored members lie, cuts the
indexed records into ranges and reads each range in a task of its own. A package without an index
is read from the start of its records as one range.

Pages with the same payload are written once: the page with the largest id as a response, the
others as revisits that refer to it. Null payloads count as empty; a null url is left out.
Repeated rows give repeated records. Packages are written through Arrow's file systems, so the
folder may be local and shared, HDFS or an object store. Each attempt of a task writes new files,
and only those that a finished task names are read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.plans.tables import table_path
from tripcast.workspace import new_work_dir

RECORDS_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdx"
PAGE_URN = "urn:x-page:"
#: Compressed bytes after which a task starts another package, and bytes read at once.
PACKAGE_BYTES, RANGE_BYTES = 1 << 30, 8 << 20
#: Tasks that share the ranges; with more ranges than this, a task reads several.
MOST_TASKS = 20_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2025-01-01T00:00:00Z"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One WARC record: a response, or a revisit of page ``original`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{page_id}>", f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if original is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{original}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to packages in ``folder``; returns their paths and record counts, once written."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    originals = rows.groupBy("sha").agg(F.max("page_id").alias("original"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (row for frame in frames for row in frame.itertuples(index=False))
        row = next(records, None)
        while row is not None:
            path, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            system, name = pyarrow.fs.FileSystem.from_uri(path)
            system.create_dir(name.rpartition("/")[0])
            with system.open_output_stream(name) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and at < PACKAGE_BYTES:
                        payload = row.html.encode("utf-8", "replace")
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        original = None if row.page_id == row.original else row.original
                        packed = zlib.compress(warc_record(row.page_id, row.url, payload, digest, original), 1, 31)
                        member.write(packed)
                        index.append(f"{PAGE_URN}{row.page_id} {at} {len(packed)}\n")
                        at += len(packed)
                        row = next(records, None)
                package.writestr(INDEX_MEMBER, "".join(index))
            yield pd.DataFrame({"path": [path], "records": [len(index)]})

    listing = f"{folder}/listing"
    rows.join(originals, "sha").select("page_id", "url", "html", "original").mapInPandas(
        write, "path string, records long"
    ).write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


@dataclass(frozen=True)
class Member:
    """A file inside a ZIP package: where its bytes lie, and whether they are stored as they are."""

    name: str
    start: int
    size: int
    stored: bool


def zip_members(file: BinaryIO, length: int) -> list[Member]:
    """The members of a ZIP file of ``length`` bytes, from its central directory (ZIP64 or not)."""
    tail_at = max(0, length - 65_557)
    file.seek(tail_at)
    tail = file.read(length - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, size, at = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        count, size, at = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(at)
    directory, members, place = file.read(size), [], 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, plain, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + n_name].decode("utf-8", "replace")
        extra = directory[place + 46 + n_name:place + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        file.seek(header + 26)
        skip = sum(struct.unpack("<HH", file.read(4)))
        members.append(Member(name, header + 30 + skip, packed, method == 0))
        place += 46 + n_name + n_extra + n_note
    return members


def record_ranges(file: BinaryIO, length: int, range_bytes: int) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of whole records in the package's stored WARC members."""
    members = [m for m in zip_members(file, length) if m.stored]
    records = [m for m in members if m.name.endswith((".warc.gz", ".warc"))]
    index = next((m for m in members if m.name == INDEX_MEMBER), None)
    if index is None or len(records) != 1:
        yield from ((m.start, m.start + m.size) for m in records)
        return
    file.seek(index.start)
    base, start, end = records[0].start, 0, 0
    for line in file.read(index.size).splitlines():
        _, at, size = line.rsplit(b" ", 2)
        end = int(at) + int(size)
        if end - start >= range_bytes:
            yield base + start, base + end
            start = end
    if end > start:
        yield base + start, base + end


def unpacked(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The bytes of each separately compressed record in a range, read piece by piece."""
    file.seek(start)
    left, data = end - start, b""
    while left or data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                data = file.read(min(left, 1 << 20))
                left -= len(data)
                if not data:
                    raise ValueError("a record ends before its compressed data does")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of one record."""
    def headers(part: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in part.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in lines}

    top, _, rest = record.partition(b"\r\n\r\n")
    warc = headers(top)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def read_records(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the packages whose ``path`` is given, read in ranges of at least ``range_bytes``.

    Returns page_id, url, record_type, payload_bytes and payload_digest of the full payload,
    refers_to, and the payload itself (null for revisits). Lengths and digests of responses are
    computed from what was read; revisits carry those of the payload they stand for.
    """
    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for frame in frames for path in frame["path"]):
            system, name = pyarrow.fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                yield pd.DataFrame([(path, *r) for r in record_ranges(file, file.size(), range_bytes)], columns=["path", "start", "end"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for frame in frames for part in frame.itertuples(index=False)):
            system, name = pyarrow.fs.FileSystem.from_uri(part.path)
            with system.open_input_file(name) as file:
                rows = [describe(record) for record in unpacked(file, part.start, part.end)]
            yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    def describe(record: bytes) -> tuple:
        warc, http, payload = parse_record(record)
        page = lambda field: int(warc[field].strip("<>").removeprefix(PAGE_URN)) if field in warc else None
        kind = warc["warc-type"]
        if kind == "revisit":
            size, digest, payload = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:"), None
        else:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page("warc-record-id"), warc.get("warc-target-uri"), kind, size, digest, page("warc-refers-to"), payload

    schema = (
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary"
    )
    columns = [field.split()[0] for field in schema.split(", ")]
    listing = f"{new_work_dir(packages.sparkSession, 'archive-ranges')}/ranges"
    packages.select("path").mapInPandas(locate, "path string, start long, end long").write.parquet(listing)
    ranges = packages.sparkSession.read.parquet(listing)
    # The table of ranges is tiny, so Spark would give it to one task unless told how many to use.
    return ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS)).mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all pages into web archives, then list every archived record as read back from them."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    packages = write_packages(pages, new_work_dir(spark, "web-archives"))
    return read_records(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
