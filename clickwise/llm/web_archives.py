"""Web archives (WACZ): WARC records and their index in a ZIP package.

Members are stored, not compressed, so each record, a gzip member of its own inside
``archive/data.warc.gz``, can be read by its byte range in the package. The reader
finds the central directory from the end of the file (with ZIP64 sizes where a package
needs them), then the index, then reads records where the index says, many tasks to a package.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.files import new_file, new_folder, open_file, task_per_file
from clickwise.llm.tables import read_text_table, text_or_empty
from clickwise.session import run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
FETCHED = "2026-01-01T00:00:00Z"
#: Bytes of neighbouring records that one read fetches.
READ_BYTES = 1 << 22
#: Bytes unpacked at a time, so that what follows a record is copied once and not for each.
READ_STEP = 1 << 14
LISTING = "path string, offset long, length long"
#: What may stand neither in a header line nor in the key of an index line.
NOT_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def target_uri(url: str | None) -> str:
    """The URL without white space or control characters, or a stand-in where a page has none."""
    return NOT_IN_URI.sub(lambda found: quote(found[0]), url or "urn:no-url")


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length.

    A URL that cannot stand in a header as it is, or a missing one, is also kept as JSON.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {target_uri(url)}",
        f"WARC-Date: {FETCHED}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[4:4] = [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    if target_uri(url) != url or url == target_uri(None):
        lines.append(f"Page-URL: {json.dumps(url)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}, rest


def parse_record(data: bytes) -> dict:
    """Fields of one WARC record; digest and length of a response come from its payload."""
    head, block = _headers(data)
    http, payload = _headers(block[: int(head["content-length"])])
    page = lambda value: int(value.strip("<>").rpartition(":")[2])
    whole = head["warc-type"] == "response"
    return {
        "page_id": page(head["warc-record-id"]),
        "url": json.loads(head["page-url"]) if "page-url" in head else head["warc-target-uri"],
        "record_type": head["warc-type"],
        "refers_to": None if whole else page(head["warc-refers-to"]),
        "payload_bytes": len(payload) if whole else int(http["content-length"]),
        "payload_digest": base32_sha1(payload) if whole else head["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if whole else None,
    }


def _write(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # one package a batch keeps memory bounded
            if not batch.num_rows:
                continue
            path, out = new_file(folder, ".wacz")
            index, at = [], 0
            with out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        record = gzip.compress(record_bytes(page_id, url, html.encode(), refers_to), 1, mtime=0)
                        archive.write(record)
                        index.append(f"{target_uri(url)} 20260101000000 {json.dumps({'filename': ARCHIVE, 'offset': at, 'length': len(record)})}")
                        at += len(record)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return run


def write_archives(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)``; returns the packages' ``path``.

    Of pages with the same payload, the one with the largest id holds it and the others
    are revisits of that one. A null page is an empty payload; any URL, null and empty too, is read back as it was. Repeated rows are each written;
    rows without an id are left out, and other columns are ignored.
    """
    pages = pages.filter(F.col("page_id").isNotNull()).select(F.col("page_id").cast("long").alias("page_id"), "url", text_or_empty("html").alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("digest"))
    holders = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(holders, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    same = (F.col("p.page_id") == F.col("r.page_id")) & (F.sha1("p.html") == F.col("r.digest"))
    rows = pages.alias("p").join(revisits.alias("r"), same, "left").select("p.*", "refers_to")
    listed = f"{run_dir(spark, 'web-archives')}/packages"
    rows.mapInArrow(_write(new_folder(spark, "web-archives")), "path string").write.parquet(listed)
    return spark.read.parquet(listed)


@dataclass(frozen=True)
class Member:
    """A stored file of a package: its bytes are ``[start, start + size)``."""

    start: int
    size: int


def read_directory(file) -> dict[str, Member]:
    """Stored members of a ZIP package, from its central directory."""
    end = file.size()
    tail_at = max(0, end - 65_557)  # end record, and the longest comment
    tail = file.read_at(end - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory")
    count, size, begin = struct.unpack("<HII", tail[at + 10 : at + 20])
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\x06\x07":  # ZIP64 locator
        (where,) = struct.unpack("<Q", tail[at - 12 : at - 4])
        count, size, begin = struct.unpack("<QQQ", file.read_at(56, where)[32:56])
    directory, members, k = file.read_at(size, begin), {}, 0
    for _ in range(count):
        method, packed, _, name, extra, comment = struct.unpack("<10xH8xIIHHH", directory[k : k + 34])
        (start,) = struct.unpack("<I", directory[k + 42 : k + 46])
        title = directory[k + 46 : k + 46 + name].decode()
        more = directory[k + 46 + name : k + 46 + name + extra]
        whole = struct.unpack("<I", directory[k + 24 : k + 28])[0]
        while len(more) >= 4:  # ZIP64 sizes stand in the order of the fields they replace
            kind, length = struct.unpack("<HH", more[:4])
            if kind == 1:
                large = list(struct.unpack(f"<{length // 8}Q", more[4 : 4 + length // 8 * 8]))
                whole = large.pop(0) if whole == 0xFFFFFFFF else whole
                packed = large.pop(0) if packed == 0xFFFFFFFF else packed
                start = large.pop(0) if start == 0xFFFFFFFF else start
            more = more[4 + length :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, start + 26))
            members[title] = Member(start + 30 + own_name + own_extra, packed)
        k += 46 + name + extra + comment
    return members


def _list(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of neighbouring records, for tasks to read."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with open_file(path) as file:
                members = read_directory(file)
                lines = file.read_at(members[INDEX].size, members[INDEX].start).decode().split("\n")
            places = [json.loads(line.split(" ", 2)[2]) for line in lines if line]
            spans: list[list[int]] = []
            for place in places:
                start = members[place["filename"]].start + place["offset"]
                if spans and sum(spans[-1]) == start and spans[-1][1] < READ_BYTES:
                    spans[-1][1] += place["length"]
                else:
                    spans.append([start, place["length"]])
            yield pa.RecordBatch.from_pylist([{"path": path, "offset": a, "length": n} for a, n in spans])


def _read(with_payload: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for span in batch.to_pylist():
                with open_file(span["path"]) as file:
                    data = file.read_at(span["length"], span["offset"])
                rows = []
                for record in _members(data):
                    rows.append(parse_record(record))
                    if not with_payload:
                        rows[-1]["payload"] = None
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _members(data: bytes) -> Iterator[bytes]:
    """The contents of gzip members that follow each other."""
    at = memoryview(data)
    while len(at):
        reader = zlib.decompressobj(31)  # with a gzip header
        out, left = [], at
        while not reader.eof:
            out.append(reader.decompress(left[:READ_STEP]))
            left = left[READ_STEP:]
        yield b"".join(out)
        at = at[len(at) - len(left) - len(reader.unused_data) :]


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of ``packages(path)``; revisits have no payload of their own."""
    packages = packages.select("path")
    spans = task_per_file(packages).mapInArrow(_list, LISTING)
    return task_per_file(packages, spans).mapInArrow(_read(with_payload), RECORDS)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of a data folder and read the records back."""
    return read_archives(write_archives(spark, read_text_table(spark, data_dir, "pages")), with_payload=False).drop("payload", "url")
