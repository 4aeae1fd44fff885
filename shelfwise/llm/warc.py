"""Web pages as WARC records in seekable Zstandard bundles, and reading them back.

A bundle is one file. Its records are grouped into frames that can be decompressed by themselves. After
them stand two skippable frames, which any Zstandard reader passes over: the record index, which maps
each page to its frame and its place in there, and the seek table, which gives the frames' sizes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Collection, Iterator
from datetime import UTC, datetime
from io import SEEK_END as SEEK_FROM_END
from io import BytesIO
from itertools import accumulate
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE, SEEK_TABLE, SEEK_END = 0x184D2A50, 0x184D2A5E, b"\xb1\xea\x92\x8f"
INDEX = np.dtype([("id", "<i8"), ("frame", "<u4"), ("offset", "<u4"), ("length", "<u4")])
#: The index entry of a page without an id.
NO_ID = np.iinfo(np.int64).min
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = "id bigint, url string, record_type string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"


def _uri(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_uri(page)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:  # a line break would end the header
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_uri(refers_to)}", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The row of ``SCHEMA`` that a record holds; ValueError if its payload does not match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    refers_to = _page(headers["WARC-Refers-To"]) if revisit else None
    page = _page(headers["WARC-Record-ID"])
    return page, headers.get("WARC-Target-URI"), headers["WARC-Type"], None if revisit else payload, size, digest, refers_to


class Bundle:
    """Collects records into frames of about ``frame_bytes``."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.index: list[tuple[int, int, int, int]] = []
        self.filled = self.size = 0

    def add(self, page: int | None, record: bytes) -> None:
        self.index.append((NO_ID if page is None else page, len(self.frames), self.filled, len(record)))
        self.open.append(record)
        self.filled += len(record)
        if self.filled >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            frame = self.compressor.compress(b"".join(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.filled))
            self.size += len(frame)
            self.open, self.filled = [], 0

    def finish(self) -> bytes:
        """The whole file but for the last four bytes, which are ``SEEK_END``."""
        self._close_frame()
        index = np.array(self.index, dtype=INDEX).tobytes()
        self.frames.append(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.sizes.append((len(self.frames[-1]), 0))
        table = b"".join(struct.pack("<II", *x) for x in self.sizes)
        footer = struct.pack("<IB", len(self.sizes), 0)
        head = struct.pack("<II", SEEK_TABLE, len(table) + len(footer) + len(SEEK_END))
        return b"".join([*self.frames, head, table, footer])


def read_bundle(file: BinaryIO, wanted: Collection[int] | None = None) -> Iterator[bytes]:
    """The records of a bundle, or of the wanted pages. Only the end of the file and the frames that hold them are read."""

    def piece(start: int, size: int) -> bytes:
        file.seek(start)
        return file.read(size)

    end = file.seek(0, SEEK_FROM_END)
    tail = piece(max(end - 9, 0), 9)
    if tail[-4:] != SEEK_END:
        raise ValueError("no seek table at the end of the bundle")
    count = struct.unpack("<I", tail[:4])[0]
    sizes = np.frombuffer(piece(end - 9 - 8 * count, 8 * count), dtype="<u4").reshape(count, 2)[:, 0].tolist()
    starts = [0, *accumulate(sizes)]
    index = np.frombuffer(piece(starts[-2] + 8, sizes[-1] - 8), dtype=INDEX)
    if wanted is not None:
        index = index[np.isin(index["id"], list(wanted))]
    decompressor, frame, data = zstandard.ZstdDecompressor(), -1, b""
    for _, number, offset, length in index.tolist():
        if number != frame:
            frame, data = number, decompressor.decompress(piece(starts[number], sizes[number]))
        yield data[offset : offset + length]


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    min_revisit_bytes: int = 1000, frame_bytes: int = 1 << 18, bundle_bytes: int = 1 << 23,
) -> None:
    """Write a WARC record per page into new bundles in ``folder``.

    Of the pages with an equal payload of at least ``min_revisit_bytes``, the one with the largest id is
    stored as response, and the others as revisits that refer to it; smaller payloads are always stored.
    A payload is text in UTF-8; null counts as empty. Repeated rows are written each, as responses if
    theirs is the largest id. A page without an id can only be a revisit or stand for itself.

    Equal payloads are found by their digests and ids alone. To learn whether they are revisits, the pages are then
    joined with the revisits; unless those are few enough to be broadcast, the payloads are shuffled once for that.
    Spark's own writer stores the files, so the
    folder may be in any file system it knows, and a lost task leaves nothing behind.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    large = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("id", F.sha1("payload").alias("digest"))
    stored = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = large.join(stored, "digest").where("refers_to is not null and not id <=> refers_to")
    revisits = revisits.select(F.col("id").alias("revisiting"), "digest", "refers_to").distinct()
    own = F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha1("payload")).alias("own")
    records = rows.select("*", own).join(revisits, F.expr("own = digest and id <=> revisiting"), "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def bundles(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle(frame_bytes)
        for batch in source:
            for page, url, payload, refers_to in zip(*batch.columns):
                page = page.as_py()
                bundle.add(page, build_record(page, url.as_py(), payload.as_py(), refers_to.as_py(), date))
                if bundle.size >= bundle_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()], pa.binary())], ["bundle"])
                    bundle = Bundle(frame_bytes)
        if bundle.index:
            yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()], pa.binary())], ["bundle"])

    files = records.select("id", "url", "payload", "refers_to").mapInArrow(bundles, "bundle binary")
    # The text writer puts a string's bytes into a file as they are, and the line separator behind them. With a
    # row per file, and the seek table's last bytes as separator, what it writes is a bundle.
    writer = files.select(F.col("bundle").cast("string")).write.option("maxRecordsPerFile", 1)
    writer.option("encoding", "ISO-8859-1").option("lineSep", SEEK_END.decode("latin-1")).text(folder)


def read_archives(spark: SparkSession, folder: str, wanted: Collection[int] | None = None) -> DataFrame:
    """The records in a folder of bundles: ``id, url, record_type, payload, payload_bytes, payload_digest, refers_to``.

    With ``wanted``, each task opens its bundles where they are and reads their footers and the frames with
    those pages, nothing else; the folder must then be in a file system that pyarrow can open. A revisit has no
    payload of its own; its size and SHA-1 are those of the page it refers to. A payload that does not match its
    digest is an error.
    """
    schema = pa.schema([
        ("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ])

    def parsed(file: BinaryIO) -> Iterator[pa.RecordBatch]:
        rows = [parse_record(x) for x in read_bundle(file, wanted)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema.names)

    def read_whole(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for content in batch.column(0):
                yield from parsed(BytesIO(content.as_py()))

    def seek(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for path in batch.column(0).to_pylist():
                system, place = FileSystem.from_uri(quote(path, safe=":/@"))
                with system.open_input_file(place) as file:
                    yield from parsed(file)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    if wanted is None:
        return files.select("content").mapInArrow(read_whole, SCHEMA)
    return files.select("path").mapInArrow(seek, SCHEMA)
