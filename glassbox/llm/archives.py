"""Web pages as WARC archives that can be read from the middle.

An archive is a Zstandard file of independent frames, each holding a few whole
records, with the public seek table as its footer. An index maps each record to
its archive, its frame and its offset in the unpacked frame, so one record costs
one frame to read. Archives are written through the file system that the folder's
address names, so the folder must be one that all executors share.

Of pages with the same payload, one record carries it and the others refer to it.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.llm.words import text_blocks
from glassbox.operators.fanout import spread
from glassbox.session import fresh_dir, ship_package

FRAME_BYTES = 256 << 10
ARCHIVE_BYTES = 1 << 30
LEAST_SHARED_BYTES = 1000
SALTS = 16
SEEK_TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, archive string, frame int, offset int"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``payload_digest`` and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    ``page_id`` keeps it, and so do repeated rows of that page. The others refer to it.
    A null ``html`` is an empty payload. A payload that a large share of all pages has
    is dealt over ``SALTS`` tasks.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    large = F.octet_length("payload") >= least_bytes
    shared = (pages.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 and kept is not null")
              .select("payload_digest", "kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    refers = F.when(large & ~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return (salted.join(shared, ["payload_digest", "salt"], "left")
            .select("page_id", "url", "payload", "payload_digest", refers.alias("refers_to")))


def write_archives(records: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write the rows of ``with_revisits`` to new archives in ``folder`` and return their index.

    The index is a table in the same folder. It names only archives of tasks that
    succeeded, so what a lost executor left behind is never read.
    """
    spark = records.sparkSession
    ship_package(spark)
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = records.mapInArrow(lambda batches: _written(batches, f"{folder}/archives", date), INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows, of which each frame is read once.

    ``payload`` is null for a record that refers to another; its digest and size are
    those of the full payload all the same.
    """
    ship_package(index.sparkSession)
    return spread(index, "archive", "frame").sortWithinPartitions("archive", "frame").mapInArrow(_read, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` and return what the archives hold."""
    return read_records(write_archives(with_revisits(pages), folder or fresh_dir(pages.sparkSession, "archives")))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record; a record that refers to another has the HTTP headers only."""
    name = f"<urn:x-page:{'' if page_id is None else page_id}>"
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or name[1:-1])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    revisit = "" if refers_to is None else f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:x-page:{refers_to}>\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\nWARC-Record-ID: {name}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {url}\r\n{revisit}WARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple:
    """The record that begins at ``at``, in the order of ``RECORD_SCHEMA``."""
    def headers(start: int) -> tuple[dict[str, str], int]:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:x-page:").removesuffix(">")
        return int(number) if number else None

    warc, begin = headers(at)
    http, body = headers(begin)
    kind = warc["WARC-Type"]
    return (page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], kind, page(warc.get("WARC-Refers-To")), int(http["Content-Length"]),
            warc["WARC-Payload-Digest"].removeprefix("sha1:"), data[body:begin + int(warc["Content-Length"])] if kind == "response" else None)


class ArchiveWriter:
    """One archive: packs records into frames and adds the seek table at the end."""

    def __init__(self, files, path: str):
        import zstandard

        self._out, self._pack = files.open_output_stream(path, compression=None), zstandard.ZstdCompressor().compress
        self._frames: list[tuple[int, int]] = []
        self._open: list[bytes] = []
        self._size = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame of the record and its offset there."""
        if self._size and self._size + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self._frames), self._size
        self._open.append(record)
        self._size += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self._pack(b"".join(self._open))
        self._out.write(packed)
        self._frames.append((len(packed), self._size))
        self.written += len(packed)
        self._open, self._size = [], 0

    def close(self) -> None:
        if self._size:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self._frames)
        footer = struct.pack("<IBI", len(self._frames), 0, FOOTER_MAGIC)
        self._out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self._out.close()


class ArchiveReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, files, path: str):
        import zstandard

        self._file, self._unpack = files.open_input_file(path), zstandard.ZstdDecompressor().decompress
        end = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self._file.read_at(8 * count, end - 9 - 8 * count)
        self._frames, at = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self._frames.append((at, packed, size))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, size = self._frames[k]
        return self._unpack(self._file.read_at(packed, at), max_output_size=size)


def _written(batches, folder: str, date: str) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    archive = name = None
    for block in text_blocks(batches, "payload"):
        rows = []
        for page_id, url, payload, digest, refers_to in zip(*(block.column(c).to_pylist() for c in ("page_id", "url", "payload", "payload_digest", "refers_to")), strict=True):
            if archive is None:
                name = f"{uuid.uuid4().hex}.warc.zst"
                archive = ArchiveWriter(files, f"{root}/{name}")
            rows.append((page_id, f"{folder}/{name}", *archive.add(record_bytes(page_id, url, payload, digest, refers_to, date))))
            if archive.written >= ARCHIVE_BYTES:
                archive.close()
                archive = None
        yield _table(rows, [pa.int64(), pa.string(), pa.int32(), pa.int32()], ["page_id", "archive", "frame", "offset"])
    if archive is not None:
        archive.close()


def _read(batches) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    path = archive = frame = None
    data = b""
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        rows, size = [], 0
        for at, number, offset in zip(*(batch.column(c).to_pylist() for c in ("archive", "frame", "offset")), strict=True):
            if at != path:
                files, inner = fs.FileSystem.from_uri(at)
                path, frame, archive = at, None, ArchiveReader(files, inner)
            if number != frame:
                frame, data = number, archive.frame(number)
            rows.append(parse_record(data, offset))
            size += len(rows[-1][-1] or b"")
            if size > 8 << 20:
                yield _table(rows, types, names)
                rows, size = [], 0
        yield _table(rows, types, names)


def _table(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
