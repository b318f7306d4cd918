"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Every archive file is a partition.  A reader first parses the header of a record; if the
header does not meet the pushed-down filters, or if the query needs no payload, the
record's content is skipped.  Archives are written with one gzip member per record, which
names its own length, so that skipped content is not even decompressed.  Files of other writers, with
plain records or with members without a length, can be read too.

Paths can be in any store that ``pyarrow.fs`` opens.  Filters reach the reader only if
``spark.sql.python.filterPushdown.enabled`` is set; ``read_archive`` sets it.
"""

from __future__ import annotations

import datetime as dt
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Columns of an archive and the record header that each one holds.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "record_date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes bigint, payload binary"
BATCH_BYTES = 8_000_000
BATCH_ROWS = 5_000
READ_BYTES = 1 << 16
GZIP = b"\x1f\x8b"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _line(value: str) -> str:
    """A header value on one line: control characters become blanks."""
    return "".join(c if c.isprintable() else " " for c in value)


def record_bytes(row: dict) -> bytes:
    """One WARC record around an HTTP response; without a payload it holds only the response's header."""
    payload, size = row.get("payload"), row.get("payload_bytes")
    size = len(payload or b"") if size is None else size
    content = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + (payload or b"")
    lines = [f"{name}: {_line(row[c])}" for c, name in (
        ("record_type", "WARC-Type"), ("record_id", "WARC-Record-ID"), ("record_date", "WARC-Date"), ("target_uri", "WARC-Target-URI"),
        ("refers_to", "WARC-Refers-To"), ("payload_digest", "WARC-Payload-Digest")) if row.get(c) is not None]
    head = "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http;msgtype=response", f"Content-Length: {len(content)}"])
    return head.encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds the length of its deflated data and of ``data``."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(body) & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return GZIP + b"\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack(
        "<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class _Records:
    """The bytes of an archive file, plain or in gzip members, with a way past those that nobody needs."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.ready = file, b""
        self.packed = self._peek(2) == GZIP
        self.inflate, self.member_end = None, None

    def _peek(self, n: int) -> bytes:
        at = self.file.tell()
        found = self.file.read(n)
        self.file.seek(at)
        return found

    def _open_member(self) -> bool:
        """Start the next gzip member; remember where it ends if it says so."""
        at, head = self.file.tell(), self._peek(24)
        if len(head) < 18:
            return False
        self.inflate, self.member_end = zlib.decompressobj(31), None
        if head[3] & 4 and head[12:14] == b"sl":
            self.member_end = at + 12 + struct.unpack("<H", head[10:12])[0] + struct.unpack("<I", head[16:20])[0] + 8
        return True

    def more(self) -> bool:
        """Read on into ``ready``; false at the end of the file."""
        if not self.packed:
            data = self.file.read(READ_BYTES)
            self.ready += data
            return bool(data)
        while True:
            if self.inflate is None and not self._open_member():
                return False
            data = self.file.read(READ_BYTES)
            if not data:
                return False
            out = self.inflate.decompress(data)
            if self.inflate.eof:
                self.file.seek(self.file.tell() - len(self.inflate.unused_data))
                self.inflate = None
            if out:
                self.ready += out
                return True

    def header(self) -> dict[str, str] | None:
        """The next record's header, names in lower case; None at the end."""
        while True:
            self.ready = self.ready.lstrip(b"\r\n")
            end = self.ready.find(b"\r\n\r\n")
            if end >= 0:
                break
            if not self.more():
                if self.ready:
                    raise ValueError("the archive ends within a record header")
                return None
        lines = self.ready[:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"expected a WARC record, found {lines[0][:40]!r}")
        self.ready = self.ready[end + 4:]
        return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes."""
        parts, left = [], n
        while True:
            parts.append(self.ready[:left])
            left -= len(parts[-1])
            self.ready = self.ready[len(parts[-1]):]
            if not left:
                return b"".join(parts)
            if not self.more():
                raise ValueError("the archive ends within a record")

    def skip(self, n: int) -> None:
        """Go past the next ``n`` bytes, which are the rest of a record."""
        if self.packed and self.inflate and self.member_end:
            # the member holds just this record: go to the next one without decompressing
            self.file.seek(self.member_end)
            self.ready, self.inflate = b"", None
        elif not self.packed and n > len(self.ready):
            self.file.seek(self.file.tell() + n - len(self.ready))
            self.ready = b""
        else:
            while n > len(self.ready):
                n -= len(self.ready)
                self.ready = b""
                if not self.more():
                    raise ValueError("the archive ends within a record")
            self.ready = self.ready[n:]


def _length(header: bytes) -> int | None:
    """The Content-Length of an HTTP header."""
    for line in header.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return int(value)
    return None


def _meets(value: str | None, test: Filter) -> bool:
    if value is None:
        return False
    match test:
        case EqualTo():
            return value == test.value
        case In():
            return value in test.value
        case StringStartsWith():
            return value.startswith(test.value)
        case StringEndsWith():
            return value.endswith(test.value)
        case StringContains():
            return test.value in value
    return True


@dataclass
class ArchiveFile(InputPartition):
    """One archive file."""

    path: str


class WarcReader(DataSourceReader):
    """Reads the records of the archives below a path that meet the pushed filters on header columns."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.tests = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith, StringEndsWith, StringContains)) and (
                    len(test.attribute) == 1 and test.attribute[0] in HEADERS):
                self.tests.append((HEADERS[test.attribute[0]], test))
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        store, path = open_store(self.path)
        found = store.get_file_info(path)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        names = [f.path for f in files if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        return [ArchiveFile(n) for n in sorted(names)]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a path without archives
            return
        schema = to_arrow_schema(self.schema)
        columns = [f.name for f in self.schema.fields]
        store, _ = open_store(self.path)
        with store.open_input_file(partition.path) as file:
            records, rows, size = _Records(file), [], 0
            while (header := records.header()) is not None:
                length = int(header.get("content-length", 0))
                if not all(_meets(header.get(name), test) for name, test in self.tests):
                    records.skip(length)
                    continue
                row = {c: header.get(HEADERS[c]) for c in columns if c in HEADERS}
                is_http = header.get("content-type", "").startswith("application/http")
                if "payload" in columns:
                    content = records.take(length)
                    http, _, payload = content.partition(b"\r\n\r\n") if is_http else (b"", b"", content)
                    # a revisit repeats only the header of the response
                    row["payload"] = None if header.get("warc-type") == "revisit" else payload
                    size += len(payload)
                elif "payload_bytes" in columns and is_http:
                    http = b""
                    while length and b"\r\n\r\n" not in http:
                        part = records.take(min(length, 256))
                        http, length = http + part, length - len(part)
                    http = http.partition(b"\r\n\r\n")[0]
                    records.skip(length)
                else:
                    http = b""
                    records.skip(length)
                if "payload_bytes" in columns:
                    row["payload_bytes"] = _length(http) if is_http else int(header.get("content-length", 0))
                rows.append(row)
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    """A finished file that no reader sees yet."""

    path: str


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task; files get their final names once all tasks have succeeded."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = open_store(self.path)
        store.create_dir(path, recursive=True)
        name = f"{path}/_{uuid.uuid4().hex}.warc.gz"
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(name, compression=None) as out:
            for batch in iterator:
                for i in range(len(batch)):
                    row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    row["record_id"] = row.get("record_id") or f"<urn:uuid:{uuid.uuid4()}>"
                    row["record_type"] = row.get("record_type") or "response"
                    row["record_date"] = row.get("record_date") or now
                    out.write(gzip_member(record_bytes(row)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = open_store(self.path)
        for m in messages:
            if m:
                store.move(m.path, f"{path}/{m.path.rsplit('/_', 1)[1]}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = open_store(self.path)
        for m in messages:
            if m:
                store.delete_file(m.path)


class WarcSource(DataSource):
    """The ``warc`` format.  A schema with some of the columns of ``SCHEMA`` reads only these."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can be appended to a folder, not overwritten")
        return WarcWriter(self.options["path"])


def read_archive(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of the archives below ``path``; ``columns`` is a part of ``SCHEMA``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


def write_archive(records: DataFrame, path: str) -> None:
    """Append records (columns of ``SCHEMA``, all optional) to the folder ``path`` as new archive files."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)
