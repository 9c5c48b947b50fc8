"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc")`` plans partitions over an archive's files. Conditions on the
record type and other headers are pushed down: a task parses a record's headers first and
passes over records it does not want, without unpacking their payloads. Payloads are only
decoded if the schema asks for them.

Archives written here are compressed record by record. Each record's gzip header gives its
compressed length, so a reader can jump to the next one; other archives are read as well,
plain or compressed. A file counts only once its job has committed and listed it.

``payload_bytes`` is the length of the payload as the record holds it, whichever columns are read.
A revisit holds none, so there it is what the HTTP header states, or NULL without a valid statement.
A record that ends before its stated length is left out. In a plain archive, reading a file ends at
a record without a valid length, as nothing tells where the next one begins.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
ARROW_TYPES = {"payload_bytes": pa.int64(), "payload": pa.binary()}

# Columns that come straight from a header.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTING = "_written-"

CHUNK = 16 * 1024
BATCH_BYTES = 8 << 20
PARTITION_BYTES = 128 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def pack_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A compressed response record, or a revisit record without the payload if ``refers_to`` names its original."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {_one_line(uri)}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, wbits=-15)
    body = deflate.compress(record) + deflate.flush()
    total = 24 + len(body) + 8
    # gzip header with the extra field "sl": length of the compressed and of the plain record.
    head = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHII", 12, b"sl", 8, total, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _length(headers: dict[str, str]) -> int | None:
    """The stated content length; None if there is none or it isn't a number."""
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() else None


class Record:
    """One record of an archive. Its headers are read at once, the rest on demand."""

    def __init__(self, file: io.BufferedReader, at: int) -> None:
        self.file, self.at = file, at
        file.seek(at)
        raw = file.read(CHUNK)
        self.inflate = zlib.decompressobj(31) if raw[:2] == b"\x1f\x8b" else None
        marked = self.inflate and len(raw) > 24 and raw[3] & 4 and raw[12:14] == b"sl"
        self.length = struct.unpack("<I", raw[16:20])[0] if marked else None
        self.data = self.inflate.decompress(raw) if self.inflate else raw
        self.have = len(self.data)
        self.start = self._after_blank_line(0)
        self.headers = _headers(self.data[:self.start or 0])
        self.size = _length(self.headers) if self.start else None

    def _chunk(self) -> bytes | None:
        """The next bytes of the unpacked file; None at the end of the file or of a compressed record."""
        if self.inflate and self.inflate.eof or not (raw := self.file.read(CHUNK)):
            return None
        chunk = self.inflate.decompress(raw) if self.inflate else raw
        self.have += len(chunk)
        return chunk

    def _after_blank_line(self, start: int, limit: float = float("inf")) -> int | None:
        """Where the first blank line after ``start`` ends; None if that isn't within ``limit``."""
        seen = start
        while (end := self.data.find(b"\r\n\r\n", seen)) < 0:
            seen = max(start, len(self.data) - 3)
            if len(self.data) >= limit or (chunk := self._chunk()) is None:
                return None
            self.data += chunk
        return end + 4 if end + 4 <= limit else None

    def http(self) -> tuple[dict[str, str], int]:
        """HTTP headers at the start of the block and where the payload begins; none for other content."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.start
        end = self._after_blank_line(self.start, self.start + self.size)
        return (_headers(self.data[self.start:end]), end) if end else ({}, self.start)

    def payload(self, start: int) -> bytes:
        parts, end = [self.data], self.start + self.size
        while self.have < end and (chunk := self._chunk()) is not None:
            parts.append(chunk)
        self.data = b"".join(parts)
        return self.data[start:end]

    def next(self, file_end: int) -> tuple[int, bool]:
        """Where the next record begins, and whether this one is complete."""
        if self.length:
            return self.at + self.length, self.at + self.length <= file_end
        if not self.inflate:
            end = file_end + 1 if self.size is None else self.at + self.start + self.size
            return end + 4, end <= file_end
        while self._chunk() is not None:
            pass
        complete = self.inflate.eof and self.size is not None and self.have >= self.start + self.size
        return self.file.tell() - len(self.inflate.unused_data), complete


def _value(headers: dict[str, str], column: str) -> str | None:
    value = headers.get(HEADERS[column])
    if value is None:
        return None
    return value.removeprefix("sha1:") if column == "payload_digest" else value.strip("<>") if value[:1] == "<" else value


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def archive_files(path: str) -> list[tuple[str, int]]:
    """Archives at ``path`` with their sizes; of a folder written here, only those that were committed."""
    store, root = _store(path)
    info = store.get_file_info(root)
    if info.type == fs.FileType.File:
        return [(root, info.size)]
    found = store.get_file_info(fs.FileSelector(root))
    listings = [f for f in found if f.base_name.startswith(LISTING)]
    listed = {name for f in listings for name in store.open_input_file(f.path).read().decode().split()}
    return sorted((f.path, f.size) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))
                  and (not listings or f.base_name in listed))


class WarcReader(DataSourceReader):
    """Reads the records that match the pushed-down conditions, with the columns of ``names``."""

    def __init__(self, path: str, names: list[str]) -> None:
        self.path, self.names = path, names
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], frozenset([f.value] if isinstance(f, EqualTo) else f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Whole files, small ones together; one empty partition for an archive without files."""
        groups: list[list[str]] = [[]]
        filled = 0
        for name, size in archive_files(self.path):
            if groups[-1] and filled + size > PARTITION_BYTES:
                groups.append([])
                filled = 0
            groups[-1].append(name)
            filled += size
        return [InputPartition(group) for group in groups]

    def _row(self, record: Record) -> dict | None:
        head = {column: _value(record.headers, column) for column in HEADERS}
        if any(head[column] not in values for column, values in self.wanted):
            return None
        if "payload" in self.names or "payload_bytes" in self.names:
            http, start = record.http()
            if head["record_type"] == "revisit":
                head["payload_bytes"] = _length(http)
            else:
                head["payload_bytes"] = record.start + record.size - start
                if "payload" in self.names:
                    head["payload"] = record.payload(start)
        return head

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        schema = pa.schema([(name, ARROW_TYPES.get(name, pa.string())) for name in self.names])
        rows, size = [], 0
        for name in partition.value:
            with store.open_input_file(name) as raw:
                file, at, end = io.BufferedReader(raw, 1 << 20), 0, raw.size()
                while at < end:
                    record = Record(file, at)
                    row = None if record.size is None else self._row(record)
                    at, complete = record.next(end)
                    if row and complete:
                        rows.append(row)
                        size += 500 + len(row.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    """Name of the archive that a task wrote."""

    name: str


class WarcWriter(DataSourceArrowWriter):
    """One archive per task, under a name of its own for each attempt."""

    def __init__(self, path: str) -> None:
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                columns = (batch.column(c) for c in ("record_id", "target_uri", "payload", "refers_to"))
                for values in zip(*columns):
                    record_id, uri, payload, refers_to = (v.as_py() for v in values)
                    out.write(pack_record(record_id, uri, payload or b"", refers_to, self.date))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{LISTING}{uuid.uuid4().hex}") as out:
            out.write("\n".join(m.name for m in messages if m).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: files that no listing names are never read."""


class WarcSource(DataSource):
    """The format "warc", with the option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; choose a new folder")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format "warc" known to the session, with conditions pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write (page_id, url, html) as records ``page:<page_id>``; equal payloads are stored once.

    Of pages with equal html of at least ``min_bytes`` bytes the one with the largest id is a
    response and the others are revisits that refer to it. NULL html is an empty payload, a NULL
    url an empty one. Repeated rows of a response are responses too. Rows without an id are
    written as ``page:`` and never referred to. No pages give an archive without records.
    """
    register_warc(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keys = pages.filter(F.octet_length("payload") >= min_bytes).select("page_id", F.sha1("payload").alias("digest"))
    # Only ids and digests are grouped, so a payload with very many copies costs one small row each.
    originals = keys.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = (keys.join(originals, "digest").filter("page_id < original")
                .groupBy(F.col("page_id").alias("_id"), F.col("digest").alias("_digest")).agg(F.first("original").alias("original")))
    same = (F.col("page_id") == F.col("_id")) & (F.sha1("payload") == F.col("_digest"))
    (pages.join(revisits, same, "left")
     .select(F.concat(F.lit("page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
             F.col("url").alias("target_uri"), "payload",
             F.concat(F.lit("page:"), F.col("original").cast("string")).alias("refers_to"))
     .write.format("warc").mode("append").save(path))


def read_archive(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of an archive. Payloads are decoded only if ``columns`` names them or is not given."""
    register_warc(spark)
    reader = spark.read.format("warc")
    if columns:
        types = dict(field.split() for field in SCHEMA.split(", "))
        reader = reader.schema(", ".join(f"{c} {types[c]}" for c in columns))
    return reader.load(path)
