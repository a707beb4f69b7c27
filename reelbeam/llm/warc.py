"""WARC archives as a Spark data source.

``register(spark)`` makes the format ``warc`` known. Records have the columns of
``RECORD``; a record's block is an HTTP response whose body is the payload. Archives are
written with one gzip member per record, whose header holds the member's length, so a
reader can pass over records that a filter rejects without decoding them.
"""

from __future__ import annotations

import base64
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith, WriterCommitMessage

RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
FIELDS = [part.split()[0] for part in RECORD.split(", ")]
ARROW = pa.schema([(name, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(name, pa.string())) for name in FIELDS])
#: Columns that stand in the record's own headers, which are parsed before anything else.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 << 20
HEAD_BYTES = 4096


def register(spark: SparkSession) -> None:
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives in the folder ``path``; without ``payload``, bodies aren't decoded."""
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` (columns of ``RECORD``) as one archive per partition in the new folder ``path``."""
    register(records.sparkSession)
    records.select(FIELDS).write.format("warc").mode("append").save(path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; name a new one instead of overwriting")
        return WarcWriter(self.options["path"])


def _one_line(value: str) -> str:
    return " ".join(value.splitlines())


def encode_record(record: dict, date: str) -> bytes:
    """One record as a gzip member. A revisit has the headers of the HTTP response, not its body."""
    body, revisit = record["payload"] or b"", record["record_type"] == "revisit"
    length = record["payload_bytes"] if revisit else len(body)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block += b"" if revisit else body
    digest = base64.b32encode(bytes.fromhex(record["payload_digest"])).decode() if record["payload_digest"] else None
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"] and f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": record["target_uri"],
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Payload-Digest": digest and f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers.items() if value is not None)
    plain = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    deflated = packer.compress(plain) + packer.flush()
    # The extra field "sl" holds the lengths to skip: of the whole member and of its contents.
    start = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, 24 + len(deflated) + 8, len(plain) & 0xFFFFFFFF)
    return start + deflated + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Every task writes a hidden file; the files of the tasks that count get their names at the end."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        import datetime

        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name = f"{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(posixpath.join(folder, f"_{name}"), compression=None) as out:
            for batch in iterator:
                for record in batch.to_pylist():
                    out.write(encode_record(record, date))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        for message in filter(None, messages):
            files.move(posixpath.join(folder, f"_{message.name}"), posixpath.join(folder, message.name))

    def abort(self, messages: list[Written | None]) -> None:
        files, folder = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            files.delete_file(posixpath.join(folder, f"_{message.name}"))


@dataclass
class Archive(InputPartition):
    name: str


class WarcReader(DataSourceReader):
    """One partition per archive; filters on the record's headers are applied before its block is decoded."""

    def __init__(self, path: str, payload: bool = True):
        self.path, self.payload = path, payload
        self.equal: dict[str, set[str]] = {}
        self.prefix: dict[str, str] = {}

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if isinstance(f, (EqualTo, In)) and column in HEADERS and column not in self.equal:
                self.equal[column] = {f.value} if isinstance(f, EqualTo) else set(f.value)
            elif isinstance(f, StringStartsWith) and column in HEADERS and column not in self.prefix:
                self.prefix[column] = f.value
            else:
                yield f

    def partitions(self) -> list[Archive]:
        files, folder = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(folder))
        return [Archive(x.path) for x in found if x.base_name.endswith((".warc", ".warc.gz")) and not x.base_name.startswith("_")]

    def wanted(self, headers: dict[str, str]) -> bool:
        value = lambda column: headers.get(HEADERS[column], "").strip("<>") if HEADERS[column] in headers else None
        return all(value(c) in v for c, v in self.equal.items()) and all((value(c) or "").startswith(v) and value(c) is not None for c, v in self.prefix.items())

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        if not partition:
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with files.open_input_file(partition.name) as archive:
            for record in read_records(archive, self.wanted, self.payload):
                rows.append(record)
                held += len(record["payload"] or b"") + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


class _Stored:
    """Hands out the bytes of a plain archive the way zlib does those of a gzip member."""

    unused_data = b""

    def __init__(self, archive):
        self.archive, self.unconsumed_tail = archive, b""

    @property
    def eof(self) -> bool:
        return not self.unconsumed_tail and self.archive.tell() == self.archive.size()

    def decompress(self, data: bytes, most: int) -> bytes:
        self.unconsumed_tail = data[most:]
        return data[:most]


def read_records(archive, wanted, payload: bool) -> Iterator[dict]:
    """The wanted records of an open archive, plain or of gzip members with one or more records."""
    size, at = archive.size(), 0
    while at < size:
        archive.seek(at)
        data = archive.read(HEAD_BYTES)
        skip = struct.unpack_from("<I", data, 16)[0] if data[3:4] == b"\x04" and data[12:14] == b"sl" else None
        unpacker = zlib.decompressobj(31) if data[:2] == b"\x1f\x8b" else _Stored(archive)
        plain = unpacker.decompress(data, HEAD_BYTES)

        def more(least: int) -> bool:
            """Decode until ``plain`` has ``least`` bytes; false if the member ends before."""
            nonlocal plain
            parts, have = [plain], len(plain)
            while have < least and not unpacker.eof:
                source = unpacker.unconsumed_tail or archive.read(1 << 18)
                if not source:
                    raise ValueError(f"the archive ends within the record at byte {at}")
                parts.append(unpacker.decompress(source, max(least - have, HEAD_BYTES)))
                have += len(parts[-1])
            plain = b"".join(parts)
            return have >= least

        while True:
            while (end := plain.find(b"\r\n\r\n")) < 0 and not unpacker.eof:
                more(len(plain) + HEAD_BYTES)
            if end < 0:
                raise ValueError(f"no whole record in the archive after byte {at}")
            headers = _headers(plain[:end])
            if wanted(headers):
                yield _record(headers, end + 4, more, lambda: plain, payload)
            if skip is not None:
                break
            rest = end + 4 + int(headers.get("content-length", 0))
            while rest > len(plain):
                rest, plain = rest - len(plain), b""
                more(min(rest, 1 << 20))
                if not plain:
                    raise ValueError(f"the archive ends within a record after byte {at}")
            plain = plain[rest:]
            while not (plain := plain.lstrip(b"\r\n")) and more(1):
                pass
            if not plain:
                skip = archive.tell() - len(unpacker.unused_data) - at
                break
        at += skip


def _record(headers: dict[str, str], start: int, more, plain, payload: bool) -> dict:
    stop = start + int(headers.get("content-length", 0))
    least = stop if payload else min(stop, start + HEAD_BYTES)
    while more(least) and least < stop and b"\r\n\r\n" not in plain()[start:stop]:
        least = min(stop, 2 * least)
    block = plain()[start:stop]
    body, length = 0, stop - start
    if "application/http" in headers.get("content-type", ""):
        body = block.find(b"\r\n\r\n") + 4
        length = int(_headers(block[: body - 4]).get("content-length", length - body))
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    out = {column: headers[name].strip("<>") if name in headers else None for column, name in HEADERS.items()}
    return out | {
        "payload_digest": base64.b32decode(digest).hex() if algorithm == "sha1" and len(digest) == 32 else digest or None,
        "payload_bytes": length,
        "payload": block[body:] if payload and headers.get("warc-type") != "revisit" else None,
    }
