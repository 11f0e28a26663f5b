"""WARC archives written and read as a table of payload chunks.

Writing takes one row per record and appends each record to its task's archive, compressed
record by record.  Reading streams archives into rows of (record, chunk number): a payload
is never held whole, however large, and each chunk carries the length and the SHA-256
digest of the payload up to and including it, so the last chunk describes the whole.

Records whose payload equals that of an earlier record are written as ``revisit`` records,
which hold no payload but name the record that does.  Payloads under ``REVISIT_BYTES``
bytes are always stored.

A task first writes its archive under a name of its own and renames it at the end, so a
repeated task leaves one whole archive.  Archives lie in any store that pyarrow's file
systems reach, and every executor must reach it.

Null payloads are empty.  Null URLs become ``urn:none``, and control characters and spaces in
URLs are percent-encoded.  An empty table gives no archives and reads back as an empty table.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVISIT_BYTES = 100
CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id long, record_type string, refers_to long, url string, chunk_no long, data binary, "
          "payload_bytes long, payload_digest string")
NO_ID = "none"  # of records without an id, which are always stored in full
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def mark_revisits(records: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``digest``, ``payload_bytes`` and ``refers_to`` to ``(record_id, url, payload)``.

    ``refers_to`` is the smallest id with an equal payload, for every other record of it.
    """
    known = records.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    first = known.where(F.col("payload_bytes") >= least).groupBy("digest").agg(
        F.min("record_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    earlier = (F.col("payload_bytes") >= least) & (F.col("first") != F.col("record_id"))
    return known.join(first, "digest", "left").select(
        "record_id", "url", "payload", "digest", "payload_bytes", F.when(earlier, F.col("first")).alias("refers_to"))


def record_head(row, block_bytes: int) -> bytes:
    url = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in row.url) if row.url else "urn:none"
    revisit = not pd.isna(row.refers_to)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{NO_ID if pd.isna(row.record_id) else row.record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row.digest}",
        "WARC-Payload-Length": row.payload_bytes,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": block_bytes,
    }
    if revisit:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:record:{row.refers_to}>"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()


def write_record(out: BinaryIO, row) -> int:
    """Append one record as a gzip member; returns its compressed size."""
    payload = memoryview(b"" if not pd.isna(row.refers_to) else row.payload)
    packer = zlib.compressobj(1, wbits=31)
    size = out.write(packer.compress(record_head(row, len(_HTTP) + len(payload)) + _HTTP))
    for at in range(0, len(payload), CHUNK_BYTES):
        size += out.write(packer.compress(payload[at:at + CHUNK_BYTES]))
    return size + out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``mark_revisits`` and return ``(archive, archive_bytes)`` rows."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task, part, out = TaskContext.get().partitionId(), 0, None
        for frame in frames:
            for row in frame.itertuples():
                if out is None:
                    own, size = f"{root}/.{uuid.uuid4().hex}", 0
                    out = store.open_output_stream(own, compression=None)
                size += write_record(out, row)
                if size >= ARCHIVE_BYTES:
                    yield _finish(store, out, own, f"{root}/part-{task:06}-{part:04}.warc.gz", size)
                    part, out = part + 1, None
        if out is not None:
            yield _finish(store, out, own, f"{root}/part-{task:06}-{part:04}.warc.gz", size)

    ids = {c: F.col(c).cast("string") for c in ("record_id", "refers_to")}  # pandas would round large numbers beside nulls
    return records.withColumns(ids).mapInPandas(write, "archive string, archive_bytes long")


def _finish(store: fs.FileSystem, out: BinaryIO, own: str, name: str, size: int) -> pd.DataFrame:
    out.close()
    store.move(own, name)
    return pd.DataFrame({"archive": [name], "archive_bytes": [size]})


class MemberStream:
    """The decompressed bytes of a file of gzip members, with bounded look-ahead."""

    def __init__(self, file: BinaryIO):
        self.file, self.unpacker, self.held, self.packed = file, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        if self.unpacker.eof:
            self.packed = self.unpacker.unused_data or self.packed
            self.unpacker = zlib.decompressobj(31)
        self.packed = self.packed or self.file.read(CHUNK_BYTES)
        if not self.packed:
            rest = self.unpacker.flush()
            self.held += rest
            return bool(rest)
        self.held += self.unpacker.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.unpacker.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and including ``mark``; empty at the end of the file."""
        while (at := self.held.find(mark)) < 0:
            if not self._more():
                return b""
        at += len(mark)
        head, self.held = self.held[:at], self.held[at:]
        return head

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in chunks."""
        while size:
            if not self.held and not self._more():
                raise EOFError("archive ends within a record")
            part, self.held = self.held[:min(size, CHUNK_BYTES)], self.held[min(size, CHUNK_BYTES):]
            size -= len(part)
            if part:
                yield part


def _record_number(value: str | None) -> int | None:
    number = value.rpartition(":")[2].rstrip(">") if value else NO_ID
    return None if number == NO_ID else int(number)


def _chunk_frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    return pd.DataFrame({name: pd.array(values, dtype="Int64") if name in ("record_id", "refers_to") else list(values)
                         for name, values in zip(names, zip(*rows, strict=True), strict=True)})


def read_records(file: BinaryIO) -> Iterator[tuple]:
    """The chunk rows of one archive; a record without payload has one empty chunk."""
    stream = MemberStream(file)
    while head := stream.until(b"\r\n\r\n"):
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
        body = int(fields["Content-Length"]) - len(stream.until(b"\r\n\r\n"))
        record = (_record_number(fields["WARC-Record-ID"]), fields["WARC-Type"],
                  _record_number(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"])
        if fields["WARC-Type"] == "revisit":
            yield *record, 0, b"", int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].partition(":")[2]
        else:
            digest, size, number = hashlib.sha256(), 0, 0
            for chunk in stream.take(body):
                digest.update(chunk)
                size += len(chunk)
                yield *record, number, chunk, size, digest.hexdigest()
                number += 1
            if not number:
                yield *record, 0, b"", 0, digest.hexdigest()
        stream.until(b"\r\n\r\n")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The chunk table of ``archives (archive)``; ``folder`` names their store."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for archive in frame["archive"]:
                rows, size = [], 0
                with store.open_input_stream(archive, compression=None) as file:
                    for row in read_records(file):
                        rows.append(row)
                        size += len(row[5])
                        if size >= 8 * CHUNK_BYTES:
                            yield _chunk_frame(rows)
                            rows, size = [], 0
                if rows:
                    yield _chunk_frame(rows)

    return archives.select("archive").mapInPandas(read, CHUNKS)
