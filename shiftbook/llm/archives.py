"""Web archives as seekable Zstandard bundles.

A bundle is one file of WARC records.  Records are grouped into frames that are
compressed on their own; behind them come a skippable frame that maps every
record id to its frame and its offset there, and the seek table, whose footer ends
the file.  A reader can thus fetch one record without unpacking the rest, and any
Zstandard tool can still unpack the whole file.

Spark's own writer puts the bundles into files, so failed and repeated tasks
leave nothing behind and any storage that Spark knows will do.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.session import ensure_checkpoint_dir

_INDEX_MAGIC, _TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ID = "urn:record:"
_DATE = "1970-01-01T00:00:00Z"


def label_repeats(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", min_bytes: int = 0,
                  small: int = 32 << 20) -> DataFrame:
    """``pages`` with ``payload`` (UTF-8 bytes, NULL text being empty), its hex
    ``sha1`` and ``refers_to``: for a payload of ``min_bytes`` or more that a
    smaller id also has, the smallest such id, else NULL.  Columns of these names
    are replaced.  Rows that share the smallest id are all first occurrences."""
    ensure_checkpoint_dir(pages.sparkSession)
    pages = (pages.withColumn("payload", F.coalesce(F.col(payload_col), F.lit("")).cast("binary"))
             .withColumn("sha1", F.sha1("payload")).drop("_sha1", "_first"))
    firsts = (pages.where(F.octet_length("payload") >= min_bytes).groupBy(F.col("sha1").alias("_sha1"))
              .agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n").checkpoint())
    # Few repeated payloads are sent to the pages; many are joined by a shuffle.
    firsts = F.broadcast(firsts) if firsts.count() * 100 <= small else firsts
    repeat = F.col(id_col).isNull() | (F.col(id_col) > F.col("_first"))
    return (pages.join(firsts, F.col("sha1") == F.col("_sha1"), "left")
            .withColumn("refers_to", F.when(repeat, F.col("_first"))).drop("_sha1", "_first"))


def _record(record_id: object, url: str | None, payload: bytes, sha1: str, refers_to: object) -> bytes:
    """A response with its payload, or a revisit with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_ID}{'' if record_id is None else record_id}>", f"WARC-Date: {_DATE}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class _Bundle:
    def __init__(self, frame_bytes: int) -> None:
        self.frame_bytes, self.packer = frame_bytes, zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: dict[str, tuple[int, int, int]] = {}
        self.open, self.total = bytearray(), 0

    def add(self, record_id: object, record: bytes) -> None:
        self.index["" if record_id is None else str(record_id)] = (len(self.frames), len(self.open), len(record))
        self.open += record
        self.total += len(record)
        if len(self.open) >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.packer.compress(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.open = bytearray()

    def finish(self) -> bytes:
        self.close_frame()
        index = _skippable(_INDEX_MAGIC, json.dumps(self.index, separators=(",", ":")).encode())
        sizes = [*self.sizes, (len(index), 0)]
        table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, _FOOTER_MAGIC)
        return b"".join([*self.frames, index, _skippable(_TABLE_MAGIC, table)])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", frame_bytes: int = 1 << 18,
                   bundle_bytes: int = 1 << 26) -> None:
    """Write ``label_repeats`` rows as WARC bundles into the new folder ``path``.

    A frame is closed at ``frame_bytes`` of records and a bundle at
    ``bundle_bytes``; one longer record has a frame of its own.  Without rows the
    folder has no bundle.  Blanks and control characters in URLs are escaped."""

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = _Bundle(frame_bytes)
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                record_id, url, payload, sha1, refers_to = (x.as_py() for x in row)
                bundle.add(record_id, _record(record_id, url, payload, sha1, refers_to))
                if bundle.total >= bundle_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()], pa.binary())], names=["bundle"])
                    bundle = _Bundle(frame_bytes)
        if bundle.total:
            yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()], pa.binary())], names=["bundle"])

    # The text writer ends each row with a separator: it gets the last four
    # bytes of a bundle, which are always the same, and a file for each row.
    end = struct.pack("<I", _FOOTER_MAGIC)
    (pages.select(F.col(id_col), F.col(url_col).cast("string"), "payload", "sha1", "refers_to").mapInArrow(bundled, "bundle binary")
     .select(F.expr(f"substring(bundle, 1, octet_length(bundle) - {len(end)})").cast("string").alias("bundle"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").option("encoding", "ISO-8859-1")
     .option("lineSep", end.decode("latin-1")).text(path))


def _seek_table(bundle: memoryview) -> list[tuple[int, int, int]]:
    """(start, compressed size, size) of each frame, the record index being the last."""
    n, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _FOOTER_MAGIC:
        raise ValueError("not a seekable bundle")
    at, frames = 0, []
    for packed, size in struct.iter_unpack("<II", bundle[-9 - 8 * n:-9]):
        frames.append((at, packed, size))
        at += packed
    return frames


def record_index(bundle: bytes) -> dict[str, tuple[int, int, int]]:
    """Record id to (frame, offset in the unpacked frame, length)."""
    start, packed, _ = _seek_table(memoryview(bundle))[-1]
    return {k: tuple(v) for k, v in json.loads(bundle[start + 8:start + packed]).items()}


def fetch_record(bundle: bytes, record_id: object) -> bytes:
    """One record, for which only its frame is unpacked."""
    frame, offset, length = record_index(bundle)[str(record_id)]
    start, packed, _ = _seek_table(memoryview(bundle))[frame]
    return zstandard.ZstdDecompressor().decompress(bundle[start:start + packed])[offset:offset + length]


_FIELDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _parsed(frame: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(frame):
        head_end = frame.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in frame[at:head_end].decode().split("\r\n")[1:])
        block = frame[head_end + 4:head_end + 4 + int(head["Content-Length"])]
        at = head_end + 8 + len(block)
        http, payload = block.split(b"\r\n\r\n", 1)
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = head["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} does not have its digest")
        name = lambda field: head[field][1 + len(_ID):-1] or None if field in head else None
        yield (name("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], name("WARC-Refers-To"), digest,
               int(re.search(rb"Content-Length: (\d+)", http)[1]), None if revisit else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the bundles in ``path``: record_id, url, record_type
    (response or revisit), refers_to, payload_digest (base32 SHA-1), payload_bytes
    and payload (NULL for a revisit).  A payload that does not have its digest is
    an error."""
    names = [f.split()[0] for f in _FIELDS.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                bundle = content.as_buffer()
                for start, packed, _ in _seek_table(memoryview(bundle))[:-1]:
                    rows = list(_parsed(zstandard.ZstdDecompressor().decompress(memoryview(bundle)[start:start + packed])))
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpacked, _FIELDS)
