"""Web archives in zstandard-compressed WARC files.

An archive starts with a skippable frame that holds the compression dictionary
and then has one frame per record, so a reader can stop or start at any record.
Spark's own text writer lays the frames down, through whatever file system the
path names and with its usual protection against lost and repeated tasks; the
line separator it insists on is an empty skippable frame, which readers pass
over.

Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with the
largest ``page_id`` is archived in full and the others as revisits of it.  Null
pages count as empty.  Rows that repeat a page give one record each.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this are archived in full each time.
REVISIT_BYTES = 1000
#: Magic numbers of the dictionary's frame, of the frame between records and of
#: compressed frames.  Skippable frames have 16 possible ones.
DICTIONARY_MAGIC, GAP_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
GAP = struct.pack("<II", GAP_MAGIC, 0)
#: Pages that the dictionary is trained on, and how much of each.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 16_384, 65_536
#: Compressed bytes that the reader passes to the decoder at a time.
STEP = 1 << 16

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


class InvalidArchive(ValueError):
    """An archive breaks the format or a record doesn't match its headers."""


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on the start of a bounded number of pages; empty if
    they hold too little."""
    rows = (pages.where(F.length("html") > 0).select(F.substring("html", 1, SAMPLE_CHARS)).limit(SAMPLE_PAGES).collect())
    samples = [r[0].encode() for r in rows]
    if len(samples) < 20 or sum(map(len, samples)) < 10 * DICTIONARY_BYTES // 4:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id & (1 << 64) - 1)}>"


def _page_id(record_id: str) -> int | None:
    """The page that a record id names; None for ids that other writers gave."""
    try:
        value = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    except ValueError:
        return None
    return None if value >> 64 else value - (1 << 64) if value >> 63 else value


def build_record(page_id: int, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or its headers alone if it
    revisits ``refers_to``."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
             + (payload if refers_to is None else b""))
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}" if m[0] != "%" else "%", url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_record_id(refers_to)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")) if k}


def _size(headers: dict[str, str]) -> int:
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise InvalidArchive(f"{headers.get('warc-record-id')}: Content-Length is {length!r}")
    return int(length)


def parse_record(record: bytes) -> tuple:
    """The fields of RECORD_SCHEMA, after checking headers, lengths and digest.

    HTTP responses and revisits give the page; what else an archive may hold, such as
    a ``warcinfo`` or ``request`` record, has its whole block as payload.  A digest
    that isn't SHA-1, or is of a page sent in chunks, isn't checked."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise InvalidArchive(f"not a WARC record: {record[:40]!r}")
    headers = _headers(lines)
    missing = [h for h in ("warc-record-id", "warc-type", "warc-date") if h not in headers]
    if missing:
        raise InvalidArchive(f"{headers.get('warc-record-id')}: no {', '.join(missing)}")
    name, kind, length = headers["warc-record-id"], headers["warc-type"], _size(headers)
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise InvalidArchive(f"{name}: {len(rest) - 4} bytes, not {length}")
    payload, sent = rest[:length], {}
    if kind in ("response", "revisit") and payload.startswith(b"HTTP/"):
        status, _, payload = payload.partition(b"\r\n\r\n")
        sent = _headers(status.partition(b"\r\n")[2])
    size = _size(sent) if "content-length" in sent else len(payload)
    method, _, code = headers.get("warc-payload-digest", "").partition(":")
    try:
        given = base64.b32decode(code).hex() if method == "sha1" else None
    except ValueError as error:
        raise InvalidArchive(f"{name}: digest {code!r}") from error
    digest = given if kind == "revisit" else hashlib.sha1(payload).hexdigest()
    if kind == "response" and "transfer-encoding" not in sent and (len(payload) != size or given not in (None, digest)):
        raise InvalidArchive(f"{name}: the payload doesn't match its length or digest")
    refers_to = headers.get("warc-refers-to")
    return (_page_id(name), headers.get("warc-target-uri"), kind, None if refers_to is None else _page_id(refers_to),
            size, digest, payload)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary in an archive's first frame, which may itself be compressed."""
    if content[:4] == struct.pack("<I", FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def read_records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one decoded frame at a time."""
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise InvalidArchive(f"cut off at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic >> 4 == GAP_MAGIC >> 4:
            if len(view) - at < 8 + size:
                raise InvalidArchive(f"cut off at byte {at}")
            if magic == DICTIONARY_MAGIC and not at and size:
                dictionary = _dictionary(bytes(view[8:8 + size]))
            at += 8 + size
            continue
        if magic != FRAME_MAGIC:
            raise InvalidArchive(f"no frame at byte {at}")
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts, begin = [], at
        while not decoder.eof:
            if at >= len(view):
                raise InvalidArchive("the last frame is cut off")
            try:
                parts.append(decoder.decompress(view[at:at + STEP]))
            except zstandard.ZstdError as error:
                raise InvalidArchive(f"damaged frame at byte {begin}") from error
            at = min(at + STEP, len(view))
        at -= len(decoder.unused_data)
        yield b"".join(parts)


def archive_decisions(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, the payload's ``digest`` and ``refers_to``
    (null for pages archived in full)."""
    digested = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary")))
    originals = (digested.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
                 .where("least < original").select("digest", "original"))
    return digested.join(originals, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("page_id") < F.col("original"), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Archives every page under the new folder ``path``, one file per task."""
    dictionary = train_dictionary(pages)
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=given).compress
        out = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                for row in whole.slice(at, 256).to_pylist():
                    out.append(compress(build_record(row["page_id"], row["url"], row["html"].encode(),
                                                     bytes.fromhex(row["digest"]), row["refers_to"], stamp)))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])
                out = []

    (archive_decisions(pages).mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("maxRecordsPerFile", 0)  # a further file of a task would lack the dictionary
     .option("lineSep", GAP.decode("ascii")).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with RECORD_SCHEMA.  Raises
    InvalidArchive in the task that meets a damaged one."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for files in batches:
            for content in files.column("content"):
                rows, size = [], 0
                for record in read_records(content.as_py()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if len(rows) == 256 or size > 1 << 23:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_SCHEMA)
