"""Write pages as WARC archives, and read archives back in parallel byte ranges.

Each record is a gzip member of its own.  A reading task gets a byte range, looks
for gzip magic from its start, and takes a position as a record only if a WARC
header decodes there.  It owns the records that start inside its range and reads
the last one past the end, so every record is read once, by one task.

Archives lie in a folder that the driver and all executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1"
END = b"\r\n\r\n"
READ_BYTES = 1 << 20
RANGE_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
URI_CHARACTERS = "".join(map(chr, range(33, 127))).replace("%", "")

ARCHIVES = "path string, length bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it; Spark writes local paths as ``file:/a/b``, which needs two more slashes."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _headers(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member; a record that refers to another page leaves its payload out."""
    block = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    revisit = refers_to is not None
    if not revisit:
        block += payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe=URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(level=3, wbits=31)
    return packer.compress(VERSION + b"\r\n" + _headers(head) + b"\r\n" + block + END) + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def decode_record(content: bytes) -> Record:
    """Raises ValueError if a stored payload does not match its digest or length."""
    head, rest = content.split(END, 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(END, 1)
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(_fields(http)["Content-Length"])
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return Record(
        _page(fields["WARC-Record-ID"]), None if url is None else unquote(url), fields["WARC-Type"],
        _page(fields.get("WARC-Refers-To")), digest, size, payload if stored else None,
    )


def _member(file: BinaryIO, start: int) -> tuple[bytes, int] | None:
    """Content and end of the record that starts at this byte; None if none does.

    Raises ValueError if a record starts here but is damaged or cut short.
    """
    file.seek(start)
    unpacker, content, read = zlib.decompressobj(wbits=31), bytearray(), 0
    while not unpacker.eof:
        part = file.read(READ_BYTES if content else 1 << 14)
        read += len(part)
        broken = not part
        try:
            content += unpacker.decompress(part)
        except zlib.error:
            broken = True
        if broken and content.startswith(VERSION):
            raise ValueError(f"damaged record at byte {start}")
        if broken or not content.startswith(VERSION[: len(content)]):
            return None
    return bytes(content), start + read - len(unpacker.unused_data)


def _next_magic(file: BinaryIO, start: int, end: int) -> int | None:
    """First gzip magic that starts in ``[start, end)``."""
    while start < end:
        file.seek(start)
        part = file.read(min(READ_BYTES, end - start) + len(MAGIC) - 1)
        found = part.find(MAGIC)
        if found >= 0:
            return start + found
        start += READ_BYTES
    return None


def records_in_range(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """The records that start in ``[start, end)``."""
    while (at := _next_magic(file, start, end)) is not None:
        found = _member(file, at)
        if found:
            yield decode_record(found[0])
        start = found[1] if found else at + 1


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record into new archives under ``folder``; returns their ``path`` and ``length``.

    Of pages with equal payloads (``html`` in UTF-8, null as empty), the one with the
    largest ``page_id`` is stored as response and the others as revisits that refer
    to it.  Rows that share that largest id are all responses, as are pages whose
    copies all lack an id.  A task that runs again writes a new file; only the files
    of finished tasks are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
        store, place = _place(path)
        store.create_dir(place.rsplit("/", 1)[0])
        with store.open_output_stream(place, compression=None) as out:
            for batch in batches:
                for page_id, url, html, sha1, refers_to in zip(*batch.columns):
                    digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                    out.write(encode_record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest, refers_to.as_py()))
            length = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([length])], ["path", "length"])

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    stored = rows.groupBy("sha1").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    dealt = rows.join(stored, "sha1", "left").select("page_id", "url", "html", "sha1", refers_to.alias("refers_to"))
    return dealt.mapInArrow(run, ARCHIVES).checkpoint()


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives listed by ``path`` and ``length``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``
    and ``payload_bytes`` of the full payload, and ``payload``, null for revisits.
    Bytes that belong to no record are passed over; a record that is damaged after its
    start, or whose payload does not match its digest, is an error.  Each range of
    ``range_bytes`` is a task of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*batch.to_pydict().values()):
                store, place = _place(path)
                held, size = [], 0
                with store.open_input_file(place) as file:
                    for record in records_in_range(file, start, end):
                        held.append(record)
                        size += 200 + len(record.payload or b"")
                        if size > BATCH_BYTES:
                            yield _batch(held)
                            held, size = [], 0
                yield _batch(held)

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    ranges = archives.where("length > 0").select("path", "length", starts)
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    # Ranges are tiny rows, which Spark would otherwise hand to a single task.
    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(run, RECORDS)


def _batch(records: list[Record]) -> pa.RecordBatch:
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])
    return pa.RecordBatch.from_pylist([r._asdict() for r in records], schema)
