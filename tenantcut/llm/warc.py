"""Web archives: a writer of WARC files and a reader that splits them by byte ranges."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantcut.llm.work import small, written

#: Bytes of an archive that one task owns, and bytes read at a time.
SPLIT_BYTES, CHUNK = 32 << 20, 1 << 20
#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 100

_MAGIC, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters that would end or break a header line.
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _member(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member of its own; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and _REVISIT,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per page to compressed WARC files, one file per task.

    Of pages with equal payloads of at least :data:`REVISIT_BYTES` bytes, the
    one with the smallest identifier is a response and the others are revisits
    that refer to it.  A null payload is empty; a null URL is left out.

    Returns ``file`` and ``size`` of every archive that belongs to the result.
    Each attempt of a task writes a file of its own and only successful
    attempts are listed, so a lost executor leaves no half-written archive in it.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long_ones = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    repeated = long_ones.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    named = rows.join(small(written(repeated.select("digest", "first"), "repeated")), "digest", "left")
    refers = F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.concat(F.lit("urn:page:"), "first"))
    records = named.select(F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("id"), "url", "payload", "digest", refers.alias("refers"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path)
        store.create_dir(folder, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for record_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                    member = _member(record_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date)
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict({"file": [f"{path}/{name}"], "size": pa.array([size], pa.int64())})

    return written(records.mapInArrow(write, "file string, size long"), "archives")


def _starts_record(file: pa.NativeFile, at: int) -> bool:
    """Whether a gzip member that begins here decodes to the start of a WARC header."""
    file.seek(at)
    try:
        return zlib.decompressobj(wbits=31).decompress(file.read(1024), 16).startswith(_VERSION)
    except zlib.error:
        return False


def _next_member(file: pa.NativeFile, start: int, end: int) -> int:
    """Offset of the first record that starts in ``start``..``end``, or ``end``."""
    for at in range(start, end, CHUNK):
        file.seek(at)
        data = file.read(CHUNK + len(_MAGIC) - 1)
        found = data.find(_MAGIC)
        while found >= 0 and at + found < end:
            if _starts_record(file, at + found):
                return at + found
            found = data.find(_MAGIC, found + 1)
    return end


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of all records that start in a byte range, the last one to its own end."""
    at = _next_member(file, start, end)
    while at < end:
        file.seek(at)
        unpacker, parts, read = zlib.decompressobj(wbits=31), [], 0
        try:
            while not unpacker.eof and (data := file.read(CHUNK if read else CHUNK // 16)):
                read += len(data)
                parts.append(unpacker.decompress(data))
        except zlib.error:
            parts = []
        if not unpacker.eof or not parts or not parts[0].startswith(_VERSION):
            at = _next_member(file, at + 1, end)
            continue
        yield at, b"".join(parts)
        at += read - len(unpacker.unused_data)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _record(content: bytes) -> dict[str, object]:
    head, _, rest = content.partition(b"\r\n\r\n")
    warc = _headers(head)
    payload, http = rest[: int(warc.get("content-length", 0))], {}
    if warc.get("content-type", "").startswith("application/http"):
        lines, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(lines)
    kind, digest, size = warc.get("warc-type"), sha256(payload).hexdigest(), len(payload)
    if kind == "revisit":  # what the payload was is known from the headers only
        digest, size = warc.get("warc-payload-digest", "").rpartition(":")[2] or None, int(http.get("content-length", 0))
    return {
        "record_type": kind, "record_id": warc.get("warc-record-id", "").strip("<>"), "url": warc.get("warc-target-uri"),
        "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
        "payload": payload, "payload_bytes": size, "payload_digest": digest,
    }


def read_archives(archives: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records of compressed WARC files, many tasks to a file.

    ``archives`` has ``file`` and ``size``.  A task scans its byte range for
    the magic number of gzip, accepts a place only if the member decodes to a
    WARC header, and reads all records that start in its range.  Damaged
    members are skipped up to the next readable record.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``url``,
    ``refers_to``, ``payload``, ``payload_bytes`` and ``payload_digest`` (hex
    SHA-256; of a revisit, both describe the payload it refers to).
    """
    fields = [
        ("file", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()),
        ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ]
    layout = pa.schema([f for f in fields if with_payload or f[0] != "payload"])
    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = _open(row["file"])
                held, size = [], 0
                with store.open_input_file(name) as file:
                    for offset, content in _members(file, row["start"], min(row["start"] + split_bytes, row["size"])):
                        held.append(_record(content) | {"file": row["file"], "offset": offset})
                        size += len(content)
                        if not with_payload:
                            del held[-1]["payload"]
                        if size > CHUNK * 8:
                            yield pa.RecordBatch.from_pylist(held, layout)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, layout)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")))
    ranges = archives.where("size > 0").select("file", "size", starts.alias("start"))
    tasks = max(1, min(ranges.count(), 100_000))
    return ranges.repartition(tasks).mapInArrow(read, ", ".join(f"{f.name} {names[f.type]}" for f in layout))
