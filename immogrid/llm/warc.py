"""WARC archives written and read by many tasks, payloads in chunks.

Each task writes its own gzip files, one member a record, and returns their names. Only the files
named by tasks that ended well are read, so a lost executor or a second attempt leaves no record
twice. Reading gives a table of (record, chunk) rows with the digest so far, so no task holds a
large payload as one value.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped
from .tables import stored

CHUNK_BYTES = 1 << 20
#: A task goes on in a new file beyond this size.
FILE_BYTES = 1 << 29
_URN = "urn:x-page:"
_PRINTABLE = "!#$%&'()*+,/:;=?@[]~"

CHUNKS = "id string, chunk int, data binary, bytes long, digest string, last boolean, type string, refers_to string"
FILES = "path string, records long"


def _digest(sha: "hashlib._Hash") -> str:
    return base64.b32encode(sha.digest()).decode()


def _record(row: dict, payload: memoryview) -> Iterator[bytes | memoryview]:
    """The parts of one record; a revisit carries the HTTP header of its page but no payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Record-ID: <{_URN}{'' if row['id'] is None else quote(row['id'])}>",
            f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload))}", "Content-Type: application/http; msgtype=response"]
    if row["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(row['url'], safe=_PRINTABLE)}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{_URN}{quote(row['refers_to'])}>"]
    head.append(f"Content-Length: {len(http) + (0 if revisit else len(payload))}")
    yield ("\r\n".join(head) + "\r\n\r\n").encode() + http
    if not revisit:
        yield from (payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES))
    yield b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, base = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    out, done = None, []
    for batch in batches:
        # payloads stay in the batch: they are hashed and compressed from views of it
        for row, payload in zip(batch.drop_columns(["payload"]).to_pylist(), batch.column("payload")):
            if out is None or out.tell() > FILE_BYTES:
                if out:
                    out.close()
                done.append([f"{uuid.uuid4().hex}.warc.gz", 0])
                out = files.open_output_stream(f"{base}/{done[-1][0]}", compression=None)
            member = zlib.compressobj(3, zlib.DEFLATED, 31)
            for part in _record(row, memoryview(payload.as_buffer())):
                out.write(member.compress(part))
            out.write(member.flush())
            done[-1][1] += 1
    if out:
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done]), pa.array([n for _, n in done], pa.int64())],
                                         names=["path", "records"])


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _page(field: str | None) -> str | None:
    return unquote(field[len(_URN) + 1:-1]) or None if field else None


def _chunks(stream: gzip.GzipFile) -> Iterator[tuple]:
    """Rows of CHUNKS for every record of one archive."""
    while stream.readline():
        head = _fields(stream)
        begin = stream.tell()
        http = _fields(stream)
        left, sha, size, chunk = int(head["content-length"]) - (stream.tell() - begin), hashlib.sha1(), 0, 0
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        own = _page(head["warc-record-id"]), head["warc-type"], _page(head.get("warc-refers-to"))
        if own[1] == "revisit":
            yield own[0], 0, b"", int(http["content-length"]), digest, True, *own[1:]
        while own[1] != "revisit":
            data = stream.read(min(CHUNK_BYTES, left))
            if left and not data:
                raise EOFError(f"record {own[0]} ends early")
            sha.update(data)
            left, size = left - len(data), size + len(data)
            if not left and _digest(sha) != digest:
                raise ValueError(f"record {own[0]} doesn't match its digest")
            yield own[0], chunk, data, size, _digest(sha), not left, *own[1:]
            chunk += 1
            if not left:
                break
        stream.read(4)


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, name = pa.fs.FileSystem.from_uri(path)
            with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, held = [], 0
                for row in _chunks(stream):
                    rows.append(row)
                    held += len(row[2])
                    if held > 4 * CHUNK_BYTES or len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` under ``folder``; return path and records of each file.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the largest id is written as
    response and the others as revisits of it. Null is the empty payload. Rows that share id and
    payload are all responses if theirs is the largest id. ``folder`` must be a path or address
    that every executor can write to through ``pyarrow.fs``.
    """
    ensure_shipped(pages.sparkSession)
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"),
                        F.coalesce(pages[body_col].cast("binary"), F.lit(b"")).alias("payload")).withColumn("sha", F.sha2("payload", 256))
    first = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("sha").agg(F.max("id").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    records = rows.join(first, "sha", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload",
        F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to"))
    return stored(records.mapInArrow(partial(_write, folder=folder), FILES), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk table of the archives in ``files`` (a column path): one row per record and chunk.

    ``bytes`` and ``digest`` (base32 SHA-1) are those of the payload up to the chunk's end; the row
    with ``last`` has them for the whole payload. A revisit has one row without data and the
    figures of the payload that it stands for. A payload that differs from its digest fails.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    ensure_shipped(files.sparkSession)
    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(partial(_read, schema=to_arrow_schema(StructType.fromDDL(CHUNKS))), CHUNKS)
