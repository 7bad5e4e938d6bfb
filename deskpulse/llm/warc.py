"""Write web pages as WARC archives, and read archives back even where they are damaged.

Each record is a gzip member of its own.  Pages with equal payloads of at least
``LEAST_REVISIT_BYTES`` are stored once; the others become ``revisit`` records
that refer to it.

The reader goes through an archive record by record, compressed or not, and
holds one record at a time.  Where a check fails (checksum, length, end marks or
payload digest) it searches for the next gzip member or version line that starts
a valid record, goes on from there and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.broadcast import bounded_broadcast
from deskpulse.functions.materialize import materialize
from deskpulse.session import checkpoint_dir

#: Smaller payloads are always stored themselves.
LEAST_REVISIT_BYTES = 1000
#: An archive is closed when it has this many bytes.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 18

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
_VERSION_LINE = re.compile(r"WARC/1\.\d")
_SCHEMA = ("path string, offset long, length long, problem string, record_type string, record_id string, url string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location as Spark names it, and the path in it.

    ``s3a`` and ``s3n`` are Hadoop's names for ``s3``.
    """
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", location))


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's response, or a revisit of the page ``refers_to`` without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return the archives: ``path, records``.

    ``folder`` is shared storage; without it a new one under the checkpoint
    folder is used.  Of equal payloads the page with the largest id is stored.
    NULL payloads are empty.  Pages with a NULL id get a random record id and are
    only stored themselves where no equal page has an id.  Rows that repeat an id
    are records of their own.  Other columns are ignored.  A task that runs again
    writes archives under names of its own; those of the attempt that counts are returned.
    """
    folder = folder or f"{checkpoint_dir(pages.sparkSession).rstrip('/')}/deskpulse-warc-{uuid.uuid4().hex}"
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    stored = (rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest", "size")
              .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    placed = (rows.join(bounded_broadcast(stored), ["digest", "size"], "left")
              .select("id", "url", "payload", F.expr("if(id <=> stored, null, stored)").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        task, out, done = TaskContext.get(), None, []

        def close() -> None:
            out.close()
            store.move(temporary, f"{root}/{done[-1][0]}")

        for batch in batches:
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    done.append([f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(done):03d}.warc.gz", 0])
                    temporary = f"{root}/{done[-1][0]}.part"
                    out = store.open_output_stream(temporary)
                out.write(gzip.compress(format_record(page, url, payload, refers_to, date), mtime=0))
                done[-1][1] += 1
                if out.tell() >= ARCHIVE_BYTES:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}" for name, _ in done], "records": [n for _, n in done]},
                                         pa.schema({"path": pa.string(), "records": pa.int64()}))

    return materialize(placed.mapInArrow(write, "path string, records long"), "archives")


def parse_record(data: bytes) -> dict[str, object]:
    """Fields of one whole record; ValueError where a check fails."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not _VERSION_LINE.fullmatch(lines[0]):
        raise ValueError("no record header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    length = int(fields.get("content-length", "none"))
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("length or end marks are wrong")
    payload, http = rest[:length], ""
    if fields.get("content-type", "").startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = top.decode("latin-1")
    digest = fields.get("warc-payload-digest", "")
    stated = base64.b32decode(digest.removeprefix("sha1:")).hex() if digest.startswith("sha1:") else None
    revisit = fields.get("warc-type") == "revisit"
    if not revisit and stated and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError("payload digest is wrong")
    full = re.search(r"(?im)^content-length:\s*(\d+)", http)
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": stated or (None if revisit else hashlib.sha1(payload).hexdigest()),
            "payload_bytes": int(full[1]) if revisit and full else len(payload), "payload": None if revisit else payload}


def _record_at(file: pa.NativeFile, at: int, size: int) -> tuple[dict[str, object], int]:
    """The record that starts at ``at`` and the position after it; ValueError or zlib.error where there is none."""
    start = file.read_at(min(CHUNK, size - at), at)
    if start.startswith(_MEMBER):
        member, parts, position = zlib.decompressobj(31), [], at
        while not member.eof:
            piece = start if position == at else file.read_at(min(CHUNK, size - position), position)
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(piece))
            position += len(piece)
        return parse_record(b"".join(parts)), position - len(member.unused_data)
    while b"\r\n\r\n" not in start and len(start) < size - at and start.startswith(_VERSION):
        start += file.read_at(min(CHUNK, size - at - len(start)), at + len(start))
    head = start.partition(b"\r\n\r\n")[0]
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    if not start.startswith(_VERSION) or not length:
        raise ValueError("no record header")
    end = at + len(head) + 4 + int(length[1]) + 4
    if end > size:
        raise ValueError("the archive ends within a record")
    return parse_record(file.read_at(end - at, at)), end


def _next_start(file: pa.NativeFile, at: int, size: int) -> int:
    """The next position from ``at`` on where a record may start, else ``size``."""
    while at < size:
        piece = file.read_at(min(CHUNK, size - at), at)
        found = _START.search(piece)
        if found:
            return at + found.start()
        at += max(len(piece) - len(_VERSION) + 1, 1)
    return size


def salvage(file: pa.NativeFile) -> Iterator[dict[str, object]]:
    """Every valid record of an archive and the gaps between them, in order."""
    size, at, gap, problem = file.size(), 0, None, ""
    while at < size:
        try:
            record, end = _record_at(file, at, size)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_start(file, at + 1, size)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": size - gap, "problem": problem}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records and gaps of the archives in column ``path``.

    ``problem`` says why a stretch of bytes was set aside and is NULL for
    records.  ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) are
    those of the full payload, for revisits too.  An empty archive has no rows.
    """
    columns = [part.split()[0] for part in _SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, place = file_system(path)
            with store.open_input_file(place) as file:
                rows, held = [], 0
                for row in salvage(file):
                    held += row.get("payload_bytes") or 0
                    rows.append({"path": path, **row} | ({} if with_payload else {"payload": None}))
                    if held > CHUNK * 64 or len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    paths = archives.select("path")
    return paths.repartition(min(max(paths.count(), 1), 10_000)).mapInPandas(read, _SCHEMA)
