"""WARC archives: a writer with revisit records, and a reader that salvages damaged files.

Archives are written as ``.warc.gz``, one gzip member per record, so that any
record can be read alone.  The reader checks every record: the member's checksum,
the version line, the stated length and the payload's digest.  When a check
fails, it looks for the next place where a valid record begins (a gzip member that
holds a version line, or a version line in an archive without compression), goes
on from there, and reports the bytes in between as a gap.  One bad sector costs the
records it hits and no others.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, scratch_path, table_path
from ..sources.files import file_system
from .sizes import broadcast_if_small, one_task_per_row

VERSION = b"WARC/1."
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
GZIP = b"\x1f\x8b\x08"

#: Payloads of at least this many bytes are stored once.
LEAST_REVISIT = 1000

#: A writer starts a new archive when one has reached this size.
MAX_ARCHIVE = 256 << 20

_PAGE = "urn:x-page:"
_STEP = 1 << 20

#: Bytes of a gzip member that are unpacked at once, and after how many a place to start again from is kept.
_PIECE, _RESTART = 1 << 16, 16 << 20


class Record(NamedTuple):
    """A record's place in the file, its header fields in lower case, and its block."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """Bytes that hold no valid record, and the check that failed at their start."""

    start: int
    end: int
    reason: str


class _Damaged(Exception):
    pass


class _Window:
    """A file's bytes from a moving position on; only what is asked for is held in memory."""

    def __init__(self, file: Any, size: int) -> None:
        self.file, self.size, self.start, self.data = file, size, 0, b""

    def get(self, at: int, length: int) -> bytes:
        """Up to ``length`` bytes from ``at``."""
        end, held = min(at + length, self.size), self.start + len(self.data)
        if at < self.start or end > held:
            kept = self.data[at - self.start :] if self.start <= at < held else b""
            self.file.seek(at + len(kept))
            self.start, self.data = at, kept + self.file.read(max(end - at, min(_STEP, self.size - at)) - len(kept))
        return self.data[at - self.start : end - self.start]

    def find(self, what: bytes, at: int) -> int:
        """Where ``what`` next begins, or the file's end."""
        while at < self.size:
            part = self.get(at, _STEP)
            if (found := part.find(what)) >= 0:
                return at + found
            if at + len(part) >= self.size:
                break
            at += len(part) - len(what) + 1
        return self.size


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _length(fields: dict[str, str]) -> int:
    if not fields.get("content-length", "").isdigit():
        raise _Damaged("no length")
    return int(fields["content-length"])


class _Found(NamedTuple):
    """What begins at a place: its records and gaps, its end if that is known, and the check that failed, if any."""

    parts: Iterable[Record | Gap]
    end: int | None
    problem: str | None = None


def _member(window: _Window, at: int) -> tuple[bytes, int | None]:
    """Content and end of the gzip member at ``at``; no end if it must be read record by record,
    because more than line ends follow its first record or that record's length is wrong."""
    unzip, content, position, length = zlib.decompressobj(31), bytearray(), at, None
    try:
        while not unzip.eof:
            piece = window.get(position, _PIECE)
            if not piece:
                raise _Damaged("cut off")
            searched = max(0, len(content) - 3)
            content += unzip.decompress(piece)
            position += len(piece)
            if not content[: len(VERSION)].startswith(VERSION[: len(content)]):
                raise _Damaged("no version line")
            if length is None and (stop := content.find(b"\r\n\r\n", searched)) >= 0:
                stated = _fields(bytes(content[:stop])).get("content-length", "")
                if not stated.isdigit():
                    return b"", None
                length = stop + 4 + int(stated)
            if length is not None and content[length:].strip(b"\r\n"):
                return b"", None
    except zlib.error:
        raise _Damaged("gzip member") from None
    if length is not None and len(content) < length:
        return b"", None
    return bytes(content), position - len(unzip.unused_data)


class _Content:
    """The content of a gzip member as a file of ``size`` bytes, of which no more than a piece is held.

    ``end`` is the member's end, or None if it is damaged (``problem``); then ``size`` counts what
    can be unpacked before the damage.
    """

    def __init__(self, window: _Window, at: int) -> None:
        self.window, self.size, self.end, self.problem = window, 0, None, None
        unzip, position = zlib.decompressobj(31), at
        self.states = [(0, at, unzip.copy())]  # places to start again from
        try:
            while not unzip.eof:
                if position - self.states[-1][1] >= _RESTART:
                    self.states.append((self.size, position, unzip.copy()))
                piece = window.get(position, _PIECE)
                if not piece:
                    self.problem = "cut off"
                    break
                self.size += len(unzip.decompress(piece))
                position += len(piece)
            else:
                self.end = position - len(unzip.unused_data)
        except zlib.error:
            self.problem = "gzip member"
        self.seek(0)

    def seek(self, at: int) -> None:
        if at != getattr(self, "at", None):
            start, self.position, unzip = self.states[bisect.bisect_right(self.states, at, key=lambda s: s[0]) - 1]
            self.unzip, self.rest, self.at = unzip.copy(), b"", start
            while self.at < at:
                self.read(min(at - self.at, _STEP))

    def read(self, length: int) -> bytes:
        parts, wanted = [], min(length, self.size - self.at)
        self.at += wanted
        while wanted:
            if not self.rest:
                piece = self.window.get(self.position, _PIECE)
                self.rest = self.unzip.decompress(piece)
                self.position += len(piece)
            parts.append(self.rest[:wanted])
            self.rest = self.rest[wanted:]
            wanted -= len(parts[-1])
        return b"".join(parts)


def _several(window: _Window, at: int) -> _Found:
    """The records of a gzip member, one by one, and the gaps between them.

    Where the member's own checksum fails, only records that their payload's digest proves are valid.
    """
    content = _Content(window, at)
    parts = _read(_Window(content, content.size), (VERSION,))
    if content.end is not None:
        return _Found(parts, content.end)
    proven = (p for p in parts if isinstance(p, Record) and _is_checked(p.fields))
    first = next(proven, None)
    return _Found(() if first is None else itertools.chain([first], proven), None, content.problem)


def sha1_digest(stated: str) -> str | None:
    """The hexadecimal form of a stated SHA-1 (``sha1:`` and 40 hexadecimal or 32 base32 digits), None for anything else."""
    kind, _, value = stated.partition(":")
    if kind.strip().lower() != "sha1":
        return None
    value = value.strip()
    if re.fullmatch("[0-9A-Fa-f]{40}", value):
        return value.lower()
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", value) else None


def _is_checked(fields: dict[str, str]) -> bool:
    return fields.get("warc-type") == "response" and sha1_digest(fields.get("warc-payload-digest", "")) is not None


def _at(window: _Window, at: int) -> _Found:
    """What begins at ``at``, with every check made."""
    try:
        if window.get(at, len(GZIP)) == GZIP:
            content, end = _member(window, at)
            if end is None:
                return _several(window, at)
            head, found, rest = content.partition(b"\r\n\r\n")
            if not _VERSION_LINE.match(head + b"\r\n") or not found:
                raise _Damaged("no version line")
            fields = _fields(head)
            block = rest[: _length(fields)]
        elif _VERSION_LINE.match(window.get(at, len(VERSION) + 3)):
            stop = window.find(b"\r\n\r\n", at)
            if stop == window.size:
                raise _Damaged("cut off")
            fields = _fields(window.get(at, stop - at))
            end = stop + 4 + _length(fields) + 4
            if end - 4 > window.size:
                raise _Damaged("cut off")
            block, tail = window.get(stop + 4, end - stop - 8), window.get(end - 4, 4)
            if tail != b"\r\n\r\n":
                raise _Damaged("length")
        else:
            raise _Damaged("no version line")
        if len(block) < _length(fields):
            raise _Damaged("cut off")
        record = Record(at, end, fields, block)
        # Some writers take the digest before the transfer coding is removed, and some after.
        if _is_checked(fields) and sha1_digest(fields["warc-payload-digest"]) not in {hashlib.sha1(b).hexdigest() for b in (payload(record), _body(record))}:
            raise _Damaged("digest")
    except _Damaged as problem:
        return _Found((), None, str(problem))
    return _Found((record,), end)


def _is_http(record: Record) -> bool:
    return record.fields.get("content-type", "").startswith("application/http")


def _body(record: Record) -> bytes:
    return record.block.partition(b"\r\n\r\n")[2] if _is_http(record) else record.block


def _joined_chunks(body: bytes) -> bytes | None:
    """A body sent in chunks, each after its length in hexadecimal digits; None if it is no such body."""
    parts, at = [], 0
    while (stop := body.find(b"\r\n", at)) >= 0:
        digits = body[at:stop].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", digits):
            return None
        size, at = int(digits, 16), stop + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2
    return None


def payload(record: Record) -> bytes:
    """The block without its HTTP header and chunked transfer coding, if it has them."""
    body = _body(record)
    if _is_http(record) and "chunked" in _fields(record.block.partition(b"\r\n\r\n")[0]).get("transfer-encoding", "").lower():
        joined = _joined_chunks(body)
        return body if joined is None else joined
    return body


def _read(window: _Window, marks: tuple[bytes, ...]) -> Iterator[Record | Gap]:
    """Records and gaps from the window's start to its end; after damage, records begin at one of ``marks``."""
    at, found = 0, None
    while at < window.size:
        found = found or _at(window, at)
        end, following = found.end, None
        if end is None:
            end = at
            while end < window.size:
                end = min(window.find(mark, end + 1) for mark in marks)
                if end < window.size:
                    following = _at(window, end)
                    if following.end is not None or following.parts:
                        break
                    following = None
        for part in found.parts:
            yield part._replace(start=at, end=end)
        if found.problem:
            yield Gap(at, end, found.problem)
        at, found = end, following


def read_records(file: Any, size: int) -> Iterator[Record | Gap]:
    """Every valid record of an archive, and the gaps between them.

    An archive that begins with a gzip member has members only: a version line that shows
    through inside a damaged one is not taken for a record.  A member may hold any number of
    records; they and the gaps between them all have the member's start and end.
    """
    window = _Window(file, size)
    yield from _read(window, (GZIP,) if window.get(0, len(GZIP)) == GZIP else (GZIP, VERSION))


def http_length(record: Record) -> int | None:
    """Length that the HTTP header states; a revisit has no more of its payload."""
    value = _fields(record.block.partition(b"\r\n\r\n")[0]).get("content-length", "")
    return int(value) if value.isdigit() else None


def _pack(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    zipped = zlib.compressobj(3, wbits=31)
    return zipped.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + zipped.flush()


def _one_line(text: str | None) -> str:
    return " ".join((text or "").split())


def write_archives(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT, max_archive: int = MAX_ARCHIVE) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new ``folder``.

    Of rows with equal payloads of at least ``least_revisit`` bytes, that with the largest id is
    a response and the others are revisits of it, without the payload; the rest are responses.
    NULL html is an empty payload, and a NULL id is written as such.  Rows repeated with the
    same id are all responses.  Returns the ``path`` and number of ``records`` of each archive.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), body.alias("body"))
    digests = rows.select("page_id", F.sha1("body").alias("digest"), F.length("body").alias("size")).where(F.col("size") >= least_revisit)
    firsts = digests.groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    chosen = (
        rows.withColumn("digest", F.sha1("body"))
        .join(broadcast_if_small(firsts), "digest", "left")
        .withColumn("first", F.when((F.col("first") != F.col("page_id")) & (F.length("body") >= least_revisit), F.col("first")))
        .select("page_id", "url", "digest", "first", "body")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        file, name, records, done = None, "", 0, []
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                if file is None or file.tell() >= max_archive:
                    if file is not None:
                        file.close()
                        done.append((f"{folder.rstrip('/')}/{name}", records))
                    name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    file, records = store.open_output_stream(f"{root}/{name}", compression=None), 0
                page, first = row["page_id"], row["first"]
                fields = [
                    ("WARC-Type", "response" if first is None else "revisit"),
                    ("WARC-Record-ID", f"<{_PAGE}{'' if page is None else page}>"),
                    ("WARC-Date", "1970-01-01T00:00:00Z"),
                    ("WARC-Target-URI", _one_line(row["url"])),
                    ("WARC-Payload-Digest", f"sha1:{row['digest']}"),
                    ("Content-Type", "application/http; msgtype=response"),
                ]
                if first is not None:
                    fields += [
                        ("WARC-Refers-To", f"<{_PAGE}{first}>"),
                        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ]
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['body'])}\r\n\r\n"
                file.write(_pack(fields, head.encode() + (row["body"] if first is None else b"")))
                records += 1
        if file is not None:
            file.close()
            done.append((f"{folder.rstrip('/')}/{name}", records))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["path", "records"])

    return chosen.mapInArrow(write, "path string, records bigint").checkpoint()


_ROW = {
    "path": "string", "start": "bigint", "end": "bigint", "gap": "string", "record_type": "string", "record_id": "string", "url": "string",
    "refers_to": "string", "payload_digest": "string", "payload_bytes": "bigint", "payload": "binary",
}


def read_archives(archives: DataFrame, path: str = "path", payloads: bool = True) -> DataFrame:
    """Read WARC archives, with or without gzip, whatever their state.

    One row per record, in which ``gap`` is NULL, or per gap, in which it names the failed check and
    ``start`` and ``end`` give the bytes lost.  ``payload_digest`` is the hexadecimal SHA-1 and
    ``payload_bytes`` the length of the full payload, also for revisits, which have no ``payload``
    themselves.  Without ``payloads`` that column is NULL.  An empty archive has no rows.
    Rows from one gzip member all have its ``start`` and ``end``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(k, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[v]) for k, v in _ROW.items()])
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            store, inside = file_system(name)
            rows, held = [], 0
            with store.open_input_file(inside) as file:
                for found in read_records(file, file.size()):
                    row = {"path": name, "start": found.start, "end": found.end}
                    if isinstance(found, Gap):
                        row["gap"] = found.reason
                    else:
                        row |= _describe(found, payloads)
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if len(rows) >= 5000 or held >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = ", ".join(f"`{k}` {v}" for k, v in _ROW.items())
    return one_task_per_row(archives.select(F.col(path).alias("path"))).mapInArrow(read, schema)


def _describe(record: Record, payloads: bool) -> dict[str, Any]:
    fields = record.fields
    kind = fields.get("warc-type", "")
    body = payload(record)
    row = {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
    }
    if kind == "revisit":
        return row | {"payload_digest": sha1_digest(fields.get("warc-payload-digest", "")), "payload_bytes": http_length(record)}
    return row | {"payload_digest": hashlib.sha1(body).hexdigest(), "payload_bytes": len(body), "payload": body if payloads else None}


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of the ``pages`` table and read the archives back."""
    checkpoint_dir(spark)
    archives = write_archives(spark.read.parquet(table_path(data_dir, "pages")), scratch_path(spark, "warc"))
    page = lambda column: F.expr(f"try_cast(replace({column}, '{_PAGE}', '') AS bigint)")
    return read_archives(archives, payloads=False).where("gap IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
