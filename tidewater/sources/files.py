"""Landed file sets: listings, first lines, gzip integrity and tar members.

Listings come from Spark's ``binaryFile`` source with the ``content`` column left
out, so only file-system metadata is read and the listing itself is spread over
the cluster for large trees.  Like every Hadoop-style listing it skips names that
start with ``_`` or ``.`` and reports modification times in milliseconds.

Work that Spark has no source for (reading only a file's first line, checking a
gzip stream end to end, walking a tar archive) runs per file inside
``mapInPandas``: the file list is a DataFrame spread over tasks, and each task
streams its files through ``pyarrow.fs`` so no file is ever held whole in memory
or passed through the driver.
"""

from __future__ import annotations

import gzip
import os
import shutil
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .._shipping import ship_package_by_value

_CHUNK = 1 << 20


# ---------------------------------------------------------------- paths

def qualify_root(root: str) -> str:
    """The spelling Spark's listings use for ``root``: ``file:/abs/path`` for local paths,
    the URI itself otherwise; never a trailing slash."""
    if "://" in root and not root.startswith("file:"):
        return root.rstrip("/")
    if root.startswith("file:"):
        path = root[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return "file:" + os.path.abspath(path)
    return "file:" + os.path.abspath(root)


def relative_to(path: Column | str, root: str) -> Column:
    """``path`` with the qualified ``root`` and one slash removed from its start."""
    prefix = qualify_root(root) + "/"
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.startswith(prefix), p.substr(len(prefix) + 1, 1 << 30)).otherwise(p)


def decoded_path(path: Column | str) -> Column:
    """A percent-encoded path in plain text.

    ``+`` is protected, as URL decoding would turn it into a space.  Most paths need no decoding and pass unchanged.
    """
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.contains("%"), F.url_decode(F.replace(p, F.lit("+"), F.lit("%2B")))).otherwise(p)


def source_file_path() -> Column:
    """The decoded path of the file a row was read from (``_metadata.file_path`` is percent-encoded)."""
    return decoded_path("_metadata.file_path")


def file_system(uri: str):
    """The Arrow file system of a location that Spark knows, and the path there."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    scheme, _, rest = uri.partition("://")
    if scheme in ("s3a", "s3n"):
        uri = "s3://" + rest
    return pafs.FileSystem.from_uri(uri)


def open_input(uri: str):
    """A raw byte stream of the file at ``uri`` (no decompression by extension)."""
    fs, path = file_system(uri)
    return fs.open_input_stream(path, compression=None)


# ---------------------------------------------------------------- listings

LISTING_COLUMNS = ["path", "uri", "size", "modified_at"]


def list_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    recursive: bool = True,
    require: bool = True,
) -> DataFrame:
    """Files under ``root`` whose base name matches the shell glob ``pattern``.

    Returns ``(path, uri, size, modified_at)``: ``path`` relative to ``root``,
    ``uri`` the full location for opening the file, ``modified_at`` the
    modification instant as wall-clock time in the session time zone
    (millisecond precision).  Empty files and names starting with ``.`` or
    ``_`` are left out.  File contents are not read.
    With ``require`` (the default) an empty result raises ``FileNotFoundError``.
    """
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", str(recursive).lower())
            .load(root)
            .select(
                relative_to("path", root).alias("path"),
                F.col("path").alias("uri"),
                F.col("length").alias("size"),
                F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            )
            .where(F.col("size") > 0)
        )
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"no files under {root!r}") from exc
        raise
    if require and listing.limit(1).count() == 0:
        raise FileNotFoundError(f"no file matching {pattern!r} under {root!r}")
    return listing


# ---------------------------------------------------------------- per-file work

MAX_FILE_TASKS = 100_000
# A first line is a short read, so starting a task would cost more than it.
FIRST_LINES_PER_TASK = 50


def spread_files(uris: DataFrame, per_task: int = 1) -> DataFrame:
    """Deal a file list round-robin over tasks of ``per_task`` files (more per task beyond ``MAX_FILE_TASKS``).

    Every core gets a file before any task gets a second one.
    File rows are tiny, so a shuffle by key would be merged into one task by
    adaptive execution; an explicit partition count is kept as asked.
    """
    n = uris.count()
    cores = uris.sparkSession.sparkContext.defaultParallelism
    return uris.repartition(max(1, min(n, max(cores, n // per_task), MAX_FILE_TASKS)))


# ---------------------------------------------------------------- first lines

_FIRST_LINE_SCHEMA = T.StructType(
    [T.StructField("uri", T.StringType()), T.StructField("first_line", T.StringType())]
)


def read_first_line(uri: str) -> str:
    """First line of the file at ``uri`` decoded as UTF-8, without its LF or CRLF ending.

    Reads only as far as the first LF.  A byte-order mark and tabs stay.
    """
    parts: list[bytes] = []
    with open_input(uri) as stream:
        while True:
            chunk = stream.read(64 * 1024)
            if not chunk:
                break
            cut = chunk.find(b"\n")
            if cut >= 0:
                parts.append(chunk[:cut])
                break
            parts.append(chunk)
    line = b"".join(parts)
    if line.endswith(b"\r"):
        line = line[:-1]
    return line.decode("utf-8", errors="replace")


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"uri": batch["uri"], "first_line": [read_first_line(u) for u in batch["uri"]]})


def first_lines(files: DataFrame) -> DataFrame:
    """``files`` (with a ``uri`` column) plus ``first_line``, read by executors one file at a time."""
    ship_package_by_value()
    lines = spread_files(files.select("uri").distinct(), FIRST_LINES_PER_TASK).mapInPandas(_first_lines, _FIRST_LINE_SCHEMA)
    return files.join(lines, "uri")


# ---------------------------------------------------------------- gzip integrity

_GZIP_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("intact", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def gzip_stream_error(uri: str) -> str | None:
    """None when the file is one or more complete gzip members, else the reason it is not.

    The stream is decompressed chunk by chunk with bounded output, so a large file
    never sits in memory; the decompressed bytes are discarded.
    """
    d = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    seen = False
    ended = False
    try:
        with open_input(uri) as stream:
            while True:
                chunk = stream.read(_CHUNK)
                if not chunk:
                    break
                seen = True
                while chunk:
                    d.decompress(chunk, _CHUNK * 16)
                    while d.unconsumed_tail and not d.eof:
                        d.decompress(d.unconsumed_tail, _CHUNK * 16)
                    if d.eof:
                        chunk = d.unused_data
                        d = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
                        ended = True
                    else:
                        chunk = b""
                        ended = False
    except zlib.error as exc:
        return f"corrupt gzip data: {exc}"
    if not seen:
        return "empty file"
    return None if ended else "truncated gzip stream"


def _gzip_checks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        errors = [gzip_stream_error(u) for u in batch["uri"]]
        yield pd.DataFrame({"uri": batch["uri"], "intact": [e is None for e in errors], "error": errors})


def check_gzip(files: DataFrame) -> DataFrame:
    """``files`` plus ``intact`` and ``error`` from decompressing each gzip file end to end on executors."""
    ship_package_by_value()
    checked = spread_files(files.select("uri").distinct()).mapInPandas(_gzip_checks, _GZIP_CHECK_SCHEMA)
    return files.join(checked, "uri")


def _plain_copies(target: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = file_system(target)
        for batch in batches:
            for uri, path in zip(batch["uri"], batch["path"]):
                error = gzip_stream_error(uri)
                if error:
                    raise ValueError(f"{path}: {error}")
                copy = f"{base}/{path.removesuffix('.gz')}"
                fs.create_dir(copy.rsplit("/", 1)[0], recursive=True)
                # Written under a name of its own first: a second attempt of the task never meets half a file.
                part = f"{copy.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
                with open_input(uri) as raw, gzip.open(raw) as plain, fs.open_output_stream(part, compression=None) as out:
                    shutil.copyfileobj(plain, out, _CHUNK)
                fs.move(part, copy)
            yield batch[["path"]]

    return run


def copy_decompressed(files: DataFrame, target: str) -> int:
    """Write each gzip file of a listing, decompressed, to its own ``path`` without ``.gz`` under the folder ``target``.

    Executors copy one file at a time in pieces of bounded size.  A truncated or corrupt file fails the job.
    Returns the number of files.
    """
    ship_package_by_value()
    return spread_files(files.select("uri", "path")).mapInPandas(_plain_copies(qualify_root(target)), "path string").count()


# ---------------------------------------------------------------- tar members

TAR_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

_BATCH_BYTES = 32 << 20


def tar_members(uri: str, with_content: bool = True) -> Iterator[tuple[str, int, bytes | None]]:
    """Regular-file members of the tar (or gzip/bzip2/xz tar) archive at ``uri``, in stored order.

    The archive is streamed, never unpacked to disk: member names are data only.
    Directories, links and other special entries are skipped.
    """
    import tarfile

    with open_input(uri) as raw, tarfile.open(fileobj=raw, mode="r|*") as archive:
        for info in archive:
            if not info.isreg():
                continue
            data = None
            if with_content:
                handle = archive.extractfile(info)
                data = handle.read() if handle is not None else b""
            yield info.name, info.size, data


_TAR_COLUMNS = ["archive", "member", "size", "content"]


def _tar_rows(with_content: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for path, uri in zip(batch["path"], batch["uri"]):
                for name, size, data in tar_members(uri, with_content):
                    rows.append((path, name, size, data))
                    held += size if with_content else 0
                    if held >= _BATCH_BYTES or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=_TAR_COLUMNS)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=_TAR_COLUMNS)

    return run


def expand_tar(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per regular-file member of each archive in ``archives`` (``path`` and ``uri`` columns).

    Archives are dealt one per task; each archive is streamed and only one member
    at a time is held in memory.  Returns ``(archive, member, size, content)`` with
    ``archive`` the archive's ``path``; ``content`` is NULL when ``with_content`` is false.
    """
    ship_package_by_value()
    files = spread_files(archives.select("path", "uri").distinct())
    return files.mapInPandas(_tar_rows(with_content), TAR_MEMBER_SCHEMA)


TAR_LINE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

_LINE_COLUMNS = ["archive", "member", "line_no", "line"]


def tar_member_lines(uri: str, suffix: str = "") -> Iterator[tuple[str, int, str]]:
    """``(member, line_no, line)`` for every line of the regular-file members whose name ends
    with ``suffix``, streamed: neither the archive nor a member is ever held whole.

    Lines are decoded as UTF-8 and lose their LF or CRLF ending; numbering starts at 1.
    """
    import tarfile

    with open_input(uri) as raw, tarfile.open(fileobj=raw, mode="r|*") as archive:
        for info in archive:
            if not info.isreg() or not info.name.endswith(suffix):
                continue
            handle = archive.extractfile(info)
            if handle is None:
                continue
            for n, raw_line in enumerate(handle, start=1):
                line = raw_line.decode("utf-8", errors="replace")
                if line.endswith("\n"):
                    line = line[:-1]
                if line.endswith("\r"):
                    line = line[:-1]
                yield info.name, n, line


def _tar_line_rows(suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for path, uri in zip(batch["path"], batch["uri"]):
                for member, n, line in tar_member_lines(uri, suffix):
                    rows.append((path, member, n, line))
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=_LINE_COLUMNS)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=_LINE_COLUMNS)

    return run


def expand_tar_lines(archives: DataFrame, suffix: str = "") -> DataFrame:
    """One row per line of the regular-file members (ending ``suffix``) of each archive:
    ``(archive, member, line_no, line)``.  Archives are dealt one per task and streamed,
    so memory stays bounded whatever the size of a member."""
    ship_package_by_value()
    files = spread_files(archives.select("path", "uri").distinct())
    return files.mapInPandas(_tar_line_rows(suffix), TAR_LINE_SCHEMA)


def is_unsafe_member(member: Column | str) -> Column:
    """True for an absolute member name or one with a ``..`` path segment."""
    m = F.col(member) if isinstance(member, str) else member
    return m.startswith("/") | m.rlike(r"(^|/)\.\.(/|$)")


_GLOB_SPECIALS = "\\*?[]{}"


def literal_path(uri: str) -> str:
    """``uri`` with Hadoop glob characters escaped, so a reader takes it as one exact file."""
    return "".join("\\" + ch if ch in _GLOB_SPECIALS else ch for ch in uri)


def file_uris(files: DataFrame) -> list[str]:
    """The ``uri`` column of a file listing as exact paths for a Spark reader.

    A reader plans its splits from a path list on the driver in any case; this
    hands it the files already chosen, so no other file is ever opened.
    """
    return [literal_path(r.uri) for r in files.select("uri").distinct().orderBy("uri").toLocalIterator()]
