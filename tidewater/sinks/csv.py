"""CSV writers and their matching readers.

Spark's CSV defaults lose information on a round trip: the writer trims spaces,
an empty string reads back as NULL and timestamps are cut to milliseconds.  The
settings below keep every value: spaces are kept, quotes are doubled, NULL is
written as ``\\N`` when it must differ from empty text (text that reads so gets a further
backslash, which the reader takes off), and timestamps keep their
microseconds.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import hadoop_path

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

# Options shared by writer and reader for an exact round trip.
EXACT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}
WRITE_ONLY_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
NULL_MARKER = "\\N"


def _replace_in_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    columns = [(F.col(f"`{c}`"), c) for c in df.columns]
    return df.select(*[F.regexp_replace(c, pattern, replacement).alias(n) if n in texts else c for c, n in columns])


def _guard_marker(df: DataFrame, marker: str) -> DataFrame:
    """Put one more backslash before text that reads like the NULL marker, however many it has already."""
    return _replace_in_text(df, rf"^(\\*\Q{marker}\E)$", r"\\$1") if marker else df


def _unguard_marker(df: DataFrame, marker: str) -> DataFrame:
    return _replace_in_text(df, rf"^\\(\\*\Q{marker}\E)$", "$1") if marker else df


def write_csv_parts(
    df: DataFrame,
    path: str,
    compression: str = "gzip",
    header: bool = True,
    null_value: str = "",
    **options: str,
) -> None:
    """Replace the folder ``path`` with CSV part files, one per task, each with a header.

    Every task writes its own part in parallel; this is the export that scales.
    With the default ``null_value`` a NULL is an empty unquoted field and an empty
    string is written as ``""``.
    """
    (
        _guard_marker(df, null_value)
        .write.mode("overwrite")
        .options(**EXACT_OPTIONS, **WRITE_ONLY_OPTIONS)
        .option("header", header)
        .option("compression", compression)
        .option("nullValue", null_value)
        .options(**options)
        .csv(path)
    )


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    null_value: str = "",
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Read files written by :func:`write_csv_parts` or :func:`write_single_csv` back into ``schema``."""
    rows = (
        spark.read.schema(schema)
        .options(**EXACT_OPTIONS)
        .option("header", header)
        .option("nullValue", null_value)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .options(**options)
        .csv(path)
    )
    return _unguard_marker(rows, null_value)


def write_single_csv(
    df: DataFrame,
    file_path: str,
    order_by: Sequence[str] = (),
    header: bool = True,
    null_value: str = NULL_MARKER,
    **options: str,
) -> str:
    """Write ``df`` as exactly one CSV file named ``file_path``, with one header line.

    Upstream work stays parallel; only the final write runs in one task (one
    file has one writer), sorted by ``order_by`` inside that task.  The part
    file is written to a fresh sibling folder made by this call, renamed to
    ``file_path`` and the folder is removed.  An existing ``file_path`` is never
    replaced: ``FileExistsError`` is raised before anything is written.
    NULL is written as ``\\N`` so it stays distinct from empty text.  On object
    stores the final rename is a copy and is not atomic.
    """
    spark = df.sparkSession
    fs, target = hadoop_path(spark, file_path)
    if fs.exists(target):
        raise FileExistsError(file_path)
    staging = f"{file_path.rstrip('/')}.parts-{uuid.uuid4().hex}"
    single = _guard_marker(df, null_value).repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    (
        single.write.mode("errorifexists")
        .options(**EXACT_OPTIONS, **WRITE_ONLY_OPTIONS)
        .option("header", header)
        .option("nullValue", null_value)
        .options(**options)
        .csv(staging)
    )
    _, staged = hadoop_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move {parts[0]} to {file_path}")
    fs.delete(staged, True)
    # A checksumming file system moves the part's checksum sidecar along; it was made by this call.
    _, sidecar = hadoop_path(spark, f"{file_path[: -len(target.getName())]}.{target.getName()}.crc")
    if fs.exists(sidecar):
        fs.delete(sidecar, False)
    return file_path
