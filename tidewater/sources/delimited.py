"""Readers for delimited text and XML.

Every reader takes an explicit schema: inference would cost an extra pass over the
data and can change types from one delivery to the next.  Rows carry ``path``, the
file each row came from.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import hadoop_glob
from .files import decoded_path, relative_to, source_file_path


def string_schema(names: Sequence[str]) -> T.StructType:
    """A schema of nullable string columns, one per name, in order."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    sep: str = ",",
    header: bool = True,
    multiline: bool = False,
    root: str | None = None,
    **options: str,
) -> DataFrame:
    """Read delimited text by position into ``schema``, with the source ``path`` first.

    With ``header`` the first non-blank line of every file is skipped whatever it
    holds: fields are taken by position, never matched by name.  ``sep`` may be
    several characters long.  Quotes are ``"`` with ``""`` inside a quoted field,
    values keep their spaces and an empty unquoted field is NULL (pass
    ``quote=""`` to take fields exactly as written).  ``multiline``
    lets quoted fields span lines (each file is then read by one task).
    ``path`` is relative to ``root`` when given.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .options(**options)
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    path = source_file_path()
    if root is not None:
        path = relative_to(path, root)
    return df.select(path.alias("path"), *schema.fieldNames())


def read_xml(
    spark: SparkSession,
    paths: str | Sequence[str],
    row_tag: str,
    schema: T.StructType,
    **options: str,
) -> DataFrame:
    """One row per ``row_tag`` element, typed by ``schema``.

    Malformed XML fails the job (``FAILFAST``) instead of giving NULL rows.
    Entities are decoded and text is not trimmed.
    """
    reader = (
        spark.read.format("xml")
        .schema(schema)
        .option("rowTag", row_tag)
        .option("mode", "FAILFAST")
        .option("ignoreSurroundingSpaces", False)
        .options(**options)
    )
    return reader.load(list(paths) if not isinstance(paths, str) else paths)


def read_xml_tables(
    spark: SparkSession, paths: str | Sequence[str], schemas: dict[str, T.StructType], **options: str
) -> dict[str, DataFrame]:
    """Several tables from the same XML files, one per row tag (a scan per tag)."""
    return {tag: read_xml(spark, paths, tag, schema, **options) for tag, schema in schemas.items()}


class FileChoice(NamedTuple):
    """Which files of a folder to read: base names that match the glob ``pattern`` and end with none of the suffixes."""

    pattern: str = "*"
    excluded_suffixes: tuple[str, ...] = ()


def read_text_lines(spark: SparkSession, path: str, files: FileChoice = FileChoice()) -> DataFrame:
    """One row per line of each file under ``path``, ``(file, line_no, line)``, line numbers from 1.

    Folders are read with all their subfolders, but for the files that ``files`` leaves out: they are dropped from the
    listing and never opened.  Lines end with LF or CRLF and lose that ending; blank lines count.
    Compressed files are decompressed by their extension.  Each split of a file
    (a whole file when compressed) is read in order by one task, so a line's
    number is its row position within its split, plus the lines of the file's
    earlier splits.  Those offsets and the decoded file name are one small row per split of the input (about 100 bytes for
    every 128 MB) and are broadcast; the lines themselves are never shuffled or sorted.
    """
    options = {"recursiveFileLookup": True, "lineSep": "\n", "pathGlobFilter": hadoop_glob(files.pattern)}
    raw = spark.read.options(**options).text(path)
    for suffix in files.excluded_suffixes:
        raw = raw.where(~F.col("_metadata.file_name").endswith(suffix))
    rows = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.regexp_replace("value", "\r\\z", "").alias("line"),
    )
    splits = rows.groupBy("_file", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_split", decoded_path("_file").alias("file"), "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return rows.join(F.broadcast(offsets), ["_file", "_split"]).select(
        "file", (F.col("_pos") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line"
    )


def read_line_records(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    quote: str = '"',
    root: str | None = None,
    files: FileChoice = FileChoice(),
) -> DataFrame:
    """One record per line after the first of every file under ``path``: ``(path, *fields)``.

    The first line is left out whatever it holds, and a blank line is a record of NULLs.  Fields are taken by
    position, keep their spaces and are NULL when empty; missing ones are NULL and extra ones dropped.
    ``quote=""`` takes fields exactly as written.  ``path`` is relative to ``root`` when given; ``files`` chooses
    files as in :func:`read_text_lines`.
    """
    lines = read_text_lines(spark, path, files).where("line_no > 1")
    file = F.col("file") if root is None else relative_to("file", root)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    record = F.from_csv("line", ddl, {"sep": sep, "quote": quote, "escape": '"'})
    return lines.select(file.alias("path"), record.alias("r")).select("path", "r.*")


def read_multiline_csv(
    spark: SparkSession, path: str, schema: T.StructType, pattern: str = "*.csv", root: str | None = None
) -> DataFrame:
    """Records ``(path, *fields)`` of text columns from CSV files whose quoted fields may span lines.

    Line breaks inside quotes stay as they are, CRLF included.  To that end only LF ends a record, and the CR
    it leaves at the end of a CRLF line is taken off the line's last field.
    Each file is parsed whole by one task, as quoted line breaks make splitting unsafe.
    """
    found = {"recursiveFileLookup": "true", "pathGlobFilter": pattern, "lineSep": "\n"}
    records = read_csv(spark, path, schema, multiline=True, root=root, **found)
    names = schema.fieldNames()
    fields = []
    for i, name in enumerate(names):
        ends_line = F.coalesce(*names[i + 1 :], F.lit(None)).isNull()
        stripped = F.nullif(F.regexp_replace(name, "\r\\z", ""), F.lit(""))
        fields.append(F.when(ends_line, stripped).otherwise(F.col(name)).alias(name))
    return records.select("path", *fields)
