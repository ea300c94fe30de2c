"""Restore a table from an archive of exports in several file formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.csv import EXACT_OPTIONS
from ..sources.files import list_files, literal_path

#: Spark's reader for each file suffix.
FORMATS = {"csv": "csv", "json": "json", "jsonl": "json", "parquet": "parquet"}


def newest_exports(spark: SparkSession, root: str) -> DataFrame:
    """Per folder with files under ``root``, the ``uri`` of the file modified last (ties: smallest path)."""
    files = list_files(spark, root)
    folder = F.regexp_extract("uri", "^(.*)/", 1)
    age = -F.unix_micros(F.col("modified_at").cast("timestamp"))
    return files.groupBy(folder.alias("folder")).agg(F.min_by("uri", F.struct(age, "uri")).alias("uri"))


def restore_archive(spark: SparkSession, root: str, schema: T.StructType, target: str, mode: str = "errorifexists") -> DataFrame:
    """Gather the newest export of every folder under ``root`` in one Parquet table ``target`` and return it.

    A file's suffix tells its format: CSV with a header line, JSON lines or Parquet.  All are read
    into ``schema``; another suffix, or a value that does not fit its type, fails the job.  One file name per
    folder passes through the driver, as Spark's readers take their files as a list.
    """
    chosen: dict[str, list[str]] = {}
    for row in newest_exports(spark, root).toLocalIterator():
        suffix = row.uri.rsplit(".", 1)[-1].lower()
        if suffix not in FORMATS:
            raise ValueError(f"no reader for {row.uri}")
        chosen.setdefault(FORMATS[suffix], []).append(literal_path(row.uri))

    def read(kind: str) -> DataFrame:
        reader = spark.read.format(kind).schema(schema)
        if kind != "parquet":
            reader = reader.options(**EXACT_OPTIONS, mode="FAILFAST", header="true")
        return reader.load(sorted(chosen[kind]))

    reduce(DataFrame.unionByName, map(read, sorted(chosen))).write.mode(mode).parquet(target)
    return spark.read.parquet(target)
