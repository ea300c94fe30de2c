"""Find deliveries that repeat part of an earlier file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.delimited import FileChoice, read_text_lines
from ..sources.files import relative_to
from .landing import SCORES_FEED, delivery_files

#: Lines of a file that one task hashes together.
SEGMENT = 1 << 20


def stretch_keys(lines: DataFrame, length: int, file: str = "path", line_no: str = "line_no", line: str = "line") -> DataFrame:
    """``(file, line_no, key)`` for every stretch of ``length`` consecutive lines, named by its first line.

    Equal stretches have equal keys, 128-bit hashes.  A stretch's hash is made of those of its halves, so the work for a line
    grows with the logarithm of ``length``.  A long file is cut into segments, whose last stretches borrow lines of the next one.
    """
    number = F.col(line_no)
    segments = F.array_distinct(F.array(F.floor(number / SEGMENT), F.floor(F.greatest(number - length + 1, F.lit(0)) / SEGMENT)))
    rows = lines.select(file, line_no, F.unhex(F.md5(line)).alias("key"), F.explode(segments).alias("_segment"))
    following = Window.partitionBy(file, "_segment").orderBy(line_no)

    def joined(step: int) -> Column:
        return F.unhex(F.md5(F.concat("key", F.lead("key", step).over(following))))

    size = 1
    while size < length:
        step = min(size, length - size)
        rows = rows.withColumn("key", joined(step))
        size += step
    # Too close to the end of a segment there is no whole stretch; the next segment has it, if the file goes on.
    own = F.floor(number / SEGMENT) == F.col("_segment")
    return rows.where(F.col("key").isNotNull() & own).select(file, line_no, "key")


def repeated_lines(lines: DataFrame, files: DataFrame, length: int = 50) -> DataFrame:
    """How many lines of each file stand in an earlier one, in stretches of ``length`` or more: ``(path, earlier_path, lines, repeated)``.

    ``lines`` has ``path``, ``line_no`` (without gaps) and ``line``; ``files`` has ``path`` and ``modified_at``.  Of two files the earlier one was
    modified first, or has the smaller path if both were modified at once.  The work grows with the repeated lines of all pairs of
    files that the result lists; a stretch that is in one file only meets nothing.
    """
    keys = stretch_keys(lines, length).join(files.select("path", F.struct("modified_at", "path").alias("age")), "path")
    earlier = keys.select("key", F.col("path").alias("earlier_path"), F.col("age").alias("earlier_age")).distinct()
    met = keys.join(earlier, "key").where(F.col("earlier_age") < F.col("age")).select("path", "earlier_path", "line_no")
    # Stretches overlap: each adds the lines up to where the next one begins.
    following = F.lead("line_no").over(Window.partitionBy("path", "earlier_path").orderBy("line_no"))
    added = F.least(F.coalesce(following - F.col("line_no"), F.lit(length)), F.lit(length))
    repeated = met.withColumn("added", added).groupBy("path", "earlier_path").agg(F.sum("added").cast("bigint").alias("repeated"))
    totals = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    return repeated.join(totals, "path").select("path", "earlier_path", "lines", "repeated")


def delivery_overlaps(
    spark: SparkSession, root: str, feed: str = SCORES_FEED, subdir: str = "data", pattern: str = "*.csv", length: int = 50
) -> DataFrame:
    """:func:`repeated_lines` of the ``pattern`` files in every delivery's ``subdir`` folder.

    A file's first line is its header and does not count.  Lines are compared exactly, but for their LF or CRLF.
    """
    files = delivery_files(spark, root, feed, subdir, pattern)
    lines = read_text_lines(spark, f"{root.rstrip('/')}/{feed}/*/{subdir}", FileChoice(pattern)).where("line_no > 1")
    return repeated_lines(lines.withColumn("path", relative_to("file", root)), files, length)
