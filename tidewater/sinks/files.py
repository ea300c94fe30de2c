"""Files and folders that appear under their name only when they are complete."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as an object of its own."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@contextmanager
def new_output(spark: SparkSession, target: str, staging: str) -> Iterator[None]:
    """Run the block, which fills the new folder ``staging``, then rename that folder to ``target``.

    ``FileExistsError`` if ``target`` exists.  If the block fails, what it wrote is removed.
    """
    fs, final = hadoop_path(spark, target)
    _, staged = hadoop_path(spark, staging)
    if fs.exists(final):
        raise FileExistsError(target)
    fs.mkdirs(staged)
    if final.getParent() is not None:
        fs.mkdirs(final.getParent())
    try:
        yield
    except BaseException:
        fs.delete(staged, True)
        raise
    if not fs.rename(staged, final):
        raise RuntimeError(f"could not move {staging} to {target}")
