"""Apply corrections to a partitioned catalog table, rewriting only the partitions that change."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sinks.files import hadoop_path
from .maintenance import point_partition, write_partitions
from .tables import _quote, partition_columns, table_columns, table_locations


def merge_corrections(spark: SparkSession, table: str, corrections: DataFrame, key: str, deleted: str = "deleted") -> int:
    """Apply ``corrections`` to the partitioned ``table`` and return the number of partitions rewritten.

    A correction has the table's columns and the boolean ``deleted``.  It replaces the rows with its ``key``, in whatever partition
    they lie, or is added if there are none; with ``deleted`` those rows only go.  There must be one correction for
    a key; repeated ones that are equal count once.  Partition columns must not be NULL.

    New versions of all changed partitions are written first, to a new folder inside the table's.  Then the catalog is pointed at them,
    partition by partition.  A failure before that leaves the table as it was.  After a failure in between, a moved row may be
    in two partitions or in none; running again puts that right, as a correction holds the whole row.  Corrections that the table
    already agrees with touch nothing, so a second run changes nothing.  Replaced folders stay for queries that still read them.
    """
    checkpoint_dir(spark)
    parts, columns = partition_columns(spark, table), table_columns(spark, table)
    if not parts:
        raise ValueError(f"{table} is not partitioned")
    corrections = corrections.select(*columns, F.coalesce(deleted, F.lit(False)).alias("_deleted")).distinct().checkpoint()
    if corrections.groupBy(key).count().where("count > 1").limit(1).count():
        raise ValueError(f"several corrections for one {key}")

    current = spark.table(table)
    wanted = corrections.select(key, "_deleted", F.struct(*columns).alias("_new"))
    now = current.join(corrections.select(key), key, "left_semi").groupBy(key).agg(
        F.collect_set(F.struct(*parts)).alias("_places"), F.count(F.lit(1)).alias("_n"), F.min(F.struct(*columns)).alias("_old")
    )
    same = F.when(F.col("_deleted"), F.col("_n").isNull()).otherwise(F.coalesce((F.col("_n") == 1) & F.col("_old").eqNullSafe(F.col("_new")), F.lit(False)))
    changed = wanted.join(now, key, "left").where(~same).select(key, "_deleted", "_new", "_places").checkpoint()

    # Distinct values of partition columns: as few as the table has partitions.
    gaining = changed.where("NOT _deleted").select(*[F.col(f"_new.{c}").alias(c) for c in parts]).distinct().collect()
    losing = changed.select(F.explode("_places").alias("p")).select("p.*").distinct().collect()
    touched = list(dict.fromkeys([*gaining, *losing]))
    if not touched:
        return 0

    def is_in(row) -> Column:
        condition = F.lit(True)
        for c in parts:
            condition = condition & (F.col(_quote(c)) == F.lit(row[c]))
        return condition

    inside = F.lit(False)
    for row in touched:
        inside = inside | is_in(row)
    kept = current.where(inside).join(changed.select(key), key, "left_anti").select(*columns)
    rows = kept.unionByName(changed.where("NOT _deleted").select("_new.*"))
    folders = write_partitions(spark, table, rows.hint("rebalance", *parts))
    for row in touched:
        # A partition that has lost all its rows stays, with an empty folder.
        place = folders.get(tuple(row)) or _empty_folder(spark, table)
        point_partition(spark, table, row.asDict(), place)
    spark.catalog.refreshTable(table)
    return len(touched)


def _empty_folder(spark: SparkSession, table: str) -> str:
    folder = f"{table_locations(spark, [table]).first().location}/_empty-{uuid.uuid4().hex}"
    fs, path = hadoop_path(spark, folder)
    fs.mkdirs(path)
    return folder
