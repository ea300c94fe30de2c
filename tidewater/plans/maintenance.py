"""Upkeep of partitioned catalog tables: dropping old partitions, merging small files and matching the catalog to its storage."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.files import hadoop_path
from ..sources.files import decoded_path
from .tables import _literal, _quote, _spec, has_partition, partition_columns, table_columns, table_locations


def purge_before(spark: SparkSession, tables: Sequence[str], column: str, keep_from: dt.date) -> dict[str, int]:
    """Drop every partition of each table whose date ``column`` is before ``keep_from``.

    All tables are checked first: if one is missing or not partitioned by ``column``, nothing is dropped.  Each
    table's partitions go in one statement; those without a date stay.  Returns how many days each table lost.
    Files of managed tables are deleted, those of external ones are left.
    """
    for table in tables:
        if column not in partition_columns(spark, table):
            raise ValueError(f"{table} is not partitioned by {column}; nothing was dropped")
    day = F.regexp_extract("partition", rf"(?:^|/)\Q{column}\E=(\d{{4}}-\d{{2}}-\d{{2}})(?:/|$)", 1)
    old = {}
    for table in tables:
        partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", args={"name": table})
        days = partitions.select(day.try_cast("date").alias("day")).where(F.col("day") < F.lit(keep_from)).distinct()
        old[table] = [row.day for row in days.collect()]
    for table, days in old.items():
        if days:
            specs = ", ".join(f"PARTITION ({_spec({column: d})})" for d in sorted(days))
            spark.sql(f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {specs}", args={"name": table})
    return {table: len(days) for table, days in old.items()}


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """Per partition of a table: its values, ``files``, ``bytes`` and ``smallest_two``, the bytes of its two smallest
    files together (of its only file, if it has one).  Reads no columns, only the files' footers."""
    parts = partition_columns(spark, table)
    rows = spark.table(table).select(*parts, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    files = rows.groupBy(*parts, "file").agg(F.first("size").alias("size"))
    rank = F.row_number().over(Window.partitionBy(*parts).orderBy("size", "file"))
    return files.withColumn("rank", rank).groupBy(*parts).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.sum(F.when(F.col("rank") <= 2, F.col("size"))).alias("smallest_two"),
    )


def write_partitions(spark: SparkSession, table: str, rows: DataFrame) -> dict[tuple, str]:
    """Write ``rows`` as new versions of partitions of ``table``, to a new folder inside the table's, in one job.

    Returns the new folder of each partition by its values.  Nothing changes for readers of the table until
    :func:`point_partition` makes a folder the partition's place.
    """
    parts = partition_columns(spark, table)
    folder = f"{table_locations(spark, [table]).first().location}/_version-{uuid.uuid4().hex}"
    rows.write.partitionBy(*parts).parquet(folder)
    # Reading no columns is enough to see the partitions; without rows there is nothing to see.
    if not hadoop_path(spark, folder)[0].globStatus(hadoop_path(spark, f"{folder}/{'*/' * len(parts)}*")[1]):
        return {}
    types = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in spark.table(table).schema.fields)
    places = spark.read.schema(types).parquet(folder).select(*parts, decoded_path(F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).alias("place"))
    return {tuple(r)[:-1]: r.place for r in places.distinct().collect()}


def point_partition(spark: SparkSession, table: str, values: Mapping[str, object], folder: str) -> None:
    """Make ``folder`` the place of a partition, which is added if the table lacks it.  This is one catalog change."""
    place = _literal(folder)
    known = has_partition(spark, table, values)
    change = f"PARTITION ({_spec(values)}) SET LOCATION {place}" if known else f"ADD PARTITION ({_spec(values)}) LOCATION {place}"
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) {change}", args={"name": table})


def compact_partitions(spark: SparkSession, table: str, target_size: int = 128 << 20) -> int:
    """Rewrite partitions until no two files of one fit into ``target_size`` bytes together; returns the rewrites.

    All crowded partitions are rewritten in one job, to new folders inside the table's; then one catalog change each points
    them there.  A failure therefore leaves each partition as it was or merged, and running again
    finishes the job.  A partition whose files have changed in the meantime keeps them and is merged again.
    The folder a partition leaves stays for queries that still read it; remove
    such folders when those have ended.  Partitions that are compact already are not touched.
    """
    parts, columns = partition_columns(spark, table), table_columns(spark, table)
    rewrites = 0
    while True:
        stored = partition_files(spark, table).where((F.col("files") > 1) & (F.col("smallest_two") <= target_size))
        # Files of at least the target size; fewer than now, so a second pass is closer to the end.
        wanted = F.greatest(F.lit(1), F.least(F.col("files") - 1, F.floor(F.col("bytes") / target_size)))
        crowded = {tuple(r[c] for c in parts): r for r in stored.withColumn("wanted", wanted).collect()}
        if not crowded:
            return rewrites
        schema = ", ".join(f"{_quote(c)} {spark.table(table).schema[c].dataType.simpleString()}" for c in parts)
        chosen = spark.createDataFrame([(*values, int(r.wanted)) for values, r in crowded.items()], f"{schema}, _wanted int")
        same = [spark.table(table)[_quote(c)].eqNullSafe(chosen[_quote(c)]) for c in parts]
        rows = spark.table(table).join(F.broadcast(chosen), same).select(*[spark.table(table)[_quote(c)] for c in columns], "_wanted")
        dealt = rows.withColumn("_file", F.pmod(F.monotonically_increasing_id(), "_wanted"))
        dealt = dealt.repartition(sum(int(r.wanted) for r in crowded.values()), *parts, "_file").select(*columns)
        folders = write_partitions(spark, table, dealt)
        spark.catalog.refreshTable(table)
        now = {tuple(r[c] for c in parts): (r.files, r.bytes) for r in partition_files(spark, table).collect()}
        for values, folder in folders.items():
            if now.get(values) == (crowded[values].files, crowded[values].bytes):
                point_partition(spark, table, dict(zip(parts, values)), folder)
                rewrites += 1
        spark.catalog.refreshTable(table)


def repair_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Bring the catalog's partitions of ``table`` in line with its folders; no file changes.

    Entries whose folder is gone are removed, then folders that the catalog lacks are registered.  Returns a row for each partition
    that was listed or had a folder: its values, ``action`` (``removed``, ``added`` or ``kept``) and the ``rows`` that the table now has there.
    """
    parts = partition_columns(spark, table)
    if not parts:
        raise ValueError(f"{table} is not partitioned")
    listed = lambda: spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", args={"name": table})
    before = listed().withColumn("before", F.lit(True))
    for change in ("DROP", "ADD"):
        # This statement takes no parameter for the table's name.
        spark.sql(f"MSCK REPAIR TABLE {'.'.join(_quote(p) for p in table.split('.'))} {change} PARTITIONS")
    spark.catalog.refreshTable(table)
    after = listed().withColumn("after", F.lit(True))

    schema = spark.table(table).schema
    written = lambda i: F.element_at(F.split(F.element_at(F.split("partition", "/"), i + 1), "=", 2), 2)
    values = [
        F.when(written(i) != "__HIVE_DEFAULT_PARTITION__", decoded_path(written(i))).cast(schema[c].dataType).alias(c) for i, c in enumerate(parts)
    ]
    action = F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "added").otherwise("kept")
    found = before.join(after, "partition", "full").select(*values, action.alias("action")).alias("f")
    counts = spark.table(table).groupBy(*parts).agg(F.count(F.lit(1)).alias("rows")).alias("c")
    same = [F.col(f"f.{_quote(c)}").eqNullSafe(F.col(f"c.{_quote(c)}")) for c in parts]
    return found.join(counts, same, "left").select("f.*", F.coalesce("c.rows", F.lit(0)).cast("bigint").alias("rows"))
