"""Catalog table maintenance through Spark SQL: partitioned loads, partition drops and
replacement, and storage locations.

Table names are bound as ``IDENTIFIER(:name)`` parameters and partition values as
typed literals, so no caller text is pasted into SQL unchecked.  Partition column
names are quoted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path
from ..sources.files import qualify_root
from ..sources.tables import read_named, read_table


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"unsupported partition value {value!r}")


def _spec(spec: Mapping[str, object]) -> str:
    return ", ".join(f"{_quote(k)} = {_literal(v)}" for k, v in spec.items())


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    location: str | None = None,
) -> None:
    """Create a Parquet catalog table ``name`` with ``schema``, partitioned by ``partition_by``.

    With ``location`` the table is external: dropping its partitions leaves their
    files in place.  Spark keeps partition columns last in the table's column order.
    """
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(_quote(c) for c in partition_by)
    sql = f"CREATE TABLE IDENTIFIER(:name) ({cols}) USING parquet PARTITIONED BY ({parts})"
    if location:
        sql += " LOCATION " + _literal(location)
    spark.sql(sql, args={"name": name})


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _clustered(df: DataFrame, name: str) -> DataFrame:
    """``df`` rebalanced by the table's partition columns before a write.

    Without it every task writes a file into every partition it touches; with
    the ``rebalance`` hint adaptive execution gathers each partition's rows into
    few tasks, splitting a skewed partition and merging small ones, so files come
    out near the advisory size.
    """
    parts = partition_columns(df.sparkSession, name)
    return df.hint("rebalance", *parts) if parts else df


def append_by_position(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name`` matching columns by position (``INSERT INTO t SELECT ...``).

    ``df`` is first put into the table's column order, so callers need not know
    that partition columns come last.
    """
    cols = table_columns(df.sparkSession, name)
    _clustered(df.select(*cols), name).write.insertInto(name)


def append_by_names(df: DataFrame, name: str, columns: Sequence[str]) -> None:
    """Append ``df`` to table ``name`` with an explicit column list, in the list's order
    (``INSERT INTO t (c1, c2, ...) SELECT c1, c2, ... FROM ...``)."""
    spark = df.sparkSession
    view = f"append_{uuid.uuid4().hex}"
    _clustered(df.select(*columns), name).createOrReplaceTempView(view)
    collist = ", ".join(_quote(c) for c in columns)
    try:
        spark.sql(f"INSERT INTO IDENTIFIER(:name) ({collist}) SELECT {collist} FROM {view}", args={"name": name})
    finally:
        spark.catalog.dropTempView(view)


def has_partition(spark: SparkSession, name: str, spec: Mapping[str, object]) -> bool:
    rows = spark.sql(f"SHOW PARTITIONS IDENTIFIER(:name) PARTITION ({_spec(spec)})", args={"name": name})
    return rows.limit(1).count() > 0


def drop_partitions(
    spark: SparkSession, tables: Sequence[str], spec: Mapping[str, object], if_exists: bool = False
) -> list[str]:
    """Drop the partition ``spec`` from every table in ``tables``.

    All tables are checked before anything is dropped: without ``if_exists`` one
    missing partition (or table) fails the job and no table changes.  Returns the
    tables a partition was dropped from.  Files of a managed table's partition
    are deleted, an external table's are left.  The drops are not atomic as a
    group.
    """
    present = {t: has_partition(spark, t, spec) for t in tables}
    missing = [t for t, ok in present.items() if not ok]
    if missing and not if_exists:
        raise LookupError(f"partition ({_spec(spec)}) is missing from {missing}; nothing was dropped")
    dropped = []
    for t in tables:
        if present[t]:
            spark.sql(f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS PARTITION ({_spec(spec)})", args={"name": t})
            dropped.append(t)
    return dropped


def partition_row_counts(spark: SparkSession, tables: Sequence[str], column: str) -> DataFrame:
    """Rows per value of partition ``column`` in each table: ``(table_name, <column>, rows)``."""
    parts = [
        spark.table(t).groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), column, "rows")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_locations(spark: SparkSession, tables: Sequence[str], relative_to: str | None = None) -> DataFrame:
    """Storage location of each table: ``(table_name, location)``.

    Read from the JSON form of ``DESCRIBE TABLE EXTENDED``, so a data column that
    happens to be called ``Location`` is never mistaken for it.  With
    ``relative_to`` that folder prefix (and one slash) is removed.  A missing
    table fails.
    """
    parts = []
    for t in tables:
        desc = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": t})
        loc = F.get_json_object(F.col(desc.columns[0]), "$.location")
        parts.append(desc.select(F.lit(t).alias("table_name"), loc.alias("location")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if relative_to:
        out = out.withColumn("location", relative_location(F.col("location"), relative_to))
    return out


def relative_location(location, folder: str):
    """``location`` without the qualified ``folder`` prefix and one slash (unchanged when outside it)."""
    prefix = qualify_root(folder) + "/"
    return F.when(location.startswith(prefix), location.substr(len(prefix) + 1, 1 << 30)).otherwise(location)


def replace_partition(spark: SparkSession, name: str, spec: Mapping[str, object], rows: DataFrame) -> None:
    """Replace exactly the partition ``spec`` of table ``name`` with ``rows``
    (``INSERT OVERWRITE ... PARTITION (...)``); other partitions are untouched.

    Re-running gives the same table, also after a failure part way, because the
    partition is rebuilt from ``rows`` each time.  An empty ``rows`` empties it.
    """
    data_cols = [c for c in table_columns(spark, name) if c not in spec]
    view = f"replace_{uuid.uuid4().hex}"
    rows.select(*data_cols).createOrReplaceTempView(view)
    collist = ", ".join(_quote(c) for c in data_cols)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE IDENTIFIER(:name) PARTITION ({_spec(spec)}) SELECT {collist} FROM {view}",
            args={"name": name},
        )
    finally:
        spark.catalog.dropTempView(view)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the catalog table ``name`` (``schema.table`` allowed); a missing table fails."""
    return read_table(spark, name)


def scratch_database(spark: SparkSession, label: str = "tables") -> str:
    """Create a database whose managed tables live in a fresh folder under the checkpoint folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {_quote(name)} LOCATION {_literal(scratch_path(spark, name))}")
    return name


def load_partitioned(df: DataFrame, name: str, partition_by: Sequence[str], by: str = "position") -> DataFrame:
    """Create table ``name`` with ``df``'s columns and types, partitioned by ``partition_by``,
    append ``df`` (``by`` is ``"position"`` or ``"names"``) and return the table in ``df``'s column order."""
    spark = df.sparkSession
    create_partitioned_table(spark, name, df.schema, partition_by)
    if by == "position":
        append_by_position(df, name)
    elif by == "names":
        append_by_names(df, name, list(reversed(df.columns)))
    else:
        raise ValueError("by must be 'position' or 'names'")
    return spark.table(name).select(*df.columns)


def innings_table_load(spark: SparkSession, data_dir: str, table: str | None = None, by: str = "position") -> DataFrame:
    """Load the ``innings`` facts into a new catalog table partitioned by season and read it back.

    ``table`` defaults to ``innings`` in a new database under the checkpoint folder.
    """
    name = table or f"{scratch_database(spark, 'innings')}.innings"
    return load_partitioned(read_named(spark, data_dir, "innings"), name, ["season"], by=by)


INNINGS_TABLE_LOAD_SQL = "SELECT * FROM innings"
