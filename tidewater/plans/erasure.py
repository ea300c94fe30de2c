"""Delete the access-log lines of users who have not been seen for long."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import with_parsed_payload
from ..sinks.files import hadoop_path, new_output
from .tables import _spec, partition_columns, table_columns


def erase_inactive_users(spark: SparkSession, table: str, inactive_since: dt.date, work: str, day: str = "day") -> DataFrame:
    """Delete all lines of users without a line on or after ``inactive_since``; returns ``(day, deleted, kept)`` for every day.

    ``table`` is a managed table of log lines with a ``payload``, partitioned by the date ``day``.  Lines that name no user are deleted if they are
    older than ``inactive_since``, and lines without a day stay.  Days that lose no line are not touched.

    ``work`` is a folder for this erasure alone.  The lines to keep are first written there; only then are days of the table overwritten,
    and Spark deletes their old files.  If the job fails, run it again with the same ``work``: it goes on from those lines, so none is
    lost.  Once it has finished, running it again changes nothing and returns the same report.  Nothing else may write to the
    days before ``inactive_since`` meanwhile.  Remove ``work`` when the job is done.
    """
    if partition_columns(spark, table) != [day]:
        raise ValueError(f"{table} is not partitioned by {day} alone")
    fs, done = hadoop_path(spark, f"{work}/done")
    plan = f"{work}/plan"
    if not fs.exists(hadoop_path(spark, plan)[1]):
        unfinished = f"{work}/unfinished-{uuid.uuid4().hex}"
        with new_output(spark, plan, unfinished):
            _write_plan(spark, table, inactive_since, unfinished, day)
    report = spark.read.parquet(f"{plan}/report")
    if fs.exists(done):
        return report
    changed = {r[day]: r.kept for r in report.where("deleted > 0").collect()}  # a row for each day at most
    if shorter := [d for d, n in changed.items() if n]:
        # Overwriting only the days that have new rows is a setting of the session, so it gets one of its own.
        writer = spark.newSession()
        writer.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        _kept_lines(writer, table, plan).where(F.col(day).isin(shorter)).write.insertInto(table, overwrite=True)
    if empty := sorted(d for d, n in changed.items() if not n):
        days = ", ".join(f"PARTITION ({_spec({day: d})})" for d in empty)
        spark.sql(f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {days}", args={"name": table})
    spark.catalog.refreshTable(table)
    fs.mkdirs(done)
    return report


def _kept_lines(spark: SparkSession, table: str, folder: str) -> DataFrame:
    return spark.read.schema(spark.table(table).schema).parquet(f"{folder}/kept").select(*table_columns(spark, table))


def _write_plan(spark: SparkSession, table: str, inactive_since: dt.date, folder: str, day: str) -> None:
    """Write to ``folder`` the lines before ``inactive_since`` that stay (``kept``), and the number of lines by day (``report``)."""
    lines, old = spark.table(table), F.col(day) < F.lit(inactive_since)
    with_user = with_parsed_payload(lines.select(F.struct("*").alias("_line"), "payload", F.col(day).alias("_day")))
    recent = with_user.where(F.col("_day") >= F.lit(inactive_since)).select("user").distinct()
    stay = with_user.where(F.col("_day") < F.lit(inactive_since)).join(recent, "user", "left_semi").select("_line.*")
    stay.hint("rebalance", day).write.partitionBy(day).parquet(f"{folder}/kept")

    stayed = _kept_lines(spark, table, folder).groupBy(day).agg(F.count(F.lit(1)).alias("stayed"))
    counts = lines.groupBy(day).agg(F.count(F.lit(1)).alias("lines")).join(stayed, day, "left")
    kept = F.when(old, F.coalesce("stayed", F.lit(0))).otherwise(F.col("lines")).cast("bigint")
    counts.select(day, (F.col("lines") - kept).alias("deleted"), kept.alias("kept")).coalesce(1).write.parquet(f"{folder}/report")
