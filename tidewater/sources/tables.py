"""Parquet and catalog table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet as stored: names and types come from the file footers."""
    return spark.read.parquet(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its (optionally qualified) name; a missing table raises."""
    return spark.table(name)


def run_sql(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name, then run ``query``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
