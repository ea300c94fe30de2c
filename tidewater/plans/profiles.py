"""Column profiles: what a table's columns hold, as a check of newly loaded data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_named


def _as_text(value: Column, kind: T.DataType) -> Column:
    """A value as text; timestamps always with microseconds (cast to text, they lose trailing zeros)."""
    text = value.cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.concat(text.substr(1, 10), F.lit("T"), text.substr(12, 8), F.lit("."), F.rpad(text.substr(21, 6), 6, "0"))
    return text


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: ``(table_name, column_name, rows, nulls, distinct_values, min_value, max_value)``.

    Distinct values are counted exactly.  The smallest and largest value are found by value, and for text by
    code point, then written as text.  Columns must be of types that can be ordered.  Spark computes all
    columns in one scan, and counts distinct values in two steps, so no column passes through one task.
    """
    measures = []
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        measures += [
            F.count(column).alias(f"filled_{i}"),
            F.count_distinct(column).alias(f"distinct_{i}"),
            F.min(column).alias(f"min_{i}"),
            F.max(column).alias(f"max_{i}"),
        ]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *measures)
    profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.col("rows"),
            (F.col("rows") - F.col(f"filled_{i}")).alias("nulls"),
            F.col(f"distinct_{i}").alias("distinct_values"),
            _as_text(F.col(f"min_{i}"), field.dataType).alias("min_value"),
            _as_text(F.col(f"max_{i}"), field.dataType).alias("max_value"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return totals.select(F.inline(F.array(*profiles)))


def table_column_profile(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("players", "innings", "ip_logs")
) -> DataFrame:
    """:func:`profile_columns` of several tables under ``data_dir``."""
    return reduce(DataFrame.unionByName, [profile_columns(read_named(spark, data_dir, t), t) for t in tables])


def _profile_sql(table: str, column: str, text: str = "CAST({} AS VARCHAR)") -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({column}) AS nulls, "
        f"COUNT(DISTINCT {column}) AS distinct_values, {text.format(f'MIN({column})')} AS min_value, "
        f"{text.format(f'MAX({column})')} AS max_value FROM {table}"
    )


_MICROSECONDS = "strftime({}, '%Y-%m-%dT%H:%M:%S.%f')"

TABLE_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    [_profile_sql("players", c) for c in ("player_id", "name", "team", "debut_season")]
    + [_profile_sql("players", "updated_at", _MICROSECONDS)]
    + [_profile_sql("innings", c) for c in ("score_id", "player_id", "season", "match_date", "format_type", "runs")]
    + [_profile_sql("innings", "loaded_at", _MICROSECONDS)]
    + [_profile_sql("ip_logs", c) for c in ("log_id", "collector", "payload")]
    + [_profile_sql("ip_logs", "received_at", _MICROSECONDS)]
)
