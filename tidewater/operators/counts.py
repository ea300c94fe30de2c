"""Row filters and counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep rows meeting every condition (SQL text or Column); chained conditions mean AND.

    A comparison with NULL is not true, so such rows drop out.  Filters on scan
    columns reach the Parquet reader as pushed filters.
    """
    out = df
    for cond in conditions:
        out = out.where(cond)
    return out


def record_count(df: DataFrame, *conditions: Column | str, name: str = "rows") -> DataFrame:
    """One-row DataFrame with the number of rows meeting ``conditions`` (all rows when none)."""
    return filter_rows(df, *conditions).agg(F.count(F.lit(1)).alias(name))


def counts_with_condition(df: DataFrame, condition: Column, matching: str = "matching", total: str = "total") -> DataFrame:
    """One row: rows meeting ``condition`` (NULL counts as not met) and all rows, in a single scan."""
    return df.agg(
        F.count(F.when(condition, F.lit(1))).alias(matching),
        F.count(F.lit(1)).alias(total),
    )


def table_row_counts(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "rows") -> DataFrame:
    """One row per named DataFrame with its row count (``UNION ALL`` of global counts)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
