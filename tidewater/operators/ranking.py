"""Rank-based selections: n-th by key, n-th highest distinct total, top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nth_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows whose ``rank()`` by ``key`` ascending equals ``n``.

    The filter on the rank lets Spark insert a partial ``WindowGroupLimit`` in
    every task, so at most ``n`` rows per task reach the single ordering
    partition.
    """
    w = Window.orderBy(F.col(key).asc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == n).drop("_rank")


def nth_highest(df: DataFrame, value: str, n: int) -> DataFrame:
    """Every row whose ``value`` equals the n-th largest *distinct* value (ties all kept).

    NULL values are not ranked.  ``dense_rank`` leaves a second value even when
    several rows tie for the first.
    """
    w = Window.orderBy(F.col(value).desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn("_rank", F.dense_rank().over(w))
    return ranked.where(F.col("_rank") == n).drop("_rank")


def top_dense(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose dense rank by ``value`` descending within each partition is at most ``k``.

    NULL values are not ranked.  Ties share a rank.  The rank filter becomes a
    partial ``WindowGroupLimit`` before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_col, F.dense_rank().over(w))
    return ranked.where(F.col(rank_col) <= k)


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``rank()`` by ``value`` descending is at most ``k``; ties at the cut all stay."""
    w = Window.orderBy(F.col(value).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")
