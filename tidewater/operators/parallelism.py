"""Keep CPU-heavy per-row work spread over every core."""

from __future__ import annotations

from pyspark.sql import DataFrame


def at_least_default_parallelism(df: DataFrame, floor: int | None = None) -> DataFrame:
    """``df`` dealt round-robin over ``floor`` partitions (default: the cluster's core count)
    when its plan has fewer; unchanged otherwise.

    A small table stored as one large row group is scanned by one task, which then
    does all per-row parsing alone.  Large inputs already have many splits and
    pass through without a shuffle.
    """
    floor = floor or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < floor:
        return df.repartition(floor)
    return df


def tasks_for_rows(table: DataFrame, rows_per_task: int) -> int:
    """How many partitions suit rows made from ``table``: one per core at least, and more as the table
    grows, so that each task gets what about ``rows_per_task`` of its rows make.  Counts the table."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows_per_task))


def source_splits(source: DataFrame) -> int:
    """How many ranges suit rows that come from the stored table ``source``: as many as its scan has splits,
    and at least one per core.  Pass the plain table: for a plan with a shuffle, Spark would run that to tell."""
    return max(source.sparkSession.sparkContext.defaultParallelism, source.rdd.getNumPartitions())
