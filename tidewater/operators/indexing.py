"""Consecutive row index without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .parallelism import source_splits

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, order_by: str, idx: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add ``idx`` = 0, 1, 2, ... in ascending ``order_by`` order, without gaps.

    A global ``row_number()`` would move every row into one task.  Instead the
    rows are range-partitioned on ``order_by`` and sorted inside each partition;
    that layout is checkpointed to the shared checkpoint folder so that both
    passes below see the same partition boundaries (and a lost executor cannot
    change them).  Per-partition row counts (one row per partition, a proven
    bound) give each partition's starting offset, which is broadcast back and
    added to the position inside the partition.  ``order_by`` should be unique
    for a repeatable index.

    Without ``partitions`` the range count is the larger of the input's own split
    count and the cluster's core count, so each range stays about the size of an
    input split however large the table is, and small inputs are not cut into
    hundreds of tiny tasks.  Give ``partitions`` if ``df`` is itself the result of a shuffle, which
    Spark would run an extra time to count its splits (see :func:`~tidewater.operators.parallelism.source_splits`).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or source_splits(df)
    laid_out = (
        df.repartitionByRange(n, F.col(order_by).asc())
        .sortWithinPartitions(F.col(order_by).asc())
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    sizes = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    cols = [c for c in df.columns]
    return (
        laid_out.join(F.broadcast(offsets), "_pid")
        .select((F.col("_off") + F.col("_local")).alias(idx), *cols)
    )
