"""Rolling means over an ordered sequence per key, without one task per key.

``Window.partitionBy(key).orderBy(...).rowsBetween(-k, 0)`` sends every row of a
key to one task, so a key holding a third of the rows is a third of the job in
one task.  Here the rows are range-partitioned on ``(key, order...)`` instead,
so a hot key spans many partitions of balanced size:

1. Lay the rows out in sorted ranges and checkpoint that layout, so every later
   step sees the same partitions and positions (also after a lost executor).
2. Count rows per (key, partition) - one small row each - and sum the counts of
   earlier partitions per key: every row gets its sequence number within its key.
3. The first ``k`` rows of a (key, partition) group need the key's ``k`` rows
   just before it, which sit at the end of earlier partitions.  Those "halo" rows
   are found with an equi-join on (key, sequence number) between the wanted
   numbers (``k`` per group) and the candidate tails (the last ``k`` rows of each
   group), so no pairs are formed beyond the ``k`` needed.
4. The window then runs per (key, partition) group over its own rows plus its
   halo, and the halo rows are dropped again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .parallelism import source_splits

_LOW_BITS = (1 << 33) - 1


def rolling_mean(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    preceding: int,
    out: str = "rolling_mean",
    position: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1, 2, ... within ``key`` in ``order`` order) and ``out``, the mean of
    ``value`` over the row and the ``preceding`` rows before it in the same key.

    NULL values are ignored; the mean is NULL when all are NULL.  ``order`` must
    make rows unique within a key for a repeatable result.  Rows with a NULL key
    are left out.  Without ``partitions`` the range count is the larger of the
    input's split count and the cluster's core count; give it if ``df`` is itself the result
    of a shuffle, which Spark would run an extra time to count its splits.
    """
    if preceding < 0:
        raise ValueError("preceding must not be negative")
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or source_splits(df)
    sort_cols = [F.col(key).asc(), *[F.col(c).asc() for c in order]]
    cols = df.columns
    laid = (
        df.where(F.col(key).isNotNull())
        .repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    groups = laid.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos"))
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per (key, partition), used three times below: checkpoint it so
    # the laid-out data is not scanned again for each use.
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).checkpoint(eager=True)
    rows = laid.join(groups, [key, "_pid"], "inner").withColumn(
        "_seq", F.col("_before") + F.col("_pos") - F.col("_first_pos") + 1
    )
    own = rows.select(*cols, "_pid", "_seq", F.lit(False).alias("_halo"))
    if preceding > 0:
        tails = rows.where(F.col("_seq") > F.col("_before") + F.col("_n") - preceding).select(
            *cols, F.col("_seq").alias("_want")
        )
        wanted = groups.where(F.col("_before") > 0).select(
            key,
            F.col("_pid"),
            F.explode(
                F.sequence(F.greatest(F.col("_before") - preceding + 1, F.lit(1)), F.col("_before"))
            ).alias("_want"),
        )
        halo = wanted.join(tails, [key, "_want"], "inner").select(
            *cols, "_pid", F.col("_want").alias("_seq"), F.lit(True).alias("_halo")
        )
        own = own.unionByName(halo)
    w = Window.partitionBy(key, "_pid").orderBy("_seq").rowsBetween(-preceding, 0)
    result = own.withColumn(out, F.avg(value).over(w))
    return result.where(~F.col("_halo")).select(*cols, F.col("_seq").alias(position), out)
