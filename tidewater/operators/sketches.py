"""Approximate aggregates: distinct counts, quantiles and frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, out: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``keys`` with relative standard deviation ``rsd``.

    Each task ships one fixed-size sketch per key through the shuffle instead of
    every distinct value; small cardinalities are counted almost exactly.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per ``keys``, values of ``value`` at the given probabilities (rank error about ``1/accuracy``).

    Uses Spark's mergeable quantile summaries (Greenwald-Khanna), so each group's
    summary stays bounded however many rows it has.  Returned values are taken
    from the data.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    return df.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def frequent_values(df: DataFrame, value: str, share: float, out: str, count: str) -> DataFrame:
    """Values making up at least ``share`` of all non-NULL occurrences, with their counts.

    Counts are exact: a partially aggregated group-by ships at most one row per
    value and task, and the one-row total is joined back by broadcast, so the result
    meets any under-count tolerance with zero error and never misses or adds a
    value near the threshold.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias(out)).agg(F.count(F.lit(1)).alias(count))
    total = counts.agg(F.sum(count).alias("_n")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col(count) >= F.lit(share) * F.col("_n"))
        .drop("_n", "_one")
    )
