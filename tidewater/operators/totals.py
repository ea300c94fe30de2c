"""Grouped totals of a measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    total: str = "total",
    count: str | None = None,
) -> DataFrame:
    """Sum ``measure`` per ``keys``: NULLs ignored, NULL when every value is NULL.

    NULL keys form their own group.  With ``count`` set, the number of rows per
    group is added too.  Spark aggregates partially on the map side, so a hot key
    sends one partial row per task through the shuffle, not all of its rows.
    """
    aggs = [F.sum(measure).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)
