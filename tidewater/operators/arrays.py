"""Element frequencies of arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_spaces


def element_frequency(df: DataFrame, array_col: str, element: str = "element", count: str = "count") -> DataFrame:
    """Count each trimmed element over all arrays; repeats within one array count.

    ``count`` counts non-NULL occurrences, so NULL elements form one group with
    count 0.  NULL and empty arrays have no elements.  The aggregation is partial on the map side:
    a hot element ships one partial count per task.
    """
    exploded = df.select(F.posexplode_outer(array_col).alias("_pos", "_e")).where("_pos IS NOT NULL")
    return exploded.groupBy(trim_spaces("_e").alias(element)).agg(F.count(F.col("_e")).alias(count))
