"""Previous-period comparisons over grouped totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_period(
    totals_df: DataFrame,
    keys: Sequence[str],
    period: str,
    *,
    prev_period: str = "prev_period",
    fill_first: bool = False,
    total: str | None = None,
    prev_total: str = "prev_total",
) -> DataFrame:
    """Add the previous *observed* period of the same entity (not ``period - 1``).

    ``totals_df`` holds one row per entity and period, so each window partition
    has at most one row per period and stays small however large the raw facts
    are.  The first period gets NULL, or itself with ``fill_first``.  With
    ``total`` given, the previous period's total is added as ``prev_total``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(period).asc())
    prev = F.lag(period).over(w)
    out = totals_df.withColumn(prev_period, F.coalesce(prev, F.col(period)) if fill_first else prev)
    if total is not None:
        out = out.withColumn(prev_total, F.lag(total).over(w))
    return out
