"""Numbered pivots, column renaming and per-group value lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_label(i: int, width: int = 0) -> str:
    """Label of position ``i``: ``"7"``, or zero-padded such as ``"07"`` when ``width`` is 2."""
    return str(i).zfill(width) if width else str(i)


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position: str = "pos",
) -> DataFrame:
    """Number rows 1, 2, ... within each ``keys`` group in ``order_by`` order; keep positions up to ``n``.

    The ``<= n`` filter turns into a partial ``WindowGroupLimit`` that runs before
    the shuffle, so a hot group contributes at most ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def pivot_positions(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    values: Sequence[str],
    n: int,
    name: Callable[[int, str], str],
    agg: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Spread ``values`` over positions 1..n: one row per key, one column per (value, position).

    The positions are known up front, so this is a single aggregation with one
    conditional aggregate per output column (no value-discovery job, partial
    aggregation on the map side).  Missing positions are NULL; positions above
    ``n`` are ignored; several rows at one position resolve through ``agg``.
    """
    cols = [
        agg(F.when(F.col(position) == i, F.col(v))).alias(name(i, v))
        for v in values
        for i in range(1, n + 1)
    ]
    return df.groupBy(*keys).agg(*cols)


def _apply_names(df: DataFrame, new_names: list[str]) -> DataFrame:
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        if new in seen:
            raise ValueError(f"column name collision: {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*new_names)


def affix_columns(df: DataFrame, prefix: str = "", suffix: str = "", keep: Sequence[str] = ()) -> DataFrame:
    """Prepend ``prefix`` and append ``suffix`` literally to every column name not in ``keep``.

    A resulting name collision raises ``ValueError``.  Only names change, so this
    is a free projection in the plan.
    """
    names = [c if c in keep else f"{prefix}{c}{suffix}" for c in df.columns]
    return _apply_names(df, names)


def reverse_token_name(name: str, prefix: str) -> str:
    """``1_amt`` with prefix ``col`` becomes ``colamt1``: split on ``_``, reverse, join, prefix."""
    return prefix + "".join(reversed(name.split("_")))


def reverse_token_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column not in ``keep`` with :func:`reverse_token_name`; collisions raise."""
    names = [c if c in keep else reverse_token_name(c, prefix) for c in df.columns]
    return _apply_names(df, names)


def column_values(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "values") -> DataFrame:
    """Per ``by`` group, the sorted list of ``col`` values cast to strings (NULLs dropped, repeats kept).

    Meant for bounded lists such as dimension members or labels: each group's
    list is one output value and is assembled in one task.
    """
    lst = F.sort_array(F.collect_list(F.col(col).cast("string"))).alias(out)
    return df.groupBy(*by).agg(lst) if by else df.agg(lst)
