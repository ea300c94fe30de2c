"""Choose how a small table meets a large job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` (short) rows, else as it is, for a shuffled join.

    Counting runs ``df``, so pass one that is cheap to read, such as a checkpoint.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def one_task_per_row(files: DataFrame, max_tasks: int = 100_000) -> DataFrame:
    """Deal a small table, each row of which stands for a large file, evenly over as many tasks as it has rows.

    The rows are so short that Spark would otherwise merge them into one task.  Beyond
    ``max_tasks`` rows, tasks get several.
    """
    return files.coalesce(1).repartition(min(max(files.count(), 1), max_tasks))
