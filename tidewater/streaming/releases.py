"""Release deliveries for loading once the file that they depend on has arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import base_name
from .jobs import _NTZ_EPOCH, _run, _start

_RELEASES = "path string, registry_path string, ready_at timestamp_ntz"


def _timed(files: DataFrame, prefix: str, wanted: Column, day: str, lateness: str) -> DataFrame:
    """The wanted files with the day in their path, and a watermark on the time of their last change."""
    time = F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_NTZ_EPOCH}, modified_at)"))
    columns = {"path": F.col("path"), "modified": F.col("modified_at"), "day": F.regexp_extract("path", day, 1), "time": time}
    return files.where(wanted).select(*[c.alias(f"{prefix}_{name}") for name, c in columns.items()]).withWatermark(f"{prefix}_time", lateness)


def release_deliveries(
    landed: DataFrame,
    registries: DataFrame,
    target: str,
    checkpoint: str,
    max_gap: str = "48 hours",
    lateness: str = "1 hour",
    state_partitions: int | None = None,
) -> DataFrame:
    """Match score deliveries with the player registry of the same day: ``(path, registry_path, ready_at)``.

    Both inputs are streams of file listings (``path``, ``size``, ``modified_at``), each in the order of ``modified_at`` but for ``lateness``.
    Score files lie in ``inbound/scores/<date>/``, registry files in ``registry/<date>/``.  They belong together if the dates are equal and the
    files changed at most ``max_gap`` apart, whichever came first; the delivery is ready once both are there.
    Empty and hidden score files are left out.

    Matches are appended to ``<target>/released`` as they are found.  A score file whose registry has not come when the
    watermark has passed ``max_gap`` goes there with NULLs, and both sides are then forgotten, so state holds a few days of file names.
    Returns all releases so far, and with NULLs also the score files that still wait.  A restart goes on from the checkpoint.
    """
    spark = landed.sparkSession
    hidden = base_name("path").rlike("^[._]")
    score = F.col("path").rlike(r"^inbound/scores/\d{4}-\d\d-\d\d/") & F.col("path").endswith(".csv") & (F.col("size") > 0) & ~hidden
    scores = _timed(landed, "s", score, "^inbound/scores/([^/]*)/", lateness)
    known = _timed(registries, "r", F.col("path").rlike(r"^registry/\d{4}-\d\d-\d\d/"), "^registry/([^/]*)/", lateness)
    together = f"s_day = r_day AND r_time >= s_time - INTERVAL {max_gap} AND r_time <= s_time + INTERVAL {max_gap}"
    ready = F.when(F.col("r_path").isNotNull(), F.greatest("s_modified", "r_modified"))
    matched = scores.join(known, F.expr(together), "left_outer").select(F.col("s_path").alias("path"), F.col("r_path").alias("registry_path"), ready.alias("ready_at"))

    def append(rows: DataFrame, name: str):
        writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}")
        return _start(writer.option("path", f"{target}/{name}").trigger(availableNow=True), spark, state_partitions)

    for query in [append(matched, "released"), append(scores.select(F.col("s_path").alias("path")), "seen")]:
        _run(query)
    released = spark.read.schema(_RELEASES).parquet(f"{target}/released")
    waiting = spark.read.schema("path string").parquet(f"{target}/seen").join(released, "path", "left_anti")
    return released.unionByName(waiting, allowMissingColumns=True)
