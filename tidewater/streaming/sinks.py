"""An idempotent sink for aggregations in update mode.

Each micro-batch's changed rows are written to ``<path>/batch_id=<n>``, replacing
that folder, so a batch replayed after a failure writes the same files again.
The current result is, per key, the row of the highest batch that changed it.

Every ``compact_every`` batches the current result is written as a snapshot to
``<path>/_snapshots/upto=<n>``; a reader then needs the newest complete snapshot
and only the batches after it, so reading stays proportional to the state, not
to the stream's whole history.  Old batch folders are left for a retention job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UpdateLog:
    """Folder of per-batch changes of a keyed streaming aggregation."""

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch's changed rows to its own folder (replaced when the batch is replayed).

        The rows come from as many state partitions as the stream has; the
        ``rebalance`` hint lets adaptive execution merge them into files of the
        advisory size instead of one small file per state partition.
        """
        batch.hint("rebalance").write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def _fs(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _exists(self, spark: SparkSession, path: str) -> bool:
        fs, hpath = self._fs(spark, path)
        return fs.exists(hpath)

    def _latest_snapshot(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Newest complete snapshot, or the newest taken before batch ``before``."""
        folder = f"{self.path}/_snapshots"
        if not self._exists(spark, folder):
            return None
        fs, hpath = self._fs(spark, folder)
        done = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("upto=") and self._exists(spark, f"{folder}/{name}/_SUCCESS"):
                n = int(name[len("upto="):])
                if before is None or n < before:
                    done.append(n)
        return max(done) if done else None

    def _changes(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        with_batch = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        if not self._exists(spark, self.path):
            return spark.createDataFrame([], with_batch)
        changes = spark.read.schema(with_batch).parquet(self.path)
        upto = self._latest_snapshot(spark, before)
        if upto is None:
            return changes
        snapshot = spark.read.schema(self.schema).parquet(f"{self.path}/_snapshots/upto={upto}")
        return snapshot.withColumn("batch_id", F.lit(upto).cast("bigint")).unionByName(
            changes.where(F.col("batch_id") > upto)
        )

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The latest row per key over all batches written so far (or up to batch ``upto``,
        then built only from snapshots taken before it)."""
        changes = self._changes(spark, before=upto)
        if upto is not None:
            changes = changes.where(F.col("batch_id") <= upto)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the result as of batch ``upto`` as a snapshot (rewritten if the batch is replayed)."""
        self.current(spark, upto).write.mode("overwrite").parquet(f"{self.path}/_snapshots/upto={upto}")
