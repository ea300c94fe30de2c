"""What changed between two exports of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Parts into which keys are hashed; parts that are equal in both exports are not compared row by row.
BUCKETS = 65_536


def _differing_buckets(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Buckets whose rows differ, by their number and the sum and exclusive-or of their rows' hashes.

    These are summed where the rows are read, so a bucket costs one short row per task and no row of the table moves.
    """
    # A NULL alone would leave the hash as it is.
    hashes = [F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(c), F.isnull(c))]) for seed in (1, 2)]

    def digests(side: DataFrame) -> DataFrame:
        rows = side.select("_bucket", hashes[0].alias("a"), hashes[1].alias("b"))
        total = F.sum(F.col("a").cast("decimal(20)"))
        return rows.groupBy("_bucket").agg(F.struct(F.count(F.lit(1)), total, F.bit_xor("b")).alias("digest"))

    both = digests(old).join(digests(new).withColumnRenamed("digest", "other"), "_bucket", "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("_bucket")


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that are only in one of two exports, or differ: ``(<key>, change, changed_columns)``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the columns that differ, in code-point order.
    NULL equals NULL and nothing else.  Repeated rows count once; of different rows with one key, the smallest
    counts.  A column that one export lacks is NULL there.

    Rows are first compared in buckets, and only those in differing buckets are matched by key: the less has
    changed, the less is shuffled.
    """
    checkpoint_dir(old.sparkSession)
    columns = sorted({*old.columns, *new.columns} - {key})
    types = {f.name: f.dataType for side in (old, new) for f in side.schema.fields}
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("_bucket")
    sides = [
        side.select(key, bucket, *[F.col(c) if c in side.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])
        for side in (old, new)
    ]
    # At most one row per bucket.
    differing = F.broadcast(_differing_buckets(*sides, [key, *columns]).checkpoint())
    rows = [side.join(differing, "_bucket", "left_semi").select(key, F.struct(*columns).alias("row"), F.lit(i).alias("side")) for i, side in enumerate(sides)]
    row = lambda side: F.min(F.when(F.col("side") == side, F.col("row")))
    matched = rows[0].unionByName(rows[1]).groupBy(key).agg(row(0).alias("_old"), row(1).alias("_new"))
    names = [F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in columns]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    changed = F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))
    found = matched.select(key, change.alias("change"), changed.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def compare_exports(spark: SparkSession, old_path: str, new_path: str, key: str) -> DataFrame:
    """:func:`diff_snapshots` of two Parquet exports."""
    return diff_snapshots(spark.read.parquet(old_path), spark.read.parquet(new_path), key)
