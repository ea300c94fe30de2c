"""Connected components of an undirected graph held as an edge DataFrame.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in O(log^2 n) rounds,
unlike plain label propagation whose round count grows with the graph's
diameter.  Every round is a few joins and aggregations; the edge set is
checkpointed after each round so lineage stays short and a lost executor only
recomputes one round.  No step lists all pairs inside a group: edges only ever
point from a node to the smallest node it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    moved = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points to exactly one root and no root points anywhere.

    One aggregation answers both: per node, the smallest and largest node it
    points to, and whether it is pointed to at all.
    """
    out = edges.select(F.col("a").alias("n"), F.col("b").alias("to"), F.lit(0).alias("_in"))
    into = edges.select(F.col("b").alias("n"), F.lit(None).cast(edges.schema["b"].dataType).alias("to"), F.lit(1).alias("_in"))
    per_node = out.unionByName(into).groupBy("n").agg(
        F.min("to").alias("lo"), F.max("to").alias("hi"), F.max("_in").alias("pointed_to")
    )
    bad = per_node.where(
        (F.col("lo").isNotNull() & (F.col("lo") != F.col("hi"))) | (F.col("lo").isNotNull() & (F.col("pointed_to") == 1))
    )
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map every node that has an edge to the smallest node id of its component.

    ``edges`` holds undirected edges between ``src`` and ``dst`` (integer ids,
    NULLs ignored).  Returns ``(node, component)`` for every node that appears in
    some edge, self-loops included.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    clean = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    nodes = clean.select(F.col(src).alias("node")).unionByName(clean.select(F.col(dst).alias("node"))).distinct()
    # Every round ends with a checkpoint, so the starting edges need none of their own.
    e = (
        clean.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    e = _small_star(_large_star(e)).checkpoint(eager=True)
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    return nodes.join(e.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce(F.col("b"), F.col("node")).alias("component")
    )
