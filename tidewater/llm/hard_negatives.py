"""Hard negatives for training an embedding model, found exactly.

An anchor's *positives* are the vectors of its own label that score highest with it.  The *hard
negatives* of a positive have another label and score almost as high.  Scores are inner products of whole-number
vectors, so they are exact and equal on every machine.

Anchors meet all vectors block by block.  The anchors of a block hang together in a minimum
spanning tree.  By the Cauchy-Schwarz inequality, a vector's score at an anchor lies within
edge length times vector norm of its score at the anchor's parent, so each score bounds those further down the tree.
Only vectors whose bounds overlap the range of scores that is looked for are scored again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Anchors in a block and vectors in a chunk: bounds of a pair of both take 32 MB.
BLOCK, CHUNK = 512, 4096

# Bounds are this much wider than computed, which is far more than rounding can amount to.
_SLACK = 1 + 1e-9

_PACK = "part int, width int, ids binary, labels binary, vectors binary, parents binary, edges binary"


def _matrix(lists: pa.ListArray, scale: float) -> np.ndarray:
    """Vectors as rows, multiplied and rounded down; short ones end with zeros, and a NULL component is not a number."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(scale * values)
    return matrix


def _spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order in which points join a minimum spanning tree, and the place in that order of each one's parent."""
    n = len(points)
    squares = (points * points).sum(1)
    nearest, parents, place = np.full(n, np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
    left, order, last = np.arange(1, n), [0], 0
    while len(left):
        distances = squares[left] + squares[last] - 2 * (points[left] @ points[last])
        closer = left[distances < nearest[left]]
        nearest[closer], parents[closer] = distances[distances < nearest[left]], place[last]
        at = int(np.argmin(nearest[left]))
        last, left = int(left[at]), np.delete(left, at)
        place[last] = len(order)
        order.append(last)
    return np.array(order), parents[order]


def _pack(scale: float, tree: bool) -> Callable[[pa.Table], pa.Table]:
    """Turn the vectors of a group into one row of byte strings, with their spanning tree if they are anchors."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = _matrix(table["vector"].chunk(0), scale)
        ids, labels = (table[c].to_numpy().astype(np.int64) for c in ("vec_id", "label"))
        parents, edges = np.zeros(0, np.int64), np.zeros(0)
        if tree:
            order, parents = _spanning_tree(vectors)
            ids, labels, vectors = ids[order], labels[order], vectors[order]
            edges = np.linalg.norm(vectors - vectors[parents], axis=1) * _SLACK
        columns = [[table["part"][0].as_py()], [vectors.shape[1]], *[[a.tobytes()] for a in (ids, labels, vectors, parents, edges)]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), *[pa.binary()] * 5])],
                        names=["part", "width", "ids", "labels", "vectors", "parents", "edges"])

    return run


class _Scores:
    """Scores of a chunk's vectors at the anchors of a block: exact where asked for, bounded elsewhere."""

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray) -> None:
        width = max(vectors.shape[1], anchors.shape[1])
        self.vectors, self.anchors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, anchors))
        self.norms, self.parents, self.edges = np.linalg.norm(vectors, axis=1), parents, edges
        self.centre, self.reach = (np.zeros((len(anchors), len(vectors))) for _ in range(2))

    def bounds(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible scores at anchor ``i``; call it for one anchor after the other."""
        if i == 0:
            self.centre[0] = self.vectors @ self.anchors[0]
        else:
            up = self.parents[i]
            self.centre[i], self.reach[i] = self.centre[up], self.reach[up] + self.edges[i] * self.norms
        return self.centre[i] - self.reach[i], self.centre[i] + self.reach[i]

    def exact(self, i: int, where: np.ndarray) -> np.ndarray:
        """Scores of the vectors ``where`` at anchor ``i``; anchors below it are bounded by them."""
        scores = self.vectors[where] @ self.anchors[i]
        self.centre[i, where], self.reach[i, where] = scores, 0
        return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(row[f"{side}_{c}"], np.int64) for c in ("ids", "labels"))
    return ids, labels, np.frombuffer(row[f"{side}_vectors"], np.float64).reshape(len(ids), -1)


def _pairs(search: Callable, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``search(scores, i, anchor id and label, ids, labels, positives)`` for each anchor of every pair of block and chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                anchor_ids, anchor_labels, anchors = _unpacked(row, "a")
                ids, labels, vectors = _unpacked(row, "v")
                scores = _Scores(vectors, anchors, np.frombuffer(row["a_parents"], np.int64), np.frombuffer(row["a_edges"], np.float64))
                positives: dict[int, list] = {}
                for p in row["positives"] or []:
                    positives.setdefault(p["anchor_id"], []).append(p)
                found = []
                for i, (anchor, label) in enumerate(zip(anchor_ids.tolist(), anchor_labels.tolist())):
                    found += search(scores, i, anchor, label, ids, labels, positives.get(anchor, []))
                columns = list(zip(*found)) or [[] for _ in names]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def _near_same(k: int) -> Callable:
    """The ``k`` best other vectors of the anchor's label: only those are scored that can reach the ``k``-th lower bound."""

    def search(scores, i, anchor, label, ids, labels, _):
        low, high = scores.bounds(i)
        wanted = (labels == label) & (ids != anchor)
        least = np.partition(low[wanted], -k)[-k] if wanted.sum() > k else -np.inf
        where = np.flatnonzero(wanted & (high >= least))
        exact = scores.exact(i, where)
        return [(anchor, int(ids[where[b]]), int(exact[b])) for b in _best(exact, ids[where], k)]

    return search


def _near_other(k: int, least: int, most: int) -> Callable:
    """For each positive the ``k`` best vectors of other labels within its range of scores."""

    def search(scores, i, anchor, label, ids, labels, positives):
        low, high = scores.bounds(i)
        ranges = [(p["positive_id"], p["score"]) for p in positives if least * p["score"] <= most * p["score"]]
        if not ranges:
            return []
        bottom, top = least * min(s for _, s in ranges), most * max(s for _, s in ranges)
        where = np.flatnonzero((labels != label) & (100 * high >= bottom) & (100 * low <= top))
        exact, found = scores.exact(i, where), []
        for positive, score in ranges:
            inside = np.flatnonzero((100 * exact >= least * score) & (100 * exact <= most * score))
            found += [(anchor, positive, score, int(ids[where[inside[b]]]), int(exact[inside[b]])) for b in _best(exact[inside], ids[where[inside]], k)]
        return found

    return search


def _ranked(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: float = 256.0
) -> DataFrame:
    """Hard negatives of the ``positives`` best positives of every anchor.

    ``vectors`` has ``vec_id``, ``label`` (both whole numbers) and ``vector``, an array of numbers; other columns are not read.
    Components are multiplied by ``scale`` and rounded down.  A negative's score is between ``least`` and ``most`` hundredths
    of the positive's; the ``negatives`` highest are returned.  Equal scores are in the order of ``vec_id``.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no part.
    Of rows that share an id, one counts: the first by label and vector.  Components that one of two vectors lacks
    count as 0.  Scores are exact up to 2^53.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    component = F.col("vector").cast("array<double>")
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), component.alias("vector"), is_anchor.alias("anchor")).alias("r"))
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("r.label").isNotNull() & F.col("r.vector").isNotNull() & finite)
    rows = usable.groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*").checkpoint()
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    n_chunks, n_blocks = (max(1, math.ceil(n / size)) for n, size in ((counts.rows, CHUNK), (counts.anchors, BLOCK)))

    def packed(part: DataFrame, n: int, side: str) -> DataFrame:
        dealt = part.select(F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("part"), "vec_id", "label", "vector")
        packs = dealt.groupBy("part").applyInArrow(_pack(scale, side == "a"), _PACK).checkpoint()
        return packs.select([F.col(c).alias(f"{side}_{c}") for c in packs.columns])

    chunks, blocks = packed(rows, n_chunks, "v"), packed(rows.where("anchor"), n_blocks, "a")

    def pairs(blocks: DataFrame) -> DataFrame:
        """Every block of anchors with each chunk of vectors."""
        return blocks.withColumn("v_part", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))).join(chunks, "v_part")

    nothing = F.lit(None).cast("array<struct<anchor_id: bigint, positive_id: bigint, score: bigint>>")
    near = pairs(blocks.withColumn("positives", nothing)).mapInArrow(
        _pairs(_near_same(positives), ["anchor_id", "positive_id", "score"]), "anchor_id bigint, positive_id bigint, score bigint"
    )
    chosen = _ranked(near, ["anchor_id"], "score", "positive_id", positives).drop("rank").checkpoint()
    by_block = chosen.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(n_blocks)).cast("int").alias("a_part")).agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "score")).alias("positives")
    )
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    hard = pairs(blocks.join(by_block, "a_part")).mapInArrow(
        _pairs(_near_other(negatives, least, most), names), ", ".join(f"{n} bigint" for n in names)
    )
    return _ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
