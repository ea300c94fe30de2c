"""The trie of conversation prefixes: how much of a log of conversations is shared, and where.

A node stands for a sequence of turns with which at least one conversation begins, and the root for the empty one.
A prefix is known by a hash that rolls over the turns, so nodes come from one aggregation and no prefix is ever
written out.

Totals over subtrees come from time-forward processing.  Nodes are sorted by reverse level, so that children come before their
parents, and each node sends its totals to its parent through a priority queue that spills to disk.
The trie is cut below the nodes that very many conversations share.  Every subtree under the cut is a shard of
bounded size, handled alone; then the few nodes above the cut are handled in the same way, starting from what the
shards' roots sent up.  Most nodes belong to a single conversation.  Below such a node the trie is
a plain path, whose totals are known without any of this.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.parallelism import source_splits
from ..session import checkpoint_dir
from .sizes import broadcast_if_small

#: Subtrees shared by at most this many conversations are handled in one piece.
SHARD_MEMBERS = 1000

#: Messages that a task keeps in memory.
QUEUE_ITEMS = 500_000

# Conversation ids whose text is hashed in one piece.
_IDS_IN_PIECE = 4096

_NODE = ["depth", "k1", "k2"]
_LOW_BITS = (1 << 33) - 1


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn, and ``part``, in which neighbours share a task.

    Turns are ordered by ``turn``, those without one first; equal ones by role and text.  NULL roles and texts become empty,
    and rows without a conversation id are left out.  Repeated rows are turns of their own.  Rows are sorted in ranges, so a very
    long conversation is spread over many tasks.
    """
    checkpoint_dir(turns.sparkSession)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    # The start of a text is enough to cut ranges by.
    ranged = rows.repartitionByRange(source_splits(turns), "conv_id", "turn", "role", F.substring("text", 1, 32))
    laid = ranged.sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "role", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)).alias("at")
    ).checkpoint()
    sizes = laid.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    starts = sizes.select("conv_id", "part", (_earlier(F.sum("n")) - F.col("first") + 1).alias("shift"))
    return laid.join(starts, ["conv_id", "part"]).select("conv_id", "part", (F.col("at") + F.col("shift")).alias("position"), "role", "text")


def _earlier(total: Column) -> Column:
    """``total`` over the parts of the conversation before this one."""
    return F.coalesce(total.over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn: ``conv_id``, ``n_chars``, and depth and 128-bit key of the prefix that it ends and of the one before it.

    A key is the exclusive-or of the hashes of turns with their positions.
    """
    hashes = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(f"h{seed}") for seed in (1, 2)]
    hashed = number_turns(turns).select("conv_id", "part", F.col("position").alias("depth"), F.char_length("text").alias("n_chars"), *hashes)
    totals = hashed.groupBy("conv_id", "part").agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")])
    totals = totals.select("conv_id", "part", *[_earlier(F.bit_xor(f"h{i}")).alias(f"t{i}") for i in (1, 2)])
    inside = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rolled = hashed.select("*", *[F.bit_xor(f"h{i}").over(inside).alias(f"x{i}") for i in (1, 2)]).join(totals, ["conv_id", "part"])
    keys = [F.col(f"x{i}").bitwiseXOR(F.col(f"t{i}")) for i in (1, 2)]
    return rolled.select(
        "conv_id", "depth", "n_chars",
        *[k.alias(f"k{i}") for i, k in enumerate(keys, 1)],
        *[k.bitwiseXOR(F.col(f"h{i}")).alias(f"p{i}") for i, k in enumerate(keys, 1)],
    )


class SpillingQueue:
    """A priority queue of tuples that holds at most ``limit`` of them in memory; the others lie in sorted temporary files."""

    def __init__(self, limit: int) -> None:
        self.limit, self.heap, self.runs = limit, [], []
        self.numbers = itertools.count()  # they settle which of two runs comes first if both begin with the same item

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self._add_run(self._written(sorted(self.heap)), next(self.numbers))
            self.heap = []

    def _written(self, items: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for item in items:
                pickle.dump(item, file)
            items.clear()
            file.seek(0)
            while True:
                try:
                    yield pickle.load(file)
                except EOFError:
                    return

    def _add_run(self, run: Iterator[tuple], number: int) -> None:
        if (item := next(run, None)) is not None:
            heapq.heappush(self.runs, (item, number, run))

    def pop_up_to(self, key: tuple) -> Iterator[tuple]:
        """Take out all items that begin with ``key`` or with a smaller one, in order."""
        while self.heap or self.runs:
            spilled = bool(self.runs) and (not self.heap or self.runs[0][0] < self.heap[0])
            item = self.runs[0][0] if spilled else self.heap[0]
            if item[: len(key)] > key:
                return
            if spilled:
                _, number, run = heapq.heappop(self.runs)
                self._add_run(run, number)
            else:
                heapq.heappop(self.heap)
            yield item


def _subtree_totals(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up ``leaves`` and ``saved`` over subtrees; nodes come shard by shard, and in a shard the deepest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Messages are ordered as their receivers are: by shard, level and key.  A shard's root sends none.
        queue = SpillingQueue(limit)
        for batch in batches:
            leaves, saved = [], []
            columns = [batch.column(c).to_pylist() for c in ("s0", "s1", "s2", "depth", "k1", "k2", "p1", "p2", "leaves", "saved")]
            for s0, s1, s2, depth, k1, k2, p1, p2, n_leaves, n_saved in zip(*columns):
                for message in queue.pop_up_to((s0, s1, s2, -depth, k1, k2)):
                    n_leaves += message[6]
                    n_saved += message[7]
                if depth > s0:
                    queue.push((s0, s1, s2, 1 - depth, p1, p2, n_leaves, n_saved))
                leaves.append(n_leaves)
                saved.append(n_saved)
            kept = [batch.column(c) for c in (*_NODE, "p1", "p2", "s0")]
            yield pa.record_batch([*kept, pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], names=[*_NODE, "p1", "p2", "s0", "leaves", "saved"])

    return run


def _time_forward(nodes: DataFrame, limit: int) -> DataFrame:
    """Subtree totals of ``nodes``, which carry depth and key of their shard's root in ``s0``, ``s1`` and ``s2``."""
    shard = ["s0", "s1", "s2"]
    order = [*shard, F.desc("depth"), "k1", "k2"]
    schema = "depth bigint, k1 bigint, k2 bigint, p1 bigint, p2 bigint, s0 bigint, leaves bigint, saved bigint"
    return nodes.repartition(*shard).sortWithinPartitions(*order).mapInArrow(_subtree_totals(limit), schema)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of every node; a node's pieces come one after the other."""
    node, digest = None, hashlib.sha256()

    def finished(done: list) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 3, pa.string()])], names=[*_NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for *key, piece in zip(*[batch.column(c).to_pylist() for c in (*_NODE, "piece")]):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(piece.encode())
        yield finished(done)
    if node is not None:
        yield finished([(*node, digest.hexdigest())])


def _ends(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node where any do."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end"))
    ends = conversations.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"end.{c}", F.lit(0)).cast("bigint").alias(c) for c in _NODE])
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / _IDS_IN_PIECE).alias("at")).agg(ids.alias("piece"))
    laid = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "at")
    return laid.mapInArrow(_hash_ends, "depth bigint, k1 bigint, k2 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_members: int = SHARD_MEMBERS, queue_items: int = QUEUE_ITEMS) -> DataFrame:
    """One row per node of the trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists all ids in its column ``conv_id``, if there may be some without turns; they end at the root.  Other columns
    are not read.  For the order of turns and for NULLs see :func:`number_turns`.  Without any conversation the result is empty.

    A node's members are the conversations that begin with its turns.  Returns ``conv_id``, the smallest member; ``depth``, the number of
    turns; ``parent_conv_id``, the parent's ``conv_id`` (NULL for the root); ``n_convs``, the members; ``n_children``; ``n_leaves``, the
    nodes without children in the subtree, itself included; ``saved_tokens``, the characters that storing each last turn
    of the subtree once saves against storing it for every member; and ``ends_sha256``, the SHA-256 of the ascending, comma-joined ids of the
    members without further turns.  ``conv_id`` and ``depth`` identify a node.
    """
    checkpoint_dir(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    ids = (prefixes if conversations is None else conversations.where(F.col("conv_id").isNotNull())).select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("bigint").alias(c) for c in (*_NODE, "p1", "p2")], "conv_id", "n_convs", F.lit(0).cast("bigint").alias("n_chars")
    )
    below = prefixes.groupBy(*_NODE).agg(
        F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_chars").cast("bigint").alias("n_chars")
    )
    nodes = root.unionByName(below).checkpoint()

    parent = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_alone"))
    nodes = nodes.join(children, _NODE, "left").fillna(0, ["n_children", "n_alone"]).checkpoint()

    # A child with one member is the top of a plain path, which ends in one leaf and saves nothing.
    leaves = F.col("n_alone") + F.when(F.col("n_children") == 0, 1).otherwise(0)
    shared = nodes.where((F.col("n_convs") > 1) | (F.col("depth") == 0)).withColumn("leaves", leaves).withColumn("saved", (F.col("n_convs") - 1) * F.col("n_chars"))
    is_top = (F.col("n_convs") > shard_members) | (F.col("depth") == 0)
    top = nodes.where(is_top).select(*_NODE, F.lit(True).alias("top"))
    shard = F.min(F.when(F.col("top").isNull(), F.struct(*_NODE)))
    shards = prefixes.join(broadcast_if_small(top), _NODE, "left").groupBy("conv_id").agg(shard.alias("s"))
    sharded = shared.where(~is_top).join(shards, "conv_id").select("*", *[F.col(f"s.{c}").alias(f"s{i}") for i, c in enumerate(_NODE)])
    lower = _time_forward(sharded, queue_items).checkpoint()

    sent = lower.where("depth = s0").groupBy(*parent).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    above = shared.where(is_top).join(sent, _NODE, "left").fillna(0, ["more_leaves", "more_saved"])
    above = above.withColumns({"leaves": F.expr("leaves + more_leaves"), "saved": F.expr("saved + more_saved"), **{f"s{i}": F.lit(0).cast("bigint") for i in range(3)}})
    totals = lower.unionByName(_time_forward(above, queue_items)).select(*_NODE, "leaves", "saved")

    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, _NODE, "left").join(_ends(prefixes, ids), _NODE, "left").join(parents, ["depth", "p1", "p2"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
            F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
