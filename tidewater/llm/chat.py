"""Chat transcripts from logs in which a conversation was saved again after every turn.

Such a log holds many snapshots of one conversation: the first turn, the first two,
and so on.  Only the longest is worth training on.  A rolling hash over the turns gives every
prefix of a conversation a key, and a conversation whose own key is that of a proper prefix of
another one is left out by an anti-join.  What remains is rendered as text.

Everything here is DataFrame operations.  Conversations are handled in stretches of turns,
so that one with a very large share of all turns is not in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, table_path

#: Turn numbers in a stretch.  A rendered conversation has one row for each of its stretches.
STRETCH = 1024

#: How a turn is written.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

# How both markers begin, and the same broken by a space.
_MARKER, _BROKEN = "<|im_", "<| im_"


def _turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their position in the conversation (from 1) and its rolling hash there.

    The hash of a prefix is the exclusive-or of its turns' hashes, each salted with the turn's
    position, so a running total over earlier stretches can be combined with one inside the stretch.
    """
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select("conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
        .distinct()
        .withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    )
    sizes = turns.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn", F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first())
    placed = turns.withColumn("place", F.row_number().over(inside)).join(sizes, ["conv_id", "stretch"])
    return placed.withColumn("position", F.col("place") + F.col("before")).drop("place", "before")


def _turn_hash(seed: int) -> Column:
    """Hash of a turn at its position; NULL is a value of its own."""
    parts = [F.coalesce(F.col(c), F.lit("\x00")) for c in ("role", "text")]
    return F.xxhash64(F.lit(seed), "position", *parts)


def prefix_keys(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` and the 128-bit key ``k1``, ``k2`` of every prefix of every conversation."""
    hashed = turns.select("conv_id", "stretch", "position", _turn_hash(1).alias("h1"), _turn_hash(2).alias("h2"))
    totals = hashed.groupBy("conv_id", "stretch").agg(F.bit_xor("h1").alias("t1"), F.bit_xor("h2").alias("t2"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "conv_id", "stretch", *[F.coalesce(F.bit_xor(f"t{i}").over(earlier), F.lit(0)).alias(f"t{i}") for i in (1, 2)]
    )
    inside = Window.partitionBy("conv_id", "stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    rolled = hashed.select("conv_id", "stretch", "position", *[F.bit_xor(f"h{i}").over(inside).alias(f"h{i}") for i in (1, 2)])
    return rolled.join(totals, ["conv_id", "stretch"]).select(
        "conv_id", "position", *[F.col(f"h{i}").bitwiseXOR(F.col(f"t{i}")).alias(f"k{i}") for i in (1, 2)]
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_snapshots`` of the conversations that are no prefix of a longer one.

    Of equal conversations, that with the smallest id stays; ``n_snapshots`` counts them.
    """
    keys = prefix_keys(turns).checkpoint()
    lengths = keys.groupBy("conv_id").agg(F.max("position").alias("position"))
    ends = keys.join(lengths, ["conv_id", "position"])
    inner = keys.join(lengths.withColumnRenamed("position", "length"), "conv_id").where("position < length")
    same = ["position", "k1", "k2"]
    distinct = ends.groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_snapshots"))
    return distinct.join(inner.select(*same).distinct(), same, "left_anti").select("conv_id", "n_snapshots")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render every maximal conversation of a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_snapshots`` and ``chat``.  A conversation whose turn numbers
    span several stretches of ``STRETCH`` has a row for each, to be joined in the order of ``part``
    (from 0).  Turns are ordered by number, and a turn without one counts as 0; turns that share a number are in the
    order of role and text, and repeated rows count once.  A NULL role is written as ``user``
    and a NULL text as an empty one.  A turn marker inside a text is broken by a space, so no text can pass for further turns.  Rows without a conversation id belong to no conversation.
    """
    checkpoint_dir(conversations.sparkSession)
    turns = _turns(conversations).checkpoint()
    kept = turns.join(maximal_conversations(turns), "conv_id")
    safe = lambda c, missing: F.replace(F.coalesce(c, F.lit(missing)), F.lit(_MARKER), F.lit(_BROKEN))
    line = F.concat(F.lit(TURN_START), safe("role", "user"), F.lit("\n"), safe("text", ""), F.lit(TURN_END))
    stretches = kept.groupBy("conv_id", "n_snapshots", "stretch").agg(
        F.count(F.lit(1)).alias("n_turns"), F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines")
    )
    part = F.row_number().over(Window.partitionBy("conv_id").orderBy("stretch")) - 1
    chat = F.array_join(F.col("lines.line"), "")
    return stretches.select("conv_id", "stretch", "n_turns", "n_snapshots", chat.alias("chat")).withColumn("part", part).select(
        "conv_id", "part", "n_turns", "n_snapshots", "chat"
    )


def conversation_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered text of every maximal conversation of the ``conversations`` table."""
    return format_chats(spark.read.parquet(table_path(data_dir, "conversations")))
