"""Near-duplicate documents: a similarity join on sets of five-word n-grams.

Two texts are linked when the Jaccard similarity of their n-gram sets is at
least a threshold.  The join avoids comparing all documents:

1. Texts with equal n-gram sets form one class; only its smallest id goes on.
2. Each class gets a MinHash signature, cut into bands.  Classes that agree on a
   whole band meet in a shuffle on the band's hash; band and row counts follow
   from the recall wanted at the threshold.  A bucket links its members to its
   smallest id only, so its size does not matter.
3. Classes connected by buckets form a neighbourhood.  Within it, every pair is
   verified on the full n-gram sets.  A neighbourhood is dealt out in blocks of
   bounded size, and a task compares one block with another as a matrix product:
   no pair of rows is ever written out, only link counts and a spanning forest.
4. Connected components of the forest are the groups of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_dir, table_path
from .sizes import broadcast_if_small
from .textarrays import ALNUM, SpanHasher, Texts, Words, find_words, lower_ascii, mix, text_blocks, windows

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
ROWS = 6


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` MinHash values so that a pair at ``threshold`` shares one with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))


def ngram_sets(column: pa.Array, n: int = NGRAM) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of every text.

    Words are lower-case letters and digits.  A text of fewer than ``n`` words has one
    n-gram, all its words; a text without words (or NULL) has none.
    """
    hasher = SpanHasher()
    for texts in text_blocks(column):
        words = find_words(Texts(lower_ascii(texts.data), texts.offsets), ALNUM, hasher)
        at, keys = windows(words, n)
        bounds = np.searchsorted(words.text[at], np.arange(len(texts.offsets)))
        word_bounds = np.searchsorted(words.text, np.arange(len(texts.offsets)))
        for i in range(len(texts.offsets) - 1):
            found = keys[bounds[i] : bounds[i + 1]]
            if not len(found) and word_bounds[i] < word_bounds[i + 1]:
                few = slice(word_bounds[i], word_bounds[i + 1])
                found = windows(Words(*[part[few] for part in words]), few.stop - few.start)[1]
            yield np.unique(found)


class BandHasher:
    """MinHash over multiply-and-add permutations of 32-bit values, folded to one hash per band."""

    def __init__(self, bands: int, rows: int) -> None:
        draw = np.random.default_rng(5)
        self.shape = (bands, rows)
        self.factor = draw.integers(0, 1 << 32, bands * rows, np.uint32) | np.uint32(1)
        self.shift = draw.integers(0, 1 << 32, bands * rows, np.uint32)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        values = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        for first in range(0, len(values), 1024):
            moved = values[None, first : first + 1024] * self.factor[:, None] + self.shift[:, None]
            np.minimum(least, moved.min(axis=1), out=least)
        least = least.astype(np.uint64).reshape(self.shape)
        out = np.arange(self.shape[0], dtype=np.uint64)
        for row in range(self.shape[1]):
            out = mix(out * np.uint64(0xD1342543DE82EF95) + least[:, row])
        return out.astype(np.int64)


def set_hash(grams: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([np.bitwise_xor.reduce(mix(grams)), grams.sum(dtype=np.uint64)]).tobytes()


def signatures(docs: DataFrame, bands: int, rows: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_grams``, ``set_hash`` (128 bits of the whole set) and its ``bands`` hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = BandHasher(bands, rows)
        for batch in batches:
            sizes, sets, found = [], [], []
            for grams in ngram_sets(batch.column(1)):
                sizes.append(len(grams))
                sets.append(set_hash(grams))
                found.append(hasher(grams) if len(grams) else np.zeros(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))),
                ],
                ["doc_id", "n_grams", "set_hash", "bands"],
            )

    columns = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return columns.mapInArrow(sign, "doc_id bigint, n_grams bigint, set_hash binary, bands array<bigint>")


#: Texts and n-grams in a block, about.  A task holds two blocks.
BLOCK_TEXTS, BLOCK_GRAMS = 2048, 2_000_000

#: Numbers in the largest matrix of a comparison.
_CELLS = 1 << 23


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common values of every set of ``left`` with every set of ``right``."""
    out = np.zeros((len(left), len(right)), np.float32)
    values = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    common = np.intersect1d(*values)
    step = max(1, _CELLS // (len(left) + len(right)))
    for first in range(0, len(common), step):
        chunk = common[first : first + step]
        sides = []
        for value, owner, side in zip(values, owners, (left, right)):
            at = np.minimum(np.searchsorted(chunk, value), len(chunk) - 1)
            hit = chunk[at] == value
            cells = np.zeros((len(side), len(chunk)), np.float32)
            cells[owner[hit], at[hit]] = 1
            sides.append(cells)
        out += sides[0] @ sides[1].T
    return out


def _forest(linked: np.ndarray, same: bool) -> list[tuple[int, int]]:
    """Enough of the links (row, column) to connect what they all connect; ``same``: rows and columns are the same texts."""
    ways = (linked, linked.T)
    unseen = [np.ones(len(way), bool) for way in ways]
    if same:
        unseen[1] = unseen[0]
    kept = []
    for start in range(len(linked)):
        if not unseen[0][start]:
            continue
        unseen[0][start] = False
        waiting = [(0, start)]
        while waiting:
            side, x = waiting.pop()
            new = np.flatnonzero(ways[side][x] & unseen[1 - side])
            unseen[1 - side][new] = False
            kept += [(x, y) if side == 0 else (y, x) for y in new.tolist()]
            waiting += [(1 - side, y) for y in new.tolist()]
    return kept


def _compare(threshold: float):
    """Verify all pairs between the two blocks of a task (or within its one block).  A block may be empty."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        same = low == high
        sides = [rows, rows] if same else [rows[rows["side"] == k] for k in (0, 1)]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype=object)
        sets = [[np.frombuffer(g, np.uint64) for g in side["grams"]] for side in sides]
        shared = _shared(*sets)
        sizes = [np.array([len(s) for s in side], np.float32) for side in sets]
        linked = shared >= np.float32(threshold) * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-3
        ids, copies = [side["set_hash"].to_numpy() for side in sides], [side["copies"].to_numpy() for side in sides]
        if same:
            np.fill_diagonal(linked, False)
        counts = [(ids[0], linked @ copies[1])]
        if not same:
            counts.append((ids[1], linked.T @ copies[0]))
        forest = _forest(linked, same)
        parts = [pd.DataFrame({"a": [ids[0][i] for i, _ in forest], "b": [ids[1][j] for _, j in forest], "n": 0})]
        parts += [pd.DataFrame({"a": who, "b": who, "n": n})[n > 0] for who, n in counts]
        return pd.concat(parts)

    return compare


def similarity_join(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, recall: float = RECALL, rows: int = ROWS
) -> DataFrame:
    """Groups of near-duplicates: ``doc_id``, ``group_id`` and ``n_links`` for every row of ``docs``.

    ``group_id`` is the smallest id of the documents that links connect; a document without
    links is a group of its own.  ``n_links`` counts the other documents whose similarity is
    at least ``threshold``, copies included.  Texts without words are linked to nothing, and
    rows without an id come back without a group.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    bands = bands_for(threshold, recall, rows)
    signed = signatures(docs, bands, rows, doc_id, text).checkpoint()
    wordless = (F.col("n_grams") == 0) | F.col("doc_id").isNull()

    classes = (
        signed.where(~wordless)
        .groupBy("set_hash")
        .agg(*[F.min(c).alias(c) for c in ("doc_id", "n_grams")], F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    buckets = classes.select("set_hash", F.explode("bands").alias("bucket"))
    met = buckets.groupBy("bucket").agg(F.min("set_hash").alias("least"), F.count(F.lit(1)).alias("size")).where("size > 1")
    near = connected_components(buckets.join(met, "bucket").where("set_hash != least"), "set_hash", "least")
    near = near.withColumnRenamed("node", "set_hash").join(classes.drop("bands"), "set_hash").checkpoint()
    found = _verified(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text")), near, threshold)

    groups = connected_components(found.where("a != b"), "a", "b").withColumnRenamed("node", "set_hash")
    links = found.where("n > 0").groupBy(F.col("a").alias("set_hash")).agg(F.sum("n").alias("n"))
    grouped = classes.join(groups, "set_hash", "left").join(links, "set_hash", "left").select(
        "set_hash", "doc_id", F.coalesce("component", "set_hash").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ).checkpoint()
    named = grouped.join(grouped.groupBy("component").agg(F.min("doc_id").alias("group_id")), "component").select("set_hash", "group_id", "n_links")
    return signed.join(named, "set_hash", "left").select(
        "doc_id",
        F.when(wordless, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.when(wordless, F.lit(0)).otherwise(F.col("n_links")).cast("bigint").alias("n_links"),
    )


def _verified(texts: DataFrame, near: DataFrame, threshold: float) -> DataFrame:
    """Verified links inside each ``component`` of ``near``, from the whole texts of its classes.

    Returns rows ``(a, b, 0)`` for the links of a spanning forest and ``(a, a, n)`` for
    ``n`` further documents that are linked to class ``a``.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int")
    placed = near.join(near.groupBy("component").agg(blocks.alias("blocks")), "component").withColumn(
        "block", F.pmod(F.xxhash64("set_hash"), F.col("blocks")).cast("int")
    ).checkpoint()
    # An id may be shared by several texts; the hash tells which one represents its class.
    sets = (
        with_ngrams(texts.join(broadcast_if_small(placed), "doc_id"))
        .where(F.col("grams.set_hash") == F.col("set_hash"))
        .dropDuplicates(["set_hash"])
    )
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), (F.col("block") > other).cast("int").alias("side")
        ),
    )
    dealt = sets.select("set_hash", "copies", F.col("grams.grams").alias("grams"), "component", F.explode(pairs).alias("pair"))
    return (
        dealt.select("set_hash", "copies", "grams", "component", "pair.*")
        .groupBy("component", "low", "high")
        .applyInPandas(_compare(threshold), "a binary, b binary, n bigint")
        .checkpoint()
    )


def with_ngrams(docs: DataFrame) -> DataFrame:
    """Replace the column ``text`` by ``grams``: the text's sorted n-gram hashes as bytes, and the set's hash."""

    @F.arrow_udf("struct<grams: binary, set_hash: binary>")
    def grams(column: pa.Array) -> pa.Array:
        found = list(ngram_sets(column))
        return pa.StructArray.from_arrays(
            [pa.array([g.tobytes() for g in found], pa.binary()), pa.array([set_hash(g) for g in found], pa.binary())], ["grams", "set_hash"]
        )

    return docs.withColumn("grams", grams.asNondeterministic()("text")).drop("text")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, that with the group's smallest id; other columns as they were.

    Of rows that share this id, one stays.  Rows without an id all stay.
    """
    firsts = similarity_join(docs).where("doc_id = group_id").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every document of the ``documents`` table."""
    return similarity_join(spark.read.parquet(table_path(data_dir, "documents")))
