"""Benchmark decontamination: find test items inside training documents.

Every window of ten consecutive words of a benchmark item goes into a hash
table that is broadcast.  Documents are scanned window by window; a window whose
hash is in the table is compared word by word before it counts.  An item of
fewer than ten words is one window of its own length.

Words are lower-case ASCII letters, digits and all non-ASCII characters, so
punctuation, case and line breaks do not hide a passage.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, table_path
from .textarrays import ALNUM, SpanHasher, Texts, Words, find_words, lower_ascii, text_blocks, windows

WINDOW = 10

#: Text bytes of a benchmark that are broadcast at once.  A larger benchmark is scanned for in several passes.
MAX_BROADCAST = 16 << 20


class Table(NamedTuple):
    """Windows of one length: sorted distinct hashes, the first word of one window with that hash, and
    which items have it (``items[bounds[i]:bounds[i + 1]]``)."""

    size: int
    keys: np.ndarray
    word: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


class Benchmark:
    """Window tables of benchmark texts."""

    def __init__(self, texts: list[str | None]) -> None:
        hasher = SpanHasher()
        data = "\n".join(t or "" for t in texts).encode()
        sizes = np.array([len((t or "").encode()) + 1 for t in texts], np.int64)
        offsets = np.minimum(np.concatenate([[0], np.cumsum(sizes)]), len(data))
        self.data = lower_ascii(np.frombuffer(data, np.uint8))
        self.words = find_words(Texts(self.data, offsets), ALNUM, hasher) if len(data) else Words(*[np.zeros(0, np.int64)] * 4)
        lengths = np.minimum(np.bincount(self.words.text, minlength=len(texts)), WINDOW)[self.words.text]
        self.tables = [self._table(size, np.flatnonzero(lengths == size)) for size in np.unique(lengths).tolist()]

    def _table(self, size: int, chosen: np.ndarray) -> Table:
        at, keys = windows(Words(*[part[chosen] for part in self.words]), size)
        word = chosen[at]
        items = self.words.text[word]
        order = np.lexsort((items, keys))
        keys, word, items = keys[order], word[order], items[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (items[1:] != items[:-1])])
        keys, word, items = keys[new], word[new], items[new]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return Table(size, keys[first], word[first], np.append(first, len(keys)), items)

    def same_words(self, texts: Texts, words: Words, here: np.ndarray, there: np.ndarray, size: int) -> np.ndarray:
        """Whether the ``size`` words from word ``here`` of ``texts`` equal those from word ``there`` of the benchmark."""
        a = (here[:, None] + np.arange(size)).ravel()
        b = (there[:, None] + np.arange(size)).ravel()
        length = words.end[a] - words.start[a]
        same = length == self.words.end[b] - self.words.start[b]
        a, b, length = a[same], b[same], length[same]
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        differs = texts.data[np.repeat(words.start[a], length) + step] != self.data[np.repeat(self.words.start[b], length) + step]
        which = np.repeat(np.flatnonzero(same), length)[differs]
        same[which] = False
        return same.reshape(-1, size).all(axis=1)

    def find(self, texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which words lie inside a window of the benchmark, and distinct (text, item) pairs."""
        change = np.zeros(len(words.hash) + 1, np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for table in self.tables:
            at, keys = windows(words, table.size)
            if not len(at):
                continue
            place = np.minimum(np.searchsorted(table.keys, keys), len(table.keys) - 1)
            hit = np.flatnonzero(table.keys[place] == keys)
            hit = hit[self.same_words(texts, words, at[hit], table.word[place[hit]], table.size)]
            np.add.at(change, at[hit], 1)
            np.add.at(change, at[hit] + table.size, -1)
            seen = np.unique(np.stack([words.text[at[hit]], place[hit]], axis=1), axis=0)
            counts = table.bounds[seen[:, 1] + 1] - table.bounds[seen[:, 1]]
            step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            items = table.items[np.repeat(table.bounds[seen[:, 1]], counts) + step]
            pairs.append(np.unique(np.stack([np.repeat(seen[:, 0], counts), items], axis=1), axis=0))
        return np.cumsum(change[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), values)


_FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>, items: array<string>>"


def _scan(docs: DataFrame, items: list[tuple[str | None, str | None]], text: str, out: str) -> DataFrame:
    """Add a struct of what ``items`` leave in each text.  The tables are built once in each worker."""
    shared = docs.sparkSession.sparkContext.broadcast({"items": items})

    @F.arrow_udf(_FOUND)
    def find(column: pa.Array) -> pa.Array:
        state = shared.value
        if "benchmark" not in state:
            state["benchmark"] = Benchmark([t for _, t in state["items"]])
            state["ids"] = pa.array([i for i, _ in state["items"]], pa.string())
        hasher, parts = SpanHasher(), []
        for texts in text_blocks(column):
            texts = Texts(lower_ascii(texts.data), texts.offsets)
            n = len(texts.offsets) - 1
            words = find_words(texts, ALNUM, hasher)
            inside, pairs = state["benchmark"].find(texts, words)
            new = np.ones(len(inside), bool)
            new[1:] = (words.text[1:] != words.text[:-1]) | ~inside[:-1]
            old = np.ones(len(inside), bool)
            old[:-1] = (words.text[1:] != words.text[:-1]) | ~inside[1:]
            first, last = np.flatnonzero(inside & new), np.flatnonzero(inside & old)
            owner = words.text[first]
            begin = np.searchsorted(words.text, np.arange(n))[owner]
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            before = chars[texts.offsets[owner]]
            spans = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int64)) for x in (first - begin, last - begin, chars[words.start[first]] - before, chars[words.end[last]] - before)],
                ["first", "last", "start", "end"],
            )
            parts.append(
                pa.StructArray.from_arrays(
                    [
                        pa.array(np.bincount(words.text, minlength=n).astype(np.int64)),
                        _lists(spans, owner, n),
                        _lists(state["ids"].take(pa.array(pairs[:, 1])), pairs[:, 0], n),
                    ],
                    ["n_words", "spans", "items"],
                )
            )
        return pa.concat_arrays(parts)

    return docs.withColumn(out, find.asNondeterministic()(F.col(text).cast("string")))


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", max_broadcast: int = MAX_BROADCAST
) -> DataFrame:
    """Add what ``benchmark`` leaves in each document: ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a window.  ``spans`` holds runs of such
    words: the ``first`` and ``last`` word (from 0), and the ``start`` and ``end`` character.
    ``items`` lists the ids, as text, of items with a window in the document; items that share an
    id count once, and items without an id are found but not listed.  A NULL text has no words.
    """
    checkpoint_dir(docs.sparkSession)
    wanted = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text")).where("text IS NOT NULL")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / max_broadcast))
    found = docs
    for k in range(passes):
        items = wanted.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        found = _scan(found.checkpoint() if k else found, [tuple(r) for r in items], text, f"_found{k}")
    parts = [F.col(f"_found{k}") for k in range(passes)]
    spans = F.array_sort(F.flatten(F.array(*[p["spans"] for p in parts])))
    hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    items = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.array(*[p["items"] for p in parts])))))
    return (
        found.withColumns({"n_words": parts[0]["n_words"], "spans": spans, "items": items})
        .withColumn("n_hit", F.size(F.array_distinct(hit)).cast("bigint"))
        .drop(*[f"_found{k}" for k in range(passes)])
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of the benchmark, with their own columns only, whatever those are called."""
    packed = docs.select(F.struct("*").alias("doc"))
    return find_benchmark(packed, benchmark, "doc.text").where("n_hit = 0").select("doc.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the ``benchmark`` table leaves in every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
