"""Byte-level BPE by dynamic programming over the prefixes of a word.

BPE is usually run by applying merge after merge.  The same ids follow from one
pass over the word: for every prefix there is exactly one token that its encoding
can end with.  Candidates are the vocabulary's tokens that end there, found by
an automaton over all tokens.  A candidate is right if it is compatible with
the last token of the prefix before it, which means that BPE would leave the two
side by side.  Following the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .piece_ids import PieceIds

#: How byte-level tokenizers cut a text before merging.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class Compatible(dict):
    """Whether BPE leaves the token pair ``a * size + b`` side by side; answers are kept."""

    def __init__(self, ranks: dict[int, int], made: list[int], parts: list[tuple[int, int] | None], limit: int = 500_000) -> None:
        self.ranks, self.made, self.parts, self.limit = ranks, made, parts, limit

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.limit:
            self.clear()
        self[pair] = answer = self._stays_apart(*divmod(pair, len(self.made)))
        return answer

    def _stays_apart(self, a: int, b: int) -> bool:
        """Go back through the merges that made the two tokens, latest first.

        ``until`` is the rank of the merge undone last: a merge across the border would have
        come first if its rank is lower.  Of equal ranks, BPE applies the leftmost: that is the merge
        across the border if the one undone lies to its right.
        """
        until, right_undone = len(self.ranks), False
        while True:
            across = self.ranks.get(a * len(self.made) + b)
            if across is not None and (across < until or right_undone and across == until):
                return False
            if self.parts[a] is None and self.parts[b] is None:
                return True
            right_undone = self.made[b] >= self.made[a]
            if right_undone:
                until, b = self.made[b], self.parts[b][0]
            else:
                until, a = self.made[a], self.parts[a][1]


class Encoder:
    """Ids of a vocabulary file of the ``tokenizers`` library that holds a byte-level BPE model."""

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        ids = content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        parts: list[tuple[int, int] | None] = [None] * size
        made, ranks = [-1] * size, {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[left], ids[right], ids[left + right]
            ranks.setdefault(a * size + b, rank)
            if parts[whole] is None:
                parts[whole], made[whole] = (a, b), rank
        self.size, self.special = size, special
        self.compatible = Compatible(ranks, made, parts)
        self.letters = {b: letter for b, letter in enumerate(byte_letters())}
        self.tokens = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or parts[i] is not None:
                self.tokens.add_word(token, (len(token), i))
        self.tokens.make_automaton()
        self.split = regex.compile(SPLIT)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.pieces = PieceIds(self.encode_pieces, np.int32)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's letters."""
        last, back = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (length, token) in self.tokens.iter(word):
            end += 1
            start = end - length
            if last[end] < 0 and (start == 0 or self.compatible[last[start] * self.size + token]):
                last[end], back[end] = token, start
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end = back[end]
        return out[::-1]

    def encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        for piece in pieces:
            ids: list[int] = []
            for part in self.special_split.split(piece) if self.special_split else [piece]:
                if part in self.special:
                    ids.append(self.special[part])
                    continue
                for word in self.split.findall(part):
                    ids += self.encode_word(word.encode().decode("latin-1").translate(self.letters))
            yield ids


class Decoder:
    """The text that ids of a vocabulary file stand for, special tokens included."""

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        values = {letter: b for b, letter in enumerate(byte_letters())}
        self.bytes = {i: bytes(values[c] for c in token) for token, i in content["model"]["vocab"].items()}
        self.bytes |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}

    def text(self, ids: np.ndarray) -> str:
        """Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _once(shared: Broadcast, kind: type) -> Any:
    """An encoder or decoder of the broadcast vocabulary, built once in each worker."""
    state = shared.value
    if kind.__name__ not in state:
        state[kind.__name__] = kind(state["vocabulary"])
    return state[kind.__name__]


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids of each whole text.

    ``vocabulary`` is the content of the tokenizer's JSON file.  The string of a special token in
    a text becomes that token.  NULL and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    @F.arrow_udf("array<int>")
    def to_ids(column: pa.Array) -> pa.Array:
        found = _once(shared, Encoder).pieces.texts(column)
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *[_lists(*part) for part in found]])

    return docs.withColumn(ids, to_ids.asNondeterministic()(F.col(text).cast("string")))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, what the ids stand for, special tokens included; NULL ids are an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    @F.arrow_udf("string")
    def to_text(column: pa.Array) -> pa.Array:
        decoder = _once(shared, Decoder)
        rows = (column[i].values for i in range(len(column)))
        return pa.array(["" if row is None else decoder.text(row.to_numpy()) for row in rows], pa.string())

    return docs.withColumn(text, to_text.asNondeterministic()(ids))


def encode_and_decode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """:func:`encode` followed by :func:`decode`, in one Python worker instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(column: pa.Array) -> pa.Array:
        decoder = _once(shared, Decoder)
        lists, texts = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
        for found, offsets in _once(shared, Encoder).pieces.texts(column):
            lists.append(_lists(found, offsets))
            texts.append(pa.array([decoder.text(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string()))
        return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(texts)], ["ids", "decoded"])

    found = docs.withColumn("_both", both.asNondeterministic()(F.col(text).cast("string")))
    return found.withColumns({ids: F.col("_both.ids"), decoded: F.col("_both.decoded")}).drop("_both")


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_table(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document."""
    return encode(docs.select("doc_id", "text"), vocabulary).select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = read_vocabulary()
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_and_decode(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
