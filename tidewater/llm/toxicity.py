"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, pairs of neighbours, and pairs with one
word between them, each hashed to 64 bits.  The weights are learned by
FTRL-proximal (McMahan et al., 2013): every coordinate has its own learning
rate, and the L1 term keeps the weight of a feature at exactly zero until there is
enough evidence.  What is left is a few thousand numbers, small enough to send to every
task that scores the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, table_path
from .sizes import broadcast_if_small
from .textarrays import ALNUM, SpanHasher, Texts, find_words, lower_ascii, mix, text_blocks

#: About how many labelled texts of each class the model is fitted on.
SAMPLE_PER_CLASS = 5000

#: FTRL: learning rate, its smoothing, L1 and L2 strength, and passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 2.0, 1.0, 12.0, 0.1, 12

TOXIC_SCORE = 0.7


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For some texts at a time: the text of each feature, its hash, and the number of texts.  Features may repeat."""
    hasher = SpanHasher()
    for texts in text_blocks(column):
        words = find_words(Texts(lower_ascii(texts.data), texts.offsets), ALNUM, hasher)
        owners, keys = [words.text], [words.hash]
        for gap, salt in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
            same = words.text[gap:] == words.text[:-gap]
            owners.append(words.text[gap:][same])
            keys.append(mix(words.hash[:-gap] * np.uint64(salt) + words.hash[gap:])[same])
        yield np.concatenate(owners), np.concatenate(keys), len(texts.offsets) - 1


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of a logistic regression over binary features, and its bias; only weights that are not zero.

    ``rows`` holds the distinct feature hashes of each text.  Features of one or two texts are no
    evidence and are left out from the start.
    """
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros(0), 0.0
    every, counts = np.unique(np.concatenate(rows), return_counts=True)
    every = every[counts > 2]
    ids = []
    for row in rows:
        at = np.minimum(np.searchsorted(every, row), max(len(every) - 1, 0))
        ids.append(np.append(at[every[at] == row] if len(every) else at[:0], len(every)))  # the bias is the last coordinate
    z, n = np.zeros(len(every) + 1), np.zeros(len(every) + 1)
    l1 = np.full(len(every) + 1, L1)
    l1[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * l1[at] - z[at]
        return np.where(np.abs(z[at]) > l1[at], pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    draw = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in draw.permutation(len(ids)).tolist():
            at = ids[i]
            w = weights(at)
            error = _sigmoid(w.sum()) - labels[i]
            rate = (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error**2
    final = weights(slice(None))
    used = np.flatnonzero(final[:-1])
    return every[used], final[used], float(final[-1])


def learn(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample_per_class: int = SAMPLE_PER_CLASS
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model on about ``sample_per_class`` labelled texts of each class.

    Which labels are taken depends on the hash of the document's id alone.  The sample of labels
    is small, so it goes to the documents and no other text moves.  Rows without id, text or
    label teach nothing; without any row the model has no weights.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.select(F.col(doc_id).alias("_id"), (F.col(label) == 1).alias("label")).dropna()
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label"), sample_per_class / max(sizes.get(True, 0), 1)).otherwise(sample_per_class / max(sizes.get(False, 0), 1))
    drawn = known.where(draw < share).checkpoint()
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("text")).where("text IS NOT NULL")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for owner, keys, n in features(batch.column("text")):
                order = np.argsort(owner, kind="stable")
                bounds = np.searchsorted(owner[order], np.arange(n + 1))
                rows = [np.unique(keys[order[a:b]]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(done, n), pa.array(rows, pa.binary())], ["label", "keys"])
                done += n

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"label": [], "keys": []}), *batches]).sort_values("keys")
        keys, weights, bias = fit_ftrl([np.frombuffer(k, np.uint64) for k in rows["keys"]], rows["label"].to_numpy(float))
        yield pd.DataFrame({"keys": [keys.tobytes()], "weights": [weights.tobytes()], "bias": [bias]})

    sample = texts.join(broadcast_if_small(drawn), "_id").select("label", "text").mapInArrow(hashed, "label boolean, keys binary")
    model = sample.repartition(1).mapInPandas(fit, "keys binary, weights binary, bias double").first()
    if model is None:
        return np.zeros(0, np.uint64), np.zeros(0), 0.0
    return np.frombuffer(model["keys"], np.uint64), np.frombuffer(model["weights"]), model["bias"]


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that each whole text is toxic.  A NULL text counts as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        known, weights, bias = shared.value
        parts = [np.zeros(0)]
        for owner, keys, n in features(column):
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                hit = known[at] == keys
                pairs = np.unique(owner[hit] * len(known) + at[hit])
                parts.append(_sigmoid(bias + np.bincount(pairs // len(known), weights[pairs % len(known)], n)))
            else:
                parts.append(np.full(n, _sigmoid(bias)))
        return pa.array(np.concatenate(parts))

    return docs.withColumn(out, probability.asNondeterministic()(F.col(text).cast("string")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a third, by the checksum of their id."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out()).select("doc_id", "toxic")
    found = score(docs, learn(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
