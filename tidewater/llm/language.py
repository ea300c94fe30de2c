"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
letters, word ends included) in order of frequency.  A document is ranked the
same way and goes to the language whose profile is nearest by the out-of-place
distance of Cavnar and Trenkle (1994): how many places each n-gram of the
document has moved, summed up, where an n-gram that the profile lacks counts as
moved by the whole length of the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import table_path
from .textarrays import text_blocks

UNKNOWN = "und"

#: Places in a profile and in a document's ranking.
PROFILE_SIZE = 400

#: About how many n-grams a task holds before it counts them.
COUNTED_AT_ONCE = 1 << 22

_BITS = np.uint64(21)  # a code point needs no more
_EDGE = 1  # stands for the run of other characters between two words


class Letters:
    """Lower-case code point of every letter, ``_EDGE`` for anything else."""

    def __init__(self) -> None:
        self.table = np.full(0x110000, _EDGE, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                low = char.lower()
                self.table[code] = ord(low) if len(low) == 1 else code

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Each text as codes: single edges around and between its words; empty if it has no letter."""
        for data, offsets in text_blocks(column):
            codes = self.table[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
            ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            for a, b in zip(ends[:-1], ends[1:]):
                text = np.concatenate([[_EDGE], codes[a:b], [_EDGE]]).astype(np.uint64)
                text = text[np.concatenate([[True], (text[1:] != _EDGE) | (text[:-1] != _EDGE)])]
                yield text if len(text) > 2 else text[:0]


def grams(text: np.ndarray) -> np.ndarray:
    """Every n-gram of one to three characters, as a number; a lone edge is none."""
    two = (text[:-1] << _BITS) | text[1:]
    return np.concatenate([text[text != _EDGE], two, (two[:-1] << _BITS) | text[2:]])


def top_grams(text: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties in the order of their numbers."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


class Profiles(NamedTuple):
    """``places[i, j]``: place of n-gram ``grams[j]`` in the profile of ``languages[i]``, or the profile size."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray


def labelled_texts(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """All different whole texts of each language named in ``docs``, as ``lang`` and ``text``.

    Rows without language or text are left out.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    return known.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).distinct()


def learn(docs: DataFrame, lang: str = "lang", text: str = "text") -> Profiles:
    """Profiles of the languages named in ``docs``, from all its ``labelled_texts``."""
    return profiles_of(labelled_texts(docs, lang, text))


def profiles_of(texts: DataFrame, at_once: int = COUNTED_AT_ONCE) -> Profiles:
    """Profile of each ``lang`` of ``texts`` from all its texts; a task counts about ``at_once`` n-grams at a time."""

    def counted(found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for language, parts in found.items():
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))],
                ["lang", "gram", "n"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        found: dict[str, list[np.ndarray]] = {}
        held = 0
        for batch in batches:
            for language, codes in zip(batch.column("lang").to_pylist(), letters.texts(batch.column("text"))):
                found.setdefault(language, []).append(grams(codes))
                held += len(found[language][-1])
                if held >= at_once:
                    yield from counted(found)
                    found, held = {}, 0
        yield from counted(found)

    counts = texts.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("place", F.row_number().over(by_count) - 1).where(F.col("place") < PROFILE_SIZE).collect()
    languages = sorted({r["lang"] for r in rows})
    every = np.unique(np.array([r["gram"] for r in rows], np.uint64))
    places = np.full((len(languages), len(every)), PROFILE_SIZE, np.int64)
    for r in rows:
        places[languages.index(r["lang"]), np.searchsorted(every, np.uint64(r["gram"]))] = r["place"]
    return Profiles(languages, every, places)


def nearest(text: np.ndarray, profiles: Profiles) -> tuple[str, float]:
    """Language with the smallest out-of-place distance (the first by name among equals), and 1 minus
    that distance as a share of the largest possible one."""
    if not len(text) or not profiles.languages:
        return UNKNOWN, 0.0
    top = top_grams(text, PROFILE_SIZE)
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    known = np.flatnonzero(profiles.grams[at] == top)
    moved = np.minimum(np.abs(profiles.places[:, at[known]] - known), PROFILE_SIZE)
    moved[profiles.places[:, at[known]] == PROFILE_SIZE] = PROFILE_SIZE
    distance = moved.sum(axis=1) + (len(top) - len(known)) * PROFILE_SIZE
    best = int(distance.argmin())
    return profiles.languages[best], 1.0 - float(distance[best]) / (len(top) * PROFILE_SIZE)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document, from its whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text when no
    language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(profiles))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters, known = Letters(), Profiles(*shared.value)
        for column in columns:
            found = [nearest(codes, known) for codes in letters.texts(column)]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
            )

    found = docs.withColumn("_found", predict.asNondeterministic()(F.col(text).cast("string")))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found")


#: Length, in letters and edges, of the shortest pieces that limits are taken from; shorter texts share their limit.
SHORTEST = 16

#: A text is in none of the known languages if its score lies this many times as far below the median of
#: its language as the 5 % quantile does (about five standard deviations), counted as at least ``LEAST_SPREAD``.
FENCE, LEAST_SPREAD = 3.0, 0.05


def _length_class(length: int) -> int:
    return max(length, SHORTEST).bit_length()


def least_scores(texts: DataFrame, profiles: Profiles) -> dict[str, np.ndarray]:
    """The score that a text of each language reaches at least, by the bits of its length.

    Every text of ``texts`` (``lang``, ``text``) is scored whole and by its beginnings of 16, 32, 64 ...
    characters, so that short texts have a limit even where there are few.  A limit never rises
    with the length: texts in other languages score less the longer they are.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            rows = []
            for language, codes in zip(batch.column("lang").to_pylist(), letters.texts(batch.column("text"))):
                lengths = [1 << k for k in range(SHORTEST.bit_length() - 1, len(codes).bit_length()) if 1 << k < len(codes)]
                rows += [(language, _length_class(n), nearest(codes[:n], profiles)[1]) for n in [*lengths, len(codes)] if n]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.float64()))], ["lang", "bits", "score"]
            )

    scores = texts.select("lang", "text").mapInArrow(score, "lang string, bits int, score double")
    limits = {language: np.full(64, np.inf) for language in profiles.languages}
    for r in scores.groupBy("lang", "bits").agg(F.percentile_approx("score", [0.05, 0.5], 1000).alias("q")).collect():
        low, middle = r["q"]
        limits[r["lang"]][r["bits"]] = middle - FENCE * max(middle - low, LEAST_SPREAD)
    return {language: np.minimum.accumulate(found) for language, found in limits.items()}


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents written in one of the languages that ``lang`` names anywhere in ``docs``.

    A document stays if it scores as texts of its length in the nearest language do (``least_scores``).
    """
    texts = labelled_texts(docs)
    profiles = profiles_of(texts)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(profiles), least_scores(texts, profiles)))

    @F.arrow_udf("boolean")
    def is_known(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters, known, limits = Letters(), Profiles(*shared.value[0]), shared.value[1]
        for column in columns:
            kept = []
            for codes in letters.texts(column):
                language, score = nearest(codes, known)
                kept.append(language != UNKNOWN and bool(score >= limits[language][_length_class(len(codes))]))
            yield pa.array(kept, pa.bool_())

    found = docs.withColumn("_known", is_known.asNondeterministic()(F.col("text").cast("string")))
    return found.where("_known").select(docs.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that are never learned from: a quarter, by the checksum of their id."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
