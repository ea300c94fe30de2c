"""Quality rules: plain limits on a text's statistics, then robust outliers among similar documents.

Every document gets a vector of transformed text statistics.  For each language
and source a minimum-covariance-determinant (MCD) estimate describes the bulk
of the documents: the mean and covariance of those three quarters whose covariance has the smallest
determinant.  A document far from its group by Mahalanobis distance goes, also if only the combination of its statistics is odd.

Many starting estimates are tried on a sample of each group (Rousseeuw and Van Driessen, 1999).  The best is then
improved on all documents by concentration steps, until the determinant stops falling: distances from the current estimate,
their 75 % quantile per group, then mean and covariance of the rows below it.
The steps are aggregations.  Only one small row per group leaves one, so a source that holds a
third of the corpus costs no task more than its share.

Counts differ by chance even between texts of one kind.  The variance that chance gives a text of the group's mean length is
added to the covariance (a regularized MCD; Boudt and others, 2020), so a group without any symbols does not reject a text with one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ..session import checkpoint_dir, table_path
from .sizes import broadcast_if_small
from .textarrays import SPACED, SpanHasher, find_words, per_text, spans, text_blocks, windows

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks",
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

WINDOW = 5

#: Bytes of text measured at once; a worker needs about 60 times as much memory for that.
MEASURED_BYTES = 1 << 18


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _per_text_key(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return hashes ^ (text.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``STATISTICS`` of every text of a column; a NULL text counts as an empty one."""
    hasher, parts = SpanHasher(), []
    for texts in text_blocks(column, MEASURED_BYTES):
        data, offsets = texts
        n = len(offsets) - 1
        total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        words = find_words(texts, SPACED, hasher)
        in_word = SPACED[data]

        has_word = np.concatenate([[0], np.cumsum(in_word)])
        line_text, start, end = spans(data != 0x0A, offsets)
        full = has_word[end] > has_word[start]
        line_text, start, end = line_text[full], start[full], end[full]
        lines = _per_text_key(hasher(data, start, end), line_text)
        _, first = np.unique(lines, return_index=True)

        at, keys = windows(words, WINDOW)
        at = at[_repeated(_per_text_key(keys, words.text[at]))]
        cover = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW, -1)
        covered = np.cumsum(cover[:-1]) > 0

        parts.append(
            {
                "n_words": per_text(words.text, n),
                "word_chars": total(in_word & ((data & 0xC0) != 0x80)),
                "n_symbols": total(_SYMBOL[data]),
                "n_dup_lines": per_text(line_text, n) - per_text(line_text[first], n),
                "n_repeat_words": per_text(words.text[covered], n),
                "n_lines": per_text(line_text, n),
                "n_upper": total(_UPPER[data]),
                "n_digits": total(_DIGIT[data]),
                "n_marks": total(_MARK[data]),
            }
        )
    return {k: np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]) for k in STATISTICS}


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``stats`` holding the ``STATISTICS`` of each whole text."""

    @F.arrow_udf(f"struct<{', '.join(f'{k}: bigint' for k in STATISTICS)}>")
    def stats(column: pa.Array) -> pa.Array:
        found = measure(column)
        return pa.StructArray.from_arrays([pa.array(found[k]) for k in STATISTICS], list(STATISTICS))

    return docs.withColumn("stats", stats.asNondeterministic()(F.col(text).cast("string")))


def base_failed(stats: str = "stats") -> Column:
    """Under ten words, or over a fifth of the words inside five-word windows that repeat."""
    n = F.col(f"{stats}.n_words")
    return (n < 10) | (100 * F.col(f"{stats}.n_repeat_words") > 20 * n)


#: Mean word length, symbols, capitals, other marks and repeated lines, on scales where chance varies all texts of a length alike.
FEATURES = ("word_length", "symbols", "capitals", "marks", "repeated_lines")
SIZE = len(FEATURES)

#: Share of a group's documents that its estimate rests on, and the factor that makes the covariance
#: of that innermost share of a five-dimensional normal cloud stand for the whole cloud.
CORE_SHARE, CORE_SCALE = 0.75, 1.412

#: Squared distance that one in 100,000 documents of a normal cloud in five dimensions exceeds.
MAX_DISTANCE = 30.86

#: Documents of a group on which starting estimates are tried, and how many of those there are.
SAMPLE, STARTS = 2000, 50

#: Steps end when no determinant falls by more than this share, or after so many.
LEAST_GAIN, MAX_STEPS = 0.01, 12

#: Average words and lines added to every text before its shares are taken, as a few odd words do not make a short text unusual.
EXTRA_WORDS, EXTRA_LINES = 50, 10

# An average word has this many letters, capitals and marks.
_LETTERS, _CAPITALS, _MARKS = 5, 0.08, 0.15


def _features(stats: str = "stats") -> tuple[Column, Column]:
    """The vector of a text, and the number of words, letters or lines that each entry is a share of."""
    part = lambda name: F.col(f"{stats}.{name}").cast("double")
    words, lines = part("n_words") + EXTRA_WORDS, part("n_lines") + EXTRA_LINES
    chars = part("word_chars") + _LETTERS * EXTRA_WORDS
    marks = F.greatest(part("n_marks") - part("n_symbols"), F.lit(0.0))
    features = F.array(
        F.log(chars / words),
        F.sqrt(part("n_symbols") / words),
        F.sqrt((part("n_upper") + _CAPITALS * EXTRA_WORDS) / chars),
        F.sqrt((marks + _MARKS * EXTRA_WORDS) / words),
        F.sqrt(part("n_dup_lines") / lines),
    )
    return features, F.array(words, words, chars, words, lines)


def _group_key(level: int, *parts: Column) -> Column:
    """A text key in which NULL is a value of its own."""
    return F.concat_ws("\x1f", F.lit(str(level)), *[F.coalesce(p.cast("string"), F.lit("\x00")) for p in parts])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``mean`` under the flattened matrix ``inverse``."""
    off = [F.col("x")[i] - F.col("mean")[i] for i in range(SIZE)]
    terms = [off[i] * off[j] * F.col("inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE)]
    return sum(terms[1:], terms[0])


def _regular(covariance: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse and log-determinant of a covariance with the variance of chance added."""
    full = covariance * CORE_SCALE + np.diag(noise)
    return np.linalg.inv(full), float(np.linalg.slogdet(full)[1])


@F.pandas_udf(StructType().add("inverse", ArrayType(DoubleType())).add("volume", DoubleType()))
def _inverted(covariances: pd.Series, noise: pd.Series) -> pd.DataFrame:
    found = [_regular(np.reshape(c, (SIZE, SIZE)), np.asarray(n)) for c, n in zip(covariances, noise)]
    return pd.DataFrame({"inverse": [i.ravel().tolist() for i, _ in found], "volume": [v for _, v in found]})


def _best_start(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
    """The best estimate of a sample over many starts: one from medians, the others from a few points drawn at random."""
    x, noise = np.stack(sample["x"]), np.asarray(sample["noise"].iloc[0])
    n, rng = len(x), np.random.default_rng(0)
    core = max(1, int(np.ceil(CORE_SHARE * n)))

    def step(mean: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        off = x - mean
        inner = x[np.argpartition(np.einsum("ij,jk,ik->i", off, inverse, off), core - 1)[:core]]
        return inner.mean(0), *_regular(np.cov(inner.T, bias=True), noise)

    quartiles = np.percentile(x, [25, 50, 75], axis=0)
    starts = [(quartiles[1], np.diag(1 / (((quartiles[2] - quartiles[0]) / 1.349) ** 2 + noise)))]
    for _ in range(STARTS):
        few = x[rng.choice(n, min(n, SIZE + 1), replace=False)]
        starts.append((few.mean(0), _regular(np.cov(few.T, bias=True), noise)[0]))
    # Two steps tell good starts from bad ones; the ten best go on until they stand still.
    found = sorted((step(*step(*start)[:2]) for start in starts), key=lambda f: f[2])[:10]
    for i, estimate in enumerate(found):
        while (better := step(*estimate[:2]))[2] < estimate[2] - 1e-9:
            estimate = better
        found[i] = estimate
    mean, inverse, volume = min(found, key=lambda f: f[2])
    return pd.DataFrame({"grp": [key[0]], "mean": [mean.tolist()], "inverse": [inverse.ravel().tolist()], "volume": [volume]})


def fit_groups(points: DataFrame) -> DataFrame:
    """MCD estimates of groups of points.

    ``points``, which should be cheap to read, has a text column ``grp``, a vector ``x`` and the vector ``shares_of`` of counts that its
    entries are shares of.  Returns one row per group: ``grp``, ``size``, ``mean``, ``inverse`` (of the covariance, row by row) and ``volume``,
    the logarithm of its determinant.
    """
    entries = range(SIZE)
    # The square root of a share of n has a variance of a quarter of 1 / n by chance, whatever the share.
    noise = F.array(*[1 / (4 * F.avg(F.col("shares_of")[i])) for i in entries])
    sizes = points.groupBy("grp").agg(F.count(F.lit(1)).alias("size"), noise.alias("noise")).checkpoint()
    drawn = points.withColumn("_draw", F.xxhash64(F.monotonically_increasing_id())).join(broadcast_if_small(sizes), "grp")
    sample = drawn.where(F.pmod("_draw", "size") < SAMPLE).select("grp", "x", "noise")
    start = sample.groupBy("grp").applyInPandas(_best_start, "grp string, mean array<double>, inverse array<double>, volume double")
    # Estimates of a sample say where to begin; their determinants are not compared with those of all points.
    groups = start.join(sizes, "grp").withColumn("volume", F.lit(float("inf"))).checkpoint()
    for _ in range(MAX_STEPS):
        far = points.join(broadcast_if_small(groups), "grp").select("grp", "x", _distance().alias("far"))
        edge = far.groupBy("grp").agg(F.percentile_approx("far", CORE_SHARE, 1000).alias("edge")).checkpoint()
        core = far.join(broadcast_if_small(edge), "grp").where(F.col("far") <= F.col("edge"))
        sums = core.groupBy("grp").agg(
            F.array(*[F.avg(F.col("x")[i]) for i in entries]).alias("new_mean"),
            F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i in entries for j in entries]).alias("covariance"),
        )
        stepped = groups.join(sums, "grp").withColumn("new", _inverted("covariance", "noise"))
        better = F.col("new.volume") < F.col("volume")
        stepped = stepped.select(
            "grp", "size", "noise",
            *[F.when(better, F.col(new)).otherwise(F.col(old)).alias(old) for new, old in (("new_mean", "mean"), ("new.inverse", "inverse"), ("new.volume", "volume"))],
            (F.col("volume") - F.col("new.volume") > LEAST_GAIN).alias("moving"),
        ).checkpoint()
        groups = stepped.drop("moving")
        if not stepped.where("moving").limit(1).count():
            break
    return groups.drop("noise")


def judge(measured: DataFrame, by: tuple[str, str] = ("lang", "source"), least_group: int = 100) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to documents with ``stats``.

    A document is kept if it passes the plain limits and its squared distance from
    its group is at most ``MAX_DISTANCE``.  Estimates rest on all documents that pass
    the limits.  A language and source with fewer than ``least_group`` of them uses
    the estimate of the language, and a language with fewer that of all documents;
    with none at all, every document that passes is kept.  NULL in ``by`` is a value
    like any other.  Equal rows get equal verdicts.
    """
    checkpoint_dir(measured.sparkSession)
    first, second = by
    levels = [_group_key(0, F.col(first), F.col(second)), _group_key(1, F.col(first)), _group_key(2)]
    points = measured.where(~base_failed()).select(F.array(*levels).alias("levels"), *[c.alias(n) for c, n in zip(_features(), ("x", "shares_of"))]).checkpoint()
    fitted = fit_groups(points.select(F.explode("levels").alias("grp"), "x", "shares_of"))
    known = fitted.where((F.col("size") >= least_group) | F.col("grp").startswith("2")).select("grp", "mean", "inverse")
    choice = points.select("levels").distinct().select(F.col("levels")[0].alias("own"), F.posexplode("levels").alias("level", "grp"))
    chosen = (
        choice.join(known, "grp")
        .groupBy("own")
        .agg(F.min_by(F.struct("mean", "inverse"), "level").alias("fit"))
        .select(F.col("own").alias("_own"), "fit.*")
        .checkpoint()
    )
    columns = [F.col(f"d.{c}") for c in measured.columns]
    joined = measured.withColumns({"_own": levels[0], "x": _features()[0]}).alias("d").join(broadcast_if_small(chosen), "_own", "left")
    return joined.select(
        *columns, base_failed("d.stats").alias("base_failed"), _distance().alias("distance")
    ).withColumn("kept", ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= MAX_DISTANCE))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with their own columns only, whatever those are called."""
    packed = docs.select(F.struct("*").alias("doc"), "lang", "source")
    return judge(with_statistics(packed, "doc.text")).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    checkpoint_dir(spark)
    measured = with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text").checkpoint()
    counts = [F.col(f"stats.{k}") for k in STATISTICS[:5]]
    return judge(measured).select("doc_id", *counts, "base_failed", "kept", "distance")
