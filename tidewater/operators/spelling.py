"""Join texts with those spelled most like them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _bound(i: Column, length: Column, parts: int) -> Column:
    """Where part ``i`` of a text of that length begins, if it is cut into parts of near equal length."""
    return F.floor(i * length / parts).cast("int")


def _cut(known: DataFrame, parts: int) -> DataFrame:
    """``known`` with each of a text's ``parts``."""
    rows = known.select("known", F.length("known").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("i"))
    start, end = _bound(F.col("i"), F.col("n"), parts), _bound(F.col("i") + 1, F.col("n"), parts)
    return rows.select("known", "n", "i", F.substring("known", start + 1, end - start).alias("part"))


def _pieces(texts: DataFrame, distance: int) -> DataFrame:
    """The pieces of a text that could be a part of a known one within ``distance``, by that one's length and part."""
    parts, length = distance + 1, F.length("text")
    rows = texts.select("text", F.explode(F.sequence(F.greatest(length - distance, F.lit(0)), length + distance)).alias("n"))
    rows = rows.select("text", "n", F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("i"))
    start, end = _bound(F.col("i"), F.col("n"), parts), _bound(F.col("i") + 1, F.col("n"), parts)
    rows = rows.select("text", "n", "i", (end - start).alias("size"), F.explode(F.sequence(start - distance, start + distance)).alias("at"))
    inside = (F.col("at") >= 0) & (F.col("at") + F.col("size") <= length)
    return rows.where(inside).select("text", "n", "i", F.substring("text", F.col("at") + 1, F.col("size")).alias("part")).distinct()


def closest_spellings(texts: DataFrame, known: DataFrame, max_distance: int = 3) -> DataFrame:
    """For each of ``texts`` (column ``text``) those of ``known`` (column ``known``) at the smallest edit distance: ``(text, known, distance)``.

    The distance counts single characters to insert, delete or replace.  Texts with nothing within ``max_distance`` have no row, and
    neither do NULLs.  Repeated texts count once.

    If two texts are at most d edits apart and one is cut into d + 1 parts, at least one part has no edit and stands in the other, no more than
    d places away.  So candidates come from an equality join on parts.  Small distances are tried first: their parts are long
    and rare, and most texts find their match there and are left out of the search for larger ones.
    """
    checkpoint_dir(texts.sparkSession)
    known = known.select("known").where("known IS NOT NULL").distinct().checkpoint()
    left = texts.select("text").where("text IS NOT NULL").distinct().checkpoint()
    found = left.join(known, left["text"] == known["known"]).select("text", "known", F.lit(0).alias("distance")).checkpoint()
    results = found
    for distance in range(1, max_distance + 1):
        left = left.join(found.select("text"), "text", "left_anti")
        candidates = _pieces(left, distance).join(_cut(known, distance + 1), ["n", "i", "part"]).select("text", "known").distinct()
        apart = F.levenshtein("text", "known", distance)
        # Nearer ones were found before, so what is within the distance is exactly at it.
        found = candidates.withColumn("distance", apart).where("distance >= 0").checkpoint()
        results = results.unionByName(found)
    return results
