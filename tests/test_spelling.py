"""Closest spellings against a comparison of all pairs.  All texts are made up for the test."""

import random

import pytest

from tidewater.operators import closest_spellings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_like_all_pairs(spark, max_distance):
    rng = random.Random(8)
    known = {"".join(rng.choice("abé🙂") for _ in range(rng.randrange(12))) for _ in range(60)} | {"x" * 300}
    texts = {"".join(rng.choice("abé🙂") for _ in range(rng.randrange(14))) for _ in range(60)} | {"", "x" * 298, "nothing like it"}
    expected = set()
    for text in texts:
        near = {k: edits(text, k) for k in known}
        least = min(near.values())
        if least <= max_distance:
            expected |= {(text, k, least) for k, d in near.items() if d == least}
    frame = lambda rows, name: spark.createDataFrame([(r,) for r in [*rows, *list(rows)[:5], None]], f"{name} string")
    found = closest_spellings(frame(texts, "text"), frame(known, "known"), max_distance).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
