"""Hard negatives against a search over all pairs.  All vectors are made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives
from tidewater.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<float>, anchor boolean, part string"


def all_pairs(rows, positives, negatives):
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows}
    found = set()
    for anchor, label, _, is_anchor, _ in rows:
        if not is_anchor:
            continue
        score = {i: sum(a * b for a, b in zip(vectors[anchor][1], v)) for i, (_, v) in vectors.items()}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if i != anchor and vectors[i][0] == label][:positives]:
            hard = [i for i in ranked if vectors[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(anchor, p, rank, n, score[p], score[n]) for rank, n in enumerate(hard[:negatives], 1)}
    return found


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "CHUNK", 50)


@pytest.mark.parametrize("spread", [0.02, 0.6])
def test_like_a_search_over_all_pairs(spark, small_blocks, spread):
    """Close vectors are ruled out by their bounds, scattered ones are not."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, spread) for x in centres[i % 4]], i % 9 == 0, "") for i in range(300)]
    rows += [(i, i % 2, rows[0][2], i == 901, "") for i in range(900, 930)]  # ties
    frame = spark.createDataFrame(rows, SCHEMA)
    rows = [tuple(r) for r in frame.collect()]
    assert {tuple(r) for r in mine_hard_negatives(frame, F.col("anchor"), 4, 3).collect()} == all_pairs(rows, 4, 3)


def test_bounds_spare_scores():
    import numpy as np

    rng = np.random.default_rng(0)
    anchors = 100 + rng.normal(0, 0.1, (20, 8))
    order, parents = hard_negatives._spanning_tree(anchors)
    anchors = anchors[order]
    vectors = rng.normal(0, 50, (500, 8))
    scores = hard_negatives._Scores(vectors, anchors, parents, np.linalg.norm(anchors - anchors[parents], axis=1))
    for i in range(20):
        low, high = scores.bounds(i)
        exact = vectors @ anchors[i]
        assert ((low <= exact + 1e-6) & (exact <= high + 1e-6)).all()
    assert (high >= np.sort(low)[-5]).mean() < 0.1


def test_rows_that_take_no_part_and_repeated_rows(spark, small_blocks):
    good = [(1, 0, [1.0, 0.0], True, ""), (2, 0, [0.9, 0.0], False, ""), (3, 1, [0.8, 0.5], False, ""), (4, 1, [0.85], False, "")]
    odd = [
        (5, None, [1.0, 1.0], False, ""), (6, 1, None, False, ""), (7, 1, [None, 1.0], False, ""), (8, 1, [math.inf, 1.0], False, ""),
        (9, 1, [math.nan], False, ""), (None, 1, [0.89], False, ""), (10, 1, [], True, ""), good[2], good[1],
    ]
    found = mine_hard_negatives(spark.createDataFrame(good + odd, SCHEMA), F.col("anchor")).collect()
    # Vector 10 has no component, so all its scores are 0; vector 4 counts as [0.85, 0].
    zero = {(10, p, rank, n, 0, 0) for p in (3, 4) for rank, n in enumerate((1, 2), 1)}
    assert {tuple(r) for r in found} == {(1, 2, 1, 4, 256 * 230, 256 * 217), (1, 2, 2, 3, 256 * 230, 256 * 204)} | zero


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("anchor")).collect() == []
