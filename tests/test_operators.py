import re

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import glob_to_regex, normalize_header, zero_pad
from tidewater.operators.components import connected_components
from tidewater.operators.reshape import affix_columns, pivot_positions, reverse_token_columns, reverse_token_name
from tidewater.operators.sketches import frequent_values


def test_reverse_token_name():
    assert reverse_token_name("1_amt", "col") == "colamt1"
    assert reverse_token_name("a_b_c", "") == "cba"


def test_rename_collisions_fail(spark):
    df = spark.createDataFrame([(1, 2, 3)], "k int, `a_1` int, `1a` int")
    with pytest.raises(ValueError):
        reverse_token_columns(df, "x", keep=("k",))
    assert affix_columns(df, prefix="Prefix_", keep=("k",)).columns == ["k", "Prefix_a_1", "Prefix_1a"]
    with pytest.raises(ValueError):
        affix_columns(df.withColumnRenamed("1a", "Prefix_a_1"), prefix="Prefix_", keep=("k", "Prefix_a_1"))


def test_pivot_positions_fill_and_ignore(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 3, 30), (1, 3, 31), (1, 12, 99), (2, 2, None)], "k int, pos int, v int")
    wide = pivot_positions(df, ["k"], "pos", ["v"], 3, lambda i, v: f"v_{i}")
    got = {r.k: (r.v_1, r.v_2, r.v_3) for r in wide.collect()}
    assert got == {1: (10, None, 31), 2: (None, None, None)}


def test_zero_pad_never_truncates(spark):
    df = spark.createDataFrame([(5,), (12,), (123,)], "n int")
    assert [r.p for r in df.select(zero_pad("n", 2).alias("p")).collect()] == ["05", "12", "123"]


def test_glob_to_regex():
    rx = re.compile(glob_to_regex("scores_*.csv"))
    assert rx.match("scores_1.csv") and not rx.match("xscores_1.csv") and not rx.match("scores_1.csv.gz")
    assert re.match(glob_to_regex("a?[!x].txt"), "ab1.txt") and not re.match(glob_to_regex("a?[!x].txt"), "abx.txt")


@pytest.mark.parametrize(
    "line, matches",
    [
        ("col1,col2,col3\r\n", True),
        ("COL1, Col 2 ,col3", True),
        ("a,b,c", False),
        ("col2,col1,col3", False),
        ("col1,\tcol2,col3", False),
        ("﻿col1,col2,col3", False),
        ("1,2,3", False),
    ],
)
def test_header_normalization(spark, line, matches):
    df = spark.createDataFrame([(line,)], "h string")
    got = df.select((normalize_header("h") == normalize_header(F.lit("col1,col2,col3"))).alias("m")).first().m
    assert got is matches


def test_components_on_long_chain_and_isolated_pairs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 7), (7, 5), (9, 9)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert all(got[i] == 100 for i in range(100, 161))
    assert got[5] == 5 and got[7] == 5 and got[9] == 9


def test_frequent_values_threshold(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 10 + [(str(i),) for i in range(40)] + [(None,)], "v string")
    got = {r.v: r.n for r in frequent_values(df, "v", 0.1, "v", "n").collect()}
    assert got == {"a": 50, "b": 10}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find_on_random_graphs(spark, seed):
    import random

    rng = random.Random(seed)
    nodes = 300
    edges = [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(260)]
    parent = list(range(nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    seen = {n for e in edges for n in e}
    members = {}
    for n in seen:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == expected


def test_rolling_mean_with_a_hot_key_across_partitions(spark):
    from pyspark.sql import Window

    from tidewater.operators.rolling import rolling_mean

    rows = [(1, i, (i * 7) % 11 if i % 9 else None) for i in range(2000)]
    rows += [(k, i, k + i) for k in range(2, 40) for i in range(3)]
    rows += [(None, 0, 5)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = rolling_mean(df, "k", ["t"], "v", 4, out="m", position="p", partitions=13)
    w = Window.partitionBy("k").orderBy("t")
    expected = df.where("k IS NOT NULL").select(
        "k", "t", "v", F.row_number().over(w).alias("p"), F.avg("v").over(w.rowsBetween(-4, 0)).alias("m")
    )
    norm = lambda d: sorted((r.k, r.t, r.v, r.p, None if r.m is None else round(r.m, 9)) for r in d.collect())
    assert norm(got) == norm(expected)
    assert got.where("k = 1").count() == 2000


def test_rolling_mean_without_look_back(spark):
    from tidewater.operators.rolling import rolling_mean

    df = spark.createDataFrame([(1, 1, 4), (1, 2, None)], "k long, t long, v long")
    got = sorted(tuple(r) for r in rolling_mean(df, "k", ["t"], "v", 0, partitions=3).collect())
    assert got == [(1, 1, 4, 1, 4.0), (1, 2, None, 2, None)]
