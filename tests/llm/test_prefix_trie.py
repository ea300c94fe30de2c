"""The prefix trie against one built with dictionaries.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, k1 string"


def plain_trie(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def rows(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in trie.collect())


@pytest.mark.parametrize("shard_members, queue_items", [(3, 2), (1000, 500_000)])
def test_like_a_trie_of_dictionaries(spark, shard_members, queue_items):
    rng = random.Random(5)
    conversations = {i * 700 - 900: [(rng.choice(["user", "assistant"]), rng.choice(["a", "é🙂", "", "long " * 9])) for _ in range(rng.randrange(7))] for i in range(60)}
    conversations |= {i: [("system", "same start"), ("user", "same question")] for i in range(100_000, 100_040)}
    turns = [(c, t, *turn, "x", None) for c, ts in conversations.items() for t, turn in enumerate(ts)]
    rng.shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5_000_000]], "conv_id bigint")
    trie = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, shard_members, queue_items)
    assert rows(trie) == plain_trie(conversations | {5_000_000: []})


def test_order_nulls_and_repeated_rows(spark):
    turns = [
        (1, 2, "user", "second", "", ""), (1, None, None, "first", "", ""), (1, 5, "user", None, "", ""), (1, 5, "user", None, "", ""),
        (None, 1, "user", "nobody's", "", ""), (2, 0, "", "first", "", ""),
    ]
    expected = plain_trie({1: [("", "first"), ("user", "second"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert rows(prefix_trie(spark.createDataFrame(turns, SCHEMA))) == expected


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_conversation_spans_many_tasks(spark):
    turns = [(1, i, "user", str(i), "", "") for i in range(3000)] + [(2, i, "user", str(i), "", "") for i in range(2990)]
    frame = spark.createDataFrame(turns, SCHEMA).repartition(8)
    assert rows(prefix_trie(frame)) == plain_trie({1: [("user", str(i)) for i in range(3000)], 2: [("user", str(i)) for i in range(2990)]})


def test_queue_keeps_its_order_when_it_spills():
    rng, queue, popped, pushed = random.Random(1), SpillingQueue(10), [], []
    for level in range(50):
        for _ in range(rng.randrange(40)):
            pushed.append((level + rng.randrange(1, 9), rng.randrange(5)))
            queue.push(pushed[-1])
        popped += queue.pop_up_to((level,))
    popped += queue.pop_up_to((1000,))
    assert popped == sorted(pushed) and not queue.runs
