"""Property checks against simple references."""

import fnmatch
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.text import glob_to_regex

NAME_CHARS = st.sampled_from(list("ab_.-1 %*?"))
PATTERN_PARTS = st.sampled_from(["a", "b", "_", ".", "*", "?", "[ab]", "[!a]", "1", "%", " "])


@settings(max_examples=400, deadline=None)
@given(st.lists(PATTERN_PARTS, min_size=1, max_size=6).map("".join), st.lists(NAME_CHARS, max_size=8).map("".join))
def test_glob_translation_agrees_with_fnmatch(pattern, name):
    assert bool(re.match(glob_to_regex(pattern), name, re.DOTALL)) == fnmatch.fnmatchcase(name, pattern)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=300, unique=True), st.integers(2, 9))
def test_row_index_matches_sorted_order(spark, values, parts):
    from tidewater.operators.indexing import with_row_index

    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [(r.idx, r.v) for r in with_row_index(df, "v", partitions=parts).collect()]
    assert sorted(got) == list(enumerate(sorted(values)))
