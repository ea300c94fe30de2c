"""Column profiles and user sessions, against SQL and on small odd tables."""

import datetime as dt
import json

import pytest

from duck import assert_same
from tidewater.plans import profiles, sessions


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_column_profile_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(profiles.table_column_profile(spark, data), profiles.TABLE_COLUMN_PROFILE_SQL, data)


def test_profile_of_an_empty_table(spark):
    rows = profiles.profile_columns(spark.createDataFrame([], "`a.b` int, t timestamp_ntz"), "empty").collect()
    assert [tuple(r) for r in rows] == [("empty", "a.b", 0, 0, 0, None, None), ("empty", "t", 0, 0, 0, None, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sessions_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(sessions.access_sessions(spark, data), sessions.ACCESS_SESSIONS_SQL, data)


def test_session_gaps(spark):
    """Log lines made up for the test: exactly 30 minutes apart, then a microsecond more, across midnight."""
    line = '{{"user": 1, "ts": "{}", "ips": {}}}'
    payloads = [
        line.format("2024-01-01T23:40:00.000000", '[" 10.0.0.1", null, ""]'),
        line.format("2024-01-02T00:10:00.000000", '["10.0.0.1 ", "10.0.0.2"]'),
        line.format("2024-01-02T00:10:00.000000", '["10.0.0.1 ", "10.0.0.2"]'),
        line.format("2024-01-02T00:40:00.000001", "null"),
        '{"user": null, "ts": "2024-01-02T00:41:00.000000"}',
        '{"user": 1}',
        "{",
        None,
    ]
    got = sessions.user_sessions(spark.createDataFrame([(p,) for p in payloads], "payload string")).collect()
    at = lambda *t: dt.datetime(2024, 1, *t)
    assert sorted(map(tuple, got)) == [
        (1, at(1, 23, 40), at(2, 0, 10), 2, 2),
        (1, at(2, 0, 40, 0, 1), at(2, 0, 40, 0, 1), 1, 0),
    ]


def _log(spark, *lines):
    """Log lines made up for the test: user, time of 1 January 2024 and addresses."""
    payloads = [(json.dumps({"user": user, "ts": f"2024-01-01T{time}", "ips": ips}),) for user, time, ips in lines]
    return spark.createDataFrame(payloads, "payload string")


def test_addresses_that_return_in_a_later_half_hour_count_once(spark):
    log = _log(
        spark,
        (1, "10:10:00", ["a", "b"]), (1, "10:20:00", ["b", " b", None]), (1, "10:35:00", []), (1, "11:01:00", ["a", "c"]),
        (1, "12:00:00", ["a", "b"]), (1, "12:01:00", ["b", ""]), (2, "10:10:00", ["a"]), (2, "10:50:00", None),
        (None, "10:10:00", ["a"]),
    )
    at = lambda *t: dt.datetime(2024, 1, 1, *t)
    assert sorted(map(tuple, sessions.user_sessions(log).collect())) == [
        (1, at(10, 10), at(11, 1), 4, 3), (1, at(12), at(12, 1), 2, 2), (2, at(10, 10), at(10, 10), 1, 1), (2, at(10, 50), at(10, 50), 1, 0),
    ]


def test_lines_move_before_their_addresses_are_expanded(spark):
    found = sessions.user_sessions(_log(spark, (1, "10:10:00", ["a", "b"])))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(found).index("Generate explode") < plan(found).index("Join Inner")
    assert "Join" not in plan(found.select("user", "started", "ended"))
