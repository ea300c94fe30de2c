"""Corrections, snapshot comparisons, subtotals and session peaks, on tables made up for the test and on generated ones."""

import datetime as dt
import random

import pytest
from duck import assert_same

from tidewater.operators.parallelism import tasks_for_rows
from tidewater.plans import corrections, sessions, snapshots, subtotals, tables
from tidewater.plans.maintenance import partition_files

SCHEMA = "id int, text string, k int"


def _table(spark, rows):
    name = f"{tables.scratch_database(spark, 'correct')}.t"
    tables.load_partitioned(spark.createDataFrame(rows, SCHEMA), name, ["k"])
    return name


def _rows(spark, name):
    return sorted(map(tuple, spark.table(name).collect()))


def _files(spark, name):
    return {r.file for r in spark.table(name).selectExpr("_metadata.file_path AS file").distinct().collect()}


CHANGES = [
    (1, "new text", 1, False),  # replaced
    (2, "b", 2, False),  # moved to another partition
    (5, "e", 9, None),  # added with a new partition
    (6, None, None, True),  # deleted, the last of its partition
    (7, None, None, True),  # deleted, but there is none
    (3, "c", 2, False),  # as it is
    (3, "c", 2, False),
]


def test_corrections_rewrite_only_what_they_change(spark):
    name = _table(spark, [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 4), (6, "f", 6)])
    before = _files(spark, name)
    changes = spark.createDataFrame(CHANGES, f"{SCHEMA}, deleted boolean")
    assert corrections.merge_corrections(spark, name, changes, "id") == 4
    assert _rows(spark, name) == [(1, "new text", 1), (2, "b", 2), (3, "c", 2), (4, "d", 4), (5, "e", 9)]
    assert [f for f in _files(spark, name) if f in before and "k=4" in f]
    after = _files(spark, name)
    assert corrections.merge_corrections(spark, name, changes, "id") == 0 and _files(spark, name) == after


def test_corrections_finish_after_a_failure(spark, monkeypatch):
    name = _table(spark, [(i, "x", i % 4) for i in range(40)])
    changes = spark.createDataFrame([(i, "y", (i + 1) % 4, False) for i in range(40)], f"{SCHEMA}, deleted boolean")
    real, calls = corrections.point_partition, []

    def fails_at_the_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        real(*args)

    monkeypatch.setattr(corrections, "point_partition", fails_at_the_third)
    with pytest.raises(RuntimeError):
        corrections.merge_corrections(spark, name, changes, "id")
    monkeypatch.undo()
    spark.catalog.refreshTable(name)
    corrections.merge_corrections(spark, name, changes, "id")
    assert _rows(spark, name) == [(i, "y", (i + 1) % 4) for i in range(40)]
    assert partition_files(spark, name).count() == 4


def test_two_corrections_for_one_key_are_refused(spark):
    name = _table(spark, [(1, "a", 1)])
    changes = spark.createDataFrame([(1, "b", 1, False), (1, "c", 1, False)], f"{SCHEMA}, deleted boolean")
    with pytest.raises(ValueError):
        corrections.merge_corrections(spark, name, changes, "id")
    assert _rows(spark, name) == [(1, "a", 1)]


def test_snapshots_are_compared_by_key(spark):
    old = [(1, "a", 1), (2, None, 2), (3, "c", 3), (3, "c", 3), (4, "d", None), (None, "n", 1)]
    new = [(1, "a", 1), (2, "", 2), (3, "c", 3), (4, "D", 0), (5, "e", 5), (5, "e", 5), (None, "n", 1)]
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
    expected = {(2, "changed", ("text",)), (4, "changed", ("k", "text")), (5, "added", ())}
    found = lambda x, y: {(r.id, r.change, tuple(r.changed_columns)) for r in snapshots.diff_snapshots(x, y, "id").collect()}
    assert found(a, b) == expected
    assert found(b, a) == {(i, {"added": "removed"}.get(c, c), names) for i, c, names in expected}
    assert found(a, a) == set()
    assert found(a, a.drop("k")) == {(i, "changed", ("k",)) for i in (1, 2, 3, None)}


def test_equal_buckets_are_not_matched_row_by_row(spark):
    a = spark.range(1000).selectExpr("id", "id % 7 AS v")
    b = a.selectExpr("id", "if(id = 5, 0, v) AS v")
    assert snapshots._differing_buckets(*[s.selectExpr("*", "CAST(id % 10 AS int) AS _bucket") for s in (a, b)], ["id", "v"]).collect() == [(5,)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_their_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(subtotals.score_mart_subtotals(spark, data), subtotals.SCORE_MART_SUBTOTALS_SQL, data)
    assert_same(sessions.concurrent_sessions_peak(spark, data), sessions.CONCURRENT_SESSIONS_PEAK_SQL, data)


def test_peaks_of_sessions_across_midnight(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    times = [(at(1, 23), at(4, 1)), (at(2, 5), at(2, 5)), (at(2, 5, 30), at(2, 6)), (at(6, 23, 15), at(6, 23, 30))]
    got = sessions.session_peaks(spark.createDataFrame(times, "started timestamp_ntz, ended timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == [
        (dt.date(2024, 1, 1), 1, at(1, 23)), (dt.date(2024, 1, 2), 3, at(2, 5, 30)), (dt.date(2024, 1, 3), 1, at(3, 0)),
        (dt.date(2024, 1, 4), 1, at(4, 0)), (dt.date(2024, 1, 6), 1, at(6, 23, 15)), (dt.date(2024, 1, 7), 1, at(7, 0)),
    ]
    nothing = spark.createDataFrame([], "started timestamp_ntz, ended timestamp_ntz")
    assert sessions.session_peaks(nothing).collect() == []


def test_peaks_equal_a_count_at_every_instant(spark):
    draw = random.Random(5)
    begin = dt.datetime(2024, 1, 1, 22)
    starts = [begin + dt.timedelta(seconds=draw.randrange(4 * 3600)) for _ in range(400)]
    times = [(s, s + dt.timedelta(seconds=draw.randrange(3600))) for s in starts]
    still_open = lambda t: sum(s <= t <= e + dt.timedelta(minutes=30) for s, e in times)
    expected = []
    for day in (dt.date(2024, 1, 1), dt.date(2024, 1, 2)):
        instants = {dt.datetime.combine(day, dt.time()), *[s for s in starts if s.date() == day]}
        expected.append((day, *max(((still_open(t), t) for t in instants), key=lambda x: (x[0], -x[1].timestamp()))))
    got = sessions.session_peaks(spark.createDataFrame(times, "started timestamp_ntz, ended timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == expected


def test_minutes_are_summed_once(spark):
    moves = spark.createDataFrame([(0, 1), (1, 1), (1441, -1)], "minute bigint, change int")
    busy = sessions._busy_minutes(moves)
    assert busy._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [minute#") == 1
    assert sorted(map(tuple, busy.collect())) == [(0, 1, 1), (1, 1441, 2)]


def test_longer_logs_get_more_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [tasks_for_rows(spark.range(n), 10) for n in (0, 1001, 2002)] == [cores, 101, 201]
