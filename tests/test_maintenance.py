"""Partition purges, merged files, archive restores and checked score loads on small made-up inputs."""

import datetime as dt
import os
from collections import Counter

import pytest

from tidewater.plans import archives, maintenance, tables

DAY = dt.date(2024, 7, 1)


def _daily(spark, name, days):
    rows = [(i, d) for i, d in enumerate(days)]
    tables.load_partitioned(spark.createDataFrame(rows, "id int, day date"), name, ["day"])


def test_purge_checks_all_tables_then_drops_old_days(spark):
    db = tables.scratch_database(spark, "purge")
    old, new = DAY - dt.timedelta(1), DAY + dt.timedelta(1)
    _daily(spark, f"{db}.a", [old, old - dt.timedelta(400), DAY, None])
    _daily(spark, f"{db}.b", [DAY, new])
    tables.load_partitioned(spark.createDataFrame([(1, 2)], "id int, k int"), f"{db}.c", ["k"])
    with pytest.raises(ValueError):
        maintenance.purge_before(spark, [f"{db}.a", f"{db}.c"], "day", DAY)
    assert spark.table(f"{db}.a").count() == 4
    assert maintenance.purge_before(spark, [f"{db}.a", f"{db}.b"], "day", DAY) == {f"{db}.a": 2, f"{db}.b": 0}
    assert {r.day for r in spark.table(f"{db}.a").collect()} == {DAY, None}
    assert maintenance.purge_before(spark, [f"{db}.a", f"{db}.b"], "day", DAY) == {f"{db}.a": 0, f"{db}.b": 0}


def test_compaction_keeps_rows_and_ends_with_few_files(spark):
    name = f"{tables.scratch_database(spark, 'compact')}.t"
    part = spark.range(20_000).selectExpr("id", "uuid() AS text", "CAST(id % 2 AS int) AS k").checkpoint()
    tables.load_partitioned(part, name, ["k"])
    for _ in range(3):
        tables.append_by_position(part, name)
    before = Counter(map(tuple, spark.table(name).collect()))
    target = max(r.smallest_two for r in maintenance.partition_files(spark, name).collect())
    assert maintenance.compact_partitions(spark, name, target) >= 2
    assert Counter(map(tuple, spark.table(name).collect())) == before
    found = maintenance.partition_files(spark, name).collect()
    assert all(r.files == 1 or r.smallest_two > target for r in found)
    assert maintenance.compact_partitions(spark, name, target) == 0


def test_restore_takes_the_newest_export_of_each_folder(spark, workdir):
    def put(path, text, age):
        full = os.path.join(workdir, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as out:
            out.write(text)
        os.utime(full, (2_000_000 - age, 2_000_000 - age))

    put("in/1/data/old.csv", "id,at\n9,\n", 50)
    put("in/1/data/new.csv", "id,at\n1,2024-01-02T03:04:05.000006\n1,\n", 10)
    put("in/2/data/new.jsonl", '{"id": 2, "at": "2024-01-02T03:04:05.000006"}\n{"at": null}\n', 10)
    schema = spark.createDataFrame([], "id bigint, at timestamp_ntz").schema
    got = archives.restore_archive(spark, f"{workdir}/in", schema, f"{workdir}/out").collect()
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 6)
    assert Counter(map(tuple, got)) == Counter([(1, at), (1, None), (2, at), (None, None)])
