"""Repeated stretches of lines, erased users and repaired partitions on small made-up inputs."""

import datetime as dt
import random

import pytest

from tidewater.plans import erasure, maintenance, overlaps, tables
from tidewater.sinks.files import hadoop_path


def _repeated(later, earlier, length):
    """Lines of ``later`` inside stretches of ``length`` lines that ``earlier`` has too."""
    known = {tuple(earlier[i : i + length]) for i in range(len(earlier) - length + 1)}
    inside = set()
    for i in range(len(later) - length + 1):
        if tuple(later[i : i + length]) in known:
            inside |= set(range(i, i + length))
    return len(inside)


@pytest.mark.parametrize("length", [1, 2, 5, 7])
def test_repeated_lines_equal_a_plain_search(spark, monkeypatch, length):
    monkeypatch.setattr(overlaps, "SEGMENT", 16)
    draw = random.Random(length)
    base = [str(draw.randrange(4)) for _ in range(60)]
    texts = {"a": base, "b": base[20:50] + ["x"] + base[:9], "c": ["y"], "d": base[3:40], "e": [], "f": [""] * 20, "g": [""] * 9}
    ages = {"a": 3, "b": 3, "c": 1, "d": 2, "e": 1, "f": 5, "g": 4}
    lines = [(p, i + 2, line) for p, text in texts.items() for i, line in enumerate(text)]
    got = overlaps.repeated_lines(
        spark.createDataFrame(lines, "path string, line_no bigint, line string"),
        spark.createDataFrame(list(ages.items()), "path string, modified_at int"),
        length,
    )
    expected = {
        (b, a, len(texts[b]), n)
        for a in texts for b in texts
        if (ages[a], a) < (ages[b], b) and (n := _repeated(texts[b], texts[a], length))
    }
    assert sorted(map(tuple, got.collect())) == sorted(expected)


OLD, SINCE = dt.date(2024, 1, 1), dt.date(2024, 7, 1)


def _log(spark):
    lines = [
        (1, '{"user": 1}', OLD), (2, '{"user": 2}', OLD), (3, "{", OLD), (4, None, OLD),
        (5, '{"user": 2}', OLD + dt.timedelta(1)), (6, '{"user": 1}', OLD + dt.timedelta(2)),
        (7, '{"user": 1}', SINCE), (8, "", SINCE), (9, '{"user": 2}', None),
    ]
    name = f"{tables.scratch_database(spark, 'erase')}.lines"
    tables.load_partitioned(spark.createDataFrame(lines, "user int, payload string, day date"), name, ["day"])
    return name


REPORT = {(OLD, 3, 1), (OLD + dt.timedelta(1), 1, 0), (OLD + dt.timedelta(2), 0, 1), (SINCE, 0, 2), (None, 0, 1)}


def test_erasure_deletes_files_and_runs_again_without_change(spark, workdir):
    name = _log(spark)
    place = tables.table_locations(spark, [name]).first().location
    untouched = spark.table(name).where("user IN (6, 7, 8)").select("_metadata.file_path").distinct().collect()
    for work in ("first", "first", "second"):
        report = erasure.erase_inactive_users(spark, name, SINCE, f"{workdir}/{work}")
        assert {r.user for r in spark.table(name).collect()} == {1, 6, 7, 8, 9}
        if work == "first":
            assert set(map(tuple, report.collect())) == REPORT
        else:
            assert not report.where("deleted > 0").count()
    assert {r.user for r in spark.read.parquet(place).collect()} == {1, 6, 7, 8, 9}
    assert spark.table(name).where("user IN (6, 7, 8)").select("_metadata.file_path").distinct().collect() == untouched


def test_erasure_goes_on_after_a_failure(spark, workdir, monkeypatch):
    name = _log(spark)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "_spec", fail)
        with pytest.raises(OSError):
            erasure.erase_inactive_users(spark, name, SINCE, f"{workdir}/w")
    tables.drop_partitions(spark, [name], {"day": OLD})  # as if the job had stopped between deleting and writing a day
    spark.catalog.refreshTable(name)
    assert set(map(tuple, erasure.erase_inactive_users(spark, name, SINCE, f"{workdir}/w").collect())) == REPORT
    assert {r.user for r in spark.table(name).collect()} == {1, 6, 7, 8, 9}


def test_repair_matches_the_catalog_to_the_folders(spark, workdir):
    name = f"{tables.scratch_database(spark, 'repair')}.t"
    rows = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "c/d=%"), (4, None), (5, "+")], "id int, k string")
    tables.create_partitioned_table(spark, name, rows.schema, ["k"], location=f"{workdir}/t")
    tables.append_by_position(rows, name)
    tables.drop_partitions(spark, [name], {"k": "c/d=%"})
    fs, gone = hadoop_path(spark, f"{workdir}/t/k=+")
    assert fs.delete(gone, True)
    found = {tuple(r) for r in maintenance.repair_partitions(spark, name).collect()}
    assert found == {("a b", "kept", 2), ("c/d=%", "added", 1), (None, "kept", 1), ("+", "removed", 0)}
    assert {r.id for r in spark.table(name).collect()} == {1, 2, 3, 4}
    assert {r.action for r in maintenance.repair_partitions(spark, name).collect()} == {"kept"}
