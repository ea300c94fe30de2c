"""Small golden and edge cases for the operators, with inputs built here."""

import datetime as dt
import gzip
import os

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import zero_pad
from tidewater.operators.counts import record_count
from tidewater.operators.periods import previous_period
from tidewater.operators.ranking import nth_by_key, nth_highest
from tidewater.operators.reshape import column_values, pivot_positions, position_label
from tidewater.plans import landing
from tidewater.sources.delimited import read_csv, read_xml_tables
from tidewater.sources.files import list_files


def test_filtered_count(spark):
    df = spark.createDataFrame([(100, 1), (150, 2), (99, 1), (99, 2), (200, 3), (None, 1), (100, None)], "col_value int, type int")
    assert record_count(df).first().rows == 7
    assert record_count(df, F.col("col_value") >= 100, "type = 1 OR type = 2").first().rows == 2


def test_ranks_by_key_and_by_total(spark):
    df = spark.createDataFrame([(1, 30), (2, 10), (3, 40), (4, 20)], "k int, total int")
    assert [r.k for r in nth_by_key(df, "k", 2).collect()] == [2]
    assert [r.k for r in nth_highest(df, "total", 2).collect()] == [1]
    tied = spark.createDataFrame([(1, 50), (2, 50), (3, 40), (4, 40)], "k int, total int")
    assert sorted(r.k for r in nth_highest(tied, "total", 2).collect()) == [3, 4]
    one = spark.createDataFrame([(1, 50)], "k int, total int")
    assert nth_by_key(one, "k", 2).count() == 0 and nth_highest(one, "total", 2).count() == 0


def test_previous_period_follows_order_not_input(spark):
    df = spark.createDataFrame([(1, 2019, 5), (1, 2016, 7)], "k int, year int, total int")
    got = {r.year: r.prev_period for r in previous_period(df, ["k"], "year").collect()}
    assert got == {2016: None, 2019: 2016}


def test_column_values_sorted_nulls_dropped(spark):
    df = spark.createDataFrame([(2,), (1,), (2,), (None,)], "v int")
    assert column_values(df, "v").first()["values"] == ["1", "2", "2"]


def test_pivot_sample(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 3, 30), ("a", 4, 40)], "key string, position int, value int")
    wide = pivot_positions(df, ["key"], "position", ["value"], 3, lambda i, v: f"Prefix_{position_label(i, 2)}")
    assert wide.columns == ["key", "Prefix_01", "Prefix_02", "Prefix_03"]
    assert tuple(wide.first()) == ("a", 10, None, 30)


def test_zero_pad_width_three(spark):
    df = spark.range(1, 101).select(zero_pad(F.col("id"), 3).alias("p"))
    got = [r.p for r in df.collect()]
    assert got[0] == "001" and got[-1] == "100" and len(got) == 100


def test_two_tables_in_one_xml_file(spark, workdir):
    path = f"{workdir}/two.xml"
    with open(path, "w") as f:
        f.write("<root><Table1><col1>a</col1><col2>b</col2></Table1><Table2><col1>c</col1><col2>d</col2></Table2></root>")
    schema = T.StructType([T.StructField("col1", T.StringType()), T.StructField("col2", T.StringType())])
    tables = read_xml_tables(spark, path, {"Table1": schema, "Table2": schema})
    assert [tuple(r) for r in tables["Table1"].collect()] == [("a", "b")]
    assert [tuple(r) for r in tables["Table2"].collect()] == [("c", "d")]


def _touch(root, name, text, mtime):
    full = os.path.join(root, name)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as f:
        f.write(text if isinstance(text, bytes) else text.encode())
    os.utime(full, (mtime, mtime))


def test_listing_keeps_odd_names_only(spark, workdir):
    _touch(workdir, "e.csv", "", 100)
    _touch(workdir, "_x.csv", "a\n", 100)
    _touch(workdir, "a b%.csv", "a\n", 100)
    assert [r.path for r in list_files(spark, workdir, "*.csv").collect()] == ["a b%.csv"]


def test_newest_file_tie_goes_to_smallest_path(spark, workdir):
    for name, t in (("a.csv", 100), ("b.csv", 200), ("c.csv", 200)):
        _touch(workdir, f"inbound/scores/d/{name}", f"h1,h2,h3\n{name},1,2\n", t)
    got = landing.load_latest_delivery(spark, workdir).collect()
    assert [(r.path, r.player_id) for r in got] == [("inbound/scores/d/b.csv", "b.csv")]


def test_gzip_files_only_and_named_without_suffix(spark, workdir):
    _touch(workdir, "in/scores_a.csv.gz", gzip.compress(b"h\n1\n"), 100)
    _touch(workdir, "in/scores_b.csv", "h\n2\n", 100)
    got = landing.expand_gzip(spark, workdir, f"{workdir}/out").orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [("scores_a.csv", 1, "h"), ("scores_a.csv", 2, "1")]


def test_csv_round_trip_of_awkward_text(spark, workdir):
    from tidewater.sinks.csv import NULL_MARKER, read_csv_export, write_csv_parts

    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType()),
                           T.StructField("ts", T.TimestampNTZType())])
    rows = [(1, "  padded ", dt.datetime(2024, 1, 1, 0, 0, 0, 1)), (2, "", None), (3, None, dt.datetime(2024, 1, 2)),
            (4, 'a "quoted", text', dt.datetime(2024, 1, 3)), (5, "two\nlines", dt.datetime(2024, 1, 4, 5, 6, 7, 890123))]
    df = spark.createDataFrame(rows, schema)
    write_csv_parts(df, f"{workdir}/csv", compression="none", null_value=NULL_MARKER)
    back = read_csv_export(spark, f"{workdir}/csv", schema, null_value=NULL_MARKER, multiline=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_multi_character_delimiter_read(spark, workdir):
    _touch(workdir, "l.dat", "a~|~b\n1~|~x|y\n", 100)
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    got = read_csv(spark, f"{workdir}/l.dat", schema, sep="~|~").collect()
    assert [(r.a, r.b) for r in got] == [("1", "x|y")]


def test_rootless_xml_fragment_fails_instead_of_null_rows(spark, workdir):
    from tidewater.sources.delimited import read_xml

    # A rootless fragment, made up for the test: two records with no enclosing element.
    path = f"{workdir}/fragment.xml"
    with open(path, "w") as f:
        f.write("<Team><team_code>A</team_code></Team>\n<Team><team_code>B</team_code></Team>\n")
    schema = T.StructType([T.StructField("team_code", T.StringType())])
    with pytest.raises(Exception):
        read_xml(spark, path, "Team", schema).collect()


def test_tar_member_lines_stream_every_line(spark, workdir):
    import io
    import tarfile

    from tidewater.sources.files import expand_tar_lines, list_files

    body = "".join(f"{i},x\r\n" for i in range(50_000)).encode() + b"\nlast"
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as t:
        for name, data in (("big.csv", body), ("notes.txt", b"skip\n")):
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    _touch(workdir, "a/scores.tar.gz", buf.getvalue(), 100)
    lines = expand_tar_lines(list_files(spark, workdir), ".csv")
    got = lines.orderBy("line_no").collect()
    assert len(got) == 50_002 and {r.member for r in got} == {"big.csv"}
    assert got[0].line == "0,x" and got[49_999].line == "49999,x" and got[50_000].line == "" and got[50_001].line == "last"


def test_parse_json_column_in_place(spark):
    from tidewater.functions.json import parse_json_column

    schema = T.StructType([T.StructField("user", T.LongType()), T.StructField("ips", T.ArrayType(T.StringType()))])
    df = spark.createDataFrame([(1, '{"user": 5, "ips": ["a"]}', "x")], "id int, j string, tail string")
    out = parse_json_column(df, "j", schema)
    assert out.columns == ["id", "user", "ips", "tail"]
    assert tuple(out.first()) == (1, 5, ["a"], "x")
    # A truncated value, made up for the test.
    bad = spark.createDataFrame([(2, '{"user": 5', "y")], "id int, j string, tail string")
    with pytest.raises(Exception):
        parse_json_column(bad, "j", schema).collect()
    assert parse_json_column(bad, "j", schema, mode="PERMISSIVE").first().user is None


def test_read_conformed_csv(spark, workdir):
    _touch(workdir, "d/src_1.csv", "COL1, col2\n1,2\n", 100)
    _touch(workdir, "d/src_2.csv", "3,4\n5,6\n", 100)
    _touch(workdir, "d/src_3.csv.gz", gzip.compress(b"x\n"), 100)
    got = sorted(tuple(r) for r in landing.read_conformed_csv(spark, workdir, "src_*", "col1,col2").collect())
    assert got == [("d/src_1.csv", "1", "2"), ("d/src_2.csv", "5", "6")]
