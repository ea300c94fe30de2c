import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import types as T

from tidewater.plans import exports, tables

from duck import assert_same

SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("debut_season", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ODD_VALUES = [
    (3, "  padded  ", "", 2001, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
    (1, 'say "hi", ok', None, None, dt.datetime(2024, 1, 2)),
    (2, "Zoë Müller", "multi\nline", 1999, dt.datetime(2024, 1, 3, 4, 5, 6, 1)),
    (10, "", "x,y", 2005, dt.datetime(2024, 1, 4)),
]


def test_single_csv_round_trips_and_is_one_file(spark, workdir):
    df = spark.createDataFrame(ODD_VALUES, SCHEMA).repartition(3)
    target = f"{workdir}/out/players.csv"
    back = exports.export_single_csv(df, target, "player_id")
    files = [f for f in os.listdir(f"{workdir}/out")]
    assert files == ["players.csv"]
    with open(target, encoding="utf-8") as f:
        assert f.readline() == "idx,player_id,name,team,debut_season,updated_at\n"
    got = [tuple(r) for r in back.collect()]
    expected = [(i,) + row for i, row in enumerate(sorted(ODD_VALUES))]
    assert got == expected


def test_gzip_parts_overwrite_with_headers(spark, workdir, sf001):
    folder = f"{workdir}/innings"
    innings = spark.read.parquet(f"{sf001}/innings.parquet")
    exports.export_gzip_parts(innings.limit(10), folder)
    back = exports.export_gzip_parts(innings.repartition(3), folder)
    parts = glob.glob(f"{folder}/part-*")
    assert parts and all(p.endswith(".csv.gz") for p in parts)
    for p in parts:
        with gzip.open(p, "rt") as f:
            assert f.readline().strip() == ",".join(innings.columns)
    assert_same(back, exports.TABLE_GZIP_CSV_EXPORT_SQL, sf001)


def test_partitioned_load_by_position_and_names(spark, sf001):
    db = tables.scratch_database(spark, "t")
    innings = spark.read.parquet(f"{sf001}/innings.parquet")
    a = tables.load_partitioned(innings, f"{db}.a", ["season"], by="position")
    b = tables.load_partitioned(innings, f"{db}.b", ["season"], by="names")
    assert_same(a, tables.INNINGS_TABLE_LOAD_SQL, sf001)
    assert_same(b, tables.INNINGS_TABLE_LOAD_SQL, sf001)
    tables.append_by_position(innings, f"{db}.a")
    assert spark.table(f"{db}.a").count() == 2 * innings.count()
    seasons = spark.sql(f"SHOW PARTITIONS {db}.a").count()
    assert seasons == innings.select("season").distinct().count()


def test_drop_partitions_checks_first(spark, sf001):
    db = tables.scratch_database(spark, "d")
    innings = spark.read.parquet(f"{sf001}/innings.parquet")
    tables.load_partitioned(innings, f"{db}.m", ["season"])
    tables.load_partitioned(innings.where("season <> 2010"), f"{db}.n", ["season"])
    before = spark.table(f"{db}.m").count()
    with pytest.raises(LookupError):
        tables.drop_partitions(spark, [f"{db}.m", f"{db}.n"], {"season": 2010})
    assert spark.table(f"{db}.m").count() == before
    location = tables.table_locations(spark, [f"{db}.m"]).first().location.replace("file:", "")
    assert os.path.isdir(f"{location}/season=2010")
    assert tables.drop_partitions(spark, [f"{db}.m", f"{db}.n"], {"season": 2010}, if_exists=True) == [f"{db}.m"]
    assert spark.table(f"{db}.m").where("season = 2010").count() == 0
    assert not os.path.exists(f"{location}/season=2010")


def test_drop_keeps_external_files(spark, sf001, workdir):
    db = tables.scratch_database(spark, "e")
    innings = spark.read.parquet(f"{sf001}/innings.parquet")
    tables.create_partitioned_table(spark, f"{db}.x", innings.schema, ["season"], location=f"{workdir}/x")
    tables.append_by_position(innings, f"{db}.x")
    tables.drop_partitions(spark, [f"{db}.x"], {"season": 2010})
    assert os.path.isdir(f"{workdir}/x/season=2010")
    assert spark.table(f"{db}.x").where("season = 2010").count() == 0


def test_replace_partition_is_rerunnable(spark, sf001):
    db = tables.scratch_database(spark, "r")
    innings = spark.read.parquet(f"{sf001}/innings.parquet")
    tables.load_partitioned(innings, f"{db}.i", ["season"])
    fresh = innings.where("season = 2020").distinct()
    for _ in range(2):
        tables.replace_partition(spark, f"{db}.i", {"season": 2020}, fresh)
    sql = "SELECT * FROM innings WHERE season <> 2020 UNION ALL SELECT DISTINCT * FROM innings WHERE season = 2020"
    assert_same(spark.table(f"{db}.i").select(*innings.columns), sql, sf001)


def test_locations_ignore_a_location_column(spark, sf001):
    db = tables.scratch_database(spark, "l")
    players = spark.read.parquet(f"{sf001}/players.parquet")
    players.withColumnRenamed("team", "Location").write.saveAsTable(f"{db}.p")
    got = tables.table_locations(spark, [f"{db}.p"]).collect()
    assert got[0].location.endswith("/p") and "string" not in got[0].location
    with pytest.raises(Exception):
        tables.table_locations(spark, [f"{db}.missing"]).collect()


def test_text_like_the_null_marker_survives(spark, workdir):
    rows = [(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, "a\\N")]
    df = spark.createDataFrame(rows, "id bigint, t string")
    got = exports.export_single_csv(df, f"{workdir}/t.csv", "id", index=None).collect()
    assert sorted(map(tuple, got)) == rows


def test_single_csv_never_replaces_an_existing_file(spark, workdir):
    from tidewater.sinks.csv import write_single_csv

    target = f"{workdir}/keep.csv"
    with open(target, "w") as f:
        f.write("precious\n")
    with pytest.raises(FileExistsError):
        write_single_csv(spark.createDataFrame(ODD_VALUES, SCHEMA), target)
    with open(target) as f:
        assert f.read() == "precious\n"
    assert os.listdir(workdir) == ["keep.csv"]


def test_players_export_matches_sql(spark, sf001, workdir):
    got = exports.players_single_csv(spark, sf001, f"{workdir}/players.csv")
    assert_same(got, exports.TABLE_SINGLE_CSV_EXPORT_SQL, sf001)
    assert_same(tables.innings_table_load(spark, sf001), tables.INNINGS_TABLE_LOAD_SQL, sf001)


def test_drop_string_partition_with_a_quote(spark, workdir):
    db = tables.scratch_database(spark, "s")
    df = spark.createDataFrame([(1, "a"), (2, "o'k"), (3, "o'k")], "id int, p string")
    tables.create_partitioned_table(spark, f"{db}.m", df.schema, ["p"])
    tables.append_by_position(df, f"{db}.m")
    tables.create_partitioned_table(spark, f"{db}.x", df.schema, ["p"], location=f"{workdir}/x")
    tables.append_by_names(df, f"{db}.x", ["p", "id"])
    assert tables.drop_partitions(spark, [f"{db}.m", f"{db}.x"], {"p": "o'k"}) == [f"{db}.m", f"{db}.x"]
    for t in ("m", "x"):
        assert sorted(tuple(r) for r in spark.table(f"{db}.{t}").collect()) == [(1, "a")]
    with pytest.raises(LookupError):
        tables.drop_partitions(spark, [f"{db}.m"], {"p": "o'k"})
