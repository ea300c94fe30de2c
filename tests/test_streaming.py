import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.streaming import jobs

from duck import assert_same


def _stage(df, folder, time_col):
    df.repartition(1).sortWithinPartitions(time_col).write.mode("append").parquet(folder)


def test_season_totals_resume_without_double_counting(spark, workdir, sf001):
    innings = spark.read.parquet(f"{sf001}/innings.parquet")
    src, out, ckpt = f"{workdir}/src", f"{workdir}/totals", f"{workdir}/ckpt"
    cut = dt.datetime(2015, 1, 1)
    for part in (innings.where(F.col("loaded_at") < cut), innings.where(F.col("loaded_at") >= cut)):
        _stage(part, src, "loaded_at")
        result = jobs.running_season_totals(jobs.watch_parquet(spark, src, jobs.INNINGS_SCHEMA, max_files_per_trigger=1), out, ckpt)
    again = jobs.running_season_totals(jobs.watch_parquet(spark, src, jobs.INNINGS_SCHEMA, max_files_per_trigger=1), out, ckpt)
    sql = """SELECT player_id, season, CAST(SUM(runs) AS BIGINT) AS total, CAST(COUNT(*) AS BIGINT) AS innings
             FROM (SELECT DISTINCT * FROM innings WHERE player_id IS NOT NULL) GROUP BY player_id, season"""
    assert_same(result, sql, sf001)
    assert_same(again, sql, sf001)


def test_address_counts_and_quarantine(spark, workdir):
    t = dt.datetime(2024, 1, 1)
    # Log lines made up for the test; the second is deliberately truncated.
    rows = [
        (1, t, "a", json.dumps({"user": 1, "ips": [" x ", "x", None]})),
        (2, t + dt.timedelta(hours=1), "a", '{"user": 2, "ips": ["y"'),
        (3, t + dt.timedelta(hours=2), "a", json.dumps({"user": 3, "ips": ["y", ""]})),
    ]
    df = spark.createDataFrame(rows, jobs.LOG_SCHEMA)
    src = f"{workdir}/src"
    for i in range(3):
        _stage(df.where(F.col("log_id") == i + 1), src, "received_at")
        got = jobs.running_address_counts(
            jobs.watch_parquet(spark, src, jobs.LOG_SCHEMA, max_files_per_trigger=1), f"{workdir}/c", f"{workdir}/q", f"{workdir}/k"
        )
    assert {r.address: r["count"] for r in got.collect()} == {"x": 2, None: 0, "y": 1, "": 1}
    assert [r.log_id for r in spark.read.parquet(f"{workdir}/q").collect()] == [2]


def test_hourly_hits_drop_late_lines_only(spark, workdir):
    t = dt.datetime(2024, 3, 1, 10, 30)
    ts = lambda d: d.strftime("%Y-%m-%dT%H:%M:%S.%f")
    # Log lines made up for the test: on time, on time, 3 hours late, 1 hour 59 minutes late.
    rows = [
        (1, t, "a", json.dumps({"user": 1, "ts": ts(t - dt.timedelta(minutes=1)), "ips": ["p", "p"]})),
        (2, t + dt.timedelta(hours=5), "a", json.dumps({"user": 1, "ts": ts(t + dt.timedelta(hours=5)), "ips": ["p"]})),
        (3, t + dt.timedelta(hours=6), "a", json.dumps({"user": 1, "ts": ts(t + dt.timedelta(hours=3)), "ips": ["p"]})),
        (4, t + dt.timedelta(hours=6), "a", json.dumps({"user": 1, "ts": ts(t + dt.timedelta(hours=4, minutes=1)), "ips": ["p"]})),
    ]
    df = spark.createDataFrame(rows, jobs.LOG_SCHEMA)
    src = f"{workdir}/src"
    for ids in ([1], [2], [3, 4]):
        _stage(df.where(F.col("log_id").isin(ids)), src, "received_at")
        got = jobs.hourly_address_hits(jobs.watch_parquet(spark, src, jobs.LOG_SCHEMA, max_files_per_trigger=1), f"{workdir}/h", f"{workdir}/k")
    assert sorted((r.window_start.hour, r.hits) for r in got.collect()) == [(10, 2), (14, 1), (15, 1)]


def test_file_ingestion_exactly_once(spark, workdir):
    import os

    root = f"{workdir}/zone"

    def put(path, text):
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w") as f:
            f.write(text)

    put("inbound/scores/d1/data/scores_1.csv", "player_id,runs,season\n1,2,2020\n")
    fields = ["player_id", "runs", "season"]
    run = lambda: jobs.ingest_new_files(spark, f"{root}/inbound/scores/*/data", f"{workdir}/t", f"{workdir}/k", fields, root=root)
    run()
    put("inbound/scores/d2/data/late/scores_2.csv", "player_id,runs,season\n3,,2021\n")
    put("inbound/scores/d2/other/scores_3.csv", "player_id,runs,season\n9,9,2021\n")
    run()
    got = sorted(tuple(r) for r in run().collect())
    assert got == [("inbound/scores/d1/data/scores_1.csv", "1", "2", "2020"), ("inbound/scores/d2/data/late/scores_2.csv", "3", None, "2021")]


def test_season_totals_with_a_repeat_horizon(spark, workdir, sf001):
    innings = spark.read.parquet(f"{sf001}/innings.parquet")
    src = f"{workdir}/src"
    _stage(innings, src, "loaded_at")
    got = jobs.running_season_totals(
        jobs.watch_parquet(spark, src, jobs.INNINGS_SCHEMA, max_files_per_trigger=1), f"{workdir}/t", f"{workdir}/k", repeat_horizon="36500 days"
    )
    sql = """SELECT player_id, season, CAST(SUM(runs) AS BIGINT) AS total, CAST(COUNT(*) AS BIGINT) AS innings
             FROM (SELECT DISTINCT * FROM innings WHERE player_id IS NOT NULL) GROUP BY player_id, season"""
    assert_same(got, sql, sf001)


def test_update_log_snapshots_give_the_same_result(spark, workdir):
    from pyspark.sql import types as T

    from tidewater.streaming.sinks import UpdateLog

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    log = UpdateLog(f"{workdir}/log", ["k"], schema, compact_every=2)
    assert log.current(spark).count() == 0
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5), (None, 0)], [("b", 7)], []]
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, schema), i)
    got = {r.k: r.n for r in log.current(spark).collect()}
    assert got == {"a": 2, "b": 7, "c": 5, None: 0}
    assert log._latest_snapshot(spark) == 4
    log.write_batch(spark.createDataFrame([("a", 9)], schema), 4)
    assert {r.k: r.n for r in log.current(spark).collect()}["a"] == 9


def test_state_partitions_are_fixed_in_the_checkpoint(spark, workdir, sf001):
    import json as _json

    innings = spark.read.parquet(f"{sf001}/innings.parquet")
    _stage(innings, f"{workdir}/src", "loaded_at")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.running_season_totals(
        jobs.watch_parquet(spark, f"{workdir}/src", jobs.INNINGS_SCHEMA), f"{workdir}/t", f"{workdir}/k", state_partitions=3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with open(f"{workdir}/k/offsets/0") as f:
        metadata = _json.loads(f.read().splitlines()[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"
