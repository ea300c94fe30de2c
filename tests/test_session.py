from tidewater.session import checkpoint_dir, scratch_path, table_path


def test_checkpoint_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == configured


def test_scratch_paths_are_fresh_and_under_the_checkpoint_dir(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/") + "/x-")


def test_table_path():
    assert table_path("/data/mart", "innings") == "/data/mart/innings.parquet"
    assert table_path("s3a://lake/mart/", "players") == "s3a://lake/mart/players.parquet"


def test_command_line_writes_a_report(spark, sf001, workdir):
    from tidewater.__main__ import REPORTS, main

    assert "season_totals_previous_year" in REPORTS
    assert main(["late_innings_report", "--data", sf001, "--out", f"{workdir}/late"]) == 0
    assert spark.read.parquet(f"{workdir}/late").count() == spark.read.parquet(f"{sf001}/innings.parquet").select("season").distinct().count()
