"""Each command-line job, started as a user would, on small inputs made up for the tests."""

import gzip
import os

import pytest

from tidewater.jobs import main
from tidewater.plans import tables


@pytest.fixture()
def zone(spark, workdir):
    def put(path, data):
        full = os.path.join(workdir, "zone", path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as out:
            out.write(data)

    put("inbound/scores/d/data/scores_a.csv", b"player_id,runs,season\n1,5,2020\n9,5,2020\n")
    put("packed/scores_b.csv.gz", gzip.compress(b"x\n"))
    put("registry/2024-01-01/registry_a.xml", b"<registry><Player><player_id>2</player_id><player_name>Bo</player_name></Player></registry>")
    players = "player_id bigint, name string, team string, debut_season int, updated_at timestamp_ntz"
    spark.createDataFrame([(1, "Al", None, None, None)], players).write.parquet(f"{workdir}/players")
    contract = "contract_id int, glob_pattern string, header_string string, delimiter string"
    spark.createDataFrame([(1, "scores_*", "p,r,s", ",")], contract).write.parquet(f"{workdir}/contracts")
    return workdir


@pytest.mark.parametrize(
    ("job", "places", "rows"),
    [
        ("latest", ["zone", "out"], 2),
        ("consolidate", ["zone", "out"], 2),
        ("conform", ["zone", "contracts", "out"], 2),
        ("validate-scores", ["zone", "players", "out", "rejected", "report"], 1),
        ("refresh-players", ["zone", "players", "out"], 2),
    ],
)
def test_jobs_that_write_a_table(spark, zone, job, places, rows):
    assert main([job, *[f"{zone}/{p}" for p in places]]) == 0
    assert spark.read.parquet(f"{zone}/out").count() == rows


def test_expand_gzip(spark, zone):
    assert main(["expand-gzip", f"{zone}/zone", f"{zone}/out"]) == 0
    assert open(f"{zone}/out/packed/scores_b.csv").read() == "x\n"


def test_catalog_jobs(spark, workdir, capfd):
    db = tables.scratch_database(spark, "jobs")
    rows = spark.createDataFrame([(i, f"2024-0{i}-01") for i in (1, 2, 3)], "id int, day string").selectExpr("id", "CAST(day AS date) AS day")
    tables.load_partitioned(rows, f"{db}.t", ["day"])
    left = lambda: sorted(r.id for r in spark.table(f"{db}.t").collect())
    assert main(["purge", "day", "2024-02-01", f"{db}.t"]) == 0
    assert left() == [2, 3]
    assert main(["drop-partition", f"{db}.t", "--where", "day=2024-03-01"]) == 0
    assert left() == [2]
    assert main(["compact", f"{db}.t"]) == 0
    assert main(["export-csv", f"{db}.t", f"{workdir}/t.csv", "id"]) == 0
    assert open(f"{workdir}/t.csv").read() == "idx,id,day\n0,2,2024-02-01\n"
    assert main(["locations", f"{db}.t"]) == 0
    assert f"{db}.t" in capfd.readouterr().out
