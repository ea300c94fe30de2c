"""Deliveries and their registries, on file listings made up for the test."""

import datetime as dt

from tidewater.streaming import jobs
from tidewater.streaming.releases import release_deliveries

DAY = dt.datetime(2024, 3, 5, 12)
SCHEMA = "path string, size bigint, modified_at timestamp_ntz"


def score(name, hours, day="2024-03-05", size=9):
    return (f"inbound/scores/{day}/data/{name}", size, DAY + dt.timedelta(hours=hours))


def registry(name, hours, day="2024-03-05"):
    return (f"registry/{day}/{name}", 5, DAY + dt.timedelta(hours=hours))


def test_deliveries_are_released_whichever_file_comes_first(spark, workdir):
    def run(scores, registries):
        for name, rows in (("scores", scores), ("registries", registries)):
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/{name}")
        streams = [jobs.watch_parquet(spark, f"{workdir}/{name}", spark.createDataFrame([], SCHEMA).schema, 1) for name in ("scores", "registries")]
        found = release_deliveries(*streams, f"{workdir}/out", f"{workdir}/checkpoint", state_partitions=2)
        return {(r.path.rsplit("/", 1)[1], r.registry_path and r.registry_path.rsplit("/", 1)[1], r.ready_at and (r.ready_at - DAY).total_seconds() / 3600) for r in found.collect()}

    ignored = [score("empty.csv", 0, size=0), score(".hidden.csv", 0), score("_x.csv", 0), score("y.csv.gz", 0), ("inbound/roster/2024-03-05/z.csv", 9, DAY)]
    first = run([*ignored, score("a.csv", 0), score("late.csv", 1), score("b.csv", 10)], [registry("r1.xml", 5), registry("other.xml", 5, "2024-03-06")])
    matched = {("a.csv", "r1.xml", 5), ("late.csv", "r1.xml", 5), ("b.csv", "r1.xml", 10)}
    assert first == matched
    # 48 hours after a.csv is near enough, a second more is not.
    second = run([score("c.csv", 53), score("d.csv", 53.5)], [registry("r2.xml", 48)])
    matched |= {("a.csv", "r2.xml", 48), ("late.csv", "r2.xml", 48), ("b.csv", "r2.xml", 48), ("c.csv", "r1.xml", 53), ("c.csv", "r2.xml", 53), ("d.csv", "r2.xml", 53.5)}
    assert second == matched
    # A file whose registry never comes is reported while it waits, and still when both streams have moved on.
    third = run([score("alone.csv", 60, "2024-03-07")], [registry("r3.xml", 60, "2024-03-20")])
    assert third == matched | {("alone.csv", None, None)}
    assert run([score("e.csv", 900)], [registry("r4.xml", 900)]) == matched | {("alone.csv", None, None), ("e.csv", "r4.xml", 900)}
