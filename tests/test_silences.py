"""Silent collectors, on log lines made up for the test."""

import datetime as dt

from tidewater.streaming import jobs
from tidewater.streaming.silences import collector_silences

START = dt.datetime(2024, 1, 1, 12)


def at(minutes, micros=0):
    return START + dt.timedelta(minutes=minutes, microseconds=micros)


def test_silences_are_reported_while_they_last_and_completed_later(spark, workdir):
    def run(*lines):
        rows = [(i, time, collector, "any text") for i, (collector, time) in enumerate(lines)]
        spark.createDataFrame(rows, jobs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/logs")
        stream = jobs.watch_parquet(spark, f"{workdir}/logs", jobs.LOG_SCHEMA, max_files_per_trigger=1)
        found = collector_silences(stream, f"{workdir}/silences", f"{workdir}/checkpoint", state_partitions=2)
        return {tuple(r) for r in found.collect()}

    # Exactly half an hour is no silence, and a microsecond more between two lines is one.
    first = run(("a", at(5)), ("a", at(0)), ("b", at(0)), ("b", at(30)), ("b", at(60, 1)), ("c", at(30, 1)), ("d", at(31)))
    lasting = {("a", at(5), None)}
    ended = {("b", at(30), at(60, 1))}
    assert first == lasting | ended
    # Each run is a restart from the checkpoint.
    second = run(("b", at(70)), ("d", at(61)))
    assert second == lasting | ended | {("c", at(30, 1), None)}
    third = run(("a", at(80)), ("e", at(500)))
    assert third == ended | {("a", at(5), at(80)), ("a", at(80), None), ("b", at(70), None), ("c", at(30, 1), None), ("d", at(61), None)}
