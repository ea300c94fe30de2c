"""Which payloads count as valid, and inputs that used to be cut or dropped.  All payloads and lines are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.payloads import address_occurrences, parse_strict, with_parsed_payload
from tidewater.functions.text import first_line_raw
from tidewater.streaming import jobs

VALID = {
    '{"user": 1, "ts": "2024-01-02T03:04:05.000006", "ips": ["10.0.0.1"]}': (1, ["10.0.0.1"]),
    '{"user": "x", "ips": ["a"]}': (None, ["a"]),
    '{"user": 1, "ts": "2024-01-02T03:04:05", "ips": ["a"]}': (1, ["a"]),
    '{"user": 1, "ips": "10.0.0.1"}': (1, None),
    ' {"user": null, "ips": [null, ""]} ': (None, [None, ""]),
    "{}": (None, None),
    '{"user": 1, "user": 2, "ips": ["a"]}': (2, ["a"]),
    '{"user": 3, "more": {"k": 1, "k": 2}}': (3, None),
    '{"user": {"k": 1, "k": 2}, "ips": ["a"]}': (None, ["a"]),
}
INVALID = [
    None, "", "{", "[]", "1", "null", "{'user': 1}", '{"user": NaN}', '{"user": 1} more', '{"user": 1}{"user": 2}', '{"user": 1},{"user": 2}',
]


def test_a_payload_is_valid_if_it_is_one_json_object(spark):
    rows = with_parsed_payload(spark.createDataFrame([(p,) for p in [*VALID, *INVALID]], "payload string")).collect()
    assert {r["payload"]: (r["user"], r["ips"]) for r in rows if r["valid"]} == VALID


def test_strict_parsing_takes_every_valid_payload(spark):
    rows = spark.createDataFrame([(p,) for p in VALID], "payload string").select("payload", parse_strict("payload").alias("j")).select("payload", "j.*").collect()
    assert {r["payload"]: (r["user"], r["ips"]) for r in rows} == VALID


@pytest.mark.parametrize("payload", [p for p in INVALID if p])
def test_strict_parsing_fails_on_what_is_no_object(spark, payload):
    with pytest.raises(Exception):
        spark.createDataFrame([(payload,)], "payload string").select(parse_strict("payload").alias("j")).select("j.user").collect()


def test_addresses_are_expanded_with_one_parse(spark, sf001):
    parsed = with_parsed_payload(spark.read.parquet(f"{sf001}/ip_logs.parquet"))
    counts = address_occurrences(parsed, drop_empty=True, where=F.col("user").isNotNull()).groupBy("address").count()
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_first_line_of_a_long_file_keeps_its_characters(spark):
    bodies = [b"x" + "é".encode() * 40_000, b"x" + "é".encode() * 40_000 + b"\nrest", b"a\nb", b"\n", b""]
    rows = spark.createDataFrame([(bytearray(b),) for b in bodies], "content binary").select(first_line_raw("content")).collect()
    assert [r[0] for r in rows] == [b.decode()[: b.decode().find("\n") + 1] or b.decode() for b in bodies]


def test_a_future_date_drops_no_line_that_arrives_after_it(spark, workdir):
    line = lambda i, hour, event: (i, dt.datetime(2024, 1, 1, hour, 30), "c", f'{{"user": 1, "ts": "{event}", "ips": ["a"]}}')
    batches = [[line(1, 1, "2024-01-01T01:29:00")], [line(2, 1, "2031-01-01T00:00:00")], [line(3, 1, "2024-01-01T01:28:00")], [line(4, 2, "2024-01-01T01:40:00")]]
    for batch in batches:
        spark.createDataFrame(batch, jobs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/logs")
    stream = jobs.watch_parquet(spark, f"{workdir}/logs", jobs.LOG_SCHEMA, max_files_per_trigger=1)
    hits = jobs.hourly_address_hits(stream, f"{workdir}/hits", f"{workdir}/checkpoint", state_partitions=2).collect()
    assert {(r["window_start"].year, r["address"]): r["hits"] for r in hits} == {(2024, "a"): 3, (2031, "a"): 1}
