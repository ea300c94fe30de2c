import pytest
from pyspark.sql import types as T

from tidewater.functions.payloads import parse_strict, with_parsed_payload
from tidewater.operators.arrays import element_frequency

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("collector", T.StringType(), False),
        T.StructField("payload", T.StringType()),
    ]
)

# The six payloads of a classic JSON sample, and how often each of their addresses occurs.
SAMPLE = [
    '{"user": 100, "ips": ["191.168.192.101", "191.168.192.103", "191.168.192.96", "191.168.192.99"]}',
    '{"user": 101, "ips": ["191.168.192.102", "191.168.192.105", "191.168.192.103", "191.168.192.107"]}',
    '{"user": 102, "ips": ["191.168.192.105", "191.168.192.101", "191.168.192.105", "191.168.192.107"]}',
    '{"user": 103, "ips": ["191.168.192.96", "191.168.192.100", "191.168.192.107", "191.168.192.101"]}',
    '{"user": 104, "ips": ["191.168.192.99", "191.168.192.99", "191.168.192.102", "191.168.192.99"]}',
    '{"user": 105, "ips": ["191.168.192.99", "191.168.192.99", "191.168.192.100", "191.168.192.96"]}',
]
SAMPLE_COUNTS = {
    "191.168.192.96": 3,
    "191.168.192.99": 6,
    "191.168.192.100": 2,
    "191.168.192.101": 3,
    "191.168.192.102": 2,
    "191.168.192.103": 2,
    "191.168.192.105": 3,
    "191.168.192.107": 3,
}


def _logs(spark, payloads):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, t, "edge-01", p) for i, p in enumerate(payloads)], LOG_SCHEMA)


def test_element_frequency_on_sample(spark):
    parsed = with_parsed_payload(_logs(spark, SAMPLE)).where("valid")
    got = {r.element: r["count"] for r in element_frequency(parsed, "ips").collect()}
    assert got == SAMPLE_COUNTS
    assert sum(got.values()) == 24


def test_strict_parse_fails_on_truncated_payload(spark):
    # The second payload is deliberately truncated, made up for the test.
    df = _logs(spark, ['{"user": 1, "ips": ["a"]}', '{"user": 2, "ips": ["b"'])
    with pytest.raises(Exception):
        df.select(parse_strict("payload").alias("j")).select("j.*").collect()


def test_strict_parse_yields_valid_rows(spark):
    df = _logs(spark, ['{"user": 1, "ips": ["a", null]}', '{"ts": "2024-02-03T04:05:06.123456"}'])
    got = df.select(parse_strict("payload").alias("j")).select("j.*").collect()
    assert got[0].user == 1 and got[0].ips == ["a", None]
    assert got[1].user is None and got[1].ts.microsecond == 123456
