"""Streaming jobs: file ingestion, running address counts, hourly hits and season totals.

Each function takes a streaming DataFrame (or a folder to watch), output folders
and a checkpoint folder, runs every available input to completion and returns
the result accumulated so far.  Stateful jobs take ``state_partitions``, the
number of state partitions, fixed when the stream first starts.  State lives in
the checkpoint; for large keyed state set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
state is kept on local disk instead of the JVM heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payloads import address_occurrences, with_parsed_payload
from ..operators.arrays import element_frequency
from ..sources.delimited import string_schema
from ..sources.files import relative_to, source_file_path
from .sinks import UpdateLog


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, spark: SparkSession, state_partitions: int | None):
    """Start a streaming query, fixing its number of state partitions when asked.

    A stateful stream takes its state partition count from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint for good, so it should be chosen for the size of the state, not
    inherited from batch settings.  The setting is applied only while the query
    is created (the stream copies the session then) and restored right after.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def ingest_new_files(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fields: Sequence[str],
    pattern: str = "*.csv",
    root: str | None = None,
    max_files_per_trigger: int = 1000,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Append the records of every new ``pattern`` file below ``source`` to the Parquet
    folder ``target``, each file exactly once, and return everything ingested so far.

    ``source`` may be a glob such as ``<root>/inbound/scores/*/data``; folders below
    it are searched too.  The schema is declared (strings by position, header
    skipped), files are taken oldest first and the file sink's commit log makes
    the output exactly-once across stops and restarts.  ``max_file_age`` is
    large because the file source silently skips files whose modification time
    is that much older than the newest file seen, and deliveries may keep the
    modification times of their origin.
    """
    stream = (
        spark.readStream.schema(string_schema(fields))
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
        .csv(source)
    )
    path = source_file_path()
    if root is not None:
        path = relative_to(path, root)
    rows = stream.select(path.alias("path"), *fields)
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    _run(query)
    return spark.read.parquet(target)


def running_address_counts(
    logs: DataFrame, counts_path: str, quarantine_path: str, checkpoint: str, state_partitions: int | None = None
) -> DataFrame:
    """Keep running counts of trimmed addresses over a stream of raw log lines.

    Valid payloads feed ``(address, count)`` (non-NULL occurrences; NULL elements
    give one NULL row with count 0); invalid lines are appended to
    ``quarantine_path``.  State holds one running count per address.  Returns the
    current counts.
    """
    spark = logs.sparkSession
    parsed = with_parsed_payload(logs)
    counts = element_frequency(parsed, "ips", element="address")
    log = UpdateLog(counts_path, ["address"], counts.schema)
    counting = _start(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/counts")
        .foreachBatch(log.write_batch)
        .trigger(availableNow=True),
        spark,
        state_partitions,
    )
    invalid = parsed.where(~F.col("valid")).select("log_id", "received_at", "collector", "payload")
    quarantining = (
        invalid.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(quarantine_path)
    )
    _run(counting)
    _run(quarantining)
    return log.current(spark)


_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_HOUR_US = 3_600_000_000


def hourly_address_hits(
    logs: DataFrame,
    hits_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    disorder: str = "1 hour",
    state_partitions: int | None = None,
) -> DataFrame:
    """Hits per address and event-time hour over a stream of raw log lines.

    A line is dropped when it arrived more than ``lateness`` after its event
    time.  Hours are computed from the wall clock as written, so no session time
    zone enters.  The watermark runs on the smaller of a line's event hour and arrival
    hour: a line dated in the future cannot push it past the lines that arrive with it.  It
    trails the newest such hour by ``lateness`` plus ``disorder`` (how far out of
    order lines may arrive) plus the hour itself, so every kept line is still
    counted while state for older hours is evicted.  Results are kept current in an
    update log; returns ``(window_start, address, hits)``.
    """
    spark = logs.sparkSession
    on_time = F.col("ts").isNotNull() & (F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness}"))
    hours = {"event_hour": _hour("ts"), "state_hour": F.least(_hour("ts"), _hour("received_at"))}
    occ = address_occurrences(with_parsed_payload(logs).withColumns(hours), "event_hour", "state_hour", drop_empty=True, where=on_time)
    watermark = _add_intervals(_add_intervals(lateness, disorder), "1 hour")
    as_written = lambda hour: F.expr(f"timestampadd(MICROSECOND, unix_micros({hour}), {_NTZ_EPOCH})")
    hits = (
        occ.withWatermark("state_hour", watermark)
        .groupBy("state_hour", "event_hour", "address")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(as_written("state_hour").alias("state_hour"), as_written("event_hour").alias("window_start"), "address", "hits")
    )
    log = UpdateLog(hits_path, ["state_hour", "window_start", "address"], hits.schema)
    query = _start(
        hits.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write_batch)
        .trigger(availableNow=True),
        spark,
        state_partitions,
    )
    _run(query)
    return log.current(spark).groupBy("window_start", "address").agg(F.sum("hits").alias("hits"))


def _hour(time: str) -> Column:
    """Start of the wall-clock hour of a timestamp without time zone."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {_NTZ_EPOCH}, {time})")
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_US)))


def _add_intervals(a: str, b: str) -> str:
    def seconds(text: str) -> int:
        n, unit = text.split()
        scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
        return int(n) * scale

    return f"{seconds(a) + seconds(b)} seconds"


def running_season_totals(
    innings: DataFrame,
    totals_path: str,
    checkpoint: str,
    repeat_horizon: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running ``(player_id, season, total, innings)`` over a stream of innings rows.

    A row whose ``score_id`` was seen before is a repeated load and is ignored.
    By default this holds however late the repeat comes, so every id seen is kept
    in state for good (use the RocksDB state store when ids run into billions).
    With ``repeat_horizon`` (such as ``"400 days"``) ids are forgotten once loads
    have moved that far past them, which bounds the state; a repeat arriving
    later than that would be counted again.  Rows without a player are skipped.
    Returns the current totals.
    """
    spark = innings.sparkSession
    rows = innings.where(F.col("player_id").isNotNull())
    if repeat_horizon is None:
        fresh = rows.dropDuplicates(["score_id"])
    else:
        micros = F.expr(f"timestampdiff(MICROSECOND, {_NTZ_EPOCH}, loaded_at)")
        fresh = (
            rows.withColumn("_load_time", F.timestamp_micros(micros))
            .withWatermark("_load_time", repeat_horizon)
            .dropDuplicatesWithinWatermark(["score_id"])
            .drop("_load_time")
        )
    totals = fresh.groupBy("player_id", "season").agg(
        F.sum("runs").cast("bigint").alias("total"), F.count(F.lit(1)).alias("innings")
    )
    log = UpdateLog(totals_path, ["player_id", "season"], totals.schema)
    query = _start(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write_batch)
        .trigger(availableNow=True),
        spark,
        state_partitions,
    )
    _run(query)
    return log.current(spark)


LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("collector", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

INNINGS_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("format_type", T.IntegerType()),
        T.StructField("runs", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def watch_parquet(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int = 100) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first, at most
    ``max_files_per_trigger`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
