"""Watch a stream of log lines for collectors that fall silent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .._shipping import ship_package_by_value
from .jobs import _NTZ_EPOCH, _run, _start
from .sinks import UpdateLog


def _stretches(length: int):
    """Reduce lines to the first and last of each collector in every stretch of ``length`` microseconds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grouped = batch.groupby(["collector", batch["t"] // length], dropna=False)["t"].agg(["min", "max"])
            found = grouped.reset_index(level=0).reset_index(drop=True)
            # The watermark follows the newest line.
            yield found.rename(columns={"min": "first", "max": "last"}).assign(seen=pd.to_datetime(found["max"], unit="us", utc=True))

    return run


def _watch(limit: int):
    """State of a collector: the time of its newest line.  Its timer goes off when the stream has passed that by ``limit``."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        silences, last = [], state.get[0] if state.exists else None
        if state.hasTimedOut:
            silences.append((key[0], last, None))
        else:
            stretches = pd.concat(list(batches)).sort_values("first")
            for first, end in zip(stretches["first"].tolist(), stretches["last"].tolist()):
                if last is not None and first - last > limit:
                    silences.append((key[0], last, first))
                last = end if last is None else max(last, end)
            state.update((last,))
            # Timers count whole milliseconds, and one that lies behind the watermark is refused.
            state.setTimeoutTimestamp(max((last + limit) // 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(silences, columns=["collector", "silent_from", "resumed_at"]).astype({"silent_from": "Int64", "resumed_at": "Int64"})

    return run


def collector_silences(
    logs: DataFrame, silences_path: str, checkpoint: str, max_silence_minutes: int = 30, state_partitions: int | None = None
) -> DataFrame:
    """Report every collector that sends nothing for more than ``max_silence_minutes``: ``(collector, silent_from, resumed_at)``.

    ``logs`` is a stream of lines with ``collector`` and ``received_at``; any line is a sign of life, whatever it holds.  Batches must come in
    the order of ``received_at``; inside a batch lines may have any order.  A silence is reported while it lasts, as soon as
    other collectors' lines show that the limit has passed, then with NULL as ``resumed_at``.  The line that ends it completes the row.
    The time before a collector's first line is no silence.  Whether a lasting silence exceeds the limit is told to the millisecond.

    Lines are reduced to the first and last in each stretch of the limit's length where they are read, as no silence fits between those two;
    so a busy collector sends a few rows to its state, and not its lines.  Rows are kept in an update log, and a restart goes on from
    the checkpoint.  Returns all silences so far.
    """
    ship_package_by_value()
    spark, limit = logs.sparkSession, max_silence_minutes * 60_000_000
    times = logs.select("collector", F.expr(f"timestampdiff(MICROSECOND, {_NTZ_EPOCH}, received_at)").alias("t")).where("t IS NOT NULL")
    stretches = times.mapInPandas(_stretches(limit), "collector string, first bigint, last bigint, seen timestamp")
    watched = stretches.withWatermark("seen", "0 seconds").groupBy("collector").applyInPandasWithState(
        _watch(limit), "collector string, silent_from bigint, resumed_at bigint", "last bigint", "update", GroupStateTimeout.EventTimeTimeout
    )
    as_time = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}, {_NTZ_EPOCH})").alias(c)
    silences = watched.select("collector", as_time("silent_from"), as_time("resumed_at"))
    log = UpdateLog(silences_path, ["collector", "silent_from"], silences.schema)
    writer = silences.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.write_batch)
    _run(_start(writer.trigger(availableNow=True), spark, state_partitions))
    return log.current(spark)
