"""Sessions of the access log's users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payloads import with_parsed_payload
from ..functions.text import trim_spaces
from ..llm.sizes import broadcast_if_small
from ..operators.parallelism import tasks_for_rows
from ..session import checkpoint_dir
from ..sources.tables import read_named
from .access_log import _PARSED_SQL


#: Lines whose addresses one task sorts and groups.
LINES_PER_TASK = 150_000


def user_sessions(logs: DataFrame) -> DataFrame:
    """Sessions ``(user, started, ended, lines, addresses)`` of access-log lines ``(payload)``.

    A line more than 30 minutes after the user's line before it starts a new session.  Lines that are no
    JSON object or lack a user or a time do not count, and equal payloads are one line.

    Lines of one half hour of the clock always share a session, so the gaps are looked for between a user's half hours, of
    which there are at most 48 a day however many lines a user sends; a session is known by its first half hour.  Only
    the count of addresses needs the lines again: they are moved with their addresses in one array, which is expanded where the
    lines of a half hour have met.  Spark leaves that part out if the count is not selected.
    """
    tasks = tasks_for_rows(logs, LINES_PER_TASK)
    sent = logs.select("payload").where("payload <> ''")
    parsed = with_parsed_payload(sent.repartition(tasks, "payload").distinct())
    addresses = F.array_distinct(F.filter(F.transform("ips", trim_spaces), lambda a: a != ""))
    # Lines and half hours are used twice each.  Without the first checkpoint the log would be read and parsed for each use,
    # and the filter on its fields would be pushed below the parsing and parse them again.
    checkpoint_dir(logs.sparkSession)
    lines = parsed.select("user", "ts", addresses.alias("addresses")).checkpoint().where("user IS NOT NULL AND ts IS NOT NULL")
    half_hour = F.unix_date(F.to_date("ts")) * 48 + F.hour("ts") * 2 + F.floor(F.minute("ts") / 30)
    lines = lines.withColumn("slot", half_hour)

    slots = lines.groupBy("user", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("lines"))
    by_time = Window.partitionBy("user").orderBy("slot")
    gap = F.col("first") - F.lag("last").over(by_time)
    starts = slots.withColumn("start", F.when(gap.isNull() | (gap > F.expr("INTERVAL 30 MINUTES")), F.col("slot")))
    slots = starts.withColumn("session", F.last("start", ignorenulls=True).over(by_time))
    in_session = Window.partitionBy("user", "session")
    figures = {"started": F.min("first"), "ended": F.max("last"), "lines": F.sum("lines"), "half_hours": F.count(F.lit(1))}
    slots = slots.select("user", "slot", "session", *[f.over(in_session).alias(name) for name, f in figures.items()]).checkpoint()
    sessions = slots.where("slot = session")

    # As many tasks as the number of lines asks for, so that a longer log makes no task larger.  A task then has at most a row per
    # line to look up, fewer than it takes to sort both sides.
    half_hours = slots.select("user", "slot", "session", "half_hours").hint("shuffle_hash")
    in_sessions = lines.repartition(tasks, "user", "slot").join(half_hours, ["user", "slot"])
    seen = in_sessions.select("user", "slot", "session", "half_hours", F.explode("addresses").alias("address")).distinct()
    # Only a session of several half hours can meet an address again; the addresses of the others are counted where they are.
    may_return = F.when(F.col("half_hours") > 1, F.col("address")).alias("address")
    per_address = seen.groupBy("user", "session", may_return).agg(F.count(F.lit(1)).alias("n"))
    n_addresses = F.sum(F.when(F.col("address").isNull(), F.col("n")).otherwise(1))
    counts = per_address.groupBy("user", "session").agg(n_addresses.alias("addresses"))
    # A session without addresses still is a session.
    addresses = F.coalesce("addresses", F.lit(0)).alias("addresses")
    return sessions.join(counts, ["user", "session"], "left").select("user", "started", "ended", "lines", addresses)


ACCESS_SESSIONS_SQL = "WITH " + _PARSED_SQL + """,
d AS (SELECT DISTINCT payload, "user", ts, ips FROM v WHERE "user" IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY "user" ORDER BY ts, payload) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS starts
  FROM d),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY "user" ORDER BY ts, payload) AS n FROM g)
SELECT "user", MIN(ts) AS started, MAX(ts) AS ended, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(len(list_distinct(list_filter(flatten(list(list_transform(COALESCE(ips, []), lambda a: trim(a, ' ')))),
                                          lambda a: a <> ''))) AS BIGINT) AS addresses
FROM s GROUP BY "user", n
"""


def access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`user_sessions` of the ``ip_logs`` table."""
    return user_sessions(read_named(spark, data_dir, "ip_logs"))


# ---------------------------------------------------------------- sessions open at the same time

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MINUTE_US, _DAY_US = 60_000_000, 86_400_000_000


def _micros(time: str) -> Column:
    """A time without time zone as microseconds since 1970."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {time})")


def _part(t: str, length: int) -> Column:
    return F.floor(F.col(t) / length)


def _busy_minutes(moves: DataFrame) -> DataFrame:
    """The minutes whose starts could reach their day's peak, with the number open before them: ``(day, minute, before)``."""
    day = F.floor(F.col("minute") / (_DAY_US // _MINUTE_US)).alias("day")
    minutes = moves.groupBy("minute").agg(F.sum("change").alias("n"), F.sum(F.greatest("change", F.lit(0))).alias("started")).select("*", day)
    up_to_here = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per day of the calendar.  Summed from the moves, not from the minutes: a task then sends a row per day, and the
    # minutes are shuffled once.
    daily = moves.groupBy(day).agg(F.sum("change").alias("n")).select("day", up_to_here(Window.orderBy("day")).alias("before_day"))
    before = up_to_here(Window.partitionBy("day").orderBy("minute")) + F.col("before_day")
    minutes = minutes.join(daily, "day").withColumn("before", before)
    reached = F.max(F.col("before") + F.col("n")).over(Window.partitionBy("day"))
    return minutes.withColumn("reached", reached).where("before + started >= reached").select("day", "minute", "before")


def session_peaks(sessions: DataFrame) -> DataFrame:
    """The most sessions open at once on each day, and when that was first reached: ``(day, peak, peak_at)``.

    A session is open from ``started`` until 30 minutes after ``ended``, both included.  Days without an open session are left out.

    Every start adds one and every end takes one away.  These changes are summed per minute, so the number open before each minute
    follows from running sums over the minutes of a day and over the days.  A day's peak is at least the number open
    after any of its minutes; only minutes whose starts could reach that are then looked at instant by instant.
    """
    checkpoint_dir(sessions.sparkSession)
    # A session is no longer open at the first instant after its half hour.
    moves = sessions.select(
        F.inline(F.array(F.struct(_micros("started").alias("t"), F.lit(1).alias("change")), F.struct((_micros("ended") + 30 * _MINUTE_US + 1).alias("t"), F.lit(-1).alias("change"))))
    ).checkpoint()
    # A day may begin with open sessions, and see no start or end at all.
    days = moves.agg(F.min(_part("t", _DAY_US)).alias("a"), F.max(_part("t", _DAY_US)).alias("b")).where("a IS NOT NULL")
    midnights = days.select(F.explode(F.sequence("a", "b")).alias("day")).select((F.col("day") * _DAY_US).alias("t"), F.lit(0).alias("change"))
    moves = moves.unionByName(midnights).select("*", _part("t", _MINUTE_US).alias("minute"))

    highest = _busy_minutes(moves).checkpoint()

    instants = moves.join(broadcast_if_small(highest), "minute").groupBy("day", "minute", "before", "t").agg(F.sum("change").alias("change"))
    n_open = F.col("before") + F.sum("change").over(Window.partitionBy("day", "minute").orderBy("t"))
    counted = instants.select("day", "t", n_open.alias("n_open"))
    best = counted.groupBy("day").agg(F.max(F.struct(F.col("n_open").alias("peak"), (-F.col("t")).alias("t"))).alias("b"))
    return best.where("b.peak > 0").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("b.peak").alias("peak"), F.expr(f"timestampadd(MICROSECOND, -b.t, {_EPOCH})").alias("peak_at")
    )


CONCURRENT_SESSIONS_PEAK_SQL = f"WITH sessions AS ({ACCESS_SESSIONS_SQL}),\n" + """
moves AS (
  SELECT started AS t, 1 AS change FROM sessions
  UNION ALL SELECT ended + INTERVAL 30 MINUTE + INTERVAL 1 MICROSECOND, -1 FROM sessions
  UNION ALL SELECT unnest(generate_series(MIN(date_trunc('day', started)), MAX(ended) + INTERVAL 30 MINUTE, INTERVAL 1 DAY)), 0 FROM sessions),
instants AS (SELECT t, SUM(SUM(change)) OVER (ORDER BY t) AS n FROM moves GROUP BY t)
SELECT CAST(t AS DATE) AS day, CAST(MAX(n) AS BIGINT) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM instants GROUP BY 1 HAVING MAX(n) > 0
"""


def concurrent_sessions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`session_peaks` of the sessions in the ``ip_logs`` table."""
    return session_peaks(access_sessions(spark, data_dir))
