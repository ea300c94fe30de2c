"""Reports of the score data mart: ``innings`` facts (one row per innings, repeated loads
possible) and the ``players`` dimension.

Joins go fact-to-dimension on ``player_id``; innings with a NULL or unknown id drop
out.  Wherever the report needs totals, the facts are aggregated *before* the join so
the shuffle carries partial sums, and the small dimension is joined to the aggregate
(Spark broadcasts it when its size is under the broadcast threshold and falls back to
a sort-merge join otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import name_key, trim_spaces, zero_pad
from ..operators.counts import counts_with_condition, filter_rows, table_row_counts
from ..operators.indexing import with_row_index
from ..operators.parallelism import source_splits
from ..operators.periods import previous_period
from ..operators.ranking import nth_by_key, nth_highest, top_dense
from ..operators.rolling import rolling_mean
from ..operators.reshape import (
    affix_columns,
    column_values,
    number_within,
    pivot_positions,
    position_label,
    reverse_token_columns,
)
from ..operators.sketches import approx_quantiles
from ..operators.totals import totals
from ..sources.tables import read_named, run_sql

INNINGS_COLUMNS = ["score_id", "player_id", "season", "match_date", "format_type", "runs", "loaded_at"]


def _innings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "innings")


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "players")


def distinct_innings(innings: DataFrame) -> DataFrame:
    """Innings with repeated loads removed: rows equal in every column (NULL equal to NULL) kept once.

    Distinct is a partially aggregated group-by, so many copies of one row
    collapse in their own task before the shuffle.
    """
    return innings.distinct()


def player_season_totals(innings: DataFrame, players: DataFrame) -> DataFrame:
    """``(player_id, name, season, total)`` for every player and season with joined rows."""
    t = totals(innings.where(F.col("player_id").isNotNull()), ["player_id", "season"], "runs")
    return t.join(players.select("player_id", "name"), "player_id")


# ---------------------------------------------------------------- previous season

SEASON_TOTALS_PREVIOUS_YEAR_SQL = """
WITH t AS (
  SELECT i.player_id, p.name, i.season, CAST(SUM(i.runs) AS BIGINT) AS total
  FROM innings i JOIN players p ON i.player_id = p.player_id
  GROUP BY i.player_id, p.name, i.season)
SELECT player_id, name, season, total,
       LAG(season) OVER (PARTITION BY player_id ORDER BY season) AS prev_season
FROM t ORDER BY name, player_id, season
"""


def season_totals_previous_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total runs per player and season beside the player's previous season with any row.

    The previous season is the last *observed* one, so gaps of several years
    are kept.  Sorted by name (code-point order), player id and season.
    """
    t = player_season_totals(_innings(spark, data_dir), _players(spark, data_dir))
    out = previous_period(t, ["player_id"], "season", prev_period="prev_season")
    return out.select("player_id", "name", "season", "total", "prev_season").orderBy("name", "player_id", "season")


PLAYER_SEASON_TOTALS_FILLED_SQL = """
WITH t AS (
  SELECT p.name, i.season, CAST(SUM(i.runs) AS BIGINT) AS total
  FROM innings i JOIN players p ON i.player_id = p.player_id
  WHERE i.player_id = 3
  GROUP BY p.name, i.season)
SELECT name, total, season AS curr_season,
       COALESCE(LAG(season) OVER (ORDER BY season), season) AS prev_season
FROM t
"""


def player_season_totals_filled(spark: SparkSession, data_dir: str, player_id: int = 3) -> DataFrame:
    """For one player, total runs per season with the previous season; the first season is its own predecessor.

    The player filter is pushed into both Parquet scans.
    """
    innings = _innings(spark, data_dir).where(F.col("player_id") == player_id)
    players = _players(spark, data_dir).where(F.col("player_id") == player_id)
    t = player_season_totals(innings, players)
    out = previous_period(t, ["player_id"], "season", prev_period="prev_season", fill_first=True)
    return out.select("name", "total", F.col("season").alias("curr_season"), "prev_season")


SEASON_TOTALS_WITH_PREVIOUS_TOTAL_SQL = """
WITH t AS (
  SELECT i.player_id, p.name, i.season, CAST(SUM(i.runs) AS BIGINT) AS total
  FROM innings i JOIN players p ON i.player_id = p.player_id
  GROUP BY i.player_id, p.name, i.season),
w AS (
  SELECT *, LAG(season) OVER (PARTITION BY player_id ORDER BY season) AS prev_season,
            LAG(total) OVER (PARTITION BY player_id ORDER BY season) AS prev_total
  FROM t)
SELECT player_id, name, season, total, prev_season, prev_total, total - prev_total AS change FROM w
"""


def season_totals_with_previous_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season total beside the previous observed season and its total, and the change between them."""
    t = player_season_totals(_innings(spark, data_dir), _players(spark, data_dir))
    out = previous_period(t, ["player_id"], "season", prev_period="prev_season", total="total", prev_total="prev_total")
    return out.select(
        "player_id", "name", "season", "total", "prev_season", "prev_total",
        (F.col("total") - F.col("prev_total")).alias("change"),
    )


# ---------------------------------------------------------------- ranks

def player_career_totals(innings: DataFrame, players: DataFrame) -> DataFrame:
    """``(player_id, name, total)`` over all seasons for every player with joined rows."""
    t = totals(innings.where(F.col("player_id").isNotNull()), ["player_id"], "runs")
    return t.join(players.select("player_id", "name"), "player_id")


SECOND_PLAYER_BY_KEY_SQL = """
WITH t AS (
  SELECT i.player_id, p.name, CAST(SUM(i.runs) AS BIGINT) AS total
  FROM innings i JOIN players p ON i.player_id = p.player_id
  GROUP BY i.player_id, p.name),
r AS (SELECT *, RANK() OVER (ORDER BY player_id) AS rk FROM t)
SELECT player_id, name, total FROM r WHERE rk = 2
"""


def second_player_by_key(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Career total of the player ranked n-th by player id among players with rows.

    This follows the classic "second max" report literally: it ranks by the key,
    not by the total.  See :func:`second_highest_total` for the ranking by total.
    """
    t = player_career_totals(_innings(spark, data_dir), _players(spark, data_dir))
    return nth_by_key(t, "player_id", n).select("player_id", "name", "total")


SECOND_HIGHEST_TOTAL_SQL = """
WITH t AS (
  SELECT i.player_id, p.name, CAST(SUM(i.runs) AS BIGINT) AS total
  FROM innings i JOIN players p ON i.player_id = p.player_id
  GROUP BY i.player_id, p.name),
r AS (SELECT *, DENSE_RANK() OVER (ORDER BY total DESC) AS rk FROM t WHERE total IS NOT NULL)
SELECT player_id, name, total FROM r WHERE rk = 2
"""


def second_highest_total(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every player whose career total equals the n-th largest distinct total (ties included)."""
    t = player_career_totals(_innings(spark, data_dir), _players(spark, data_dir))
    return nth_highest(t, "total", n).select("player_id", "name", "total")


SEASON_LEADERBOARD_TOP_SQL = """
WITH d AS (SELECT DISTINCT * FROM innings),
t AS (
  SELECT d.season, d.player_id, p.name, CAST(SUM(d.runs) AS BIGINT) AS total
  FROM d JOIN players p ON d.player_id = p.player_id
  GROUP BY d.season, d.player_id, p.name),
r AS (SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY season ORDER BY total DESC) AS INTEGER) AS rank
      FROM t WHERE total IS NOT NULL)
SELECT season, rank, player_id, name, total FROM r WHERE rank <= 10
"""


def season_leaderboard_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` players by total runs in each season, dense-ranked (ties share a rank)."""
    d = distinct_innings(_innings(spark, data_dir))
    players = _players(spark, data_dir).select("player_id", "name")
    t = totals(d.where(F.col("player_id").isNotNull()), ["season", "player_id"], "runs")
    known = t.join(players.select("player_id"), "player_id", "left_semi")
    top = top_dense(known, ["season"], "total", k)
    return top.join(players, "player_id").select("season", "rank", "player_id", "name", "total")


# ---------------------------------------------------------------- counts and filters

CENTURY_COUNT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE runs >= 100 AND format_type IN (1, 2)) AS BIGINT) AS matching,
       CAST(COUNT(*) AS BIGINT) AS total
FROM innings
"""


def century_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings with at least 100 runs in format 1 or 2, beside the count of all innings, in one scan."""
    i = _innings(spark, data_dir).select("runs", "format_type")
    cond = (F.col("runs") >= 100) & F.col("format_type").isin(1, 2)
    return counts_with_condition(i, cond)


FILTER_PREDICATES_SQL = """
SELECT * FROM innings WHERE runs >= 50 AND (format_type = 1 OR format_type = 2) AND season >= 2015
"""


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings with runs of at least 50, format 1 or 2 and season 2015 or later (chained filters)."""
    return filter_rows(
        _innings(spark, data_dir),
        F.col("runs") >= 50,
        (F.col("format_type") == 1) | (F.col("format_type") == 2),
        F.col("season") >= 2015,
    )


RECORD_COUNT_SQL = """
SELECT 'innings' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM innings
UNION ALL SELECT 'players', COUNT(*) FROM players
UNION ALL SELECT 'ip_logs', COUNT(*) FROM ip_logs
UNION ALL SELECT 'landed_files', COUNT(*) FROM landed_files
"""


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row count of each table of the mart (answered from Parquet metadata where possible)."""
    names = ["innings", "players", "ip_logs", "landed_files"]
    return table_row_counts({n: read_named(spark, data_dir, n).select() for n in names})


GROUPED_TOTALS_SQL = """
SELECT player_id, season, CAST(SUM(runs) AS BIGINT) AS total, CAST(COUNT(*) AS BIGINT) AS innings
FROM innings GROUP BY player_id, season
"""


def grouped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of runs and number of rows per player and season; a NULL player id is its own group."""
    return totals(_innings(spark, data_dir), ["player_id", "season"], "runs", count="innings")


PROJECT_ALIAS_SQL = """
SELECT player_id AS pid, CAST(SUM(runs) AS BIGINT) AS total_runs
FROM innings WHERE player_id IS NOT NULL GROUP BY player_id
"""


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player totals as a derived table, projected under new names ``pid`` and ``total_runs``."""
    derived = totals(_innings(spark, data_dir).where(F.col("player_id").isNotNull()), ["player_id"], "runs")
    return derived.select(F.col("player_id").alias("pid"), F.col("total").alias("total_runs"))


INNER_EQUI_JOIN_SQL = """
SELECT i.*, p.name, p.team FROM innings i JOIN players p ON i.player_id = p.player_id
"""


def inner_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings joined to their player's name and team; NULL and unknown ids drop out."""
    players = _players(spark, data_dir).select("player_id", "name", "team")
    return _innings(spark, data_dir).join(players, "player_id").select(*INNINGS_COLUMNS, "name", "team")


# Facts are summed per player and season before the join, so the join and the final
# grouping see one row per player-season instead of one per innings.
TEMP_VIEW_SQL_QUERY = """
SELECT p.team, t.season, SUM(t.innings) AS innings, SUM(t.runs) AS total
FROM (SELECT player_id, season, COUNT(*) AS innings, SUM(runs) AS runs
      FROM innings WHERE player_id IS NOT NULL GROUP BY player_id, season) t
JOIN players p ON t.player_id = p.player_id
GROUP BY p.team, t.season
"""

TEMP_VIEW_SQL_SQL = """
SELECT p.team, i.season, CAST(COUNT(*) AS BIGINT) AS innings, CAST(SUM(i.runs) AS BIGINT) AS total
FROM innings i JOIN players p ON i.player_id = p.player_id
GROUP BY p.team, i.season
"""


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``innings`` and ``players`` as views and answer runs per team and season in SQL."""
    return run_sql(spark, TEMP_VIEW_SQL_QUERY, innings=_innings(spark, data_dir), players=_players(spark, data_dir))


ORDER_BY_SQL = """
SELECT i.player_id, p.name, i.season, CAST(SUM(i.runs) AS BIGINT) AS total
FROM innings i JOIN players p ON i.player_id = p.player_id
GROUP BY i.player_id, p.name, i.season
ORDER BY name, player_id, season
"""


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player season totals sorted by name (code-point order), then player id and season."""
    t = player_season_totals(_innings(spark, data_dir), _players(spark, data_dir))
    return t.select("player_id", "name", "season", "total").orderBy("name", "player_id", "season")


PREVIEW_LIMIT_SQL = "SELECT * FROM players ORDER BY player_id LIMIT 10"

PREVIEW_ALL_PLAYERS_SQL = "SELECT * FROM players"


def preview_limit(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` players with the smallest ids, in id order: a repeatable preview (distributed top-k)."""
    return _players(spark, data_dir).orderBy("player_id").limit(n)


PARQUET_SCAN_SQL = "SELECT * FROM innings"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The innings Parquet data as stored: names and types from the footer, nothing filtered."""
    return _innings(spark, data_dir)


# ---------------------------------------------------------------- scalar functions

STRING_TRIM_SQL = "SELECT player_id, trim(name, ' ') AS trimmed FROM players"


def string_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player names with leading and trailing U+0020 spaces removed; everything else unchanged."""
    return _players(spark, data_dir).select("player_id", trim_spaces("name").alias("trimmed"))


NULL_COALESCE_SQL = "SELECT score_id, COALESCE(format_type, 0) AS format_filled FROM innings"


def null_coalesce(spark: SparkSession, data_dir: str, default: int = 0) -> DataFrame:
    """Innings format type with a missing value replaced by ``default``."""
    return _innings(spark, data_dir).select(
        "score_id", F.coalesce(F.col("format_type"), F.lit(default)).alias("format_filled")
    )


ZERO_PAD_SQL = "SELECT score_id, runs, printf('%02d', runs) AS padded FROM innings WHERE runs IS NOT NULL"


def zero_pad_runs(spark: SparkSession, data_dir: str, width: int = 2) -> DataFrame:
    """Runs as zero-padded text of at least ``width`` digits; longer values keep every digit."""
    i = _innings(spark, data_dir).where(F.col("runs").isNotNull())
    return i.select("score_id", "runs", zero_pad("runs", width).alias("padded"))


# ---------------------------------------------------------------- pivots and renaming

def _numbered_innings(innings: DataFrame, n: int) -> DataFrame:
    """Distinct innings with a player, numbered 1..n per (player_id, season) by match date then score id."""
    d = distinct_innings(innings.where(F.col("player_id").isNotNull()))
    return number_within(d, ["player_id", "season"], [F.col("match_date"), F.col("score_id")], n)


INNINGS_PIVOT_NUMBERED_SQL = """
WITH d AS (SELECT DISTINCT * FROM innings WHERE player_id IS NOT NULL),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id, season ORDER BY match_date, score_id) AS pos FROM d)
SELECT player_id, season,
""" + ",\n".join(f"  MAX(CASE WHEN pos = {i} THEN runs END) AS runs_{i}" for i in range(1, 11)) + """
FROM n GROUP BY player_id, season
"""


def innings_pivot_numbered(spark: SparkSession, data_dir: str, n: int = 10, prefix: str = "runs_") -> DataFrame:
    """Each player's innings runs in a season spread over ``runs_1`` .. ``runs_n`` in match order."""
    numbered = _numbered_innings(_innings(spark, data_dir), n)
    return pivot_positions(numbered, ["player_id", "season"], "pos", ["runs"], n, lambda i, v: f"{prefix}{i}")


INNINGS_MONTH_PIVOT_PADDED_SQL = """
SELECT player_id, season,
""" + ",\n".join(
    f"  CAST(SUM(CASE WHEN month(match_date) = {m} THEN runs END) AS BIGINT) AS runs_{m:02d}" for m in range(1, 13)
) + """
FROM innings WHERE player_id IS NOT NULL GROUP BY player_id, season
"""


def innings_month_pivot_padded(spark: SparkSession, data_dir: str, prefix: str = "runs_") -> DataFrame:
    """Per player and season, runs per calendar month in twelve columns ``runs_01`` .. ``runs_12``."""
    i = _innings(spark, data_dir).where(F.col("player_id").isNotNull()).withColumn("_m", F.month("match_date"))
    return pivot_positions(
        i, ["player_id", "season"], "_m", ["runs"], 12, lambda m, v: prefix + position_label(m, 2), agg=F.sum
    )


AFFIX_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM innings WHERE player_id IS NOT NULL),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id, season ORDER BY match_date, score_id) AS pos FROM d)
SELECT player_id, season,
""" + ",\n".join(f"  MAX(CASE WHEN pos = {i} THEN runs END) AS Prefix_{i}" for i in range(1, 11)) + """
FROM n GROUP BY player_id, season
"""


def affix_pivot_columns(spark: SparkSession, data_dir: str, prefix: str = "Prefix_", n: int = 10) -> DataFrame:
    """The numbered innings pivot with bare position names, then ``prefix`` added to every non-key column."""
    numbered = _numbered_innings(_innings(spark, data_dir), n)
    wide = pivot_positions(numbered, ["player_id", "season"], "pos", ["runs"], n, lambda i, v: str(i))
    return affix_columns(wide, prefix=prefix, keep=("player_id", "season"))


REVERSE_TOKEN_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM innings WHERE player_id IS NOT NULL),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id, season ORDER BY match_date, score_id) AS pos FROM d)
SELECT player_id, season,
  MAX(CASE WHEN pos = 1 THEN runs END) AS colruns1,
  MAX(CASE WHEN pos = 2 THEN runs END) AS colruns2,
  MAX(CASE WHEN pos = 1 THEN format_type END) AS colfmt1,
  MAX(CASE WHEN pos = 2 THEN format_type END) AS colfmt2
FROM n GROUP BY player_id, season
"""


def reverse_token_pivot_columns(spark: SparkSession, data_dir: str, prefix: str = "col") -> DataFrame:
    """A two-position pivot of runs and format named ``1_runs``, ``2_runs``, ``1_fmt``, ``2_fmt``,
    renamed by reversing the underscore tokens and adding ``prefix`` (``1_runs`` becomes ``colruns1``)."""
    numbered = _numbered_innings(_innings(spark, data_dir), 2).withColumnRenamed("format_type", "fmt")
    wide = pivot_positions(numbered, ["player_id", "season"], "pos", ["runs", "fmt"], 2, lambda i, v: f"{i}_{v}")
    return reverse_token_columns(wide, prefix, keep=("player_id", "season"))


COLUMN_VALUES_SQL = """
SELECT team, list_sort(list(CAST(player_id AS VARCHAR))) AS ids FROM players GROUP BY team
"""


def team_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team (NULL team included), the sorted list of its player ids as decimal strings."""
    return column_values(_players(spark, data_dir), "player_id", by=["team"], out="ids")


# ---------------------------------------------------------------- row index and dedup

ROW_INDEX_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY score_id) - 1 AS BIGINT) AS idx, *
FROM (SELECT DISTINCT * FROM innings)
"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct innings with a gap-free zero-based ``idx`` in score id order (a CSV export index)."""
    innings = _innings(spark, data_dir)
    return with_row_index(distinct_innings(innings), "score_id", partitions=source_splits(innings)).select("idx", *INNINGS_COLUMNS)


INNINGS_DEDUPLICATE_SQL = "SELECT DISTINCT * FROM innings"


def innings_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings with repeated loads removed, one copy of each row kept."""
    return distinct_innings(_innings(spark, data_dir))


# ---------------------------------------------------------------- summaries

PLAYER_CAREER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM innings)
SELECT d.player_id, p.name, CAST(COUNT(*) AS BIGINT) AS innings, CAST(SUM(d.runs) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE d.runs >= 100) AS BIGINT) AS centuries,
       CAST(COUNT(DISTINCT d.season) AS BIGINT) AS seasons,
       MIN(d.season) AS first_season, MAX(d.season) AS last_season
FROM d JOIN players p ON d.player_id = p.player_id
GROUP BY d.player_id, p.name
"""


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: innings, total runs, centuries, seasons played, first and last season.

    Distinct seasons come from a two-level aggregation (player and season, then
    player) rather than a ``COUNT(DISTINCT)`` that would expand every row.
    """
    d = distinct_innings(_innings(spark, data_dir).where(F.col("player_id").isNotNull()))
    per_season = d.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("runs").alias("_runs"),
        F.count(F.when(F.col("runs") >= 100, F.lit(1))).alias("_c"),
    )
    per_player = per_season.groupBy("player_id").agg(
        F.sum("_n").alias("innings"),
        F.sum("_runs").alias("total"),
        F.sum("_c").alias("centuries"),
        F.count(F.lit(1)).alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    players = _players(spark, data_dir).select("player_id", "name")
    return per_player.join(players, "player_id").select(
        "player_id", "name", "innings", "total", "centuries", "seasons", "first_season", "last_season"
    )


ORPHAN_INNINGS_REPORT_SQL = """
WITH o AS (
  SELECT season, player_id,
         CASE WHEN player_id IS NULL THEN 'null_player' ELSE 'unknown_player' END AS reason
  FROM innings i
  WHERE player_id IS NULL OR NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = i.player_id))
SELECT season, reason, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT player_id) AS BIGINT) AS ids
FROM o GROUP BY season, reason
"""


def orphan_innings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings whose player id is NULL or unknown, counted per season and reason, with distinct ids."""
    innings = _innings(spark, data_dir).select("season", "player_id")
    players = _players(spark, data_dir).select("player_id")
    unknown = innings.join(players, "player_id", "left_anti").withColumn(
        "reason", F.when(F.col("player_id").isNull(), F.lit("null_player")).otherwise(F.lit("unknown_player"))
    )
    per_id = unknown.groupBy("season", "reason", "player_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("season", "reason").agg(
        F.sum("_n").alias("rows"), F.count("player_id").alias("ids")
    )


LATE_INNINGS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM innings)
SELECT season, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE loaded_at > CAST(match_date AS TIMESTAMP) + INTERVAL 30 DAY) AS BIGINT) AS late,
       CAST(MAX(CAST(loaded_at AS DATE) - match_date) AS INTEGER) AS max_delay_days
FROM d GROUP BY season
"""


def late_innings_report(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per season: distinct innings, those loaded more than ``days`` x 24 hours after the match day
    began, and the largest delay in whole days."""
    d = distinct_innings(_innings(spark, data_dir))
    cutoff = F.col("match_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))
    return d.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("loaded_at") > cutoff, F.lit(1))).alias("late"),
        F.max(F.datediff(F.to_date("loaded_at"), F.col("match_date"))).alias("max_delay_days"),
    )


def runs_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of runs per season over distinct innings.

    Rank error is about ``1/accuracy`` of each season's row count (well within 1%).
    """
    d = distinct_innings(_innings(spark, data_dir)).where(F.col("runs").isNotNull())
    return approx_quantiles(d, ["season"], "runs", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy)


NAMESAKE_REPORT_SQL = """
WITH k AS (SELECT player_id,
  lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name_key
  FROM players)
SELECT name_key, CAST(COUNT(DISTINCT player_id) AS BIGINT) AS players, list_sort(list(DISTINCT player_id)) AS ids
FROM k GROUP BY name_key HAVING COUNT(DISTINCT player_id) >= 2
"""


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more distinct players whose names match after Unicode NFC,
    white-space and case normalization, with the sorted list of their ids."""
    keyed = _players(spark, data_dir).select("player_id", name_key("name").alias("name_key")).distinct()
    return (
        keyed.groupBy("name_key")
        .agg(F.count("player_id").alias("players"), F.sort_array(F.collect_list("player_id")).alias("ids"))
        .where(F.col("players") >= 2)
    )


# ---------------------------------------------------------------- form

PLAYER_RECENT_FORM_SQL = """
WITH d AS (SELECT DISTINCT * FROM innings WHERE player_id IS NOT NULL)
SELECT player_id, score_id, match_date, runs,
       CAST(ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY match_date, score_id) AS BIGINT) AS innings_no,
       AVG(runs) OVER (PARTITION BY player_id ORDER BY match_date, score_id
                       ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_avg_5
FROM d
"""


def player_recent_form(spark: SparkSession, data_dir: str, last: int = 5) -> DataFrame:
    """Per innings of a player (repeated loads removed), its number in the player's career in
    match order and the average runs of the last ``last`` innings up to it, a form indicator.

    A prolific player's innings are spread over many tasks (see
    :func:`tidewater.operators.rolling.rolling_mean`); no task holds a whole career.
    """
    innings = _innings(spark, data_dir)
    d = distinct_innings(innings.where(F.col("player_id").isNotNull())).select("player_id", "score_id", "match_date", "runs")
    return rolling_mean(
        d, "player_id", ["match_date", "score_id"], "runs", last - 1,
        out=f"form_avg_{last}", position="innings_no", partitions=source_splits(innings),
    ).select("player_id", "score_id", "match_date", "runs", "innings_no", f"form_avg_{last}")
