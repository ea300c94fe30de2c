"""Jobs over player-registry deliveries: XML files in folders named for the day of delivery.

Every file holds ``Team`` elements (a code and a name) and ``Player`` elements (an id, a name and
perhaps a team code).  Several files of a day may hold the same player; the one modified last counts,
and of files modified at the same instant the one with the smallest path.  Files are found by
Spark's own listing under the given folder, and malformed XML fails the job.

Elements are first reduced to one row per player and day, so a window over one player never holds
more rows than there are days of delivery.  Elements without a player id identify nobody:
only the reconciliation reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import name_key
from ..operators.spelling import closest_spellings
from ..session import checkpoint_dir
from ..sources.delimited import read_xml
from ..sources.files import relative_to, source_file_path
from .landing import PLAYER_SCHEMA, TEAM_SCHEMA
from .scores import distinct_innings

_FOUND = {"recursiveFileLookup": "true", "pathGlobFilter": "*.xml"}


def registered_players(spark: SparkSession, root: str) -> DataFrame:
    """``Player`` elements under ``root``: ``(path, modified, player_id, player_name, team_code)``.

    ``path`` is relative to ``root`` and ``modified`` the file's modification time in whole milliseconds.
    """
    players = read_xml(spark, root, "Player", PLAYER_SCHEMA, **_FOUND)
    return players.select(
        relative_to(source_file_path(), root).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        *PLAYER_SCHEMA.fieldNames(),
    )


def team_names(spark: SparkSession, root: str) -> DataFrame:
    """One ``(team_code, team_name)`` per code that a ``Team`` element under ``root`` has."""
    teams = read_xml(spark, root, "Team", TEAM_SCHEMA, **_FOUND).where("team_code IS NOT NULL")
    return teams.groupBy("team_code").agg(F.min("team_name").alias("team_name"))


def _in_newest_file(*columns: str) -> Column:
    """The columns, as a struct, of the element in the file modified last (ties: smallest path)."""
    return F.min_by(F.struct(*columns), F.struct(-F.unix_micros("modified"), "path"))


def daily_registrations(spark: SparkSession, root: str) -> DataFrame:
    """What each player was registered as on each day of delivery: ``(player_id, day, player_name, team_code)``."""
    day = F.to_date(F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1))
    elements = registered_players(spark, root).where("player_id IS NOT NULL")
    newest = elements.groupBy("player_id", day.alias("day")).agg(_in_newest_file("player_name", "team_code").alias("e"))
    return newest.select("player_id", "day", "e.*")


# ---------------------------------------------------------------- reconciliation with the dimension

def reconcile_registry(spark: SparkSession, root: str, players: DataFrame) -> DataFrame:
    """What in the registry files disagrees with the ``players`` dimension: ``(path, player_id, issue, value, expected)``.

    ``unknown_player``: the dimension lacks the id.  ``name_differs``: the names differ by more than
    case, spacing and the spelling of accents.  ``unknown_team``: no ``Team`` element of any file has the
    element's team code.  Equal findings of one file are reported once.
    """
    elements = registered_players(spark, root).drop("modified").distinct().withColumn("_key", name_key("player_name"))
    known = players.select("player_id", "name", name_key("name").alias("_known_key"), F.lit(True).alias("_known"))
    codes = team_names(spark, root).select("team_code", F.lit(True).alias("_team"))

    def finding(when: Column, issue: str, value: str, expected: Column) -> Column:
        found = F.struct(F.lit(issue).alias("issue"), F.col(value).alias("value"), expected.cast("string").alias("expected"))
        return F.when(when, found)

    findings = F.array(
        finding(F.col("_known").isNull(), "unknown_player", "player_name", F.lit(None)),
        finding(F.col("_known") & ~F.col("_key").eqNullSafe(F.col("_known_key")), "name_differs", "player_name", F.col("name")),
        finding(F.col("team_code").isNotNull() & F.col("_team").isNull(), "unknown_team", "team_code", F.lit(None)),
    )
    checked = elements.join(known, "player_id", "left").join(codes, "team_code", "left")
    found = checked.select("path", "player_id", F.explode(F.array_compact(findings)).alias("f"))
    return found.select("path", "player_id", "f.*").distinct()


# ---------------------------------------------------------------- dimension refresh

def refresh_players(spark: SparkSession, root: str, players: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write the ``players`` dimension, brought up to date from the registry files, to ``target`` and return it.

    A player's element in the newest file is applied if the dimension lacks the player or its row is older
    than the file: it sets the name, the team if its code is known, and ``updated_at``.  Other rows stay as
    they are, so refreshing the result again changes nothing.  ``mode`` is Spark's save mode.
    """
    elements = registered_players(spark, root).where("player_id IS NOT NULL")
    elements = elements.withColumn("registered_at", F.col("modified").cast("timestamp_ntz"))
    newest = elements.groupBy("player_id").agg(_in_newest_file("player_name", "team_code", "registered_at").alias("e"))
    newest = newest.select("player_id", "e.*").join(team_names(spark, root), "team_code", "left")

    applied = F.col("registered_at").isNotNull() & (F.col("updated_at").isNull() | (F.col("registered_at") > F.col("updated_at")))
    refreshed = players.join(newest, "player_id", "full").select(
        "player_id",
        F.when(applied, F.col("player_name")).otherwise(F.col("name")).alias("name"),
        F.when(applied, F.coalesce("team_name", "team")).otherwise(F.col("team")).alias("team"),
        "debut_season",
        F.when(applied, F.col("registered_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    refreshed.write.mode(mode).parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- history and its use

def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every player's name and team: ``(player_id, valid_from, valid_to, player_name, team_code)``.

    A version starts with the first delivery that holds the player and whenever the name (but for case, spacing
    and the spelling of accents) or the team code differs from the delivery before.  It ends on
    the day the next one starts; the last is open.
    """
    by_day = Window.partitionBy("player_id").orderBy("day")
    version = F.struct(F.col("_key"), F.col("team_code"))
    days = daily_registrations(spark, root).withColumn("_key", name_key("player_name"))
    starts = days.withColumn("_before", F.lag(version).over(by_day)).where(~version.eqNullSafe(F.col("_before")))
    return starts.select(
        "player_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
        "player_name",
        "team_code",
    )


def team_runs(spark: SparkSession, root: str, innings: DataFrame) -> DataFrame:
    """Innings and runs per season and team, ``(season, team_code, innings, total)``, each innings going to the
    team its player was registered with on the day of the match.

    That is the player's latest registration up to that day; without one, or if it names no team, the team is
    null.  Repeated loads of an innings count once.  Innings are summed per player and day first, then
    merged with the registrations in order of day, so no innings is compared with each registration.
    """
    played = (
        distinct_innings(innings)
        .groupBy("player_id", "season", F.col("match_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("innings"), F.sum("runs").alias("total"))
        .withColumn("_played", F.lit(1))
    )
    registered = daily_registrations(spark, root).select("player_id", "day", F.struct("team_code").alias("_as"), F.lit(0).alias("_played"))
    merged = played.unionByName(registered, allowMissingColumns=True)
    latest = F.last("_as", ignorenulls=True).over(Window.partitionBy("player_id").orderBy("day", "_played"))
    credited = merged.withColumn("_as", latest).where("_played = 1")
    return credited.groupBy("season", F.col("_as.team_code").alias("team_code")).agg(
        F.sum("innings").alias("innings"), F.sum("total").alias("total")
    )


# ---------------------------------------------------------------- suggestions for unknown names

def suggest_players(spark: SparkSession, root: str, players: DataFrame, max_distance: int = 3) -> DataFrame:
    """Likely players for registry names whose id is unknown or belongs to another name: ``(name_key, player_id, distance)``.

    Names are compared without regard to case, spacing and the spelling of accents.  All players whose names are at the smallest edit
    distance from the name are suggested, namesakes included; a name with no player within ``max_distance`` has no row.
    """
    checkpoint_dir(spark)
    known = players.select("player_id", name_key("name").alias("known")).checkpoint()
    elements = registered_players(spark, root).select("player_id", name_key("player_name").alias("text")).distinct()
    identified = (elements["player_id"] == known["player_id"]) & (elements["text"] == known["known"])
    unidentified = elements.join(known, identified, "left_anti").select("text")
    closest = closest_spellings(unidentified, known, max_distance)
    return closest.join(known, "known").select(F.col("text").alias("name_key"), "player_id", "distance").distinct()
