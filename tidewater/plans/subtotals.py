"""Score-mart totals with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_named
from .scores import distinct_innings

_GROUPS = {"season": "all_seasons", "team": "all_teams", "format_type": "all_formats"}


def score_subtotals(innings: DataFrame, players: DataFrame) -> DataFrame:
    """Innings, players and runs by season, team and format, by every choice of the three, and in all.

    A column left out of a grouping is NULL and its flag ``all_seasons``, ``all_teams`` or ``all_formats`` is true;
    a NULL team or format with the flag false is a value of the data.  Repeated loads count once, and innings without a known
    player not at all.

    Innings are summed per player before the join.  The player stays a key while the subtotals are formed,
    so distinct players are counted by one more sum and not by gathering their ids.
    """
    played = distinct_innings(innings).where("player_id IS NOT NULL")
    per_player = played.groupBy("player_id", "season", "format_type").agg(F.count(F.lit(1)).alias("innings"), F.sum("runs").alias("total"))
    joined = per_player.join(players.select("player_id", "team"), "player_id")
    sets = [[c for i, c in enumerate(_GROUPS) if bits >> i & 1] for bits in range(8)]
    flags = [F.grouping(c).cast("boolean").alias(flag) for c, flag in _GROUPS.items()]
    per_set = joined.groupingSets([["player_id", *s] for s in sets], "player_id", *_GROUPS).agg(
        *flags, F.sum("innings").alias("innings"), F.sum("total").alias("total")
    )
    keys = [name for c, flag in _GROUPS.items() for name in (flag, c)]
    return per_set.groupBy(*keys).agg(
        F.sum("innings").alias("innings"), F.count(F.lit(1)).alias("players"), F.sum("total").cast("bigint").alias("total")
    )


SCORE_MART_SUBTOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM innings)
SELECT GROUPING(d.season) = 1 AS all_seasons, d.season, GROUPING(p.team) = 1 AS all_teams, p.team,
       GROUPING(d.format_type) = 1 AS all_formats, d.format_type, CAST(COUNT(*) AS BIGINT) AS innings,
       CAST(COUNT(DISTINCT d.player_id) AS BIGINT) AS players, CAST(SUM(d.runs) AS BIGINT) AS total
FROM d JOIN players p ON p.player_id = d.player_id GROUP BY CUBE (d.season, p.team, d.format_type)
"""


def score_mart_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`score_subtotals` of the ``innings`` and ``players`` tables."""
    return score_subtotals(read_named(spark, data_dir, "innings"), read_named(spark, data_dir, "players"))
