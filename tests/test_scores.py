import datetime as dt

import pytest
from pyspark.sql import types as T

from tidewater.plans import scores

from duck import assert_same

PLAYERS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("team", T.StringType()),
        T.StructField("debut_season", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]
)
INNINGS_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType(), False),
        T.StructField("player_id", T.LongType()),
        T.StructField("season", T.IntegerType(), False),
        T.StructField("match_date", T.DateType(), False),
        T.StructField("format_type", T.IntegerType()),
        T.StructField("runs", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

T0 = dt.datetime(2024, 1, 1)

# The classic three-player sample: (player, runs, year).
SAMPLE_RUNS = [
    (1, 100, 2016), (2, 100, 2016), (2, 80, 2016), (3, 35, 2016), (3, 200, 2017), (3, 100, 2017),
    (1, 80, 2017), (2, 90, 2017), (1, 80, 2018), (2, 90, 2018), (3, 30, 2018),
]


@pytest.fixture()
def sample_dir(spark, workdir):
    players = [(1, "Dhoni", "A", 2004, T0), (2, "Sehwag", "A", 1999, T0), (3, "Sachin", "B", 1989, T0)]
    innings = [
        (i + 1, p, y, dt.date(y, 1 + i % 12, 1 + i), 1, r, T0) for i, (p, r, y) in enumerate(SAMPLE_RUNS)
    ]
    spark.createDataFrame(players, PLAYERS_SCHEMA).write.parquet(f"{workdir}/players.parquet")
    spark.createDataFrame(innings, INNINGS_SCHEMA).write.parquet(f"{workdir}/innings.parquet")
    return workdir


def test_previous_year_on_sample(spark, sample_dir):
    got = [(r.name, r.season, r.total, r.prev_season) for r in scores.season_totals_previous_year(spark, sample_dir).collect()]
    assert got == [
        ("Dhoni", 2016, 100, None), ("Dhoni", 2017, 80, 2016), ("Dhoni", 2018, 80, 2017),
        ("Sachin", 2016, 35, None), ("Sachin", 2017, 300, 2016), ("Sachin", 2018, 30, 2017),
        ("Sehwag", 2016, 180, None), ("Sehwag", 2017, 90, 2016), ("Sehwag", 2018, 90, 2017),
    ]


def test_previous_total_on_sample(spark, sample_dir):
    got = {(r.name, r.season): (r.prev_total, r.change) for r in scores.season_totals_with_previous_total(spark, sample_dir).collect()}
    assert got[("Sachin", 2017)] == (35, 265)
    assert got[("Sehwag", 2016)] == (None, None)


def test_filled_first_season_on_sample(spark, sample_dir):
    got = sorted((tuple(r) for r in scores.player_season_totals_filled(spark, sample_dir).collect()), key=lambda r: r[2])
    assert got == [("Sachin", 35, 2016, 2016), ("Sachin", 300, 2017, 2016), ("Sachin", 30, 2018, 2017)]


def test_second_by_key_and_by_total_on_sample(spark, sample_dir):
    assert [tuple(r) for r in scores.second_player_by_key(spark, sample_dir).collect()] == [(2, "Sehwag", 360)]
    assert [tuple(r) for r in scores.second_highest_total(spark, sample_dir).collect()] == [(2, "Sehwag", 360)]


def test_second_highest_keeps_ties_and_survives_tied_first(spark, workdir):
    players = [(i, f"p{i}", None, None, T0) for i in range(1, 6)]
    runs = [(1, 50), (2, 50), (3, 40), (4, 40), (5, None)]
    innings = [(i, p, 2020, dt.date(2020, 1, 1), 1, r, T0) for i, (p, r) in enumerate(runs)]
    spark.createDataFrame(players, PLAYERS_SCHEMA).write.parquet(f"{workdir}/players.parquet")
    spark.createDataFrame(innings, INNINGS_SCHEMA).write.parquet(f"{workdir}/innings.parquet")
    got = sorted(r.player_id for r in scores.second_highest_total(spark, workdir).collect())
    assert got == [3, 4]
    assert [r.player_id for r in scores.second_player_by_key(spark, workdir).collect()] == [2]


ORACLES = {
    "season_totals_previous_year": (scores.season_totals_previous_year, scores.SEASON_TOTALS_PREVIOUS_YEAR_SQL, True),
    "player_season_totals_filled": (scores.player_season_totals_filled, scores.PLAYER_SEASON_TOTALS_FILLED_SQL, False),
    "season_totals_with_previous_total": (scores.season_totals_with_previous_total, scores.SEASON_TOTALS_WITH_PREVIOUS_TOTAL_SQL, False),
    "second_player_by_key": (scores.second_player_by_key, scores.SECOND_PLAYER_BY_KEY_SQL, False),
    "second_highest_total": (scores.second_highest_total, scores.SECOND_HIGHEST_TOTAL_SQL, False),
    "century_count": (scores.century_count, scores.CENTURY_COUNT_SQL, False),
    "innings_pivot_numbered": (scores.innings_pivot_numbered, scores.INNINGS_PIVOT_NUMBERED_SQL, False),
    "innings_month_pivot_padded": (scores.innings_month_pivot_padded, scores.INNINGS_MONTH_PIVOT_PADDED_SQL, False),
    "filter_predicates": (scores.filter_predicates, scores.FILTER_PREDICATES_SQL, False),
    "project_alias": (scores.project_alias, scores.PROJECT_ALIAS_SQL, False),
    "affix_columns": (scores.affix_pivot_columns, scores.AFFIX_COLUMNS_SQL, False),
    "reverse_token_columns": (scores.reverse_token_pivot_columns, scores.REVERSE_TOKEN_COLUMNS_SQL, False),
    "inner_equi_join": (scores.inner_equi_join, scores.INNER_EQUI_JOIN_SQL, False),
    "record_count": (scores.record_count, scores.RECORD_COUNT_SQL, False),
    "grouped_totals": (scores.grouped_totals, scores.GROUPED_TOTALS_SQL, False),
    "column_values": (scores.team_player_ids, scores.COLUMN_VALUES_SQL, False),
    "row_index": (scores.row_index, scores.ROW_INDEX_SQL, False),
    "order_by": (scores.order_by, scores.ORDER_BY_SQL, True),
    "preview_limit": (scores.preview_limit, scores.PREVIEW_LIMIT_SQL, True),
    "string_trim": (scores.string_trim, scores.STRING_TRIM_SQL, False),
    "null_coalesce": (scores.null_coalesce, scores.NULL_COALESCE_SQL, False),
    "zero_pad": (scores.zero_pad_runs, scores.ZERO_PAD_SQL, False),
    "parquet_scan": (scores.parquet_scan, scores.PARQUET_SCAN_SQL, False),
    "temp_view_sql": (scores.temp_view_sql, scores.TEMP_VIEW_SQL_SQL, False),
    "player_career_summary": (scores.player_career_summary, scores.PLAYER_CAREER_SUMMARY_SQL, False),
    "season_leaderboard_top": (scores.season_leaderboard_top, scores.SEASON_LEADERBOARD_TOP_SQL, False),
    "innings_deduplicate": (scores.innings_deduplicate, scores.INNINGS_DEDUPLICATE_SQL, False),
    "orphan_innings_report": (scores.orphan_innings_report, scores.ORPHAN_INNINGS_REPORT_SQL, False),
    "late_innings_report": (scores.late_innings_report, scores.LATE_INNINGS_REPORT_SQL, False),
    "namesake_report": (scores.namesake_report, scores.NAMESAKE_REPORT_SQL, False),
    "player_recent_form": (scores.player_recent_form, scores.PLAYER_RECENT_FORM_SQL, False),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, sql, ordered = ORACLES[name]
    assert_same(fn(spark, data_dir), sql, data_dir, ordered=ordered)


def test_runs_quantiles_within_rank_error(spark, sf001):
    import duckdb

    got = {r.season: r for r in scores.runs_quantiles_approx(spark, sf001).collect()}
    con = duckdb.connect()
    runs = con.execute(
        f"SELECT season, runs FROM (SELECT DISTINCT * FROM '{sf001}/innings.parquet') WHERE runs IS NOT NULL"
    ).fetchall()
    by_season = {}
    for s, r in runs:
        by_season.setdefault(s, []).append(r)
    assert set(got) == set(by_season)
    for season, values in by_season.items():
        n = len(values)
        for q, v in ((0.5, got[season].p50), (0.9, got[season].p90), (0.99, got[season].p99)):
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_row_index_is_gap_free_across_many_partitions(spark, sf001):
    from tidewater.operators.indexing import with_row_index

    df = spark.read.parquet(f"{sf001}/innings.parquet").distinct()
    out = with_row_index(df, "score_id", partitions=7).select("idx", "score_id").orderBy("idx").collect()
    assert [r.idx for r in out] == list(range(len(out)))
    ids = [r.score_id for r in out]
    assert ids == sorted(ids)
