"""Plan shapes that row comparisons cannot see."""

import pytest

from tidewater.plans import landing, scores
from tidewater.sources.delimited import FileChoice, read_text_lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn", [scores.second_highest_total, scores.second_player_by_key, scores.season_leaderboard_top, scores.innings_pivot_numbered]
)
def test_ranked_selections_limit_before_the_shuffle(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(scores.filter_predicates(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "GreaterThanOrEqual(runs,50)" in pushed and "GreaterThanOrEqual(season,2015)" in pushed


def test_projection_prunes_columns(spark, sf001):
    plan = _plan(scores.century_count(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "runs" in schema and "format_type" in schema and "loaded_at" not in schema


def test_facts_are_aggregated_before_the_join(spark, sf001):
    plan = _plan(scores.temp_view_sql(spark, sf001))
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:]


@pytest.mark.parametrize(
    "fn",
    [scores.season_totals_previous_year, scores.player_career_summary,
      landing.landing_zone_report],
)
def test_no_python_in_jvm_only_jobs(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "Python" not in plan and "MapInPandas" not in plan


def test_files_are_chosen_and_named_without_work_on_each_line(spark, workdir):
    for name in ("scores_a b%+{1}.csv", "scores_a.csv.gz", "roster.csv"):
        with open(f"{workdir}/{name}", "w") as f:
            f.write("h\n1\n")
    lines = read_text_lines(spark, workdir, FileChoice("scores_*", (".gz",)))
    assert {r["file"].rsplit("/", 1)[1] for r in lines.collect()} == {"scores_a b%+{1}.csv"}
    scan_side = lines.select("line")._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[0]
    assert "url_decode" not in scan_side.lower() and "rlike" not in scan_side.lower()
