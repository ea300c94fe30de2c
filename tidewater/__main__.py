"""Run one ready-made report over a folder of Parquet tables and write its result.

    python -m tidewater <report> --data <folder> --out <path> [--format parquet|csv] [--mode errorifexists]
    spark-submit tidewater/__main__.py <report> --data <folder> --out <path>

``--data`` holds the input tables as ``<table>.parquet``.  ``python -m tidewater --list``
prints the report names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidewater.plans import access_log, landing, scores

REPORTS = {
    "season_totals_previous_year": scores.season_totals_previous_year,
    "season_totals_with_previous_total": scores.season_totals_with_previous_total,
    "second_highest_total": scores.second_highest_total,
    "second_player_by_key": scores.second_player_by_key,
    "season_leaderboard_top": scores.season_leaderboard_top,
    "player_career_summary": scores.player_career_summary,
    "player_recent_form": scores.player_recent_form,
    "innings_pivot_numbered": scores.innings_pivot_numbered,
    "innings_month_pivot_padded": scores.innings_month_pivot_padded,
    "innings_deduplicate": scores.innings_deduplicate,
    "orphan_innings_report": scores.orphan_innings_report,
    "late_innings_report": scores.late_innings_report,
    "runs_quantiles_approx": scores.runs_quantiles_approx,
    "namesake_report": scores.namesake_report,
    "row_index": scores.row_index,
    "payload_quarantine_report": access_log.payload_quarantine_report,
    "user_address_profile": access_log.user_address_profile,
    "collector_daily_volume": access_log.collector_daily_volume,
    "address_subnet_frequency": access_log.address_subnet_frequency,
    "address_user_reach_top": access_log.address_user_reach_top,
    "address_distinct_users_approx": access_log.address_distinct_users_approx,
    "address_heavy_hitters_approx": access_log.address_heavy_hitters_approx,
    "address_first_seen": access_log.address_first_seen,
    "shared_address_user_groups": access_log.shared_address_user_groups,
    "landing_zone_summary": landing.landing_zone_report,
    "delivery_freshness_report": landing.delivery_freshness_report,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.split("\n")[0])
    parser.add_argument("report", nargs="?", choices=sorted(REPORTS))
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true", help="print the report names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(REPORTS)))
        return 0
    if not (args.report and args.data and args.out):
        parser.error("report, --data and --out are required")
    spark = SparkSession.builder.appName(f"tidewater-{args.report}").getOrCreate()
    result = REPORTS[args.report](spark, args.data)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
