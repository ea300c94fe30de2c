"""Run one landing-zone, export or catalog job from the command line.

    python -m tidewater.jobs consolidate /lake/landing /lake/scores
    python -m tidewater.jobs purge day 2024-07-01 lake.access_lines lake.landings
    python -m tidewater.jobs --help

Folders and files are any location that Spark can read; tables are catalog names.  A job that writes to a
folder fails if the folder exists.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tidewater.plans import corrections, erasure, exports, landing, maintenance, overlaps, registry, score_loads, snapshots, tables


def _partition(text: str) -> tuple[str, object]:
    """``column=value`` as a pair; whole numbers and yyyy-MM-dd dates become such."""
    column, _, value = text.partition("=")
    for kind in (int, dt.date.fromisoformat):
        try:
            return column, kind(value)
        except ValueError:
            continue
    return column, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewater.jobs", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    def add(name: str, run, *places: str, text: str) -> argparse.ArgumentParser:
        job = jobs.add_parser(name, help=text, description=text)
        job.set_defaults(run=run)
        for place in places:
            job.add_argument(place)
        return job

    add("latest", lambda s, a: landing.load_latest_delivery(s, a.root).write.parquet(a.target), "root", "target",
        text="load the newest score file of a landing zone")
    add("consolidate", lambda s, a: landing.consolidate_deliveries(s, a.root, a.target), "root", "target",
        text="gather the score files of all deliveries in one table")
    add("expand-gzip", lambda s, a: landing.expand_gzip(s, a.root, a.target), "root", "target",
        text="write plain copies of the gzip deliveries")
    conform = add("conform", lambda s, a: landing.conform_headers(s, a.root, s.read.parquet(a.contracts), a.target, a.contract),
                  "root", "contracts", "target", text="load the files of a header contract under its header")
    conform.add_argument("--contract", type=int, default=1)
    add("validate-scores",
        lambda s, a: score_loads.load_validated_scores(s, a.root, s.read.parquet(a.players), a.accepted, a.rejected).write.parquet(a.report),
        "root", "players", "accepted", "rejected", "report", text="load score files, setting faulty records aside")
    add("refresh-players", lambda s, a: registry.refresh_players(s, a.root, s.read.parquet(a.players), a.target),
        "root", "players", "target", text="bring the player dimension up to date from registry files")
    add("export-csv", lambda s, a: exports.export_single_csv(s.table(a.table), a.file, a.order_by), "table", "file", "order_by",
        text="export a table as one CSV file with a row index")
    drop = add("drop-partition", lambda s, a: tables.drop_partitions(s, a.tables, dict(a.where), a.if_exists),
               text="drop one partition from several tables")
    drop.add_argument("tables", nargs="+")
    drop.add_argument("--where", type=_partition, action="append", required=True, metavar="COLUMN=VALUE")
    drop.add_argument("--if-exists", action="store_true")
    purge = add("purge", lambda s, a: maintenance.purge_before(s, a.tables, a.column, a.keep_from), "column",
                text="drop all partitions before a date from several tables")
    purge.add_argument("keep_from", type=dt.date.fromisoformat)
    purge.add_argument("tables", nargs="+")
    compact = add("compact", lambda s, a: maintenance.compact_partitions(s, a.table, a.target_size), "table",
                  text="merge the small files of a partitioned table")
    compact.add_argument("--target-size", type=int, default=128 << 20, help="bytes")
    add("correct", lambda s, a: corrections.merge_corrections(s, a.table, s.read.parquet(a.corrections), a.key), "table", "corrections", "key",
        text="apply a table of corrections to a partitioned table")
    add("compare", lambda s, a: snapshots.compare_exports(s, a.old, a.new, a.key).write.parquet(a.target), "old", "new", "key", "target",
        text="list the rows that differ between two exports of a table")
    add("overlaps", lambda s, a: overlaps.delivery_overlaps(s, a.root).write.parquet(a.target), "root", "target",
        text="find score deliveries that repeat part of an earlier file")
    erase = add("erase-inactive", lambda s, a: erasure.erase_inactive_users(s, a.table, a.inactive_since, a.work), "table",
                text="delete the access-log lines of users not seen since a date")
    erase.add_argument("inactive_since", type=dt.date.fromisoformat)
    erase.add_argument("work", help="folder for this erasure alone; give the same one to go on after a failure")
    add("repair", lambda s, a: maintenance.repair_partitions(s, a.table).show(100_000, truncate=False), "table",
        text="register a table's new partition folders and forget those that are gone")
    locations = add("locations", lambda s, a: tables.table_locations(s, a.tables).show(len(a.tables), truncate=False),
                    text="print where tables are stored")
    locations.add_argument("tables", nargs="+")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    args.run(SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate(), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
