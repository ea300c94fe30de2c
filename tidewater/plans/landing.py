"""Jobs over a landing zone: a folder tree where feeds deliver files.

Layout: ``<root>/inbound/<feed>/<delivery folder>/...``.  Score files are CSV with
the fields ``player_id, runs, season``; they arrive plain, gzip-compressed or inside
tar archives.  Other feeds deliver rosters (CSV with quoted multi-line fields),
legacy files with a multi-character delimiter and XML registries.

Every job takes the landing-zone root (any Hadoop-readable URI) and writes its
outputs to folders the caller names.  Source files are only read, never changed.
Files are listed once with Spark's ``binaryFile`` source (metadata only) and read
with Spark's own CSV, text and XML sources; only work Spark has no source for
(first lines, gzip integrity, tar archives) runs per file in ``mapInPandas``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import archive_kind, base_name, first_line_raw, glob_to_regex, is_tar_archive, normalize_header, strip_gz
from ..sinks.files import new_output
from ..sources.delimited import FileChoice, read_csv, read_line_records, read_multiline_csv, read_text_lines, read_xml, string_schema
from ..sources.files import (
    check_gzip,
    copy_decompressed,
    expand_tar,
    expand_tar_lines,
    file_uris,
    first_lines,
    is_unsafe_member,
    list_files,
    literal_path,
    relative_to,
)
from ..sources.tables import read_named

SCORE_FIELDS = ["player_id", "runs", "season"]
SCORES_FEED = "inbound/scores"
ARCHIVES_FEED = "inbound/archives"
REGISTRY_FEED = "inbound/registry"
ROSTER_FEED = "inbound/roster"
ROSTER_FIELDS = ["player_id", "player_name", "country"]

# Suffixes of compressed or archived files, which a header check never opens as text.
PACKED_SUFFIXES = (".gz", ".tar", ".TAR", ".tgz")


def _under(root: str, sub: str) -> str:
    return f"{root.rstrip('/')}/{sub}"


def _not_packed(path: str = "path"):
    cond = F.lit(True)
    for suffix in PACKED_SUFFIXES:
        cond = cond & ~F.col(path).endswith(suffix)
    return cond


# ---------------------------------------------------------------- inventory and newest file

def file_inventory(spark: SparkSession, root: str, pattern: str = "scores_*") -> DataFrame:
    """Files under ``root`` (recursively) whose base name matches the glob ``pattern``:
    ``(path, size, modified_at)`` with ``path`` relative to ``root``.

    Contents are not read; empty and hidden files are left out; no match raises
    ``FileNotFoundError``.
    """
    return list_files(spark, root, pattern).select("path", "size", "modified_at")


def newest_file(files: DataFrame) -> DataFrame:
    """The one file with the greatest ``modified_at``; ties go to the smallest ``path``.

    A distributed top-1: each task keeps its own best row, so only one row per
    task reaches the final pick.
    """
    return files.orderBy(F.col("modified_at").desc(), F.col("path").asc()).limit(1)


def load_latest_delivery(
    spark: SparkSession,
    root: str,
    feed: str = SCORES_FEED,
    pattern: str = "*.csv",
    fields: Sequence[str] = SCORE_FIELDS,
) -> DataFrame:
    """Records of the most recently modified ``pattern`` file under ``<root>/<feed>``.

    The whole feed is listed (every page and sub-folder).  The chosen file is read
    as CSV: its first line is skipped whatever it holds and fields are taken by
    position as strings.  Rows are ``(path, *fields)``.  ``FileNotFoundError``
    when no file qualifies.
    """
    listing = list_files(spark, _under(root, feed), pattern).withColumn("path", relative_to("uri", root))
    chosen = newest_file(listing).select("uri").collect()
    if not chosen:
        raise FileNotFoundError(f"no file matching {pattern!r} under {feed!r}")
    return read_line_records(spark, literal_path(chosen[0].uri), string_schema(fields), root=root)


# ---------------------------------------------------------------- folder fan-in

def delivery_files(spark: SparkSession, root: str, feed: str = SCORES_FEED, subdir: str = "data",
                   pattern: str = "*.csv", require: bool = True) -> DataFrame:
    """Listing of ``pattern`` files in the ``subdir`` folder of every delivery of a feed, recursively."""
    listing = list_files(spark, _under(root, f"{feed}/*/{subdir}"), pattern, require=require)
    return listing.withColumn("path", relative_to("uri", root))


def read_deliveries(spark: SparkSession, root: str, feed: str = SCORES_FEED, subdir: str = "data",
                    pattern: str = "*.csv", fields: Sequence[str] = SCORE_FIELDS) -> DataFrame:
    """Records of every ``<feed>/<delivery>/<subdir>/**/<pattern>`` file, ``(path, *fields)``.

    One scan over a glob of the delivery folders; each file's first line is its
    header and is skipped.  Equal base names in different folders all count.
    """
    glob = _under(root, f"{feed}/*/{subdir}")
    reader_opts = {"recursiveFileLookup": "true", "pathGlobFilter": pattern}
    return read_csv(spark, glob, string_schema(fields), root=root, **reader_opts)


def consolidate_deliveries(
    spark: SparkSession,
    root: str,
    target: str,
    feed: str = SCORES_FEED,
    subdir: str = "data",
    pattern: str = "*.csv",
    fields: Sequence[str] = SCORE_FIELDS,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the records of every delivery's ``subdir`` folder to ``target`` (Parquet) and return them.

    ``mode`` is Spark's save mode; by default an existing ``target`` is an error.
    """
    read_deliveries(spark, root, feed, subdir, pattern, fields).write.mode(mode).parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- gzip deliveries

def gzip_deliveries(spark: SparkSession, root: str, pattern: str = "scores_*.gz") -> DataFrame:
    """Listing of ``pattern`` files anywhere under ``root`` that are gzip files but not tar archives."""
    listing = list_files(spark, root, pattern)
    return listing.where(~F.col("path").endswith(".tar.gz"))


def expand_gzip(spark: SparkSession, root: str, target: str, pattern: str = "scores_*.gz") -> DataFrame:
    """Write a plain copy of every qualifying gzip file under ``target`` and return the copies' lines
    ``(file_name, line_no, line)``.

    A copy keeps its file's relative path without ``.gz``, so files of one name in different folders
    stay apart.  ``file_name`` is the copy's base name; ``line_no`` counts from 1 and
    the header is line 1.  Copies are made in a folder beside ``target`` that takes its name once all are complete:
    a truncated or corrupt gzip file fails the job and ``target`` is not made.  An existing ``target`` is an error.
    """
    staging = f"{target.rstrip('/')}.parts-{uuid.uuid4().hex}"
    with new_output(spark, target, staging):
        copy_decompressed(gzip_deliveries(spark, root, pattern), staging)
    return read_text_lines(spark, target).select(base_name("file").alias("file_name"), "line_no", "line")


# ---------------------------------------------------------------- tar archives

def archive_files(spark: SparkSession, root: str, feed: str = ARCHIVES_FEED) -> DataFrame:
    """Tar archives under ``<root>/<feed>``: names ending ``tar.gz``, ``tar`` or ``TAR`` (not ``.tgz``)."""
    listing = list_files(spark, _under(root, feed)).withColumn("path", relative_to("uri", root))
    return listing.where(is_tar_archive("path"))


def expand_archives(spark: SparkSession, root: str, feed: str = ARCHIVES_FEED) -> DataFrame:
    """One row per regular-file member of every archive: ``(archive, member, size, content)``.

    Member names are reported exactly as stored and are never used as write
    locations, so names such as ``../x`` are harmless data.
    """
    return expand_tar(archive_files(spark, root, feed))


def archive_member_summary(spark: SparkSession, root: str, feed: str = ARCHIVES_FEED) -> DataFrame:
    """Per archive: regular-file members, their total bytes and whether an unsafe name occurs.

    Member contents are skipped, not shipped.  Archives with no regular file get
    zeros.
    """
    archives = archive_files(spark, root, feed)
    members = expand_tar(archives, with_content=False)
    per_archive = members.groupBy("archive").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("size").alias("bytes"),
        F.max(is_unsafe_member("member")).alias("unsafe"),
    )
    return (
        archives.select(F.col("path").alias("archive"))
        .join(per_archive, "archive", "left")
        .select(
            "archive",
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
            F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
            F.coalesce("unsafe", F.lit(False)).alias("unsafe"),
        )
    )


# ---------------------------------------------------------------- header contracts

def _contract_rows(contracts: DataFrame) -> list:
    return contracts.select("contract_id", "glob_pattern", "header_string", "delimiter").collect()


def contract_files(spark: SparkSession, root: str, contracts: DataFrame, rows: list | None = None) -> DataFrame:
    """``(contract_id, path, uri, size, expected_header, delimiter)`` for every file under ``root``
    whose base name matches a contract's glob and which is not compressed or archived.

    The contract table is configuration, written by hand: its globs travel with the plan as one array of
    regular expressions, which each file name of a single listing is held against.  A file
    matching several contracts appears once per contract.
    """
    rows = rows if rows is not None else _contract_rows(contracts)
    listing = list_files(spark, root).where(_not_packed())
    name = base_name("path")
    patterns = F.array(*[F.struct(F.lit(r.contract_id).alias("id"), F.lit(glob_to_regex(r.glob_pattern)).alias("regex")) for r in rows])
    hits = F.filter(patterns, lambda p: F.regexp_like(name, p["regex"]))
    matched = listing.select("path", "uri", "size", F.explode(hits).alias("hit")).select("path", "uri", "size", F.col("hit.id").alias("contract_id"))
    meta = contracts.select(
        "contract_id", F.col("header_string").alias("expected_header"), "delimiter"
    )
    return matched.join(meta, "contract_id")


def _audit(files: DataFrame, rows: list, root: str) -> DataFrame:
    ids = {r.contract_id for r in rows}
    found = {r.contract_id for r in files.select("contract_id").distinct().collect()}
    missing = sorted(ids - found)
    if missing:
        raise FileNotFoundError(f"header contracts {missing} match no file under {root!r}")
    return first_lines(files).select(
        F.col("contract_id").cast("int").alias("contract_id"),
        "path",
        "expected_header",
        F.col("first_line").alias("actual_header"),
        (normalize_header("expected_header") == normalize_header("first_line")).alias("matches"),
    )


def audit_headers(spark: SparkSession, root: str, contracts: DataFrame) -> DataFrame:
    """For every file matching a header contract: ``(contract_id, path, expected_header,
    actual_header, matches)``.

    ``actual_header`` is the file's first line (read alone, without its LF or CRLF).
    ``matches`` compares both after removing spaces, CR and LF and lowercasing.
    A contract that matches no file raises ``FileNotFoundError``.
    """
    rows = _contract_rows(contracts)
    return _audit(contract_files(spark, root, contracts, rows), rows, root)


def _contract(rows: list, contract_id: int):
    chosen = [r for r in rows if r.contract_id == contract_id]
    if not chosen:
        raise ValueError(f"no header contract {contract_id}")
    return chosen[0]


def conform_headers(
    spark: SparkSession,
    root: str,
    contracts: DataFrame,
    target: str,
    contract_id: int = 1,
    audit_target: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Load every file of one contract with its first line replaced by the contract's header.

    The header audit runs first (and is written to ``audit_target`` when given), so
    files whose first line was data can be seen before their first record is
    discarded.  Fields keep their positions: short lines get NULLs, extra fields
    are dropped, and a blank line is a record of NULLs.
    Rows ``(path, *header fields)`` are written to ``target`` as
    Parquet and returned as written.  The landing zone is listed once for both steps.
    ``mode`` is Spark's save mode for both outputs.
    """
    rows = _contract_rows(contracts)
    contract = _contract(rows, contract_id)
    files = contract_files(spark, root, contracts, rows)
    audit = _audit(files, rows, root)
    if audit_target:
        audit.write.mode(mode).parquet(audit_target)
    names = contract.header_string.split(contract.delimiter)
    records = read_line_records(
        spark, root, string_schema(names), contract.delimiter, root=root, files=FileChoice(contract.glob_pattern, PACKED_SUFFIXES)
    )
    records.write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def read_conformed_csv(
    spark: SparkSession, root: str, pattern: str, header: str, sep: str = ","
) -> DataFrame:
    """Records of every ``pattern`` file under ``root`` (compressed and archived files left out)
    with the first line replaced by ``header``: ``(path, *header names)`` as strings.

    The same rule as :func:`conform_headers`, for callers without a contract table.
    """
    return read_line_records(
        spark, root, string_schema(header.split(sep)), sep, root=root, files=FileChoice(pattern, PACKED_SUFFIXES)
    )


def read_contract_files(
    spark: SparkSession,
    root: str,
    contracts: DataFrame,
    contract_id: int,
    quote: str = "",
) -> DataFrame:
    """Records of the files of one contract, split on its whole delimiter (several characters
    allowed), header line skipped, fields by position named after the contract header.

    Fields are taken exactly as written between delimiters (no quoting) unless
    ``quote`` names a quote character.
    """
    rows = _contract_rows(contracts)
    contract = _contract(rows, contract_id)
    names = contract.header_string.split(contract.delimiter)
    chosen = FileChoice(contract.glob_pattern, PACKED_SUFFIXES)
    return read_line_records(spark, root, string_schema(names), contract.delimiter, quote, root=root, files=chosen)


# ---------------------------------------------------------------- rosters and registries

def read_rosters(spark: SparkSession, root: str, feed: str = ROSTER_FEED, fields: Sequence[str] = ROSTER_FIELDS) -> DataFrame:
    """Roster CSVs under ``<root>/<feed>``: quoted fields may hold commas, doubled quotes
    and line breaks.  ``(path, *fields)`` as strings, header skipped.

    Line breaks inside quoted fields stay as written.
    """
    return read_multiline_csv(spark, _under(root, feed), string_schema(fields), root=root)


TEAM_SCHEMA = T.StructType([T.StructField("team_code", T.StringType()), T.StructField("team_name", T.StringType())])
PLAYER_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("team_code", T.StringType()),
    ]
)


_XML_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.xml"}


def read_registry_teams(spark: SparkSession, root: str, feed: str = REGISTRY_FEED) -> DataFrame:
    """``Team`` elements of every registry XML file: ``(team_code, team_name)``."""
    return read_xml(spark, _under(root, feed), "Team", TEAM_SCHEMA, **_XML_FILES)


def load_registry(
    spark: SparkSession,
    root: str,
    teams_target: str,
    players_target: str,
    feed: str = REGISTRY_FEED,
    mode: str = "errorifexists",
) -> DataFrame:
    """Split every registry XML file into a teams table and a players table (one scan per row tag),
    write both as Parquet (``mode`` is Spark's save mode) and return the players as written.
    Malformed XML fails the job."""
    folder = _under(root, feed)
    read_xml(spark, folder, "Team", TEAM_SCHEMA, **_XML_FILES).write.mode(mode).parquet(teams_target)
    read_xml(spark, folder, "Player", PLAYER_SCHEMA, **_XML_FILES).write.mode(mode).parquet(players_target)
    return spark.read.parquet(players_target)


# ---------------------------------------------------------------- all score formats together

def _score_lines_from_archives(archives: DataFrame) -> DataFrame:
    """CSV lines of tar members ending ``.csv``, after each member's header line: ``(path, line)``.

    Members are streamed line by line on the executors, so a large member never
    has to fit in memory; blank lines are dropped as the CSV reader drops them.
    """
    lines = expand_tar_lines(archives, ".csv")
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        F.concat_ws("!", "archive", "member").alias("path"), "line"
    )


def _clean(c: str):
    return F.trim(F.regexp_replace(F.col(c), '"', ""))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def typed_scores(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw string score records ``(path, player_id, runs, season)`` into
    ``(accepted, rejected)``.

    Fields are trimmed of spaces and quotes, then cast to ``bigint, int, int``.
    A record is rejected when a non-empty field does not cast or when
    ``player_id`` or ``season`` is empty; empty ``runs`` is kept as NULL.
    """
    pid, runs, season = _clean("player_id"), _clean("runs"), _clean("season")
    typed = raw.select(
        "path",
        F.col("player_id").alias("raw_player_id"),
        F.col("runs").alias("raw_runs"),
        F.col("season").alias("raw_season"),
        pid.try_cast("bigint").alias("player_id"),
        runs.try_cast("int").alias("runs"),
        season.try_cast("int").alias("season"),
        F.coalesce(runs, F.lit("")).alias("_runs_text"),
    )
    ok = (
        F.col("player_id").isNotNull()
        & F.col("season").isNotNull()
        & ((F.col("_runs_text") == "") | F.col("runs").isNotNull())
    )
    accepted = typed.where(ok).select("path", "player_id", "runs", "season")
    rejected = typed.where(~ok).select("path", "raw_player_id", "raw_runs", "raw_season")
    return accepted, rejected


def all_format_scores(spark: SparkSession, root: str, pattern: str = "scores_*") -> tuple[DataFrame, DataFrame]:
    """Raw score records from plain, gzip and tar deliveries, ``(path, player_id, runs, season)``,
    and the gzip files skipped because their stream is corrupt ``(path, error)``.

    The landing zone is listed once.  Plain and intact gzip files are read by
    Spark's CSV source (one scan for both, decompressing by extension); tar
    members ending ``.csv`` are streamed line by line and parsed with ``from_csv``.
    Every source's first line is a header.
    """
    schema = string_schema(SCORE_FIELDS)
    listing = list_files(spark, root)
    scores_named = listing.where(base_name("path").rlike(glob_to_regex(pattern)))
    plain = scores_named.where(F.col("path").endswith(".csv"))
    gz = check_gzip(scores_named.where(F.col("path").endswith(".csv.gz")))
    skipped = gz.where(~F.col("intact")).select("path", "error")
    readable = plain.select("uri").unionByName(gz.where(F.col("intact")).select("uri"))
    files = read_csv(spark, file_uris(readable), schema, root=root)
    member_lines = _score_lines_from_archives(listing.where(is_tar_archive("path")))
    parsed = member_lines.select(
        "path", F.from_csv("line", _ddl(schema), {"sep": ",", "quote": '"', "escape": '"'}).alias("r")
    ).select("path", "r.*")
    return files.unionByName(parsed), skipped


def all_formats_totals(
    spark: SparkSession,
    root: str,
    rejected_target: str,
    skipped_target: str,
    pattern: str = "scores_*",
    mode: str = "errorifexists",
) -> DataFrame:
    """Total runs and record count per ``(player_id, season)`` over every score delivery format.

    Rejected records and skipped corrupt gzip files are written to the given
    folders as Parquet (``mode`` is Spark's save mode).
    """
    raw, skipped = all_format_scores(spark, root, pattern)
    accepted, rejected = typed_scores(raw)
    skipped.write.mode(mode).parquet(skipped_target)
    rejected.write.mode(mode).parquet(rejected_target)
    return accepted.groupBy("player_id", "season").agg(
        F.sum("runs").cast("bigint").alias("total"), F.count(F.lit(1)).alias("records")
    )


# ---------------------------------------------------------------- from the landing-zone snapshot table

def landing_zone_summary(landed: DataFrame) -> DataFrame:
    """Per ``(feed, folder)`` of ``inbound/<feed>/<folder>/...`` paths: files, bytes, empty files and
    newest modification time, from a listing table ``(path, size, modified_at)``."""
    parts = F.split("path", "/")
    return landed.groupBy(parts[1].alias("feed"), parts[2].alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("size") == 0, F.lit(1))).alias("empty"),
        F.max("modified_at").alias("latest"),
    )


def normalized_first_lines(landed: DataFrame, suffixes: Sequence[str] = (".csv", ".dat")) -> DataFrame:
    """``(path, normalized)`` for non-empty files with the given suffixes in a table of
    file bodies ``(path, size, content)``: the first line with its LF, without spaces, CR or LF,
    lowercased."""
    keep = F.lit(False)
    for s in suffixes:
        keep = keep | F.col("path").endswith(s)
    files = landed.where((F.col("size") > 0) & keep)
    return files.select("path", normalize_header(first_line_raw("content")).alias("normalized"))


def classify_paths(landed: DataFrame) -> DataFrame:
    """``(path, kind, stripped)``: archive kind by suffix and the path without a final ``.gz``."""
    return landed.select("path", archive_kind("path").alias("kind"), strip_gz("path").alias("stripped"))


LANDING_ZONE_SUMMARY_SQL = """
SELECT split_part(path, '/', 2) AS feed, split_part(path, '/', 3) AS folder,
       CAST(COUNT(*) AS BIGINT) AS files, CAST(SUM(size) AS BIGINT) AS bytes,
       CAST(COUNT(*) FILTER (WHERE size = 0) AS BIGINT) AS empty, MAX(modified_at) AS latest
FROM landed_files GROUP BY 1, 2
"""

STRING_NORMALIZE_SQL = """
SELECT path, lower(replace(replace(replace(
         CASE WHEN strpos(decode(content), chr(10)) > 0
              THEN split_part(decode(content), chr(10), 1) || chr(10) ELSE decode(content) END,
         ' ', ''), chr(13), ''), chr(10), '')) AS normalized
FROM landed_files WHERE size > 0 AND (path LIKE '%.csv' OR path LIKE '%.dat')
"""

PATH_CLASSIFY_SQL = """
SELECT path,
       CASE WHEN ends_with(path, 'tar.gz') THEN 'tar.gz'
            WHEN ends_with(path, 'tar') OR ends_with(path, 'TAR') THEN 'tar'
            WHEN ends_with(path, '.gz') THEN 'gz' ELSE 'other' END AS kind,
       CASE WHEN ends_with(path, '.gz') THEN path[1:length(path) - 3] ELSE path END AS stripped
FROM landed_files
"""


def landing_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`landing_zone_summary` over the landing-zone snapshot table ``landed_files``
    (every file, empty and hidden ones included; contents are never read)."""
    landed = read_named(spark, data_dir, "landed_files").select("path", "size", "modified_at")
    return landing_zone_summary(landed)


def landed_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`normalized_first_lines` of the ``.csv`` and ``.dat`` files of the ``landed_files`` table."""
    return normalized_first_lines(read_named(spark, data_dir, "landed_files").select("path", "size", "content"))


def landed_path_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`classify_paths` over every path of the ``landed_files`` table."""
    return classify_paths(read_named(spark, data_dir, "landed_files").select("path"))


# ---------------------------------------------------------------- delivery monitoring

def delivery_freshness(landed: DataFrame) -> DataFrame:
    """Per feed and dated delivery folder: files, bytes, newest file, how many hours after the
    delivery day began the newest file landed, and the gap in days since the feed's previous
    delivery.  Folders whose name is not a ``yyyy-MM-dd`` date are left out.

    The window runs over one row per delivery folder, never over files.
    """
    parts = F.split("path", "/")
    day = F.to_date(F.expr("try_to_timestamp(split(path, '/')[2], 'yyyy-MM-dd')"))
    per_folder = (
        landed.select(parts[1].alias("feed"), parts[2].alias("folder"), day.alias("delivery_date"), "size", "modified_at")
        .where(F.col("delivery_date").isNotNull())
        .groupBy("feed", "folder", "delivery_date")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"), F.max("modified_at").alias("latest"))
    )
    w = Window.partitionBy("feed").orderBy("delivery_date", "folder")
    prev = F.lag("delivery_date").over(w)
    lag_seconds = F.expr("timestampdiff(SECOND, CAST(delivery_date AS TIMESTAMP_NTZ), latest)")
    return per_folder.select(
        "feed",
        "folder",
        "delivery_date",
        "files",
        "bytes",
        "latest",
        F.floor(lag_seconds / 3600).cast("bigint").alias("arrival_lag_hours"),
        prev.alias("prev_delivery_date"),
        F.datediff("delivery_date", prev).alias("gap_days"),
    )


DELIVERY_FRESHNESS_REPORT_SQL = """
WITH f AS (
  SELECT split_part(path, '/', 2) AS feed, split_part(path, '/', 3) AS folder,
         try_strptime(split_part(path, '/', 3), '%Y-%m-%d')::DATE AS delivery_date, size, modified_at
  FROM landed_files),
g AS (
  SELECT feed, folder, delivery_date, CAST(COUNT(*) AS BIGINT) AS files, CAST(SUM(size) AS BIGINT) AS bytes,
         MAX(modified_at) AS latest
  FROM f WHERE delivery_date IS NOT NULL GROUP BY feed, folder, delivery_date)
SELECT feed, folder, delivery_date, files, bytes, latest,
       CAST(floor(epoch(latest - CAST(delivery_date AS TIMESTAMP)) / 3600) AS BIGINT) AS arrival_lag_hours,
       LAG(delivery_date) OVER (PARTITION BY feed ORDER BY delivery_date, folder) AS prev_delivery_date,
       CAST(delivery_date - LAG(delivery_date) OVER (PARTITION BY feed ORDER BY delivery_date, folder) AS INTEGER) AS gap_days
FROM g
"""


def delivery_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`delivery_freshness` over the landing-zone snapshot table ``landed_files``."""
    return delivery_freshness(read_named(spark, data_dir, "landed_files").select("path", "size", "modified_at"))


def _sorted_names(header: str, delimiter_regex):
    return F.array_sort(F.split(normalize_header(header), delimiter_regex))


def header_drift(audit: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract, delivery folder and header status, the number of files, from a header
    audit ``(contract_id, path, expected_header, actual_header, matches)``.

    Status: ``exact`` (the line equals the contract header), ``case_or_space`` (equal after
    normalization only), ``reordered`` (the same column names in another order) or
    ``other`` (wrong names, a byte-order mark or tab, or no header at all).
    """
    delims = contracts.select("contract_id", "delimiter")
    quoted = F.concat(F.lit("\\Q"), F.col("delimiter"), F.lit("\\E"))
    status = (
        F.when(F.col("actual_header") == F.col("expected_header"), F.lit("exact"))
        .when(F.col("matches"), F.lit("case_or_space"))
        .when(_sorted_names("actual_header", quoted) == _sorted_names("expected_header", quoted), F.lit("reordered"))
        .otherwise(F.lit("other"))
    )
    parts = F.split("path", "/")
    return (
        audit.join(delims, "contract_id")
        .groupBy("contract_id", parts[1].alias("feed"), parts[2].alias("folder"), status.alias("status"))
        .agg(F.count(F.lit(1)).alias("files"))
    )
