import gzip
import io
import os
import tarfile

import pytest

from tidewater.plans import landing

HEADER = "player_id,runs,season\n"


def _put(root, path, data, mtime=None):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as f:
        f.write(data if isinstance(data, bytes) else data.encode())
    if mtime is not None:
        os.utime(full, (mtime, mtime))


def _tar(members, compress):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if compress else "w") as t:
        d = tarfile.TarInfo("sub")
        d.type = tarfile.DIRTYPE
        t.addfile(d)
        for name, body in members:
            info = tarfile.TarInfo(name)
            info.size = len(body)
            t.addfile(info, io.BytesIO(body))
        link = tarfile.TarInfo("sub/link.csv")
        link.type = tarfile.SYMTYPE
        link.linkname = "../x"
        t.addfile(link)
    return buf.getvalue()


@pytest.fixture(scope="module")
def zone():
    import tempfile

    root = tempfile.mkdtemp(prefix="tidewater-zone-")
    day = 1_700_000_000
    _put(root, "inbound/scores/2024-01-01/data/scores_a.csv", HEADER + "1,10,2020\n2,,2021\n", day)
    _put(root, "inbound/scores/2024-01-01/data/late/scores_b.csv", "PLAYER_ID, Runs ,season\r\n3,\"20\",2020\r\n", day + 10)
    _put(root, "inbound/scores/2024-01-02/data/scores_c.csv", "4,5,2022\n 5 ,6,2022\n", day + 20)
    _put(root, "inbound/scores/2024-01-02/data/scores_z.csv", "﻿" + HEADER + "7,x,2021\n8,1\n", day + 20)
    _put(root, "inbound/scores/2024-01-02/data/scores_empty.csv", "", day + 99)
    _put(root, "inbound/scores/2024-01-02/other/scores_d.csv", HEADER + "9,9,2020\n", day + 30)
    _put(root, "inbound/scores/2024-01-02/data/scores_e.csv.gz", gzip.compress((HEADER + "6,7,2021\n").encode()), day)
    # A deliberately truncated gzip stream, made up for the test.
    truncated = gzip.compress((HEADER + "6,7,2021\n" * 500).encode())
    _put(root, "inbound/scores/2024-01-03/data/scores_f.csv.gz", truncated[: len(truncated) // 2], day)
    _put(root, "inbound/scores/2024-01-02/data/.scores_tmp.csv.tmp", HEADER + "0,0,0\n", day + 500)
    _put(root, "inbound/scores/2024-01-02/data/_SUCCESS_1", "", day)
    members = [("scores_m.csv", (HEADER + "1,5,2020\n").encode()), ("../scores_escape.csv", (HEADER + "2,3,2021\n").encode())]
    _put(root, "inbound/archives/2024-01-01/scores_t.tar.gz", _tar(members, True), day)
    _put(root, "inbound/archives/2024-01-01/scores_v.TAR", _tar(members[:1], False), day)
    _put(root, "inbound/archives/2024-01-01/scores_u.tgz", _tar(members, True), day)
    _put(root, "inbound/roster/2024-01-01/data/roster_a.csv",
         'player_id,player_name,country\r\n1,"Smith, J",\r\n2,"O""Neil\r\nJr",IN\r\n3, Lee ,"AU"\r\n', day)
    _put(root, "inbound/legacy/2024-01-01/data/legacy_a.dat", "player_id~|~runs~|~season\n1~|~2|3~|~2020\n4~|~~|~~2021\n", day)
    _put(root, "inbound/registry/2024-01-01/registry_a.xml",
         "<registry><Team><team_code>A</team_code><team_name>Ants &amp; Bees</team_name></Team>"
         "<Player><player_id>1</player_id><player_name> Al </player_name><team_code>A</team_code></Player>"
         "<Player><player_id>2</player_id><player_name>Bo</player_name></Player></registry>", day)
    _put(root, "inbound/registry/2024-01-02/registry_b.xml",
         "<registry><Team><team_code>B</team_code><team_name>Bees</team_name></Team></registry>", day)
    ZONE_DIGEST[root] = _digest(root)
    return root


ZONE_DIGEST = {}


def _digest(root):
    import hashlib

    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            full = os.path.join(folder, n)
            with open(full, "rb") as f:
                out[os.path.relpath(full, root)] = (hashlib.sha256(f.read()).hexdigest(), os.stat(full).st_mtime_ns)
    return out


@pytest.fixture(scope="module")
def contracts(spark):
    rows = [(1, "scores_*", "player_id,runs,season", ","), (2, "roster_*", "player_id,player_name,country", ","),
            (3, "legacy_*", "player_id~|~runs~|~season", "~|~")]
    schema = "contract_id int, glob_pattern string, header_string string, delimiter string"
    return spark.createDataFrame(rows, schema)


def test_inventory_skips_empty_hidden_and_fails_on_no_match(spark, zone):
    got = {r.path: r.size for r in landing.file_inventory(spark, zone, "scores_*").collect()}
    assert "inbound/scores/2024-01-02/data/scores_empty.csv" not in got
    assert not any(os.path.basename(p).startswith((".", "_")) for p in got)
    assert got["inbound/scores/2024-01-01/data/scores_a.csv"] == len(HEADER) + 18
    with pytest.raises(FileNotFoundError):
        landing.file_inventory(spark, zone, "nothing_*")


def test_inventory_plan_reads_no_content(spark, zone):
    plan = landing.file_inventory(spark, zone)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_latest_delivery_breaks_ties_by_path(spark, zone):
    got = landing.load_latest_delivery(spark, zone).collect()
    assert {r.path for r in got} == {"inbound/scores/2024-01-02/other/scores_d.csv"}
    assert [(r.player_id, r.runs, r.season) for r in got] == [("9", "9", "2020")]


def test_consolidate_reads_data_folders_recursively(spark, zone, workdir):
    got = landing.consolidate_deliveries(spark, zone, f"{workdir}/out").collect()
    rows = sorted((r.path.split("/")[-1], r.player_id, r.runs, r.season) for r in got)
    assert rows == [
        ("scores_a.csv", "1", "10", "2020"), ("scores_a.csv", "2", None, "2021"),
        ("scores_b.csv", "3", "20", "2020"), ("scores_c.csv", " 5 ", "6", "2022"),
        ("scores_z.csv", "7", "x", "2021"), ("scores_z.csv", "8", "1", None),
    ]


def test_gzip_expand_fails_on_truncated_stream(spark, zone, workdir):
    with pytest.raises(Exception):
        landing.expand_gzip(spark, zone, f"{workdir}/gz")
    assert os.listdir(workdir) == []


def test_gzip_expand_numbers_lines(spark, zone, workdir):
    got = landing.expand_gzip(spark, zone, f"{workdir}/gz", pattern="scores_e*.gz").orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [("scores_e.csv", 1, HEADER.strip()), ("scores_e.csv", 2, "6,7,2021")]
    copies = [os.path.join(d, n) for d, _, names in os.walk(f"{workdir}/gz") for n in names]
    assert [os.path.basename(c) for c in copies] == ["scores_e.csv"]
    assert open(copies[0]).read().splitlines() == [HEADER.strip(), "6,7,2021"]


def test_gzip_copies_of_one_name_stay_apart(spark, workdir):
    for day, body in (("d1", b"a\r\n\nb"), ("d2", b"c\n")):
        _put(workdir, f"in/{day}/scores_x.csv.gz", gzip.compress(body))
    got = landing.expand_gzip(spark, f"{workdir}/in", f"{workdir}/out").collect()
    assert sorted(tuple(r) for r in got) == [
        ("scores_x.csv", 1, "a"), ("scores_x.csv", 1, "c"), ("scores_x.csv", 2, ""), ("scores_x.csv", 3, "b"),
    ]
    assert open(f"{workdir}/out/d1/scores_x.csv", "rb").read() == b"a\r\n\nb"
    assert open(f"{workdir}/out/d2/scores_x.csv", "rb").read() == b"c\n"


def test_blank_lines_are_records(spark, workdir):
    _put(workdir, "in/scores_a.csv", b"\n1,2,2020\n\n3,4\r\n")
    _put(workdir, "in/scores_b.csv", b"h\n\n5,6,2021,9")
    # A broken gzip file, made up for the test: it is not chosen, so it must never be opened.
    _put(workdir, "in/scores_c.csv.gz", gzip.compress(b"x" * 1000)[:20])
    got = landing.read_conformed_csv(spark, f"{workdir}/in", "scores_*", "p,r,s").collect()
    assert sorted((tuple(r) for r in got), key=str) == [
        ("scores_a.csv", "1", "2", "2020"), ("scores_a.csv", "3", "4", None), ("scores_a.csv", None, None, None),
        ("scores_b.csv", "5", "6", "2021"), ("scores_b.csv", None, None, None),
    ]


def test_tar_members_are_data_only(spark, zone):
    got = sorted((r.archive.split("/")[-1], r.member, r.size, bytes(r.content)) for r in landing.expand_archives(spark, zone).collect())
    assert [(a, m) for a, m, _, _ in got] == [
        ("scores_t.tar.gz", "../scores_escape.csv"), ("scores_t.tar.gz", "scores_m.csv"), ("scores_v.TAR", "scores_m.csv"),
    ]
    assert all(len(c) == s for _, _, s, c in got)
    assert not os.path.exists(os.path.join(zone, "inbound", "scores_escape.csv"))
    summary = {r.archive.split("/")[-1]: (r.members, r.unsafe) for r in landing.archive_member_summary(spark, zone).collect()}
    assert summary == {"scores_t.tar.gz": (2, True), "scores_v.TAR": (1, False)}


def test_header_audit(spark, zone, contracts):
    got = {r.path.split("/")[-1]: (r.actual_header, r.matches) for r in landing.audit_headers(spark, zone, contracts).collect()}
    assert got["scores_a.csv"] == ("player_id,runs,season", True)
    assert got["scores_b.csv"] == ("PLAYER_ID, Runs ,season", True)
    assert got["scores_c.csv"] == ("4,5,2022", False)
    assert got["scores_z.csv"] == ("﻿player_id,runs,season", False)
    assert "scores_e.csv.gz" not in got and "scores_t.tar.gz" not in got


def test_header_audit_fails_when_a_contract_has_no_file(spark, zone):
    lonely = spark.createDataFrame([(9, "nothing_*", "a,b", ",")], "contract_id int, glob_pattern string, header_string string, delimiter string")
    with pytest.raises(FileNotFoundError):
        landing.audit_headers(spark, zone, lonely)


def test_conform_replaces_first_line(spark, zone, contracts, workdir):
    got = landing.conform_headers(spark, zone, contracts, f"{workdir}/rows", audit_target=f"{workdir}/audit").collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r.path.split("/")[-1], []).append((r.player_id, r.runs, r.season))
    assert by_file["scores_c.csv"] == [(" 5 ", "6", "2022")]
    assert sorted(by_file["scores_z.csv"]) == [("7", "x", "2021"), ("8", "1", None)]
    assert len(got) == 7
    assert spark.read.parquet(f"{workdir}/audit").count() == 7


def test_roster_keeps_quoted_commas_quotes_and_breaks(spark, zone):
    got = sorted(tuple(r)[1:] for r in landing.read_rosters(spark, zone).collect())
    assert got == [("1", "Smith, J", None), ("2", 'O"Neil\r\nJr', "IN"), ("3", " Lee ", "AU")]


def test_multichar_delimiter(spark, zone, contracts):
    got = sorted(tuple(r)[1:] for r in landing.read_contract_files(spark, zone, contracts, 3).collect())
    assert got == [("1", "2|3", "2020"), ("4", None, "~2021")]


def test_registry_tables(spark, zone, workdir):
    players = sorted(tuple(r) for r in landing.load_registry(spark, zone, f"{workdir}/t", f"{workdir}/p").collect())
    assert players == [(1, " Al ", "A"), (2, "Bo", None)]
    teams = sorted(tuple(r) for r in spark.read.parquet(f"{workdir}/t").collect())
    assert teams == [("A", "Ants & Bees"), ("B", "Bees")]


def test_malformed_xml_fails(spark, workdir):
    # Deliberately broken XML, made up for the test.
    _put(workdir, "inbound/registry/d/registry_x.xml", "<registry><Team><team_code>A</team_code></registry>")
    with pytest.raises(Exception):
        landing.read_registry_teams(spark, workdir).collect()


def test_all_formats_totals(spark, zone, workdir):
    got = {(r.player_id, r.season): (r.total, r.records) for r in
           landing.all_formats_totals(spark, zone, f"{workdir}/rej", f"{workdir}/skip").collect()}
    assert got[(1, 2020)] == (10 + 5 + 5, 3)
    assert got[(2, 2021)] == (0 + 3, 2)
    assert got[(6, 2021)] == (7, 1)
    assert (8, None) not in got
    skipped = [r.path for r in spark.read.parquet(f"{workdir}/skip").collect()]
    assert skipped == ["inbound/scores/2024-01-03/data/scores_f.csv.gz"]
    rejected = {(r.raw_player_id, r.raw_runs) for r in spark.read.parquet(f"{workdir}/rej").collect()}
    assert ("7", "x") in rejected and ("8", "1") in rejected


def test_table_based_reports(spark, sf001):
    from duck import assert_same

    assert_same(landing.landing_zone_report(spark, sf001), landing.LANDING_ZONE_SUMMARY_SQL, sf001)
    assert_same(landing.landed_first_lines(spark, sf001), landing.STRING_NORMALIZE_SQL, sf001)
    assert_same(landing.landed_path_kinds(spark, sf001), landing.PATH_CLASSIFY_SQL, sf001)


def test_header_drift_statuses(spark, zone, contracts):
    audit = landing.audit_headers(spark, zone, contracts)
    got = {(r.contract_id, r.folder, r.status): r.files for r in landing.header_drift(audit, contracts).collect()}
    assert got[(1, "2024-01-01", "exact")] == 1
    assert got[(1, "2024-01-01", "case_or_space")] == 1
    assert got[(1, "2024-01-02", "other")] == 2
    assert got[(1, "2024-01-02", "exact")] == 1
    assert got[(3, "2024-01-01", "exact")] == 1


def test_header_drift_sees_reordered_columns(spark, workdir, contracts):
    _put(workdir, "inbound/scores/d/data/scores_r.csv", "runs,Player_ID,season\n1,2,3\n")
    _put(workdir, "inbound/roster/d/data/roster_r.csv", "player_id,player_name,country\n")
    _put(workdir, "inbound/legacy/d/data/legacy_r.dat", "season~|~runs~|~player_id\n")
    audit = landing.audit_headers(spark, workdir, contracts)
    got = {(r.contract_id, r.status) for r in landing.header_drift(audit, contracts).collect()}
    assert got == {(1, "reordered"), (2, "exact"), (3, "reordered")}


def test_delivery_freshness(spark, sf001):
    from duck import assert_same

    assert_same(landing.delivery_freshness_report(spark, sf001), landing.DELIVERY_FRESHNESS_REPORT_SQL, sf001)


def test_zz_sources_unchanged(zone):
    assert _digest(zone) == ZONE_DIGEST[zone]


def test_gzip_copies_keep_line_order_for_many_files(spark, workdir):
    for i in range(6):
        body = "".join(f"{i},{j}\n" for j in range(3000 + i)).encode()
        _put(workdir, f"in/d{i}/scores_{i}.csv.gz", gzip.compress(body))
    landing.expand_gzip(spark, workdir, f"{workdir}/out")
    for i in range(6):
        assert open(f"{workdir}/out/in/d{i}/scores_{i}.csv").read() == "".join(f"{i},{j}\n" for j in range(3000 + i))
