"""Slot maps and the places of records.  All records are made up for the test."""

import random
import zlib

from tidewater.llm.sharding import SLOTS, document_shards, edit_map, map_versions, place_records, read_map, rebalance, write_shards


def loads(slots, sizes, shards):
    totals = [0] * shards
    for slot, shard in slots.items():
        totals[shard] += sizes.get(slot, 0)
    return totals


def test_edits_move_few_slots():
    rng = random.Random(2)
    sizes = {slot: int(rng.paretovariate(2) * 1000) for slot in range(SLOTS)}
    total = sum(sizes.values())
    first = edit_map(sizes, 16)
    assert max(loads(first, sizes, 16)) < 1.01 * total / 16 and len(first) == SLOTS
    assert edit_map(sizes, 16, first) == first

    grown = edit_map(sizes, 17, first)
    moved = [slot for slot in first if grown[slot] != first[slot]]
    assert max(loads(grown, sizes, 17)) < 1.02 * total / 17 and sum(sizes[s] for s in moved) < 1.1 * total / 17

    shrunk = edit_map(sizes, 15, first)
    assert max(loads(shrunk, sizes, 15)) < 1.02 * total / 15
    assert sum(first[s] != shrunk[s] for s in first if first[s] < 15) < SLOTS / 50


def test_one_huge_slot_and_no_records():
    sizes = {5: 10**9, 6: 10, 7: 10}
    homes = edit_map(sizes, 4, {slot: 0 for slot in range(SLOTS)})
    assert homes[6] != homes[5] != homes[7]
    assert len(set(edit_map({}, 4).values())) == 4


def test_versions_places_and_files(spark, workdir):
    rows = [(None if i == 3 else i, i % 100, "shard of another kind", i) for i in range(2000)] + [(7, 7, "twice", 0)] * 2
    records = spark.createDataFrame(rows, "id bigint, size bigint, shard string, place int")
    maps = f"{workdir}/maps"
    assert map_versions(spark, maps) == []
    assert [rebalance(records, "id", "size", n, maps) for n in (4, 4, 5)] == [1, 1, 2]
    assert map_versions(spark, maps) == [1, 2] and read_map(spark, maps, 1).agg({"shard": "max"}).first()[0] == 3

    placed = place_records(records, "id", read_map(spark, maps)).collect()
    assert sorted((r.record.id or -1, *r.record[1:]) for r in placed) == sorted((r[0] or -1, *r[1:]) for r in rows)
    for shard in range(5):
        places = sorted(r.place for r in placed if r.shard == shard)
        assert places == list(range(len(places)))

    write_shards(records, "id", read_map(spark, maps), f"{workdir}/out")
    written = spark.read.parquet(f"{workdir}/out").collect()
    assert sorted((r.id or -1, r.shard) for r in written) == sorted((r.record.id or -1, r.shard) for r in placed)


def test_documents(spark, workdir, make_docs):
    texts = [None, "", "same", "same", "é🙂", *["word " * n for n in range(1, 400)]]
    make_docs(texts).write.parquet(f"{workdir}/documents.parquet")
    rows = document_shards(spark, workdir).collect()
    plain = {i: (t or "").encode() for i, t in enumerate(texts)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in plain.items()}
    totals = [sum(r.size for r in rows if r.shard == s) for s in range(16)]
    assert max(totals) < 1.02 * sum(totals) / 16 and min(totals) > 0.98 * sum(totals) / 16
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
