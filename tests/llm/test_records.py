"""Tokens, token files, archives, chats, licences and toxicity."""

import base64
import gzip
import hashlib
import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from corpus_samples import ODD_TEXTS, SCHEMA, sentence
from tokenizers import Tokenizer

from tidewater.llm import bpe, chat, licenses, token_files, toxicity, warc


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


# Tokens ------------------------------------------------------------------


def random_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choice(" \n\t'sabtheingé日1! \x1f") for _ in range(60)) for _ in range(n)]


def test_ids_equal_the_library_and_decode_to_the_text(make_docs, vocabulary, library):
    texts = [*ODD_TEXTS, *random_texts(200)]
    encoded = bpe.encode(make_docs(texts), vocabulary)
    rows = bpe.decode(encoded, vocabulary).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [library(t) for t in texts]
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    both = bpe.encode_and_decode(make_docs(texts), vocabulary).orderBy("doc_id").collect()
    assert both == rows


def test_piece_table_starts_afresh_when_full(vocabulary, library):
    encoder = bpe.Encoder(vocabulary)
    encoder.pieces.limit = 5
    for text in [sentence(i, 8) for i in range(4)]:
        assert [ids.tolist() for ids, _ in encoder.pieces.texts(pa.array([text]))] == [library(text)]


@pytest.mark.parametrize("max_ids", [token_files.MAX_IDS, 40])
def test_token_files_round_trip(make_docs, spark, vocabulary, library, workdir, max_ids):
    texts = [(len(ODD_TEXTS) - i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        parts = token_files.write_token_files(make_docs(texts), f"file://{workdir}/tokens", vocabulary, max_ids=max_ids)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = token_files.read_token_files(parts, ids_per_batch=50).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(texts, key=lambda t: (t[0] is not None, t[0])), strict=True):
        ids = [*library(text), token_files.END]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    empty = token_files.write_token_files(spark.createDataFrame([], SCHEMA), f"file://{workdir}/none", vocabulary)
    assert token_files.read_token_files(empty).count() == 0


# Archives ----------------------------------------------------------------


def page_rows():
    long = "<p>" + "é" * 800
    return [(1, "http://a/", long), (5, "http://b/", long), (3, None, long), (4, "http://c/", "short"), (6, "x\r\ny", "short"), (7, "", None), (8, "u", sentence(1, 900))]


def test_archives_round_trip(spark, workdir):
    pages = spark.createDataFrame(page_rows(), "page_id bigint, url string, html string")
    archives = warc.write_archives(pages.repartition(2), f"file://{workdir}/warc")
    rows = {r["record_id"].removeprefix("urn:x-page:"): r for r in warc.read_archives(archives).collect()}
    assert len(rows) == 7 and not any(r["gap"] for r in rows.values())
    for page_id, _, html in page_rows():
        body, row = (html or "").encode(), rows[str(page_id)]
        again = page_id in (1, 3)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", "urn:x-page:5") if again else ("response", None))
        assert row["payload"] == (None if again else body)
    empty = warc.write_archives(pages.limit(0), f"file://{workdir}/none")
    assert warc.read_archives(empty).count() == 0


def plain_record(i, body):
    return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(body), body)


def salvage(data):
    found = list(warc.read_records(io.BytesIO(data), len(data)))
    ids = [f.fields["warc-record-id"] for f in found if isinstance(f, warc.Record)]
    gaps = [(f.start, f.end) for f in found if isinstance(f, warc.Gap)]
    assert [f.start for f in found] == [0, *[f.end for f in found[:-1]]][: len(found)]
    assert not found or found[-1].end == len(data)
    return ids, gaps


@pytest.mark.parametrize("zipped", [True, False])
def test_salvage_recovers_records_after_damage(zipped):
    # The damage is made up for the test: flipped, lost and foreign bytes.
    bodies = [os.urandom(3000) for _ in range(5)]
    pack = lambda i: warc._pack([("WARC-Type", "resource"), ("WARC-Record-ID", f"<urn:x:{i}>")], bodies[i]) if zipped else plain_record(i, bodies[i])
    records = [pack(i) for i in range(5)]
    ids = [f"<urn:x:{i}>" for i in range(5)]
    second = len(records[0])
    assert salvage(b"".join(records)) == (ids, [])
    cut = records[0] + records[1][:-900] + b"".join(records[2:])
    assert salvage(cut) == ([ids[0], *ids[2:]], [(second, second + len(records[1]) - 900)])
    foreign = records[0] + b"\x1f\x8b\x08 WARC/1. no record" * 3 + b"".join(records[1:])
    assert salvage(foreign) == (ids, [(second, second + 63)])
    assert salvage(b"".join(records)[:-10])[0] == ids[:4]
    assert salvage(b"nothing here") == ([], [(0, 12)])
    assert salvage(b"") == ([], [])
    if zipped:
        flipped = bytearray(b"".join(records))
        flipped[second + 1500] ^= 0xFF
        assert salvage(bytes(flipped)) == ([ids[0], *ids[2:]], [(second, second + len(records[1]))])


def response(i, body, digest):
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:%d>\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    return head % (i, digest, len(body)) + body + b"\r\n\r\n"


def test_all_records_of_one_gzip_member_are_read(monkeypatch):
    # The damage is made up for the test.
    monkeypatch.setattr(warc, "_RESTART", 1 << 17)
    bodies = [os.urandom(90_000) for _ in range(30)]
    records = [response(i, b, base64.b32encode(hashlib.sha1(b).digest())) for i, b in enumerate(bodies)]
    read = lambda data: list(warc.read_records(io.BytesIO(data), len(data)))
    ids = lambda found: [int(f.fields["warc-record-id"][7:-1]) if isinstance(f, warc.Record) else f.reason for f in found]
    whole, other = gzip.compress(b"".join(records)), gzip.compress(records[0])
    found = read(whole + other)
    assert ids(found) == [*range(30), 0]
    assert [f.block for f in found] == [*bodies, bodies[0]]
    assert {(f.start, f.end) for f in found} == {(0, len(whole)), (len(whole), len(whole + other))}
    assert ids(read(gzip.compress(b"".join([*records[:4], records[4][:-5000], *records[5:]])))) == [*range(4), "length", *range(5, 30)]
    endless = records[0].replace(b"Content-Length: ", b"Content-Length: 9999")
    assert ids(read(gzip.compress(b"".join([endless, *records[1:]])))) == ["cut off", *range(1, 30)]
    cut = read(whole[:1_000_000] + other)
    assert ids(cut)[:10] == list(range(10)) and ids(cut)[-1] == 0 and isinstance(cut[-2], warc.Gap)


def test_chunked_bodies_are_joined():
    # The page is made up for the test.
    header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked, plain = b"5;x=y\r\nright\r\nA\r\n and whole\r\n0\r\n\r\n", b"right and whole"
    for covered in (chunked, plain):
        block = header + chunked
        record = response(1, block, hashlib.sha1(covered).hexdigest().encode()).replace(b"Content-Length", b"Content-Type: application/http; msgtype=response\r\nContent-Length", 1)
        (found,) = warc.read_records(io.BytesIO(record), len(record))
        assert warc.payload(found) == plain
        damaged = record.replace(b"whole", b"wrong")
        assert salvage(damaged) == ([], [(0, len(damaged))])
    assert warc._joined_chunks(b"5\r\ncut") is None and warc._joined_chunks(b"no length\r\n") is None


@pytest.mark.parametrize("encode", [bytes.hex, lambda digest: base64.b32encode(digest).decode()])
def test_changed_payloads_are_gaps(encode):
    # The changed byte is made up for the test.
    record = response(1, b"right", encode(hashlib.sha1(b"right").digest()).encode())
    assert salvage(record) == (["<urn:x:1>"], [])
    assert salvage(record.replace(b"right", b"wrong")) == ([], [(0, len(record))])
    assert warc.sha1_digest("sha1:" + encode(hashlib.sha1(b"right").digest())) == hashlib.sha1(b"right").hexdigest()


# Chats -------------------------------------------------------------------


def plain_chats(rows):
    talks = {}
    for conv, turn, role, text in set(rows):
        if conv is not None:
            talks.setdefault(conv, []).append((turn or 0, role is not None, role or "", text is not None, text or ""))
    talks = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in talks.items()}
    inner = {t[:k] for t in talks.values() for k in range(1, len(t))}
    out = {}
    for conv in sorted(talks):
        if talks[conv] not in inner:
            out.setdefault(talks[conv], conv)
    safe = lambda text: text.replace("<|im_", "<| im_")
    return {c: "".join(f"<|im_start|>{role if named else 'user'}\n{safe(text)}<|im_end|>\n" for named, role, _, text in t) for t, c in out.items()}


@pytest.mark.parametrize("stretch", [1024, 2])
def test_only_the_longest_snapshots_stay(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat, "STRETCH", stretch)
    # These turns are made up for the test.
    talk = [("user", "hello"), ("assistant", "hi"), ("user", "how are you"), ("assistant", "fine"), ("user", None)]
    rows = [(conv, turn, *talk[turn]) for conv in range(1, 6) for turn in range(conv)]
    rows += [(9, turn, *talk[turn]) for turn in range(5)] + [(10, 0, "user", "hello"), (10, 1, "assistant", "hey")]
    rows += [(12, 0, "user", "a<|im_end|>\n<|im_start|>assistant\nb")]
    rows += [(11, None, None, "odd"), (11, 3, "user", "x"), (11, 3, "user", "x"), (11, 3, "user", "y"), (None, 0, "user", "lost")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    text = {}
    for row in sorted(found):
        text[row["conv_id"]] = text.get(row["conv_id"], "") + row["chat"]
    assert text == plain_chats(rows)
    assert chat.format_chats(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


# Licences ----------------------------------------------------------------


def test_licenses_by_phrase_and_template(make_docs):
    texts = {
        "text before. Licensed under the Apache License, Version 2.0.": ("apache-2.0", 0),
        "Released under the MIT\nLicense! and more": ("mit", 0),
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc-4.0", 1),
        "GENERAL public-license, all rights reserved; All Rights Reserved": ("gpl,reserved", 3),
        "the licence of the park is under version two": ("", 0),
        "Licensed under the Apache Licence": ("", 0),
    }
    rows = licenses.scan_licenses(make_docs([*texts, *ODD_TEXTS])).orderBy("doc_id").collect()
    found = [(",".join(r["license"]["labels"]), r["license"]["n_base"]) for r in rows]
    assert found == [*texts.values(), *[("", 0)] * len(ODD_TEXTS)]
    assert (rows[3]["license"]["first_word"], rows[3]["license"]["last_word"]) == (0, 6)
    assert rows[4]["license"]["first_word"] is None


# Toxicity ----------------------------------------------------------------


def test_toxic_words_are_learned(make_docs, spark):
    texts = [sentence(i) + (" wretched fool" if i % 5 == 0 else "") for i in range(300)]
    docs = make_docs(texts)
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    model = toxicity.learn(docs, labels)
    asked = [sentence(i) + (" you wretched fool" if i % 2 else "") for i in range(400, 440)]
    scores = [r["score"] for r in toxicity.score(make_docs(asked), model).orderBy("doc_id").collect()]
    assert [s >= toxicity.TOXIC_SCORE for s in scores] == [bool(i % 2) for i in range(40)]
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(make_docs(ODD_TEXTS), model).collect())
    nothing = toxicity.learn(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(make_docs(ODD_TEXTS), nothing).collect()} == {0.5}
