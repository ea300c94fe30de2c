"""What the ready-made corpus queries return, on tables made up for the test, against plain readings of their definitions."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from corpus_samples import ODD_TEXTS, SCHEMA, sentence
from test_texts import SAMPLES, alnum_words, plain_groups, plain_hits, plain_statistics
from tokenizers import Tokenizer

from tidewater.llm import bpe, chat, contamination, language, licenses, near_duplicates, quality, token_files, toxicity, warc

ITEMS = [(10, sentence(7, 14)), (9, "short item"), (2, None)]
LICENSES = ["CC BY general public license, All rights reserved cc by", "general public licence"]
TEXTS = [*ODD_TEXTS, *LICENSES, sentence(7, 40), sentence(7, 40) + " end", "a short item", *[sentence(i, 50) for i in range(20, 60)]]


def held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    words = {lang: text.split() for lang, text in SAMPLES.items()}
    known = [(" ".join(np.random.default_rng(i).choice(words[lang], 30)), lang) for i in range(40) for lang in words]
    texts = [*[(t, None) for t in TEXTS], *known]
    spark.createDataFrame([(i, t, lang, "web", 1) for i, (t, lang) in enumerate(texts)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(len(TEXTS))], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(1, "u", "é" * 500), (2, "u", "é" * 500), (3, "v", "é" * 500), (4, "v", "x"), (5, "v", "x"), (6, None, None), (7, "w", "y" * 1000)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    turns = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b")]
    spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").write.parquet(f"{folder}/conversations.parquet")
    return folder, [t for t, _ in texts], {i: lang for i, (_, lang) in enumerate(texts)}, pages


def by_id(df):
    return [r for r in sorted(df.collect(), key=lambda r: r[0])]


def test_toxicity_and_languages(spark, tables):
    folder, texts, langs, _ = tables
    for rows, parts, part in ((by_id(toxicity.document_toxicity(spark, folder)), 3, 1), (by_id(language.document_languages(spark, folder)), 4, 2)):
        assert [(r.doc_id, r.held_out) for r in rows] == [(i, held_out(i, parts, part)) for i in range(len(texts))]
        assert all(0 <= r.score <= 1 for r in rows)
        if part == 1:
            assert all(r.predicted == (r.score >= 0.7) for r in rows)
        else:
            assert all(r.lang_pred == langs[r.doc_id] for r in rows if langs[r.doc_id])
            assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or "")) for r in rows)


def test_quality(spark, tables):
    folder, texts, *_ = tables
    rows = by_id(quality.document_quality(spark, folder))
    assert [tuple(r)[1:6] for r in rows] == [plain_statistics(t) for t in texts]
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.kept and r.base_failed) for r in rows)


def test_groups_and_benchmark_hits(spark, tables):
    folder, texts, *_ = tables
    rows = near_duplicates.document_groups(spark, folder).collect()
    assert {r["doc_id"]: (r["group_id"], r["n_links"]) for r in rows} == plain_groups(list(enumerate(texts)))
    for row, text in zip(by_id(contamination.document_contamination(spark, folder)), texts, strict=True):
        n_words, n_hit, items = plain_hits(text, ITEMS)
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert tuple(row)[1:] == (n_words, n_hit, len(items), digest, n_hit > 0)


def test_tokens(spark, tables):
    folder, texts, *_ = tables
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(i, len(x), sha(",".join(map(str, x))), sha(library.decode(x, skip_special_tokens=False))) for i, x in enumerate(ids)]
    assert [tuple(r)[:4] for r in by_id(bpe.document_tokens(spark, folder))] == expected
    start = 0
    for row, x in zip(by_id(token_files.document_token_files(spark, folder)), ids, strict=True):
        assert tuple(row)[1:] == (start, len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes()))
        start += len(x) + 1


def test_page_archives(spark, tables):
    folder, _, _, pages = tables
    expected = []
    for page, _, html in pages:
        body = (html or "").encode()
        last = max(p for p, _, h in pages if h == html)
        again = len(body) >= 1000 and page != last
        expected.append((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", last if again else None))
    assert [tuple(r)[:5] for r in by_id(warc.page_archives(spark, folder))] == expected


def test_licenses_and_chats(spark, tables):
    folder, texts, *_ = tables
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row, text in zip(by_id(licenses.document_licenses(spark, folder)), texts, strict=True):
        words = alnum_words(text)
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places] or [None]
        labels = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(words), len(places), min(starts), max(starts), ",".join(labels))
        assert set(labels) <= set(re.split(",", row.labels)) | {""} and 0 <= row.score <= 1
    (only,) = chat.conversation_chats(spark, folder).collect()
    assert (only.conv_id, only.chat.count("<|im_start|>")) == (2, 2)
