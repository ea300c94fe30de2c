"""Licences in changed, tagged and whole texts, all of them made up for the tests but for the usual notices."""

import random

import pytest
from corpus_samples import sentence

from tidewater.llm import licenses

MIT = licenses.TEMPLATES[5].text


def labels(frame):
    return [set(r["license"]["labels"]) for r in frame.orderBy("doc_id").collect()]


def test_notices_with_added_and_missing_words(make_docs):
    words = MIT.split()
    more = " ".join(words[:12] + ["very", "kindly"] + words[12:])
    less = " ".join(words[:12] + words[14:])
    torn = " ".join(words[:12] + [sentence(3, 30)] + words[12:])
    texts = [more, sentence(1) + " " + less, "Released under the permissive MIT License.", torn, " ".join(reversed(words))]
    assert labels(licenses.scan_licenses(make_docs(texts))) == [{"mit"}, {"mit"}, {"mit"}, set(), set()]


def test_related_licenses_are_told_apart(make_docs):
    notice = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = [notice.format("Affero "), notice.format("Lesser "), notice.format(""), "This is free and unencumbered software released into the public domain."]
    # The phrase "general public license" itself is labelled gpl.
    assert labels(licenses.scan_licenses(make_docs(texts))) == [{"agpl", "gpl"}, {"lgpl", "gpl"}, {"gpl"}, {"unlicense"}]


def test_tags_end_with_their_line_and_text(make_docs):
    texts = [
        "// SPDX-License-Identifier: MIT\nApache-2.0", "# spdx-license-identifier:(GPL-2.0-or-later WITH Classpath-exception-2.0) OR BSD-3-Clause",
        "SPDX-License-Identifier:", "MIT", "SPDX-License-Identifier", ": ISC", "é SPDX-License-Identifier: 0BSD",
    ]
    found = labels(licenses.scan_licenses(make_docs(texts).coalesce(1)))
    assert found == [{"mit"}, {"gpl-2.0-or-later", "classpath-exception-2.0", "bsd-3-clause"}, set(), set(), set(), set(), {"0bsd"}]


def test_whole_texts_from_files(spark, make_docs, workdir):
    bodies = {"Alpha-1.0": sentence(11, 900), "Beta-1.0": sentence(12, 700)}
    for name, body in bodies.items():
        with open(f"{workdir}/{name}.txt", "w") as out:
            out.write(f"Copyright (c) someone\n\n{name} Licence\n\n{body}\n")
    templates = licenses.read_templates(spark, workdir)
    assert [(t.label, t.key) for t in templates] == [("alpha-1.0", "alpha 1 0 licence"), ("beta-1.0", "beta 1 0 licence")]
    alpha = bodies["Alpha-1.0"].split()
    changed = "Alpha-1.0 Licence " + " ".join(alpha[:300] + ["new"] + alpha[300:600] + alpha[601:])
    texts = [changed, bodies["Alpha-1.0"], "Beta-1.0 Licence", sentence(13, 900)]
    assert labels(licenses.scan_licenses(make_docs(texts), templates=templates)) == [{"alpha-1.0"}, set(), set(), set()]


@pytest.mark.parametrize("seed", range(3))
def test_index_finds_what_a_search_at_every_word_finds(make_docs, seed):
    """Notices with some words replaced, held against a comparison of every template with every place."""
    draw = random.Random(seed)
    index = licenses.LicenseIndex(licenses.TEMPLATES, {})
    texts = []
    for _ in range(40):
        words = licenses.words_of(draw.choice(licenses.TEMPLATES).text)
        for _ in range(draw.randrange(1 + len(words) // 3)):
            words[draw.randrange(len(words))] = "other"
        texts.append(" ".join([sentence(seed, draw.randrange(9)), *words, sentence(seed + 1, draw.randrange(9))]))

    def plainly(text):
        words, found = licenses.words_of(text), set()
        for template, worth in zip(licenses.TEMPLATES, index.worth):
            expected = licenses.words_of(template.text)
            for begin in range(-len(expected), len(words)):
                same = [0 <= begin + k < len(words) and words[begin + k] == word for k, word in enumerate(expected)]
                stretch = " ".join(words[max(begin, 0) : max(begin + len(expected), 0)])
                if worth[same].sum() >= licenses.LEAST_MATCH * worth.sum() and f" {' '.join(licenses.words_of(template.key))} " in f" {stretch} ":
                    found.add(template.label)
        return found

    found = labels(licenses.scan_licenses(make_docs(texts), phrases={"no such phrase": "none"}))
    expected = [plainly(text) for text in texts]
    # A search at single places does not see notices whose parts have moved; all that it does see must be found.
    assert all(want <= got for want, got in zip(expected, found))
    assert sum(want == got for want, got in zip(expected, found)) >= 38
