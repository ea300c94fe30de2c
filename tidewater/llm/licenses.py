"""License scans with a positional index of rare words.

Every template (a notice as it is usually written) is indexed by word and position,
and every word gets a weight by how few templates have it (IDF).  In a text, only
its rarest licence words are looked up.  Each of them proposes where a template would
begin; positions that several rare words agree on are then compared word by word.  A
template counts as present if enough of its weight is in place and its key phrase
stands inside that stretch.  Words that were put in or left out move the rest of a notice, so
proposals a few words apart count together.

Apart from templates, fixed phrases are reported wherever their words stand side by side, and so
are the licences named by SPDX tags.  :func:`read_templates` adds whole licence texts from files.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .textarrays import ALNUM, SpanHasher, Texts, Words, find_words, lower_ascii, text_blocks

#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Template(NamedTuple):
    """A licence notice, and the phrase without which it is another licence."""

    label: str
    key: str
    text: str


#: Usual notices of common licences, and the opening or core sentence of their texts.
TEMPLATES = (
    Template("apache-2.0", "apache license version 2 0", "Licensed under the Apache License, Version 2.0."),
    Template(
        "apache-2.0",
        "apache license version 2 0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    Template("mit", "mit license", "Released under the MIT License."),
    Template("mit", "mit license", "Licensed under the MIT License."),
    Template("mit", "mit license", "This project is licensed under the terms of the MIT license."),
    Template(
        "mit",
        "permission is hereby granted free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    Template("gpl-3.0", "general public license version 3", "This work is licensed under the GNU General Public License, version 3."),
    Template(
        "gpl",
        "gnu general public license",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl",
        "gnu lesser general public license",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    Template(
        "agpl",
        "gnu affero general public license",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    Template("unlicense", "released into the public domain", "This is free and unencumbered software released into the public domain."),
    Template("mpl-2.0", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("cc-by-4.0", "cc by 4 0", "Licensed under CC BY 4.0."),
    Template("cc-by-sa-4.0", "cc by sa 4 0", "Licensed under CC BY-SA 4.0."),
    Template("cc-by-nc-4.0", "cc by nc 4 0", "Licensed under CC BY-NC 4.0."),
    Template("cc-by-nd-4.0", "cc by nd 4 0", "Licensed under CC BY-ND 4.0."),
    Template(
        "cc-by-4.0",
        "creative commons attribution 4 0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template("cc0-1.0", "cc0 1 0", "To the extent possible under law, the author has waived all rights under CC0 1.0 Universal."),
)

#: Rare words of a text that are looked up: those with at least this share of the highest weight.
RARE_SHARE = 0.5

#: Share of a template's weight that must be in place.
LEAST_MATCH = 0.8

#: Words that may be put in or left out at one place of a notice, and the number of pieces into which that may cut its rare words.
MAX_SHIFT, MAX_PIECES = 3, 8

#: A tag that names licences by their SPDX identifiers in the rest of its line.
_TAG = re.compile(rb"SPDX-License-Identifier:", re.IGNORECASE)
_REST_OF_LINE = re.compile(rb"[^\r\n]*")
_IDENTIFIER = re.compile(rb"[A-Za-z0-9][A-Za-z0-9.+-]*")
_OPERATORS = {b"AND", b"OR", b"WITH"}


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _hashes(texts: list[list[str]]) -> list[np.ndarray]:
    """Word hashes of short texts that are already cut into words."""
    data = [" ".join(words).encode() for words in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    found = find_words(Texts(np.frombuffer(b"".join(data), np.uint8), offsets), ALNUM, SpanHasher())
    return np.split(found.hash, np.searchsorted(found.text, np.arange(1, len(texts))))


class LicenseIndex:
    """Postings (template, position) of the rare words of all templates."""

    def __init__(self, templates: tuple[Template, ...], phrases: Mapping[str, str]) -> None:
        self.labels = [t.label for t in templates]
        self.words = _hashes([words_of(t.text) for t in templates])
        self.keys = _hashes([words_of(t.key) for t in templates])
        every, counts = np.unique(np.concatenate([np.unique(w) for w in self.words]), return_counts=True)
        self.weights = {int(w): 1.0 + math.log(len(templates) / n) for w, n in zip(every, counts)}
        self.worth = [np.array([self.weights[w] for w in words.tolist()]) for words in self.words]
        highest = max(self.weights.values())
        postings = sorted(
            (word, template, position)
            for template, words in enumerate(self.words)
            for position, word in enumerate(words.tolist())
            if self.weights[word] >= RARE_SHARE * highest
        )
        words = np.array([p[0] for p in postings], np.uint64)
        self.template, self.position = (np.array([p[k] for p in postings], np.int64) for k in (1, 2))
        self.rare, first = np.unique(words, return_index=True)
        self.bounds = np.append(first, len(words))
        # A template with LEAST_MATCH of its weight in place has at least so many of its rare words there.
        rare_worth = [worth[worth >= RARE_SHARE * highest].sum() - (1 - LEAST_MATCH) * worth.sum() for worth in self.worth]
        self.agreeing = np.maximum(np.ceil(np.array(rare_worth) / highest - 1e-9), 1).astype(np.int64)
        self.phrase_labels = list(phrases.values())
        self.phrases = _hashes([words_of(p) for p in phrases])

    def places(self, words: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        """Text, template and the word indexes at which that template may begin, wherever enough rare words agree."""
        at = np.minimum(np.searchsorted(self.rare, words.hash), len(self.rare) - 1)
        hits = np.flatnonzero(self.rare[at] == words.hash)
        counts = (self.bounds[1:] - self.bounds[:-1])[at[hits]]
        posting = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - self.bounds[at[hits]], counts)
        hits = np.repeat(hits, counts)
        longest = max(map(len, self.words))
        span = len(words.hash) + longest
        begin = hits - self.position[posting] + longest
        keys, votes = np.unique((words.text[hits] * len(self.words) + self.template[posting]) * span + begin, return_counts=True)
        # In a long notice, a place that few words propose is chance.
        agreeing = self.agreeing[keys // span % len(self.words)]
        keys, votes, agreeing = (part[votes * MAX_PIECES >= agreeing] for part in (keys, votes, agreeing))
        if not len(keys):
            return
        which = keys // span
        first = np.flatnonzero(np.concatenate([[True], (which[1:] != which[:-1]) | (np.diff(keys) > MAX_SHIFT)]))
        together = np.add.reduceat(votes, first) >= agreeing[first]
        for low, high in zip(first[together], np.append(first[1:], len(keys))[together]):
            text, template = divmod(int(which[low]), len(self.words))
            yield text, template, keys[low:high] % span - longest

    def match(self, words: np.ndarray, template: int, begins: np.ndarray) -> float:
        """Share of a template's weight in place if its parts began at the words ``begins`` of a text; 0 if that is too little."""
        expected, worth = self.words[template], self.worth[template]
        same = np.zeros(len(expected), bool)
        for begin in begins.tolist():
            low, high = max(begin, 0), min(begin + len(expected), len(words))
            same[low - begin : high - begin] |= words[low:high] == expected[low - begin : high - begin]
        share = float(worth[same].sum() / worth.sum())
        stretch = words[max(int(begins[0]), 0) : int(begins[-1]) + len(expected)]
        return share if share >= LEAST_MATCH and _holds(stretch, self.keys[template]) else 0.0


def _tags(texts: Texts) -> Iterator[tuple[int, str]]:
    """Text and label of every licence that an SPDX tag names; the exception after ``WITH`` is one of its own."""
    data = texts.data.tobytes()
    for tag in _TAG.finditer(data):
        text = int(np.searchsorted(texts.offsets, tag.start(), "right")) - 1
        end = int(texts.offsets[text + 1])
        # The next text follows without a gap.
        named = _REST_OF_LINE.match(data, tag.end(), end)[0] if tag.end() <= end else b""
        for name in _IDENTIFIER.findall(named):
            if name.upper() not in _OPERATORS:
                yield text, name.decode().lower()


def read_templates(spark: SparkSession, folder: str) -> tuple[Template, ...]:
    """One template for each licence text in a folder, labelled by its file's name in lower case without ``.txt``.

    Its key phrase is the first line of two words or more that is no copyright notice: the title, as a rule.  The texts are read to the
    driver, as the index goes to every task; all licences in common use together have a few MB.
    """
    files = spark.read.text(folder, wholetext=True).select(F.regexp_replace(F.lower("_metadata.file_name"), r"\.txt$", "").alias("label"), "value")
    found = []
    for label, text in sorted(map(tuple, files.collect())):
        lines = [words_of(line) for line in text.split("\n")]
        titles = [line for line in lines if len(line) > 1 and line[0] != "copyright" and line != words_of("all rights reserved")]
        if titles:
            found.append(Template(label, " ".join(titles[0]), text))
    return tuple(found)


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else []
    return any(np.array_equal(words[s : s + len(phrase)], phrase) for s in starts)


def _phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """First word of every place where the phrase's words stand side by side in one text."""
    at = np.flatnonzero(words.hash[: max(len(words.hash) - len(phrase) + 1, 0)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words.hash[at + k] == phrase[k]]
    return at[words.text[at] == words.text[at + len(phrase) - 1]]


def _scan_block(texts: Texts, index: LicenseIndex, hasher: SpanHasher) -> list[dict]:
    """What each text of a block names."""
    words = find_words(Texts(lower_ascii(texts.data), texts.offsets), ALNUM, hasher)
    bounds = np.searchsorted(words.text, np.arange(len(texts.offsets)))
    block = [
        {"n_words": int(b - a), "n_base": 0, "first_word": None, "last_word": None, "base_labels": set(), "labels": set(), "score": 0.0}
        for a, b in zip(bounds[:-1], bounds[1:])
    ]
    for phrase, label in zip(index.phrases, index.phrase_labels):
        places = _phrase_places(words, phrase)
        for text, place in zip(words.text[places].tolist(), places.tolist()):
            row, place = block[text], place - int(bounds[text])
            row["n_base"] += 1
            row["first_word"] = place if row["first_word"] is None else min(place, row["first_word"])
            row["last_word"] = place if row["last_word"] is None else max(place, row["last_word"])
            row["base_labels"].add(label)
            row["score"] = 1.0
    for text, template, begins in index.places(words):
        a, b = int(bounds[text]), int(bounds[text + 1])
        if share := index.match(words.hash[a:b], template, begins - a):
            block[text]["labels"].add(index.labels[template])
            block[text]["score"] = max(block[text]["score"], share)
    for text, label in _tags(texts):
        block[text]["labels"].add(label)
        block[text]["score"] = 1.0
    return [r | {"base_labels": sorted(r["base_labels"]), "labels": sorted(r["labels"] | r["base_labels"])} for r in block]


_FOUND = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: array<string>, "
    "labels: array<string>, score: double>"
)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    out: str = "license",
    templates: tuple[Template, ...] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Add a struct of the licences that each whole text names.

    ``n_base``: places of all phrases; ``first_word`` and ``last_word``: where the first and last of
    them begin (from 0, else NULL); ``base_labels``: labels of phrases; ``labels``: these, the
    labels of templates and the licences of SPDX tags; ``score``: the best share of a template in place, 1 where a phrase or tag stands,
    else 0.  A NULL text has no words.
    """
    plain = [tuple(t) for t in templates]
    phrases = dict(phrases)

    @F.arrow_udf(_FOUND)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, hasher = LicenseIndex(tuple(Template(*t) for t in plain), phrases), SpanHasher()
        for column in columns:
            yield pa.array([row for texts in text_blocks(column) for row in _scan_block(texts, index, hasher)], _TYPE)

    return docs.withColumn(out, scan.asNondeterministic()(F.col(text).cast("string")))


_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document of the ``documents`` table."""
    found = scan_licenses(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    return found.select(
        "doc_id", "license.n_words", "license.n_base", "license.first_word", "license.last_word",
        F.array_join("license.base_labels", ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"),
        "license.score",
    )
