"""Licence texts found with a generalised suffix automaton over template words.

The automaton holds every run of words of every template.  Walking a text
through it gives the matching statistics: how long a run of template words
ends at each position.  Long runs are then chained in template order into the
spans of the text that a template covers.
"""

from __future__ import annotations

import pkgutil
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.corpus import in_slices, read_corpus_table

# Phrases that name a licence wherever their words stand side by side.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

# Opening grants of common licences, by label, for copies that stop early.
OPENINGS = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later "
        "version",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
]

# Usual notices that stand in for a licence text.
NOTICES = [
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "Licensed under the Mozilla Public License"),
    ("epl", "made available under the terms of the Eclipse Public License v1.0"),
    ("epl", "made available under the terms of the Eclipse Public License 2.0"),
    ("epl", "Licensed under the Eclipse Public License"),
    ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("bsd", "Licensed under the BSD license"),
    ("isc", "Licensed under the ISC license"),
]
IDENTIFIERS = {
    "mit": ["MIT"],
    "apache": ["Apache-2.0"],
    "gpl": ["GPL-2.0", "GPL-3.0"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0"],
    "agpl": ["AGPL-3.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "isc": ["ISC"],
    "mpl": ["MPL-2.0"],
    "epl": ["EPL-1.0", "EPL-2.0"],
    "unlicense": ["Unlicense"],
    "zlib": ["Zlib"],
    "cc0": ["CC0-1.0"],
}
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Whole texts, in files beside this module.  Paragraphs that several hold count for the first.
TEXTS = [
    ("mit", "mit"),
    ("isc", "isc"),
    ("bsd", "bsd"),
    ("apache", "apache"),
    ("gpl", "gpl-3"),
    ("gpl", "gpl-2"),
    ("lgpl", "lgpl-3"),
    ("lgpl", "lgpl-2"),
    ("mpl", "mpl"),
    ("unlicense", "unlicense"),
    ("zlib", "zlib"),
    ("cc0", "cc0"),
    ("cc-by-sa", "cc-by-sa"),
]
# Shorter paragraphs are headings and the like, which other texts hold too.
PARAGRAPH_WORDS = 10

# Words are ASCII digits and letters and everything beyond ASCII.
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

RESULT = (
    "n_words bigint, phrases array<struct<label: string, start: bigint>>, "
    "spans array<struct<label: string, start: bigint, end: bigint, covered: double>>"
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text with A to Z lower-cased."""
    return WORDS.findall((text or b"").lower())


def common_templates() -> list[tuple[str, str]]:
    """``(label, text)`` of openings, notices and every paragraph of the whole texts."""
    notices = [(label, f"SPDX-License-Identifier: {name}") for label, names in IDENTIFIERS.items() for name in names]
    for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
        for code, name in CREATIVE_COMMONS.items():
            kind = "International" if version == "4.0" else "Unported"
            notices.append((f"cc-{code}", f"licensed under CC {code} {version}"))
            notices.append((f"cc-{code}", f"licensed under a Creative Commons {name} {version} {kind} License"))
    paragraphs = []
    for label, name in TEXTS:
        text = pkgutil.get_data(__package__, f"licences/{name}.txt").decode()
        # The numbered conditions of a list are paragraphs too.
        parts = re.split(r"\n\s*\n|\n(?=\s*\d+\. )", text)
        paragraphs += [(label, part) for part in parts if len(words_of(part.encode())) >= PARAGRAPH_WORDS]
    return [*OPENINGS, *NOTICES, *notices, *paragraphs]


class SuffixAutomaton:
    """All runs of words of several texts; a state is a set of runs that end at the same places."""

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        # Where the runs of a state first end: text number and word position.
        self.ends: list[tuple[int, int]] = [(-1, -1)]
        for number, words in enumerate(texts):
            last = 0
            for at, word in enumerate(words):
                last = self._append(last, word, (number, at + 1))

    def _state(self, length: int, link: int, following: dict[bytes, int], end: tuple[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(end)
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state for the parent's longest run followed by ``word``, split off if need be."""
        old = self.next[parent][word]
        if self.length[old] == self.length[parent] + 1:
            return old
        new = self._state(self.length[parent] + 1, self.link[old], dict(self.next[old]), self.ends[old])
        self.link[old] = new
        while parent >= 0 and self.next[parent].get(word) == old:
            self.next[parent][word] = new
            parent = self.link[parent]
        return new

    def _append(self, last: int, word: bytes, end: tuple[int, int]) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {}, end)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def state_of(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(position, state, length)`` of the longest known run ending there, where there is one."""
        state = length = 0
        following, link, known = self.next, self.link, self.next[0]
        for at, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in following[state]:
                state = link[state]
                length = self.length[state]
            state = following[state][word]
            length += 1
            yield at, state, length


class LicenceScanner:
    """Finds phrases and template spans in the words of one text."""

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]], min_run: int, min_cover: float):
        named = [(words_of(text.encode()), label) for text, label in phrases]
        self.bodies = [(words_of(text.encode()), label) for label, text in templates]
        self.automaton = SuffixAutomaton([w for w, _ in self.bodies + named])
        self.min_run, self.min_cover = min_run, min_cover
        # The phrases that end wherever a state's runs end, found along the suffix links.
        own = defaultdict(list)
        for words, label in named:
            own[self.automaton.state_of(words)].append((len(words), label))
        self.phrases: dict[int, list[tuple[int, str]]] = {}
        for state in range(len(self.automaton.next)):
            found, at = [], state
            while at > 0:
                found += own.get(at, [])
                at = self.automaton.link[at]
            if found:
                self.phrases[state] = found

    def scan(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        """Phrase places and covered template spans, both by word position."""
        places, runs = [], []
        before = (-2, 0)
        for at, state, length in self.automaton.statistics(words):
            for size, label in self.phrases.get(state, ()):
                if length >= size:
                    places.append({"label": label, "start": at - size + 1})
            template, end = self.automaton.ends[state]
            if length >= self.min_run and template < len(self.bodies):
                # A run that grows by one word replaces itself.
                if before == (at - 1, length - 1) and runs and runs[-1][1] == at:
                    runs.pop()
                runs.append((at - length + 1, at + 1, template, end - length))
            before = (at, length)
        return places, self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int, int]]) -> list[dict]:
        """Spans of runs of one template that follow each other in text and template, long enough to count."""
        chains: dict[int, list[int]] = {}
        spans = []

        def close(template: int) -> None:
            start, end, _, covered = chains.pop(template)
            body, label = self.bodies[template]
            if covered >= self.min_cover * len(body):
                spans.append({"label": label, "start": start, "end": end, "covered": min(1.0, covered / len(body))})

        for start, end, template, place in runs:
            size = end - start
            if template in chains:
                first, last, expected, covered = chains[template]
                gap = start - last
                if place + size > expected and gap <= len(self.bodies[template][0]) // 2:
                    fresh = min(size, end - last, place + size - expected)
                    chains[template] = [first, end, place + size, covered + max(0, fresh)]
                    continue
                close(template)
            chains[template] = [start, end, place + size, size]
        for template in list(chains):
            close(template)
        return sorted(spans, key=lambda s: (s["start"], s["end"], s["label"]))


@lru_cache(maxsize=2)
def _scanner(phrases: tuple, templates: tuple, min_run: int, min_cover: float) -> LicenceScanner:
    """One scanner for all tasks of a worker."""
    return LicenceScanner(list(phrases), list(templates), min_run, min_cover)


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: list[tuple[str, str]] = PHRASES,
    templates: list[tuple[str, str]] | None = None,
    min_run: int = 4,
    min_cover: float = 0.6,
) -> DataFrame:
    """``(id_col, n_words, phrases, spans)`` for every row of ``docs``, whole texts.

    ``phrases`` lists each place of a phrase; ``spans`` each stretch of the text
    in which runs of at least ``min_run`` words cover ``min_cover`` of a
    template; without ``templates`` these are the common licences.  Positions count words from 0.  A null text is an empty one;
    repeated and null ids keep their rows.
    """

    named, bodies = tuple(phrases), tuple(common_templates() if templates is None else templates)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(named, bodies, min_run, min_cover)
        for batch in in_slices(batches):
            counts, places, spans = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                found = scanner.scan(words)
                counts.append(len(words))
                places.append(found[0])
                spans.append(found[1])
            place = pa.struct([("label", pa.string()), ("start", pa.int64())])
            span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))],
                names=[id_col, "n_words", "phrases", "spans"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(tasks, f"`{id_col}` {kind}, {RESULT}")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and score of every document.

    The score is 1 where a phrase names a licence, else the best coverage of a
    template.
    """
    found = scan_licences(read_corpus_table(spark, folder, "documents"))
    starts = F.col("phrases.start")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        "spans",
    )
