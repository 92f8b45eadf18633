"""Randomised comparisons with plain-Python statements of the rules, and plan shape checks."""

from __future__ import annotations

import os
import random
import re

import pytest

from tessera.functions.text import stream_words
from tessera.operators import text
from tessera.sources.graphs import edges_of, parse_link_lines

# Characters mixing delimiters, control characters, cased and case-ignorable letters.
ALPHABET = list("abcXYZ019'\" \t\r\n,;.?!-:@[](){}_*/|#$%&+<=>^`~\\") + ["\x01", "\x02", "\x0b", "Σ", "ς", "İ", "é", "ÿ", "ß", "🙂", "́", "日"]

# Stop words used in the comparisons, made up for the test.
STOPS = {"a", "the", "xyz", "b"}


def _random_texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " ", "\t\t"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 24))))
    return out


def _python_title_terms(t):
    if t is None:
        return []
    terms = []
    for tok in re.findall(r"[^ \t\r\n,;.?!\-:@\[\](){}_*/]+", t):
        term = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", tok).lower()
        if term and term not in STOPS:
            terms.append(term)
    return terms


def _python_cased_terms(t):
    if t is None:
        return []
    keep = []
    drop = {"the", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not"}
    for tok in re.findall(r"[^ \t\r\n,;.?!\-:@\[\](){}_*/]+", t):
        norm = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", tok).lower()
        if norm and norm not in drop:
            keep.append(tok)
    return keep


def _python_stream_words(t):
    """The split rule as stated: non-empty pieces, a leading empty piece when some piece is non-empty."""
    if t is None:
        return None
    if t == "":
        return [""]
    pieces = re.split(r"[\t\n\x0b\f\r 0-9!\"#$%&'()*+,./:;<=>?@\[\\\]^_`{}~]+", t)
    some = any(p for p in pieces)
    return [p for i, p in enumerate(pieces) if p or (i == 0 and some)]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, text string")


def test_title_terms_match_python(spark):
    texts = _random_texts(2000, 11)
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    got = sorted((r.line_id, r.term) for r in text.normalized_terms(_frame(spark, texts), stops, keep=("line_id",)).collect())
    want = sorted((i, term) for i, t in enumerate(texts) for term in _python_title_terms(t))
    assert got == want


def test_cased_terms_match_python(spark):
    texts = _random_texts(2000, 12)
    got = sorted((r.line_id, r.term) for r in text.cased_terms(_frame(spark, texts), keep=("line_id",)).collect())
    want = sorted((i, term) for i, t in enumerate(texts) for term in _python_cased_terms(t))
    assert got == want


def test_stream_words_match_python(spark):
    texts = _random_texts(2000, 13)
    rows = _frame(spark, texts).select("line_id", stream_words("text").alias("w")).collect()
    assert {r.line_id: r.w for r in rows} == {i: _python_stream_words(t) for i, t in enumerate(texts)}


def _python_link_line(t):
    toks = re.findall(r"[^:\t\n\x0b\f\r ]+", t)
    if not toks:
        return "ignored", None
    if not all(re.fullmatch(r"[0-9]+", x) and int(x) < 2**63 for x in toks):
        return "quarantined", None
    ids = [int(x) for x in toks]
    return "kept", [(ids[0], d) for d in ids[1:]]


def test_link_lines_match_python(spark):
    rng = random.Random(5)
    pieces = ["1", "22", "007", ":", " ", "\t", "x", "-3", "4.0", "9" * 19, "9" * 20, "  ", ": "]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(1500)]
    parsed = parse_link_lines(_frame(spark, texts))
    got_links = sorted((r.line_id, r.src, r.dst) for r in edges_of(parsed.kept).collect())
    got_bad = sorted(r.line_id for r in parsed.quarantined.collect())
    want_links, want_bad = [], []
    for i, t in enumerate(texts):
        status, edges = _python_link_line(t)
        if status == "kept":
            want_links += [(i, a, b) for a, b in edges]
        elif status == "quarantined":
            want_bad.append(i)
    assert got_links == sorted(want_links)
    assert got_bad == sorted(want_bad)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
