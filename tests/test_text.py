"""Exact cases for tokenising, counting, top-k ordering, statistics and line counts."""

from __future__ import annotations

import random
import re

from conftest import shuffled_rows
from tessera.operators import text

THREE_LINES = ["The River_Bank (river)", "Oak-river; the OAK", "elm don't"]
STOPS = ["the", "don", "t", "a", "of"]


def _titles(spark, lines):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_id bigint, text string")


def _stops(spark, words=STOPS):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_term_counts_small_case(spark):
    counts = {r.term: r.n for r in text.term_counts(_titles(spark, THREE_LINES), _stops(spark)).collect()}
    assert counts == {"river": 3, "oak": 2, "bank": 1, "don't": 1, "elm": 1}


def test_cased_counts_keep_case(spark):
    counts = {r.term: r.n for r in text.cased_term_counts(_titles(spark, THREE_LINES)).collect()}
    assert counts == {"river": 2, "River": 1, "Bank": 1, "Oak": 1, "OAK": 1, "elm": 1, "don't": 1}


def test_top_terms_greater_term_wins_ties_and_written_ascending(spark):
    counts = text.term_counts(_titles(spark, THREE_LINES), _stops(spark))
    top = text.top_terms(counts, 3).collect()
    assert sorted((r.n, r.term) for r in top) == [(1, "elm"), (2, "oak"), (3, "river")]


def test_top_k_is_planned_without_full_sort(spark):
    counts = text.term_counts(_titles(spark, THREE_LINES), _stops(spark))
    plan = text.top_terms(counts, 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_statistics_use_truncated_mean(spark):
    counts = text.term_counts(_titles(spark, THREE_LINES), _stops(spark))
    stats = {r.stat: r.value for r in text.top_term_stats(text.top_terms(counts, 10)).collect()}
    assert stats == {"Mean": 1, "Sum": 8, "Min": 1, "Max": 3, "Var": 1}


def test_statistics_of_nothing_are_empty(spark):
    empty = spark.createDataFrame([], "term string, n bigint")
    assert text.top_term_stats(empty).collect() == []


def test_statistics_do_not_overflow(spark):
    big = spark.createDataFrame([("x", 3_000_000_000), ("y", 1)], "term string, n bigint")
    stats = {r.stat: r.value for r in text.top_term_stats(big).collect()}
    mean = (3_000_000_000 + 1) // 2
    assert stats["Var"] == ((3_000_000_000 - mean) ** 2 + (1 - mean) ** 2) // 2


def test_line_counts_count_lines_not_rows(spark):
    rows = _titles(spark, ["a\nb\r\na", "bbb", None, "A"])
    got = {r.needle: r.n for r in text.count_lines_containing(rows).collect()}
    assert got == {"a": 2, "b": 2}


def test_lines_containing_numbers_lines(spark):
    rows = _titles(spark, ["x\r\nab\rc\n a "])
    got = [(r.line_no, r.line) for r in text.lines_containing(rows, "a").collect()]
    assert sorted(got) == [(1, "ab"), (3, " a ")]


def _python_terms(lines, stops):
    """Brute-force tokenizer: the same rules written with Python's re and str.lower."""
    out = []
    for t in lines:
        if t is None:
            continue
        for tok in re.findall(r"[^ \t\r\n,;.?!\-:@\[\](){}_*/]+", t):
            term = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", tok).lower()
            if term and term not in stops:
                out.append(term)
    return out


def test_tokens_match_python_on_odd_text(spark):
    # Invented titles covering control characters, Greek final sigma, dotted I and CR LF.
    lines = [
        "\x01So\x02 what", "ΟΔΟΣ ΛΌΓΟΣ_ΣΑΣ", "İstanbul-İSTANBUL", "a\r\nb", "   ", "", None,
        "...", "o'x x's (1999)", "naïve café", "emoji 🙂 ok", "tab\tsep", "\x01\x02",
    ]
    got = sorted(r.term for r in text.normalized_terms(_titles(spark, lines), _stops(spark)).collect())
    assert got == sorted(_python_terms(lines, set(STOPS)))


def test_counts_do_not_depend_on_partitioning(spark):
    lines = [f"w{i % 7} w{i % 3} the" for i in range(200)]
    df = _titles(spark, lines)
    a = sorted(text.term_counts(df, _stops(spark)).collect())
    b = sorted(text.term_counts(df.repartition(7), _stops(spark)).collect())
    assert a == b
    assert sum(r.n for r in a) == len(_python_terms(lines, set(STOPS)))


def test_stop_list_is_broadcast(spark):
    terms = text.normalized_terms(_titles(spark, THREE_LINES), _stops(spark))
    plan = terms._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan


def test_vocabulary_size(spark):
    row = text.vocabulary_size(text.normalized_terms(_titles(spark, THREE_LINES), _stops(spark))).first()
    assert (row.tokens, row.terms) == (8, 5)


def test_count_histogram(spark):
    counts = text.term_counts(_titles(spark, THREE_LINES), _stops(spark))
    hist = {r.n: r.terms for r in text.count_histogram(counts).collect()}
    assert hist == {1: 3, 2: 1, 3: 1}


def test_distinct_estimate_is_exact_when_small_and_close_when_large(spark):
    from tessera.operators.approx import distinct_estimate, frequent_items

    few = spark.range(5000).selectExpr("cast(id % 97 AS string) AS term")
    many = spark.range(400_000).selectExpr("cast(id AS string) AS term")
    assert distinct_estimate(few, "term", "n").first()["n"] == 97
    assert abs(distinct_estimate(many, "term", "n").first()["n"] - 400_000) < 20_000
    common = many.unionByName(spark.range(40_000).selectExpr("concat('common', id % 4) AS term"))
    assert {r["term"] for r in frequent_items(common, "term").collect()} == {f"common{i}" for i in range(4)}


def test_phrase_mentions(spark):
    titles = ["A rose", "a-ROSE!", "rose a rose", "rose", "", None, "not there", "a " * 40]
    texts = ["a rose is a rose", "A rose is a rose", "rose a rose a rose", "rosewood", None, "", "a_rose"]
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "text string")
    got = {r["phrase"]: tuple(r)[1:] for r in text.phrase_mentions(frame(titles), frame(texts)).collect()}
    assert got == {"a rose": (2, 7, 4), "rose a rose": (1, 2, 1), "rose": (1, 8, 4)}
    assert text.phrase_mentions(frame([]), frame(texts)).count() == text.phrase_mentions(frame(titles), frame([])).count() == 0


def test_only_runs_that_begin_like_a_phrase_meet_the_phrases(spark, monkeypatch):
    monkeypatch.setattr(text, "bounded_broadcast", lambda side: side)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [draw.choices(words, k=20) for _ in range(100)]
    phrases = {tuple(draw.choices(words, k=n)) for n in range(1, 9) for _ in range(3)} | {tuple(t[4 : 4 + n]) for n, t in enumerate(texts[:8], 1)}
    frame = lambda rows: spark.createDataFrame([(" ".join(r),) for r in rows], "text string")
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    try:
        for limit in limits:
            spark.conf.set(limit, "-1")
        found = text.phrase_mentions(frame(phrases), frame(texts))
        rows = shuffled_rows(found)
        got = {r["phrase"]: (r["mentions"], r["sentences"]) for r in found.collect()}
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    places = {" ".join(p): [sum(tuple(t[i : i + len(p)]) == p for i in range(20)) for t in texts] for p in phrases}
    assert got == {p: (sum(n), sum(map(bool, n))) for p, n in places.items() if sum(n)}
    assert rows < 3 * 20 * len(texts)
