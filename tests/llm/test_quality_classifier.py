"""The quality classifier on made-up texts: held-out accuracy, sums against one matrix, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm import quality_classifier as qc

DOCS = "doc_id bigint, text string"
WORDS = "amber basin cedar delta ember fjord grove harbor island jetty kelp lagoon".split()


def good_text(pick):
    sentences = [" ".join(pick.choices(WORDS, k=pick.randint(5, 12))).capitalize() + "." for _ in range(pick.randint(3, 9))]
    return "\n".join(sentences)


def bad_text(pick):
    words = pick.choices(WORDS, k=pick.randint(20, 90))
    if pick.random() < 0.5:
        return " ".join(w + pick.choice(["$$$", "###", "%%"]) for w in words)
    return "\n".join(["BUY NOW!!"] * 8 + [w.upper() for w in words])


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(3)
    texts = [(i, (good_text if i % 3 else bad_text)(pick)) for i in range(600)]
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "x" * 200_000), (None, "word"), (5, texts[5][1]), (1004, "😀 漢字")]
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "x" * 200_000), (None, "word"), (5, texts[5][1]), (1004, "😀 漢字")]
    docs = spark.createDataFrame(texts + odd, DOCS).selectExpr("*", "'x' AS score")
    labels = [(i, int(i % 3 > 0)) for i in range(0, 600) if i % 2] + [(1, None), (3, 0), (7000, 1), (None, 0)]
    statistics = qc.document_statistics(docs)
    model = qc.fit_quality(statistics, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    rows = model.score(statistics).collect()
    assert len(rows) == len(texts) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in rows)
    unseen = [(r["score"] >= 0.5, r["doc_id"] % 3 > 0) for r in rows if r["doc_id"] is not None and r["doc_id"] < 600 and not r["doc_id"] % 2]
    assert np.mean([a == b for a, b in unseen]) > 0.97


def test_no_labels_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, None)], DOCS)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    statistics = qc.document_statistics(docs)
    assert [r["score"] for r in qc.fit_quality(statistics, none).score(statistics).collect()] == [0.0, 0.0]
    empty = qc.document_statistics(docs.where("false"))
    assert qc.fit_quality(empty, none).score(empty).count() == 0


def test_summed_equations_give_the_direct_ridge_solution(spark):
    pick = np.random.default_rng(1)
    values, labels = pick.normal(size=(300, len(qc.STATISTICS))), pick.integers(0, 2, 300).astype(float)
    rows = [(v.tolist(), float(y), i % qc.FOLDS) for i, (v, y) in enumerate(zip(values, labels))]
    features = qc.FourierFeatures(values.mean(axis=0), values.std(axis=0), cosines=20)
    labelled = spark.createDataFrame(rows, "statistics array<double>, label double, fold int").repartition(5)
    weights = qc.ridge(qc.normal_equations(labelled, features).sum(axis=0), penalty=0.01)
    inputs = features(values)
    penalties = np.diag([3.0] * 20 + [1e-9])
    assert weights == pytest.approx(np.linalg.solve(inputs.T @ inputs + penalties, inputs.T @ labels))


def test_the_features_approximate_a_gaussian_kernel():
    pick = np.random.default_rng(2)
    points = pick.normal(size=(30, 12))
    features = qc.FourierFeatures(np.zeros(12), np.ones(12), cosines=20_000, width=4.0)(points)[:, :-1]
    squared = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared / 32)).max() < 0.05


def test_the_curve_is_the_closest_rising_one():
    pick = np.random.default_rng(4)
    at, n = np.arange(9.0), pick.integers(1, 5, 9).astype(float)
    good = np.array([pick.integers(0, int(k) + 1) for k in n], float)
    # The closest rising value at i is the largest mean from a start up to i, at its smallest end from i on.
    mean = lambda a, b: good[a : b + 1].sum() / n[a : b + 1].sum()
    direct = [max(min(mean(a, b) for b in range(i, 9)) for a in range(i + 1)) for i in range(9)]
    places, values = qc.isotonic(at, good, n)
    assert np.all(np.diff(values) > 0)
    assert sorted(set(np.round(direct, 9))) == sorted(set(np.round(values, 9)))
    assert places[0] >= 0 and places[-1] <= 8


def test_statistics_of_a_short_text():
    found = dict(zip(qc.STATISTICS, qc.text_statistics("One two.\nONE TWO")))
    assert found["letters a word"] == 3
    assert found["capitals"] == pytest.approx(7 / 12)
    assert found["stops"] == pytest.approx(1 / 13)
    assert found["words repeated"] == 0
    assert found["lines that end a sentence"] == 0.5
    assert qc.text_statistics(" \n ") == [0.0] * len(qc.STATISTICS)
