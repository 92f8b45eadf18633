"""Clustering and forest invariants on small built data, plus CSV parsing rules."""

from __future__ import annotations

import random

import numpy as np

from tessera.operators import ml


def _blobs(spark, per=30, seed=7):
    rng = random.Random(seed)
    centres = [(0, 0, 0), (50, 50, 0), (0, 50, 50), (50, 0, 50)]
    rows = []
    for c, (x, y, z) in enumerate(centres):
        for i in range(per):
            rows.append((c * per + i, f"c{c}-{i}", [x + rng.gauss(0, 1), y + rng.gauss(0, 1), z + rng.gauss(0, 1)], c))
    return spark.createDataFrame(rows, "line_id bigint, name string, features array<double>, truth int")


def test_kmeans_recovers_separated_blobs(spark):
    df = _blobs(spark)
    assigned = ml.kmeans_assign(df, ml.kmeans_fit(df, k=4)).collect()
    groups = {}
    for r in assigned:
        groups.setdefault(r.truth, set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 4


def test_assignment_picks_nearest_and_ties_go_to_smaller_cluster(spark):
    df = spark.createDataFrame([(1, "a", [0.0, 0.0]), (2, "b", [2.0, 0.0]), (3, "c", [9.0, 9.0])], "line_id bigint, name string, features array<double>")
    got = {r.name: (r.cluster, r.distance) for r in ml.assign_to_centres(df, [[1.0, 0.0], [3.0, 0.0], [10.0, 10.0]]).collect()}
    assert got["a"] == (0, 1.0)
    assert got["b"] == (0, 1.0)
    assert got["c"][0] == 2 and abs(got["c"][1] - 2 ** 0.5) < 1e-12


def test_lloyd_matches_numpy_iteration(spark):
    df = _blobs(spark, per=12, seed=3)
    pts = np.array([r.features for r in df.orderBy("line_id").collect()])
    start = [list(p) for p in pts[[0, 1, 12, 13]]]
    sizes, centres, _ = ml.lloyd(df, start, 100)
    c = np.array(start)
    prev = None
    for _ in range(100):
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        c = np.array([pts[a == k].mean(0) if (a == k).any() else c[k] for k in range(4)])
        if prev is not None and (a == prev).all():
            break
        prev = a
    assert sizes == [int((a == k).sum()) for k in range(4)]
    assert np.allclose(np.array(centres), c)


def test_cost_is_sum_of_squared_distances(spark):
    df = spark.createDataFrame([(1, "a", [0.0, 3.0]), (2, "b", [4.0, 0.0])], "line_id bigint, name string, features array<double>")
    row = ml.clustering_cost(df, [[0.0, 0.0]]).first()
    assert (row.rows, row.cost) == (2, 25.0)


def test_forest_beats_majority_class(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        x = [rng.uniform(0, 10) for _ in range(4)]
        rows.append((i, x, 1.0 if x[0] + x[1] > 11 else 0.0))
    df = spark.createDataFrame(rows, "line_id bigint, features array<double>, label double")
    train, test = df.where("line_id < 300"), df.where("line_id >= 300")
    scored = ml.forest_predict(test, ml.forest_fit(train)).collect()
    acc = sum(r.prediction == r.label for r in scored) / len(scored)
    majority = max(sum(r.label for r in scored), len(scored) - sum(r.label for r in scored)) / len(scored)
    assert acc > majority


def test_confusion_lists_all_pairs(spark):
    from tessera.operators.ml import label_confusion

    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (0.0, 1.0)], "label double, prediction double")
    assert sorted(tuple(r) for r in label_confusion(scored).collect()) == [(0, 0, 0), (0, 1, 1), (1, 0, 0), (1, 1, 2)]
