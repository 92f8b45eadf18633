"""Seeded sampling: exact size, repeatable, independent of partitioning, positions by key order."""

from __future__ import annotations

import hashlib

from tessera.operators import sampling


def _rows(spark, n, gap=3):
    return spark.createDataFrame([(i * gap + 5, f"t{i}") for i in range(n)], "line_id bigint, text string")


def _expected(seed, draws, keys):
    s = seed.strip().lower()
    out = {}
    for i in range(draws):
        h = hashlib.sha1(f"{s}:{i}".encode()).hexdigest()
        out[i] = keys[int(h[:15], 16) % len(keys)]
    return out


def test_sample_matches_hash_rule(spark):
    df = _rows(spark, 37)
    got = {r.draw: r.line_id for r in sampling.seeded_sample(spark, df, "line_id", " Title Sample ", 500).collect()}
    keys = sorted(r.line_id for r in df.collect())
    assert got == _expected("title sample", 500, keys)


def test_sample_is_independent_of_partitioning(spark):
    df = _rows(spark, 101)
    a = sorted(sampling.seeded_sample(spark, df, "line_id", "x", 300).collect())
    b = sorted(sampling.seeded_sample(spark, df.repartition(9), "line_id", "x", 300).collect())
    assert a == b and len(a) == 300


def test_dense_positions_across_many_partitions(spark):
    df = _rows(spark, 50, gap=11).repartition(5)
    numbered, rows = sampling.dense_positions(df, "line_id", parts=7)
    assert rows == 50
    assert sorted((r.position, r.line_id) for r in numbered.collect()) == [(i, i * 11 + 5) for i in range(50)]


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "line_id bigint, text string")
    assert sampling.seeded_sample(spark, empty, "line_id", "x", 10).collect() == []
