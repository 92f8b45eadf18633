"""File readers and writers: text folders in and out, round trips through the path readers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.sources.graphs import edges_of, read_adjacency, read_link_lists, read_weighted_adjacency, weighted_edges_of
from tessera.sources.text_files import read_key_values, read_lines, read_list, write_key_values, write_lines


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_key_values_round_trip(spark, scratch):
    rows = [("b", 2), ("a", 10), ("x y", 1)]
    df = spark.createDataFrame(rows, "term string, n bigint")
    write_key_values(df, f"{scratch}/kv", "term", "n", order_by=[F.col("term")])
    back = read_key_values(spark, f"{scratch}/kv").collect()
    assert [(r.key, r.value) for r in back] == [("a", "10"), ("b", "2"), ("x y", "1")]


def test_line_without_tab_has_null_value(spark, scratch):
    _write(f"{scratch}/in", "part.txt", ["k\tv\tw", "alone", ""])
    got = sorted((r.key, r.value) for r in read_key_values(spark, f"{scratch}/in").collect())
    assert got == [("", None), ("alone", None), ("k", "v\tw")]


def test_lines_and_lists(spark, scratch):
    df = spark.createDataFrame([(3,), (1,), (2,)], "id bigint")
    write_lines(df, f"{scratch}/ids", "id", order_by=[F.col("id")])
    assert [r.text for r in read_lines(spark, f"{scratch}/ids").collect()] == ["1", "2", "3"]
    _write(f"{scratch}/list", "stop.txt", ["the", "a", "the"])
    assert sorted(r.item for r in read_list(spark, f"{scratch}/list").collect()) == ["a", "the"]


def test_path_readers_parse_graph_files(spark, scratch):
    # Invented graph files in the three line formats.
    _write(f"{scratch}/links", "l.txt", ["1: 2 3", "2:", "bad line"])
    _write(f"{scratch}/adj", "a.txt", ["1 2", "2 1 3"])
    _write(f"{scratch}/w", "w.txt", ["1 2:0.5 3:2", "3"])
    links = read_link_lists(spark, f"{scratch}/links")
    assert sorted((r.src, r.dst) for r in edges_of(links.kept).collect()) == [(1, 2), (1, 3)]
    assert [r.text for r in links.quarantined.collect()] == ["bad line"]
    adj = read_adjacency(spark, f"{scratch}/adj")
    assert sorted((r.src, r.dst) for r in edges_of(adj.kept).collect()) == [(1, 2), (2, 1), (2, 3)]
    w = read_weighted_adjacency(spark, f"{scratch}/w")
    assert sorted((r.src, r.dst, r.weight) for r in weighted_edges_of(w.kept).collect()) == [(1, 2, 0.5), (1, 3, 2.0)]
