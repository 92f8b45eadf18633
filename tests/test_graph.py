"""Components and shortest paths against small known graphs and brute-force Python searches."""

from __future__ import annotations

import heapq
import os
from collections import defaultdict, deque

import pytest

from tessera.operators import graph
from tessera.sources.graphs import (
    edges_of,
    parse_adjacency_lines,
    parse_weighted_lines,
    read_json_vertex_lines,
    to_json_vertex_lines,
    vertices_of,
    weighted_edges_of,
)
from tessera.sources.tables import read_table


def _graph(spark, ids, edges):
    v = spark.createDataFrame([(i,) for i in ids], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    return v, e


def test_components_are_weak_and_labelled_by_least_id(spark):
    v, e = _graph(spark, [0, 1, 2, 3], [(0, 1), (2, 1)])
    got = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3}


def test_hub_edges_are_combined_before_the_shuffle(spark):
    star = spark.range(1, 50).selectExpr("0L AS src", "id % 5 + 1 AS dst")
    plan = graph.undirected(star)._jdf.queryExecution().sparkPlan().toString()
    assert graph.undirected(star).count() == 10
    assert "repartition" not in plan.lower()


def test_hops_follow_direction_and_leave_unreachable_null(spark):
    v, e = _graph(spark, [0, 1, 2, 3], [(0, 1), (2, 1)])
    assert {r.id: r.distance for r in graph.shortest_paths(v, e, 0).collect()} == {0: 0, 1: 1, 2: None, 3: None}
    assert {r.id: r.distance for r in graph.shortest_paths(v, e, 99).collect()} == {i: None for i in range(4)}


def test_weighted_paths_small_graph(spark):
    lines = ["7 8:4.5 9:1", "9 8:2 6:8", "8 6:0.5 7:1", "5 7:1"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_id bigint, text string")
    kept = parse_weighted_lines(df).kept
    dist = graph.shortest_paths(vertices_of(kept, weighted=True), weighted_edges_of(kept), 7, weight="weight")
    assert {r.id: r.distance for r in dist.collect()} == {7: 0.0, 9: 1.0, 8: 3.0, 6: 3.5, 5: None}


def test_round_limit_raises_instead_of_partial_answer(spark):
    v, e = _graph(spark, list(range(6)), [(i, i + 1) for i in range(5)])
    with pytest.raises(graph.RoundLimitReached):
        graph.shortest_paths(v, e, 0, max_rounds=2)
    with pytest.raises(graph.RoundLimitReached):
        graph.connected_components(v, e, max_rounds=1)


def test_unit_weights_equal_hops(spark):
    edges = [(i, (i * 7 + 3) % 30) for i in range(30)] + [(i, (i + 1) % 30) for i in range(0, 30, 4)]
    v, e = _graph(spark, list(range(30)), edges)
    hops = {r.id: r.distance for r in graph.shortest_paths(v, e, 0).collect()}
    unit = {r.id: r.distance for r in graph.shortest_paths(v, e.selectExpr("src", "dst", "1.0 AS w"), 0, weight="w").collect()}
    assert {k: (None if d is None else float(d)) for k, d in hops.items()} == unit


def test_weighted_parser_rejects_negative_and_malformed(spark):
    # Invented weighted lines with each malformed form.
    lines = ["5 12:", "5 :3", "5 15;2", "5 6:-1", "", "5 6:0 6:2.5", "7"]
    parsed = parse_weighted_lines(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, text string"))
    assert sorted(r.text for r in parsed.quarantined.collect()) == sorted(["5 12:", "5 :3", "5 15;2", "5 6:-1"])
    assert sorted((r.src, r.dst, r.weight) for r in weighted_edges_of(parsed.kept).collect()) == [(5, 6, 0.0), (5, 6, 2.5)]
    assert sorted(r.id for r in vertices_of(parsed.kept, weighted=True).collect()) == [5, 6, 7]


def test_json_vertex_lines_round_trip(spark, scratch):
    rows = [(1, 0.0, [(2, 1.5), (3, 0.25)]), (2, None, []), (3, 7.0, [(1, 2.0)])]
    df = spark.createDataFrame(rows, "id bigint, value double, edges array<struct<dst:bigint,weight:double>>")
    to_json_vertex_lines(df).write.text(f"{scratch}/v")
    back = read_json_vertex_lines(spark, f"{scratch}/v")
    got = sorted((r.id, r.value, [tuple(e) for e in r.edges]) for r in back.collect())
    assert got == sorted((i, v, e) for i, v, e in rows)


def _adjacency(spark, folder):
    kept = parse_adjacency_lines(read_table(spark, folder, "adjacency_lines")).kept
    return kept, [(r.src, r.dst) for r in edges_of(kept).collect()], [r.id for r in vertices_of(kept).collect()]


def test_components_and_hops_match_python_search(spark, data_root):
    kept, edges, ids = _adjacency(spark, os.path.join(data_root, "sf0.001"))
    nbrs, out = defaultdict(set), defaultdict(set)
    for a, b in edges:
        nbrs[a].add(b)
        nbrs[b].add(a)
        out[a].add(b)
    label = {}
    for s in sorted(ids):
        if s in label:
            continue
        label[s] = s
        queue = deque([s])
        while queue:
            x = queue.popleft()
            for y in nbrs[x]:
                if y not in label:
                    label[y] = s
                    queue.append(y)
    cc = {r.id: r.component for r in graph.connected_components(vertices_of(kept), edges_of(kept)).collect()}
    assert cc == label

    dist = {3: 0} if 3 in set(ids) else {}
    queue = deque(dist)
    while queue:
        x = queue.popleft()
        for y in out[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    hops = {r.id: r.distance for r in graph.shortest_paths(vertices_of(kept), edges_of(kept), 3).collect()}
    assert hops == {i: dist.get(i) for i in ids}


def test_weighted_paths_match_dijkstra(spark, data_root):
    kept = parse_weighted_lines(read_table(spark, os.path.join(data_root, "sf0.001"), "weighted_lines")).kept
    edges = [(r.src, r.dst, r.weight) for r in weighted_edges_of(kept).collect()]
    ids = [r.id for r in vertices_of(kept, weighted=True).collect()]
    adj = defaultdict(list)
    for a, b, w in edges:
        adj[a].append((b, w))
    best = {}
    heap = [(0.0, 1)] if 1 in set(ids) else []
    while heap:
        d, x = heapq.heappop(heap)
        if x in best:
            continue
        best[x] = d
        for y, w in adj[x]:
            if y not in best:
                heapq.heappush(heap, (d + w, y))
    got = graph.shortest_paths(vertices_of(kept, weighted=True), weighted_edges_of(kept), 1, weight="weight")
    for r in got.collect():
        if r.id in best:
            assert r.distance == pytest.approx(best[r.id], abs=1e-9)
        else:
            assert r.distance is None


def test_unreachable_sentinel(spark):
    v, e = _graph(spark, [0, 1, 2], [(0, 1)])
    got = {r.id: r.distance for r in graph.shortest_paths(v, e, 0, unreachable=2147483647).collect()}
    assert got == {0: 0, 1: 1, 2: 2147483647}


def test_pointer_jumping_settles_long_chains_in_few_rounds(spark):
    v, e = _graph(spark, list(range(64)), [(i, i + 1) for i in range(63)])
    with pytest.raises(graph.RoundLimitReached):
        graph.connected_components(v, e, max_rounds=12, shortcut=False)
    got = {r.id: r.component for r in graph.connected_components(v, e, max_rounds=12).collect()}
    assert got == {i: 0 for i in range(64)}
