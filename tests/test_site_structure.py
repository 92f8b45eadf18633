"""Strong components and related pages against direct searches of small graphs."""

from __future__ import annotations

import os
import random

import pytest
from tessera.operators import graph
from tessera.operators.graph import RoundLimitReached, strongly_connected_components
from tessera.plans import links
from tessera.sources.graphs import edges_of, parse_link_lines, vertices_of
from tessera.sources.tables import read_table


def reachable(start, following):
    seen, todo = {start}, [start]
    while todo:
        for v in following.get(todo.pop(), ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def neighbours(edges):
    ahead, back = {}, {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    return ahead, back


def components(ids, edges):
    ahead, back = neighbours(edges)
    found = {}
    for v in sorted(ids):
        if v not in found:
            for w in reachable(v, ahead) & reachable(v, back):
                found[w] = v
    return found


pick = random.Random(3)
GRAPHS = {
    "rising chain": (range(20), [(i, i + 1) for i in range(19)]),
    "falling chain": (range(20), [(i + 1, i) for i in range(19)]),
    "two rings, one way between them": (range(10), [(i, (i + 1) % 5) for i in range(5)] + [(5 + i, 5 + (i + 1) % 5) for i in range(5)] + [(7, 2)]),
    "loops and repeats only": (range(3), [(0, 0), (1, 1), (0, 1), (0, 1)]),
    "random": (range(80), [(pick.randrange(80), pick.randrange(80)) for _ in range(110)]),
}


def edge_frame(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


@pytest.mark.parametrize("name", GRAPHS)
def test_strong_components(spark, name):
    ids, edges = GRAPHS[name]
    vertices = spark.createDataFrame([(i,) for i in ids], "id bigint")
    assert dict(strongly_connected_components(vertices, edge_frame(spark, edges)).collect()) == components(ids, edges)


def test_separate_cores_settle_in_one_pass(spark, monkeypatch):
    passes, sender = [], graph._least_sender
    monkeypatch.setattr(graph, "_least_sender", lambda *args: passes.append(1) or sender(*args))
    # In each part two pages with the smallest ids lead into a ring whose pages have links back and forth.
    part = [(0, 1), (1, 2)] + [(2 + i, 2 + (i + step) % 5) for i in range(5) for step in (1, 4)]
    edges = [(10 * n + a, 10 * n + b) for n in range(4) for a, b in part]
    ids = sorted({v for edge in edges for v in edge})
    found = strongly_connected_components(spark.createDataFrame([(i,) for i in ids], "id bigint"), edge_frame(spark, edges))
    assert dict(found.collect()) == components(ids, edges)
    # One search in each direction.
    assert len(passes) == 2


def test_round_limit_raises(spark):
    ids, edges = GRAPHS["rising chain"]
    with pytest.raises(RoundLimitReached):
        strongly_connected_components(spark.createDataFrame([(i,) for i in ids], "id bigint"), edge_frame(spark, edges), max_rounds=1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_zones_of_stored_pages(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    kept = parse_link_lines(read_table(spark, folder, "link_lines")).kept
    ids = [r[0] for r in vertices_of(kept).collect()]
    edges = [tuple(r) for r in edges_of(kept).select("src", "dst").collect()]
    component = components(ids, edges)
    members = list(component.values())
    core = min(set(members), key=lambda c: (-members.count(c), c))
    ahead, back = (reachable(core, side) for side in neighbours(edges))
    zone = lambda v: "core" if component[v] == core else "in" if v in back else "out" if v in ahead else "other"
    assert sorted(map(tuple, links.site_structure(spark, folder).collect())) == sorted((v, component[v], zone(v)) for v in ids)


def most_alike(edges, k):
    _, back = neighbours(edges)
    rows = set()
    for a, sources in back.items():
        others = [(len(sources & s) / len(sources | s), str(b), b, len(sources & s)) for b, s in back.items() if b != a and sources & s]
        rows |= {(a, rank, b, n, like) for rank, (like, _, b, n) in enumerate(sorted(others, reverse=True)[:k], 1)}
    return rows


RELATED = {
    "one long list": [(0, i) for i in range(1, 60)],
    "equal lists and a hub": [(s, t) for s in range(6) for t in (100, 200 + s % 2, 300 + s, 9, 10)] + [(7, 100), (7, 7), (7, 100)],
    "random": [(pick.randrange(25), int(60 * pick.random() ** 2)) for _ in range(200)],
    "no common source": [(1, 2), (2, 3)],
}
