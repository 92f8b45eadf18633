"""PageRank against a direct solution, and triangle counts against a search of all triples."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from tessera.operators.graph import RoundLimitReached, _placed
from tessera.operators.pagerank import pagerank
from tessera.operators.triangles import triangle_counts
from tessera.plans import graphs, links
from tessera.sources.graphs import edges_of, parse_link_lines, vertices_of
from tessera.sources.tables import read_table


def solved(ids, edges, damping=0.85):
    """Ranks from one linear system."""
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    passed = np.zeros((n, n))
    for a, b in edges:
        passed[place[b], place[a]] += 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))
    return dict(zip(ids, ranks))


def frames(spark, ids, edges):
    return spark.createDataFrame([(i,) for i in ids], "id bigint"), spark.createDataFrame(edges, "src bigint, dst bigint")


pick = random.Random(5)
GRAPHS = {
    "two in a circle, fed by a third": (range(3), [(0, 1), (1, 0), (2, 0)]),
    "one page that links to itself, others in a ring": (range(6), [(0, 0), (0, 0), (0, 1), (1, 2), (2, 3), (3, 4), (4, 1), (5, 0)]),
    "no links": (range(4), []),
    "all link to a hub that ends": (range(30), [(i, 0) for i in range(1, 30)]),
    "random": (range(60), [(pick.randrange(50), int(60 * pick.random() ** 3)) for _ in range(400)]),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_ranks_equal_a_direct_solution(spark, name):
    ids, edges = GRAPHS[name]
    got = {r["id"]: r["rank"] for r in pagerank(*frames(spark, ids, edges)).collect()}
    assert got == pytest.approx(solved(ids, edges), rel=2e-4)
    assert sum(got.values()) == pytest.approx(1)


def test_unsettled_ranks_and_empty_graphs(spark):
    ids, edges = GRAPHS["random"]
    with pytest.raises(RoundLimitReached):
        pagerank(*frames(spark, ids, edges), max_rounds=2)
    assert pagerank(*frames(spark, [], [])).count() == 0


def test_placed_links_meet_placed_pages_without_a_shuffle(spark):
    ids, edges = frames(spark, *GRAPHS["random"])
    links, pages = _placed(edges, "src"), _placed(ids, "id")
    met = pages.hint("merge").join(links, pages["id"] == links["src"])
    assert met.count() == edges.count()
    assert "ENSURE_REQUIREMENTS" not in met._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rank_job_on_stored_links(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    kept = parse_link_lines(read_table(spark, folder, "link_lines")).kept
    ids = [r["id"] for r in vertices_of(kept).collect()]
    expected = solved(ids, [(r["src"], r["dst"]) for r in edges_of(kept).collect()])
    ranks = {r["page_id"]: r["rank"] for r in links.link_pagerank(spark, folder, out=f"{scratch}/ranks").collect()}
    assert ranks == pytest.approx(expected, rel=1e-3)
    assert spark.read.parquet(f"{scratch}/ranks/lines").where("status = 'quarantined'").count() > 0


def brute_triangles(ids, edges):
    near = {v: set() for v in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    corners = dict.fromkeys(ids, 0)
    for trio in itertools.combinations(ids, 3):
        if trio[1] in near[trio[0]] and trio[2] in near[trio[0]] and trio[2] in near[trio[1]]:
            for v in trio:
                corners[v] += 1
    return {v: (len(near[v]), corners[v]) for v in ids}


@pytest.mark.parametrize("share", [1, 1000])
@pytest.mark.parametrize("seed", [1, 2])
def test_triangles_equal_a_search_of_all_triples(spark, monkeypatch, seed, share):
    from tessera.operators import triangles

    monkeypatch.setattr(triangles, "CROWDED_SHARE", share)
    pick = random.Random(seed)
    ids = range(40)
    edges = [(pick.randrange(38), pick.randrange(38)) for _ in range(150)]
    # A hub, a repeated edge and a loop; the last two vertices have no neighbours.
    edges += [(0, i) for i in range(1, 38)] + [(5, 6), (6, 5), (5, 6), (7, 7)]
    got = {r["id"]: (r["neighbours"], r["triangles"]) for r in triangle_counts(*frames(spark, ids, edges)).collect()}
    assert got == brute_triangles(ids, edges)


def test_a_graph_without_triangles_or_edges(spark):
    assert [tuple(r) for r in triangle_counts(*frames(spark, [1], [])).collect()] == [(1, 0, 0)]
    assert triangle_counts(*frames(spark, [], [])).count() == 0
    star = {r["id"]: r["triangles"] for r in triangle_counts(*frames(spark, range(5), [(0, i) for i in range(1, 5)])).collect()}
    assert star == dict.fromkeys(range(5), 0)


def test_triangle_job_quarantines_bad_lines(spark, data_root, scratch):
    counts = graphs.triangle_counts(spark, os.path.join(data_root, "sf0.01"), out=f"{scratch}/triangles")
    assert counts.agg({"triangles": "sum"}).first()[0] % 3 == 0
    assert spark.read.parquet(f"{scratch}/triangles/lines").where("status = 'quarantined'").count() > 0
