"""Link-list parsing, degrees, orphans, league ranks and top pages on small exact cases."""

from __future__ import annotations

from tessera.operators import links
from tessera.sources.graphs import edges_of, parse_link_lines, vertices_of

FIVE_LINES = ["1: 9 10 10", "2: 9 3", "3:", "4: 4", "5:"]


def _kept(spark, lines):
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_id bigint, text string")
    return parse_link_lines(df)


def test_in_degree_counts_repeats_self_links_and_zeros(spark):
    got = {r.page_id: r.n for r in links.in_degree(_kept(spark, FIVE_LINES).kept).collect()}
    assert got == {9: 2, 10: 2, 3: 1, 4: 1, 1: 0, 2: 0, 5: 0}


def test_out_degree(spark):
    got = {r.page_id: r.n for r in links.out_degree(_kept(spark, FIVE_LINES).kept).collect()}
    assert got == {1: 3, 2: 2, 3: 0, 4: 1, 5: 0, 9: 0, 10: 0}


def test_orphans_and_dangling(spark):
    kept = _kept(spark, FIVE_LINES).kept
    assert sorted(r.page_id for r in links.orphan_pages(kept).collect()) == [1, 2, 5]
    assert sorted(r.page_id for r in links.dangling_pages(kept).collect()) == [3, 5, 9, 10]


def test_top_page_ties_compare_ids_as_strings(spark):
    top = links.top_linked_pages(links.in_degree(_kept(spark, FIVE_LINES).kept), 1).collect()
    assert [(r.page_id, r.n) for r in top] == [(9, 2)]


def test_league_rank_skips_unlinked_members(spark):
    kept = _kept(spark, FIVE_LINES).kept
    members = spark.createDataFrame([("1",), ("3",), ("4",), ("9",), ("77",), ("9",)], "member string")
    counts = links.member_in_degree(edges_of(kept), links.member_ids(members))
    ranks = {r.page_id: r.rank for r in links.rank_by_count(counts).collect()}
    assert ranks == {3: 0, 4: 0, 9: 2}


def test_rank_ties_share_and_leave_a_gap(spark):
    counts = spark.createDataFrame([(1, 2), (2, 5), (3, 5), (4, 9)], "page_id bigint, n bigint")
    ranks = {r.page_id: r.rank for r in links.rank_by_count(counts).collect()}
    assert ranks == {1: 0, 2: 1, 3: 1, 4: 3}


def test_malformed_lines_are_quarantined_and_blank_lines_ignored(spark):
    # Invented link lines, one per malformed form seen in raw link lists.
    lines = ["", "   ", "#comment", "12x", "-5", "4.0", "page123: 3", "7:\t8  9 ", "8 : 7", "99999999999999999999: 1"]
    parsed = _kept(spark, lines)
    bad = sorted(r.text for r in parsed.quarantined.collect())
    assert bad == sorted(["#comment", "12x", "-5", "4.0", "page123: 3", "99999999999999999999: 1"])
    assert sorted((r.src, r.dst) for r in edges_of(parsed.kept).collect()) == [(7, 8), (7, 9), (8, 7)]


def test_degree_sums_equal_link_count(spark):
    lines = [f"{i}: {' '.join(str((i * j) % 13) for j in range(i % 5))}" for i in range(40)]
    kept = _kept(spark, lines).kept
    n_links = edges_of(kept).count()
    assert sum(r.n for r in links.in_degree(kept).collect()) == n_links
    assert sum(r.n for r in links.out_degree(kept).collect()) == n_links
    assert links.in_degree(kept).count() == vertices_of(kept).count()
