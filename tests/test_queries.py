"""Every job against its DuckDB statement on the stored tables, plus invariants of the others.

Runs on the smallest scale and on the odd copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import Row

from tessera.plans import links, titles

SCALES = ["sf0.001", "odd"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in tuple(r)) for r in rows), key=repr)


def _folder(data_root, scale):
    return os.path.join(data_root, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_vocabulary_within_bound(spark, data_root, scale):
    folder = _folder(data_root, scale)
    exact = duck_rows(folder, titles.VOCABULARY_SIZE_SQL)[0][1]
    est = titles.approx_title_vocabulary_size(spark, folder).first()[0]
    assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_terms_within_bound(spark, data_root, scale):
    folder = _folder(data_root, scale)
    exact = dict(duck_rows(folder, titles.TITLE_TERM_COUNTS_SQL))
    total = sum(exact.values())
    got = {r.term: r.n_estimate for r in titles.approx_top_title_terms(spark, folder).collect()}
    assert len(got) <= 400
    for term, n in exact.items():
        if n >= 0.005 * total:
            assert term in got
        if n < 0.0025 * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_rank_bound(spark, data_root, scale):
    folder = _folder(data_root, scale)
    degrees = sorted(n for _, n in duck_rows(folder, links.PAGE_IN_DEGREES_SQL))
    pages = len(degrees)
    for r in links.approx_in_degree_quantiles(spark, folder).collect():
        assert r.in_degree in set(degrees)
        lo = sum(1 for d in degrees if d < r.in_degree)
        hi = sum(1 for d in degrees if d <= r.in_degree)
        assert lo - 0.005 * pages <= r.q * pages <= hi + 0.005 * pages


@pytest.mark.parametrize("scale", SCALES)
def test_link_components_and_hops_are_consistent(spark, data_root, scale):
    folder = _folder(data_root, scale)
    comp = {r.page_id: r.component for r in links.link_graph_components(spark, folder).collect()}
    hops = {r.page_id: r.distance for r in links.link_hops_from_top_page(spark, folder).collect()}
    edges = duck_rows(folder, links.LINK_LIST_INGEST_SQL)
    assert set(comp) == set(hops)
    for _, a, b in edges:
        assert comp[a] == comp[b]
        if hops[a] is not None:
            assert hops[b] is not None and hops[b] <= hops[a] + 1
    assert all(c <= p for p, c in comp.items())
