"""Adjacency-graph and weighted-graph jobs: ingest, components, hop and weighted distances.

``adjacency_lines`` holds ``ID NBR NBR ...`` lines and ``weighted_lines``
``ID DST:W DST:W ...`` lines.  The iterative work runs in
``operators.graph``; these jobs parse once into a table of lines partitioned
by status (``status=quarantined`` is the quarantine side table), run from the
typed kept lines, publish text lines and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, triangles
from tessera.session import run_folder
from tessera.sources.graphs import (
    ParsedLines,
    edges_of,
    parse_adjacency_lines,
    parse_weighted_lines,
    read_json_vertex_lines,
    to_json_vertex_lines,
    stage_lines,
    vertices_of,
    weighted_edges_of,
)
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_key_values, write_key_values

HOPS_SOURCE = 3
WEIGHTED_SOURCE = 1


def _adjacency(spark: SparkSession, folder: str) -> ParsedLines:
    return parse_adjacency_lines(read_table(spark, folder, "adjacency_lines"))


def _weighted(spark: SparkSession, folder: str) -> ParsedLines:
    return parse_weighted_lines(read_table(spark, folder, "weighted_lines"))


def _write_values(df: DataFrame, path: str, key: str, value: str) -> None:
    """``key<TAB>value`` lines; a NULL value is written as an empty field."""
    write_key_values(df, path, key, F.coalesce(F.col(value).cast("string"), F.lit("")), order_by=[F.col(key)])


def _read_values(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    kv = read_key_values(spark, path)
    return kv.select(
        F.col("key").cast("bigint").alias(key), F.nullif(F.col("value"), F.lit("")).cast(value_type).alias(value)
    )


def adjacency_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse adjacency lines into vertex and edge tables; malformed lines go to quarantine."""
    out = out or run_folder(spark, "adjacency_ingest")
    parsed = stage_lines(_adjacency(spark, folder), f"{out}/lines")
    edges_of(parsed.kept).write.parquet(f"{out}/edges")
    vertices_of(parsed.kept).write.parquet(f"{out}/vertices")
    return spark.read.parquet(f"{out}/edges")


def connected_components(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Label every vertex with the smallest id of its weakly connected component.

    Writes ``vertex<TAB>component`` lines; fails rather than return a partial
    labelling if the round limit is reached.
    """
    out = out or run_folder(spark, "connected_components")
    parsed = stage_lines(_adjacency(spark, folder), f"{out}/lines")
    cc = graph.connected_components(vertices_of(parsed.kept), edges_of(parsed.kept))
    _write_values(cc.select(F.col("id").alias("vertex_id"), "component"), f"{out}/components", "vertex_id", "component")
    return _read_values(spark, f"{out}/components", "vertex_id", "component", "bigint")


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vertices in every connected component of the adjacency graph."""
    parsed = _adjacency(spark, folder)
    cc = graph.connected_components(vertices_of(parsed.kept), edges_of(parsed.kept))
    return cc.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))


def triangle_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct neighbours and triangles of every vertex of the adjacency graph; malformed lines go to quarantine."""
    out = out or run_folder(spark, "triangle_counts")
    parsed = stage_lines(_adjacency(spark, folder), f"{out}/lines")
    counts = triangles.triangle_counts(vertices_of(parsed.kept), edges_of(parsed.kept))
    return counts.withColumnRenamed("id", "vertex_id")


def _hops(spark: SparkSession, folder: str, source: int) -> tuple[ParsedLines, DataFrame]:
    parsed = _adjacency(spark, folder)
    return parsed, graph.shortest_paths(vertices_of(parsed.kept), edges_of(parsed.kept), source)


def shortest_hops(spark: SparkSession, folder: str, out: str | None = None, source: int = HOPS_SOURCE) -> DataFrame:
    """Fewest directed edges from ``source`` to every vertex, written ``vertex<TAB>distance``."""
    out = out or run_folder(spark, "shortest_hops")
    parsed = stage_lines(_adjacency(spark, folder), f"{out}/lines")
    hops = graph.shortest_paths(vertices_of(parsed.kept), edges_of(parsed.kept), source)
    _write_values(hops.select(F.col("id").alias("vertex_id"), "distance"), f"{out}/hops", "vertex_id", "distance")
    return _read_values(spark, f"{out}/hops", "vertex_id", "distance", "bigint")


def hop_histogram(spark: SparkSession, folder: str, source: int = HOPS_SOURCE) -> DataFrame:
    """Vertices at each hop distance from ``source``; NULL counts the unreachable ones."""
    _, hops = _hops(spark, folder, source)
    return hops.groupBy("distance").agg(F.count(F.lit(1)).alias("vertices"))


def weighted_adjacency_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse weighted adjacency lines into ``(line_id, src, dst, weight)``; bad lines go to quarantine."""
    out = out or run_folder(spark, "weighted_adjacency_ingest")
    parsed = stage_lines(_weighted(spark, folder), f"{out}/lines")
    weighted_edges_of(parsed.kept).write.parquet(f"{out}/edges")
    vertices_of(parsed.kept, weighted=True).write.parquet(f"{out}/vertices")
    return spark.read.parquet(f"{out}/edges")


def weighted_shortest_paths(
    spark: SparkSession, folder: str, out: str | None = None, source: int = WEIGHTED_SOURCE
) -> DataFrame:
    """Least total weight from ``source`` along edge direction, written ``vertex<TAB>distance``."""
    out = out or run_folder(spark, "weighted_shortest_paths")
    parsed = stage_lines(_weighted(spark, folder), f"{out}/lines")
    dist = graph.shortest_paths(
        vertices_of(parsed.kept, weighted=True), weighted_edges_of(parsed.kept), source, weight="weight"
    )
    _write_values(dist.select(F.col("id").alias("vertex_id"), "distance"), f"{out}/distances", "vertex_id", "distance")
    return _read_values(spark, f"{out}/distances", "vertex_id", "distance", "double")


def _vertex_records(kept: DataFrame) -> DataFrame:
    """``(id, edges)`` per vertex, out-edges in line then listed order; target-only vertices get [].

    One grouping by vertex id: listed edges carry their position, and every
    source and target id adds an edge-less row so that it gets a record.
    Partial aggregation folds the many edge-less rows of popular targets.
    """
    edge_type = "struct<dst:bigint,weight:double>"
    listed = kept.select(F.col("src").alias("id"), "line_id", F.posexplode("targets").alias("pos", "e"))
    sources = kept.select(
        F.col("src").alias("id"), F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast(edge_type).alias("e"),
    )
    targets = kept.select(
        F.explode(F.transform("targets", lambda t: t["dst"])).alias("id"), F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast(edge_type).alias("e"),
    )
    rows = listed.unionByName(sources).unionByName(targets)
    grouped = rows.groupBy("id").agg(
        F.sort_array(F.collect_list(F.when(F.col("e").isNotNull(), F.struct("line_id", "pos", "e")))).alias("_edges")
    )
    return grouped.select("id", F.transform("_edges", lambda x: x["e"]).alias("edges"))


def weighted_paths_json(
    spark: SparkSession, folder: str, out: str | None = None, source: int = WEIGHTED_SOURCE
) -> DataFrame:
    """Shortest weighted paths through JSON vertex lines ``[id, value, [[dst, weight], ...]]``.

    Writes the graph as vertex lines with value 0, reads them back, computes
    least total weight from ``source`` and writes the result lines in the same
    layout (value NULL when unreachable).  Returns the result lines read back.
    """
    out = out or run_folder(spark, "weighted_paths_json")
    parsed = stage_lines(_weighted(spark, folder), f"{out}/lines")
    records = _vertex_records(parsed.kept).withColumn("value", F.lit(0))
    to_json_vertex_lines(records).write.text(f"{out}/input")

    loaded = read_json_vertex_lines(spark, f"{out}/input")
    edges = loaded.select(F.col("id").alias("src"), F.inline("edges"))
    dist = graph.shortest_paths(loaded.select("id"), edges, source, weight="weight")
    result = loaded.select("id", "edges").join(dist, "id").withColumnRenamed("distance", "value")
    to_json_vertex_lines(result).write.text(f"{out}/result")

    back = read_json_vertex_lines(spark, f"{out}/result")
    return back.select(F.col("id").alias("vertex_id"), F.col("value").alias("distance"), "edges")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.  Keyed recursive CTEs iterate
# min-label propagation and Bellman-Ford to their fixed points.

ADJACENCY_SQL = r"""
WITH toks AS (
  SELECT line_id, regexp_extract_all(text, '[^\t\n\x0B\f\r ]+') AS t FROM adjacency_lines
), kept AS (
  SELECT line_id, t FROM toks
  WHERE len(t) > 0
    AND len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0
), parsed AS (
  SELECT line_id, CAST(t[1] AS BIGINT) AS src, list_transform(t[2:], lambda x: CAST(x AS BIGINT)) AS targets FROM kept
), edges AS (SELECT line_id, src, unnest(targets) AS dst FROM parsed),
vertices AS (SELECT src AS id FROM parsed UNION SELECT dst FROM edges)
"""

ADJACENCY_INGEST_SQL = ADJACENCY_SQL + "SELECT line_id, src, dst FROM edges"

_COMPONENTS = ADJACENCY_SQL + r""", und AS (
  SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges) WHERE a <> b
), cc AS (
  WITH RECURSIVE lab(id, label) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT u.b, min(lab.label) FROM lab JOIN und u ON u.a = lab.id
    JOIN recurring.lab AS cur ON cur.id = u.b
    GROUP BY u.b, cur.label HAVING min(lab.label) < cur.label
  ) SELECT id, label FROM lab
)
"""

CONNECTED_COMPONENTS_SQL = _COMPONENTS + "SELECT id AS vertex_id, label AS component FROM cc"
COMPONENT_SIZES_SQL = _COMPONENTS + "SELECT label AS component, count(*) AS vertices FROM cc GROUP BY label"

TRIANGLE_COUNTS_SQL = ADJACENCY_SQL + r""", und AS (
  SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges) WHERE a <> b
), degrees AS (SELECT a, count(*) AS n FROM und GROUP BY a),
found AS (
  SELECT x.a AS u, x.b AS v, y.b AS w FROM und x JOIN und y ON x.b = y.a JOIN und z ON z.a = y.b AND z.b = x.a
  WHERE x.a < x.b AND x.b < y.b
), corners AS (SELECT id, count(*) AS n FROM (SELECT unnest([u, v, w]) AS id FROM found) GROUP BY id)
SELECT v.id AS vertex_id, coalesce(d.n, 0) AS neighbours, coalesce(c.n, 0) AS triangles
FROM vertices v LEFT JOIN degrees d ON d.a = v.id LEFT JOIN corners c ON c.id = v.id
"""

_HOPS = ADJACENCY_SQL + r""", hops AS (
  WITH RECURSIVE dist(id, d) USING KEY (id) AS (
    SELECT id, 0::BIGINT FROM vertices WHERE id = 3
    UNION
    SELECT e.dst, min(dist.d + 1) FROM dist JOIN edges e ON e.src = dist.id
    LEFT JOIN recurring.dist AS cur ON cur.id = e.dst
    GROUP BY e.dst, cur.d HAVING cur.d IS NULL OR min(dist.d + 1) < cur.d
  ) SELECT id, d FROM dist
), all_hops AS (SELECT v.id, h.d FROM vertices v LEFT JOIN hops h USING (id))
"""

SHORTEST_HOPS_SQL = _HOPS + "SELECT id AS vertex_id, d AS distance FROM all_hops"
HOP_HISTOGRAM_SQL = _HOPS + "SELECT d AS distance, count(*) AS vertices FROM all_hops GROUP BY d"

WEIGHTED_SQL = r"""
WITH toks AS (
  SELECT line_id, regexp_extract_all(text, '[^\t\n\x0B\f\r ]+') AS t FROM weighted_lines
), kept AS (
  SELECT line_id, t FROM toks
  WHERE len(t) > 0
    AND regexp_full_match(t[1], '[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL
    AND len(list_filter(t[2:], lambda x: NOT regexp_full_match(x, '[0-9]+:[0-9]+(\.[0-9]+)?')
                                      OR TRY_CAST(split_part(x, ':', 1) AS BIGINT) IS NULL)) = 0
), pairs AS (
  SELECT line_id, CAST(t[1] AS BIGINT) AS src, unnest(t[2:]) AS p, generate_subscripts(t[2:], 1) AS pos FROM kept
), edges AS (
  SELECT line_id, src, CAST(split_part(p, ':', 1) AS BIGINT) AS dst, CAST(split_part(p, ':', 2) AS DOUBLE) AS weight, pos
  FROM pairs
), vertices AS (
  SELECT CAST(t[1] AS BIGINT) AS id FROM kept UNION SELECT dst FROM edges
), wdist AS (
  WITH RECURSIVE dist(id, d) USING KEY (id) AS (
    SELECT id, 0.0::DOUBLE FROM vertices WHERE id = 1
    UNION
    SELECT e.dst, min(dist.d + e.weight) FROM dist JOIN edges e ON e.src = dist.id
    LEFT JOIN recurring.dist AS cur ON cur.id = e.dst
    GROUP BY e.dst, cur.d HAVING cur.d IS NULL OR min(dist.d + e.weight) < cur.d
  ) SELECT id, d FROM dist
)
"""

WEIGHTED_ADJACENCY_INGEST_SQL = WEIGHTED_SQL + "SELECT line_id, src, dst, weight FROM edges"

WEIGHTED_SHORTEST_PATHS_SQL = WEIGHTED_SQL + (
    "SELECT v.id AS vertex_id, w.d AS distance FROM vertices v LEFT JOIN wdist w USING (id)"
)

WEIGHTED_PATHS_JSON_SQL = WEIGHTED_SQL + r"""
SELECT v.id AS vertex_id, w.d AS distance,
       coalesce((SELECT list({'dst': e.dst, 'weight': e.weight} ORDER BY e.line_id, e.pos)
                 FROM edges e WHERE e.src = v.id), []) AS edges
FROM vertices v LEFT JOIN wdist w USING (id)
"""
