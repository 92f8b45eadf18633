"""Link-list jobs: ingest, degrees, orphans, popularity, league ranks, components and hops.

``link_lines`` holds one raw ``SRC: DST DST ...`` line per row.  Every job
parses it the same way (``sources.graphs.parse_link_lines``).  Jobs that
publish results parse once into a table of lines partitioned by status, whose
``status=quarantined`` part is the quarantine side table, and work from its
typed ``status=kept`` part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import approx, graph, links
from tessera.operators.pagerank import pagerank
from tessera.operators.related import related_pages as most_related
from tessera.session import run_folder
from tessera.sources.graphs import ParsedLines, edges_of, parse_link_lines, stage_lines, vertices_of
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_key_values, read_lines, write_key_values, write_lines

TOP_PAGES = 10
HOPS_SOURCE = 1
IN_DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _parsed(spark: SparkSession, folder: str) -> ParsedLines:
    return parse_link_lines(read_table(spark, folder, "link_lines"))


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return links.member_ids(read_table(spark, folder, "league"))


def link_list_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse link lists into a link table ``(line_id, src, dst)`` and a page table; bad lines go to quarantine."""
    out = out or run_folder(spark, "link_list_ingest")
    parsed = stage_lines(_parsed(spark, folder), f"{out}/lines")
    edges_of(parsed.kept).write.parquet(f"{out}/links")
    vertices_of(parsed.kept).select(F.col("id").alias("page_id")).write.parquet(f"{out}/pages")
    return spark.read.parquet(f"{out}/links")


def link_list_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all links of each source page as one `SRC: DST DST ...` line, targets ascending, and read the lines back.

    A page's line holds all its links, because that is the format.
    """
    out = out or run_folder(spark, "link_list_export")
    kept = stage_lines(_parsed(spark, folder), f"{out}/lines").kept
    pages = kept.groupBy("src").agg(F.array_sort(F.flatten(F.collect_list("targets"))).alias("targets"))
    targets = F.transform("targets", lambda t: F.concat(F.lit(" "), t.cast("string")))
    line = F.concat(F.col("src").cast("string"), F.lit(":"), F.array_join(targets, ""))
    write_lines(pages, f"{out}/link_lists", line)
    written = read_lines(spark, f"{out}/link_lists").select(F.monotonically_increasing_id().alias("line_id"), "text")
    return parse_link_lines(written).kept.select(
        F.col("src").alias("page_id"), F.size("targets").cast("bigint").alias("links"), line.alias("line")
    )


def page_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Links into every page, zero included."""
    return links.in_degree(_parsed(spark, folder).kept)


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Links out of every page, zero included."""
    return links.out_degree(_parsed(spark, folder).kept)


def orphan_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pages nothing links to, written one id per line in ascending order."""
    out = out or run_folder(spark, "orphan_pages")
    parsed = stage_lines(_parsed(spark, folder), f"{out}/lines")
    write_lines(links.orphan_pages(parsed.kept), f"{out}/orphans", "page_id", order_by=[F.col("page_id")])
    return read_lines(spark, f"{out}/orphans").select(F.col("text").cast("bigint").alias("page_id"))


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with no outgoing link."""
    return links.dangling_pages(_parsed(spark, folder).kept)


def top_popular_links(spark: SparkSession, folder: str, out: str | None = None, k: int = TOP_PAGES) -> DataFrame:
    """The ``k`` most linked pages, written ``page<TAB>n`` least linked first."""
    out = out or run_folder(spark, "top_popular_links")
    parsed = stage_lines(_parsed(spark, folder), f"{out}/lines")
    top = links.top_linked_pages(links.in_degree(parsed.kept), k)
    write_key_values(
        top, f"{out}/top", "page_id", "n", order_by=[F.col("n"), F.col("page_id").cast("string")], single_file=True
    )
    return read_key_values(spark, f"{out}/top").select(
        F.col("key").cast("bigint").alias("page_id"), F.col("value").cast("bigint").alias("n")
    )


def league_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming links of each league member that has any."""
    return links.member_in_degree(edges_of(_parsed(spark, folder).kept), _members(spark, folder))


def links_into_league(spark: SparkSession, folder: str) -> DataFrame:
    """Every link whose target is a league member."""
    edges = edges_of(_parsed(spark, folder).kept)
    return links.links_to_members(edges, _members(spark, folder)).select("src", "dst")


def popularity_league(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rank of each linked league member: how many linked members have fewer links.

    Written as ``page<TAB>rank`` lines.
    """
    out = out or run_folder(spark, "popularity_league")
    parsed = stage_lines(_parsed(spark, folder), f"{out}/lines")
    counts = links.member_in_degree(edges_of(parsed.kept), _members(spark, folder))
    ranked = links.rank_by_count(counts).select("page_id", "rank")
    write_key_values(ranked, f"{out}/ranks", "page_id", "rank", order_by=[F.col("page_id")])
    return read_key_values(spark, f"{out}/ranks").select(
        F.col("key").cast("bigint").alias("page_id"), F.col("value").cast("bigint").alias("rank")
    )


def in_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many pages have each number of incoming links."""
    return links.degree_histogram(links.in_degree(_parsed(spark, folder).kept))


def page_popularity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its in-degree and the number of pages with a strictly smaller one."""
    return links.rank_by_count(links.in_degree(_parsed(spark, folder).kept)).select("page_id", "n", "rank")


def approx_in_degree_quantiles(spark: SparkSession, folder: str, qs=IN_DEGREE_QUANTILES) -> DataFrame:
    """Approximate quantiles of in-degree over all pages, without sorting the pages."""
    return approx.quantiles(links.in_degree(_parsed(spark, folder).kept), "n", qs, "in_degree")


def link_pagerank(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """PageRank of every page, written as ``page<TAB>rank`` lines; malformed lines go to quarantine.

    Fails rather than return ranks that have not settled.
    """
    out = out or run_folder(spark, "link_pagerank")
    kept = stage_lines(_parsed(spark, folder), f"{out}/lines").kept
    write_key_values(pagerank(vertices_of(kept), edges_of(kept)), f"{out}/ranks", "id", "rank")
    ranks = read_key_values(spark, f"{out}/ranks")
    return ranks.select(F.col("key").cast("bigint").alias("page_id"), F.col("value").cast("double").alias("rank"))


def link_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components of the link graph, labelled by the smallest page id."""
    kept = _parsed(spark, folder).kept
    cc = graph.connected_components(vertices_of(kept), edges_of(kept))
    return cc.select(F.col("id").alias("page_id"), "component")


def link_hops_from_top_page(spark: SparkSession, folder: str, source: int = HOPS_SOURCE) -> DataFrame:
    """Fewest link hops from page ``source`` to every page (NULL when unreachable)."""
    kept = _parsed(spark, folder).kept
    hops = graph.shortest_paths(vertices_of(kept), edges_of(kept), source)
    return hops.select(F.col("id").alias("page_id"), "distance")


def related_pages(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    """For every page the ``k`` pages most alike in who links to them; malformed lines go to quarantine."""
    out = out or run_folder(spark, "related_pages")
    kept = stage_lines(_parsed(spark, folder), f"{out}/lines").kept
    return most_related(edges_of(kept), k)


def site_structure(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each page's strong component, and its zone: in the largest one, leading into it, led to from it, or apart.

    Malformed lines go to quarantine.  Fails rather than return a partial result.
    """
    out = out or run_folder(spark, "site_structure")
    kept = stage_lines(_parsed(spark, folder), f"{out}/lines").kept
    pages, edges = vertices_of(kept), edges_of(kept).select("src", "dst")
    components = graph.strongly_connected_components(pages, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("pages"))
    core = sizes.orderBy(F.desc("pages"), "component").first()
    if core is None:
        return components.select(F.col("id").alias("page_id"), "component", F.lit("other").alias("zone"))
    led_to = graph.shortest_paths(pages, edges, core["component"]).where("distance IS NOT NULL")
    leading = graph.shortest_paths(pages, edges.toDF("dst", "src"), core["component"]).where("distance IS NOT NULL")
    zone = (
        F.when(F.col("component") == core["component"], "core")
        .when(F.col("leads").isNotNull(), "in")
        .when(F.col("led").isNotNull(), "out")
        .otherwise("other")
    )
    marked = components.join(leading.select("id", F.col("distance").alias("leads")), "id", "left")
    marked = marked.join(led_to.select("id", F.col("distance").alias("led")), "id", "left")
    return marked.select(F.col("id").alias("page_id"), "component", zone.alias("zone"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over tables registered by name.

LINKS_SQL = r"""
WITH toks AS (
  SELECT line_id, regexp_extract_all(text, '[^:\t\n\x0B\f\r ]+') AS t FROM link_lines
), kept AS (
  SELECT line_id, t FROM toks
  WHERE len(t) > 0
    AND len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0
), parsed AS (
  SELECT line_id, CAST(t[1] AS BIGINT) AS src, list_transform(t[2:], lambda x: CAST(x AS BIGINT)) AS targets FROM kept
)
"""

LINK_LIST_INGEST_SQL = LINKS_SQL + "SELECT line_id, src, unnest(targets) AS dst FROM parsed"

LINK_LIST_EXPORT_SQL = LINKS_SQL + """, pages AS (
  SELECT src, list_sort(flatten(list(targets))) AS targets FROM parsed GROUP BY src
)
SELECT src AS page_id, len(targets) AS links,
       src || ':' || array_to_string(list_transform(targets, lambda x: ' ' || x), '') AS line
FROM pages
"""

_PAGES = LINKS_SQL + r""", links AS (SELECT line_id, src, unnest(targets) AS dst FROM parsed),
pages AS (SELECT src AS page_id FROM parsed UNION SELECT dst FROM links),
indeg AS (
  SELECT p.page_id, count(l.dst) AS n FROM pages p LEFT JOIN links l ON l.dst = p.page_id GROUP BY p.page_id
),
outdeg AS (
  SELECT p.page_id, count(l.src) AS n FROM pages p LEFT JOIN links l ON l.src = p.page_id GROUP BY p.page_id
),
members AS (SELECT DISTINCT TRY_CAST(trim(member) AS BIGINT) AS page_id FROM league WHERE TRY_CAST(trim(member) AS BIGINT) IS NOT NULL),
member_n AS (
  SELECT dst AS page_id, count(*) AS n FROM links WHERE dst IN (SELECT page_id FROM members) GROUP BY dst
)
"""

PAGE_IN_DEGREES_SQL = _PAGES + "SELECT page_id, n FROM indeg"
OUT_DEGREES_SQL = _PAGES + "SELECT page_id, n FROM outdeg"
ORPHAN_PAGES_SQL = _PAGES + "SELECT page_id FROM indeg WHERE n = 0"
DANGLING_PAGES_SQL = _PAGES + "SELECT page_id FROM outdeg WHERE n = 0"
TOP_POPULAR_LINKS_SQL = _PAGES + (
    "SELECT page_id, n FROM indeg ORDER BY n DESC, CAST(page_id AS VARCHAR) DESC LIMIT 10"
)
LEAGUE_IN_DEGREE_SQL = _PAGES + "SELECT page_id, n FROM member_n"
LINKS_INTO_LEAGUE_SQL = _PAGES + "SELECT src, dst FROM links WHERE dst IN (SELECT page_id FROM members)"
POPULARITY_LEAGUE_SQL = _PAGES + (
    "SELECT page_id, CAST(rank() OVER (ORDER BY n) - 1 AS BIGINT) AS rank FROM member_n"
)
IN_DEGREE_HISTOGRAM_SQL = _PAGES + "SELECT n, count(*) AS pages FROM indeg GROUP BY n"
PAGE_POPULARITY_RANK_SQL = _PAGES + (
    "SELECT page_id, n, CAST(rank() OVER (ORDER BY n) - 1 AS BIGINT) AS rank FROM indeg"
)

LINK_GRAPH_COMPONENTS_SQL = _PAGES + r""", und AS (
  SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM links UNION ALL SELECT dst, src FROM links) WHERE a <> b
), cc AS (
  WITH RECURSIVE lab(id, label) USING KEY (id) AS (
    SELECT page_id, page_id FROM pages
    UNION
    SELECT u.b, min(lab.label) FROM lab JOIN und u ON u.a = lab.id
    JOIN recurring.lab AS cur ON cur.id = u.b
    GROUP BY u.b, cur.label HAVING min(lab.label) < cur.label
  ) SELECT id, label FROM lab
)
SELECT id AS page_id, label AS component FROM cc
"""

LINK_HOPS_FROM_TOP_PAGE_SQL = _PAGES + r""", hops AS (
  WITH RECURSIVE dist(id, d) USING KEY (id) AS (
    SELECT page_id, 0::BIGINT FROM pages WHERE page_id = 1
    UNION
    SELECT l.dst, min(dist.d + 1) FROM dist JOIN links l ON l.src = dist.id
    LEFT JOIN recurring.dist AS cur ON cur.id = l.dst
    GROUP BY l.dst, cur.d HAVING cur.d IS NULL OR min(dist.d + 1) < cur.d
  ) SELECT id, d FROM dist
)
SELECT p.page_id, h.d AS distance FROM pages p LEFT JOIN hops h ON h.id = p.page_id
"""

RELATED_PAGES_SQL = LINKS_SQL + """, links AS (SELECT DISTINCT src, unnest(targets) AS dst FROM parsed),
sources AS (SELECT dst, count(*) AS n FROM links GROUP BY dst),
pairs AS (
  SELECT a.dst AS page_id, b.dst AS related_id, count(*) AS shared
  FROM links a JOIN links b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL
), alike AS (
  SELECT page_id, related_id, shared, shared / (p.n + r.n - shared) AS similarity
  FROM pairs JOIN sources p ON p.dst = page_id JOIN sources r ON r.dst = related_id
)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, CAST(related_id AS VARCHAR) DESC) AS INTEGER) AS rank,
       related_id, shared, similarity
FROM alike QUALIFY rank <= 10
"""
