"""URL filtering that follows redirects and canonical links.

Rules decide the URLs they fit.  All addresses of one page (its redirect
targets, its canonical link and the plain form of its URL) are connected
components of one graph, and a decision made for one address reaches its
aliases.  Where addresses of a page are both allowed and blocked by rules, the
explicit allowance wins.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tessera.llm.corpus import ascii_lower, read_corpus_table, settled
from tessera.operators.graph import connected_components

# (verdict, host with all its subdomains, start of the path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, null where none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    # Later tests are made first; at equal length the longer host wins.
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def plain_form(url: Column) -> Column:
    """The address that a site's usual redirects lead to.

    Scheme, a leading ``www.`` or ``m.``, the fragment, and a final slash or
    ``.html`` of the path are dropped.  A URL without ``://`` stands for itself.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(\.html|/)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(host, path, query)).otherwise(url)


@F.pandas_udf(ArrayType(StringType()))
def resolved(urls: pd.Series, links: pd.Series) -> pd.Series:
    """The addresses that links written on a page stand for; those that stand for none are left out."""

    def one(url: str, link: str) -> str:
        try:
            return urljoin(url, link)
        except ValueError:
            return ""

    return pd.Series([[a for link in found if "://" in (a := one(url, link))] for url, found in zip(urls, links)], dtype=object)


def declared_links(url: Column, html: Column) -> Column:
    """What a page names as its canonical link or redirects to at once, as written there; null without any."""
    canonical = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    found = F.array(
        F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    written = F.filter(found, lambda x: x != "")
    return F.when(url.isNotNull() & (F.size(written) > 0), written)


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``(id_col, host, path, rule, verdict, page)`` for every row of ``pages``.

    A URL that a rule fits takes the rule's verdict.  Any other takes that of
    its aliases, allow before block, and is allowed where they have none.  A
    linked address is judged by the rules too, whether or not it is itself
    among ``pages``.  ``page`` names the group of aliases; it is null for a null
    URL, which is allowed.  Repeated rows keep their rows.
    """
    url = F.col(url_col)
    read = settled(
        pages.select(
            F.col(id_col),
            host_of(url).alias("host"),
            path_of(url).alias("path"),
            plain_form(url).alias("form"),
            url.alias("url"),
            declared_links(url, F.col(html_col)).alias("links"),
        ).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    )
    # Only pages that declare a link pass through Python.
    linking = read.where(F.col("links").isNotNull()).select("form", F.explode(resolved("url", "links")).alias("to"))
    to = F.col("to")
    links = settled(
        linking.select(
            F.col("form").alias("src"), plain_form(to).alias("dst"), fitting_rule(host_of(to), path_of(to), rules)["verdict"].alias("verdict")
        ).distinct()
    )
    edges = links.where(F.col("src") != F.col("dst")).select("src", "dst")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = settled(connected_components(ends, edges).select(F.col("id").alias("form"), F.col("component").alias("page")))
    grouped = lambda rows: rows.join(groups, "form", "left").withColumn("page", F.coalesce("page", "form"))
    placed = grouped(read.drop("url", "links"))
    # A form has few verdicts however many rows share it, so these are combined before they are placed.
    on_pages = read.where(F.col("fit").isNotNull()).select("form", F.col("fit.verdict").alias("verdict"))
    on_targets = links.where(F.col("verdict").isNotNull()).select(F.col("dst").alias("form"), "verdict")
    decided = grouped(on_pages.unionByName(on_targets).distinct()).groupBy("page").agg(F.min("verdict").alias("inherited"))  # "allow" sorts first
    verdict = F.coalesce("fit.verdict", "inherited", F.lit("allow"))
    return placed.join(decided, "page", "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "page"
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(read_corpus_table(spark, folder, "pages")).drop("page")
