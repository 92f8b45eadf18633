"""Link-graph statistics: degrees, orphans, popularity ranks and league membership.

Inputs are the kept lines of a link list, ``(line_id, src, targets)``.  Degree
counts are one shuffle on the page id with map-side combining, which absorbs
hub pages that appear on nearly every line.  Ranks by count go through the
histogram of counts, which is far smaller than the page set, so no window ever
spans all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.broadcast import bounded_broadcast


def _counted(kept: DataFrame, for_source: Column, for_target: int) -> DataFrame:
    """``(page_id, c)`` for the source and every target of each line, read once."""
    part = lambda page, c: F.struct(page.alias("page_id"), c.cast("bigint").alias("c"))
    targets = F.transform("targets", lambda t: part(t, F.lit(for_target)))
    return kept.select(F.inline(F.concat(F.array(part(F.col("src"), for_source)), targets)))


def in_degree(kept: DataFrame) -> DataFrame:
    """``(page_id, n)``: links into every page, 0 for pages only seen as sources."""
    return _counted(kept, F.lit(0), 1).groupBy("page_id").agg(F.sum("c").alias("n"))


def out_degree(kept: DataFrame) -> DataFrame:
    """``(page_id, n)``: links out of every page over all its lines, 0 for target-only pages."""
    return _counted(kept, F.size("targets"), 0).groupBy("page_id").agg(F.sum("c").alias("n"))


def orphan_pages(kept: DataFrame) -> DataFrame:
    """Pages no link points to (a self-link counts as a link)."""
    return in_degree(kept).where(F.col("n") == 0).select("page_id")


def dangling_pages(kept: DataFrame) -> DataFrame:
    """Pages that are the source of no link."""
    return out_degree(kept).where(F.col("n") == 0).select("page_id")


def member_ids(league: DataFrame, col: str = "member") -> DataFrame:
    """Member page ids as integers; entries that are not ids are ignored.

    A member listed twice counts once wherever members are used, because they
    are only ever the right side of a semi join.
    """
    return league.select(F.trim(F.col(col)).try_cast("bigint").alias("page_id")).where(F.col("page_id").isNotNull())


def links_to_members(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Links whose target is a member; the member list is broadcast when small."""
    m = bounded_broadcast(members.select(F.col("page_id").alias("_member")))
    return edges.join(m, edges["dst"] == m["_member"], "left_semi")


def member_in_degree(edges: DataFrame, members: DataFrame) -> DataFrame:
    """``(page_id, n)`` for members with at least one incoming link."""
    return (
        links_to_members(edges, members)
        .groupBy(F.col("dst").alias("page_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rank_by_count(counts: DataFrame, n: str = "n") -> DataFrame:
    """``counts`` plus ``rank``: how many rows have a strictly smaller ``n``.

    Ties share a rank and leave a gap (2, 5, 5, 9 give 0, 1, 1, 3).  Computed
    from the histogram of ``n``: one row per distinct count, a running sum over
    it, then a join back on ``n``.  The histogram is derived from the data, so
    the join carries no hint: adaptive execution broadcasts it once its size is
    known, and otherwise splits the skewed join partitions of popular counts.
    """
    hist = counts.groupBy(n).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = hist.select(
        n,
        F.coalesce(
            F.sum("_rows").over(Window.orderBy(n).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("bigint").alias("rank"),
    )
    return counts.join(ranks, n)


def top_linked_pages(degrees: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages greatest by ``(n, id as a decimal string)``: 9 beats 10 at the cut-off."""
    return degrees.orderBy(F.col("n").desc(), F.col("page_id").cast("string").desc()).limit(k)


def degree_histogram(degrees: DataFrame, label: str = "pages") -> DataFrame:
    """``(n, label)``: how many pages have each degree."""
    return degrees.groupBy("n").agg(F.count(F.lit(1)).alias(label))
