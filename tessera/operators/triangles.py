"""Triangles of an undirected graph, counted without pairing all neighbours of a hub.

Every edge points from the end with fewer neighbours to the other one.  No
vertex then has more than about the square root of twice the number of edges in
outgoing edges, and every triangle is found once: as a vertex that both ends of
an edge point to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import _settle, undirected
from tessera.session import checkpoint_root

# Vertices that receive this share of all edges are joined by broadcast; there are at most as many,
# and their own edges lead only to the few vertices with as many neighbours.
CROWDED_SHARE = 1000


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles)`` for every row of ``vertices``.

    ``edges`` has ``src`` and ``dst``; direction, repeats and loops don't matter.
    """
    checkpoint_root(vertices.sparkSession)
    pairs = _settle(undirected(edges))
    degrees = _settle(pairs.groupBy("a").agg(F.count(F.lit(1)).alias("neighbours")))
    ends = pairs.where("a < b").join(degrees.toDF("a", "na"), "a").join(degrees.toDF("b", "nb"), "b")
    rising = F.col("na") <= F.col("nb")
    pointed = ends.select(F.when(rising, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(rising, F.col("b")).otherwise(F.col("a")).alias("high"))
    lists = _settle(pointed.groupBy("low").agg(F.collect_list("high").alias("targets")))

    # Each edge carries the targets of its low end to those of its high end.
    meeting = lists.where(F.size("targets") > 1).select("low", F.explode("targets").alias("high"), "targets")
    received = _settle(meeting.groupBy("high").agg(F.count(F.lit(1)).alias("n")))
    total = received.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = lists.toDF("high", "further").join(received, "high")
    is_crowded = F.col("n") * CROWDED_SHARE >= total
    crowded = F.broadcast(found.where(is_crowded))
    busy = F.broadcast(received.where(is_crowded))
    met = meeting.join(crowded, "high").unionByName(meeting.join(busy, "high", "left_anti").join(found.where(~is_crowded), "high"))
    closed = met.select("low", "high", F.array_intersect("targets", "further").alias("third")).where(F.size("third") > 0)
    one = lambda v, n: F.struct(v.alias("id"), n.cast("bigint").alias("n"))
    corners = F.concat(
        F.array(one(F.col("low"), F.size("third")), one(F.col("high"), F.size("third"))), F.transform("third", lambda v: one(v, F.lit(1)))
    )
    triangles = closed.select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("triangles"))
    counted = vertices.select("id").join(degrees.withColumnRenamed("a", "id"), "id", "left").join(triangles, "id", "left")
    return counted.na.fill(0, ["neighbours", "triangles"])
