"""Iterative graph algorithms as DataFrame loops: components and shortest paths.

Every round is a join of the vertices that changed in the previous round (the
frontier) with the edge table, a ``min`` per target and a join with the
current state.  Only vertices whose value strictly improved go on, as in a
vertex program that votes to halt.  Each round checkpoints its improvements to the
shared checkpoint folder, so plans stay short and survive executor loss; the
driver only learns whether anything changed.  Reaching ``max_rounds`` raises
instead of returning a partial answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

DEFAULT_MAX_ROUNDS = 1000


class RoundLimitReached(RuntimeError):
    """An iterative job needed more rounds than allowed; no partial result is returned."""


def _settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (cutting its lineage) and keep it cached for the next round."""
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def _placed(df: DataFrame, key: str) -> DataFrame:
    """Keep ``df`` dealt and sorted by ``key``, so that joins on it in later rounds move only the other side."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)


def _release(*frames: DataFrame) -> None:
    for df in frames:
        df.unpersist()


class _Least:
    """The least value per id, as a settled table and the improvements settled since.

    A round adds only what it improved; after ``MERGE_AFTER`` rounds the parts
    become one table again.
    """

    MERGE_AFTER = 10

    def __init__(self, rows: DataFrame, value: str):
        self.parts, self.value = [_settle(rows)], value

    def rows(self) -> DataFrame:
        """All values, older ones of an id included."""
        return reduce(DataFrame.unionByName, self.parts)

    def current(self) -> DataFrame:
        if len(self.parts) == 1:
            return self.parts[0]
        return self.rows().groupBy("id").agg(F.min(self.value).alias(self.value))

    def add(self, improved: DataFrame) -> None:
        self.parts.append(improved)
        if len(self.parts) > self.MERGE_AFTER:
            merged = _settle(self.current())
            _release(*self.parts[:-1])
            self.parts = [merged]

    def release(self) -> DataFrame:
        """The final values, read from the checkpoints; cached copies go."""
        _release(*self.parts)
        return self.current()


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(a, b)`` pairs with both directions of every non-loop edge.

    Repeats are dropped in each task before the shuffle, which spreads the
    edges of a hub over all partitions.
    """
    ends = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    both = edges.where(F.col(src) != F.col(dst)).select(F.inline(F.array(ends(src, dst), ends(dst, src))))
    return both.distinct()


def _least_sender(ids: DataFrame, adj: DataFrame, max_rounds: int, shortcut: bool = True) -> DataFrame:
    """``(id, label)``: the least id from which a path of ``adj`` leads to ``id``, itself included.

    ``adj`` has distinct pairs ``(a, b)``, where ``a`` sends its label to ``b``.
    """
    adj = _placed(adj, "a")
    least_nbr = adj.groupBy("b").agg(F.min("a").alias("m"))
    labels = _Least(
        ids.join(least_nbr, F.col("id") == F.col("b"), "left")
        .select("id", F.least(F.col("id"), F.coalesce(F.col("m"), F.col("id"))).alias("label")),
        "label",
    )
    frontier = labels.current().where(F.col("label") < F.col("id"))
    for round_no in range(max_rounds):
        # Later frontiers are the previous round's improvements, already known non-empty.
        if round_no == 0 and frontier.isEmpty():
            break
        offers = (
            frontier.join(adj, frontier["id"] == adj["a"])
            .groupBy(adj["b"].alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        improved = (
            offers.join(labels.rows(), "id")
            .groupBy("id")
            .agg(F.min("offer").alias("offer"), F.min("label").alias("label"))
            .where(F.col("offer") < F.col("label"))
            .select("id", F.col("offer").alias("label"))
        )
        if shortcut:
            parents = labels.rows().select(F.col("id").alias("_parent"), F.col("label").alias("_up"))
            improved = (
                improved.join(parents, F.col("label") == F.col("_parent"), "left")
                .groupBy("id")
                .agg(F.least(F.min("label"), F.min("_up")).alias("label"))
            )
        frontier = _settle(improved)
        if frontier.isEmpty():
            break
        labels.add(frontier)
    else:
        raise RoundLimitReached(f"labels did not settle within {max_rounds} rounds")
    _release(frontier, adj)
    return labels.release()


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    id_col: str = "id",
    shortcut: bool = True,
) -> DataFrame:
    """``(id, component)``: weakly connected components labelled by their smallest id.

    Edges count in both directions.  Labels start at the least of a vertex's
    own id and its neighbours' ids; afterwards only vertices whose label dropped
    send it to their neighbours.  With ``shortcut`` every vertex whose label
    dropped also takes its new label's own label (pointer jumping), so a chain
    of length L settles in about log L rounds instead of L.  Labels are always
    ids of the same component and never grow, so the loop stops at the exact
    fixed point either way.
    """
    checkpoint_root(vertices.sparkSession)
    adj = _settle(undirected(edges))
    labels = _least_sender(vertices.select(F.col(id_col).alias("id")), adj, max_rounds, shortcut)
    _release(adj)
    return labels.withColumnRenamed("label", "component")


def strongly_connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``(id, component)``: vertices that can reach each other, labelled by their smallest id.

    Every vertex learns the first vertex that reaches it and the first that it
    reaches.  Where both are the same vertex, that vertex stands for its component.
    Members of one component agree in both, so edges between vertices that
    differ in either are dropped, and the rest goes through another pass.  The
    best connected vertices come first, so that the first pass settles the core
    of every part of the graph, however many parts there are.
    """
    checkpoint_root(vertices.sparkSession)
    links = _settle(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    end = lambda v, out: F.struct(F.col(v).alias("id"), F.lit(out).alias("out"), F.lit(1 - out).alias("into"))
    degrees = links.select(F.inline(F.array(end("src", 1), end("dst", 0)))).groupBy("id").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    ordered = vertices.select("id").join(degrees, "id", "left").orderBy(F.least("out", "into").desc_nulls_last(), "id")
    places = _settle(ordered.select("id", F.monotonically_increasing_id().alias("place")))
    place_of = lambda v: places.select(F.col("id").alias(v), F.col("place").alias(f"{v}_place"))
    placed = links.join(place_of("src"), "src").join(place_of("dst"), "dst")
    left, found = places.select(F.col("place").alias("id")), []
    numbered = _settle(placed.select(F.col("src_place").alias("src"), F.col("dst_place").alias("dst")))
    _release(links)
    links = numbered
    for _ in range(max_rounds):
        if links.isEmpty():
            break
        reached_by = _least_sender(left, links.toDF("a", "b"), max_rounds).withColumnRenamed("label", "from")
        reaches = _least_sender(left, links.toDF("b", "a").select("a", "b"), max_rounds).withColumnRenamed("label", "to")
        labelled = _settle(reached_by.join(reaches, "id"))
        found.append(labelled.where(F.col("from") == F.col("to")).select("id", F.col("from").alias("first")))
        left = labelled.where(F.col("from") != F.col("to"))
        inner = _settle(
            links.join(left.toDF("src", "from", "to"), "src").join(left.toDF("dst", "from", "to"), ["dst", "from", "to"]).select("src", "dst")
        )
        _release(links, labelled)
        links, left = inner, left.select("id")
    if not links.isEmpty():
        raise RoundLimitReached(f"strong components did not settle within {max_rounds} passes")
    # Without edges among them, each of the others is a component of its own.
    found.append(left.select("id", F.col("id").alias("first")))
    settled = places.join(reduce(DataFrame.unionByName, found).toDF("place", "first"), "place")
    least = settled.groupBy("first").agg(F.min("id").alias("component"))
    components = settled.join(least, "first").select("id", "component").checkpoint()
    _release(links, places)
    return components


def shortest_paths(
    vertices: DataFrame,
    edges: DataFrame,
    source: int,
    weight: str | Column | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    id_col: str = "id",
    unreachable: int | float | None = None,
) -> DataFrame:
    """``(id, distance)``: least total weight along edge direction from ``source``.

    Without ``weight`` every edge costs 1 and distances are hop counts
    (``bigint``); with it they are sums of the non-negative weights
    (``double``).  Parallel edges reduce to the lightest one.  Unreachable
    vertices, and all vertices when ``source`` is not one, get NULL, or the
    ``unreachable`` sentinel when one is given (such as 2147483647).
    """
    checkpoint_root(vertices.sparkSession)
    if weight is None:
        cost = F.lit(1).cast("bigint")
        zero = F.lit(0).cast("bigint")
    else:
        cost = (F.col(weight) if isinstance(weight, str) else weight).cast("double")
        zero = F.lit(0.0)
    out = _placed(edges.select("src", "dst", cost.alias("w")).groupBy("src", "dst").agg(F.min("w").alias("w")), "src")
    ids = vertices.select(F.col(id_col).alias("id"))
    dist = _Least(ids.where(F.col("id") == F.lit(source)).select("id", zero.alias("d")), "d")
    frontier = dist.current()
    for round_no in range(max_rounds):
        if round_no == 0 and frontier.isEmpty():
            break
        offers = (
            frontier.join(out, frontier["id"] == out["src"])
            .groupBy(out["dst"].alias("id"))
            .agg(F.min(F.col("d") + F.col("w")).alias("offer"))
        )
        if weight is None:
            # Breadth-first: every vertex reached for the first time is final.
            improved = offers.join(dist.rows(), "id", "left_anti")
        else:
            improved = (
                offers.join(dist.rows(), "id", "left")
                .groupBy("id")
                .agg(F.min("offer").alias("offer"), F.min("d").alias("d"))
                .where(F.col("d").isNull() | (F.col("offer") < F.col("d")))
            )
        frontier = _settle(improved.select("id", F.col("offer").alias("d")))
        if frontier.isEmpty():
            break
        dist.add(frontier)
    else:
        raise RoundLimitReached(f"shortest paths did not converge within {max_rounds} rounds")
    _release(out, frontier)
    reached = dist.release()
    distance = F.col("d")
    if unreachable is not None:
        distance = F.coalesce(distance, F.lit(unreachable).cast("bigint" if weight is None else "double"))
    return ids.join(reached, "id", "left").select("id", distance.alias("distance"))
