"""PageRank as a sum over walks, with a bound on the error of every page.

A page's rank is the sum of terms, one per number of links followed: the first
term is what a page gets without any link, and each further one passes the last
term along the links, damped.  Links of a page to itself are solved in closed
form, as they would keep a term alive for long.  Once every page's term shrinks
by nearly the same factor from round to round, what is still to come is close to
a geometric series.  Its total is known, because all ranks sum to 1, and the
spread of the factors bounds the error of each page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.operators.graph import DEFAULT_MAX_ROUNDS, RoundLimitReached, _placed, _release, _settle
from tessera.session import checkpoint_root

# A checkpoint forgets how its rows were dealt, and without one the plan doubles with every round.
ROUNDS_PER_CHECKPOINT = 4


def _rest(factor: float) -> float:
    """The sum of a geometric series after its first term, which is 1."""
    return factor / (1 - factor) if factor < 1 else float("inf")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-4,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """``(id, rank)`` of every vertex, each within ``tolerance`` of the exact rank, relative to it.

    ``edges`` has ``src`` and ``dst``, both among the ``id`` of ``vertices``;
    repeated edges count each time.  The rank of vertices without outgoing
    edges is spread over all vertices.  Ranks are positive and sum to 1.
    Raises ``RoundLimitReached`` when ``max_rounds`` don't suffice.
    """
    checkpoint_root(vertices.sparkSession)
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    degrees = counted.groupBy("src").agg(F.sum("n").alias("degree"), F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))).alias("loops"))
    links = _placed(
        counted.where(F.col("src") != F.col("dst")).join(degrees, "src").select("src", "dst", (F.col("n") / F.col("degree")).alias("share")), "src"
    )
    kept = damping / (1 - damping * F.coalesce(F.col("loops") / F.col("degree"), F.lit(0.0)))
    pages = _settle(
        vertices.select("id").join(degrees, F.col("id") == F.col("src"), "left").select("id", F.col("src").isNull().alias("ends"), kept.alias("damping"))
    )
    n_pages = pages.count()
    if n_pages == 0:
        return pages.select("id", F.lit(0.0).alias("rank"))
    first = (1 - damping) / damping / n_pages * F.col("damping")
    state = _placed(pages.select("*", first.alias("rank"), first.alias("term")), "id")
    ended = F.coalesce(F.sum(F.when(F.col("ends"), F.col("term"))), F.lit(0.0))
    stuck = state.agg(ended).first()[0]
    for round_no in range(1, max_rounds + 1):
        passed = state.join(links, state["id"] == links["src"]).groupBy("dst").agg(F.sum(F.col("term") * F.col("share")).alias("got"))
        term = F.col("damping") * (F.coalesce("got", F.lit(0.0)) + stuck / n_pages)
        following = (
            state.join(passed, state["id"] == passed["dst"], "left")
            .select("id", "ends", "damping", "rank", F.col("term").alias("last"), term.alias("term"))
            .withColumn("rank", F.col("rank") + F.col("term"))
        )
        renewed = round_no % ROUNDS_PER_CHECKPOINT == 0
        following = _placed(following.checkpoint(), "id") if renewed else following.persist(StorageLevel.MEMORY_AND_DISK)
        factor = F.when(F.col("last") > 0, F.col("term") / F.col("last"))
        least, most, largest, smallest, known, latest, stuck = following.agg(
            F.min(factor), F.max(factor), F.max(F.col("term") / F.col("rank")), F.min("rank"), F.sum("rank"), F.sum("term"), ended
        ).first()
        _release(state)
        state = following
        missing = max(1 - known, 0.0)
        ahead = missing / latest if latest else 0.0
        by_factor = max(_rest(most) - ahead, ahead - _rest(least)) * largest if latest else 0.0
        if min(by_factor, missing / smallest) <= tolerance:
            break
    else:
        raise RoundLimitReached(f"ranks did not settle within {max_rounds} rounds")
    ranks = state.select("id", (F.col("rank") + ahead * F.col("term")).alias("rank")).checkpoint()
    _release(links, pages, state)
    return ranks
