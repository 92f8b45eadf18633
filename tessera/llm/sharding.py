"""Balanced shards by best-fit-decreasing bin packing of indivisible groups.

Rows with equal texts form a group that stays in one shard.  Groups are packed
by size, largest first, each into the shard whose remaining capacity is the
tightest that still holds it.  Groups too small to matter alone are packed
together in hashed parcels, so the driver places a number of items that
depends on the number of shards and never on the number of rows.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import read_corpus_table, settled
from tessera.operators.broadcast import broadcast_known

# A group above one part in this many of a shard's fair share is packed alone.
PARCELS_PER_SHARD = 100
# Rows that are numbered together in one task.
ROWS_PER_BUCKET = 200_000


class CapacityTree:
    """Shards ordered by remaining capacity in a balanced search tree (a treap)."""

    def __init__(self, seed: int = 7):
        self.root, self.random = None, random.Random(seed)

    def _split(self, node, key):
        """The nodes below ``key`` and the rest."""
        if node is None:
            return None, None
        priority, own, left, right = node
        if own < key:
            below, rest = self._split(right, key)
            return (priority, own, left, below), rest
        below, rest = self._split(left, key)
        return below, (priority, own, rest, right)

    def _merge(self, left, right):
        if left is None or right is None:
            return left or right
        if left[0] > right[0]:
            return (*left[:3], self._merge(left[3], right))
        return (*right[:2], self._merge(left, right[2]), right[3])

    def add(self, remaining: int, shard: int) -> None:
        below, rest = self._split(self.root, (remaining, shard))
        self.root = self._merge(self._merge(below, (self.random.random(), (remaining, shard), None, None)), rest)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the shard with the least remaining capacity of at least ``size``."""
        below, rest = self._split(self.root, (size, -1))
        if rest is None:
            return None
        least = rest
        while least[2] is not None:
            least = least[2]
        _, after = self._split(rest, (least[1][0], least[1][1] + 1))
        self.root = self._merge(below, after)
        return least[1]


def best_fit(sizes: list[int], shards: list[int], capacity: int) -> list[int] | None:
    """The shard of every item, sizes given in falling order; None where an item no longer fits."""
    tree, placed = CapacityTree(), []
    for shard in shards:
        tree.add(capacity, shard)
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            return None
        tree.add(found[0] - size, found[1])
        placed.append(found[1])
    return placed


def pack(sizes: list[int], shards: int) -> list[int]:
    """The shard of every item under the least common capacity that best fit finds, sizes in falling order.

    An item larger than a fair share of what is left has a shard to itself.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], list(range(alone, shards))
    low, high = left // len(free), left + 1
    step = max(1, low // 1000)
    found = None
    while found is None:  # widen quickly, then narrow down
        high = low + step
        found = best_fit(rest, free, high)
        low, step = (low, step) if found else (high, 2 * step)
    while high - low > max(1, left // len(free) // 20_000):
        middle = (low + high) // 2
        better = best_fit(rest, free, middle)
        low, high, found = (low, middle, better) if better is not None else (middle, high, found)
    return list(range(alone)) + found


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 16 for the row; a null text is an
    empty one.  Shards have nearly equal total sizes, save where one group is
    larger than a fair share.  ``slot`` numbers the rows of a shard from 0
    without gaps.  Repeated and null ids keep their rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = settled(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 16).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(text.cast("binary")).alias("text_group"),
        )
    )
    groups = settled(rows.groupBy("text_group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    total, n_rows = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    parcels = shards * PARCELS_PER_SHARD
    parcel = F.pmod(F.xxhash64("text_group"), F.lit(parcels)).cast("string")
    item = F.when(F.col("size") * parcels > total, F.col("text_group")).otherwise(parcel)
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).collect()  # at most 2 * parcels rows
    items.sort(key=lambda r: (-r["size"], r["item"]))
    placed = list(zip([r["item"] for r in items], pack([r["size"] for r in items], shards) if items else []))
    spark = docs.sparkSession
    where = broadcast_known(spark.createDataFrame(placed, "item string, shard int"), 2 * parcels)
    large = broadcast_known(where.select(F.col("item").alias("text_group"), F.col("shard").alias("own")), 2 * parcels)
    buckets = n_rows // (shards * ROWS_PER_BUCKET) + 1
    spread = (
        rows.join(large, "text_group", "left")
        .withColumn("item", parcel)
        .join(where, "item", "left")
        .withColumn("shard", F.coalesce("own", "shard"))
        .withColumn("bucket", F.pmod(F.xxhash64(id_col, "text_group"), F.lit(buckets)))
    )
    counts = spread.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "bucket").orderBy(id_col, "text_group")
    return (
        spread.withColumn("place", F.row_number().over(order))
        .join(broadcast_known(offsets, shards * buckets), ["shard", "bucket"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's place in shards of nearly equal size in bytes."""
    return shard_by_size(read_corpus_table(spark, folder, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
