"""Near-duplicate documents by SimHash fingerprints joined on pigeonhole blocks.

A fingerprint's bits are cut into six blocks.  Two fingerprints that differ in
at most three bits agree in three whole blocks at least, so joining on every
choice of three blocks finds every close pair, and the Hamming distance then
decides.  Equal fingerprints are merged first, so copies never form pairs.
Block keys shared by very many fingerprints are narrowed by cutting the
remaining bits in the same way, which keeps the answer exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.corpus import in_slices, read_corpus_table, settled
from tessera.operators.broadcast import bounded_broadcast
from tessera.operators.graph import connected_components

BLOCKS = 6
# A block key with more fingerprints than this is narrowed by further blocks.
CROWDED = 1000
# Crowded keys are told from one fingerprint in so many; narrowing a key or not finds the same pairs.
COUNTED_OF = 16


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``(id_col, fingerprint)``: the 64-bit SimHash of every whole text.

    Words are runs of anything but ASCII whitespace, with A to Z lower-cased.
    Each shingle of ``shingle_words`` words votes with its XXH64 hash (seed 42);
    a text with fewer words is one shingle, and one without words (null too)
    has fingerprint 0.
    """

    def fingerprint(text: bytes | None) -> int:
        import xxhash

        words = (text or b"").lower().split()
        if not words:
            return 0
        count = max(1, len(words) - shingle_words + 1)
        hashed = xxhash.xxh64_intdigest
        votes = np.zeros(64, dtype=np.int64)
        for at in range(0, count, 65536):
            part = range(at, min(count, at + 65536))
            hashes = np.array([hashed(b" ".join(words[i : i + shingle_words]), 42) for i in part], dtype="<u8")
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            made = pa.array([fingerprint(t) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), made], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        tasks, f"`{id_col}` {kind}, fingerprint bigint"
    )


def block_masks(bits: list[int], max_distance: int, blocks: int = BLOCKS) -> list[int]:
    """Masks of which one at least hides every difference of ``max_distance`` of the given bits."""
    groups = np.array_split(np.array(bits, dtype=object), blocks)
    return [sum(1 << b for g in kept for b in g) for kept in combinations(groups, blocks - max_distance)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masked(values: DataFrame, masks: Column) -> DataFrame:
    return values.withColumn("mask", F.explode(masks)).withColumn("key", F.col("value").bitwiseAND(F.col("mask")))


def close_pairs(
    values: DataFrame, max_distance: int = 3, blocks: int = BLOCKS, crowded: int = CROWDED
) -> DataFrame:
    """``(a, b)`` with ``a < b``: all pairs of the distinct 64-bit ``value`` that differ in 1 to ``max_distance`` bits.

    A pair is listed once for each block key that its two values share.
    """
    outer = block_masks(list(range(64)), max_distance, blocks)
    masks = F.array(*[F.lit(_signed(m)) for m in outer])
    keyed = _masked(values.select("value"), masks)
    some = values.select("value").where(F.pmod(F.xxhash64("value"), F.lit(COUNTED_OF)) == 0)
    counted = _masked(some, masks).groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"))
    full = settled(counted.where(F.col("n") * COUNTED_OF > crowded).select("mask", "key"))
    if not full.isEmpty():
        full = bounded_broadcast(full)
        narrower = lambda mask: block_masks([b for b in range(64) if not mask >> b & 1], max_distance, blocks)
        inner = F.create_map(
            *[
                part
                for m in outer
                for part in (F.lit(_signed(m)), F.array(*[F.lit(_signed(m | x)) for x in narrower(m)]))
            ]
        )
        narrowed = keyed.join(full, ["mask", "key"], "left_semi").select("value", inner[F.col("mask")].alias("masks"))
        keyed = keyed.join(full, ["mask", "key"], "left_anti").unionByName(_masked(narrowed, F.col("masks")).drop("masks"))
    left, right = keyed.alias("x"), keyed.alias("y")
    close = F.bit_count(F.col("x.value").bitwiseXOR(F.col("y.value"))) <= max_distance
    same = (F.col("x.mask") == F.col("y.mask")) & (F.col("x.key") == F.col("y.key"))
    return left.join(right, same & (F.col("x.value") < F.col("y.value")) & close).select(
        F.col("x.value").alias("a"), F.col("y.value").alias("b")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Texts are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over such links, a
    row's own id included.  Rows that share an id are one document.  A row
    without an id belongs to no group: its ``component_id`` is null.
    """
    marked = settled(fingerprints(docs, id_col, text_col, shingle_words))
    known = marked.where(F.col(id_col).isNotNull())
    first = settled(known.groupBy(F.col("fingerprint").alias("value")).agg(F.min(id_col).alias("least")))
    pairs = settled(close_pairs(first, max_distance).distinct())
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    grouped = connected_components(ends, pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    linked = first.join(grouped, first["value"] == grouped["id"]).select("value", "least", "component")
    reached = linked.groupBy("component").agg(F.min("least").alias("reached"))
    linked = linked.join(reached, "component").select("value", "reached")
    classes = first.join(linked, "value", "left").select(
        F.col("value").alias("fingerprint"), F.coalesce("reached", "least").alias("component_id")
    )
    return marked.join(classes, "fingerprint", "left").select(
        id_col, "fingerprint", F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
