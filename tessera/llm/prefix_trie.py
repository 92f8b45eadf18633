"""A trie of conversation beginnings, for sharing work on prefixes that many conversations have in common.

Every different sequence of first turns is a node.  A count-min sketch over the
digests of all beginnings screens them: an estimate of one proves that no other
conversation begins like this, so everything deeper is emitted where it was
read.  Only beginnings that may be shared are shuffled and grouped exactly.

The conversation with the smallest id stands for each node that it passes
through, so ``(conv_id, depth)`` names a node.  Along one conversation the nodes
that it stands for are its deepest ones.  Sums over a subtree therefore need no
loop over levels: every conversation adds up its own nodes from the end, and
each ancestor sums what its members bring.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import settled, turn_digest

# Cells of a sketch row for each counted beginning, and the most cells that a row may have (64 MB in a task).
CELLS_EACH = 4
MAX_CELLS = 2**26
# A node is crowded when it holds this share of all shuffled rows; so there are at most as many crowded nodes.
CROWDED_SHARE = 10_000
# Ids of one node are joined into pieces that span this many ids.
IDS_TOGETHER = 12  # as a power of two

PREFIXES = "conv_id bigint, depth bigint, high bigint, low bigint, chars bigint, last boolean"


class PrefixTrie(NamedTuple):
    """The nodes of a trie, and the node at which every conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all beginnings from rows ``(conv_id, digest, chars)`` in order; holds one row at a time back."""
    names = ["conv_id", "depth", "high", "low", "chars", "last"]
    kinds = [pa.int64()] * 5 + [pa.bool_()]
    rows: list[list] = []
    conv, depth, prefix = None, 0, b""

    def add(chars: int) -> None:
        high, low = np.frombuffer(prefix or bytes(16), np.int64).tolist()
        rows.append([conv, depth, high, low, chars, False])

    for batch in batches:
        for conv_id, digest, chars in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conv:
                if rows:
                    rows[-1][5] = True
                conv, depth, prefix = conv_id, 0, b""
                add(0)
            depth, prefix = depth + 1, hashlib.blake2b(prefix + digest, digest_size=16).digest()
            add(chars)
        if len(rows) > 1:
            done, rows = rows[:-1], rows[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
    if rows:
        rows[-1][5] = True
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _cells(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The cell of every row's beginning in both rows of the sketch."""
    digests = np.stack([batch.column(n).to_numpy() for n in ("high", "low")])
    return (digests & (width - 1)) + np.array([[0], [width]])


def crowded_cells(prefixes: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch of the beginnings, cell by cell: whether more than one was counted.

    Every task counts its own rows; the sketches are merged in a tree of tasks.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * width, np.uint8)
        for batch in batches:
            cells, n = np.unique(_cells(batch, width), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + np.minimum(n, 2), 2)
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(counts, 1)], pa.binary())], names=["counts"])

    def merged(one: bytes, other: bytes) -> bytes:
        total = sum(np.frombuffer(zlib.decompress(c), np.uint8) for c in (one, other))
        return zlib.compress(np.minimum(total, 2), 1)

    # The root holds everything; it needs no screening.
    sketches = prefixes.where("depth > 0").mapInArrow(counted, "counts binary").rdd.map(lambda row: bytes(row[0]))
    return np.frombuffer(zlib.decompress(sketches.treeReduce(merged, depth=3)), np.uint8) > 1


def _screened(prefixes: DataFrame, width: int) -> DataFrame:
    """``prefixes`` with ``alone`` (surely in no other conversation) and ``tail`` (and so was a shorter one).

    Reads rows in the order in which they were written: conversation by conversation, by depth.
    """
    crowded = np.packbits(crowded_cells(prefixes, width))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = None  # the conversation whose beginning was last proved to be its own
        for batch in batches:
            cells = _cells(batch, width)
            maybe = (crowded[cells >> 3] >> (7 - (cells & 7)) & 1).all(axis=0) | (batch.column("depth").to_numpy() == 0)
            tails = []
            for conv, shared in zip(batch.column("conv_id").to_pylist(), maybe.tolist()):
                tails.append(conv == cut)
                if not shared:
                    cut = conv
            extra = [pa.array(~maybe), pa.array(tails, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "alone", "tail"])

    return prefixes.mapInArrow(tasks, f"{PREFIXES}, alone boolean, tail boolean")


def _with_nodes(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` with the size and the smallest conversation of their node.

    Rows of crowded nodes, whose number is bounded, meet them by broadcast, the others by a shuffle.
    """
    key = ["high", "low"]
    nodes = settled(
        rows.groupBy(key).agg(
            F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"), F.min("conv_id").alias("node")
        )
    )
    is_crowded = F.col("n_convs") * CROWDED_SHARE >= n_rows
    crowded = F.broadcast(nodes.where(is_crowded))
    others = rows.join(crowded.select(key), key, "left_anti").join(nodes.where(~is_crowded), key)
    return rows.join(crowded, key).unionByName(others)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    ``nodes`` has one row per node: ``conv_id`` (the smallest one that begins so)
    and ``depth`` name it; ``parent_conv_id`` (null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved`` follow.  ``saved`` counts the
    characters that need not be read again in the node's subtree when each node
    is read once.  ``ends`` has one row per conversation: ``conv_id``, the ``node``
    and ``depth`` at which it ends, and that node's ``n_convs``.

    Turns follow ``turn``, nulls first; equal ones follow their content.  A null
    role or text is an empty one.  Rows without a ``conv_id`` are left out.  Only
    conversations listed in ``conversations`` can be without turns; they end at
    the root.  No conversations give no nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    light = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"), "turn", turn_digest(role, text).alias("digest"), F.length(text).cast("bigint").alias("chars")
    )
    ordered = light.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    prefixes = settled(ordered.select("conv_id", "digest", "chars").mapInArrow(_chained, PREFIXES))
    n_prefixes = prefixes.count()
    width = 1 << max(10, min(CELLS_EACH * n_prefixes, MAX_CELLS).bit_length() - 1)
    screened = _screened(prefixes, width) if n_prefixes else prefixes.selectExpr("*", "false alone", "false tail")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint")).where(F.col("conv_id").isNotNull()).distinct()
        silent = ids.join(prefixes.where("depth = 0"), "conv_id", "left_anti").selectExpr(
            "conv_id", "0L depth", "0L high", "0L low", "0L chars", "true last", "false alone", "false tail"
        )
        screened = screened.unionByName(silent)
    screened = settled(screened)
    rows = screened.where(~F.col("tail")).drop("tail")

    # A beginning proved to be single whose conversation goes on: what follows is not among these rows.
    goes_on = F.col("alone") & ~F.col("last")
    stands = F.col("conv_id") == F.col("node")
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    so_far = from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own_saved = F.when(stands, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    own_leaf = (stands & (goes_on | (F.col("n_ends") == F.col("n_convs")))).cast("bigint")
    deeper = F.coalesce(F.lag(stands).over(from_end), goes_on).cast("bigint")
    members = settled(
        _with_nodes(rows, rows.count()).select(
            "conv_id", "depth", "node", "n_convs", "last", stands.alias("stands"), deeper.alias("children"),
            F.sum(own_leaf).over(so_far).alias("leaves"), F.sum(own_saved).over(so_far).alias("saved"),
            F.lead("node").over(from_end).alias("parent"),
        )
    )
    shared = members.groupBy(F.col("node").alias("conv_id"), "depth").agg(
        F.max(F.when(F.col("stands"), F.col("parent"))).alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"),
    )
    tails = screened.where("tail")
    single = tails.selectExpr(
        "conv_id", "depth", "conv_id parent_conv_id", "1L n_convs", "if(last, 0L, 1L) n_children", "1L n_leaves", "0L saved"
    )
    ends = members.where("last").select("conv_id", "node", "depth", "n_convs")
    single_ends = tails.where("last").selectExpr("conv_id", "conv_id node", "depth", "1L n_convs")
    return PrefixTrie(shared.unionByName(single), ends.unionByName(single_ends))


def id_list_digests(ids: DataFrame, keys: list[str], id_col: str = "conv_id") -> DataFrame:
    """``(*keys, n, sha256)``: how many ids each key has, and the SHA-256 of them, ascending and comma-joined.

    Ids and keys are never null.  Ids are first joined into pieces of a fixed span; then one
    task per key hashes the pieces as they come, so no list is ever held whole.
    """
    piece = F.shiftright(id_col, IDS_TOGETHER)
    pieces = ids.groupBy(*keys, piece.alias("piece")).agg(F.array_sort(F.collect_list(id_col)).alias("ids"))
    ordered = pieces.select(
        *keys, "piece", F.size("ids").cast("bigint").alias("n"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("joined")
    )
    ordered = ordered.repartition(*keys).sortWithinPartitions(*keys, "piece").drop("piece")
    kinds = ordered.select(*keys).schema

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n, digest, done = None, 0, None, []
        for batch in batches:
            for *this, count, joined in zip(*(column.to_pylist() for column in batch.columns)):
                if this != key:
                    if digest:
                        done.append([*key, n, digest.hexdigest()])
                    key, n, digest = this, 0, hashlib.sha256()
                else:
                    digest.update(b",")
                n += count
                digest.update(joined.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
                done = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip([*key, n, digest.hexdigest()])], names=names)

    names = [*keys, "n", "sha256"]
    return ordered.mapInArrow(tasks, kinds.add("n", "long").add("sha256", "string"))
