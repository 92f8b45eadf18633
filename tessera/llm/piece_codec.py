"""SentencePiece encoding and decoding through a table of distinct chunks.

A chunk is a run of whitespace markers with the text up to the next marker.
No piece of a supported vocabulary holds a marker after other text, so chunks
are segmented independently: each task segments a chunk the first time it
meets it and joins ids back by position.  The table lives in the task, which
spares the shuffle of every word occurrence that a corpus-wide table would
need, and starts anew when it is full.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.corpus import in_slices, read_corpus_table

MARKER = "▁"
# Chunks a task remembers before its table starts anew.
TABLE_SIZE = 200_000


class _ChunkTable(dict):
    """Remembers ``make(key)`` for up to ``TABLE_SIZE`` keys."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= TABLE_SIZE:
            self.clear()
        value = self[key] = self.make(key)
        return value


def _load(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(model_file: str) -> bytes:
    """The vocabulary file's bytes, after checking that chunks may be segmented apart."""
    with open(model_file, "rb") as file:
        model = file.read()
    processor = _load(model)
    inside = re.compile(f"[^{MARKER}]{MARKER}")
    crossing = [i for i in range(processor.get_piece_size()) if inside.search(processor.id_to_piece(i))]
    if crossing:
        raise ValueError(f"pieces cross whitespace markers: {crossing[:5]}")
    if processor.encode("  a  b ", out_type=str) != processor.encode(f" {MARKER}a{MARKER} b{MARKER}", out_type=str):
        raise ValueError("the vocabulary does not keep whitespace as it is written")
    return model


def _id_lists(parts: list[bytes | None]) -> pa.Array:
    sizes = [len(p) // 4 if p is not None else 0 for p in parts]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("int32")
    values = pa.array(np.frombuffer(b"".join(p for p in parts if p), dtype="int32"))
    return pa.ListArray.from_arrays(pa.array(offsets), values)


CHUNKS = re.compile(f"{MARKER}+[^{MARKER}]*")


class _Chunks:
    """The ids of a chunk as bytes and the text that they decode to, worked out once a chunk."""

    def __init__(self, model: bytes):
        self.processor = _load(model)
        self.lone = [self.processor.piece_to_id(MARKER)]
        self.end = array("i", [self.processor.eos_id()]).tobytes()
        self.table: dict[str, tuple[bytes, str]] = {}

    def of(self, texts: list[str | None]) -> list[list[tuple[bytes, str]]]:
        """The chunks of each text in order; those not met before are segmented together."""
        found = [CHUNKS.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        if len(self.table) > TABLE_SIZE:
            self.table.clear()
        table = self.table
        new = list({chunk for chunks in found for chunk in chunks if chunk not in table})
        # The library puts a marker before what it encodes, so a chunk goes in without its first one,
        # and decoding drops it again.
        ids = [i or self.lone for i in self.processor.encode([chunk[1:] for chunk in new], num_threads=1)]
        for chunk, made, text in zip(new, ids, self.processor.decode(ids, num_threads=1)):
            table[chunk] = array("i", made).tobytes(), " " + text
        return [[table[chunk] for chunk in chunks] for chunks in found]


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: the ids of every whole text, closed by the end id.

    Ids equal those of the sentencepiece library for the same vocabulary.  A
    null text is an empty one: it has the end id alone.  Every input row gives
    one row, repeated and null ids included; other columns are left behind.
    """
    return round_trip(docs, model, id_col, text_col).drop("text")


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id_col, text)``: the text that every list of ids stands for.

    Control ids have no text.  A null or empty list gives an empty text.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _load(model)
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        marked = np.array([p.startswith(MARKER) for p in pieces])
        blank = np.array([not p.strip(MARKER) for p in pieces])
        control = np.array([processor.is_control(i) for i in range(len(pieces))])

        def words(chunk: bytes) -> str:
            ids = np.frombuffer(chunk, dtype="int32").tolist()
            # Decoding drops the first marker of what it is given.
            return " " * bool(marked[ids[0]]) + processor.decode(ids)

        table = _ChunkTable(words)

        def text(ids: np.ndarray) -> str:
            ids = ids[~control[ids]]
            if not len(ids):
                return ""
            # A chunk begins at a marked piece, unless that only prolongs a run of markers.
            starts = np.flatnonzero(marked[ids][1:] & ~blank[ids][:-1]) + 1
            cuts = [0, *(4 * starts).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            whole = "".join([table[data[a:b]] for a, b in zip(cuts, cuts[1:])])
            return whole[1:] if marked[ids[0]] else whole

        for batch in in_slices(batches):
            lists = batch.column(1)
            values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = [text(values[a:b].astype("int32")) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    return encoded.select(id_col, ids.alias("ids")).mapInArrow(tasks, f"`{id_col}` {kind}, text string")


def round_trip(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, text)``: every text's ids, as from ``encode``, and what these decode to, in one pass."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _Chunks(model)
        for batch in in_slices(batches):
            ids, texts = [], []
            for found in chunks.of(batch.column(1).to_pylist()):
                ids.append(b"".join([i for i, _ in found]) + chunks.end)
                texts.append("".join([t for _, t in found])[1:])
            yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(ids), pa.array(texts, pa.string())], names=[id_col, "ids", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(tasks, f"`{id_col}` {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document.

    ``model_file`` defaults to the 32k vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model = read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return round_trip(read_corpus_table(spark, folder, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
