"""Benchmark items that leaked into documents, found through random-walk embeddings.

A walk reads a text word by word and moves on, or stays for another look, by
random bits that depend on the step and the word.  Two texts within a small
edit distance soon fall into step again, so their walks differ in few places:
edit distance becomes Hamming distance.  Sampling places of the walk gives keys
on which an item meets the item-sized windows of documents, over and over until
few matches can escape.  The edit distance itself decides each meeting; there
the match may end earlier or later than the window, as words were lost or added.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.corpus import read_corpus_table, settled

# Thai, Lao, Burmese, Khmer, kana and Chinese characters: no spaces part their words, so each character counts as one.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# Accents and vowel signs that are characters of their own (Latin, Hebrew, Arabic, the scripts of India).
MARKS = "\u0300-\u036f\u0591-\u05c7\u0610-\u061a\u064b-\u065f\u0900-\u0963\u0966-\u0dff"
WORDS = re.compile(f"[{UNSPACED}]|[^\\W_{UNSPACED}]+(?:[{MARKS}]+[^\\W_{UNSPACED}]*)*")
# Items, and their words, searched for in one pass over the documents; more take further passes.
ITEMS_PER_PASS, WORDS_PER_PASS = 20_000, 2_000_000
# Words of documents, and windows, that a task handles at a time.
WORDS_AT_ONCE, WINDOWS_AT_ONCE = 1_000_000, 100_000


def edits_to_beginning(a: tuple, b: tuple, limit: int) -> int:
    """Insertions, deletions and replacements from ``a`` to the nearest beginning of ``b``, or ``limit + 1`` when they exceed ``limit``."""
    if a == b[: len(a)]:
        return 0
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        low, high = max(1, i - limit), min(len(b), i + limit)
        before, row[low - 1] = row[low - 1], i if low == 1 else limit + 1
        for j in range(low, high + 1):
            above = row[j] if j < i + limit else limit + 1
            before, row[j] = row[j], min(before + (x != b[j - 1]), above + 1, row[j - 1] + 1)
        if min(row[low - 1 : high + 1]) > limit:
            return limit + 1
    return min(row[low - 1 : high + 1])


class WalkIndex:
    """Items by the keys that samples of their walks give, for items of nearly one length."""

    def __init__(self, items: list[tuple[int, tuple]], words: int, similarity: float, walks: int, samples: int, places: int):
        random = np.random.default_rng(len(items[0][1]))
        self.items = items
        self.shortest = min(len(t) for _, t in items)
        self.longest = max(len(t) for _, t in items)
        self.errors = int((1 - similarity) * self.longest + 1e-9)
        # A step consumes half a word on average; items end before these steps only by rare luck.
        steps = max(places, int(1.6 * self.shortest))
        self.moves = random.integers(0, 2, (walks, steps, words + 1), dtype=np.int8)
        self.samples = [
            [np.sort(random.choice(steps, places, replace=False)) for _ in range(samples)] for _ in range(walks)
        ]
        if not self.errors:
            # Too short for an edit: one walk reads every word, so equal texts always meet.
            places = self.shortest
            self.moves = np.ones((1, places, words + 1), dtype=np.int8)
            self.samples = [[np.arange(places)]]
        self.mix = random.integers(1, 1 << 62, places, dtype=np.int64) | 1
        self.own = np.zeros(words + 1, dtype=bool)
        rows = np.zeros((len(items), self.longest + steps), dtype=np.int32)
        for i, (_, text) in enumerate(items):
            rows[i, : len(text)] = text
            self.own[list(text)] = True
        starts = np.arange(len(items)) * rows.shape[1]
        self.tables = []
        for keys in self.keys(rows.ravel(), starts):
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], order))

    def keys(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """One array of keys for every sample of every walk, each with a key per start."""
        for moves, samples in zip(self.moves, self.samples):
            wanted = set(np.concatenate(samples).tolist())
            at, seen = starts.copy(), {}
            for step in range(max(wanted) + 1):
                here = words[at]
                if step in wanted:
                    seen[step] = here
                at += moves[step][here]
            for sample in samples:
                key = np.zeros(len(starts), dtype=np.int64)
                for factor, step in zip(self.mix, sample.tolist()):
                    key = (key ^ seen[step]) * factor
                    key ^= key >> 29
                yield key

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Starts of windows that hold few enough words that are in none of the items."""
        known = np.concatenate([[0], np.cumsum(self.own[words], dtype=np.int32)])
        enough = known[self.shortest :] - known[: -self.shortest] >= self.shortest - self.errors
        return np.flatnonzero(enough)

    def meetings(self, words: np.ndarray) -> set[tuple[int, int]]:
        """``(start, item)`` pairs that share a key; ``words`` ends with room for the longest walk."""
        found: set[tuple[int, int]] = set()
        starts = self.windows(words[: len(words) - self.moves.shape[1]])
        for at in range(0, len(starts), WINDOWS_AT_ONCE):
            part = starts[at : at + WINDOWS_AT_ONCE]
            for keys, (known, order) in zip(self.keys(words, part), self.tables):
                first = np.searchsorted(known, keys)
                hits = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == keys)
                for hit in hits.tolist():
                    place, item = int(part[hit]), int(first[hit])
                    while item < len(known) and known[item] == keys[hit]:
                        found.add((place, int(order[item])))
                        item += 1
        return found


def _blocks(rows: Iterable[tuple]) -> Iterator[list[tuple[int, list[str]]]]:
    """Items as lists of words, in blocks of bounded size; texts without a word are left out."""
    block: list[tuple[int, list[str]]] = []
    size = 0
    for item, text in rows:
        words = WORDS.findall(text.lower())
        if not words:
            continue
        block.append((item, words))
        size += len(words)
        if len(block) == ITEMS_PER_PASS or size >= WORDS_PER_PASS:
            yield block
            block, size = [], 0
    if block:
        yield block


class LeakFinder:
    """Searches texts for a block of items, grouped by length."""

    def __init__(self, items: list[tuple[int, list[str]]], similarity: float, walks: int, samples: int, places: int):
        self.similarity = similarity
        self.numbers: dict[str, int] = {}
        for _, text in items:
            for word in text:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        coded = sorted(((i, tuple(self.numbers[w] for w in t)) for i, t in items), key=lambda x: len(x[1]))
        groups: list[list[tuple[int, tuple]]] = []
        for item in coded:
            if groups and len(item[1]) <= 1.15 * len(groups[-1][0][1]):
                groups[-1].append(item)
            else:
                groups.append([item])
        self.indexes = [WalkIndex(g, len(self.numbers), similarity, walks, samples, places) for g in groups]
        self.room = max((x.longest + x.moves.shape[1] for x in self.indexes), default=1)

    def code(self, text: str | None) -> np.ndarray:
        """The text's words by number, 0 for words of no item, and room for a walk to run on."""
        number = self.numbers.get
        words = [number(w, 0) for w in WORDS.findall((text or "").lower())]
        return np.array(words + [0] * self.room, dtype=np.int32)

    def search(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, int, float]]:
        """``(text, item id, words of the item, start, similarity)`` of the best match of each item in each text that holds one."""
        words, begins = np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        judged: dict[tuple[int, tuple], int] = defaultdict(int)
        for index in self.indexes:
            for place, item in sorted(index.meetings(words)):
                text = int(np.searchsorted(begins, place, "right")) - 1
                if place >= begins[text + 1] - self.room:
                    # In the room after a text: what follows belongs to the next one.
                    continue
                name, body = index.items[item]
                limit = int((1 - self.similarity) * len(body) + 1e-9)
                window = tuple(words[place : place + len(body) + limit].tolist())
                if (name, window) not in judged:
                    judged[name, window] = edits_to_beginning(body, window, limit)
                distance = judged[name, window]
                if distance <= limit:
                    score = (1 - distance / len(body), -place, len(body))
                    best[text, name] = max(best.get((text, name), score), score)
        return [(text, name, size, -place - int(begins[text]), score) for (text, name), (score, place, size) in best.items()]


@lru_cache(maxsize=1)
def _finder(items: Broadcast, *settings) -> LeakFinder:
    """The finder of a block of items, built once by each Python worker."""
    return LeakFinder(items.value, *settings)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
    walks: int = 10,
    samples: int = 8,
    places: int = 3,
) -> DataFrame:
    """``(id_col, item_col, item_words, start_word, similarity)``: the benchmark items that texts hold.

    A text holds an item when a stretch of it has an edit similarity, in
    lower-cased words without punctuation, of at least ``similarity`` of the
    item's length; the best stretch for each item is listed.  ``walks`` embeddings
    with ``samples`` keys of ``places`` words each set the recall.  Items too short
    for an edit must stand in the text as they are.  Items of a word or two occur by
    chance, which ``item_words`` lets the caller judge.  Null texts hold nothing;
    repeated and null ids keep their rows.

    Items are searched for in blocks of bounded size, one pass over ``docs`` each,
    whose results are written before the next block is read.
    """
    kind, item_kind = (d.schema[c].dataType.simpleString() for d, c in ((docs, id_col), (benchmark, item_col)))
    result = f"`{id_col}` {kind}, `{item_col}` {item_kind}, item_words bigint, start_word bigint, similarity double"
    texts = docs.select(id_col, F.col(text_col).cast("string"))

    def search(items: Broadcast) -> DataFrame:
        def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(items, similarity, walks, samples, places)

            def found(rows: list[int], coded: list[np.ndarray], ids: pa.Array) -> pa.RecordBatch:
                leaks = finder.search(coded)
                return pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([rows[x[0]] for x in leaks], pa.int64())),
                        pa.array([x[1] for x in leaks], item_type),
                        pa.array([x[2] for x in leaks], pa.int64()),
                        pa.array([x[3] for x in leaks], pa.int64()),
                        pa.array([x[4] for x in leaks], pa.float64()),
                    ],
                    names=[id_col, item_col, "item_words", "start_word", "similarity"],
                )

            for batch in batches:
                rows, coded, size = [], [], 0
                for row, text in enumerate(batch.column(1)):
                    rows.append(row)
                    coded.append(finder.code(text.as_py()))
                    size += len(coded[-1])
                    if size >= WORDS_AT_ONCE:
                        yield found(rows, coded, batch.column(0))
                        rows, coded, size = [], [], 0
                if rows:
                    yield found(rows, coded, batch.column(0))

        return texts.mapInArrow(tasks, result)

    item_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_kind]
    spark = docs.sparkSession
    answer = spark.createDataFrame([], result)
    wanted = benchmark.select(item_col, item_text_col).where(F.col(item_text_col).isNotNull() & F.col(item_col).isNotNull())
    for block in _blocks(wanted.distinct().orderBy(item_col, item_text_col).toLocalIterator()):
        items = spark.sparkContext.broadcast(block)
        answer = answer.unionByName(settled(search(items)))
        items.destroy()
    return answer


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    return find_leaks(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
