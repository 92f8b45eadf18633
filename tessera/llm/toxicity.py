"""Toxic texts, also where insults are disguised.

A disguised word is the noisy form of a plain one: digits and signs stand for
letters, letters repeat, and signs or spaces lie between them.  Each noisy
stretch becomes a lattice of the characters that it may stand for, and the
Viterbi path under a character language model of the whole corpus restores it.
The restored words are scored by how much more often their stems occur in texts
labelled toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.corpus import in_slices, read_corpus_table, settled

# Symbols of the language model: 0 between words, a to z, the small letters of Latin-1, any other letter.
FIRST_LATIN, OTHER = 0xDF, 60
SYMBOLS = 61

# Letters that digits and signs stand for in disguised words.
STAND_INS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
# Costs, in nats, of what noise does: replace a letter, repeat one, put a sign between two, hide one behind a sign.
REPLACED, REPEATED, BETWEEN, HIDDEN = 1.5, 1.5, 1.0, 5.0
# A digit or sign that stands for a letter is rarely mere noise.
DROPPED = 7.0

EDGES = " \t\r\n.,;:?!*#%&^~`'\"()[]{}<>=_/\\|+-–—…«»“”‘’"
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
TRIPLED = re.compile(r"(.)\1\1")

# Stems that a model keeps, and how many labelled texts it learns from at most.
MAX_STEMS, MAX_EXAMPLES = 20_000, 20_000
# Words that a task remembers before it starts anew.
REMEMBERED = 50_000
# Stems that a task counts before it hands its counts on.
COUNTED = 100_000


def _symbol_table() -> np.ndarray:
    table = np.full(0x3000, OTHER, dtype=np.int64)
    table[:0xC0] = 0
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[FIRST_LATIN:0x100] = np.arange(27, 60)
    table[[0xD7, 0xF7]] = 0
    table[0x2000:0x2070] = 0
    return table


TABLE = _symbol_table()


def symbols(text: str) -> np.ndarray:
    """The model's symbol for every character of a text in lower case."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    return TABLE[np.minimum(points, len(TABLE) - 1)]


def character_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(gram, n)``: how often each run of three symbols occurs in all texts; at most ``SYMBOLS ** 3`` rows."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in in_slices(batches):
            for text in batch.column(0).to_pylist():
                s = symbols(f"  {text.lower()} ")
                np.add.at(counts, (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["gram", "n"])

    texts = docs.select(F.col(text_col).cast("string")).where(F.col(text_col).isNotNull())
    return texts.mapInArrow(tasks, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


class CharacterModel:
    """Costs, in nats, of a symbol after two others."""

    def __init__(self, counts: DataFrame):
        grams = np.zeros(SYMBOLS**3)
        for row in counts.collect():
            grams[row["gram"]] = row["n"]
        three = grams.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        three[0, 0] = three[:, 0].sum(axis=0)  # a word's start, whatever came before
        one = three.sum(axis=(0, 1)) + 1
        two = three.sum(axis=0) + 5 * one / one.sum()
        two /= two.sum(axis=1, keepdims=True)
        mixed = three + 5 * two[None]
        self.costs = -np.log(mixed / mixed.sum(axis=2, keepdims=True)).astype(np.float32)

    def restore(self, noisy: str) -> list[str]:
        """The words on the cheapest path through the lattice of ``noisy``, a stretch in lower case."""
        costs, numbers = self.costs, symbols(noisy).tolist()
        letters = [c.isalpha() for c in noisy]
        # Each state is the last two symbols; it holds its cost and the path as nested pairs.
        states = {(0, 0): (0.0, None)}
        for i, char in enumerate(noisy):
            options = []
            if letters[i]:
                options.append((char, numbers[i], 0.0))
                if i and noisy[i - 1] == char:
                    options.append((None, 0, REPEATED))
            else:
                options += [(c, ord(c) - 96, REPLACED) for c in STAND_INS.get(char, "")]
                between = DROPPED if char in STAND_INS else BETWEEN
                options += [(None, 0, between), (" ", 0, between)]
                if char in "*#" and 0 < i < len(noisy) - 1 and letters[i - 1] and letters[i + 1]:
                    options += [(chr(97 + c), c + 1, HIDDEN) for c in range(26)]
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in states.items():
                for said, number, extra in options:
                    if said is None or (said == " " and b == 0):
                        state, total, way = (a, b), cost + extra, path
                    else:
                        state, total, way = (b if number else 0, number), cost + extra + float(costs[a, b, number]), (path, said)
                    if state not in following or total < following[state][0]:
                        following[state] = (total, way)
            states = following
        _, path = min((cost + float(costs[a, b, 0]), i, path) for i, ((a, b), (cost, path)) in enumerate(states.items()))[::2]
        said = []
        while path is not None:
            path, char = path
            said.append(char)
        return "".join(reversed(said)).split()


class Restorer:
    """The plain words of texts; remembers what each noisy token stood for."""

    def __init__(self, model: CharacterModel):
        self.model, self.known = model, {}

    def token(self, token: str) -> tuple[str, ...]:
        core = token.strip(EDGES).rstrip("$")
        if core.isalpha() and not TRIPLED.search(core):
            return (core,)
        if not any(c.isalpha() for c in core) and not any(c in STAND_INS for c in core):
            return ()
        return tuple(self.model.restore(core))

    def words(self, text: str) -> set[str]:
        """The different restored words of a text."""
        text = text.lower()
        tokens = set(text.split())
        tokens.update(SPACED.findall(text))
        words: set[str] = set()
        for token in tokens:
            if token not in self.known:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[token] = self.token(token)
            words.update(self.known[token])
        return words


def stems(word: str) -> list[str]:
    """The beginnings of a word with 3 to 8 letters, and the whole word closed by a full stop."""
    return [word[:n] for n in range(3, min(len(word), 8) + 1)] + [word + "."]


def stem_weights(examples: DataFrame, model: CharacterModel, max_stems: int = MAX_STEMS) -> dict[str, float]:
    """Log odds of the stems that are significantly commoner in toxic texts.

    ``examples`` has ``text`` and ``toxic``.  At most ``max_stems`` stems, the
    most significant ones, reach the driver.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, counts = Restorer(model), (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            seen = list(counts[0].keys() | counts[1].keys())
            parts = [pa.array([c[s] for s in seen], pa.int64()) for c in counts]
            for count in counts:
                count.clear()
            return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), *parts], names=["stem", "clean", "toxic"])

        for batch in in_slices(batches):
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({s for w in restorer.words(text) for s in stems(w)})
            if len(counts[0]) + len(counts[1]) > COUNTED:
                yield counted()
        yield counted()

    n_clean, n_toxic = examples.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not n_clean or not n_toxic:
        return {}
    counted = examples.select("text", "toxic").mapInArrow(tasks, "stem string, clean bigint, toxic bigint")
    counted = counted.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 2")
    share, all_share = F.col("toxic") / n_toxic, (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)

    def surprise(n: Column, total: int) -> Column:
        part = lambda seen, p: F.when(seen > 0, seen * F.log(seen / (total * p))).otherwise(0.0)
        return part(n, all_share) + part(total - n, 1 - all_share)

    significance = 2 * (surprise(F.col("toxic"), n_toxic) + surprise(F.col("clean"), n_clean))
    kept = counted.where((share > all_share) & (all_share < 1)).withColumn("g", significance).where("g > 15")
    best = kept.orderBy(F.desc("g"), "stem").limit(max_stems).collect()
    odds = lambda n, total: (n + 0.5) / (total + 1)
    return {r["stem"]: math.log(odds(r["toxic"], n_toxic) / odds(r["clean"], n_clean)) for r in best}


def toxic_evidence(docs: DataFrame, model: CharacterModel, weights: dict[str, float], id_col: str, text_col: str) -> DataFrame:
    """``(id_col, evidence, words)``: the three weightiest restored words of every text and their weights."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        weight: dict[str, float] = defaultdict(float)
        for batch in in_slices(batches):
            evidence, words = [], []
            for text in batch.column(1).to_pylist():
                found = []
                for word in restorer.words(text or ""):
                    if word not in weight:
                        if len(weight) >= REMEMBERED:
                            weight.clear()
                        weight[word] = max((weights.get(s, 0.0) for s in stems(word)), default=0.0)
                    if weight[word]:
                        found.append((-weight[word], word))
                found = sorted(found)[:3]
                evidence.append([-w for w, _ in found] + [0.0] * (3 - len(found)))
                words.append([w for _, w in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(evidence, pa.list_(pa.float64())), pa.array(words, pa.list_(pa.string()))],
                names=[id_col, "evidence", "words"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        tasks, f"`{id_col}` {kind}, evidence array<double>, words array<string>"
    )


class ToxicityModel:
    """What scoring needs: a character model, stem weights and the coefficients of a logistic regression."""

    def __init__(self, characters: CharacterModel, weights: dict[str, float], coefficients: list[float], intercept: float):
        self.characters, self.weights = characters, weights
        self.coefficients, self.intercept = coefficients, intercept

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``(id_col, score, words)`` for every row of ``docs``: how likely its text is toxic, 0 to 1, and why.

        A null text scores as an empty one.  Repeated and null ids keep their
        rows.  A model that had no examples of both kinds scores everything 0.
        """
        found = toxic_evidence(docs, self.characters, self.weights, id_col, text_col)
        total = sum((F.col("evidence")[i] * c for i, c in enumerate(self.coefficients)), F.lit(self.intercept))
        score = 1 / (1 + F.exp(-total)) if self.coefficients else F.lit(0.0)
        return found.select(id_col, score.alias("score"), "words")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learns from the labelled rows of ``docs``; ``labels`` has ``id_col`` and ``toxic`` (0 or 1).

    The language model counts all texts of ``docs``; the classifier learns from
    about ``max_examples`` labelled ones at most, chosen by a hash of their id.
    """
    characters = CharacterModel(character_counts(docs, text_col))
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(id_col).agg(F.max("toxic").cast("int").alias("toxic"))
    every = max(1, math.ceil(known.count() / max_examples))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(every)) == 0).select(F.col(id_col).alias("_id"), "toxic")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    # Bounded by max_examples; copies of a text teach nothing new.
    examples = settled(texts.join(F.broadcast(chosen), "_id").dropDuplicates(["text", "toxic"]))
    weights = stem_weights(examples, characters)
    if not weights:
        return ToxicityModel(characters, {}, [], 0.0)
    toxic = F.struct("toxic").alias("label")
    seen = toxic_evidence(examples.select(toxic, "text"), characters, weights, "label", "text")
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-3).fit(
        seen.select(array_to_vector("evidence").alias("features"), F.col("label.toxic").cast("double").alias("toxic"))
    )
    return ToxicityModel(characters, weights, [float(c) for c in fitted.coefficients], float(fitted.intercept))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and prediction of every document; a third of the labels is held out for testing."""
    labels = read_corpus_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    docs = read_corpus_table(spark, folder, "documents")
    return fit_toxicity(docs, labels).score(docs).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "words",
    )
