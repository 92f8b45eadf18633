"""How likely people would call a document good, from statistics of its text.

The statistics describe letters, symbols, words and lines, not topics.  Random
Fourier features turn them into a space where a linear function stands for one
with a Gaussian kernel.  Ridge regression needs only sums over the labelled
rows, which every task forms for itself.  Scores of rows that a fit didn't see
give the isotonic curve from score to probability.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.corpus import in_slices, read_corpus_table, settled

# Cosines that approximate the kernel, the kernel's width in standard deviations, and the ridge penalty a row.
COSINES = 256
WIDTH = 4.0
PENALTY = 1e-4
# Parts of the labelled rows, each scored by a fit on the others.
FOLDS = 4
# Scores are counted in steps of 1/GRID to draw the curve.
GRID = 500

UPPER, LETTER, DIGIT, SPACE, LINE_END, STOP, MARK = range(7)
STATISTICS = (
    "log words", "letters a word", "capitals", "digits", "symbols", "stops", "marks ending words", "words repeated",
    "commonest word", "log words a line", "lines repeated", "lines that end a sentence",
)


@cache
def character_kinds() -> np.ndarray:
    """The kind of every character of the basic plane; one more entry stands for all others."""
    kinds = np.full(65_537, MARK, np.uint8)
    for code in range(65_536):
        category = unicodedata.category(chr(code))
        kinds[code] = {"Lu": UPPER, "Nd": DIGIT, "Cc": SPACE, "Zs": SPACE}.get(category, LETTER if category[0] in "LM" else MARK)
    kinds[ord("\n")] = LINE_END
    kinds[[ord(c) for c in ".,;:!?'\"()-"]] = STOP
    return kinds


def text_statistics(text: str) -> list[float]:
    """The values named in ``STATISTICS``; all 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[np.minimum(codes, 65_536)]
    n = np.bincount(kinds, minlength=7)
    letters, written = n[UPPER] + n[LETTER], len(codes) - n[SPACE] - n[LINE_END]
    gap = (kinds == SPACE) | (kinds == LINE_END)
    last = kinds[:-1][gap[1:] & ~gap[:-1]]
    seen: dict[str, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    return [
        np.log1p(len(words)),
        letters / len(words),
        n[UPPER] / max(letters, 1),
        n[DIGIT] / max(written, 1),
        n[MARK] / max(written, 1),
        n[STOP] / max(written, 1),
        float((last == MARK).mean()) if len(last) else 0.0,
        1 - len(seen) / len(words),
        max(seen.values()) / len(words),
        np.log1p(len(words) / max(len(lines), 1)),
        1 - len(set(lines)) / max(len(lines), 1),
        sum(line.rstrip()[-1:] in ".!?" for line in lines) / max(len(lines), 1),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, statistics)`` for every row; a null text counts as an empty one."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values = [text_statistics(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], names=[id_col, "statistics"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(tasks, f"`{id_col}` {kind}, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


class FourierFeatures:
    """Cosines of random projections of standardised statistics, and a constant."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, cosines: int = COSINES, width: float = WIDTH, seed: int = 5):
        pick = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 0, deviation, 1)
        self.directions = pick.normal(size=(len(mean), cosines)) / width
        self.phases = pick.uniform(0, 2 * np.pi, cosines)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        # Far outliers, such as a word of a million letters, count as six deviations.
        scaled = np.clip((statistics - self.mean) / self.deviation, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])


def normal_equations(labelled: DataFrame, features: FourierFeatures) -> np.ndarray:
    """For each fold the sums over its rows of the outer products of ``(features, label)``.

    ``labelled`` has ``statistics``, ``label`` and ``fold``.  Tasks hand on one sum each, added up in a tree.
    """
    size = len(features.phases) + 2

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in in_slices(batches, 4096):
            rows = np.hstack([features(_matrix(batch.column(0))), batch.column(1).to_numpy()[:, None]])
            folds = batch.column(2).to_numpy()
            for fold in range(FOLDS):
                part = rows[folds == fold]
                sums[fold] += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    sums = labelled.select("statistics", "label", "fold").mapInArrow(tasks, "sums binary")
    total = sums.rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add, depth=3)
    return total.reshape(FOLDS, size, size)


def ridge(sums: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights of the features from summed normal equations; the constant is not penalised."""
    products, right, n = sums[:-1, :-1], sums[:-1, -1], sums[-2, -2]
    penalties = np.full(len(products), penalty * max(n, 1))
    penalties[-1] = 1e-9
    return np.linalg.solve(products + np.diag(penalties), right)


def isotonic(at: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the shares ``good / n`` at the ascending places ``at``: corners to interpolate."""
    blocks: list[list[float]] = []
    for place, g, count in zip(at, good, n):
        blocks.append([g, count, place * count])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    g, count, places = np.array(blocks).T
    return places / count, g / count


class QualityModel:
    """What scoring needs: the features, their weights and the curve to probabilities."""

    def __init__(self, features: FourierFeatures, weights: np.ndarray, corners: tuple[np.ndarray, np.ndarray]):
        self.features, self.weights, self.corners = features, weights, corners

    def score(self, statistics: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """``(id_col, score)`` for every row of ``document_statistics``."""

        def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches, 4096):
                raw = self.features(_matrix(batch.column(1))) @ self.weights
                score = np.interp(raw, *self.corners)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=[id_col, "score"])

        kind = statistics.schema[id_col].dataType.simpleString()
        return statistics.select(id_col, "statistics").mapInArrow(tasks, f"`{id_col}` {kind}, score double")


def fit_quality(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> QualityModel:
    """Learns from all rows of ``statistics`` that ``labels`` (``id_col`` and ``quality``, 0 or 1) marks.

    Of several labels of one id the higher counts.  Without labels every score is 0.
    """
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = statistics.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    mean, deviation = np.array([m or 0.0 for m in moments]).reshape(2, -1)
    features = FourierFeatures(mean, deviation)
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.max("quality").cast("double").alias("label"))
    fold = F.pmod(F.xxhash64("_id"), F.lit(FOLDS)).cast("int")
    labelled = settled(statistics.join(known, F.col(id_col) == F.col("_id")).select("statistics", "label", fold.alias("fold")))
    if labelled.isEmpty():
        return QualityModel(features, np.zeros(COSINES + 1), (np.zeros(1), np.zeros(1)))
    sums = normal_equations(labelled, features)
    total = sums.sum(axis=0)
    unseen = np.stack([ridge(total - part) for part in sums])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4096):
            raw = (features(_matrix(batch.column(0))) * unseen[batch.column(2).to_numpy()]).sum(axis=1)
            cell = np.rint(np.clip(raw, -1, 2) * GRID).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column(1)], names=["cell", "label"])

    cells = labelled.mapInArrow(tasks, "cell bigint, label double").groupBy("cell").agg(F.sum("label"), F.count(F.lit(1)))
    at, good, n = np.array(sorted(tuple(row) for row in cells.collect()), float).T
    return QualityModel(features, ridge(total), isotonic(at / GRID, good, n))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and prediction of every document; a fifth of the labels is held out for testing."""
    labels = read_corpus_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    statistics = settled(document_statistics(read_corpus_table(spark, folder, "documents")))
    scores = fit_quality(statistics, labels).score(statistics)
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
