"""Clustering and classification on ``array<double>`` feature columns.

Model fitting uses ``pyspark.ml`` (k-means, random forest).  Assignment to
given centres is a column expression (the squared distance to each literal
centre unrolled into arithmetic, then ``array_min`` over ``(distance,
cluster)`` structs), so it runs in generated code; only k centres ever reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = Sequence[Sequence[float]]


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between an ``array<double>`` column and a literal point.

    Unrolled over the centre's coordinates into plain arithmetic, summed left
    to right, so it compiles into generated code with no lambda evaluation.
    New centres mean new code to compile (a fixed cost per round of Lloyd's
    iteration), which large inputs repay many times over.
    """
    total = F.lit(0.0)
    for i, x in enumerate(centre):
        diff = F.get(features, i) - F.lit(float(x))
        total = total + diff * diff
    return total


def nearest_centre(features: Column, centres: Centres) -> Column:
    """``struct(d2, cluster)`` of the nearest centre; ties go to the smaller cluster number."""
    options = [
        F.struct(squared_distance(features, c).alias("d2"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)
    ]
    return F.array_min(F.array(*options))


def assign_to_centres(df: DataFrame, centres: Centres, features: str = "features") -> DataFrame:
    """``df`` plus ``cluster`` (int) and ``distance`` (Euclidean) to the nearest centre."""
    best = nearest_centre(F.col(features), centres)
    return df.withColumn("_best", best).select(
        *df.columns,
        F.col("_best.cluster").cast("int").alias("cluster"),
        F.sqrt(F.col("_best.d2")).alias("distance"),
    )


def clustering_cost(df: DataFrame, centres: Centres, features: str = "features") -> DataFrame:
    """One row: ``rows`` and ``cost``, the sum of squared distances to the nearest centre."""
    best = nearest_centre(F.col(features), centres)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(best["d2"]), F.lit(0.0)).alias("cost"))


def lloyd(
    df: DataFrame, centres: Centres, max_rounds: int = 100, features: str = "features"
) -> tuple[list[int], list[list[float]], int]:
    """Deterministic k-means from given starting ``centres``.

    Each round assigns every row to its nearest centre and moves each centre
    to the mean of its rows (a centre without rows stays).  It stops when no
    assignment changes or after ``max_rounds`` rounds.  One aggregate per
    round: the previous assignment is recomputed from the previous centres in
    the same pass, so only k sums and the number of changed rows reach the
    driver.  Returns the sizes of the last assignment, the final centres and
    the number of rounds.
    """
    width = len(centres[0])
    data = df.select(features).persist()
    current = [list(map(float, c)) for c in centres]
    previous: list[list[float]] | None = None
    sizes = [0] * len(current)
    rounds = 0
    try:
        for rounds in range(1, max_rounds + 1):
            now = nearest_centre(F.col(features), current)["cluster"]
            before = nearest_centre(F.col(features), previous)["cluster"] if previous else F.lit(-1)
            stats = (
                data.select(now.alias("c"), (now != before).cast("long").alias("moved"), features)
                .groupBy("c")
                .agg(
                    F.count(F.lit(1)).alias("size"),
                    F.sum("moved").alias("moved"),
                    *[F.sum(F.col(features)[i]).alias(f"s{i}") for i in range(width)],
                )
                .collect()
            )
            sizes = [0] * len(current)
            updated = [list(c) for c in current]
            moved = 0
            for row in stats:
                sizes[row["c"]] = row["size"]
                moved += row["moved"]
                updated[row["c"]] = [row[f"s{i}"] / row["size"] for i in range(width)]
            previous, current = current, updated
            if rounds > 1 and moved == 0:
                break
    finally:
        data.unpersist()
    return sizes, current, rounds


def to_vector(df: DataFrame, features: str = "features", out: str = "vector") -> DataFrame:
    """``df`` plus ``out``, the ``array<double>`` features as an ML vector for ``pyspark.ml``."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def kmeans_fit(df: DataFrame, k: int = 4, max_iter: int = 100, seed: int = 0, features: str = "features") -> KMeansModel:
    """One k-means run on raw features with random initial centres."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="random", featuresCol="vector", predictionCol="cluster")
    return km.fit(to_vector(df, features))


def kmeans_assign(df: DataFrame, model: KMeansModel, features: str = "features") -> DataFrame:
    """``df`` plus ``cluster``: the nearest fitted centre."""
    return model.transform(to_vector(df, features)).drop("vector").withColumn("cluster", F.col("cluster").cast("int"))


def forest_fit(
    df: DataFrame,
    num_trees: int = 3,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 12345,
    features: str = "features",
    label: str = "label",
) -> RandomForestClassificationModel:
    """Two-class random forest: Gini impurity, automatic feature subsets, continuous features."""
    rf = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="auto",
        seed=seed,
        featuresCol="vector",
        labelCol=label,
    )
    return rf.fit(to_vector(df, features))


def forest_predict(df: DataFrame, model: RandomForestClassificationModel, features: str = "features") -> DataFrame:
    """``df`` plus ``prediction`` (0.0 or 1.0)."""
    scored = model.transform(to_vector(df, features))
    return scored.drop("vector", "rawPrediction", "probability")


def label_confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for all four pairs of classes, pairs that never occur included."""
    classes = scored.sparkSession.createDataFrame([(float(a), float(b)) for a in (0, 1) for b in (0, 1)], "label double, prediction double")
    counts = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(F.count(F.lit(1)).alias("n"))
    return classes.join(counts, ["label", "prediction"], "left").na.fill(0, ["n"])


def forest_cross_validation(
    df: DataFrame, candidates: Sequence[tuple[int, int]], parts: int = 3, features: str = "features", label: str = "label"
) -> list[int]:
    """For each ``(trees, depth)``, the rows whose label is predicted by a forest trained on the other parts.

    Rows with equal features fall in the same part, so no forest is tested on
    features it has seen.  Rows without any row in the other parts count as
    predicted wrongly.
    """
    divided = df.select(features, label, F.pmod(F.xxhash64(features), F.lit(parts)).alias("part")).persist()
    hits = [0] * len(candidates)
    try:
        filled = {r["part"] for r in divided.select("part").distinct().collect()}
        for part in filled if len(filled) > 1 else ():
            train, held_out = divided.where(F.col("part") != part), divided.where(F.col("part") == part)
            for i, (trees, depth) in enumerate(candidates):
                scored = forest_predict(held_out, forest_fit(train, trees, depth, features=features, label=label), features)
                hits[i] += scored.where(F.col("prediction") == F.col(label)).count()
    finally:
        divided.unpersist()
    return hits


__all__ = [
    "assign_to_centres",
    "clustering_cost",
    "forest_cross_validation",
    "forest_fit",
    "forest_predict",
    "kmeans_assign",
    "kmeans_fit",
    "label_confusion",
    "lloyd",
    "nearest_centre",
    "squared_distance",
    "vector_to_array",
]
