"""A table of stream results that is written batch by batch, each batch exactly once.

Every attempt at a batch writes its rows to a folder of its own and then one
commit row beside the table.  Readers take committed attempts only, so what a
crashed attempt left behind is never read, and a batch that is replayed after
its commit changes nothing.  No written file is ever changed or removed.

A commit is ``full`` when its rows are the whole current result.  Tables of
changed keys write such a snapshot now and then, so readers need only the
latest one and the batches after it.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_EVERY = 20
COMMITS = "batch_id bigint, attempt string, full boolean"


class Commit(NamedTuple):
    """A finished batch, the folder of its rows, and whether they are the whole result."""

    batch_id: int
    attempt: str
    full: bool


def stored(spark: SparkSession, *paths: str, schema: str | None = None, base: str | None = None) -> DataFrame | None:
    """The Parquet rows under ``paths``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return (reader.option("basePath", base) if base else reader).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def commits_in_use(spark: SparkSession, sink: str) -> list[Commit]:
    """The latest full batch of ``sink`` and those after it, oldest first."""
    commits = stored(spark, f"{sink}-commits", schema=COMMITS)
    if commits is None:
        return []
    last_full = commits.where("full").agg(F.coalesce(F.max("batch_id"), F.lit(-1)).alias("from"))
    used = commits.join(F.broadcast(last_full), F.col("batch_id") >= F.col("from"))
    # Two attempts may both have committed; one of them counts.
    return [Commit(*row) for row in used.groupBy("batch_id").agg(F.min("attempt"), F.max("full")).orderBy("batch_id").collect()]


def sink_rows(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The rows of all batches in use with their ``batch_id``; ``schema`` describes an empty sink."""
    paths = [f"{sink}/batch_id={c.batch_id}/attempt={c.attempt}" for c in commits_in_use(spark, sink)]
    rows = stored(spark, *paths, base=sink) if paths else None
    return spark.createDataFrame([], f"{schema}, batch_id bigint") if rows is None else rows.drop("attempt")


def latest_by_key(spark: SparkSession, sink: str, key: str, value: str, schema: str | None = None) -> DataFrame:
    """Current ``(key, value)``: of each key the value of the latest batch that has it."""
    rows = sink_rows(spark, sink, schema or f"{key} string, {value} bigint")
    return rows.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def latest_batch(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows of the latest batch, for sinks whose every batch is the whole result."""
    last = commits_in_use(spark, sink)[-1:]
    rows = [stored(spark, f"{sink}/batch_id={c.batch_id}/attempt={c.attempt}") for c in last]
    return rows[0] if rows and rows[0] is not None else spark.createDataFrame([], schema)


def batch_folder_writer(sink: str, full: bool = False, keyed: tuple[str, str] | None = None, snapshot_every: int = SNAPSHOT_EVERY):
    """``foreachBatch`` function that adds each batch to ``sink`` once.

    ``full`` says that every batch is the whole result.  ``keyed`` names the key
    and value of batches that hold changed keys; every ``snapshot_every``
    batches such a sink gets all current values in place of the changes.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark, whole = df.sparkSession, full
        known = commits_in_use(spark, sink)
        if known and known[-1].batch_id >= batch_id:
            return
        if keyed and len(known) >= snapshot_every:
            key, value = keyed
            older = latest_by_key(spark, sink, key, value).join(df, key, "left_anti")
            df, whole = df.select(key, value).unionByName(older), True
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{sink}/batch_id={batch_id}/attempt={attempt}")
        commit = spark.createDataFrame([(batch_id, attempt, whole)], COMMITS)
        commit.coalesce(1).write.mode("append").parquet(f"{sink}-commits")

    return write
