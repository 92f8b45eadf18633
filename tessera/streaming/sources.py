"""Streaming sources: tables of arriving files read with a declared schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders and globs; a path ending in ``.parquet`` (one
    table file) is turned into a one-name glob of its folder, so later files
    of the same name pattern are not picked up by accident.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and "*" not in name and "{" not in name:
        return f"{head}/{{{name}}}"
    return path


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files under ``path`` with an explicit schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path))


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which spills to local disk instead of the JVM heap.

    The session's own setting is put back afterwards; a started stream keeps the one it started with.
    """
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
