"""Plain-text folders: lines, key-TAB-value lines and side lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(text)`` per line of a file or folder of text files."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` per line, split at the first tab; no tab gives a null value."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value")
    )


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct lines of a side list (stop words, member ids) as ``(item)``."""
    return spark.read.text(path).select(F.col("value").alias("item")).distinct()


def write_key_values(
    df: DataFrame,
    path: str,
    key: str | Column,
    value: str | Column,
    order_by: list[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``key<TAB>value`` text lines with no quoting.

    ``order_by`` gives a global order across the written part files;
    ``single_file`` is for small, bounded results such as a top-k list.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    line = F.concat_ws("\t", k.cast("string"), v.cast("string")).alias("value")
    _write_text(df, path, line, order_by, single_file)


def write_lines(
    df: DataFrame,
    path: str,
    value: str | Column,
    order_by: list[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write one value per line, optionally in a global order."""
    v = F.col(value) if isinstance(value, str) else value
    _write_text(df, path, v.cast("string").alias("value"), order_by, single_file)


def _write_text(df, path, line, order_by, single_file):
    if order_by:
        df = df.select(line, *[c.alias(f"_o{i}") for i, c in enumerate(order_by)])
        keys = [F.col(f"_o{i}") for i in range(len(order_by))]
        df = df.coalesce(1).sortWithinPartitions(*keys) if single_file else df.orderBy(*keys)
        df = df.select("value")
    else:
        df = df.select(line)
        if single_file:
            df = df.coalesce(1)
    df.write.mode("errorifexists").text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, text)`` for every line of a file or folder of text files.

    ``line_id`` is unique and increases with file and line order
    (``monotonically_increasing_id``); it has gaps between partitions.
    """
    return read_lines(spark, path).select(F.monotonically_increasing_id().alias("line_id"), "text")
