"""Exact-size seeded sampling with replacement, independent of partitioning.

Draw ``i`` takes the row at position
``int(first 15 hex digits of sha1(seed || ':' || i)) mod R`` in the order of a
unique key.  Positions come from a range-partitioned, checkpointed copy of the
table: per-partition counts give the offsets and the row count, so the input is
read once, and no global window or single task ever holds all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.broadcast import broadcast_known
from tessera.session import checkpoint_root

def normalize_seed(seed: str) -> str:
    """Seeds are compared trimmed and lower-cased: 'Title Sample' and 'title sample' agree."""
    return seed.strip().lower()


def draw_position(seed: str, draw: Column, rows: int) -> Column:
    """Position (0-based) of draw ``draw`` among ``rows`` rows for ``seed``."""
    digest = F.sha1(F.concat(F.lit(normalize_seed(seed) + ":"), draw.cast("string")).cast("binary"))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % F.lit(rows)


def dense_positions(df: DataFrame, key: str, parts: int | None = None, position: str = "position") -> tuple[DataFrame, int]:
    """``df`` with ``position``, the 0-based rank of unique ``key`` in ascending order, and the row count.

    The key is range-partitioned (``parts`` partitions, by default the session's
    shuffle width) and sorted within partitions, then checkpointed so the
    partition boundaries are fixed once.  ``monotonically_increasing_id``
    gives the index within each partition; the per-partition row counts (one
    small row per partition) give the offsets and the total.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(parts, key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_part"], r["_rows"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).collect())
    offsets, total = [], 0
    for part, rows in counts:
        offsets.append((part, total))
        total += rows
    offset_table = spark.createDataFrame(offsets, "_part int, _offset bigint")
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = (
        ordered.join(broadcast_known(offset_table, len(offsets)), "_part")
        .withColumn(position, F.col("_offset") + within)
        .drop("_part", "_mid", "_offset")
    )
    return numbered, total


def seeded_sample(
    spark: SparkSession, df: DataFrame, key: str, seed: str, draws: int = 10_000
) -> DataFrame:
    """Exactly ``draws`` rows of ``df`` drawn with replacement, as ``(draw, *columns)``.

    Positions follow ascending ``key`` (unique).  The draw table has a size set
    by the caller, so it is broadcast when it is small.  Only the key is numbered;
    the drawn keys then pick their rows in one plain scan.
    """
    numbered, rows = dense_positions(df.select(key), key)
    if rows == 0:
        return df.select(F.lit(None).cast("bigint").alias("draw"), *df.columns).limit(0)
    draw_ids = spark.range(draws).withColumnRenamed("id", "draw")
    picks = draw_ids.select("draw", draw_position(seed, F.col("draw"), rows).alias("position"))
    drawn = numbered.join(broadcast_known(picks, draws), "position").select("draw", F.col(key).alias("_drawn"))
    return df.join(broadcast_known(drawn, draws), df[key] == drawn["_drawn"]).select("draw", *df.columns)
