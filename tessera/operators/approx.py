"""Approximate aggregates for inputs too large to count or sort exactly.

Each is one built-in aggregate whose sketch has a fixed size per task, so the
shuffle does not grow with the data:

* ``distinct_estimate``: a theta sketch;
* ``frequent_items``: a frequent-items sketch (``approx_top_k``);
* ``quantiles``: ``percentile_approx`` (Greenwald-Khanna), always a value of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, col: str, alias: str, log_size: int = 16) -> DataFrame:
    """One row with the estimated number of distinct ``col`` values.

    The sketch holds up to ``2 ** log_size`` values exactly and samples beyond
    that, with a relative standard error below ``2 ** (-log_size / 2)``.
    """
    sketch = F.theta_sketch_agg(col, log_size)
    return df.agg(F.theta_sketch_estimate(sketch).cast("double").alias(alias))


def frequent_items(
    df: DataFrame,
    col: str,
    min_share: float = 0.005,
    max_error_share: float = 0.001,
    alias: str = "n_estimate",
    tracked: int = 65_536,
) -> DataFrame:
    """``(col, alias)``: values whose share of all N rows may reach ``min_share``.

    Values are kept when their estimate reaches ``(min_share - max_error_share / 2) * N``,
    which at most ``1 / (min_share - max_error_share / 2)`` of them can.  The
    sketch tracks ``tracked`` values, so its error is a small part of
    ``max_error_share * N``.
    """
    least = min_share - max_error_share / 2
    values = df.where(F.col(col).isNotNull())
    found = values.agg(
        F.call_function("approx_top_k", F.col(col), F.lit(int(2 / least)), F.lit(tracked)).alias("_top"), F.count(F.lit(1)).alias("_rows")
    )
    items = found.select("_rows", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= least * F.col("_rows")).select(
        F.col("_item.item").alias(col), F.col("_item.count").alias(alias)
    )


def quantiles(df: DataFrame, col: str, qs: Sequence[float], alias: str, accuracy: int = 10_000) -> DataFrame:
    """``(q, alias)`` for each ``q``: a value of ``col`` whose rank is within ``1/accuracy`` of ``q``."""
    values = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    return values.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias(alias))
        )
    ).select(F.col("q").cast("double"), F.col(alias).cast("bigint"))
