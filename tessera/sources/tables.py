"""Typed readers for the raw input tables, one Parquet dataset per table.

Schemas are explicit: nothing is inferred, and a file whose columns do not fit
fails the scan instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "titles": "line_id bigint, text string",
    "sentences": "event_id bigint, emitted_at timestamp_ntz, source string, text string",
    "link_lines": "line_id bigint, text string",
    "league": "member string",
    "stop_words": "word string",
    "adjacency_lines": "line_id bigint, text string",
    "weighted_lines": "line_id bigint, text string",
    "car_lines": "line_id bigint, text string",
    "exam_lines": "line_id bigint, text string",
    "exam_scoring_lines": "line_id bigint, text string",
    "cell_puts": (
        "put_id bigint, table_name string, row_key string, family string, "
        "qualifier string, value string, version bigint"
    ),
    "table_families": "table_name string, family string",
    "customer": "c_custkey bigint, c_name string, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderpriority string",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
