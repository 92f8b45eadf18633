"""Parsers for graph text lines: link lists, adjacency lists and weighted adjacency.

Each parser validates every line with column expressions and splits the input
into kept lines (typed ids) and quarantined lines (``line_id, text`` exactly as
read).  A line with no tokens is neither.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, vertical tab, form feed and CR.
WHITESPACE = "\t\n\x0b\f\r "
_WS_CLASS = r"\t\n\x0B\f\r "


class ParsedLines(NamedTuple):
    """Kept lines ``(line_id, src, targets)``, quarantined ``(line_id, text)``, and both tagged by ``status``."""

    kept: DataFrame
    quarantined: DataFrame
    tagged: DataFrame


def _split_tagged(tagged: DataFrame) -> ParsedLines:
    kept = tagged.where(F.col("status") == "kept").select("line_id", "src", "targets")
    bad = tagged.where(F.col("status") == "quarantined").select("line_id", "text")
    return ParsedLines(kept, bad, tagged)


def stage_lines(parsed: ParsedLines, path: str) -> ParsedLines:
    """Write the parsed lines once, partitioned by ``status``, and read them back.

    ``path/status=quarantined`` is the quarantine side table and
    ``path/status=kept`` holds the typed lines, so the text is parsed a single
    time however many outputs a job derives from it.
    """
    spark = parsed.tagged.sparkSession
    parsed.tagged.write.mode("errorifexists").partitionBy("status").parquet(path)
    return _split_tagged(spark.read.schema(parsed.tagged.schema).parquet(path))


def _is_id(token: Column) -> Column:
    """ASCII digits that fit a signed 64-bit integer."""
    return token.rlike("^[0-9]+$") & token.try_cast("bigint").isNotNull()


def _split(lines: DataFrame, pattern: str, text: str) -> DataFrame:
    return lines.withColumn("_tok", F.regexp_extract_all(F.col(text), F.lit(pattern), 0))


def _parse_ids(lines: DataFrame, pattern: str, line_id: str, text: str) -> ParsedLines:
    tok = _split(lines, pattern, text)
    has_tokens = F.size("_tok") > 0
    valid = F.forall("_tok", _is_id)
    ids = F.transform("_tok", lambda t: t.try_cast("bigint"))
    tagged = tok.where(has_tokens).select(
        F.col(line_id).alias("line_id"),
        F.when(~valid, F.col(text)).alias("text"),
        F.when(valid, F.get(ids, 0)).alias("src"),
        F.when(valid, F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))).alias("targets"),
        F.when(valid, F.lit("kept")).otherwise(F.lit("quarantined")).alias("status"),
    )
    return _split_tagged(tagged)


def parse_link_lines(lines: DataFrame, line_id: str = "line_id", text: str = "text") -> ParsedLines:
    """``SRC: DST DST ...`` lines, split at runs of colon and whitespace.

    The first token is the source page, each further token one link (repeats
    and self-links count).  Any token that is not a 64-bit decimal id
    quarantines the line.
    """
    return _parse_ids(lines, f"[^:{_WS_CLASS}]+", line_id, text)


def parse_adjacency_lines(lines: DataFrame, line_id: str = "line_id", text: str = "text") -> ParsedLines:
    """``ID NBR NBR ...`` lines split at runs of whitespace; each neighbour is one directed edge."""
    return _parse_ids(lines, f"[^{_WS_CLASS}]+", line_id, text)


def parse_weighted_lines(lines: DataFrame, line_id: str = "line_id", text: str = "text") -> ParsedLines:
    """``ID DST:W DST:W ...`` lines; kept lines carry ``targets`` as ``array<struct<dst, weight>>``.

    ``W`` is a non-negative decimal (digits with an optional fraction); any
    other token form, a negative weight included, quarantines the line.
    """
    tok = _split(lines, f"[^{_WS_CLASS}]+", text)
    has_tokens = F.size("_tok") > 0
    rest = F.slice(F.col("_tok"), 2, F.greatest(F.size("_tok") - 1, F.lit(0)))
    pair = r"^([0-9]+):([0-9]+(\.[0-9]+)?)\z"
    valid = _is_id(F.get(F.col("_tok"), 0)) & F.forall(
        rest, lambda t: t.rlike(pair) & F.regexp_extract(t, pair, 1).try_cast("bigint").isNotNull()
    )
    targets = F.transform(
        rest,
        lambda t: F.struct(
            F.regexp_extract(t, pair, 1).try_cast("bigint").alias("dst"),
            F.regexp_extract(t, pair, 2).try_cast("double").alias("weight"),
        ),
    )
    tagged = tok.where(has_tokens).select(
        F.col(line_id).alias("line_id"),
        F.when(~valid, F.col(text)).alias("text"),
        F.when(valid, F.get(F.col("_tok"), 0).try_cast("bigint")).alias("src"),
        F.when(valid, targets).alias("targets"),
        F.when(valid, F.lit("kept")).otherwise(F.lit("quarantined")).alias("status"),
    )
    return _split_tagged(tagged)


def read_link_lists(spark: SparkSession, path: str) -> ParsedLines:
    """Parse a file or folder of ``SRC: DST DST ...`` lines."""
    from tessera.sources.text_files import read_numbered_lines

    return parse_link_lines(read_numbered_lines(spark, path))


def read_adjacency(spark: SparkSession, path: str) -> ParsedLines:
    """Parse a file or folder of ``ID NBR NBR ...`` lines."""
    from tessera.sources.text_files import read_numbered_lines

    return parse_adjacency_lines(read_numbered_lines(spark, path))


def read_weighted_adjacency(spark: SparkSession, path: str) -> ParsedLines:
    """Parse a file or folder of ``ID DST:W DST:W ...`` lines."""
    from tessera.sources.text_files import read_numbered_lines

    return parse_weighted_lines(read_numbered_lines(spark, path))


def edges_of(kept: DataFrame) -> DataFrame:
    """``(line_id, src, dst)`` per listed target, repeats kept."""
    return kept.select("line_id", "src", F.explode("targets").alias("dst"))


def weighted_edges_of(kept: DataFrame) -> DataFrame:
    """``(line_id, src, dst, weight)`` per listed target, repeats kept."""
    return kept.select("line_id", "src", F.inline("targets"))


def vertices_of(kept: DataFrame, weighted: bool = False) -> DataFrame:
    """``(id)``: every id on a kept line, as source or as target."""
    targets = F.transform("targets", lambda t: t["dst"]) if weighted else F.col("targets")
    ids = F.concat(F.array(F.col("src")), targets)
    return kept.select(F.explode(ids).alias("id")).distinct()


def write_parsed(parsed: ParsedLines, out: str, edges: DataFrame, vertices: DataFrame | None = None) -> None:
    """Write the quarantine side table, the edge table and optionally the vertex table as Parquet."""
    parsed.quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    edges.write.mode("errorifexists").parquet(f"{out}/edges")
    if vertices is not None:
        vertices.write.mode("errorifexists").parquet(f"{out}/vertices")


def write_quarantine(parsed: ParsedLines, out: str) -> None:
    """Write only the quarantined lines to ``out/quarantine``."""
    parsed.quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")


# --- JSON vertex lines: [id, value, [[dst, weight], ...]] ---------------------------------


def to_json_vertex_lines(vertices: DataFrame, value: str = "value") -> DataFrame:
    """One text line per vertex from ``(id, value, edges array<struct<dst, weight>>)``.

    A null value is written as JSON null; edges keep their array order.
    """
    edge_text = F.transform(
        "edges", lambda e: F.concat(F.lit("["), e["dst"].cast("string"), F.lit(","), e["weight"].cast("string"), F.lit("]"))
    )
    v = F.coalesce(F.col(value).cast("string"), F.lit("null"))
    line = F.concat(
        F.lit("["), F.col("id").cast("string"), F.lit(","), v, F.lit(",["), F.array_join(edge_text, ","), F.lit("]]")
    )
    return vertices.select(line.alias("value"))


def write_json_vertices(vertices: DataFrame, path: str, value: str = "value") -> None:
    """Write ``(id, value, edges)`` rows as JSON vertex lines into a new folder."""
    to_json_vertex_lines(vertices, value).write.mode("errorifexists").text(path)


def read_json_vertex_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(id, value, edges)`` from a folder of JSON vertex lines."""
    raw = spark.read.text(path)
    parts = F.from_json("value", "array<string>")
    edges = F.from_json(F.get(parts, 2), "array<array<string>>")
    return raw.select(
        F.get(parts, 0).cast("bigint").alias("id"),
        F.get(parts, 1).cast("double").alias("value"),
        F.transform(
            edges,
            lambda e: F.struct(F.get(e, 0).cast("bigint").alias("dst"), F.get(e, 1).cast("double").alias("weight")),
        ).alias("edges"),
    )
