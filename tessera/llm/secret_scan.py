"""Credentials in texts, told apart by how widely their values are copied.

Patterns find candidates.  A value that several owners or repositories hold is
an example from some manual; one that a single owner keeps in a single
repository and that looks random is likely to be live, and its place is
reported besides the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import read_corpus_table, settled

# (kind, pattern, group that holds the value, least length of that group), in the order in which spans are listed.
# The value always ends its match.
PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
LIVE = "live"

# What any of the patterns needs, to pass over other texts in one scan.
ANY_CANDIDATE = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"


def looks_random(value: Column) -> Column:
    """At least 16 characters, letters and digits among them, and 8 different ones."""
    distinct = F.size(F.array_distinct(F.split(value, "")))
    return (F.length(value) >= 16) & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (distinct >= 8)


def _matches(text: Column) -> Column:
    """All matches in ``text``: their kind, number, length, and the length of the text since the last match."""

    def listed(number: int, pattern: str, group: int) -> Column:
        parts = F.arrays_zip(
            F.split(text, pattern, -1).alias("before"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        )
        described = lambda p, i: F.struct(
            F.lit(number).alias("kind"),
            i.alias("number"),
            F.length(p["before"]).alias("gap"),
            F.length(p["match"]).alias("size"),
            p["value"].alias("value"),
        )
        return F.transform(F.filter(parts, lambda p: p["match"].isNotNull()), described)

    found = [listed(number, pattern, group) for number, (_, pattern, group, _) in enumerate(PATTERNS)]
    return F.concat(*found)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "lang",
    max_owners: int = 1,
    max_repositories: int = 1,
    max_documents: int = 3,
) -> DataFrame:
    """``(id_col, spans)``: the candidate and live credentials of every row's whole text.

    ``spans`` is an array of ``(start, kind, end, value)`` in code points, end
    exclusive, ordered by start.  ``kind`` numbers ``PATTERNS``; one beyond
    them marks the value of a credential that at most ``max_owners`` owners
    keep in at most ``max_repositories`` repositories and ``max_documents``
    rows.  A repository is a ``repository_col`` of one owner; null counts as a name.  A null text has no
    spans, and repeated and null ids keep their rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0"))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.struct(named(owner_col).alias("owner"), named(repository_col).alias("repository")).alias("place"),
        F.md5(text.cast("binary")).alias("digest"),
        text.alias("text"),
    )
    found = settled(
        rows.where(F.col("text").rlike(ANY_CANDIDATE))
        .select("place", "digest", F.monotonically_increasing_id().alias("row"), F.explode(_matches(F.col("text"))).alias("m"))
        .select("place", "digest", "row", "m.*", F.sha2("m.value", 256).alias("secret"))
    )
    long_enough = F.length("value") >= F.element_at(F.array(*[F.lit(p[3]) for p in PATTERNS]), F.col("kind") + 1)
    held = (
        found.where(long_enough & looks_random(F.col("value")))
        .groupBy("secret")
        .agg(
            F.count_distinct("place.owner").alias("owners"),
            F.count_distinct("place").alias("repositories"),
            F.count_distinct("row").alias("documents"),
        )
        .where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories) & (F.col("documents") <= max_documents))
        .select("secret", F.lit(True).alias("live"))
    )
    # Equal texts have equal matches, so places are worked out once for each text.
    so_far = Window.partitionBy("digest", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        found.drop("place", "row")
        .dropDuplicates(["digest", "kind", "number"])
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .where(long_enough)
        .join(held, "secret", "left")
    )
    span = lambda start, kind: F.struct(start.alias("start"), kind.alias("kind"), F.col("end").alias("end"), F.col("value").alias("value"))
    own = span(F.col("end") - F.col("size"), F.col("kind"))
    live = span(F.col("end") - F.length("value"), F.lit(len(PATTERNS)))
    spans = placed.select(
        "digest", F.explode(F.when(F.col("live"), F.array(own, live)).otherwise(F.array(own))).alias("span")
    )
    listed = spans.groupBy("digest").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return (
        rows.select("id", "digest")
        .join(listed, "digest", "left")
        .select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))
    )


def _listing(spans: Column) -> Column:
    names = F.array(*[F.lit(p[0]) for p in PATTERNS], F.lit(LIVE))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document; a source's texts in one language are one repository."""
    found = find_secrets(read_corpus_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id",
        *[count(number).alias(f"n_{kind}") for number, (kind, *_) in enumerate(PATTERNS)],
        F.sha2(_listing(base), 256).alias("base_sha256"),
        _listing(F.col("spans")).alias("spans"),
    )
