"""Sentence-stream jobs run over the ``sentences`` table read as a stream.

Each job starts a Structured Streaming query with a checkpoint in its run
folder, drains what has arrived (``availableNow``) and returns its sink, read
back.  Starting the same job again on the same run folder resumes from the
checkpoint: only new files are read and state carries over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import SCHEMAS, read_table, table_path
from tessera.streaming import words as sw
from tessera.streaming.sources import read_stream

SENTENCES = SCHEMAS["sentences"]
NEEDLES = ("a", "b")


def _source_path(folder: str, source: str | None) -> str:
    return source or table_path(folder, "sentences")


def _by_needle() -> Column:
    """A row per needle in place of a column each: ``found`` with ``needle`` and ``n``."""
    named = [F.struct(F.lit(nd).alias("needle"), F.col(f"n{i}").alias("n")) for i, nd in enumerate(NEEDLES)]
    return F.explode(F.array(*named)).alias("found")


def sentence_stream_landing(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land every delivered sentence row, unchanged, into a Parquet table."""
    out = out or run_folder(spark, "sentence_landing")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    sw.start_append(stream, f"{out}/landed", f"{out}/checkpoint").awaitTermination()
    return sw.read_file_sink(spark, f"{out}/landed", SENTENCES)


def deduplicated_sentence_landing(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land every event once, however often and however late the feeds deliver it again.

    The ids seen stay in the stream's state for good, 8 bytes and a key each.
    """
    out = out or run_folder(spark, "deduplicated_landing")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    sw.start_append(stream.dropDuplicates(["event_id"]), f"{out}/landed", f"{out}/checkpoint").awaitTermination()
    return sw.read_file_sink(spark, f"{out}/landed", SENTENCES)


def stream_words(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Split each streamed sentence into ``(event_id, pos, word)`` rows, appended per batch."""
    out = out or run_folder(spark, "stream_words")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    sw.start_append(sw.words(stream), f"{out}/words", f"{out}/checkpoint").awaitTermination()
    return sw.read_file_sink(spark, f"{out}/words", "event_id bigint, pos int, word string")


def stream_word_count(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count per word, kept in checkpointed state; the sink holds current counts."""
    out = out or run_folder(spark, "stream_word_count")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    counts = sw.word_counts(sw.words(stream, keep=()))
    sw.start_to_folders(counts, f"{out}/counts", f"{out}/checkpoint", "update", keyed=("word", "n")).awaitTermination()
    return sw.latest_by_key(spark, f"{out}/counts", "word", "n")


def stream_count_changelog(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``(word, n)`` for every word occurrence, n being its count so far."""
    out = out or run_folder(spark, "stream_changelog")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    log = sw.count_changelog(sw.words(stream, keep=()))
    sw.start_append(log, f"{out}/changelog", f"{out}/checkpoint").awaitTermination()
    return sw.read_file_sink(spark, f"{out}/changelog", "word string, n bigint")


def stream_top_words(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ten words with the highest running counts; the sink keeps each batch's top ten."""
    out = out or run_folder(spark, "stream_top_words")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    top = sw.top_words(sw.words(stream, keep=()), 10)
    sw.start_to_folders(top, f"{out}/top", f"{out}/checkpoint", "complete").awaitTermination()
    return sw.latest_batch(spark, f"{out}/top", "word string, n bigint").select("word", "n")


def top_words_per_source(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each source feed, ranked from 1; the greater word wins ties.

    Occurrences are counted per source and word before any source is ranked, so
    a busy feed costs one row per different word.
    """
    sentences = read_table(spark, folder, "sentences")
    counts = sw.words(sentences, keep=("source",)).groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("source").orderBy(F.desc("n"), F.desc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("source", "rank", "word", "n")


def stream_line_contains_counts(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running number of streamed sentences containing 'a' and containing 'b'."""
    out = out or run_folder(spark, "stream_contains")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    counts = sw.contains_counts(stream, NEEDLES)
    sw.start_to_folders(counts, f"{out}/counts", f"{out}/checkpoint", "complete").awaitTermination()
    snap = sw.latest_batch(spark, f"{out}/counts", ", ".join(f"n{i} bigint" for i in range(len(NEEDLES))))
    if snap.isEmpty():
        return spark.createDataFrame([(nd, 0) for nd in NEEDLES], "needle string, n bigint")
    return snap.select(_by_needle()).select("found.*")


def stream_line_contains_counts_by_hour(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sentences containing 'a' and containing 'b' per hour of emission, and for all time under a null hour.

    ``closed`` marks hours that ended six hours or more before the latest
    emission.  It is only a mark: later rows of such an hour still count there.
    """
    out = out or run_folder(spark, "stream_contains_by_hour")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    sw.start_to_folders(
        sw.contains_counts_by_hour(stream, NEEDLES), f"{out}/counts", f"{out}/checkpoint", "complete"
    ).awaitTermination()
    counts = sw.latest_batch(spark, f"{out}/counts", "hour timestamp_ntz, n0 bigint, n1 bigint, latest timestamp_ntz")
    if counts.isEmpty():
        counts = spark.createDataFrame([(None, 0, 0, None)], counts.schema)
    watermark = counts.agg(F.max("latest") - F.expr("INTERVAL 6 HOURS")).scalar()
    closed = F.when(F.col("hour").isNotNull(), F.col("hour") + F.expr("INTERVAL 1 HOUR") <= watermark)
    return counts.select("hour", _by_needle(), closed.alias("closed")).select("hour", "found.needle", "found.n", "closed")


def stream_trending_words(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ten words of each day that gained most over the day before; the sink keeps each batch's ranking."""
    out = out or run_folder(spark, "stream_trending")
    stream = read_stream(spark, _source_path(folder, source), SENTENCES, max_files_per_trigger=max_files_per_trigger)
    by_day = sw.words_by_day(stream)
    sw.start_to_folders(by_day, f"{out}/ranking", f"{out}/checkpoint", "complete", summary=sw.trending_words).awaitTermination()
    return sw.latest_batch(spark, f"{out}/ranking", "day date, rank int, word string, n bigint, previous bigint")


# ---------------------------------------------------------------------------
# The batch answers in DuckDB SQL: the stream, once drained, must equal them.

_STREAM_WORDS = r"""
WITH pieces AS (
  SELECT event_id, emitted_at, text, regexp_split_to_array(text, '[\t\n\x0B\f\r 0-9!"#$%&''()*+,./:;<=>?@\[\\\]^_`{}~]+') AS p
  FROM sentences WHERE text IS NOT NULL
), kept AS (
  SELECT event_id, emitted_at,
         CASE WHEN text = '' THEN [''] ELSE
           list_filter(p, lambda x, i: x <> '' OR (i = 1 AND len(list_filter(p, lambda y: y <> '')) > 0)) END AS w
  FROM pieces
), words AS (
  SELECT event_id, emitted_at, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS pos FROM kept
)
"""

SENTENCE_STREAM_LANDING_SQL = "SELECT event_id, emitted_at, source, text FROM sentences"
STREAM_WORDS_SQL = _STREAM_WORDS + "SELECT event_id, CAST(pos AS INTEGER) AS pos, word FROM words"
TOP_WORDS_PER_SOURCE_SQL = """
WITH pieces AS (
  SELECT source, text, regexp_split_to_array(text, '[\\t\\n\\x0B\\f\\r 0-9!"#$%&''()*+,./:;<=>?@\\[\\\\\\]^_`{}~]+') AS p
  FROM sentences WHERE text IS NOT NULL
), words AS (
  SELECT source, unnest(CASE WHEN text = '' THEN [''] ELSE
    list_filter(p, lambda x, i: x <> '' OR (i = 1 AND len(list_filter(p, lambda y: y <> '')) > 0)) END) AS word
  FROM pieces
), counts AS (SELECT source, word, count(*) AS n FROM words GROUP BY source, word)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n
FROM counts QUALIFY rank <= 10
"""
STREAM_WORD_COUNT_SQL = _STREAM_WORDS + "SELECT word, count(*) AS n FROM words GROUP BY word"
STREAM_COUNT_CHANGELOG_SQL = _STREAM_WORDS + (
    ", totals AS (SELECT word, count(*) AS t FROM words GROUP BY word) "
    "SELECT word, CAST(unnest(range(1, t + 1)) AS BIGINT) AS n FROM totals"
)
STREAM_TOP_WORDS_SQL = _STREAM_WORDS + (
    "SELECT word, count(*) AS n FROM words GROUP BY word ORDER BY n DESC, word DESC LIMIT 10"
)
STREAM_LINE_CONTAINS_COUNTS_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(text, 'a')) AS n FROM sentences
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(text, 'b')) FROM sentences
"""

DEDUPLICATED_SENTENCE_LANDING_SQL = """
SELECT event_id, emitted_at, source, text FROM sentences QUALIFY row_number() OVER (PARTITION BY event_id) = 1
"""
STREAM_LINE_CONTAINS_COUNTS_BY_HOUR_SQL = """
WITH mark AS (SELECT max(emitted_at) - INTERVAL 6 HOURS AS w FROM sentences),
hours AS (
  SELECT date_trunc('hour', emitted_at) AS hour, count(*) FILTER (WHERE contains(text, 'a')) AS a,
         count(*) FILTER (WHERE contains(text, 'b')) AS b
  FROM sentences GROUP BY ALL
), every AS (SELECT * FROM hours UNION ALL SELECT NULL, coalesce(sum(a), 0), coalesce(sum(b), 0) FROM hours)
SELECT CAST(hour AS TIMESTAMP) AS hour, needle, CAST(n AS BIGINT) AS n, hour + INTERVAL 1 HOUR <= w AS closed
FROM (SELECT hour, 'a' AS needle, a AS n FROM every UNION ALL SELECT hour, 'b', b FROM every), mark
"""

STREAM_TRENDING_WORDS_SQL = _STREAM_WORDS + """, counts AS (
  SELECT CAST(emitted_at AS DATE) AS day, word, count(*) AS n FROM words GROUP BY ALL
), gains AS (
  SELECT c.day, c.word, c.n, coalesce(p.n, 0) AS previous
  FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.day = c.day - 1
  WHERE c.day - 1 IN (SELECT CAST(emitted_at AS DATE) FROM sentences)
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n - previous DESC, word DESC) AS INTEGER) AS rank, word, n, previous
FROM gains WHERE n > previous QUALIFY rank <= 10
"""
