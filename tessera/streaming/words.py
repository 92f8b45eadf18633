"""Streaming word jobs: landing, splitting, running counts, changelog, top words, line counts.

Every job is a Structured Streaming query with its own checkpoint, so a
stopped job resumes where it left off.  Sinks that hold "current" results are
written by ``foreachBatch`` through ``streaming.sinks``, which adds each batch
exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tessera.functions.text import stream_words as split_stream_words
from tessera.streaming.sinks import batch_folder_writer, latest_batch, latest_by_key, stored
from tessera.streaming.sources import read_stream, rocksdb_state

__all__ = ["batch_folder_writer", "latest_batch", "latest_by_key"]

# The changelog emits occurrence numbers in ranges of at most this many per row.
CHANGELOG_CHUNK = 1_000_000
# Groups that the words of a batch are dealt to; each looks its words up one by one.
STATE_BUCKETS = 64


def words(stream: DataFrame, text: str = "text", keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """``(*keep, pos, word)`` per word occurrence; stateless, append mode."""
    return stream.select(*keep, F.posexplode(split_stream_words(text)).alias("pos", "word")).select(
        *keep, F.col("pos").cast("int"), "word"
    )


def word_counts(word_stream: DataFrame) -> DataFrame:
    """Running ``(word, n)`` over all time; no watermark, counts never expire."""
    return word_stream.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(word_stream: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words greatest by ``(n, word)``; run in complete mode."""
    return word_counts(word_stream).orderBy(F.col("n").desc(), F.col("word").desc()).limit(k)


def contains_counts(stream: DataFrame, needles: tuple[str, ...] = ("a", "b"), text: str = "text") -> DataFrame:
    """Running number of rows whose text contains each needle (one row, one column per needle)."""
    return contains_by(stream.groupBy(), needles, text)


def contains_by(groups: GroupedData, needles: tuple[str, ...], text: str, *more: Column) -> DataFrame:
    """One column ``n0``, ``n1``, ... per needle: the rows of each group whose text contains it; then ``more``."""
    return groups.agg(*[F.count_if(F.col(text).contains(nd)).alias(f"n{i}") for i, nd in enumerate(needles)], *more)


def contains_counts_by_hour(
    stream: DataFrame, needles: tuple[str, ...] = ("a", "b"), text: str = "text", time: str = "emitted_at"
) -> DataFrame:
    """Like ``contains_counts`` for every full hour of ``time``, and for all time under a null hour.

    ``latest`` is the greatest time counted.  There is no watermark, so a row
    counts for its hour however late it comes; the state grows by one entry an hour.
    """
    # Cut without a conversion to the session's time zone, where hours can be missing.
    cut = f"`{time}` - make_dt_interval(0, 0, extract(MINUTE FROM `{time}`), extract(SECOND FROM `{time}`))"
    hours = F.explode(F.array(F.expr(cut), F.lit(None).cast("timestamp_ntz"))).alias("hour")
    return contains_by(stream.select(text, time, hours).groupBy("hour"), needles, text, F.max(time).alias("latest"))


def words_by_day(stream: DataFrame, text: str = "text", time: str = "emitted_at") -> DataFrame:
    """Running ``(day, word, n)``; the row with a null word counts the day's rows, with or without words.

    There is no watermark, so a row counts for its day however late it comes.
    """
    found = F.coalesce(split_stream_words(text), F.array().cast("array<string>"))
    every = F.explode(F.concat(found, F.array(F.lit(None).cast("string")))).alias("word")
    return stream.select(F.col(time).cast("date").alias("day"), every).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def trending_words(by_day: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, word, n, previous)``: the ``k`` words of each day that gained most over the day before.

    ``by_day`` is a result of ``words_by_day``.  Each count goes to its own day
    and, as ``previous``, to the next one.  Days whose day before has no rows are
    left out.
    """
    counted = lambda day, n, previous: F.struct(day.alias("day"), "word", n.alias("n"), previous.alias("previous"))
    none = F.lit(0).cast("bigint")
    both = F.array(counted(F.col("day"), F.col("n"), none), counted(F.date_add("day", 1), none, F.col("n")))
    totals = by_day.select(F.inline(both)).groupBy("day", "word").agg(F.sum("n").alias("n"), F.sum("previous").alias("previous"))
    comparable = by_day.where("word IS NULL").select(F.date_add("day", 1).alias("day"))
    gained = totals.where("word IS NOT NULL AND n > previous").join(comparable, "day", "left_semi")
    order = Window.partitionBy("day").orderBy(F.desc(F.col("n") - F.col("previous")), F.desc("word"))
    return gained.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("day", "rank", "word", "n", "previous")


def _word_combiner():
    """Per-partition word counts in Arrow, so a hot word reaches its state group as one row per task."""

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        parts = []
        for batch in batches:
            words = batch.column(0).drop_null()
            if len(words):
                vc = pc.value_counts(words)
                parts.append(pa.table({"word": vc.field("values"), "c": pc.cast(vc.field("counts"), pa.int64())}))
        if parts:
            merged = pa.concat_tables(parts).group_by("word").aggregate([("c", "sum")])
            yield from merged.select(["word", "c_sum"]).rename_columns(["word", "c"]).to_batches()

    return run


class WordCounter(StatefulProcessor):
    """Keeps the running count of every word of a bucket as a state entry of its own.

    For each word of a batch it emits the range of occurrence numbers that the
    batch adds, in pieces of at most ``chunk`` numbers.
    """

    def __init__(self, chunk: int):
        self.chunk = chunk

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", "word string", "n bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch: dict[str, int] = {}
        for part in rows:
            for word, n in zip(part["word"], part["c"]):
                batch[word] = batch.get(word, 0) + int(n)
        ranges = []
        for word, n in batch.items():
            before = self.counts.getValue((word,))
            start = before[0] if before else 0
            self.counts.updateValue((word,), (start + n,))
            ranges += [(word, at, min(at + self.chunk, start + n)) for at in range(start, start + n, self.chunk)]
        yield pd.DataFrame(ranges, columns=["word", "start", "stop"])

    def close(self) -> None:
        """Nothing is held open."""


def count_changelog(word_stream: DataFrame, chunk: int = CHANGELOG_CHUNK, state_buckets: int = STATE_BUCKETS) -> DataFrame:
    """``(word, n)`` for every occurrence: a word seen three times emits 1, 2 and 3.

    Each task first counts its words (a stateless map-side combine), so a word
    that dominates a batch arrives as one row per task.  Words are then hashed
    into ``state_buckets`` groups, so Python runs once per bucket and batch.
    Each word has its own state entry: a batch reads and writes the entries of
    its own words only.  The ranges of occurrence numbers are expanded in the
    JVM.  Needs the RocksDB state store; ``state_buckets`` can't change between
    restarts.
    """
    bucket = F.pmod(F.xxhash64("word"), F.lit(state_buckets))
    ranges = (
        word_stream.select("word")
        .mapInArrow(_word_combiner(), "word string, c long")
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .transformWithStateInPandas(WordCounter(chunk), "word string, start long, stop long", "Append", "None")
    )
    return ranges.select("word", F.explode(F.sequence(F.col("start") + 1, F.col("stop"))).alias("n"))


# --- starting streams -----------------------------------------------------------------------


def _started(writer, checkpoint: str, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def start_to_folders(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str,
    available_now: bool = True,
    trigger_seconds: int = 10,
    keyed: tuple[str, str] | None = None,
    summary: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start ``df`` with a batch-folder sink; bounded (``availableNow``) or continuous.

    In complete mode every batch is the whole result.  ``keyed`` names the key
    and value column of an update stream.  With ``summary`` the sink gets that
    function of every batch in place of its rows.
    """
    add = batch_folder_writer(sink, output_mode == "complete", keyed)
    write = (lambda batch, batch_id: add(summary(batch), batch_id)) if summary else add
    with rocksdb_state(df.sparkSession):
        return _started(df.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint, available_now, trigger_seconds)


def start_append(
    df: DataFrame, sink: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 10
) -> StreamingQuery:
    """Start ``df`` appending to a Parquet file sink (exactly once through its commit log)."""
    with rocksdb_state(df.sparkSession):
        return _started(df.writeStream.format("parquet").option("path", sink), checkpoint, available_now, trigger_seconds)


def run_word_count_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: str = "text string",
    fmt: str = "parquet",
    available_now: bool = True,
    trigger_seconds: int = 10,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Read sentences arriving under ``source``, split them and keep running word counts.

    Bounded (``available_now``: drain what has arrived, then stop) or
    continuous (a micro-batch every ``trigger_seconds``).  Restarting with the
    same ``checkpoint`` resumes from the last committed batch; current counts
    are read with ``latest_by_key(spark, sink, "word", "n")``.
    """
    stream = read_stream(spark, source, schema, fmt, max_files_per_trigger)
    counts = word_counts(words(stream, keep=()))
    return start_to_folders(counts, sink, checkpoint, "update", available_now, trigger_seconds, keyed=("word", "n"))


def read_file_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows of a Parquet file sink; empty when the stream has not committed a batch yet."""
    rows = stored(spark, sink, schema=schema)
    return spark.createDataFrame([], schema) if rows is None else rows
