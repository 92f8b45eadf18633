"""Quality rules and a log-likelihood ratio between trusted and raw text.

Every n-gram of a text is hashed into one of a fixed number of buckets.  Two
multinomials over the buckets are counted, one from texts that people trust,
one from the whole corpus.  A text's score is the mean log ratio of its
n-grams, so long and short texts compare, and one fixed threshold decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.corpus import bind, read_corpus_table, settled
from tessera.operators.broadcast import bounded_broadcast

BUCKETS = 1 << 16
# Texts that score below this mean log ratio are closer to the rejected part of the corpus.
THRESHOLD = -0.1

SPACES = r"[ \t-\r]+"


def word_hashes(text: Column) -> Column:
    """The hash of every run of anything but ASCII whitespace, in order."""
    return F.transform(F.array_remove(F.split(text, SPACES), ""), lambda word: F.xxhash64(word))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows found twice or more among the hashed ``words``.

    Each window's hash and place share one long, the place in the low bits,
    so one sort brings equal windows together.
    """

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
        step = lambda acc, p: F.struct((acc["n"] + p + 3 - F.greatest(acc["end"], p)).alias("n"), (p + 3).alias("end"))
        return F.aggregate(F.array_sort(places), start, step, lambda acc: acc["n"])

    def among(low: Column) -> Column:
        place = lambda i: F.bitwise_not(low).bitwiseAND(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
        windows = F.transform(words, lambda _, i: place(i).bitwiseOR(i.cast("bigint")))
        hashed = F.sort_array(F.slice(windows, 1, F.size(words) - 2))
        # Outside the array there is no neighbour, and a comparison with it is never true.
        twice = lambda s: F.filter(
            s,
            lambda x, i: (x.bitwiseOR(low) == F.get(s, i + 1).bitwiseOR(low))
            | (x.bitwiseOR(low) == F.get(s, i - 1).bitwiseOR(low)),
        )
        return bind(hashed, lambda s: covered(F.transform(twice(s), lambda x: x.bitwiseAND(low))))

    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(words)))) - 1
    return F.when(F.size(words) >= 4, bind(low, among)).otherwise(F.lit(0).cast("bigint"))


def ngrams_at(words: Column, word: Column, at: Column) -> list[Column]:
    """The hashes of the single word at a place and of the pair that it begins."""
    return [word, F.xxhash64(word, F.get(words, at + 1))]


def bucket_of(ngram: Column) -> Column:
    return ngram.bitwiseAND(F.lit(BUCKETS - 1).cast("bigint")).cast("int")


def log_ratios(docs: DataFrame, trusted: Column, text_col: str = "text") -> DataFrame:
    """``(bucket, weight)``: log ratio of each bucket's share in ``trusted`` rows and in all rows, add-one smoothed."""
    words = word_hashes(F.col(text_col))
    named = lambda w, x, i: F.struct(*[g.alias(f"gram{n}") for n, g in enumerate(ngrams_at(w, x, i))])
    grams = bind(words, lambda w: F.transform(w, lambda x, i: named(w, x, i)))
    listed = docs.select(trusted.cast("int").alias("good"), grams.alias("grams"))
    counted = (
        listed.select("good", F.inline("grams"))
        .select("good", F.explode(F.array(bucket_of(F.col("gram0")), bucket_of(F.col("gram1")))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.sum("good").alias("good"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = settled(every.join(counted, "bucket", "left").na.fill(0))
    n_raw, n_good = counts.agg(F.sum("raw"), F.sum("good")).first()
    share = lambda n, total: F.log((F.col(n) + 1) / F.lit(float(total + BUCKETS)))
    return counts.select("bucket", (share("good", n_good) - share("raw", n_raw)).alias("weight"))


def mean_log_ratio(words: Column, weights: Column) -> Column:
    """The mean weight of the n-grams of the hashed ``words``, null without words; ``weights`` is indexed by bucket."""

    def total(w: Column, by_bucket: Column) -> Column:
        weight = lambda ngram: F.get(by_bucket, bucket_of(ngram))
        parts = F.transform(w, lambda x, i: weight(ngrams_at(w, x, i)[0]) + weight(ngrams_at(w, x, i)[1]))
        return F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x)

    return F.when(F.size(words) > 0, bind(weights, lambda by_bucket: total(words, by_bucket)) / (2 * F.size(words)))


def measured(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, llr, base_failed)`` per row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    by_bucket = weights.agg(F.array_sort(F.collect_list(F.struct("bucket", "weight")))["weight"]).scalar()
    from_words = bind(
        word_hashes(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            repeated_words(w).alias("n_repeat_words"),
            mean_log_ratio(w, F.col("by_bucket")).alias("llr"),
        ),
    )
    measures = docs.select(id_col, text_col, by_bucket.alias("by_bucket")).select(
        id_col,
        F.length(reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), " \t\n\v\f\r", text)).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        F.explode(F.array(from_words)).alias("w"),
    ).select(id_col, "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "w.llr")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures.withColumn("base_failed", failed)


def judge_quality(
    docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """The measures of every row of ``docs`` with ``llr`` and ``kept``.

    ``trusted_ids`` lists the ids of trusted texts.  A row is kept when it
    passes the fixed rules and its mean log ratio reaches ``threshold``.  A
    null text is an empty one, which the rules reject.  Repeated and null ids
    keep their rows.
    """
    known = bounded_broadcast(trusted_ids.select(F.col(id_col).alias("trusted_id")).distinct())
    marked = docs.select(id_col, text_col).join(known, F.col(id_col) == F.col("trusted_id"), "left")
    weights = log_ratios(marked, F.col("trusted_id").isNotNull(), text_col)
    passed = F.coalesce(F.col("llr") >= threshold, F.lit(False))
    return measured(docs, settled(weights), id_col, text_col).withColumn("kept", ~F.col("base_failed") & passed)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, trusting those that people labelled good."""
    labels = read_corpus_table(spark, folder, "labels").where(F.col("quality") == 1)
    return judge_quality(read_corpus_table(spark, folder, "documents"), labels)
