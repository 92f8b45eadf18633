"""Term counting, ranking and line statistics over text columns.

Each operator is a lazy DataFrame plan: tokenising is a ``Generate`` over a
regex extraction, counting is a partial plus final hash aggregate with one
shuffle on the term, and top-k is planned as ``TakeOrderedAndProject`` so no
full sort of the vocabulary ever happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    CASED_STOP_WORDS,
    LINE_BREAKS,
    TITLE_DELIMITERS,
    normalize_term,
    split_lines,
    split_tokens,
    strip_control,
)
from tessera.operators.broadcast import bounded_broadcast
from tessera.session import checkpoint_root


def tokenize(
    df: DataFrame,
    col: str = "text",
    keep: Sequence[str] = (),
    delimiters: str = TITLE_DELIMITERS + LINE_BREAKS,
) -> DataFrame:
    """One row ``(*keep, token)`` per maximal run of non-delimiters in ``col``."""
    return df.select(*keep, F.explode(split_tokens(col, delimiters)).alias("token"))


def remove_stop_words(terms: DataFrame, stop_words: DataFrame, term: str = "term", word: str = "word") -> DataFrame:
    """Drop rows whose ``term`` equals a stop word; the list is broadcast once to all tasks.

    An anti join ignores repeats on its right side, so the list needs no distinct.
    """
    stops = bounded_broadcast(stop_words.select(F.col(word).alias("_stop")))
    return terms.join(stops, F.col(term) == F.col("_stop"), "left_anti")


def normalized_terms(
    df: DataFrame,
    stop_words: DataFrame,
    col: str = "text",
    keep: Sequence[str] = (),
    delimiters: str = TITLE_DELIMITERS + LINE_BREAKS,
) -> DataFrame:
    """``(*keep, term)`` per kept token: split, trimmed, lower-cased, stop words removed."""
    tokens = tokenize(df, col, keep, delimiters)
    terms = tokens.select(*keep, normalize_term("token").alias("term")).where(F.col("term") != "")
    return remove_stop_words(terms, stop_words)


def cased_terms(
    df: DataFrame,
    col: str = "text",
    keep: Sequence[str] = (),
    stop_words: Sequence[str] = CASED_STOP_WORDS,
    delimiters: str = TITLE_DELIMITERS + LINE_BREAKS,
) -> DataFrame:
    """``(*keep, term)`` per token whose normalised form is non-empty and not a stop word.

    The stop test is case-insensitive but the token is kept exactly as written.
    """
    tokens = tokenize(df, col, keep, delimiters)
    norm = normalize_term("token")
    return tokens.where((norm != "") & ~norm.isin(list(stop_words))).select(
        *keep, F.col("token").alias("term")
    )


def removals_by_word(df: DataFrame, words: DataFrame, col: str = "text", word: str = "word") -> DataFrame:
    """``(word, n, rows)``: the tokens that each entry of ``words`` removes, and in how many rows of ``df``.

    Sorted tokens show where a row has a term for the first time, so both
    counts come from one grouping.
    """
    terms = F.array_sort(F.transform(split_tokens(col), normalize_term))
    marked = F.transform("_terms", lambda t, i: F.struct(t.alias("_term"), (~t.eqNullSafe(F.get("_terms", i - 1))).alias("_first")))
    found = df.select(terms.alias("_terms")).select(F.inline(marked))
    entries = bounded_broadcast(words.select(word).distinct())
    counts = found.join(entries, F.col("_term") == F.col(word), "left_semi").groupBy("_term").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_first").alias("rows")
    )
    return entries.join(counts, F.col(word) == F.col("_term"), "left").drop("_term").na.fill(0, ["n", "rows"])


def count_terms(terms: DataFrame, term: str = "term") -> DataFrame:
    """``(term, n)``: occurrences per term, combined map-side before the shuffle."""
    return terms.groupBy(term).agg(F.count(F.lit(1)).alias("n"))


def term_counts(df: DataFrame, stop_words: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of every normalised, non-stop-word term."""
    return count_terms(normalized_terms(df, stop_words, col))


def cased_term_counts(df: DataFrame, col: str = "text", stop_words: Sequence[str] = CASED_STOP_WORDS) -> DataFrame:
    """Occurrences of every case-kept term."""
    return count_terms(cased_terms(df, col, stop_words=stop_words))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The ``k`` first rows under ``order`` (a bounded per-task heap, then one merge)."""
    return df.orderBy(*order).limit(k)


def top_terms(counts: DataFrame, k: int = 10, term: str = "term", n: str = "n") -> DataFrame:
    """The ``k`` greatest rows by ``(n, term)``: at the cut-off the greater term wins."""
    return top_k(counts, [F.col(n).desc(), F.col(term).desc()], k)


def top_term_stats(top: DataFrame, n: str = "n") -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of the counts in ``top``, as ``(stat, value)``.

    Mean is the truncated ``Sum div k`` and Var uses that truncated mean, in one
    pass: ``(sum(x^2) - 2*mean*sum + k*mean^2) div k``, squared in decimal so
    nothing overflows.  An empty input gives no rows.
    """
    x = F.col(n).cast("decimal(38,0)")
    agg = top.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(x).alias("s"),
        F.sum(x * x).alias("s2"),
        F.min(n).alias("mn"),
        F.max(n).alias("mx"),
    ).where(F.col("k") > 0)
    mean = F.expr("s div k")
    var = F.expr("(s2 - 2 * (s div k) * s + k * (s div k) * (s div k)) div k")
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("Mean").alias("stat"), mean.cast("bigint").alias("value")),
                F.struct(F.lit("Sum").alias("stat"), F.col("s").cast("bigint").alias("value")),
                F.struct(F.lit("Min").alias("stat"), F.col("mn").cast("bigint").alias("value")),
                F.struct(F.lit("Max").alias("stat"), F.col("mx").cast("bigint").alias("value")),
                F.struct(F.lit("Var").alias("stat"), var.cast("bigint").alias("value")),
            )
        )
    )


def count_lines_containing(df: DataFrame, needles: Sequence[str] = ("a", "b"), col: str = "text") -> DataFrame:
    """``(needle, n)``: lines containing each literal, over all rows split into lines.

    One scan: each row contributes the number of its lines holding the needle,
    so no row is exploded.  Null text holds no lines.
    """
    lines = split_lines(col)
    sums = [
        F.coalesce(F.sum(F.size(F.filter(lines, _contains(nd)))), F.lit(0)).alias(f"n{i}")
        for i, nd in enumerate(needles)
    ]
    counts = df.where(F.col(col).isNotNull()).agg(*sums)
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(nd).alias("needle"), F.col(f"n{i}").cast("bigint").alias("n")) for i, nd in enumerate(needles)])
        )
    )


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` as a case-sensitive literal (null never does)."""
    return df.where(F.col(col).contains(needle))


def _contains(needle: str):
    return lambda line: line.contains(needle)


def lines_containing(df: DataFrame, needle: str = "a", col: str = "text", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``(*keep, line_no, line)`` for every line holding ``needle``, numbered from 0 per row."""
    return (
        df.select(*keep, F.posexplode(split_lines(col)).alias("line_no", "line"))
        .where(F.col("line").contains(needle))
        .select(*keep, F.col("line_no").cast("int"), "line")
    )


def vocabulary_size(terms: DataFrame, term: str = "term") -> DataFrame:
    """One row: ``tokens`` (occurrences) and ``terms`` (distinct values)."""
    return terms.agg(
        F.count(F.lit(1)).alias("tokens"), F.count_distinct(term).alias("terms")
    ).select(F.col("tokens").cast("bigint"), F.col("terms").cast("bigint"))


def count_histogram(counts: DataFrame, n: str = "n", label: str = "terms") -> DataFrame:
    """``(n, label)``: how many keys have each count."""
    return counts.groupBy(n).agg(F.count(F.lit(1)).alias(label))


__all__ = [
    "cased_term_counts",
    "cased_terms",
    "count_histogram",
    "count_lines_containing",
    "count_terms",
    "filter_contains",
    "lines_containing",
    "normalized_terms",
    "remove_stop_words",
    "strip_control",
    "term_counts",
    "tokenize",
    "top_k",
    "top_term_stats",
    "top_terms",
    "vocabulary_size",
]


def token_sequence(text: Column | str) -> Column:
    """All normalised tokens of ``text`` in order, stop words included; null text gives none."""
    tokens = F.transform(split_tokens(text), normalize_term)
    return F.coalesce(F.filter(tokens, lambda t: t != ""), F.array().cast("array<string>"))


def phrase_mentions(phrases: DataFrame, texts: DataFrame, phrase: str = "text", text: str = "text") -> DataFrame:
    """``(phrase, titles, mentions, sentences)``: phrases whose tokens follow one another in some row of ``texts``.

    ``titles`` counts the rows of ``phrases`` with these tokens, ``mentions`` the
    places in ``texts`` and ``sentences`` the rows with a place.  Texts with
    equal tokens are searched once.  Single words are counted before they meet
    the phrases.  Of the longer runs in a text, only those are cut out that begin
    with the same two tokens as a phrase and have its length.
    """
    tokens = phrases.select(token_sequence(phrase).alias("tokens")).where(F.size("tokens") > 0)
    # Tokens hold no space, so the joined string stands for the sequence.
    known = tokens.groupBy(F.array_join("tokens", " ").alias("phrase"), F.size("tokens").alias("length")).agg(F.count(F.lit(1)).alias("titles"))
    checkpoint_root(phrases.sparkSession)
    known = known.checkpoint()
    longest = known.agg(F.max("length")).first()[0] or 1
    distinct = texts.select(token_sequence(text).alias("tokens")).where(F.size("tokens") > 0).groupBy("tokens").agg(F.count(F.lit(1)).alias("rows"))

    # Sorted, so that the first of equal words in a text is known from the one before it.
    in_order = distinct.select("rows", F.array_sort("tokens").alias("words"))
    words = in_order.select("rows", "words", F.posexplode("words").alias("at", "phrase")).select(
        "phrase", "rows", F.when((F.col("at") > 0) & (F.col("phrase") == F.get("words", F.col("at") - 1)), 0).otherwise(F.col("rows")).alias("new")
    )
    counted = words.groupBy("phrase").agg(F.sum("rows").alias("mentions"), F.sum("new").alias("sentences"))
    single = counted.join(known.where("length = 1"), "phrase").select("phrase", "titles", "mentions", "sentences")

    start = lambda run: F.xxhash64(F.substring_index(run, " ", 2)).alias("start")
    several = known.where("length > 1")
    begun = several.groupBy(start("phrase")).agg(F.collect_set("length").alias("lengths"))
    places = distinct.where(F.size("tokens") > 1).select("tokens", "rows", F.explode(F.sequence(F.lit(1), F.size("tokens") - 1)).alias("at"))
    places = places.select(
        F.xxhash64("tokens").alias("text"), "rows", (F.size("tokens") - F.col("at") + 1).alias("left"), F.array_join(F.slice("tokens", "at", longest), " ").alias("run")
    )
    fitting = F.explode(F.filter("lengths", lambda n: n <= F.col("left"))).alias("length")
    runs = places.withColumn("start", start("run")).join(bounded_broadcast(begun), "start").select("text", "rows", "run", fitting)
    runs = runs.select("text", "rows", F.call_function("substring_index", "run", F.lit(" "), "length").alias("phrase"))
    found = runs.join(bounded_broadcast(several.select("phrase", "titles")), "phrase")
    by_text = found.groupBy("phrase", "titles", "text", "rows").agg(F.count(F.lit(1)).alias("places"))
    mentions = F.sum(F.col("rows") * F.col("places")).alias("mentions")
    return single.unionByName(by_text.groupBy("phrase", "titles").agg(mentions, F.sum("rows").alias("sentences")))
