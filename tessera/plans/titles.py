"""Title-corpus jobs: term counts, top terms, statistics, samples and line counts.

Each job takes the folder that holds the input tables and returns a DataFrame.
Jobs that publish files write them to a fresh run folder under the shared
checkpoint folder and return what they wrote, read back, so the result is
computed once.  The SQL constants state the same results in DuckDB over the
same tables and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import approx, sampling, text
from tessera.session import run_folder
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_key_values, read_list, write_key_values, write_lines

TOP_TERMS = 10
SAMPLE_SEED = "Title Sample"
SAMPLE_DRAWS = 10_000
SAMPLE_TOP_TERMS = 20


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "titles")


def _stops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


def _counts_from(spark: SparkSession, path: str, key: str = "term", value: str = "n") -> DataFrame:
    return read_key_values(spark, path).select(F.col("key").alias(key), F.col("value").cast("bigint").alias(value))


def title_term_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count every non-stop-word title term and write ``term<TAB>n`` lines.

    The stop list is broadcast once to every task; counting is one shuffle on
    the term with map-side combining, so a very frequent term costs no skew.
    """
    out = out or run_folder(spark, "title_term_counts")
    counts = text.term_counts(_titles(spark, folder), _stops(spark, folder))
    write_key_values(counts, f"{out}/counts", "term", "n")
    return _counts_from(spark, f"{out}/counts")


def top_titles(spark: SparkSession, folder: str, out: str | None = None, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` most frequent title terms, written ``term<TAB>n`` least frequent first.

    Ties at the cut-off go to the greater term; the selection is a bounded
    top-k (``TakeOrderedAndProject``), never a sort of the whole vocabulary.
    """
    out = out or run_folder(spark, "top_titles")
    counts = text.term_counts(_titles(spark, folder), _stops(spark, folder))
    top = text.top_terms(counts, k)
    write_key_values(top, f"{out}/top", "term", "n", order_by=[F.col("n"), F.col("term")], single_file=True)
    return _counts_from(spark, f"{out}/top")


def top_title_statistics(spark: SparkSession, folder: str, out: str | None = None, k: int = TOP_TERMS) -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of the ``k`` greatest term counts, as ``stat<TAB>value``."""
    out = out or run_folder(spark, "top_title_statistics")
    counts = text.term_counts(_titles(spark, folder), _stops(spark, folder))
    stats = text.top_term_stats(text.top_terms(counts, k))
    write_key_values(stats, f"{out}/stats", "stat", "value", single_file=True)
    return _counts_from(spark, f"{out}/stats", "stat", "value")


def cased_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every case-kept title word outside the twelve-word list."""
    return text.cased_term_counts(_titles(spark, folder))


def top_cased_words(spark: SparkSession, folder: str, out: str | None = None, k: int = TOP_TERMS) -> DataFrame:
    """Write all case-kept word counts, then the ``k`` greatest as ``term<TAB>n`` ascending."""
    out = out or run_folder(spark, "top_cased_words")
    write_key_values(text.cased_term_counts(_titles(spark, folder)), f"{out}/counts", "term", "n")
    top = text.top_terms(_counts_from(spark, f"{out}/counts"), k)
    write_key_values(top, f"{out}/top", "term", "n", order_by=[F.col("n"), F.col("term")], single_file=True)
    return _counts_from(spark, f"{out}/top")


def seeded_title_sample(spark: SparkSession, folder: str, seed: str = SAMPLE_SEED, draws: int = SAMPLE_DRAWS) -> DataFrame:
    """Exactly ``draws`` title rows drawn with replacement, repeatable from ``seed``."""
    return sampling.seeded_sample(spark, _titles(spark, folder), "line_id", seed, draws)


def sampled_top_words(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    seed: str = SAMPLE_SEED,
    draws: int = SAMPLE_DRAWS,
    k: int = SAMPLE_TOP_TERMS,
) -> DataFrame:
    """Top ``k`` terms of a seeded sample of titles; ties go to the smaller term.

    A row drawn twice counts twice.  The ranked terms are written one per line
    in rank order, beside a small table of the ranked counts.
    """
    out = out or run_folder(spark, "sampled_top_words")
    sample = sampling.seeded_sample(spark, _titles(spark, folder), "line_id", seed, draws)
    counts = text.term_counts(sample, _stops(spark, folder))
    top = text.top_k(counts, [F.col("n").desc(), F.col("term").asc()], k)
    top.coalesce(1).write.parquet(f"{out}/ranked_counts")
    ranked = spark.read.parquet(f"{out}/ranked_counts")
    write_lines(ranked, f"{out}/ranked", "term", order_by=[-F.col("n"), F.col("term")], single_file=True)
    return ranked


def line_contains_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of title lines containing 'a' and containing 'b' (case-sensitive)."""
    return text.count_lines_containing(_titles(spark, folder), ("a", "b"))


def lines_containing_needle(spark: SparkSession, folder: str, needle: str = "a") -> DataFrame:
    """Title lines containing ``needle``, with their row id and line number."""
    return text.lines_containing(_titles(spark, folder), needle)


def title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept normalised token of every title, with the title's ``line_id``."""
    return text.normalized_terms(_titles(spark, folder), _stops(spark, folder), keep=("line_id",))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Kept token occurrences and distinct terms of the title corpus."""
    return text.vocabulary_size(text.normalized_terms(_titles(spark, folder), _stops(spark, folder)))


def term_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct terms occur exactly ``n`` times, for every ``n`` that occurs."""
    counts = text.term_counts(_titles(spark, folder), _stops(spark, folder))
    return text.count_histogram(counts, "n", "terms")


def approx_title_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct title terms (HyperLogLog++), exact for small vocabularies."""
    terms = text.normalized_terms(_titles(spark, folder), _stops(spark, folder))
    return approx.distinct_estimate(terms, "term", "terms_estimate")


def approx_top_title_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent title terms with estimated counts, from mergeable per-task summaries."""
    terms = text.normalized_terms(_titles(spark, folder), _stops(spark, folder))
    return approx.frequent_items(terms, "term", min_share=0.005, max_error_share=0.001)


def stop_list_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the stop list as text lines, load it from there, and count the title tokens that each entry removes."""
    out = out or run_folder(spark, "stop_list_audit")
    write_lines(_stops(spark, folder), f"{out}/stop_words", "word")
    entries = read_list(spark, f"{out}/stop_words").where(F.col("item") != "").withColumnRenamed("item", "word")
    return text.removals_by_word(_titles(spark, folder), entries).withColumnRenamed("rows", "titles")


def read_key_value_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the title term counts as ``term<TAB>n`` lines, then read them back as strings."""
    out = out or run_folder(spark, "read_key_value_lines")
    counts = text.term_counts(_titles(spark, folder), _stops(spark, folder))
    write_key_values(counts, f"{out}/counts", "term", "n")
    return read_key_values(spark, f"{out}/counts")


def title_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every title found word for word in a streamed sentence, with the number of places and of sentences."""
    return text.phrase_mentions(_titles(spark, folder), read_table(spark, folder, "sentences"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over tables registered under their names.
# DuckDB's lower() neither maps İ to i + U+0307 nor emits final sigma, so the
# token query applies those two rules itself.

TITLE_TOKENS_SQL = r"""
WITH raw AS (
  SELECT line_id,
         unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')) AS tok
  FROM titles
), norm AS (
  SELECT line_id,
         regexp_replace(
           lower(replace(regexp_replace(tok, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')),
           '(\pL\pM*)σ(\pM*)$', '\1ς\2') AS term
  FROM raw
)
SELECT line_id, term FROM norm
WHERE term <> '' AND term NOT IN (SELECT word FROM stop_words)
"""

STOP_LIST_AUDIT_SQL = TITLE_TOKENS_SQL.split("SELECT line_id, term FROM norm")[0].replace(
    "FROM titles", "FROM (SELECT row_number() OVER () AS line_id, text FROM titles)"
) + """
SELECT w.word, count(term) AS n, count(DISTINCT line_id) AS titles
FROM (SELECT DISTINCT word FROM stop_words WHERE word <> '') w LEFT JOIN norm ON term = w.word GROUP BY w.word
"""

TITLE_TERM_COUNTS_SQL = f"SELECT term, count(*) AS n FROM ({TITLE_TOKENS_SQL}) GROUP BY term"

TOP_TITLES_SQL = f"""
SELECT term, n FROM ({TITLE_TERM_COUNTS_SQL}) ORDER BY n DESC, term DESC LIMIT 10
"""

TOP_TITLE_STATISTICS_SQL = f"""
WITH top AS ({TOP_TITLES_SQL}),
     a AS (SELECT count(*) AS k, sum(n) AS s, min(n) AS mn, max(n) AS mx FROM top),
     m AS (SELECT k, s, mn, mx, s // k AS mean FROM a WHERE k > 0),
     v AS (SELECT sum((n - mean) * (n - mean)) // any_value(k) AS var FROM top, m)
SELECT stat, CAST(value AS BIGINT) AS value FROM (
  SELECT 'Mean' AS stat, mean AS value FROM m UNION ALL
  SELECT 'Sum', s FROM m UNION ALL
  SELECT 'Min', mn FROM m UNION ALL
  SELECT 'Max', mx FROM m UNION ALL
  SELECT 'Var', var FROM v, m
)
"""

CASED_TERM_COUNTS_SQL = r"""
WITH raw AS (
  SELECT unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')) AS tok FROM titles
), kept AS (
  SELECT tok FROM raw
  WHERE lower(regexp_replace(tok, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
        NOT IN ('', 'the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')
)
SELECT tok AS term, count(*) AS n FROM kept GROUP BY tok
"""

TOP_CASED_WORDS_SQL = f"SELECT term, n FROM ({CASED_TERM_COUNTS_SQL}) ORDER BY n DESC, term DESC LIMIT 10"

SEEDED_TITLE_SAMPLE_SQL = """
WITH numbered AS (
  SELECT line_id, text, row_number() OVER (ORDER BY line_id) - 1 AS pos FROM titles
), total AS (SELECT count(*) AS r FROM titles),
draws AS (
  SELECT i AS draw,
         CAST(concat('0x', substr(sha1(concat('title sample:', CAST(i AS VARCHAR))), 1, 15)) AS BIGINT) % r AS pos
  FROM range(10000) t(i), total
)
SELECT draw, line_id, text FROM draws JOIN numbered USING (pos)
"""

SAMPLED_TOP_WORDS_SQL = TITLE_TOKENS_SQL.replace(
    "FROM titles", f"FROM ({SEEDED_TITLE_SAMPLE_SQL}) AS titles"
)
SAMPLED_TOP_WORDS_SQL = (
    f"SELECT term, count(*) AS n FROM ({SAMPLED_TOP_WORDS_SQL}) GROUP BY term ORDER BY n DESC, term ASC LIMIT 20"
)

LINE_CONTAINS_COUNTS_SQL = r"""
WITH lines AS (
  SELECT unnest(regexp_split_to_array(text, '\r\n|\n|\r')) AS line FROM titles WHERE text IS NOT NULL
)
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a')) AS n FROM lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(line, 'b')) FROM lines
"""

LINES_CONTAINING_NEEDLE_SQL = r"""
WITH lines AS (
  SELECT line_id, unnest(regexp_split_to_array(text, '\r\n|\n|\r')) AS line,
         generate_subscripts(regexp_split_to_array(text, '\r\n|\n|\r'), 1) - 1 AS line_no
  FROM titles WHERE text IS NOT NULL
)
SELECT line_id, CAST(line_no AS INTEGER) AS line_no, line FROM lines WHERE contains(line, 'a')
"""

VOCABULARY_SIZE_SQL = f"SELECT count(*) AS tokens, count(DISTINCT term) AS terms FROM ({TITLE_TOKENS_SQL})"

TERM_COUNT_HISTOGRAM_SQL = f"SELECT n, count(*) AS terms FROM ({TITLE_TERM_COUNTS_SQL}) GROUP BY n"

READ_KEY_VALUE_LINES_SQL = (
    f"SELECT term AS key, CAST(n AS VARCHAR) AS value FROM ({TITLE_TERM_COUNTS_SQL})"
)

TITLE_MENTIONS_SQL = r"""
WITH texts AS (
  SELECT 'title' AS kind, row_number() OVER () AS id, text FROM titles
  UNION ALL SELECT 'sentence', row_number() OVER (), text FROM sentences
), cut AS (
  SELECT kind, id, unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')) AS tok,
         generate_subscripts(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+'), 1) AS pos
  FROM texts
), norm AS (
  SELECT kind, id, pos,
         regexp_replace(
           lower(replace(regexp_replace(tok, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')),
           '(\pL\pM*)σ(\pM*)$', '\1ς\2') AS term
  FROM cut
), joined AS (
  SELECT kind, id, string_agg(term, ' ' ORDER BY pos) AS phrase FROM norm WHERE term <> '' GROUP BY kind, id
), phrases AS (SELECT phrase, count(*) AS titles FROM joined WHERE kind = 'title' GROUP BY phrase),
spaced AS (SELECT ' ' || replace(phrase, ' ', '  ') || ' ' AS words, count(*) AS n FROM joined WHERE kind = 'sentence' GROUP BY phrase),
places AS (
  SELECT p.phrase, titles, n,
         len(list_filter(range(1, len(words) + 1), lambda i: starts_with(substr(words, i), ' ' || replace(p.phrase, ' ', '  ') || ' '))) AS k
  FROM phrases p JOIN spaced ON contains(words, ' ' || replace(p.phrase, ' ', '  ') || ' ')
)
SELECT phrase, titles, CAST(sum(n * k) AS BIGINT) AS mentions, CAST(sum(n) AS BIGINT) AS sentences FROM places GROUP BY phrase, titles
"""
