"""Stream jobs: word splitting rules, and several micro-batches across a restart equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tessera.functions.text import stream_words
from tessera.plans import streams

SCHEMA = "event_id bigint, emitted_at timestamp_ntz, source string, text string"


def test_split_rules(spark):
    cases = {
        "a-b x1y": ["a-b", "x", "y"],
        " lead": ["", "lead"],
        "trail.": ["trail"],
        "...": [],
        "": [""],
        "x|y  z\tw": ["x|y", "z", "w"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "text string")
    got = {r.text: r.w for r in df.select("text", stream_words("text").alias("w")).collect()}
    assert got.pop(None) is None
    assert got == cases


def _write_batch(spark, folder, rows, name):
    """One arriving file of sentence rows (made up for the test)."""
    os.makedirs(folder, exist_ok=True)
    ts = dt.datetime(2026, 6, 1)
    table = pa.table(
        {
            "event_id": pa.array([i for i, _ in rows], pa.int64()),
            "emitted_at": pa.array([ts] * len(rows), pa.timestamp("us")),
            "source": pa.array(["spout-00"] * len(rows), pa.string()),
            "text": pa.array([t for _, t in rows], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_counts_survive_a_restart(spark, scratch):
    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, "x y x"), (2, None)], "part1")
    first = {r.word: r.n for r in streams.stream_word_count(spark, "", out=f"{scratch}/wc", source=src).collect()}
    assert first == {"x": 2, "y": 1}
    _write_batch(spark, src, [(3, "x"), (3, "x")], "part2")
    again = {r.word: r.n for r in streams.stream_word_count(spark, "", out=f"{scratch}/wc", source=src).collect()}
    assert again == {"x": 4, "y": 1}


def test_changelog_emits_every_count_across_batches(spark, scratch):
    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, "x y x")], "part1")
    streams.stream_count_changelog(spark, "", out=f"{scratch}/cl", source=src)
    _write_batch(spark, src, [(2, "x")], "part2")
    got = sorted((r.word, r.n) for r in streams.stream_count_changelog(spark, "", out=f"{scratch}/cl", source=src).collect())
    assert got == [("x", 1), ("x", 2), ("x", 3), ("y", 1)]


def test_landing_keeps_replays_and_nulls_once_each(spark, scratch):
    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, "a"), (1, "a"), (2, None)], "part1")
    streams.sentence_stream_landing(spark, "", out=f"{scratch}/land", source=src, max_files_per_trigger=1)
    _write_batch(spark, src, [(3, "b")], "part2")
    landed = streams.sentence_stream_landing(spark, "", out=f"{scratch}/land", source=src, max_files_per_trigger=1)
    assert sorted((r.event_id, r.text) for r in landed.collect()) == sorted([(1, "a"), (1, "a"), (2, None), (3, "b")], key=str)


def test_top_words_and_contains_counts(spark, scratch):
    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, "b a b"), (2, "c b"), (3, None)], "part1")
    _write_batch(spark, src, [(4, "a ab")], "part2")
    top = streams.stream_top_words(spark, "", out=f"{scratch}/top", source=src, max_files_per_trigger=1)
    assert sorted((r.word, r.n) for r in top.collect()) == [("a", 2), ("ab", 1), ("b", 3), ("c", 1)]
    counts = streams.stream_line_contains_counts(spark, "", out=f"{scratch}/cc", source=src, max_files_per_trigger=1)
    assert {r.needle: r.n for r in counts.collect()} == {"a": 2, "b": 3}


def test_stream_words_positions(spark, scratch):
    src = f"{scratch}/in"
    _write_batch(spark, src, [(7, ".x y"), (8, "")], "part1")
    words = streams.stream_words(spark, "", out=f"{scratch}/w", source=src)
    assert sorted((r.event_id, r.pos, r.word) for r in words.collect()) == [(7, 0, ""), (7, 1, "x"), (7, 2, "y"), (8, 0, "")]
    assert words.where(F.col("word").isNull()).count() == 0


def test_word_count_runner_resumes(spark, scratch):
    from tessera.streaming.words import latest_by_key, run_word_count_stream

    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, "x y x")], "part1")
    run_word_count_stream(spark, src, f"{scratch}/sink", f"{scratch}/ck", schema=SCHEMA).awaitTermination()
    _write_batch(spark, src, [(2, "y")], "part2")
    run_word_count_stream(spark, src, f"{scratch}/sink", f"{scratch}/ck", schema=SCHEMA).awaitTermination()
    assert {r.word: r.n for r in latest_by_key(spark, f"{scratch}/sink", "word", "n").collect()} == {"x": 2, "y": 2}


def test_changelog_splits_long_ranges(spark, scratch):
    from tessera.streaming.sources import read_stream
    from tessera.streaming.words import count_changelog, start_append, words

    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, "x x x x x y"), (2, "x z")], "part1")
    stream = read_stream(spark, src, SCHEMA)
    log = count_changelog(words(stream, keep=()), chunk=2, state_buckets=3)
    start_append(log, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted((r.word, r.n) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("x", i) for i in range(1, 7)] + [("y", 1), ("z", 1)]


def test_jobs_on_an_empty_stream(spark, scratch):
    src = f"{scratch}/empty"
    os.makedirs(src)
    assert streams.sentence_stream_landing(spark, "", out=f"{scratch}/a", source=src).count() == 0
    assert streams.stream_words(spark, "", out=f"{scratch}/b", source=src).count() == 0
    assert streams.stream_word_count(spark, "", out=f"{scratch}/c", source=src).count() == 0
    assert streams.stream_count_changelog(spark, "", out=f"{scratch}/d", source=src).count() == 0
    assert streams.stream_top_words(spark, "", out=f"{scratch}/e", source=src).count() == 0
    counts = streams.stream_line_contains_counts(spark, "", out=f"{scratch}/f", source=src).collect()
    assert {r.needle: r.n for r in counts} == {"a": 0, "b": 0}


def test_a_replayed_batch_leaves_the_stored_table_alone(spark, scratch):
    from tessera.streaming.words import batch_folder_writer

    write = batch_folder_writer(f"{scratch}/sink")
    counts = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n bigint")
    write(counts, 0)
    write(counts, 0)
    assert spark.read.parquet(f"{scratch}/sink").count() == 2


def _current(spark, sink):
    from tessera.streaming.sinks import latest_by_key

    return {r.word: r.n for r in latest_by_key(spark, sink, "word", "n").collect()}


def test_a_half_written_batch_is_completed_on_replay(spark, scratch):
    from tessera.streaming.sinks import batch_folder_writer

    write = batch_folder_writer(f"{scratch}/sink", keyed=("word", "n"))
    counts = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "word string, n bigint")
    # A crash left part of the batch behind, without a commit.
    counts.where("n < 2").write.parquet(f"{scratch}/sink/batch_id=0/attempt=crashed")
    assert _current(spark, f"{scratch}/sink") == {}
    write(counts, 0)
    write(counts, 0)
    assert _current(spark, f"{scratch}/sink") == {"a": 1, "b": 2, "c": 3}


def test_snapshots_replace_old_batches(spark, scratch):
    from tessera.streaming.sinks import batch_folder_writer, commits_in_use

    write = batch_folder_writer(f"{scratch}/sink", keyed=("word", "n"), snapshot_every=3)
    for batch in range(8):
        write(spark.createDataFrame([("same", batch), (f"w{batch}", 1)], "word string, n bigint"), batch)
    assert _current(spark, f"{scratch}/sink") == {"same": 7} | {f"w{b}": 1 for b in range(8)}
    assert [c.batch_id for c in commits_in_use(spark, f"{scratch}/sink")] == [6, 7]


def test_a_continuous_stream_takes_files_as_they_come(spark, scratch):
    import time

    from tessera.streaming.words import run_word_count_stream

    src = f"{scratch}/in"
    _write_batch(spark, src, [(1, "x y")], "part1")
    query = run_word_count_stream(spark, src, f"{scratch}/sink", f"{scratch}/ck", SCHEMA, available_now=False, trigger_seconds=1)
    try:
        for name, expected in (("part2", {"x": 1, "y": 1}), (None, {"x": 2, "y": 1})):
            deadline = time.time() + 60
            while _current(spark, f"{scratch}/sink") != expected and time.time() < deadline:
                time.sleep(0.5)
            assert _current(spark, f"{scratch}/sink") == expected and query.isActive
            if name:
                _write_batch(spark, src, [(2, "x")], name)
    finally:
        query.stop()


def test_jobs_leave_the_session_settings_alone(spark, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    _write_batch(spark, f"{scratch}/in", [(1, "x")], "part1")
    streams.stream_word_count(spark, "", out=f"{scratch}/wc", source=f"{scratch}/in")
    assert spark.conf.get(setting) == before


def test_each_event_lands_once(spark, scratch):
    src, land = f"{scratch}/in", lambda: streams.deduplicated_sentence_landing(
        spark, "", out=f"{scratch}/land", source=f"{scratch}/in", max_files_per_trigger=1
    )
    _write_batch(spark, src, [(1, "a"), (1, "a"), (2, None)], "part1")
    _write_batch(spark, src, [(2, None), (3, "a")], "part2")
    assert sorted(r.event_id for r in land().collect()) == [1, 2, 3]
    # After a restart, copies of all earlier batches come again.
    _write_batch(spark, src, [(3, "a"), (1, "a"), (4, "b"), (4, "b")], "part3")
    assert sorted((r.event_id, r.text or "") for r in land().collect()) == [(1, "a"), (2, ""), (3, "a"), (4, "b")]


def test_late_rows_count_in_their_closed_hour(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)

    def arrive(name, rows):
        table = pa.table({
            "event_id": pa.array(range(len(rows)), pa.int64()),
            "emitted_at": pa.array([dt.datetime(2026, 6, 1, *at) for at, _ in rows], pa.timestamp("us")),
            "source": pa.array(["spout-00"] * len(rows)),
            "text": pa.array([text for _, text in rows], pa.string()),
        })
        pq.write_table(table, f"{src}/{name}.parquet")

    def counts():
        found = streams.stream_line_contains_counts_by_hour(spark, "", out=f"{scratch}/by_hour", source=src, max_files_per_trigger=1)
        return {(r.hour and r.hour.hour, r.needle): (r.n, r.closed) for r in found.collect()}

    assert counts() == {(None, "a"): (0, None), (None, "b"): (0, None)}
    arrive("part1", [((1, 59, 59, 999_999), "a b"), ((2, 0), None), ((8, 0), "a")])
    first = counts()
    assert first[1, "a"] == (1, True) and first[2, "a"] == (0, False) and first[None, "a"] == (2, None)
    arrive("part2", [((1, 0), "ab"), ((9, 30), "x")])
    again = counts()
    assert again[1, "a"] == (2, True) and again[1, "b"] == (2, True) and again[2, "b"] == (0, True)
    assert again[9, "a"] == (0, False)
    assert all(sum(n for (hour, nd), (n, _) in again.items() if hour and nd == needle) == again[None, needle][0] for needle in "ab")


def test_trending_words_take_late_rows_after_a_restart(spark, scratch):
    def arrive(name, rows):
        """Sentences made up for the test, with the day each was emitted."""
        table = pa.table(
            {
                "event_id": pa.array(range(len(rows)), pa.int64()),
                "emitted_at": pa.array([dt.datetime(2026, 6, day, 23, 59) for day, _ in rows], pa.timestamp("us")),
                "source": pa.array(["spout-00"] * len(rows), pa.string()),
                "text": pa.array([text for _, text in rows], pa.string()),
            }
        )
        os.makedirs(f"{scratch}/in", exist_ok=True)
        pq.write_table(table, f"{scratch}/in/{name}.parquet")
        got = streams.stream_trending_words(spark, "", out=f"{scratch}/trend", source=f"{scratch}/in")
        return sorted((r.day.day, r.rank, r.word, r.n, r.previous) for r in got.collect())

    first = arrive("part1", [(1, "x"), (2, "x x y"), (4, "z"), (5, None), (6, "w")])
    assert first == [(2, 1, "y", 1, 0), (2, 2, "x", 2, 1), (6, 1, "w", 1, 0)]
    assert arrive("part2", [(1, "x"), (3, "z")]) == [(2, 1, "y", 1, 0), (3, 1, "z", 1, 0), (6, 1, "w", 1, 0)]
