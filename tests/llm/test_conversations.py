"""Prefix tries and repairs of conversations against direct searches.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import prefix_trie as trie_module
from tessera.llm.conversation_repair import repair_edits, repair_summaries
from tessera.llm.prefix_trie import id_list_digests, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def by_conversation(rows):
    """Turns of each conversation as the operators order them."""
    found = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or "", turn))
    return {conv: [(t[2], t[3], t[4]) for t in sorted(turns, key=lambda t: t[:4])] for conv, turns in found.items()}


def expected_nodes(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes[min(convs), len(prefix)] = (parent, len(convs), len(children), len(leaves), saved)
    return nodes


def small_conversations(seed, n=40):
    pick = random.Random(seed)
    rows = []
    for conv in range(n):
        opening = pick.choice([["hello"], ["hello", "again"], [], ["", "x" * 300]])
        texts = opening + [pick.choice(["a", "bb", "ccc"]) for _ in range(pick.randint(0, 4))]
        rows += [(conv, i, pick.choice(["user", "user", None]) if i > 2 else "user", text) for i, text in enumerate(texts)]
    return rows


@pytest.mark.parametrize("crowded_share", [1, 10_000])
def test_nodes_equal_a_direct_search(spark, monkeypatch, crowded_share):
    monkeypatch.setattr(trie_module, "CROWDED_SHARE", crowded_share)
    rows = small_conversations(3) + [(50, i, "user", t) for i, t in enumerate(["hello", "again"] * 40)]
    rows += [(60 + c, i, "assistant", f"same {i}") for c in range(30) for i in range(5)]
    # Nulls, equal turn numbers and rows without a conversation.
    rows += [(99, None, None, None), (99, 1, "user", "b"), (99, 1, "user", "a"), (None, 1, "user", "lost")]
    conversations = {c: [(r, t) for r, t, _ in turns] for c, turns in by_conversation(rows).items()}
    silent = [c for c in range(41) if c not in conversations] + [200]
    turns = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("clash"))
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in [*silent, *conversations, 200]], "conv_id bigint"))
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in trie.nodes.collect()}
    expected = conversations | {c: [] for c in silent}
    # Conversation 99 has two turns of equal number, which follow their content in an order of the operator's own.
    swapped = expected | {99: [expected[99][0], expected[99][2], expected[99][1]]}
    assert got in (expected_nodes(expected), expected_nodes(swapped))
    ends = {r["conv_id"]: (r["node"], r["depth"]) for r in trie.ends.collect()}
    assert set(ends) == set(expected) and all(depth == len(expected[c]) for c, (_, depth) in ends.items())


def test_no_turns_give_no_nodes(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).nodes.count() == 0
    assert repair_edits(empty).count() == 0
    assert repair_summaries(repair_edits(empty)).count() == 0


def test_id_lists_are_hashed_in_ascending_order(spark):
    lists = {(1, 0): [*range(9000, 0, -1)], (1, 1): [7], (2, 0): [10_000_000_000, 5]}
    rows = [(*key, i) for key, ids in lists.items() for i in ids]
    random.Random(1).shuffle(rows)
    got = id_list_digests(spark.createDataFrame(rows, "node bigint, depth bigint, conv_id bigint"), ["node", "depth"]).collect()
    assert {(r["node"], r["depth"]): (r["n"], r["sha256"]) for r in got} == {
        key: (len(ids), hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()) for key, ids in lists.items()
    }


BLANK = re.compile(r"[ \t-\r]*")


def cheapest(turns):
    """Cost, edits and lines of the cheapest repair by a search in order of cost, then of the edits' letters."""
    faults, seen = [], set()
    for role, text, _ in turns:
        last = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        key = (at, roles[-1:], roles == "s")
        if key in done:
            continue
        done.add(key)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, audit, "\n".join(lines)
        expected = "a" if roles[-1:] == "u" else "u"
        full = {"u": "user", "a": "assistant"}[expected]
        steps = [("I", 2, at, expected, (f"{full}:",))]
        if at < len(turns):
            role, text, _ = turns[at]
            steps.append(("D", 3, at + 1, "", ()))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                steps.append(("R", 2 + extra, at + 1, expected, (f"{full}:{text}",)))
                if role[:1] == expected or (role[:1] == "s" and not roles):
                    steps.append(("K", extra, at + 1, role[:1], (f"{role}:{text}",)))
        for letter, price, to, added, more in steps:
            heapq.heappush(heap, (cost + price, audit + letter, to, roles + added, lines + more))


def test_repairs_equal_a_search_of_all_edits(spark):
    pick = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \n", "Well. \t", None]
    rows = []
    for conv in range(250):
        for i in range(pick.randint(1, 9)):
            text = pick.choice(texts) if pick.random() < 0.5 else f"Line {i}."
            rows.append((conv, pick.choice([i, i, i, 2 * i, None]), pick.choice(["system", "user", "assistant", "user", "tool", None]), text))
    rows += [(300, i, "user", f"Part {i}{'.' * (i % 3)}") for i in range(400)]
    rows += [(301, i, ("user", "assistant")[i % 2], "word " * 3000 + f"{i}.") for i in range(6)]
    rows += rows[:30]
    summaries = repair_summaries(repair_edits(spark.createDataFrame(rows, TURNS).withColumn("cost", F.lit("clash"))))
    got = {r["conv_id"]: r for r in summaries.collect()}
    conversations = by_conversation(rows)
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        faults, cost, audit, repaired = cheapest(turns)
        row, numbers = got[conv], {t for _, _, t in turns if t is not None}
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256(repaired.encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_edits_carry_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "user", "Anyone?")]
    edits = repair_edits(spark.createDataFrame(rows, TURNS)).orderBy("step").collect()
    assert [(e["edit"], e["given_role"], e["role"], e["text"]) for e in edits] == [
        ("K", "user", "user", "Hello."),
        ("D", "user", None, "Hello."),
        ("R", "user", "assistant", "Anyone?"),
    ]
