"""The cheapest way to turn a damaged conversation into one with a proper order of speakers.

A proper conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant.  Turns can be kept, given to
another speaker or deleted, and empty turns inserted; each edit has a whole
price.  Edits are arcs of a lattice of turns and expected speakers, and the
cheapest repair is a shortest path, found by an auction: a path grows from its
start towards the cheapest neighbour, and steps back and raises the price of its
last node when that node was too cheap.  In the end the arcs without slack are
those of all shortest paths; among them the first edits by their letter win.

Conversations are worked through from the end in stretches, so memory doesn't
follow their length; equal stretches are solved once in each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import in_slices, turn_digest

BLANKS = " \t\n\v\f\r"
FAULTS = ("", "blank", "duplicate", "truncated")
DELETE, INSERT, REASSIGN, TRUNCATED = 3, 2, 2, 1

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
EXPECTED = "uuau"  # who speaks next
AFTER = {"s": 1, "u": 2, "a": 3}
SPEAKERS = {"u": "user", "a": "assistant"}
COMPLETE = (0, 3)
# Turns solved at a time, and different stretches that a task remembers.
STRETCH = 12
REMEMBERED = 100_000

Node = tuple[int, int]


def _arcs(kinds: str, turn: int, state: int, closing: bool) -> Iterator[tuple[str, int, Node]]:
    """The edits possible at a node, in the order of their letters, with cost and next node.

    ``kinds`` has one letter per turn: its speaker's initial, in upper case when truncated, or ``-`` when it must go.
    """
    to = AFTER[EXPECTED[state]]
    if turn == len(kinds):
        if closing:
            yield "I", INSERT, (turn, to)
        return
    kind = kinds[turn]
    yield "D", DELETE, (turn + 1, state)
    yield "I", INSERT, (turn, to)
    if kind != "-":
        extra = TRUNCATED * kind.isupper()
        speaker = kind.lower()
        if speaker == EXPECTED[state] or (speaker == "s" and state == 0):
            yield "K", extra, (turn + 1, AFTER[speaker])
        yield "R", REASSIGN + extra, (turn + 1, to)


@lru_cache(maxsize=REMEMBERED)
def solve_stretch(kinds: str, exits: tuple[int | None, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """The least cost from each state before a stretch of turns, and the best edit at each node.

    ``exits`` holds the cost that remains after the stretch by state; null where
    it can't end.  An edit ``.`` leaves the stretch.
    """
    end, closing = len(kinds), None in exits
    floor = min(cost for cost in exits if cost is not None)
    prices = {(turn, state): floor for turn in range(end + 1) for state in range(4)}
    if not closing:
        prices |= {(end, state): exits[state] for state in range(4)}

    def leaves(node: Node) -> bool:
        return node[0] == end and exits[node[1]] is not None

    for start in range(4):
        path = [(0, start)]
        while not leaves(node := path[-1]):
            cheapest, following = min((cost + prices[to], to) for _, cost, to in _arcs(kinds, *node, closing))
            if prices[node] < cheapest:
                prices[node] = cheapest
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)

    best: dict[Node, str | None] = {}

    def leads_out(node: Node) -> bool:
        """Whether arcs without slack lead from ``node`` out of the stretch; notes the first of them."""
        if node not in best:
            tight = (edit for edit, cost, to in _arcs(kinds, *node, closing) if prices[node] == cost + prices[to] and leads_out(to))
            best[node] = "." if leaves(node) else next(tight, None)
        return best[node] is not None

    for state in range(4):
        leads_out((0, state))
    plans = tuple("".join(best.get((turn, state)) or " " for state in range(4)) for turn in range(end + 1))
    return tuple(prices[0, state] for state in range(4)), plans


# What remains to be done after the last turn.
CLOSING_COSTS, (CLOSING_PLAN,) = solve_stretch("", tuple(0 if state in COMPLETE else None for state in range(4)))


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``plan``, the best edit by state, to the turns of each conversation, which come last turn first."""
    conv, costs = None, CLOSING_COSTS
    for batch in batches:
        ids, kinds = batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist()
        plans: list[str] = []
        while len(plans) < len(ids):
            at = len(plans)
            if ids[at] != conv:
                conv, costs = ids[at], CLOSING_COSTS
            stop = at + 1
            while stop < min(len(ids), at + STRETCH) and ids[stop] == conv:
                stop += 1
            # Only differences between the remaining costs matter to the plan.
            least = min(costs)
            entries, found = solve_stretch("".join(reversed(kinds[at:stop])), tuple(c - least for c in costs))
            costs = tuple(c + least for c in entries)
            plans.extend(reversed(found[:-1]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.string())], names=[*batch.schema.names, "plan"])


EDITS = (
    "conv_id bigint, step bigint, edit string, turn bigint, fault string, given_role string, role string, text string, cost int"
)


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows the plans from the first turn of each conversation on; yields rows of ``EDITS``."""
    conv, state, step = None, 0, 0
    rows: list[tuple] = []

    def edit(letter: str, turn=None, fault=None, given=None, role=None, text=None, cost=0) -> None:
        nonlocal step
        step += 1
        rows.append((conv, step, letter, turn, fault, given, role, text, cost))

    def insert(plan: str) -> None:
        nonlocal state
        while plan[state] == "I":
            speaker = EXPECTED[state]
            state = AFTER[speaker]
            edit("I", role=SPEAKERS[speaker], text="", cost=INSERT)

    def taken() -> pa.RecordBatch:
        fields = ["conv_id", "step", "edit", "turn", "fault", "given_role", "role", "text", "cost"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32()]
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=fields)
        rows.clear()
        return out

    for batch in in_slices(batches):
        for conv_id, turn, role, text, fault, kind, plan in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conv:
                if conv is not None:
                    insert(CLOSING_PLAN)
                conv, state, step = conv_id, 0, 0
            insert(plan)
            letter, extra = plan[state], TRUNCATED * kind.isupper()
            if letter == "D":
                edit("D", turn, fault, role, None, text, DELETE)
            else:
                speaker = kind.lower() if letter == "K" else EXPECTED[state]
                state = AFTER[speaker]
                cost = extra + REASSIGN * (letter == "R")
                edit(letter, turn, fault, role, role if letter == "K" else SPEAKERS[speaker], text, cost)
        if rows:
            yield taken()
    if conv is not None:
        insert(CLOSING_PLAN)
    if rows:
        yield taken()


def turn_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault, kind)``, all turns of a conversation in one task."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    together = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text")
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "_same").orderBy(F.asc_nulls_first("turn"))
    marked = together.withColumn("_same", turn_digest(F.col("role"), F.col("text"))).withColumn("_seen", F.row_number().over(same))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", FAULTS[1]).when(F.col("_seen") > 1, FAULTS[2]).when(~last.isin(*".!?"), FAULTS[3]).otherwise(FAULTS[0])
    initial = F.left("role", F.lit(1))
    speaker = F.when(initial.isin(*AFTER), initial).otherwise("x")
    must_go: Column = F.col("fault").isin(*FAULTS[1:3])
    kind = F.when(must_go, "-").when(F.col("fault") == FAULTS[3], F.upper(speaker)).otherwise(speaker)
    return marked.withColumn("fault", fault).select("conv_id", "turn", "role", "text", "fault", kind.alias("kind"))


def repair_edits(turns: DataFrame) -> DataFrame:
    """One row per edit of the cheapest repair of every conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow
    ``turn`` (nulls first), then ``role`` and ``text``.  ``step`` counts the edits
    of a conversation; ``edit`` is Keep, Reassign, Delete or Insert by its initial.
    ``role`` is the new speaker, null for deleted turns; ``given_role``, ``turn``
    and ``fault`` are null for inserted ones.  The repaired conversation is all
    rows not deleted, by ``step``.

    Blank turns and later copies of a turn must be deleted.  A truncated one, whose
    last character ends no sentence, costs extra when it stays.  A null role or
    text is an empty one; rows without a ``conv_id`` are left out.  A conversation
    is read in order by one task, in bounded memory.
    """
    copy = F.col("fault") == FAULTS[2]
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text"), copy]
    backwards = [F.desc("conv_id"), F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), copy.desc()]
    kinds = "conv_id bigint, turn bigint, role string, text string, fault string, kind string, plan string"
    planned = turn_faults(turns).sortWithinPartitions(*backwards).mapInArrow(_planned, kinds)
    return planned.sortWithinPartitions("conv_id", *order).mapInArrow(_traced, EDITS)


SUMMARY = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


class _Summary:
    """The figures of one conversation, edit by edit."""

    def __init__(self, conv_id: int):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(FAULTS, 0), 0, 0
        self.first = self.turn = self.initial = None
        self.turns, self.audit, self.digest, self.started = 0, [], hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, fault: str | None, given: str | None, role: str | None, text: str, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + given[:1] not in ("su", "ua", "au")
            self.initial = given[:1]
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        faults = [self.faults[f] for f in FAULTS[1:]]
        return (self.conv_id, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SUMMARY.split(", ")]
    current, done = None, []

    def taken() -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    for batch in batches:
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.row())
                current = _Summary(conv_id)
            current.add(*edit)
        if done:
            yield taken()
            done = []
    if current:
        done = [current.row()]
        yield taken()


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which come straight from ``repair_edits``.

    ``gaps`` counts missing turn numbers, ``illegal`` adjacent turns whose speakers
    can't follow each other, ``blank``, ``duplicate`` and ``truncated`` the faults as
    given; ``cost`` and ``audit`` are the price and the initials of the edits, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    columns = ["conv_id", "edit", "turn", "fault", "given_role", "role", "text", "cost"]
    return edits.select(columns).mapInArrow(_summed_up, SUMMARY)
