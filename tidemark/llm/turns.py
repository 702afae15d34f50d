"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or a system turn followed by pairs of a user and an assistant
turn, or such pairs alone. Keeping a turn costs nothing, giving it another role 1, deleting it 2
and inserting an empty one 5; a truncated turn that stays costs 5 more, and blank turns and
repeats have to go. The costs to the end are found backwards, per turn and state. Only those at
checkpoints, a square root of them, are stored; the rest is found anew, block by block, while
the edits are written from the front.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = [None, "blank", "duplicate", "truncated"]
EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED_COST = 5
#: States: nothing so far, after system, after user, after assistant. Of each, the role that may follow and where it leads.
NEXT_ROLE, NEXT_STATE = ["user", "user", "assistant", "user"], [2, 2, 3, 2]
LAST = (0, 2 * COSTS["I"], COSTS["I"], 0)  # costs after the last turn
BLANKS = " \t\n\x0b\f\r"


@cache
def step(role: str, fault: int, later: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before a turn, less their minimum, and the first edit and next state for each state.

    ``role`` is the turn's initial and ``later`` holds the costs after it. Of equally cheap
    edits, the one first in ASCII order is taken.
    """
    options = []
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for state, goal in enumerate(NEXT_STATE):
        ways = [(COSTS["D"] + later[state], "D", state)]
        if fault in (NO_FAULT, TRUNCATED):
            ways.append((COSTS["R"] + extra + later[goal], "R", goal))
            if role == NEXT_ROLE[state][0]:
                ways.append((extra + later[goal], "K", goal))
            elif role == "s" and state == 0:
                ways.append((extra + later[1], "K", 1))
        options.append(ways)
    costs = [min(ways)[0] for ways in options]
    for _ in costs:  # insertions may follow each other
        costs = [min(c, COSTS["I"] + costs[goal]) for c, goal in zip(costs, NEXT_STATE)]
    for ways, goal in zip(options, NEXT_STATE):
        ways.append((COSTS["I"] + costs[goal], "I", goal))
    first = tuple(min((letter, goal) for cost, letter, goal in ways if cost == least) for ways, least in zip(options, costs))
    return tuple(c - min(costs) for c in costs), first


def cheapest_edits(turns: list[tuple[str, int]] | bytes) -> Iterator[tuple[str, str | None]]:
    """Edits of a conversation in order, as letter and the role that a rerole or insertion gives.

    ``turns`` holds initial and fault of every turn, packed by ``pack`` or as pairs.
    """
    codes = turns if isinstance(turns, (bytes, bytearray)) else bytes(pack(*t) for t in turns)
    block = math.isqrt(len(codes)) + 1
    checkpoints, costs = [], LAST
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % block == 0 or at == len(codes) - 1:
            checkpoints.append(costs)
        costs, _ = step(*unpack(codes[at]), costs)
    state = 0
    for first in range(0, len(codes), block):
        costs, plan = checkpoints.pop(), []
        for code in reversed(codes[first:first + block]):
            costs, edits = step(*unpack(code), costs)
            plan.append(edits)
        while plan:
            letter, goal = plan[-1][state]
            yield letter, NEXT_ROLE[state] if letter in "IR" else None
            state = goal
            if letter != "I":
                plan.pop()
    while LAST[state]:
        yield "I", NEXT_ROLE[state]
        state = NEXT_STATE[state]


def pack(initial: str, fault: int) -> int:
    """One byte for a turn's initial (system, user, assistant or other) and its fault."""
    return ("sua".find(initial) + 1 if initial else 0) * 4 + fault


def unpack(code: int) -> tuple[str, int]:
    return " sua"[code >> 2], code & 3


def _outlines(turns: DataFrame) -> DataFrame:
    """Every turn twice: without its text but with its fault, and with its text."""
    key = ["conv_id", "role", "digest"]
    copies = turns.groupBy(*key).agg(F.count("*").alias("n"), F.min("turn").alias("low"), F.max(F.col("turn").isNull()).alias("untimed"))
    copies = copies.where("n > 1").select(*(F.col(c).alias(f"of_{c}") for c in key), "low", "untimed")
    same = F.col("conv_id").eqNullSafe(F.col("of_conv_id")) & (F.col("role") == F.col("of_role")) & (F.col("digest") == F.col("of_digest"))
    seen = F.coalesce(F.col("turn").isNotNull() & (F.col("untimed") | (F.col("turn") > F.col("low"))), F.lit(False))
    trimmed = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(trimmed == "", BLANK).when(seen, DUPLICATE)
             .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT))
    columns = ["conv_id", "turn", "role", "digest", F.substring("text", 1, 64).alias("opening")]
    outline = turns.join(copies, same, "left").select(*columns, fault.alias("fault"), F.lit(None).cast("string").alias("text"))
    return outline.union(turns.select(*columns, F.lit(None).cast("int"), "text"))


def repair(turns: DataFrame) -> DataFrame:
    """The edits that make conversations sound, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns a row per edit, the edits of a conversation in order within one partition: the turn
    as it was (NULL for an inserted one), its first ``fault`` if any, ``edit`` (keep, rerole,
    delete or insert) and ``new_role`` (NULL if deleted). Turns are taken by ``turn``, NULL first,
    equal ones by role and text. NULL roles and texts count as empty, and rows without a
    ``conv_id`` form one conversation. A task keeps one byte a turn of the conversation at hand
    and streams the texts, so a conversation may have any number of turns.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    turns = turns.withColumn("digest", F.sha2("text", 256))
    order = [F.asc("conv_id"), F.desc(F.col("text").isNull()), F.asc("turn"), F.asc("role"), F.asc("opening"), F.asc("digest")]
    rows = _outlines(turns).repartition("conv_id").sortWithinPartitions(*order)
    names = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, edits, place, last, now = bytearray(), iter(()), 0, None, None
        for batch in batches:
            out = []
            for conv_id, turn, role, digest, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
                if text is None:
                    if place or conv_id != now:  # the first outline of the next conversation
                        out += [(now, None, None, None, None, EDITS[e], r) for e, r in edits]
                        codes, edits, place, last, now = bytearray(), iter(()), 0, None, conv_id
                    if last == (turn, role, digest) and fault != BLANK:
                        fault = DUPLICATE
                    last = (turn, role, digest)
                    codes.append(pack(role[:1], fault))
                    continue
                if not place:
                    edits = cheapest_edits(codes)
                for letter, new_role in edits:
                    if letter != "I":
                        break
                    out.append((conv_id, None, None, None, None, EDITS[letter], new_role))
                kept = new_role or (role if letter == "K" else None)
                out.append((conv_id, turn, role, text, FAULTS[codes[place] & 3], EDITS[letter], kept))
                place += 1
            if out:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
        if out := [(now, None, None, None, None, EDITS[e], r) for e, r in edits]:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return rows.select("conv_id", "turn", "role", "digest", "fault", "text").mapInArrow(
        run, "conv_id long, turn long, role string, text string, fault string, edit string, new_role string")


class _Report:
    """Counts and digests of one conversation, fed with its edits in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.distinct = conv_id, [], 0
        self.faults, self.illegal, self.cost = dict.fromkeys(FAULTS, 0), 0, 0
        self.letters: list[str] = []
        self.repaired, self.started, self.before = hashlib.sha256(), False, None

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        letter = edit[0].upper()
        self.letters.append(letter)
        self.cost += COSTS[letter] + (TRUNCATED_COST if fault == "truncated" and letter != "D" else 0)
        if letter != "I":
            self.faults[fault] += 1
            if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = role[:1]
            if turn is not None and self.turns[1:] != [turn]:
                self.distinct += 1
                self.turns = [self.turns[0] if self.turns else turn, turn]
        if new_role is not None:
            self.repaired.update(("\n" * self.started + f"{new_role}:{text or ''}").encode("utf-8", "replace"))
            self.started = True

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (self.conv_id, gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost,
                "".join(self.letters), self.repaired.hexdigest())


def repair_reports(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    One row per conversation: ``gaps`` (turn numbers missing between its first and last), turns
    that are ``blank``, ``duplicate`` or ``truncated``, ``illegal`` neighbours by role, ``cost`` of
    the edits, ``audit`` (their initials in order) and ``repaired_sha256`` of the result's lines
    ``role:text``.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or report.conv_id != conv_id:
                    done += [report.row()] if report else []
                    report = _Report(conv_id)
                report.add(*edit)
            if done:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
        if report:
            yield pa.record_batch([pa.array([c], k) for c, k in zip(report.row(), kinds)], names)

    return repair(turns).mapInArrow(run, ", ".join(f"{n} {'string' if k == pa.string() else 'long'}" for n, k in zip(names, kinds)))
