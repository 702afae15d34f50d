"""Cheapest edits against a search through all of them, and reports of small conversations."""

import hashlib
import random
import re
from itertools import product

import pytest

from tidemark.llm import turns as t


def plain_edits(turns):
    """Cheapest cost and ASCII-least initials, trying every edit of every turn."""
    best = {(0, ""): (0, "")}  # turns used, initials of the result's roles -> cost and edits
    longest = 2 * len(turns) + 2
    done = []
    waiting = [(0, "", 0, "")]
    while waiting:
        at, roles, cost, edits = waiting.pop()
        if best.get((at, roles), (cost, edits)) < (cost, edits):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            done.append((cost, edits))
        ways = [(at, role, 5, "I") for role in "ua"] if len(roles) < longest else []
        if at < len(turns):
            initial, fault = turns[at]
            ways.append((at + 1, "", 2, "D"))
            if fault in (t.NO_FAULT, t.TRUNCATED):
                extra = 5 * (fault == t.TRUNCATED)
                ways += [(at + 1, initial, extra, "K"), *((at + 1, role, 1 + extra, "R") for role in "ua")]
        for to, role, more, letter in ways:
            made = (cost + more, edits + letter)
            if re.fullmatch("s?(ua)*u?", roles + role) and made < best.get((to, roles + role), (99, "")) and made[0] <= 2 * len(turns):
                best[to, roles + role] = made
                waiting.append((to, roles + role, *made))
    return min(done)


def cost_of(turns, edits):
    faults, cost = iter(turns), 0
    for letter, _ in edits:
        fault = next(faults)[1] if letter != "I" else t.NO_FAULT
        cost += t.COSTS[letter] + 5 * (fault == t.TRUNCATED and letter != "D")
    return cost


def test_edits_equal_a_full_search():
    draw = random.Random(2)
    cases = [list(zip(roles, [0] * n)) for n in range(5) for roles in product("sua ", repeat=n)]
    cases += [[(draw.choice("suauaua "), draw.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(draw.randrange(4, 9))] for _ in range(300)]
    for turns in cases:
        edits = list(t.cheapest_edits(turns))
        assert (cost_of(turns, edits), "".join(e for e, _ in edits)) == plain_edits(turns), turns


def test_long_conversations_need_few_checkpoints():
    edits = [e for e, _ in t.cheapest_edits([("u", 0), ("a", 0)] * 50_000 + [("u", 0)])]
    assert edits == ["K"] * 100_000 + ["D"]


def report(frame):
    return {r.conv_id: tuple(r)[1:] for r in frame.collect()}


@pytest.mark.parametrize("size", [0, 70_000])
def test_reports(spark, size):
    # Made-up chats, also with a very long text.
    long = "x" * size + "!"
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", long), (1, 2, "assistant", "Yes. "), (1, 5, "user", "Why?"), (1, 5, "user", "Why?"),
            (1, 6, "assistant", "So it is"), (2, None, "assistant", "Late."), (2, 3, "user", " \t"), (2, 4, None, None), (3, 0, "user", "Hi."),
            (3, 1, "assistant", "Hi."), (3, 2, "user", "Hi."), (3, 3, "assistant", "Bye."), (None, None, "user", "Who?")]
    got = report(t.repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    sha = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {
        1: f"system:Be kind.\nuser:{long}\nassistant:Yes. ", 2: "", 3: "user:Hi.\nassistant:Bye.", None: ""}.items()}
    assert got[1] == (2, 0, 1, 1, 1, 6, "KKKDDD", sha[1])
    assert got[2] == (0, 2, 0, 0, 1, 6, "DDD", sha[2])
    assert got[3] == (0, 0, 1, 0, 0, 4, "KDDK", sha[3])
    assert got[None] == (0, 0, 0, 0, 0, 2, "D", sha[None])


def test_inserted_turns_and_clashing_columns(spark):
    rows = [(7, 0, "user", "a.", 1, "x"), (7, 2, "user", "b.", 1, "x"), (7, 3, "assistant", "c.", 1, "x"), (7, 4, "assistant", "d.", 1, "x"), (7, 5, "assistant", "e.", 1, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int, digest string")
    got = [(r.turn, r.edit, r.new_role) for r in t.repair(frame).collect()]
    letters = "".join(e for e, _ in t.cheapest_edits([("u", 0), ("u", 0), ("a", 0), ("a", 0), ("a", 0)]))
    assert "".join(e[0].upper() for _, e, _ in got) == letters
    roles = [r for *_, r in got if r]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert t.repair_reports(frame.limit(0)).count() == 0
