"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from treeline.llm import conversation_repair
from treeline.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn int, role string, text string, edits string, place int"
TEXTS = ["Yes.", "No!", "Why?", "cut off", "", " \t", "Well. ", "x" * 50_000 + "."]


def all_edits(turns):
    """Cheapest edits by uniform-cost search: turns are (role initial, must go, cut off)."""
    todo = [(0, "", 0, "")]
    done = set()
    while todo:
        cost, letters, at, made = heapq.heappop(todo)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", made):
            return cost, letters
        state = at, made[-1:], made == ""
        if state in done:
            continue
        done.add(state)
        ways = [(5, "I", at, r) for r in "ua"]
        if at < len(turns):
            role, must_go, cut = turns[at]
            ways.append((2, "D", at + 1, ""))
            if not must_go:
                ways += [(5 * cut, "K", at + 1, role)] + [(5 * cut + 1, "R", at + 1, r) for r in "ua"]
        for more, letter, then, role in ways:
            if re.fullmatch("s?(ua)*u?", made + role):
                heapq.heappush(todo, (cost + more, letters + letter, then, made + role))


def test_block_lookups_find_the_cheapest_first_edits():
    rng = random.Random(5)
    for _ in range(600):
        turns = [(rng.choice("suuaat"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(14))]
        symbols = bytes(8 if gone else "suat".index(r) + 4 * cut for r, gone, cut in turns)
        assert cheapest_edits(symbols) == all_edits(turns), turns


def reported(rows):
    """The report of one conversation by plain rules."""
    rows = sorted(((t is not None, t or 0), " " if r is None else r, " " if x is None else x, t) for _, t, r, x, *_ in rows)
    seen, turns, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text, _ in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        turns.append((role[:1] if role[:1] in tuple("sua") else "-", fault in ("blank", "duplicate"), fault == "truncated"))
    initials = [t[0] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = all_edits(turns)
    made, at = [], 0
    for letter in audit:
        due = "assistant" if made and made[-1][0][:1] == "u" else "user"
        if letter == "I":
            made.append((due, ""))
            continue
        if letter != "D":
            made.append((rows[at][1] if letter == "K" else due, rows[at][2]))
        at += 1
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in made).encode()).hexdigest()
    numbers = {r[3] for r in rows if r[3] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *count.values(), illegal, cost, audit, digest


@pytest.mark.parametrize("piece", [1 << 16, 3])
def test_report_follows_the_plain_rules(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rng = random.Random(7)
    rows = []
    for conv in [None, *range(60)]:
        for i in range(rng.randrange(1, 12)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            rows.append((conv, rng.choice([i, i, i, i + 3, None]), role, rng.choice([*TEXTS, None]), "x", 1))
    rows += [(99, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x", 1) for i in range(3000) if i % 7]
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    convs = {r[0] for r in rows}
    assert got == {c: reported([r for r in rows if r[0] == c]) for c in convs}


def test_repaired_turns_come_with_their_edits(spark):
    rows = [(1, 0, "user", "Hi.", "", 0), (1, 1, "user", "Hello.", "", 0), (1, 2, "user", "Hi.", "", 0), (2, 0, "user", "Alone.", "", 0)]
    _, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, turns.collect())) == [(1, 1, "K", "user", "Hi."), (1, 2, "R", "assistant", "Hello.")]
    plans, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert plans.count() == turns.count() == 0
