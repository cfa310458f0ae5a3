"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation may start with a system turn and then alternates between user
and assistant, ending with the assistant. The cheapest edits that make one sound are
found by dynamic programming from the last turn to the first. Its state is a vector
with the cost still to come for each of four positions in the pattern. Less its least
element only a few vectors ever occur, so the step over every block of four turns from
every vector is worked out once and looked up afterwards (the Four-Russians method).
The edits are then read off block by block, each expanded backward from its stored vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables

WHITE = " \t\n\u000b\f\r"
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
#: Positions in the pattern: at the start, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn of the role that is due leads from each position.
DUE = (USER, USER, ASSISTANT, USER)
#: Cost from each position when no turn is left.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Turns in a block of the lookup table.
BLOCK = 4
#: A turn's symbol: its role (s, u, a, other), plus 4 if it is cut off; one that must go; filler.
MUST_GO, FILLER, SYMBOLS = 8, 9, 10
#: Turns in one piece of a conversation.
PIECE = 1 << 16

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
ROLES = "sua"


def _after(position: int, role: int) -> int | None:
    """The position that a kept turn leads to; None if its role is not allowed there."""
    if role == 0:
        return SYSTEM if position == START else None
    return DUE[position] if role == DUE[position] - 1 else None


def _choices(symbol: int, later: tuple[int, ...], position: int) -> list[tuple[int, str, int]]:
    """Ways to deal with a turn: cost up to the end, letter, next position; in order of letters."""
    ways = [(DELETE + later[position], "D", position)]
    if symbol != MUST_GO:
        role, cut = symbol % 4, UNFINISHED * (symbol // 4)
        if (kept := _after(position, role)) is not None:
            ways.append((cut + later[kept], "K", kept))
        ways.append((cut + REROLE + later[DUE[position]], "R", DUE[position]))
    return ways


def step_back(symbol: int, later: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn from the costs after it."""
    if symbol == FILLER:
        return later
    costs = [min(_choices(symbol, later, p))[0] for p in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[DUE[p]]) for p, c in enumerate(costs)]
    return tuple(costs)


@cache
def block_table() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors that occur, less their least element, and the steps over blocks.

    For vector v after a block and the number b that its symbols form in base ten:
    ``to[v, b]`` is the vector before the block and ``cost[v, b]`` what was taken off it.
    """
    vectors, number = [AT_END], {AT_END: 0}
    steps = []
    for v in vectors:
        for symbol in range(SYMBOLS):
            before = step_back(symbol, v)
            least = min(before)
            before = tuple(c - least for c in before)
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
            steps.append((number[before], least))
    one = np.array(steps, np.int64).reshape(len(vectors), SYMBOLS, 2)
    to, cost = one[:, :, 0], one[:, :, 1]
    for _ in range(BLOCK - 1):
        # Another symbol in front of the block; its step comes last.
        more = one[to].transpose(0, 2, 1, 3)
        to, cost = more[..., 0].reshape(len(vectors), -1), (more[..., 1] + cost[:, None, :]).reshape(len(vectors), -1)
    return vectors, to, cost


@cache
def expand(block: int, vector: int, position: int) -> tuple[str, int]:
    """The edits of one block from a position, given the vector behind it: letters and next position.

    Of equally cheap edits the alphabetically first are taken, letter by letter.
    """
    symbols = [int(x) for x in f"{block:0{BLOCK}d}" if int(x) != FILLER]
    costs = [block_table()[0][vector]]
    for symbol in reversed(symbols):
        costs.append(step_back(symbol, costs[-1]))
    letters = ""
    for symbol in symbols:
        now, later = costs.pop(), costs[-1]
        while True:
            ways = _choices(symbol, later, position)
            ways.insert(1, (INSERT + now[DUE[position]], "I", DUE[position]))
            _, letter, position = next(w for w in ways if w[0] == now[position])
            letters += letter
            if letter != "I":
                break
    return letters, position


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: D delete, I insert, K keep, R give the role that is due."""
    padded = np.frombuffer(bytes([FILLER]) * (-len(symbols) % BLOCK) + symbols, np.uint8).reshape(-1, BLOCK)
    blocks = (padded.astype(np.int64) @ (10 ** np.arange(BLOCK)[::-1])).tolist()
    _, to, cost = block_table()
    vector, total, behind = 0, 0, []
    for block in reversed(blocks):
        behind.append(vector)
        total += int(cost[vector, block])
        vector = int(to[vector, block])
    total += block_table()[0][vector][START]
    letters, position = [], START
    for block in blocks:
        found, position = expand(block, behind.pop(), position)
        letters.append(found)
    return total, "".join(letters) + "I" * (AT_END[position] // INSERT)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of all batches as tuples, batch by batch."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows put together in batches of ``size``."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Faults and roles of the turns, a byte for each, in pieces: (conversation, task, number, bytes)."""
    last, held, number = None, bytearray(), 0
    for conv, turn, role, lead, body, repeated, fault in rows:
        if last is not None and (conv != last[0] or len(held) == PIECE):
            yield last[0], TaskContext.get().partitionId(), number, bytes(held)
            held, number = bytearray(), number + 1
        if fault != BLANK and (repeated or last == (conv, turn, role, body)):
            fault = DUPLICATE
        held.append(4 * fault + (ROLES.find(role[:1]) % 4 if role else 3))
        last = conv, turn, role, body
    if last is not None:
        yield last[0], TaskContext.get().partitionId(), number, bytes(held)


#: Symbols of the dynamic program by fault and role.
SYMBOL = bytes([0, 1, 2, 3, *[MUST_GO] * 8, 4, 5, 6, 7])


def _plan(conv, codes: bytes) -> tuple:
    turns = np.frombuffer(codes, np.uint8)
    faults = np.bincount(turns // 4, minlength=4).tolist()
    pairs = turns[:-1] % 4 * 4 + turns[1:] % 4
    # Sound neighbours: system user, user assistant, assistant user.
    illegal = len(pairs) - int(np.isin(pairs, (1, 6, 9)).sum())
    return (conv, *faults[1:], illegal, *cheapest_edits(codes.translate(SYMBOL + bytes(240))))


def _plans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Faults, cost and edits of every conversation from its pieces in order."""
    conv, held = None, []
    for now, codes in rows:
        if held and now != conv:
            yield _plan(conv, b"".join(held))
            held = []
        conv = now
        held.append(codes)
    if held:
        yield _plan(conv, b"".join(held))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Carry out the edits on the turns that follow them: (conversation, place, edit, role, text)."""
    conv, edits, at, place, role = None, "", 0, 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, role
        while at < len(edits) and edits[at] == "I":
            at, place, role = at + 1, place + 1, "assistant" if role[:1] == "u" else "user"
            yield conv, place, "I", role, ""

    for now, plan, own, text in rows:
        if plan is not None:
            yield from inserted()
            conv, edits, at, place, role = now, plan, 0, 0, ""
            continue
        yield from inserted()
        edit, at = edits[at], at + 1
        if edit != "D":
            place += 1
            role = own if edit == "K" else "assistant" if role[:1] == "u" else "user"
            yield conv, place, edit, role, text
    yield from inserted()


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    conv, digest = None, None
    for now, place, _, role, text in rows:
        if place == 1:
            if digest:
                yield conv, digest.hexdigest()
            conv, digest = now, hashlib.sha256()
        digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
    if digest:
        yield conv, digest.hexdigest()


def _mapped(df: DataFrame, rows, key: str, columns: str) -> DataFrame:
    """Run ``rows``, which turns an iterator of row tuples into another, in every partition."""
    schema = f"{key}, {columns}"
    arrow = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = pa.schema([(c.split()[0], arrow[c.split()[1]]) for c in schema.split(", ")])
    return df.mapInArrow(lambda batches: _batches(rows(_grouped(batches)), fields), schema)


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(" "))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and the cheapest edits that make it sound.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken in order of ``turn``, null first; those that share a
    number in order of role and text (its first 16 characters, then its hash). A null
    role or text counts as a space. A turn's first fault counts: it is blank; its role
    and text were there before; or its text doesn't end like a sentence. Blank and
    repeated turns are deleted. Turns without a conversation form one of their own. An
    empty table gives empty results.

    The order and faults of turns are worked out on ranges of turns, so a conversation
    may hold any share of them. Its edits take a byte for each turn in one task.

    Results: one row per conversation (conv_id, blank, duplicate, truncated, illegal,
    cost, edits), and its repaired turns (conv_id, place from 1, edit, role, text; edit K
    kept, R given another role, I inserted). The turns of a conversation come together
    and in order, in one partition.
    """
    steps = StepTables(turns.sparkSession, "conversation-repair")
    key = f"conv_id {'long' if turns.schema['conv_id'].dataType.simpleString() in ('int', 'bigint') else 'string'}"
    own = turns.select(F.col("conv_id").cast(key.split()[1]).alias("conv_id"), F.col("turn").cast("long").alias("turn"), _text("role").alias("role"), _text("text").alias("text"))
    own = own.withColumns({"lead": F.substring("text", 1, 16), "body": F.unhex(F.md5("text"))})

    trimmed = F.rtrim("text", F.lit(WHITE))
    fault = F.when(trimmed == "", BLANK).when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    seen = steps.write(own.select("conv_id", "turn", "role", "lead", "body", fault.cast("long").alias("fault")), "seen")
    # A turn repeats another if an earlier one has its role and text, or the one before it in the same place.
    when = F.struct(F.col("turn").isNotNull(), "turn")
    texts = seen.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("body").alias("b")).agg(
        F.min(when).alias("first"), F.count(F.lit(1)).alias("n")
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("body") == F.col("b"))
    marked = seen.join(texts.filter("n > 1"), same, "left").select(
        "conv_id", "turn", "role", "lead", "body", F.coalesce(when > F.col("first"), F.lit(False)).alias("repeated"), "fault"
    )
    order = ["conv_id", "turn", "role", "lead", "body"]
    pieces = _mapped(marked.repartitionByRange(*order).sortWithinPartitions(*order), _pieces, key, "task long, number long, codes binary")
    pieces = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "task", "number").select("conv_id", "codes")
    columns = "blank long, duplicate long, truncated long, illegal long, cost long, edits string"
    plans = steps.write(_mapped(pieces, _plans, key, columns), "plans")

    # The edits of a conversation come first, then its turns in the same order as before.
    none = F.lit(None).cast("string")
    edits = plans.select("conv_id", "edits", F.lit(None).cast("long").alias("turn"), *(none.alias(c) for c in ("role", "text", "lead")), F.lit(None).cast("binary").alias("body"))
    stream = own.withColumn("edits", none).unionByName(edits).repartition("conv_id")
    stream = stream.sortWithinPartitions("conv_id", F.col("edits").isNull(), *order[1:]).select("conv_id", "edits", "role", "text")
    return plans, _mapped(stream, _repaired, key, "place long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with every conversation, what its repair took and a digest of the result.

    Result: conv_id, gaps (missing numbers between its first and last turn), blank,
    duplicate, truncated, illegal, cost, audit (the edits in order), repaired_sha256 (of
    the repaired turns as lines ``role:text``).
    """
    plans, repaired = repair_conversations(turns)
    digests = _mapped(repaired, _digests, f"conv_id {plans.schema['conv_id'].dataType.simpleString().replace('bigint', 'long')}", "repaired_sha256 string")
    gaps = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps"))
    gaps, digests = (df.withColumnRenamed("conv_id", c) for df, c in ((gaps, "g"), (digests, "d")))
    whole = plans.join(gaps, plans["conv_id"].eqNullSafe(gaps["g"]), "left").join(digests, plans["conv_id"].eqNullSafe(digests["d"]), "left")
    return whole.select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        F.col("edits").alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
