"""Repair the structure of conversations: the cheapest edits after which the turns alternate.

A repaired conversation is empty, or it is an optional system turn and then pairs of a user's and an
assistant's turn. Its turns are kept, given another role or deleted, and missing ones are inserted.

What the turns from some point on cost depends on where the pattern stands there: four numbers, a
cost vector. Less their smallest number, only a few vectors occur. So a table built once tells, for
every vector and every block of four turns, which vector comes before the block and what is added.
The blocks of a conversation are looked up from its end to its start, and then expanded in turn to
choose the edits.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import map_rows, map_texts, stored
from tonecast.operators.ordering import global_position

BLOCK = 4

# Where the pattern stands: nothing yet, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state after a turn that is inserted or given the role that fits.
FITTING = [USER, USER, ASSISTANT, USER]
# The state after a turn that keeps its role; other turns can't be kept.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# What a turn may become: its role's initial (o: any other) with or without a missing end, or the
# last symbol, for one that has to go.
SYMBOLS = [(role, cut) for role in "suao" for cut in (0, TRUNCATED)] + [None]

# A turn as one letter, by its role and first fault, with the faults in this order.
FAULTS = ["none", "truncated", "blank", "duplicate"]
LETTERS = {(role, fault): chr(ord("a") + 4 * i + j)
           for i, role in enumerate("suao") for j, fault in enumerate(FAULTS)}
SYMBOL_OF = bytes.maketrans(
    "".join(LETTERS.values()).encode(),
    bytes(SYMBOLS.index((role, TRUNCATED * FAULTS.index(fault))) if fault in FAULTS[:2]
          else len(SYMBOLS) - 1 for role, fault in LETTERS))

Vector = tuple[int, ...]


def choices(symbol: int, state: int, after: Vector) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn, in the order of their initials: initial, state after it, total cost."""
    yield "D", state, DELETE + after[state]
    if SYMBOLS[symbol]:
        role, cut = SYMBOLS[symbol]
        if (state, role) in KEPT:
            yield "K", KEPT[state, role], cut + after[KEPT[state, role]]
        yield "R", FITTING[state], REROLE + cut + after[FITTING[state]]


def with_inserts(costs: list[int]) -> Vector:
    """The costs if turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[FITTING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def before(symbol: int, after: Vector) -> Vector:
    """The cost vector before a turn, from that after it."""
    return with_inserts([min(cost for *_, cost in choices(symbol, state, after))
                         for state in range(4)])


class Tables(NamedTuple):
    """``vectors[i]`` with smallest number 0; the first is that of a conversation's end.
    ``turn[i, symbol]`` and ``block[i, symbols]`` are the vectors before, with what they add."""

    vectors: list[Vector]
    turn: np.ndarray
    turn_adds: np.ndarray
    block: np.ndarray
    block_adds: np.ndarray


@functools.cache
def tables() -> Tables:
    """All vectors that can occur, and their transitions for every turn and block of turns."""
    vectors, turn, adds = [with_inserts([0, 99, 99, 0])], [], []
    for vector in vectors:   # grows until no turn leads to a new one
        turn.append([])
        adds.append([])
        for symbol in range(len(SYMBOLS)):
            costs = before(symbol, vector)
            least = min(costs)
            normal = tuple(cost - least for cost in costs)
            if normal not in vectors:
                vectors.append(normal)
            turn[-1].append(vectors.index(normal))
            adds[-1].append(least)
    turn, adds = np.array(turn), np.array(adds)
    block, block_adds = turn, adds
    for _ in range(BLOCK - 1):   # one more turn before the others
        wider = turn[block]      # vector, others, first turn
        block_adds = (block_adds[..., None] + adds[block]).transpose(0, 2, 1).reshape(len(turn), -1)
        block = wider.transpose(0, 2, 1).reshape(len(turn), -1)
    return Tables(vectors, turn, adds, block, block_adds)


@functools.lru_cache(maxsize=1 << 17)
def expanded(symbols: bytes, vector: int, state: int) -> tuple[str, int]:
    """The edits of a block that the vector follows, from a state, and the state they lead to. Of
    the cheapest ones, those with the least initials, compared from the left: every choice that
    costs the least is open at each step, so no tie is lost."""
    known, edits = tables(), ""
    costs = [known.vectors[vector]]
    for symbol in reversed(symbols):
        costs.append(before(symbol, costs[-1]))
    for symbol in symbols:
        now = costs.pop()
        while True:
            open_now = [(initial, to) for initial, to, cost in choices(symbol, state, costs[-1])
                        if cost == now[state]]
            if INSERT + now[FITTING[state]] == now[state]:
                open_now.append(("I", FITTING[state]))
            initial, state = min(open_now)
            edits += initial
            if initial != "I":
                break
    return edits, state


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits of a conversation, given a letter a turn."""
    known, symbols = tables(), turns.translate(SYMBOL_OF)
    head = len(symbols) % BLOCK
    powers = len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1)
    codes = np.frombuffer(symbols, np.uint8)[head:].reshape(-1, BLOCK) @ powers
    vector, cost, after = 0, 0, []
    for code in codes[::-1].tolist():
        after.append(vector)
        cost += int(known.block_adds[vector, code])
        vector = int(known.block[vector, code])
    after.append(vector)
    for symbol in reversed(symbols[:head]):
        cost += int(known.turn_adds[vector, symbol])
        vector = int(known.turn[vector, symbol])
    cost += known.vectors[vector][START]

    edits, state = expanded(symbols[:head], after.pop(), START)
    parts = [edits]
    for at in range(head, len(symbols), BLOCK):
        edits, state = expanded(symbols[at:at + BLOCK], after.pop(), state)
        parts.append(edits)
    while known.vectors[0][state]:   # the end needs more turns
        parts.append("I")
        state = FITTING[state]
    return cost, "".join(parts)


def edited_roles(turns: bytes, edits: str) -> Iterator[tuple[str, int | None, str | None]]:
    """For each edit: its initial, the number of its turn (null if inserted), and the role it
    gives (null if the turn keeps its own)."""
    state, turn = START, 0
    roles = {letter: role for (role, _), letter in LETTERS.items()}
    for initial in edits:
        number = None if initial == "I" else turn
        if initial == "K":
            state = KEPT[state, roles[chr(turns[turn])]]
        elif initial != "D":
            state = FITTING[state]
        yield initial, number, ROLES[state] if initial in "IR" else None
        turn += initial != "I"


# Spark side -----------------------------------------------------------------------------------

def joined_letters(turns: DataFrame, part: int = 4096) -> DataFrame:
    """``conv_id, turns``: each conversation's letters in order. They are joined in parts of bounded
    length first, so that a task never sorts the turns of a long conversation."""
    def ordered(at: str, what: str) -> Column:
        return F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct(at, what))),
                                           lambda pair: pair[what]))

    parts = turns.groupBy("conv_id", F.expr(f"place div {part}").alias("part")).agg(
        ordered("place", "letter").alias("letters"))
    return parts.groupBy("conv_id").agg(ordered("part", "letters").alias("turns"))


def numbered_turns(rows: DataFrame) -> DataFrame:
    """The turns of each conversation with their ``place`` (from 0) by turn, role and text."""
    filled = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c)
                                              for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    numbered = global_position(filled, order, "place", within="conv_id")
    return stored(numbered.withColumn("place", F.col("place").cast("bigint") - 1), "turns")


def with_letters(turns: DataFrame) -> DataFrame:
    """``conv_id, place, letter``: the role and first fault of every turn. Only digests of the texts
    are compared, and copies fall together before they are gathered."""
    trimmed = F.rtrim("text", F.lit("\t\n\x0b\f\r "))
    initial = F.substring("role", 1, 1)
    facts = turns.select(
        "conv_id", "place",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (trimmed == "").alias("blank"),
        F.substring(trimmed, -1, 1).isin(".", "!", "?").alias("ended"),
        F.sha2(F.to_json(F.struct("role", "text")), 256).alias("content"))
    first = facts.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select(
        F.col("conv_id").alias("_c"), F.col("place").alias("_p"))
    same = F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("place") == F.col("_p"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("_p").isNull(), "duplicate")
             .when(~F.col("ended"), "truncated").otherwise("none"))
    letter = F.create_map(*[F.lit(x) for (role, name), letter in LETTERS.items()
                            for x in (role + name, letter)])
    return facts.join(first, same, "left").select(
        "conv_id", "place", letter[F.concat("initial", fault)].alias("letter"))


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as ``conv_id, turn, role, text``; other columns are not read.

    Turns count in the order of ``turn`` (nulls first), equal ones by role and text. A turn's first
    fault counts: blank (no character but white space), duplicate (role and text seen earlier),
    truncated (the last character, white space aside, is none of ``.!?``). Keeping a turn costs 0,
    giving it the role user or assistant 2, deleting it 3, inserting an empty one 2; truncated turns
    that stay add 1; blank ones and duplicates have to go.

    Returns two tables. The report has a row per conversation: ``conv_id``, ``gaps`` (numbers missing
    between the first and last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (adjacent
    turns that are neither system-user nor user-assistant nor assistant-user), ``cost`` and ``audit``,
    the initials of the cheapest edits (Delete, Insert, Keep, Rerole), the least ones of several. The
    other has the repaired turns: ``conv_id``, ``step`` (place in the audit), ``edit``, ``role``,
    ``text``. Null roles and texts are taken as a space, a null ``conv_id`` as one conversation, no
    rows give no rows. A task holds a letter for each turn of a conversation, but never its texts."""
    turns = numbered_turns(rows)
    letters = joined_letters(with_letters(turns))

    def solved(texts: pa.Array) -> list[tuple]:
        return [cheapest_edits(text.as_py().encode()) for text in texts]

    edits = map_texts(rows.sparkSession.sparkContext, solved, "cost bigint, audit string",
                      F.col("turns"))
    plans = stored(letters.select("conv_id", "turns", edits.alias("_e"))
                   .select("conv_id", "turns", "_e.*"), "repairs")
    numbers = turns.groupBy("conv_id", "turn").agg(F.lit(1).alias("_")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))

    def count(fault: str) -> Column:
        kinds = "".join(LETTERS[role, fault] for role in "suao")
        return F.length(F.regexp_replace("turns", f"[^{kinds}]", "")).cast("bigint").alias(fault)

    initials = F.translate("turns", "".join(LETTERS.values()),
                           "".join(role for role, _ in LETTERS))
    # Each pair that is right keeps its second turn, of which the next pair may begin.
    right = F.regexp_count(initials, F.lit("(?<=[sa])u|(?<=u)a"))
    report = plans.join(numbers.withColumnRenamed("conv_id", "_c"),
                        F.col("conv_id").eqNullSafe(F.col("_c"))).select(
        "conv_id", "gaps", count("blank"), count("duplicate"), count("truncated"),
        (F.length("turns") - 1 - right).cast("bigint").alias("illegal"), "cost", "audit")

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for conv_id, letters, audit in zip(*(column.to_pylist() for column in batch.columns)):
                for step, edit in enumerate(edited_roles(letters.encode(), audit)):
                    if edit[0] != "D":
                        yield conv_id, step, *edit

    made = map_rows(plans.select("conv_id", "turns", "audit"), steps,
                    "_c bigint, step bigint, edit string, _p bigint, new_role string")
    same = F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("place") == F.col("_p"))
    repaired = made.join(turns, same, "left").select(
        F.col("_c").alias("conv_id"), "step", "edit",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines in the order of ``step``. The
    digest runs over one conversation from its first to its last turn, so its turns pass through one
    task, one by one."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest = None, None
        for batch in batches:
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or conv_id != current:
                    if digest:
                        yield current, digest.hexdigest()
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py())
        if digest:
            yield current, digest.hexdigest()

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").cast("binary")
                         .alias("line"))
    return map_rows(lines.repartition("conv_id").sortWithinPartitions("conv_id", "step")
                    .select("conv_id", "line"), rows, "conv_id bigint, sha256 string")
