"""Repair of the turn structure of conversations at the least cost.

A conversation is well formed if it is empty, or has an optional system turn and
then user and assistant turns in alternation, ending with the assistant. Turns may
be kept, given another role, deleted, or inserted empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice, pairwise
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from receivo.llm.common import bounded_batches, staged

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
# What has been said so far: nothing, a system turn only, a user turn last, an assistant turn last.
# Per state the roles that may follow, and the states they lead to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
STATES = range(len(FOLLOWS))

# A path through the turns is one integer: its cost, the rank of its edits before this
# block, and a slot of two digits for each turn of the block. Each slot ends with the
# edit of its turn, with an insertion before it or a zero after it, so integers compare
# as the costs and then the edits' initials do.
LETTERS = " DIKR"
DIGIT, BLOCK = 3, 64
SLOT = 2 * DIGIT
COST_AT = BLOCK * SLOT + DIGIT


@cache
def turn_edits(role: str, cut_off: bool, faulty: bool) -> list[tuple[int, int, int, int]]:
    """The cheapest edits of one turn between any two states: from, to, cost, slot."""
    digit = {letter: k for k, letter in enumerate(LETTERS)}
    found = {(state, state): (DELETE, digit["D"] << DIGIT) for state in STATES}

    def offer(start: int, now: int, cost: int, inserted: str) -> None:
        for follows, end in FOLLOWS[now].items():
            if follows == role or follows in "ua":
                edit, price = ("K", KEEP) if follows == role else ("R", REROLE)
                slot = digit[edit] if inserted else digit[edit] << DIGIT
                option = (cost + price + CUT_OFF * cut_off, (digit["I"] << DIGIT if inserted else 0) | slot)
                found[start, end] = min(found.get((start, end), option), option)

    if not faulty:
        for state in STATES:
            offer(state, state, 0, "")
            for follows, end in FOLLOWS[state].items():
                if follows in "ua":
                    offer(state, end, INSERT, "I")
    return [(*between, *edit) for between, edit in found.items()]


def _letters(digits: int, turns: int) -> str:
    """The edits' initials in the slots of a block's first `turns` turns."""
    digits >>= (BLOCK - turns) * SLOT
    return "".join(LETTERS[digits >> at & 7] for at in range(turns * SLOT - DIGIT, -1, -DIGIT)).replace(" ", "")


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]], enter: int) -> dict[int, tuple[int, str]]:
    """From state `enter`, the cost and edits of the best way to each state that can be reached."""
    paths, best, slot = [""], {enter: 0}, 0

    def settled() -> tuple[list[str], dict[int, int]]:
        # The edits so far are replaced by their rank, so that integers stay short.
        low = sorted({v & (1 << COST_AT) - 1 for v in best.values()})
        done = [paths[v >> BLOCK * SLOT] + _letters(v & (1 << BLOCK * SLOT) - 1, slot) for v in low]
        rank = {v: k << BLOCK * SLOT for k, v in enumerate(low)}
        return done, {s: v >> COST_AT << COST_AT | rank[v & (1 << COST_AT) - 1] for s, v in best.items()}

    for turn in turns:
        if slot == BLOCK:
            paths, best = settled()
            slot = 0
        slot += 1
        up, new = (BLOCK - slot) * SLOT, {}
        for start, end, cost, code in turn_edits(*turn):
            if start in best:
                weight = best[start] + (cost << COST_AT) + (code << up)
                if end not in new or weight < new[end]:
                    new[end] = weight
        best = new
    paths, best = settled()
    return {s: (v >> COST_AT, paths[v >> BLOCK * SLOT & 7]) for s, v in best.items()}


def joined_edits(parts: list[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, str]:
    """The best edits of a whole conversation, from those of its parts between any two states."""
    best = {0: (0, "")}
    for part in parts:
        new: dict[int, tuple[int, str]] = {}
        for enter, (cost, edits) in best.items():
            for leave, (more, then) in part[enter].items():
                option = (cost + more, edits + then)
                new[leave] = min(new.get(leave, option), option)
        best = new
    missing = {0: 0, 1: 2, 2: 1, 3: 0}
    return min((cost + INSERT * missing[s], edits + "I" * missing[s]) for s, (cost, edits) in best.items())


def _turns(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with a digest that orders those of one number."""
    said = F.coalesce(F.col(text), F.lit(" "))
    rows = conversations.where(F.col(conv).isNotNull())
    rows = rows.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), said.alias("text"))
    return rows.withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))


_ORDER = ["turn", "role", "digest"]
_FAULTS = ["blank", "duplicate", "truncated"]
_COUNTS = ["turns", *_FAULTS, "illegal", "low", "high", "numbers"]
_PLAN = ["gaps", *_FAULTS, "illegal", "cost"]
_LEGAL = ("su", "ua", "au")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)


def _parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Summary of each conversation's turns in one sorted partition.

    Only the partition's first conversation may have begun in an earlier one, so
    only for it the ways from all states are kept.
    """
    enters = STATES
    for (conv, part), group in groupby(rows, lambda r: r[:2]):
        faults, numbers, turns = [0, 0, 0], [], []
        for _, _, number, role, copies, blank, cut_off, again in group:
            if number is not None and (not numbers or numbers[2] != number):
                numbers = [numbers[0], numbers[1] + 1, number] if numbers else [number, 1, number]
            for copy in range(copies):
                fault = 0 if blank else 1 if again or copy else 2 if cut_off else 3
                if fault < 3:
                    faults[fault] += 1
                turns.append((role[:1], fault == 2, fault < 2))
        illegal = sum(a[0] + b[0] not in _LEGAL for a, b in pairwise(turns))
        ways = ";".join(f"{e},{leave},{cost},{edits}" for e in enters for leave, (cost, edits) in cheapest_edits(turns, e).items())
        low, n, high = numbers or (None, 0, None)
        yield conv, part, len(turns), *faults, illegal, low, high, n, turns[0][0], turns[-1][0], ways
        enters = (0,)


def _plans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Faults and edits of each conversation from its parts in order."""
    for conv, group in groupby(rows, lambda r: r[0]):
        total, highs, lows, n, last, ways = [0, 0, 0, 0], [], [], 0, None, []
        for _, _, _, *counts, low, high, numbers, first, end, text in group:
            total = list(map(add, total, counts))
            total[3] += last is not None and last + first not in _LEGAL
            last = end
            if low is not None:
                # A number that goes on from the part before counts once.
                n += numbers - (highs[-1:] == [low])
                lows.append(low)
                highs.append(high)
            way: dict[int, dict[int, tuple[int, str]]] = {}
            for path in text.split(";"):
                enter, leave, cost, edits = path.split(",")
                way.setdefault(int(enter), {})[int(leave)] = int(cost), edits
            ways.append(way)
        yield conv, highs[-1] - lows[0] + 1 - n if lows else 0, *total, *joined_edits(ways)


def repair_plans(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Find the faults of each conversation and the cheapest edits that make it well formed.

    Turns are taken by number, nulls first; those of one number by role and then
    by a digest of the text. A null role or text counts as one space. The first
    fault of a turn counts: `blank` (no character but white space), `duplicate`
    (its role and text stand earlier in the conversation) or `truncated` (it
    does not end with `.`, `!` or `?`, white space aside).

    Keeping a turn costs 0, making it a user's or assistant's 1, deleting it 2
    and inserting an empty one 5. Blank and duplicate turns must go; a truncated
    one that stays costs 5 more. `audit` has the edits' initials in order (K, R,
    D, I) and is the least in ASCII order among the cheapest.

    Returns one row per conversation: `conv` (its id), `gaps` (numbers missing
    between the first and last turn), `blank`, `duplicate`, `truncated`,
    `illegal` (neighbours whose roles do not follow one another), `cost` and
    `audit`. Rows without a conversation id take no part; an empty table gives
    an empty one; other columns are not read.

    Turns are sorted over all tasks, so a conversation may lie in many. Each task
    finds the best edits of its part from every state to every other, and the
    parts are joined; only the edits' initials come together, never the texts.
    """
    bounded_batches(conversations.sparkSession)
    rows = _turns(conversations, conv_col, turn_col, role_col, text_col)
    ended = F.rtrim("text", F.lit(SPACE))
    # Copies of a turn become one row, so a turn sent very often does not weigh on one task.
    rows = rows.groupBy("conv", *_ORDER).agg(
        F.count("*").alias("copies"), F.first(ended == "").alias("blank"), F.first(~F.right(ended, F.lit(1)).isin(*".!?")).alias("cut_off")
    )
    rows = staged(rows, "turns")
    said = ["conv", "role", "digest"]
    repeated = rows.groupBy(*said).agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1").drop("n")
    again = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    rows = rows.join(repeated, said, "left").withColumn("again", again)
    rows = rows.repartitionByRange("conv", *_ORDER).sortWithinPartitions("conv", *_ORDER)
    rows = rows.select("conv", F.spark_partition_id().alias("part"), "turn", "role", "copies", "blank", "cut_off", "again")

    conv = conversations.schema[conv_col].dataType
    part_schema = StructType([StructField("conv", conv), StructField("part", IntegerType()), *(StructField(c, LongType()) for c in _COUNTS)])
    part_schema = StructType([*part_schema, *(StructField(c, StringType()) for c in ("first", "last", "ways"))])
    plan_schema = StructType([StructField("conv", conv), *(StructField(c, LongType()) for c in _PLAN), StructField("audit", StringType())])
    parts = rows.mapInArrow(lambda batches: _batched(_parts(_listed(batches)), to_arrow_schema(part_schema)), part_schema)
    parts = parts.repartition("conv").sortWithinPartitions("conv", "part")
    return parts.mapInArrow(lambda batches: _batched(_plans(_listed(batches)), to_arrow_schema(plan_schema)), plan_schema)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    """Each conversation's role and text after its edits, which come before its turns."""

    def edited(edits: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        answered = True
        for edit in edits:
            role, text = (None, "") if edit == "I" else next(turns)[2:]
            if edit != "D":
                role = role if edit == "K" else "user" if answered else "assistant"
                answered = role[:1] != "u"
                yield role, text

    for conv, group in groupby(rows, lambda r: r[0]):
        yield conv, edited(next(group)[1], group)


def _with_plans(conversations: DataFrame, plans: DataFrame, names: tuple[str, ...]) -> DataFrame:
    turns = _turns(conversations, *names)
    both = plans.select("conv", "audit").unionByName(turns, allowMissingColumns=True)
    # Without a role, the row with the edits is the first of its conversation.
    both = both.withColumn("is_turn", F.col("role").isNotNull())
    return both.repartition("conv").sortWithinPartitions("conv", "is_turn", *_ORDER).select("conv", "audit", "role", "text")


def repaired_turns(
    conversations: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns that are left after the edits of `plans`: `conv`, `n` (from 1), `role` and `text`."""
    rows = _with_plans(conversations, plans, (conv_col, turn_col, role_col, text_col))
    schema = StructType([rows.schema["conv"], StructField("n", LongType()), StructField("role", StringType()), StructField("text", StringType())])

    def apply(batches):
        turns = ((conv, n, *turn) for conv, left in _repaired(_listed(batches)) for n, turn in enumerate(left, 1))
        return _batched(turns, to_arrow_schema(schema), 200)

    return rows.mapInArrow(apply, schema)


def repaired_digests(
    conversations: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """SHA-256 of every repaired conversation: its turns as `role:text`, joined by line feeds.

    A digest depends on the bytes in order, so a conversation streams through
    one task, a batch of turns at a time.
    """
    rows = _with_plans(conversations, plans, (conv_col, turn_col, role_col, text_col))
    schema = StructType([rows.schema["conv"], StructField("sha256", StringType())])

    def digest(turns: Iterator[tuple[str, str]]) -> str:
        found, between = hashlib.sha256(), ""
        for role, text in turns:
            found.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return found.hexdigest()

    return rows.mapInArrow(lambda batches: _batched(((c, digest(t)) for c, t in _repaired(_listed(batches))), to_arrow_schema(schema)), schema)
