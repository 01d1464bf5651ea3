"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from receivo.llm import conversations as cv

WELL_FORMED = re.compile("(s?(ua)+)?")


def searched(turns):
    """Cheapest edits by trying them in order of cost and then initials."""
    prefixes = re.compile("(s?(ua)*u?)?")
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and WELL_FORMED.fullmatch(roles):
            return cost, audit
        if (at, roles) in done:
            continue
        done.add((at, roles))
        ways = [("I", at, roles + r, 5) for r in "ua"]
        if at < len(turns):
            role, cut_off, faulty = turns[at]
            ways.append(("D", at + 1, roles, 2))
            if not faulty:
                ways += [("R", at + 1, roles + r, 1 + 5 * cut_off) for r in "ua"] + [("K", at + 1, roles + role, 5 * cut_off)]
        for edit, now, then, more in ways:
            if prefixes.fullmatch(then) and len(then) == len(roles) + (edit != "D") and len(then) <= len(turns) + 3:
                heapq.heappush(heap, (cost + more, audit + edit, now, then))


def random_turns(rng, n):
    return [(rng.choice("ssuuuaaa x"), rng.random() < 0.25, rng.random() < 0.2) for _ in range(n)]


def test_edits_match_a_search_over_all(monkeypatch):
    rng = random.Random(1)
    for trial in range(400):
        turns = random_turns(rng, trial % 8)
        whole = cv.joined_edits([{0: cv.cheapest_edits(turns, 0)}])
        assert whole == searched(turns)
        cut = rng.randint(0, len(turns))
        parts = [{e: cv.cheapest_edits(t, e) for e in cv.STATES} for t in (turns[:cut], turns[cut:])]
        assert cv.joined_edits(parts) == whole


def test_blocks_do_not_change_long_conversations():
    rng = random.Random(2)
    for turns in [random_turns(rng, 500), [("u", False, False)] * 300, [("s", True, False)] * 130, random_turns(rng, 64), random_turns(rng, 65)]:
        parts = [{e: cv.cheapest_edits(turns[k : k + 7], e) for e in cv.STATES} for k in range(0, len(turns), 7)]
        assert cv.joined_edits(parts) == cv.joined_edits([{0: cv.cheapest_edits(turns, 0)}])


def plain(rows):
    """Faults, edits and digest of one conversation, whose turns have different numbers or are equal."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    seen, turns, faults = set(), [], [0, 0, 0]
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end[-1] not in ".!?" else 3
        seen.add((role, text))
        if fault < 3:
            faults[fault] += 1
        turns.append((role[:1], fault == 2, fault < 2))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = searched(turns)
    left, at = [], iter(rows)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(at)[1:]
        if edit != "D":
            left.append((role if edit == "K" else "assistant" if left and left[-1][0][0] == "u" else "user", text))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return (gaps, *faults, illegal, cost, audit), digest, left


@pytest.mark.parametrize("partitions", [1, 40])
def test_conversations_against_plain_python(spark, partitions):
    rng = random.Random(3)
    texts = ["Hello there.", "Why?", "Cut off he", " ", "", "Yes!\n", "One more ", None, *(f"Answer {k}." for k in range(12))]
    talks = {}
    for conv in range(40):
        rows = []
        for turn in range(rng.randint(1, 9)):
            row = (rng.choice([turn, turn, turn, turn + 20]), rng.choice(["user", "assistant", "assistant", "system", None]), rng.choice(texts))
            if row[0] not in [r[0] for r in rows]:
                rows += [row] * rng.choice([1, 1, 1, 2])
        talks[conv] = rows + [(None, "user", "No number.")] * (conv % 5 == 0)
    rows = [(c, *r, "x") for c, t in talks.items() for r in t] + [(None, 1, "user", "Nobody's.", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plans = cv.staged(cv.repair_plans(table), "plans")
        want = {c: plain(t) for c, t in talks.items()}
        assert {r[0]: tuple(r)[1:] for r in plans.collect()} == {c: w[0] for c, w in want.items()}
        assert dict(map(tuple, cv.repaired_digests(table, plans).collect())) == {c: w[1] for c, w in want.items()}
        left = {(r.conv, r.n): (r.role, r.text) for r in cv.repaired_turns(table, plans).collect()}
        assert left == {(c, n): turn for c, w in want.items() for n, turn in enumerate(w[2], 1)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_conversation_over_many_tasks_and_an_empty_table(spark):
    rows = [(7, k, "user" if k % 3 else "assistant", f"Line {k}." if k % 7 else "Again.") for k in range(600)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(8)
    plan = cv.repair_plans(table).first()
    turns = [(r[2][:1], False, k % 7 == 0 and ("Again.", r[2]) in [(x[3], x[2]) for x in rows[:k]]) for k, r in enumerate(rows)]
    assert (plan.cost, plan.audit) == cv.joined_edits([{0: cv.cheapest_edits(turns, 0)}])
    assert plan.duplicate == sum(t[2] for t in turns)
    assert cv.repair_plans(table.limit(0)).count() == 0
