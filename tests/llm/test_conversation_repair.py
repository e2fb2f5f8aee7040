"""Conversation repair against a plain search over all edits, on turns made up for the test."""

import functools
import hashlib
import random
from collections import defaultdict

import pytest

from tonecast.llm import conversation_repair as repair

ROWS = "conv_id bigint, turn bigint, role string, text string, step string, place string"
SPACE = " \t\n\x0b\f\r"


def next_state(state, initial):
    """The pattern is an optional s, then pairs of u and a; None where it forbids the initial."""
    if initial == "s":
        return "s" if state == "" else None
    if initial == "u":
        return "u" if state in ("", "s", "a") else None
    return "a" if initial == "a" and state == "u" else None


def searched(turns):
    """Cost, initials and repaired turns of the cheapest edits of ``(role, text, fault)`` turns."""
    @functools.cache
    def best(i, state, inserts):
        options = []
        if i == len(turns) and state in ("", "a"):
            options.append((0, "", ()))
        if inserts < 3:
            role = "assistant" if state == "u" else "user"
            cost, edits, out = best(i, role[0], inserts + 1)
            options.append((cost + 2, "I" + edits, ((role, ""), *out)))
        if i < len(turns):
            role, text, fault = turns[i]
            cost, edits, out = best(i + 1, state, 0)
            options.append((cost + 3, "D" + edits, out))
            if fault not in ("blank", "duplicate"):
                for edit, new, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    after = next_state(state, new[:1])
                    if after:
                        cost, edits, out = best(i + 1, after, 0)
                        options.append((cost + price + (fault == "truncated"), edit + edits,
                                        ((new, text), *out)))
        return min(options) if options else (10 ** 6, "", ())

    return best(0, "", 0)


def reported(rows):
    """What the operator should say about one conversation, from its rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ")
                   for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, turns, faults = set(), [], defaultdict(int)
    for _, role, text in rows:
        fault = ("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else
                 "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else "none")
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits, out = searched(tuple(turns))
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
            edits), text


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Ends. \n", "two\nlines.", "é."]
    roles = ["user", "assistant", "system", "tool", "", None, "User", "agent"]
    out = []
    for conv in range(400):
        for turn in range(rng.randrange(1, 10)):
            number = None if rng.random() < 0.05 else turn + 3 * (rng.random() < 0.1)
            role = rng.choice(roles[:3] if rng.random() < 0.8 else roles)
            text = f"{turn}. Right." if rng.random() < 0.5 else rng.choice(texts)
            out += [(conv, number, role, text)] * (1 + (rng.random() < 0.1))
    out += [(None, 1, "user", "A."), (None, 2, "assistant", "B")]
    out += [(1000, t, "user" if t % 3 else "assistant", f"{t}.") for t in range(120)]
    return out


def test_repair_equals_a_search_over_all_edits(spark, conversations):
    frame = spark.createDataFrame([(*r, "x", "y") for r in conversations], ROWS).repartition(5)
    report, turns = repair.repair(frame)
    digests = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(turns).collect()}
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    held = defaultdict(list)
    for conv_id, *row in conversations:
        held[conv_id].append(row)
    assert found.keys() == held.keys()
    for conv_id, rows in held.items():
        wanted, text = reported(rows)
        assert found[conv_id] == wanted, (conv_id, rows)
        assert digests.get(conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256(
            text.encode()).hexdigest(), (conv_id, rows)


def test_no_conversations(spark):
    report, turns = repair.repair(spark.createDataFrame([], ROWS))
    assert report.count() == turns.count() == repair.conversation_digests(turns).count() == 0
