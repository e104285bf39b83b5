"""Conversation repair against a search over all edits, on made-up turns."""

import functools
import hashlib
import random

import pytest

from caredock.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def repaired(rows):
    """Cheapest edits, first in ASCII order, by trying all of them from each place on."""
    found = faults(rows)

    @functools.cache
    def best(at, last, inserted):
        ways = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def way(cost, edit, then, line=None):
            ahead = best(*then)
            if ahead:
                ways.append((cost + ahead[0], edit + ahead[1], ((line,) if line is not None else ()) + ahead[2]))

        name = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        if inserted < 2:
            way(3, "I", (at, name[0], inserted + 1), f"{name}:")
        if at < len(rows):
            _, role, text = rows[at]
            way(4, "D", (at + 1, last, 0))
            if found[at] in (None, "truncated"):
                extra = 3 * (found[at] is not None)
                way(3 + extra, "R", (at + 1, name[0], 0), f"{name}:{text}")
                if role[:1] and role[:1] in NEXT[last]:
                    way(extra, "K", (at + 1, role[:1], 0), f"{role}:{text}")
        return min(ways, default=None)

    cost, audit, lines = best(0, "", 0)
    return cost, audit, "\n".join(lines)


def expected(turns):
    rows = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    found, numbers = faults(rows), [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, audit, text = repaired(rows)
    counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block", [3, 1024])
def test_equals_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(9)
    chats = {i: [] for i in range(160)}
    for i in range(1, 160):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 40])):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No!", f"Say {turn}?", f"cut {turn}", " \n", None, f"é {turn}. \t"])
            number = None if rng.random() < 0.05 else turn + rng.choice([0, 0, 0, 1, 5])
            chats[i] += [(number, role, text)] * rng.choice([1, 1, 1, 2])
    chats[None] = [(0, "user", "Made up."), (1, "assistant", "Made up too.")]
    turns = spark.createDataFrame([(i, *t) for i, c in chats.items() for t in c], SCHEMA)
    ids = spark.createDataFrame([(i, "x") for i in chats], "conv_id long, place string")
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_report(turns, ids).collect()}
    assert got == {i: expected(c) for i, c in chats.items()}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(turns, turns).count() == 0
