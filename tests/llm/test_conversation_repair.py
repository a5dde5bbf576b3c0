"""Repaired conversations against a search through all edits."""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from wayfinder.llm.conversation_repair import repair_conversations

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """All counts, the first of the cheapest edits and the repaired turns of one conversation."""
    rows = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if x is None else x, t) for t, r, x in rows))
    rows = [(t, r, x) for _, _, r, x, t in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        if not text.strip(BLANKS):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text.strip(BLANKS)[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(at, last, inserts=3):
        found = []
        if at == len(rows) and last in ("", "a"):
            found.append((0, ""))
        if inserts:
            cost, edits = best(at, AFTER[last], inserts - 1)
            found.append((cost + 5, "I" + edits))
        if at < len(rows):
            ways = [("D", 2, last)]
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] else 0
                ways.append(("R", 1 + extra, AFTER[last]))
                initial = rows[at][1][:1]
                if initial == AFTER[last] or (initial, last) == ("s", ""):
                    ways.append(("K", extra, initial))
            for edit, cost, to in ways:
                rest = best(at + 1, to)
                found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=(10**9, ""))

    for at in reversed(range(len(rows))):  # keeps the search from nesting too deeply
        for last in AFTER:
            best(at, last)
    cost, audit = best(0, "")
    turns, at, last = [], 0, ""
    for edit in audit:
        if edit != "D":
            role = rows[at][1] if edit == "K" else ROLE[AFTER[last]]
            turns.append((role, "" if edit == "I" else rows[at][2]))
            last = role[0]
        at += edit != "I"
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, turns)


def check(spark, rows, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
        found = repair_conversations(turns).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    expected = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        expected[conv].append((turn, role, text))
    assert len(found) == len(expected)
    for r in found:
        got = (*tuple(r)[1:-1], [tuple(t) for t in r["turns"]])
        assert got == plain_repair(expected[r["conv_id"]]), (r["conv_id"], expected[r["conv_id"]])


@pytest.mark.parametrize("partitions", [1, 7])
def test_short_conversations(spark, partitions):
    random = np.random.default_rng(5)
    # Made-up turns: roles out of order, repeats, blanks, missing values and open ends.
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  ", "open end", "", " \n", None, "é", "Yes."]
    rows = []
    for conv in range(400):
        for _ in range(random.integers(1, 9)):
            turn = int(random.integers(0, 9))
            row = (conv, None if turn == 8 else turn, roles[random.integers(8)], texts[random.integers(9)], "x")
            rows += [row] * int(random.choice([1, 1, 1, 2, 5]))
    check(spark, rows, partitions)


def test_a_conversation_that_fills_most_partitions(spark):
    random = np.random.default_rng(6)
    roles = ["user", "assistant", "system"]
    rows = [(7, i // 2, roles[random.integers(3)], f"made-up turn {random.integers(150)}{'.' * int(random.integers(2))}", None) for i in range(600)]
    rows += [(conv, turn, roles[turn % 2], f"{turn}.", None) for conv in (1, 9) for turn in range(4)]
    check(spark, rows, 9)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty).count() == 0
