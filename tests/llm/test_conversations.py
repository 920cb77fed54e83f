"""Repairs against a search of all edits."""

from __future__ import annotations

import heapq
import random

import pytest

from tickmetrics.llm import conversations
from tickmetrics.llm.conversations import repair_conversations

BLANK = " \t\n\x0b\x0c\r"


def brute_force(rows):
    """Counts, cost and audit of one conversation, and its repaired turns, by a search of all edits in order of cost and letters."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(BLANK)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    turns = [r[0] for r in rows if r[0] is not None]
    counts = [max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")]]
    counts.append(sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in out)
        body = initials.removeprefix("s")
        if i == len(rows) and (not initials or body and body == "ua" * (len(body) // 2)):
            return (*counts, cost, audit), list(out)
        if (i, initials[-1:]) in done:
            continue
        done.add((i, initials[-1:]))
        role = "assistant" if initials[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", i, (*out, (role, ""))))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, out))
            more = 5 if faults[i] == "truncated" else 0
            if faults[i] not in ("blank", "duplicate"):
                if own[:1] == role[0] or own[:1] == "s" and not out:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, (*out, (own, text))))
                if own != role:
                    heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, (*out, (role, text))))


@pytest.mark.parametrize("rows_together", [64, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, rows_together):
    monkeypatch.setattr(conversations, "ROWS", rows_together)
    monkeypatch.setattr(conversations, "TURNS", 16 if rows_together == 3 else 4096)
    rng = random.Random(rows_together)
    # Made-up turns: mostly in order, with all kinds of faults.
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 40])):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                role = rng.choice(["user", "assistant"] * 6 + ["system", "tool", ""]) if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
                text = rng.choice(["Yes.", "No!", f"Turn {turn}?", f"Turn {turn}.\n ", f"Turn {turn}.", "breaks off", " \n", ""])
                rows.append((conv, None if rng.random() < 0.05 else turn - 7, role, text))
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    report, turns = repair_conversations(df)
    repaired = {}
    for r in sorted(turns.collect(), key=lambda r: (r["span"], r["at"], r["nth"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    got = {r["conv_id"]: (tuple(r)[1:], repaired.get(r["conv_id"], [])) for r in report.collect()}
    want = {conv: brute_force([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert got == want


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (1, None, None, None), (2, 0, "user", "x " * 300_000 + "."), (2, 1, "assistant", " " * 300_000)]
    df = spark.createDataFrame([(*r, "a", 1) for r in rows], "conv_id long, turn int, role string, text string, span string, at int")
    report, turns = repair_conversations(df)
    assert {r["conv_id"]: (r["cost"], r["audit"]) for r in report.collect()} == {None: (0, "KK"), 1: (2, "D"), 2: (4, "DD")}
    assert turns.count() == 2
    report, turns = repair_conversations(df.filter("conv_id > 5"))
    assert report.count() == 0 and turns.count() == 0
