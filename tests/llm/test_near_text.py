"""Near-duplicate texts against a comparison of all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.conftest import documents
from tickmetrics.llm import near_text


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("few", [64, 4])
def test_groups_match_all_pairs(spark, monkeypatch, few):
    # With few=4 and blocks of 8 rows most groups are compared in several blocks.
    monkeypatch.setattr(near_text, "FEW", few)
    monkeypatch.setattr(near_text, "BLOCK_ROWS", 8)
    rng = random.Random(5)
    rows = []
    for _ in range(6):
        base = [f"W{rng.randrange(400)}" for _ in range(120)]
        for _ in range(20):
            words = list(base)
            for _ in range(rng.randrange(0, 8)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            rows.append((len(rows) * 3 + 1, " ".join(words)))
    rng.shuffle(rows)
    got = near_text.near_duplicates(documents(spark, [(i, t, "s") for i, t in rows]), width=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == brute_force(rows, 4)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(60):
        a, b, both = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (50, 50, 200))
        x, y = near_text.signatures([np.concatenate([a, both]), np.concatenate([b, both])])
        errors.append((x == y).mean() - 200 / 300)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_odd_rows(spark, odd_docs, no_docs):
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_text.near_duplicates(odd_docs).collect()}
    assert got == {(i, 3 if i == 4 else i, i != 4) for i in range(10)} | {(None, None, True)}
    left = near_text.keep_one_per_group(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count() - 1
    assert near_text.near_duplicates(no_docs).count() == 0
