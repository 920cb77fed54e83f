"""Rearranged texts against slices of whole texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.conftest import documents
from tickmetrics.llm.fill_in_middle import MOST, ChunkCounts, byte_place, chunk_ends, fill_in_middle, restored


def plain(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(df):
    rows = fill_in_middle(df).select("doc_id", "text", "fim.*", restored(F.col("fim.form"), F.col("fim.output")).alias("again")).collect()
    for r in rows:
        assert (r["chars"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain(r["doc_id"], r["text"])
        assert r["again"] == (r["text"] or "")
    return rows


def test_equal_to_slices(spark):
    rng = random.Random(5)
    alphabet = ["a", "é", "語", "🙂", "<", "P", ">", "S", "M", " ", "\n", "word "]
    shared = "".join(rng.choices(alphabet, k=3000))
    texts = ["".join(rng.choices(alphabet, k=rng.choice([1, 5, 300, 4000]))) + rng.choice(["", shared]) for _ in range(600)]
    rows = check(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]))
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"} and len(rows) == 600


def test_odd_texts(odd_docs, no_docs):
    assert len(check(odd_docs)) == odd_docs.count() and check(no_docs) == []
    assert fill_in_middle(fill_in_middle(odd_docs)).columns == [*odd_docs.columns, "fim"]


def test_chunks_follow_the_content():
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefgh é語🙂", k=2_000_000)).encode()
    ends = chunk_ends(text)
    assert ends[-1] == len(text) and all(0 < b - a <= MOST for a, b in zip([0, *ends], ends))
    chunks = {text[a:b] for a, b in zip([0, *ends], ends)}
    moved = b"something before " + text
    again = chunk_ends(moved)
    assert len(chunks - {moved[a:b] for a, b in zip([0, *again], again)}) <= 3
    found, totals = ChunkCounts().totals(text)
    whole = text.decode()
    for at in (0, 1, 777_777, len(whole)):
        assert byte_place(text, found, totals, at) == len(whole[:at].encode())
    assert chunk_ends(b"") == [] and chunk_ends(b"w" * 3 * MOST)[-1] == 3 * MOST
