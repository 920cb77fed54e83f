"""Shards by key: stable, even, gapless, and growing by one shard moves rows only into it."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from tickmetrics.llm.sharding import shard_records


def test_shards(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('é', int(id % 50)) text", "id shard")
    rows = {r["doc_id"]: r for r in shard_records(docs, [1.0] * 9 + [3.0]).collect()}
    counts = Counter(r["shard"] for r in rows.values())
    assert len(rows) == 6000 and all(abs(counts[i] - (1500 if i == 9 else 500)) < 150 for i in range(10))
    slots = defaultdict(list)
    for i, r in rows.items():
        slots[r["shard"]].append(r["slot"])
        text = ("é" * (i % 50)).encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = {r["doc_id"]: r["shard"] for r in shard_records(docs.repartition(5), [1.0] * 9 + [3.0, 1.0]).collect()}
    assert grown == {i: r["grown_shard"] for i, r in rows.items()}
    assert all(g in (10, rows[i]["shard"]) for i, g in grown.items()) and 10 in grown.values()


def test_odd_rows(odd_docs, no_docs):
    rows = shard_records(odd_docs, [1.0] * 4).collect()
    assert len(rows) == odd_docs.count()
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert all(len({r["shard"] for r in rows if r["doc_id"] == i}) == 1 for i in (7, 8, None))
    assert shard_records(no_docs, [1.0]).count() == 0
