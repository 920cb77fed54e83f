"""Mix targets against the rule applied step by step, and what is taken against the targets."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.conftest import documents
from tickmetrics.llm.mixing import apportion, mix_sources, mixed_documents


def targets(sizes, weights, share, most):
    """Share words by weight; sources over their limit keep the limit and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, out = share * sum(sizes.values()), {}
    while len(out) < len(names):
        free = [s for s in names if s not in out]
        rate = (total - sum(out.values())) / sum(weight[s] for s in free)
        over = [s for s in free if rate * weight[s] > most * sizes[s]]
        if not over:
            return out | {s: rate * weight[s] for s in free}
        out |= {s: most * sizes[s] for s in over}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows, of_source = [], {"a": 40, "b": 900, "c": 300, None: 80, "Z": 200, "é": 5}
    for source, count in of_source.items():
        rows += [(len(rows) + k, "word " * ((k * 37) % 90), source) for k in range(count)]
    return documents(spark, rows)


def test_taken_words_meet_the_targets(docs):
    rows = mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    want = targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert len(rows) == docs.count() and target == pytest.approx(want)
    block = sum(want.values()) / 20_000 + 1
    assert all(abs(taken[s] - want[s]) <= 3 * block for s in want)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_small_sources_of_a_large_table_meet_their_targets(spark):
    rows = [(i, "word " * 5000, "large") for i in range(400)]
    rows += [(1000 * k + i, "word " * 10, f"small {k}") for k in range(1, 8) for i in range(k * k)]
    rows.append((9000, "", "without words"))
    taken, target = defaultdict(int), {}
    for r in mix_sources(documents(spark, rows), blocks=500).collect():
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    # Blocks of the large source are longer than any small source.
    assert len(target) == 9 and all(abs(taken[s] - target[s]) <= 0.04 * target[s] + 1 for s in target)


def quotas_one_by_one(target, blocks):
    """Every block in turn goes to the highest quotient."""
    won = dict.fromkeys(target, 0)
    for _ in range(blocks):
        won[min(target, key=lambda s: (-target[s] / (2 * won[s] + 1), s))] += 1
    return won


def test_blocks_go_to_the_highest_quotients(spark):
    target = {f"{i:03}": 50.0 + (i * i * 7919) % 997 for i in range(120)} | {"large": 400_000.5}
    sources = spark.createDataFrame([(s, t, w) for w in (10, 70) for s, t in ((f"{w} {s}", t) for s, t in target.items())],
                                    "line string, target double, block_words long")
    got = {r["line"]: r["quota"] for r in apportion(sources).collect()}
    want = {}
    for w in (10, 70):
        want |= quotas_one_by_one({f"{w} {s}": t for s, t in target.items()}, round(sum(target.values()) / w))
    assert got == want


def test_whole_documents_near_the_targets(docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = lambda df: {r[0]: r[1] for r in df.selectExpr("source", "regexp_count(text, '[a-z]+') n").groupBy("source").sum("n").collect()}
    got, want = words(mixed), targets(words(docs), (5, 2, 1), 1.5, 2.0)
    assert all(abs(got[s] - want[s]) <= 0.15 * want[s] + 100 for s in want)


@pytest.mark.parametrize("share", [0.4, 1.3])
def test_long_documents_do_not_all_round_alike(spark, share):
    # Every document spans hundreds of blocks, so about the same share of each is taken.
    docs = documents(spark, [(i, f"{i} " * 2000, "s") for i in range(600)])
    assert mixed_documents(docs, share=share).count() == pytest.approx(600 * share, rel=0.12)


def test_odd_rows(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["taken"] <= 2 * r["size"] and (r["size"] or not r["taken"]) for r in rows)
    assert mixed_documents(odd_docs).filter("doc_id in (0, 1, 2)").count() == 3
    assert mix_sources(no_docs).count() == 0 and mixed_documents(no_docs).count() == 0
