"""Vector search and near-duplicate vectors against all inner products."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tickmetrics.llm import graph_search, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label string, id string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def table(spark):
    """Clustered vectors with exact copies, near copies and rows that can't be compared."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 24)) * rng.choice([0.1, 0.3, 0.9], (900, 1))
    vectors[100:140] = vectors[7]
    vectors[200:210] *= 1e3
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    zero = [0.0] * 24
    rows += [(1000 + 20 * i, v, None, "y") for i, v in enumerate(
        [None, [], zero, [None, *zero[1:]], [NAN, *zero[1:]], [INF, *zero[1:]], [1.0, 2.0]]
    )] + [(None, vectors[0].tolist(), "x", "y"), rows[3]]
    return spark.createDataFrame(rows, SCHEMA).cache(), vectors.astype(np.float64)


def test_search_finds_the_nearest(table):
    df, vectors = table
    found = {}
    for r in graph_search.nearest(df, df.filter("vec_id % 20 = 0"), k=20).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for query, rows in found.items():
        scores = vectors @ vectors[query]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 21)) and query not in {r[1] for r in rows}
        assert np.allclose([r[2] for r in rows], scores[[r[1] for r in rows]], rtol=1e-12)
        assert [r[1:] for r in rows] == sorted((r[1:] for r in rows), key=lambda r: (-r[1], r[0]))
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        hits += len({r[1] for r in rows} & set(order))
    assert hits / (20 * len(found)) >= 0.95


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_search_of_a_large_shard(spark, spread):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 32))[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 32))
    vectors *= np.exp(rng.normal(size=(6000, 1)) * spread) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = spark.createDataFrame([(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for r in graph_search.nearest(df, df.filter("vec_id % 40 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for query, near in found.items():
        order = np.argsort(-(vectors @ vectors[query]))[:21]
        hits += len(near & {i for i in order if i != query})
    assert len(found) == 150 and hits / (20 * 150) >= 0.95


def test_memory_of_a_search_holds_no_copy_of_all_finds():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1000, 64)).astype(np.float32)
    rows = pd.DataFrame({"vec_id": np.arange(1000), "embedding": list(vectors), "shard": 0})
    index, search = graph_search._build(64)(rows), graph_search._search(64, 20, 160)
    queries = pd.concat([rows] * 4, ignore_index=True).assign(vec_id=np.arange(4000))
    tracemalloc.start()
    found = search(index, queries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 4000 * 20
    assert peak < 4000 * 160 * 64 * 8


def test_search_of_small_and_empty_tables(spark, table):
    df, _ = table
    small = df.filter("vec_id < 4")
    assert graph_search.nearest(small, small).count() == 4 * 3
    assert graph_search.nearest(df.filter("vec_id < 0"), df.filter("vec_id < 0")).count() == 0


@pytest.mark.parametrize("block_rows", [2048, 32])
def test_links_match_all_pairs(monkeypatch, table, block_rows):
    # Small groups and blocks make several bands, and several blocks in each.
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_vectors, "GROUP_ROWS", block_rows)
    df, vectors = table
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(units))
    while True:
        lower = np.minimum(group, np.where(linked, group[None, :], len(group)).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors.near_duplicate_vectors(df).collect()}
    want = {i: (int(linked[i].sum()), int(group[i]), group[i] == i) for i in range(900)}
    assert got == want | {i: (0, i, True) for i in range(1000, 1140, 20)}
    assert near_vectors.near_duplicate_vectors(df.filter("vec_id < 0")).count() == 0


def test_codes_estimate_inner_products_without_bias():
    rng = np.random.default_rng(8)
    units = near_vectors.unit(rng.normal(size=(400, 64)))
    codes, factors = near_vectors.encode(units)
    signs = (np.unpackbits(codes, axis=1, count=64) * 2.0 - 1) / 8
    queries = near_vectors.unit(units + rng.normal(size=units.shape) * 0.05)
    estimate = ((queries @ near_vectors.rotation(64, 0)) * signs).sum(axis=1) / factors
    exact = (queries * units).sum(axis=1)
    assert abs((estimate - exact).mean()) < 0.01
    spread = np.sqrt((1 - exact**2) * (1 / factors**2 - 1) / 63)
    assert (np.abs(estimate - exact) <= near_vectors.BOUND * spread).all()


def test_coarse_vectors_lose_no_possible_link():
    rng = np.random.default_rng(9)
    units = near_vectors.unit(np.repeat(rng.normal(size=(40, 64)), 5, axis=0) + rng.normal(size=(200, 64)) * 0.2)
    codes, factors = near_vectors.encode(units)
    turned = units @ near_vectors.rotation(64, 0)
    small, steps = near_vectors.coarse(turned)
    assert (np.abs((small + 0.5) * steps[:, None] - turned) <= steps[:, None] * 0.5001).all()

    def pairs(rows, error):
        found = near_vectors.possible_links(rows.astype(np.float32), error, codes, factors, 0.95)
        return {(int(x), int(y)) for a, b in found for x, y in zip(a, b)}

    full = pairs(turned, np.zeros(200))
    linked = {(a, b) for a in range(200) for b in range(a + 1, 200) if units[a] @ units[b] >= 0.95}
    assert linked and linked <= full <= pairs((small + 0.5) * steps[:, None], steps * 8 * 0.5001)
