"""Approximate nearest neighbours by inner product with one navigable small-world graph per shard.

A shard's graph has layers: each holds about a sixteenth of the vectors of the
one below, and a search starts in the smallest.  Neighbours are flat arrays of
fixed width.  All steps work on many vectors at once: a layer grows by batches
whose members search what is there already, and queries walk it together.

Largest inner product becomes nearest neighbour by one more component that gives
all vectors of a shard the same length; queries have 0 there.  Where that component
outweighs the others, a search goes astray, so a shard holds vectors of like length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.llm.vectors import matrix, usable_vectors
from tickmetrics.session import stored

LINKS = 16
BUILD_WIDTH, SEARCH_WIDTH = 64, 160
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 1 << 14, 1 << 18
#: Vectors of a shard differ in length by this factor at most; those shorter than all ranges share the last one.
LENGTH_RATIO, LENGTH_RANGES = 1.5, 10
QUERY_ROWS = 1 << 14
#: Queries whose finds are scored in double precision together, which takes a copy of every vector found.
SCORED_ROWS = 256
#: Nodes whose neighbours are looked at together in one step of a walk.
STEP_NODES = 4


def _top(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores of each row, largest first."""
    if scores.shape[1] > n:
        part = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    else:
        part = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(scores, part, 1), axis=1, kind="stable"), 1)


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for all queries: nodes (-1: none) and inner products, best first.

    A query ends when the ``width`` best nodes it has met were all looked at.
    """
    n, out_nodes, out_scores = len(links), [], []
    # One byte per query and node: what has been met.
    at_once = min(1024, max(1, (1 << 25) // max(n, 1)))
    for i in range(0, len(queries), at_once):
        q, s = queries[i : i + at_once], start[i : i + at_once]
        rows = np.arange(len(q))[:, None]
        met = np.zeros((len(q), n), dtype=np.uint8)
        nodes = np.full((len(q), width), -1, dtype=np.int64)
        scores = np.full((len(q), width), -np.inf)
        looked = np.ones((len(q), width), dtype=bool)
        nodes[:, : s.shape[1]], looked[:, : s.shape[1]] = s, False
        scores[:, : s.shape[1]] = np.einsum("qsd,qd->qs", points[s], q)
        met[rows, s] = 1
        while not looked.all():
            ahead = _top(np.where(looked, -np.inf, scores), STEP_NODES)
            going = ~np.take_along_axis(looked, ahead, 1)
            np.put_along_axis(looked, ahead, True, 1)
            near = links[np.take_along_axis(nodes, ahead, 1)]
            near = np.where(going[:, :, None], near, -1).reshape(len(q), -1)
            new = (near >= 0) & (met[rows, near] == 0)
            # A node reached twice in this step counts where its stamp stayed.
            stamps = np.arange(1, near.shape[1] + 1, dtype=np.uint8)
            r, c = np.nonzero(new)
            met[r, near[r, c]] = stamps[c]
            new[r, c] = met[r, near[r, c]] == stamps[c]
            r, c = np.nonzero(new)
            found = np.full(near.shape, -np.inf)
            found[r, c] = np.einsum("nd,nd->n", points[near[r, c]], q[r])
            scores = np.concatenate([scores, found], axis=1)
            best = _top(scores, width)
            scores = np.take_along_axis(scores, best, 1)
            nodes = np.take_along_axis(np.concatenate([nodes, near], axis=1), best, 1)
            looked = np.take_along_axis(np.concatenate([looked, ~new], axis=1), best, 1)
        out_nodes.append(np.where(np.isfinite(scores), nodes, -1))
        out_scores.append(scores)
    return np.concatenate(out_nodes), np.concatenate(out_scores)


def spread_out(points: np.ndarray, near: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` links from candidates, best first (-1: none).

    A candidate that is nearer to one already chosen than to the node itself
    waits; waiting ones fill what is left.  So links lead out of dense groups too.
    """
    order = _top(np.where(near >= 0, scores, -np.inf), near.shape[1])
    near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
    vectors = points[near]
    between = vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, dtype=bool)
    for c in range(near.shape[1]):
        hidden = (chosen[:, :c] & (between[:, c, :c] > scores[:, c, None])).any(axis=1)
        chosen[:, c] = (near[:, c] >= 0) & ~hidden & (chosen.sum(axis=1) < most)
    rank = np.where(near < 0, 2, np.where(chosen, 0, 1))
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, first, 1)


def _joined(points: np.ndarray, links: np.ndarray, new: np.ndarray, near: np.ndarray) -> None:
    """Link the nodes ``new`` to ``near`` and back; full neighbour lists are chosen anew."""
    width = links.shape[1]
    links[new, : near.shape[1]] = near
    to, back = near.ravel(), np.repeat(new, near.shape[1])
    to, back = to[near.ravel() >= 0], back[near.ravel() >= 0]
    score = np.einsum("nd,nd->n", points[to], points[back])
    order = np.lexsort((-score, to))
    to, back = to[order], back[order]
    nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(first, counts)
    kept = place < width
    added = np.full((len(nodes), width), -1, dtype=np.int64)
    added[np.repeat(np.arange(len(nodes)), counts)[kept], place[kept]] = back[kept]
    added[(added[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
    both = np.concatenate([links[nodes], added], axis=1)
    for i in range(0, len(nodes), 512):
        some, own = both[i : i + 512], nodes[i : i + 512]
        links[own] = spread_out(points, some, np.einsum("nkd,nd->nk", points[some], points[own]), width)


@dataclass
class ShardGraph:
    """Vectors of a shard in build order, and its layers from the smallest to the one of all vectors."""

    points: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def sizes(n: int) -> list[int]:
        sizes = [n]
        while sizes[0] > 4 * LINKS:
            sizes.insert(0, sizes[0] // LINKS)
        return sizes

    @classmethod
    def build(cls, points: np.ndarray) -> ShardGraph:
        graph = cls(points, [])
        for n in cls.sizes(len(points)):
            width = LINKS * (2 if n == len(points) else 1)
            links = np.full((n, width), -1, dtype=np.int64)
            ready = 0
            while ready < n:
                new = np.arange(ready, min(n, max(2 * ready, ready + 2 * LINKS), ready + 1024))
                own = points[new] @ points[new].T
                own[np.arange(len(new)), np.arange(len(new))] = -np.inf
                best = _top(own, min(2 * LINKS, len(new)))
                scores = np.take_along_axis(own, best, 1)
                near = np.where(np.isfinite(scores), new[best], -1)
                if ready:
                    start = np.minimum(graph.entries(points[new]), ready - 1)
                    met, met_scores = walk(points, links[:ready], points[new], start, BUILD_WIDTH)
                    near, scores = np.concatenate([near, met], 1), np.concatenate([scores, met_scores], 1)
                    best = _top(scores, BUILD_WIDTH)
                    near, scores = np.take_along_axis(near, best, 1), np.take_along_axis(scores, best, 1)
                for i in range(0, len(new), 256):
                    _joined(points, links, new[i : i + 256], spread_out(points, near[i : i + 256], scores[i : i + 256], LINKS))
                ready = int(new[-1]) + 1
            graph.layers.append(links)
        return graph

    def entries(self, queries: np.ndarray) -> np.ndarray:
        """Where to begin in the layer below those that are there."""
        start = np.zeros((len(queries), 1), dtype=np.int64)
        for links in self.layers:
            start = np.maximum(walk(self.points, links, queries, start, 8)[0][:, :4], 0)[:, :1]
        return start

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        upper = ShardGraph(self.points, self.layers[:-1])
        return walk(self.points, self.layers[-1], queries, upper.entries(queries), width)[0]


def _build(length: int):
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        distinct, owner = np.unique(matrix(rows["embedding"], length), axis=0, return_inverse=True)
        shuffled = np.random.default_rng(len(distinct)).permutation(len(distinct))
        place = np.empty_like(shuffled)
        place[shuffled] = np.arange(len(shuffled))
        distinct, owner = distinct[shuffled], place[owner.ravel()]
        by_owner = np.argsort(owner, kind="stable")
        graph = ShardGraph.build(_same_length(distinct))
        return pd.DataFrame({
            "shard": rows["shard"].iloc[:1].to_numpy(),
            "ids": [rows["vec_id"].to_numpy()[by_owner].tobytes()],
            "copies": [np.bincount(owner).astype(np.int64).tobytes()],
            "vectors": [distinct.tobytes()],
            "links": [b"".join(layer.astype(np.int32).tobytes() for layer in graph.layers)],
        })

    return build


def _same_length(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)


def _search(length: int, k: int, width: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        if not len(index) or not len(queries):
            return empty
        row = index.iloc[0]
        ids, copies = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["copies"], dtype=np.int64)
        vectors = np.frombuffer(row["vectors"], dtype=np.float32).reshape(-1, length)
        flat, layers = np.frombuffer(row["links"], dtype=np.int32), []
        for n in ShardGraph.sizes(len(vectors)):
            span = n * LINKS * (2 if n == len(vectors) else 1)
            layers.append(flat[:span].reshape(n, -1).astype(np.int64))
            flat = flat[span:]
        wanted = matrix(queries["embedding"], length)
        asked = np.concatenate([wanted, np.zeros((len(wanted), 1), dtype=np.float32)], axis=1)
        found = ShardGraph(_same_length(vectors), layers).search(asked, max(width, k + 1))
        begins, ids_asked = np.cumsum(copies) - copies, queries["vec_id"].to_numpy()

        def scored(some: slice) -> pd.DataFrame:
            # One place more than asked for: the query itself may be among them.
            r, c = np.nonzero(found[some] >= 0)
            node = found[some][r, c]
            score = np.einsum("nd,nd->n", vectors[node].astype(np.float64), wanted[some][r].astype(np.float64))
            order = np.lexsort((-score, r))
            r, node, score = r[order], node[order], score[order]
            first = np.searchsorted(r, np.arange(len(wanted[some])))
            near = np.arange(len(r)) - first[r] <= k
            r, node, score = r[near], node[near], score[near]
            each = np.minimum(copies[node], k + 1)
            begin = np.repeat(begins[node], each)
            nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            out = pd.DataFrame({
                "query_id": np.repeat(ids_asked[some][r], each), "vec_id": ids[begin + nth], "score": np.repeat(score, each),
            })
            out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            return out.groupby("query_id", sort=False).head(k)

        return pd.concat([scored(slice(i, i + SCORED_ROWS)) for i in range(0, len(wanted), SCORED_ROWS)], ignore_index=True)

    return search


def deal_to_shards(vectors: DataFrame, count: int) -> tuple[DataFrame, int]:
    """``vectors`` with their ``shard``, and the number of shards.

    A search costs about the same in a shard of any size, and every query goes to
    every shard; so shards are as large as one task can build in good time.
    """
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sized = vectors.withColumn("size", size)
    longest = sized.agg(F.max("size")).first()[0] or 1.0
    part = F.least(F.floor(F.log(F.lit(longest) / F.col("size")) / math.log(LENGTH_RATIO)), F.lit(LENGTH_RANGES - 1))
    ranged = sized.withColumn("range", part)
    rows = min(MAX_SHARD_ROWS, max(MIN_SHARD_ROWS, round(count ** (2 / 3))))
    shard, shards = F.lit(0).cast("long"), 0
    for r in ranged.groupBy("range").count().orderBy("range").collect():
        parts = math.ceil(r["count"] / rows)
        shard = F.when(F.col("range") == r["range"], shards + F.pmod(F.xxhash64("vec_id"), F.lit(parts))).otherwise(shard)
        shards += parts
    return ranged.withColumn("shard", shard).select("vec_id", "embedding", "shard"), max(shards, 1)


def build_index(vectors: DataFrame, count: int, length: int) -> tuple[DataFrame, int]:
    """One row per shard with its graph, and the number of shards."""
    dealt, shards = deal_to_shards(vectors, count)
    schema = "shard long, ids binary, copies binary, vectors binary, links binary"
    return stored(dealt.groupBy("shard").applyInPandas(_build(length), schema), "graph-shards"), shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``; every vector is indexed.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller ``vec_id``.  Rows that
    can't be compared (see :func:`usable_vectors`) are neither found nor
    answered.  With fewer than ``k`` others, all are returned.
    """
    known, count, length = usable_vectors(vectors)
    asked = usable_vectors(queries)[0].filter(F.size("embedding") == length)
    index, shards = build_index(known, count, length)
    parts = max(1, math.ceil(queries.count() / QUERY_ROWS))
    everywhere = asked.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    )
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    found = index.groupBy("shard", "part").cogroup(everywhere.groupBy("shard", "part")).applyInPandas(
        _search(length, k, width), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
