"""Near-duplicate embeddings by randomly rotated binary codes with correction factors.

A unit vector o is rotated at random and each component reduced to its sign; the
code is the unit vector x of these signs, stored with the factor <x, o>.  For any
other unit vector q, <x, q> / <x, o> is an unbiased estimate of <o, q>, and its
error has a known spread.  Only pairs whose confidence bound reaches the wanted
cosine are computed exactly, from the original components.

Which codes are compared follows from further signs: pairs meet that agree in all
signs of one of several bands.  The signs per band grow with the table, so bands
hold about the same number of rows, and the bands with the signs, so the chance
to miss a pair at the threshold stays at ``MISSED``.

The bands carry codes and rotated vectors of one byte per component.  The original
vectors follow only to where these leave a link possible, which few rows reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.llm.components import connected_components
from tickmetrics.llm.vectors import matrix, usable_vectors
from tickmetrics.session import stored

GROUP_ROWS, BLOCK_ROWS = 1024, 2048
MISSED = 1e-4
#: Standard deviations of the estimate's error that the confidence bound covers.
BOUND = 5.0
#: What names a block: its band, the signs in it, and the two parts of the group that it compares.
BLOCK = ["band", "key", "left_block", "right_block"]


def rotation(length: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of vectors of this length."""
    return np.linalg.qr(np.random.default_rng([length, number]).normal(size=(length, length)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision, safe for very large and small ones."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide**2).sum(axis=1, keepdims=True))


def bands(count: int, cosine: float) -> tuple[int, int]:
    """Signs per band and number of bands for a table of ``count`` vectors."""
    signs = max(0, math.ceil(math.log2(max(count, 1) / GROUP_ROWS)))
    agree = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, 1 if agree == 1 else math.ceil(math.log(MISSED) / math.log(1 - agree))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and their correction factors."""
    turned = units @ rotation(units.shape[1], 0)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


def coarse(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotated vectors in one byte per component, and the width of each vector's steps."""
    steps = np.abs(turned).max(axis=1) / 127
    return np.floor(turned / steps[:, None]).clip(-127, 126).astype(np.int8), steps


def possible_links(
    turned: np.ndarray, error: np.ndarray, codes: np.ndarray, factors: np.ndarray, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs a < b of rows whose confidence bound reaches ``cosine``.

    ``error`` bounds how far the inner product of a row of ``turned`` with any code is off.
    """
    length = turned.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=length) * 2.0 - 1).astype(np.float32) / np.float32(math.sqrt(length))
    spread = np.sqrt((1 - cosine**2) * np.maximum(1 / factors**2 - 1, 0) / max(length - 1, 1))
    least = (cosine - BOUND * spread - 1e-5) * factors
    for i in range(0, len(turned), 64):
        a, b = np.nonzero(turned[i : i + 64] @ signs[i:].T + error[i : i + 64, None] >= least[i:])
        yield a[a < b] + i, b[a < b] + i


def _coded(length: int, signs: int, number: int):
    planes = np.concatenate([rotation(length, 1 + i) for i in range(signs * number // length + 1)], axis=1)[:, : signs * number]
    values = 1 << np.arange(signs, dtype=np.int64)

    def code(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = matrix(batch["embedding"], length)
            units = unit(vectors)
            codes, factors = encode(units)
            small, steps = coarse(units @ rotation(length, 0))
            keys = ((units @ planes > 0).reshape(len(units), number, signs) * values).sum(axis=2)
            yield pd.DataFrame({
                "id": batch["id"], "copies": batch["copies"], "vector": [v.tobytes() for v in vectors],
                "code": [c.tobytes() for c in codes], "factor": factors,
                "coarse": [c.tobytes() for c in small], "step": steps, "keys": list(keys),
            })

    return code


def _within_reach(length: int, cosine: float):
    """Rows of one block that may have a link in it, as far as codes and coarse vectors tell."""
    def within_reach(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        across, mine = rows["left_block"].iloc[0] != rows["right_block"].iloc[0], rows["mine"].to_numpy()
        steps = rows["step"].to_numpy()
        turned = (np.frombuffer(b"".join(rows["coarse"]), dtype=np.int8).reshape(-1, length) + 0.5) * steps[:, None]
        codes = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)
        # Each component is at most half a step off; the factor allows for rounding.
        error, near = steps * math.sqrt(length) * 0.5001, np.zeros(len(rows), dtype=bool)
        for a, b in possible_links(turned.astype(np.float32), error, codes, rows["factor"].to_numpy(), cosine):
            far = mine[a] != mine[b] if across else slice(None)
            near[a[far]] = near[b[far]] = True
        return rows.loc[near, [*BLOCK, "id", "mine"]]

    return within_reach


def _links(length: int, cosine: float):
    """Number of links of each row of one block, and edges that join what is linked."""
    def join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = roots[a] != roots[b]
        for x, y in np.unique(np.stack([roots[a[apart]], roots[b[apart]]], axis=1), axis=0):
            x, y = roots[x], roots[y]
            if x != y:
                roots[roots == max(x, y)] = min(x, y)
        return roots

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, copies, band = rows["id"].to_numpy(), rows["copies"].to_numpy(), int(rows["band"].iloc[0])
        across = rows["left_block"].iloc[0] != rows["right_block"].iloc[0]
        mine, factors = rows["mine"].to_numpy(), rows["factor"].to_numpy()
        units = unit(np.frombuffer(b"".join(rows["vector"]), dtype=np.float32).reshape(-1, length))
        codes = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)
        turned = (units @ rotation(length, 0)).astype(np.float32)
        earlier = np.stack(rows["keys"].to_list())[:, :band]
        degree, roots = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for a, b in possible_links(turned, np.zeros(len(rows)), codes, factors, cosine):
            far = mine[a] != mine[b] if across else slice(None)
            a, b = a[far], b[far]
            exact = np.einsum("nd,nd->n", units[a], units[b]) >= cosine
            a, b = a[exact], b[exact]
            # A pair that already met in an earlier band was counted there.
            new = ~(earlier[a] == earlier[b]).any(axis=1)
            a, b = a[new], b[new]
            np.add.at(degree, a, copies[b])
            np.add.at(degree, b, copies[a])
            roots = join(roots, a, b)
        return pd.DataFrame({"id": ids, "links": degree, "other": ids[roots]})[degree > 0]

    return links


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link rows of ``vectors(vec_id, embedding)`` whose cosine is at least ``cosine``.

    Returns one row per distinct ``vec_id``: ``n_links`` (other vectors linked
    directly), ``component_id`` (least ``vec_id`` reachable, itself included)
    and ``kept`` (it is that least one).  Rows that can't be compared (see
    :func:`usable_vectors`) have no links; null ids are left out.

    Equal vectors are compared once and counted as often as they occur.  Large
    groups are compared in blocks: a block returns counts and a tree of links,
    never all its pairs.
    """
    known, count, length = usable_vectors(vectors)
    signs, number = bands(count, cosine)
    distinct = known.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    coded = stored(
        distinct.mapInPandas(
            _coded(length, signs, number),
            "id long, copies long, vector binary, code binary, factor double, coarse binary, step double, keys array<long>",
        ),
        "vector-codes",
    )
    banded = F.posexplode("keys").alias("band", "key")
    # Stored, so that the optimizer knows its size before it shuffles all rows for the join.
    large = stored(
        coded.select(banded).groupBy("band", "key").count().filter(F.col("count") > BLOCK_ROWS).select(
            "band", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
        ),
        "large-groups",
    )
    blocks = (
        coded.select("id", "code", "factor", "coarse", "step", banded).join(large, ["band", "key"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left_block", F.least("mine", "with")).withColumn("right_block", F.greatest("mine", "with"))
        .drop("with", "blocks")
        # By the whole name of a block, so that those of one large group spread over tasks.
        .repartition(*BLOCK)
    )
    reached = stored(
        blocks.groupBy(*BLOCK).applyInPandas(
            _within_reach(length, cosine), "band int, key long, left_block int, right_block int, id long, mine int"
        ),
        "vectors-within-reach",
    )
    found = stored(
        reached.join(coded.drop("coarse", "step"), "id").repartition(*BLOCK).groupBy(*BLOCK)
        .applyInPandas(_links(length, cosine), "id long, links long, other long"),
        "vector-links",
    )
    same = known.join(distinct.filter("copies > 1"), "embedding").select("vec_id", "id", "copies")
    copies = stored(same, "vector-copies")
    edges = found.select(F.col("id").alias("a"), F.col("other").alias("b")).unionByName(
        copies.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))
    )
    groups = connected_components(edges).withColumnRenamed("id", "vec_id")
    degree = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        vectors.filter("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
        .join(copies, "vec_id", "left").withColumn("id", F.coalesce("id", "vec_id"))
        .join(degree, "id", "left").join(groups, "vec_id", "left")
        .select(
            "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
