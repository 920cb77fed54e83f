"""Near-duplicate texts by SuperMinHash signatures, banding and exact set comparison.

SuperMinHash gives each shingle one random permutation of the signature's
places and lets its value in the j-th place drawn lie in [j, j+1).  The values
of one element are thus correlated, which lowers the variance of the estimated
similarity, and an element need not go on once every place holds a value below
j: most texts are done after a few draws per shingle.

Steps: (1) one pass over the texts yields a row of band keys each; (2) texts
with equal word sequences fold into one representative; (3) each representative
is compared with the first one it shares a band with in each of several orders,
which joins dense groups in time proportional to their size; (4) representatives
that still share a band with another component are compared with that one's
where their signatures allow the wanted similarity; (5) connected components.
Every comparison that makes a link is of the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.llm.components import connected_components
from tickmetrics.llm.shingles import mix, shingle_sets
from tickmetrics.session import stored

BANDS, BAND_ROWS = 24, 5
PLACES = BANDS * BAND_ROWS
#: Two signatures of truly similar texts fall this far below the threshold with a chance of about 1e-4.
SLACK = 0.14
#: Orders of all texts whose first ones are compared with all that share a band with them.
ORDERS = 4
#: Band keys with at most this many representatives are compared many keys at a time.
FEW = 64
#: Representatives of a band key with more, and bytes of their shingles, in one block.
BLOCK_ROWS, BLOCK_BYTES = 256, 16 << 20
_STEP = 0x9E3779B97F4A7C15
_LOW32 = np.uint64(0xFFFFFFFF)


def _draw(elements: np.ndarray, j: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """The j-th value (as a fixed-point number in [j, j+1)) and the place to swap with place j."""
    x = mix(elements + np.uint64(_STEP * (j + 1) % 2**64))
    value = (x >> np.uint64(32)) | np.uint64(j << 32)
    return value, ((x & _LOW32) % np.uint64(places - j)).astype(np.int64) + j


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """SuperMinHash signatures, one row per set; an empty set keeps the largest value everywhere."""
    out = np.full((len(sets), places), np.iinfo(np.uint64).max, dtype=np.uint64)
    if not sum(map(len, sets)):
        return out
    flat = out.reshape(-1)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    value, place = _draw(elements, 0, places)
    np.minimum.at(flat, owner * places + place, value)
    unfinished = out.max(axis=1) >= np.uint64(1 << 32)
    rest = np.flatnonzero(unfinished[owner])
    for part in np.array_split(rest, len(rest) // 50_000 + 1):
        if not len(part):
            continue
        # Which place each element's permutation holds at each position; the first swap is replayed.
        e, o, first = elements[part], owner[part], place[part]
        held = np.tile(np.arange(places, dtype=np.uint16), (len(part), 1))
        rows = np.arange(len(part))
        held[rows, first] = 0
        held[:, 0] = first
        for j in range(1, places):
            v, k = _draw(e, j, places)
            drawn = held[rows, k]
            held[rows, k] = held[:, j]
            held[:, j] = drawn
            np.minimum.at(flat, o * places + drawn, v)
            # An element of a split text only lowers values, so stopping early stays exact.
            go_on = (out.max(axis=1) >= np.uint64((j + 1) << 32))[o]
            if not go_on.any():
                break
            if go_on.mean() < 0.7:
                e, o, held = e[go_on], o[go_on], held[go_on]
                rows = np.arange(len(e))
    return out


def _sketches(width: int):
    salt = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(_STEP)
    factors = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                texts = [(t or "").encode("utf-8", "replace") for t in part["text"]]
                sets = list(shingle_sets(texts, width))
                sig = signatures(sets)
                keys = mix((sig.reshape(-1, BANDS, BAND_ROWS) * factors).sum(axis=2) + salt).view(np.int64)
                codes = mix(sig).astype(np.uint8)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").array,
                    "n_shingles": [len(s) for s in sets],
                    "same": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "keys": [k if len(s) else None for k, s in zip(keys, sets)],
                    "code": [c.tobytes() if len(s) else None for c, s in zip(codes, sets)],
                })

    return sketch


def _sets(width: int):
    def collect(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"]]
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [s.tobytes() for s in shingle_sets(texts, width)]})

    return collect


def _similar(x: bytes, y: bytes, threshold_pct: int) -> bool:
    """Whether two sorted shingle sets have the wanted similarity."""
    x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
    small, large = (x, y) if len(x) <= len(y) else (y, x)
    if 100 * len(small) < threshold_pct * len(large):
        return False
    at = np.searchsorted(large, small)
    both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * both >= threshold_pct * (len(x) + len(y) - both)


def _confirm(threshold_pct: int):
    def confirm(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[_similar(x, y, threshold_pct) for x, y in zip(batch["sa"], batch["sb"])], ["a", "b"]]

    return confirm


def _codes(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)


def _close_pairs(least: float):
    """Pairs across components, within each of many band keys, whose codes agree in enough places."""
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        keys, ids, parts, codes = rows["key"].to_numpy(), rows["id"].to_numpy(), rows["component_id"].to_numpy(), _codes(rows)
        a, b = [ids[:0]], [ids[:0]]
        for apart in range(1, len(rows)):
            i = np.flatnonzero(keys[apart:] == keys[:-apart])
            if not len(i):
                break
            i = i[parts[i] != parts[i + apart]]
            i = i[(codes[i] == codes[i + apart]).mean(axis=1) >= least]
            a.append(np.maximum(ids[i], ids[i + apart]))
            b.append(np.minimum(ids[i], ids[i + apart]))
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return pairs


def _block_links(threshold_pct: int):
    """Links that join the components of two blocks of a band key: a tree of them, never all pairs."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids, parts, sets, codes = rows["id"].to_numpy(), rows["component_id"].to_numpy().copy(), rows["shingles"].to_list(), _codes(rows)
        mine, across = rows["mine"].to_numpy(), rows["left_block"].iloc[0] != rows["right_block"].iloc[0]
        bands = np.stack(rows["keys"].to_list())
        earlier = bands[:, : int((bands[0] == rows["key"].iloc[0]).argmax())]
        found = []
        for i in range(len(rows)):
            j = np.flatnonzero((parts[i + 1 :] != parts[i]) & ((mine[i + 1 :] != mine[i]) if across else True)) + i + 1
            # Pairs that already share an earlier band are compared there.
            j = j[~(earlier[j] == earlier[i]).any(axis=1)]
            agree = (codes[j] == codes[i]).mean(axis=1)
            near = agree >= threshold_pct / 100 - SLACK
            for k in j[near][np.argsort(-agree[near], kind="stable")]:
                if parts[k] != parts[i] and _similar(sets[i], sets[k], threshold_pct):
                    found.append((max(ids[i], ids[k]), min(ids[i], ids[k])))
                    parts[parts == parts[k]] = parts[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def near_duplicates(docs: DataFrame, width: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Group texts whose word-shingle sets have a Jaccard similarity of at least ``threshold_pct`` %.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per distinct ``doc_id``: ``n_shingles`` long (0 for null, empty and
    blank texts), ``component_id`` (the least ``doc_id`` reachable by links,
    itself included) and ``kept`` (it is the component's least).  Texts without
    words link with nothing.  Rows that share a ``doc_id`` count as one document
    with the text of most shingles.  Rows with a null ``doc_id`` are returned
    once each, unlinked and kept, with a null ``component_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(
        docs.mapInPandas(
            _sketches(width), "doc_id long, n_shingles long, same binary, keys array<long>, code binary"
        ),
        "text-sketches",
    )
    named = sketches.filter("doc_id is not null and same is not null")
    # Equal shingle sets fold into their least document.
    least = named.groupBy("same").agg(F.min("doc_id").alias("b"))
    copies = named.select("same", "doc_id").join(least, "same").filter("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    chosen = least.withColumnRenamed("b", "doc_id")
    single = named.join(chosen, ["same", "doc_id"]).dropDuplicates(["same", "doc_id"])
    banded = single.select(F.col("doc_id").alias("id"), "n_shingles", F.explode("keys").alias("key"))
    places = [F.struct((F.xxhash64("id", F.lit(i)) if i else F.col("id")).alias("place"), "id") for i in range(ORDERS)]
    firsts = [f"first{i}" for i in range(ORDERS)]
    shared = banded.groupBy("key").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), *[F.min(p).alias(f) for p, f in zip(places, firsts)]
    ).filter("low < high")
    banded = stored(banded.join(shared.drop("low", "high"), "key"), "shared-bands")

    text_of = docs.filter("doc_id is not null and text is not null")
    sets = stored(
        text_of.join(banded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInPandas(_sets(width), "id long, shingles binary")
        .groupBy("id").agg(F.max_by("shingles", F.length("shingles")).alias("shingles")),
        "shingle-sets",
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
        return pairs.join(left, "a").join(right, "b").mapInPandas(_confirm(threshold_pct), "a long, b long")

    tried = (
        banded.groupBy("id").agg(*[F.min(f).alias(f) for f in firsts])
        .select("id", F.explode(F.array(*[F.col(f)["id"] for f in firsts])).alias("first")).filter("id <> first")
        .select(F.greatest("id", "first").alias("a"), F.least("id", "first").alias("b")).distinct()
    )
    links = stored(confirmed(tried).unionByName(copies), "near-links")
    groups = connected_components(links)

    # What still shares a band with another component is compared with it.
    labelled = (
        banded.select("id", "key", "n_shingles").join(groups, "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
    )
    parts = labelled.groupBy("key", "component_id").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    keys = parts.groupBy("key").agg(
        F.max(F.struct("n", "component_id", "shingles")).alias("largest"), F.sum("n").alias("n"),
        F.sum("shingles").alias("shingles"), F.count("*").alias("parts"),
    ).filter("parts > 1")
    mixed = stored(
        labelled.drop("n_shingles").join(keys, "key").join(single.select(F.col("doc_id").alias("id"), "code", "keys"), "id"),
        "mixed-bands",
    )
    few = mixed.filter(F.col("n") <= FEW)
    at_once = F.pmod(F.xxhash64("key"), F.lit(few.count() // 8192 + 1))
    pairs = (
        few.select("key", "id", "component_id", "code").groupBy(at_once)
        .applyInPandas(_close_pairs(threshold_pct / 100 - SLACK), "a long, b long")
        .distinct().join(tried, ["a", "b"], "left_anti")
    )

    # A key's largest component isn't compared with itself: its rows meet only the others' blocks.
    def blocks(rows, shingles):
        return F.ceil(F.greatest(rows / BLOCK_ROWS, shingles * 8 / BLOCK_BYTES)).cast("int")

    largest = F.col("largest.component_id") == F.col("component_id")
    dealt = F.xxhash64("id")
    many = (
        mixed.filter(F.col("n") > FEW)
        .withColumn("others", blocks(F.col("n") - F.col("largest.n"), F.col("shingles") - F.col("largest.shingles")))
        .withColumn("own", blocks(F.col("largest.n"), F.col("largest.shingles")))
        .withColumn("mine", F.when(largest, F.col("others") + F.pmod(dealt, "own")).otherwise(F.pmod(dealt, "others")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(largest, 0).otherwise(F.col("own")))))
        .select("key", "id", "component_id", "code", "keys", "mine", F.least("mine", "with").alias("left_block"),
                F.greatest("mine", "with").alias("right_block"))
        .join(sets, "id").groupBy("key", "left_block", "right_block").applyInPandas(_block_links(threshold_pct), "a long, b long")
    )
    groups = connected_components(links.unionByName(stored(confirmed(pairs).unionByName(many), "more-links")))

    one = sketches.filter("doc_id is not null").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    found = one.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    nameless = sketches.filter("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return found.unionByName(nameless).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates: the row of the least ``doc_id`` of each group stays.

    Five-word shingles, similarity 0.8.  Rows with a null ``doc_id`` and texts
    without words all stay.
    """
    dropped = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
