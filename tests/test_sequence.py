"""Chunked neighbour windows against the same windows over whole keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickmetrics.operators.sequence import ordered_neighbours
from tests.conftest import same_rows


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # Key "hot" holds most rows; chunk gaps come from sparse positions.
    for key, n in [("hot", 400), ("a", 7), ("b", 1), ("c", 30)]:
        positions = sorted(rng.sample(range(5000), n))
        for p in positions:
            v = None if rng.random() < 0.1 else rng.uniform(-5, 5)
            rows.append((key, p, v))
    return rows


@pytest.mark.parametrize("width", [1, 7, 100, 10_000])
def test_chunked_neighbours_equal_whole_key_windows(spark, width):
    df = spark.createDataFrame(_rows(width), "k string, pos long, v double")
    got = ordered_neighbours(
        df, ["k"], ["pos"], F.floor(F.col("pos") / width).cast("long"),
        prev=["pos", "v"], next_=["pos"], running_sums=["v"], index="idx",
    ).select("k", "pos", "v", "prev_pos", "prev_v", "next_pos", "cum_v", "idx")
    w = Window.partitionBy("k").orderBy("pos")
    want = df.select(
        "k", "pos", "v",
        F.lag("pos").over(w), F.lag("v").over(w), F.lead("pos").over(w),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.row_number().over(w),
    )
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], rel=1e-9, abs_=1e-9)
    assert ok, why
