"""Exact order statistics of groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.operators.sequence import ordered_neighbours


def values_at(values: DataFrame, key: str, value: str, places: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """For each ``key`` (never null) the sorted values at some places, which follow from the number of values.

    Places count from 0.  Null values are left out.  Equal values are counted first, and ranks are
    running counts in chunks of near values, so those of a frequent key are neither
    sorted nor held by one task.
    """
    counted = values.filter(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("v")).agg(F.count("*").alias("n"))
    near = F.signum("v") * F.floor(F.log1p(F.abs("v")) * 32)
    ranked = ordered_neighbours(counted, [key], ["v"], near, running_sums=["n"])
    sizes = counted.groupBy(key).agg(F.sum("n").alias("size"))
    return ranked.join(sizes, key).groupBy(key).agg(
        F.first("size").alias("size"), *[F.min(F.when(F.col("cum_n") > place(F.col("size")), F.col("v"))).alias(name) for name, place in places.items()]
    )


def exact_quantiles(values: DataFrame, key: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Quantiles of each ``key``, interpolated between neighbours, in one column for each of ``qs``."""
    def place(q: float) -> Callable[[Column], Column]:
        return lambda size: F.lit(q) * (size - 1)

    ends = {f"{end}_{name}": (lambda size, of=of, q=q: of(place(q)(size))) for name, q in qs.items() for end, of in (("low", F.floor), ("high", F.ceil))}
    found = values_at(values, key, value, ends)

    def between(name: str, q: float) -> Column:
        low, high, exact = F.col(f"low_{name}"), F.col(f"high_{name}"), place(q)(F.col("size"))
        return (low + (high - low) * (exact - F.floor(exact))).alias(name)

    return found.select(key, *[between(name, q) for name, q in qs.items()])
