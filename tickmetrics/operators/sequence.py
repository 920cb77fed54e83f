"""Ordered-neighbour and running-total windows that stay parallel on hot keys.

A window partitioned by a key alone puts all of that key's rows in one task:
a series scraped for a month, or the busiest trading symbol, would be sorted
by a single task.  Here the window is partitioned by the key *and* a chunk of
the ordering (for example the hour of the timestamp), so one key spreads
over as many tasks as it has chunks.  Only the rows at a chunk's edges need
information from other chunks: the last row of the previous non-empty chunk
(for ``lag``), the first row of the next one (for ``lead``), and the row
count and totals of all earlier chunks (for row numbers and running sums).
Those come from one summary row per key and chunk, windowed by key (a tiny
table: chunks, not rows) and joined back on ``key, chunk``.  The join reuses
the window's partitioning, so the large side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_chunk(ts: Column, width_us: int) -> Column:
    """Chunk number of a timestamp: whole ``width_us`` periods since the epoch."""
    us = F.unix_micros(ts)
    return F.floor(us / F.lit(width_us)).cast("long")


def ordered_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str | Column,
    prev: Sequence[str] = (),
    next_: Sequence[str] = (),
    running_sums: Sequence[str] = (),
    index: str | None = None,
) -> DataFrame:
    """Add neighbour and running columns over each key in ``order``.

    For every column ``c`` in ``prev`` adds ``prev_c`` (its value on the
    previous row of the key), for ``next_`` adds ``next_c``, for
    ``running_sums`` adds ``cum_c`` (sum of ``c`` from the key's first row
    to this one, NULLs ignored) and, when ``index`` is given, the 1-based row
    number under that name.  ``chunk`` must be non-decreasing in ``order``
    within a key (a time chunk of the leading timestamp); ``order`` should be
    a total order within a key, as for any ``lag``.  Passing the name of an
    existing chunk column keeps it, so later windows and groupings on the
    same key and chunk reuse this partitioning instead of shuffling again.
    """
    keys, order = list(keys), list(order)
    base = list(df.columns)
    if isinstance(chunk, str):
        cols, ck = df, chunk
    else:
        cols, ck = df.withColumn("_chunk", chunk), "_chunk"
    w = Window.partitionBy(*keys, ck).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = cols.select(
        *dict.fromkeys([*base, ck]),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in prev],
        *[F.lead(c).over(w).alias(f"_lead_{c}") for c in next_],
        *[F.sum(c).over(upto).alias(f"_run_{c}") for c in running_sums],
        F.row_number().over(w).alias("_rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
        *([F.first(F.struct(*next_)).over(upto).alias("_first")] if next_ else []),
    )
    # One row per key and chunk: its last row, which carries the chunk's
    # first values, row count and totals.
    sw = Window.partitionBy(*keys).orderBy(ck)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    summary = inner.filter("_is_last").select(
        *keys, ck,
        *([F.lag(F.struct(*prev)).over(sw).alias("_before")] if prev else []),
        *([F.lead(F.col("_first")).over(sw).alias("_after")] if next_ else []),
        F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_n_off"),
        *[F.sum(f"_run_{c}").over(before).alias(f"_off_{c}") for c in running_sums],
    )
    joined = inner.join(summary, [*keys, ck], "left")
    first_row = F.col("_rn") == 1
    out = [F.col(c) for c in base]
    out += [F.when(first_row, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in prev]
    out += [F.when(F.col("_is_last"), F.col("_after")[c]).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}")
            for c in next_]
    out += [
        F.when(F.col(f"_run_{c}").isNull() & F.col(f"_off_{c}").isNull(), F.lit(None))
        .otherwise(F.coalesce(F.col(f"_off_{c}"), F.lit(0)) + F.coalesce(F.col(f"_run_{c}"), F.lit(0)))
        .alias(f"cum_{c}")
        for c in running_sums
    ]
    if index:
        out.append((F.col("_n_off") + F.col("_rn")).alias(index))
    return joined.select(*out)


def latest_before(probes: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, chunk_us: int) -> DataFrame:
    """``probes`` with ``fact``, the key's latest row of ``facts`` at or before each probe.

    ``at`` is a column of whole microseconds in both tables, and ``fact`` a struct of
    the other columns of ``facts``, null where there is none yet.  ``last_fact_at`` tells until when
    the key has facts at all.  Both tables are cut by key and time; a chunk needs from
    the earlier ones only their last fact, so no range is joined and a busy key
    spreads over many tasks.
    """
    keys = list(keys)
    own = [c for c in probes.columns if c not in (*keys, at)]
    fact = F.struct(*[c for c in facts.columns if c not in (*keys, at)])
    rows = facts.select(*keys, at, fact.alias("_fact")).unionByName(
        probes.select(*keys, at, F.struct(F.lit(True).alias("_"), *own).alias("_probe")), allowMissingColumns=True
    ).withColumn("_chunk", F.floor(F.col(at) / F.lit(chunk_us)))
    # Of rows at the same time, facts come first.
    upto = Window.partitionBy(*keys, "_chunk").orderBy(at, F.col("_probe").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("_here", F.last("_fact", ignorenulls=True).over(upto)).filter("_probe is not null")
    fact_at = F.when(F.col("_fact").isNotNull(), F.col(at))
    chunks = rows.groupBy(*keys, "_chunk").agg(F.max_by("_fact", fact_at).alias("_last"), F.max(fact_at).alias("_last_at"))
    of_key = Window.partitionBy(*keys)
    before = of_key.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        *keys, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_carried"), F.max("_last_at").over(of_key).alias("last_fact_at"),
    )
    return within.join(carried, [*keys, "_chunk"]).select(
        *keys, at, *[F.col("_probe")[c].alias(c) for c in own], F.coalesce("_here", "_carried").alias("fact"), "last_fact_at"
    )


def count_before(
    marks: DataFrame, events: DataFrame, keys: Sequence[str], at: str, chunk_us: int, weight: Column | int = 1
) -> DataFrame:
    """``marks`` with ``count_before``: how many of the key's ``events`` lie before each mark, not at it.

    ``at`` is a column of whole microseconds in both, and a row of ``events`` stands for ``weight`` of them.  The difference of two marks is the number of events
    between them, whatever the length of the interval and however many others overlap it.
    """
    own = [c for c in marks.columns if c not in (*keys, at)]
    rows = events.groupBy(*keys, at).agg(F.sum(F.lit(weight)).alias("_n")).unionByName(
        marks.select(*keys, at, F.struct(F.lit(True).alias("_"), *own).alias("_mark")), allowMissingColumns=True
    ).withColumn("_later", F.col("_mark").isNull())
    counted = ordered_neighbours(rows, keys, [at, "_later"], F.floor(F.col(at) / F.lit(chunk_us)), running_sums=["_n"])
    return counted.filter("_mark is not null").select(
        *keys, at, *[F.col("_mark")[c].alias(c) for c in own], F.coalesce("cum__n", F.lit(0)).alias("count_before")
    )
