"""Alert-rule evaluation and container health states over series.

Both are gaps-and-islands problems on each series' ordered history, solved
with window functions and running counts, so no series' history is ever
gathered into an array or onto the driver.  Windows hold a stretch of a
series, so a long history is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.timefns import to_micros
from tickmetrics.operators.sequence import ordered_neighbours, time_chunk
from tickmetrics.operators.series import SERIES_CHUNK_US, Grid
from tickmetrics.session import stored

#: Evaluations of one series that an ordered window holds at most.
CHUNK_STEPS = 4096


def evaluate_alert(v: DataFrame, condition: Column, grid: Grid, hold="120s") -> DataFrame:
    """Pending, firing and resolved states of a held condition per series.

    ``v`` is an instant vector (``series, t, value``).  A series is pending
    from the first true evaluation of a run (``active_at``) and firing once
    ``t - active_at >= hold``.  A false or absent evaluation ends the run; a
    run that was firing emits one ``resolved`` row at that evaluation.
    Output: ``series, t, state, active_at``.
    """
    hold_us = to_micros(hold)
    step = grid.step_us
    # Stored, because the steps below read these few rows several times.
    true = stored(
        v.filter(condition).select(
            "series", "t", ((F.unix_micros("t") - F.lit(grid.start_us)) / F.lit(step)).cast("long").alias("k")
        ),
        "condition-true",
    )
    # Consecutive grid indices share k minus row number: one island per run.
    numbered = ordered_neighbours(true, ["series"], ["k"], F.floor(F.col("k") / F.lit(CHUNK_STEPS)), index="row")
    numbered = numbered.withColumn("island", F.col("k") - F.col("row"))
    ends = numbered.groupBy("series", "island").agg(F.min("k").alias("k0"), F.max("k").alias("k1"))
    runs = numbered.join(ends, ["series", "island"]).withColumn("active_at", grid.t_col(F.col("k0")))
    held = (F.col("k") - F.col("k0")) * F.lit(step) >= F.lit(hold_us)
    now = F.struct(
        F.col("t").alias("t"),
        F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"),
    )
    # The last row of a run that fired also emits the resolving evaluation;
    # doing it in the same pass avoids evaluating the runs twice.
    ends_firing = (F.col("k") == F.col("k1")) & held & (F.col("k1") + 1 <= F.lit(grid.last_k))
    after = F.struct(grid.t_col(F.col("k1") + 1).alias("t"), F.lit("resolved").alias("state"))
    rows = F.when(ends_firing, F.array(now, after)).otherwise(F.array(now))
    return runs.select("series", "active_at", F.explode(rows).alias("r")).select(
        "series", "r.t", "r.state", "active_at"
    )


def health_state(checks: DataFrame, retries: int = 3, start_period="0s") -> DataFrame:
    """Starting, healthy or unhealthy after every check of each series.

    ``checks`` has ``series, ts, ok``.  The failing streak is the number of
    counted failures since the latest success (failures within
    ``start_period`` of the series' first check are not counted); the state is
    unhealthy while the streak has reached ``retries``, healthy once any
    success has been seen, otherwise starting.
    """
    sp = to_micros(start_period)
    # Each series' first check: a grouped minimum (partial aggregation).
    first = checks.groupBy("series").agg(F.min(F.unix_micros("ts")).alias("_first"))
    counted = (~F.col("ok")) & (F.unix_micros("ts") - F.col("_first") >= F.lit(sp))
    c = checks.join(first, "series").select(
        "series", "ts", F.col("ok").cast("long").alias("_ok"), counted.cast("long").alias("_counted"),
    )
    # Running counts per series, windowed by series and hour (see
    # :mod:`tickmetrics.operators.sequence`): successes so far, counted
    # failures so far.
    c = ordered_neighbours(
        c, ["series"], ["ts"], time_chunk(F.col("ts"), SERIES_CHUNK_US), running_sums=["_ok", "_counted"],
    ).withColumnRenamed("cum__ok", "successes")
    # The streak is the failures counted since the latest success: the
    # running failure count minus its value at that success, found by a join
    # on (series, number of successes).
    at_success = c.filter(F.col("_ok") == 1).select(
        "series", "successes", F.col("cum__counted").alias("_base")
    )
    c = c.join(at_success, ["series", "successes"], "left").withColumn(
        "failing_streak", (F.col("cum__counted") - F.coalesce(F.col("_base"), F.lit(0))).cast("long")
    )
    state = (
        F.when(F.col("failing_streak") >= retries, F.lit("unhealthy"))
        .when(F.col("successes") > 0, F.lit("healthy"))
        .otherwise(F.lit("starting"))
    )
    return c.select("series", "ts", state.alias("state"), "failing_streak")
