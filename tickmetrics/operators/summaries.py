"""Summaries of metric samples per series and time bucket that outlive the samples.

A summary keeps a bucket's first and last value beside its growth, so the growth of
a counter across the edge of two buckets follows from the summaries alone, whether
or not their samples still exist.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmetrics.functions.timefns import floor_div, time_bucket, to_micros
from tickmetrics.operators.sequence import ordered_neighbours
from tickmetrics.operators.storage import US_PER_DAY, dealt_out, expired_days, read_store
from tickmetrics.operators.versioned import Change, Store

SERIES = ["metric", "labels"]


def growth(before: Column, after: Column) -> Column:
    """How much a counter grew: all of ``after`` if it was reset; 0 without an earlier value."""
    return F.when(before.isNull(), 0.0).when(after < before, after).otherwise(after - before)


def summarise(samples: DataFrame, width="5 minutes") -> DataFrame:
    """One row per series and bucket of ``samples(metric, labels, ts, value)``, one sample per ``ts``."""
    in_bucket = [*SERIES, "bucket"]
    w = Window.partitionBy(*in_bucket).orderBy("ts")
    dealt = dealt_out(samples.withColumn("bucket", time_bucket(width, "ts")), samples.count(), *in_bucket)
    grown = dealt.withColumn("growth", growth(F.lag("value").over(w), F.col("value")))
    return grown.groupBy(*in_bucket).agg(
        F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("value").alias("sum_value"),
        F.min_by("value", "ts").alias("first_value"), F.max_by("value", "ts").alias("last_value"), F.sum("growth").alias("growth"),
    )


def with_increase(summaries: DataFrame) -> DataFrame:
    """Summaries with ``increase``: the growth inside the bucket and since the series' previous one."""
    day = floor_div(F.unix_micros("bucket"), US_PER_DAY)
    found = ordered_neighbours(summaries, SERIES, ["bucket"], day, prev=["last_value"])
    return found.withColumn("increase", F.col("growth") + growth(F.col("prev_last_value"), F.col("first_value"))).select(
        *SERIES, "bucket", "samples", "min_value", "max_value", "sum_value", "last_value", "increase"
    )


def downsample(spark: SparkSession, samples_path: str, summaries_path: str, width="5 minutes") -> DataFrame:
    """Bring the summaries up to date with a sample store and return all of them.

    The days that the sample store still holds are summarised anew, which takes late
    samples in.  Days that have expired there keep the summaries they have.
    """
    if US_PER_DAY % to_micros(width):
        raise ValueError("a day must be a whole number of buckets")
    samples = read_store(spark, samples_path).filter(~F.col("stale") & ~F.isnan("value"))
    samples = samples.join(expired_days(spark, samples_path), "day", "left_anti")
    store = Store(spark, summaries_path)
    change = Change(store, f"summaries-{uuid.uuid4().hex}")
    days = [r["day"] for r in samples.select(F.unix_date("day").cast("long").alias("day")).distinct().collect()]
    change.write("summaries", summarise(samples, width), floor_div(F.unix_micros("bucket"), US_PER_DAY), days)
    change.commit()
    stored = store.read("summaries", store.snapshot().get("summaries", {}))
    return with_increase(stored if stored is not None else summarise(samples.limit(0), width))
