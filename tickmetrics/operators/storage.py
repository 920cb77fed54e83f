"""Day-partitioned sample storage: idempotent merge, export and retention.

A store holds one row per series and timestamp.  Every merge writes the days
it touches anew, under its own batch name (``data/day=.../batch=...``), and
then lists them in ``batches``.  Readers take each day from its latest listed
batch, so a merge that stops halfway changes nothing and can be run again.  A
day past its retention is listed as expired, without copying any data.  No
function here deletes files: :func:`unused_partitions` names those that a
store no longer reads.  One writer at a time.
"""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.functions.labels import canonical_label_column, format_labels, parse_labels
from tickmetrics.functions.timefns import to_micros, to_timestamp_literal
from tickmetrics.operators.ingest import merge_missing

US_PER_DAY = 86_400_000_000
SAMPLE_COLUMNS = ["metric", "labels", "ts", "value", "stale"]
STORED = "metric string, labels string, ts timestamp, value double, stale boolean, day date, batch string"
BATCHES = "day date, batch string, state string"
#: About the most and, where there are cores left, the fewest rows that one task sorts.
MAX_TASK_ROWS, MIN_TASK_ROWS = 1 << 20, 1 << 14
#: Up to so many shares, Spark writes each row to its share at once; for more, it first sorts in memory all that a task has read.
UNSORTED_SHARES = 200


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)).cast("int"))


def shares(spark: SparkSession, count: int) -> int:
    """Among how many tasks to divide ``count`` rows so that each can sort its share.

    Left to itself, Spark sorts or combines what a task has read from a file, and
    sizes later tasks by compressed bytes.  Samples compress so well that either
    can be many gigabytes in memory.  Beyond :data:`UNSORTED_SHARES`, or one for
    each core, the shares grow and not their number.
    """
    cores = spark.sparkContext.defaultParallelism
    share = min(MAX_TASK_ROWS, max(MIN_TASK_ROWS, math.ceil(count / cores)))
    return max(1, min(math.ceil(count / share), max(UNSORTED_SHARES, cores)))


def dealt_out(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows``, about ``count`` of them, divided by ``keys`` among as many tasks as :func:`shares` says."""
    return rows.repartition(shares(rows.sparkSession, count), *keys)


def one_per_series_ts(samples: DataFrame) -> DataFrame:
    """One row per ``metric, labels, ts`` with its UTC ``day``: non-stale first, then
    the greatest value with NaN lowest.  Labels must already be canonical."""
    rank = F.struct(
        (~F.col("stale")).alias("live"), (~F.isnan("value")).alias("num"),
        F.col("value").alias("v"), F.col("stale").alias("s"),
    )
    dealt = dealt_out(samples.select(*SAMPLE_COLUMNS), samples.count(), "metric", "labels", "ts")
    # With the day in front, the rows come out in the order in which a store is written.
    return dealt.groupBy(utc_day(F.col("ts")).alias("day"), "metric", "labels", "ts").agg(F.max(rank).alias("best")).select(
        "metric", "labels", "ts", F.col("best.v").alias("value"), F.col("best.s").alias("stale"), "day",
    )


def canonical_samples(samples: DataFrame) -> DataFrame:
    """The columns of a sample, with canonical label text."""
    return canonical_label_column(samples.select(*SAMPLE_COLUMNS), "labels", "labels")


def normalise_samples(samples: DataFrame) -> DataFrame:
    """Canonical label text, one row per series and ts, with its UTC day."""
    return one_per_series_ts(canonical_samples(samples))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _batches(spark: SparkSession, table: str) -> DataFrame:
    path = os.path.join(table, "batches")
    return spark.read.schema(BATCHES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], BATCHES)


def _data(spark: SparkSession, table: str) -> DataFrame:
    path = os.path.join(table, "data")
    return spark.read.schema(STORED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STORED)


def _latest(batches: DataFrame) -> DataFrame:
    """Each day's latest batch; one small row per stored day."""
    return batches.groupBy("day").agg(F.max("batch").alias("batch"), F.max_by("state", "batch").alias("state"))


def _next_batch(spark: SparkSession, table: str) -> str:
    """A name that sorts after all listed ones and that no stopped merge has used."""
    last = _batches(spark, table).agg(F.max("batch")).first()[0]
    return f"b{int(last[1:11]) + 1 if last else 1:010d}-{uuid.uuid4().hex[:8]}"


def _list_batch(days: DataFrame, table: str, batch: str, state: str) -> None:
    """The step that makes a batch visible: one file, so all its days appear at once."""
    days.select("day", F.lit(batch).alias("batch"), F.lit(state).alias("state")).coalesce(1).write.mode("append").parquet(
        os.path.join(table, "batches")
    )


def read_store(spark: SparkSession, table: str) -> DataFrame:
    """The stored samples with their UTC ``day``."""
    current = _latest(_batches(spark, table)).filter(F.col("state") == "stored").select("day", "batch")
    return _data(spark, table).join(current, ["day", "batch"], "left_semi").select(*SAMPLE_COLUMNS, "day")


def store_samples(samples: DataFrame, table: str) -> DataFrame:
    """Merge ``samples`` into the store at ``table`` and return the stored rows.

    Late rows land in their own day's partition whenever they arrive.  Only
    the days present in the batch are read back and rewritten.
    """
    spark = samples.sparkSession
    new = canonical_samples(samples)
    if path_exists(spark, os.path.join(table, "batches")):
        days = new.select(utc_day(F.col("ts")).alias("day")).distinct()
        new = read_store(spark, table).join(days, "day", "left_semi").select(*SAMPLE_COLUMNS).unionByName(new)
    new = one_per_series_ts(new)
    batch = _next_batch(spark, table)
    # No shuffle by day (that would put a whole day in one task): each task
    # writes its own rows, sorted so it opens one file per day it holds.
    (
        new.withColumn("batch", F.lit(batch)).sortWithinPartitions("day", "metric", "labels", "ts")
        .write.mode("append").partitionBy("day", "batch").parquet(os.path.join(table, "data"))
    )
    _list_batch(_data(spark, table).filter(F.col("batch") == batch).select("day").distinct(), table, batch, "stored")
    return read_store(spark, table)


def expire_days(spark: SparkSession, table: str, now, keep="30 days") -> DataFrame:
    """Drop the days that lie wholly before ``now - keep`` from the store; returns what stays."""
    horizon = utc_day(F.timestamp_micros(F.unix_micros(to_timestamp_literal(now)) - F.lit(to_micros(keep))))
    old = _latest(_batches(spark, table)).filter((F.col("state") == "stored") & (F.col("day") < horizon))
    _list_batch(old, table, _next_batch(spark, table), "expired")
    return read_store(spark, table)


def expired_days(spark: SparkSession, table: str) -> DataFrame:
    """The ``day`` of all partitions that have ever expired."""
    return _batches(spark, table).filter(F.col("state") == "expired").select("day").distinct()


def unused_partitions(spark: SparkSession, table: str) -> DataFrame:
    """``day, batch`` of the partitions that were replaced, expired or left by a stopped merge.

    Their folders may be removed while no job reads or writes the store.
    """
    current = _latest(_batches(spark, table)).filter(F.col("state") == "stored")
    return _data(spark, table).select("day", "batch").distinct().join(current, ["day", "batch"], "left_anti")


def export_samples(stored: DataFrame, external: dict[str, str]) -> DataFrame:
    """Non-stale stored samples with external labels filling absent keys."""
    ext = F.create_map(*[x for k, v in sorted(external.items()) for x in (F.lit(k), F.lit(v))])
    live = stored.filter(~F.col("stale")).select("metric", "labels", "ts", "value")
    return canonical_label_column(live, "labels", "labels", lambda text: format_labels(merge_missing(parse_labels(text), ext)))


def retained(samples: DataFrame, now, keep="30 days") -> DataFrame:
    """Rows with ``now - keep <= ts <= now``, multiplicity kept.

    On a day-partitioned table the matching ``day`` bounds are added too, so
    expired partitions are pruned from the scan, not read and filtered.
    """
    now_col = to_timestamp_literal(now)
    lo = F.timestamp_micros(F.unix_micros(now_col) - F.lit(to_micros(keep)))
    out = samples.filter((F.col("ts") >= lo) & (F.col("ts") <= now_col))
    if "day" in samples.columns:
        out = out.filter((F.col("day") >= utc_day(lo)) & (F.col("day") <= utc_day(now_col)))
    return out
