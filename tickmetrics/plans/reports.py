"""Reports on reliability, across metrics, logs and probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.functions.timefns import time_range, to_micros, to_timestamp_literal
from tickmetrics.operators import reliability as R
from tickmetrics.operators import series as S
from tickmetrics.operators import storage as ST
from tickmetrics.operators.summaries import downsample
from tickmetrics.plans import ingest, telemetry
from tickmetrics.session import new_subdir, shared_dir, stored
from tickmetrics.sources.tables import read_table


def target_availability(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Successful checks, outages and repair times of every monitored target from ``start`` until before ``end``."""
    samples = time_range(read_table(spark, root, "samples"), "ts", start, end).filter(~F.col("stale"))
    checks = S.select_series(samples, "up").select("series", "ts", F.coalesce(F.col("value") == 1, F.lit(False)).alias("ok"))
    return R.availability(checks).select(telemetry.lbl("instance").alias("instance"), telemetry.lbl("job").alias("job"), "*").drop("series").orderBy("instance", "job")


def disk_full_forecast(spark: SparkSession, root: str, now=None, range_="6 hours") -> DataFrame:
    """When each filesystem runs full, if its free bytes go on as in the last hours."""
    samples = read_table(spark, root, "samples")
    now = samples.agg(F.max("ts")).first()[0] if now is None else now
    if now is None:
        now = "1970-01-01T00:00:00Z"
    until = to_timestamp_literal(now)
    recent = samples.filter((F.col("ts") >= F.timestamp_micros(F.unix_micros(until) - F.lit(to_micros(range_)))) & (F.col("ts") <= until))
    free = S.select_series(recent, "node_filesystem_avail_bytes", [("fstype", "!=", "rootfs")]).filter(~F.col("stale") & ~F.isnan("value"))
    line = R.straight_line(free, until)
    left = F.when(F.col("at_now") <= 0, 0.0).when(F.col("per_hour") < 0, F.try_divide(F.col("at_now"), -F.col("per_hour")))
    return line.select(
        F.col("series").alias("labels"), telemetry.lbl("instance").alias("instance"), telemetry.lbl("mountpoint").alias("mountpoint"),
        "samples", F.col("at_now").alias("free_bytes"), F.col("per_hour").alias("bytes_per_hour"), left.alias("hours_to_full"),
    ).orderBy("labels")


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Every incident of an instance that was down, and what else failed meanwhile."""
    grid = S.default_grid(read_table(spark, root, "samples"))
    found = stored(R.incidents(telemetry.instance_down_alert(spark, root, grid)), "incidents")
    events = {
        "stderr_entries": ingest.container_entries(spark, root)[0].filter("stream = 'stderr'").select("ts"),
        "server_errors": ingest.access_requests(spark, root)[0].filter("status between 500 and 599").select(F.col("start").alias("ts")),
        "failed_probes": ingest.probe_verdicts(spark, root).filter("policy = 'pinger' and probe_success = 0").select("ts"),
    }
    last = grid.start_us + grid.last_k * grid.step_us
    return R.beside_incidents(found, events, last).orderBy("started", "instance", "job")


def log_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Message patterns of the container logs with counts, first and last sight."""
    return R.log_patterns(ingest.container_entries(spark, root)[0]).orderBy("container_id", "stream", "pattern")


def endpoint_report(spark: SparkSession, root: str) -> DataFrame:
    """Traffic, errors and latency of every HTTP endpoint behind the proxy."""
    return R.endpoint_report(ingest.access_requests(spark, root)[0]).orderBy("service", "method", "endpoint")


def downsample_samples(
    spark: SparkSession, root: str, width="5 minutes", now=ingest.DEFAULT_RETENTION_NOW, keep="30 days", store=None, summaries=None
) -> DataFrame:
    """Roll stored samples up into summaries per series and bucket, then expire old days of the store.

    ``store`` and ``summaries`` are the folders of an existing sample store and of its
    summaries; without a store, the samples are stored first.
    """
    if store is None:
        store = new_subdir(shared_dir(spark), "sample-store")
        ST.store_samples(read_table(spark, root, "samples"), store)
    found = downsample(spark, store, summaries or new_subdir(shared_dir(spark), "summaries"), width)
    ST.expire_days(spark, store, now, keep)
    return found


def metric_anomalies(spark: SparkSession, root: str, width="1 minute", threshold: float = 10) -> DataFrame:
    """Sudden changes in any stored metric, judged by how fast each series usually changes."""
    samples = ST.normalise_samples(read_table(spark, root, "samples")).filter(~F.col("stale") & ~F.isnan("value"))
    return R.sudden_changes(samples, width, threshold).orderBy("metric", "labels", "bucket")
