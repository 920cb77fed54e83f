"""Ingest and storage jobs: raw landed text and tables in, typed partitioned
tables out.

Jobs that write take an ``out`` folder; without one they write to a fresh
folder under the shared work folder (``spark.checkpoint.dir``).  Each
returns the written result read back, so the caller's plan starts from the
stored files rather than re-running the parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.functions.labels import format_labels, parse_labels
from tickmetrics.functions.timefns import to_timestamp_literal
from tickmetrics.operators import ingest as I
from tickmetrics.operators import probes as P
from tickmetrics.operators import relabel as R
from tickmetrics.operators import storage as ST
from tickmetrics.session import new_subdir, shared_dir
from tickmetrics.sources.tables import read_table

# Labels the metric server adds when exporting to another store.  The
# cluster name is deployment-specific; pass the real one as a parameter.
DEFAULT_EXTERNAL_LABELS = {"cluster": "ops", "env": "production"}
DEFAULT_RETENTION_NOW = "2026-04-01T10:00:00Z"


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or new_subdir(shared_dir(spark), name)


def _write_by_day(df: DataFrame, ts: str, path: str) -> None:
    """Write partitioned by UTC day; tasks sort by day instead of shuffling
    by it, so a busy day is still written by many tasks."""
    (
        df.withColumn("day", ST.utc_day(F.col(ts)))
        .sortWithinPartitions("day").write.mode("errorifexists").partitionBy("day").parquet(path)
    )


# --- scrapes -------------------------------------------------------------------------

def scrape_health(spark, root, timeouts=None) -> DataFrame:
    """The up value of each landed scrape attempt."""
    return I.scrape_up(read_table(spark, root, "scrapes"), timeouts).orderBy("instance", "ts")


def ingest_scrapes(spark, root, out=None, timeouts=None) -> DataFrame:
    """Landed scrape bodies to labelled samples plus an up sample per attempt.

    Writes ``samples`` (partitioned by UTC day) and ``quarantine`` (the
    attempt and line text of every unparseable line) under ``out``.
    """
    path = _out(spark, out, "ingest-scrapes")
    samples, quarantine = I.scrapes_to_samples(
        read_table(spark, root, "scrapes"), read_table(spark, root, "scrape_targets"), timeouts
    )
    _write_by_day(samples, "ts", path + "/samples")
    _write_by_day(quarantine, "ts", path + "/quarantine")
    return spark.read.parquet(path + "/samples").select(*ST.SAMPLE_COLUMNS)


def relabel_targets(spark, root, exporter=R.DEFAULT_EXPORTER) -> DataFrame:
    """Final instance, service, scrape address and labels of each target."""
    t = read_table(spark, root, "scrape_targets")
    static = parse_labels(F.col("labels"))
    start = F.map_concat(
        F.map_filter(static, lambda k, v: ~k.isin("__address__", "job")),
        F.create_map(F.lit("__address__"), F.col("address"), F.lit("job"), F.col("job")),
    )
    chains = R.job_rules(exporter)
    # Each job's chain runs as one projection per rule over that job's rows,
    # so no rule's expression is inlined into the next one's several times.
    base = t.select("job", "address", start.alias("m"))
    parts = [base.filter(~F.col("job").isin(list(chains)))]
    for job, rules in chains.items():
        part = base.filter(F.col("job") == job)
        for rule in rules:
            part = part.select("job", "address", R.apply_rule(F.col("m"), rule).alias("m"))
        parts.append(part)
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    # The instance defaults to the scrape address when no rule set it.
    m = F.col("m")
    inst = F.coalesce(m["instance"], m["__address__"])
    with_inst = F.map_concat(F.map_filter(m, lambda k, v: k != "instance"), F.create_map(F.lit("instance"), inst))
    return df.select(
        "job", "address", inst.alias("instance"), m["__address__"].alias("scrape_address"),
        F.when(m["service"] != "", m["service"]).alias("service"),
        format_labels(R.finalize(with_inst)).alias("labels"),
    ).orderBy("job", "address")


# --- logs ------------------------------------------------------------------------------

def container_entries(spark, root, host="localhost") -> tuple[DataFrame, DataFrame]:
    return I.container_entries(read_table(spark, root, "container_logs"), host)


def ingest_container_logs(spark, root, out=None, host="localhost") -> DataFrame:
    """Runtime JSON log lines to labelled entries; malformed lines quarantined."""
    path = _out(spark, out, "container-logs")
    entries, quarantine = container_entries(spark, root, host)
    _write_by_day(entries, "ts", path + "/entries")
    quarantine.write.mode("errorifexists").parquet(path + "/quarantine")
    cols = ["path", "container_id", "line_no", "ts", "stream", "line", "labels"]
    return spark.read.parquet(path + "/entries").select(*cols)


def recent_logs(spark, root, now=None, range_="6 hours", n: int = 1000, host="localhost") -> DataFrame:
    """Newest container log entries over the trailing range, newest first."""
    from tickmetrics.functions.timefns import to_micros

    entries, _ = container_entries(spark, root, host)
    entries = entries.filter(F.col("labels").contains('job="docker"'))
    # Without a given now, the newest entry's time is a scalar subquery.
    now_col = entries.agg(F.max("ts")).scalar() if now is None else to_timestamp_literal(now)
    e = entries
    lo = F.timestamp_micros(F.unix_micros(now_col) - F.lit(to_micros(range_)))
    e = e.filter((F.col("ts") >= lo) & (F.col("ts") <= now_col))
    return e.orderBy(F.col("ts").desc(), F.col("path").desc(), F.col("line_no").desc()).limit(n).select(
        "ts", "stream", "path", "line_no", "line"
    )


def access_requests(spark, root) -> tuple[DataFrame, DataFrame]:
    return I.access_requests(read_table(spark, root, "access_logs"))


REQUEST_COLUMNS = ["file", "line_no", "start", "entrypoint", "router", "service", "status", "duration_s",
                   "method", "path", "host"]


def ingest_access_logs(spark, root, out=None) -> DataFrame:
    """Proxy access-log lines to typed requests; other lines quarantined."""
    path = _out(spark, out, "access-logs")
    req, quarantine = access_requests(spark, root)
    _write_by_day(req.select(*REQUEST_COLUMNS), "start", path + "/requests")
    quarantine.write.mode("errorifexists").parquet(path + "/quarantine")
    return spark.read.parquet(path + "/requests").select(*REQUEST_COLUMNS)


def proxy_request_metrics(spark, root) -> DataFrame:
    """Cumulative request counters and duration buckets rebuilt from the access log."""
    req, _ = access_requests(spark, root)
    return I.request_counters(req).orderBy("t", "entrypoint", "code", "le")


def proxy_backend_metrics(spark, root) -> DataFrame:
    """The same counters per router and per backend service, to see which backend is busy, slow or failing."""
    req, _ = access_requests(spark, root)
    names = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("router", "service")]))
    req = req.select("start", "duration_ns", "duration_s", "status", names.alias("of")).select("*", "of.kind", "of.name")
    return I.request_counters(req, by=("kind", "name")).select("t", "kind", "name", "code", "le", "count").orderBy("t", "kind", "name", "code", "le")


def ingest_pinger_logs(spark, root) -> DataFrame:
    """Pinger log lines to one row per URL check with cycle and run."""
    return I.pinger_checks(read_table(spark, root, "pinger_logs")).orderBy("file", "line_no")


def probe_cycle_summary(spark, root) -> DataFrame:
    """Per pinger cycle tally of successful, failed and total checks."""
    checks = I.pinger_checks(read_table(spark, root, "pinger_logs"))
    return I.cycle_summary(checks).orderBy("file", "run", "cycle")


def probe_verdicts(spark, root, timeout_ms=P.PROBE_TIMEOUT_MS) -> DataFrame:
    """Each recorded probe judged under every applicable policy."""
    return P.probe_verdicts(read_table(spark, root, "probe_results"), timeout_ms)


# --- sample storage ---------------------------------------------------------------------

def store_samples(spark, root, out=None) -> DataFrame:
    """Merge the samples table into a day-partitioned store, one row per series and ts."""
    path = _out(spark, out, "sample-store")
    stored = ST.store_samples(read_table(spark, root, "samples"), path)
    return stored.select(*ST.SAMPLE_COLUMNS, "day")


def export_samples(spark, root, external=None, out=None) -> DataFrame:
    """Stored samples with external labels filling absent keys, written by day."""
    path = _out(spark, out, "sample-export")
    stored = store_samples(spark, root, path + "/store")
    exported = ST.export_samples(stored, external or DEFAULT_EXTERNAL_LABELS)
    _write_by_day(ST.dealt_out(exported, stored.count(), "metric", "labels", "ts"), "ts", path + "/export")
    return spark.read.parquet(path + "/export").select("metric", "labels", "ts", "value")


def apply_retention(spark, root, now=DEFAULT_RETENTION_NOW, keep="30 days", store=None) -> DataFrame:
    """Samples inside the retention horizon; expired days are dropped from the sample store.

    ``store`` is the folder of an existing store; without one the samples are stored first.
    """
    samples = read_table(spark, root, "samples")
    if store is None:
        store = _out(spark, None, "retention")
        ST.store_samples(samples, store)
    ST.expire_days(spark, store, now, keep)
    return ST.retained(samples, now, keep)
