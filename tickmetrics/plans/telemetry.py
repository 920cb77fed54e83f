"""Metric dashboard, alert and health jobs over the stored ``samples`` table.

Every job is ``(spark, root, **parameters) -> DataFrame``.  Instant values and
rates are evaluated on a grid that defaults to the samples' time span at a
15 s step (see :func:`tickmetrics.operators.series.default_grid`).  Metric
names and label matchers are applied before any window or shuffle; the
metric equality reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmetrics.functions.labels import label_value, label_value_or_null
from tickmetrics.operators import series as S
from tickmetrics.sources.tables import read_table

TEMPLATE_OR_SYSTEM_DB = "template.*|postgres"


class Context:
    """The samples table of one root and its evaluation grid, built once per job."""

    def __init__(self, spark: SparkSession, root: str, grid: S.Grid | None = None, step="15s"):
        self.samples = read_table(spark, root, "samples")
        self.grid = grid or S.default_grid(self.samples, step)

    def select(self, metric, matchers=()) -> DataFrame:
        return S.select_series(self.samples, metric, matchers)

    def rows(self, metric, matchers=()) -> DataFrame:
        """Selected rows with copies still present: the evaluations drop
        them inside their own windows, which saves a shuffle."""
        return S.series_rows(self.samples, metric, matchers)

    def instant(self, metric, matchers=(), lookback="300s") -> DataFrame:
        return S.instant(self.rows(metric, matchers), self.grid, lookback)

    def rate(self, metric, matchers=(), range_="300s") -> DataFrame:
        return S.rate(self.rows(metric, matchers), self.grid, range_)

    def irate(self, metric, matchers=(), range_="300s") -> DataFrame:
        return S.irate(self.rows(metric, matchers), self.grid, range_)


def lbl(key: str) -> Column:
    """A label of the current series, NULL when absent or empty."""
    return label_value_or_null(F.col("series"), key)


def _job(job):
    return [("job", "=", job)] if job is not None else []


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _null(kind: str = "string") -> Column:
    return F.lit(None).cast(kind)


def _status_text(value: Column) -> Column:
    """0 shows DOWN, 1 shows UP, anything else its number as text."""
    return (
        F.when(value == 0, F.lit("DOWN"))
        .when(value == 1, F.lit("UP"))
        .otherwise(F.regexp_replace(value.cast("string"), r"\.0$", ""))
    )


# --- generic vector queries -------------------------------------------------

def instant_vector(spark, root, metric="up", lookback="300s", grid=None) -> DataFrame:
    """Each series' latest sample at every grid time within the look-back."""
    v = Context(spark, root, grid).instant(metric, lookback=lookback)
    return v.select("t", F.col("series").alias("labels"), "value").orderBy("t", "labels")


def counter_rate(spark, root, metric="events_total", range_="300s", grid=None) -> DataFrame:
    """Extrapolated per-second counter growth per series and grid time."""
    v = Context(spark, root, grid).rate(metric, range_=range_)
    return v.select("t", F.col("series").alias("labels"), "value").orderBy("t", "labels")


def counter_irate(spark, root, metric="node_cpu_seconds_total", range_="300s", grid=None) -> DataFrame:
    """Per-second growth between the last two samples per series and grid time."""
    v = Context(spark, root, grid).irate(metric, range_=range_)
    return v.select("t", F.col("series").alias("labels"), "value").orderBy("t", "labels")


def aggregate_series(spark, root, metric="up", by=None, grid=None) -> DataFrame:
    """sum, avg, max and count across series at each grid time."""
    v = Context(spark, root, grid).instant(metric)
    # One grouped pass computes all four, then each row fans out to four.
    ops = ("sum", "avg", "max", "count")
    wide = S.aggregate_many(v, ops, by)
    long = wide.select("t", "grp", F.explode(F.array(*[
        F.struct(F.lit(op).alias("op"), F.col(op).alias("value")) for op in ops
    ])).alias("o"))
    return long.select("t", "o.op", "grp", "o.value").orderBy("t", "op", "grp")


def bucket_quantiles(spark, root, histogram="traefik_entrypoint_request_duration_seconds",
                     qs=(0.5, 0.95, 0.99), by=("entrypoint",), matchers=(), grid=None) -> DataFrame:
    """Quantiles interpolated from summed bucket rates per grid time and group."""
    ctx = Context(spark, root, grid)
    return _bucket_quantiles(ctx, histogram, qs, list(by), matchers)


def _bucket_quantiles(ctx: Context, histogram, qs, by: list[str], matchers=()) -> DataFrame:
    r = ctx.rate(histogram + "_bucket", matchers)
    groups = [label_value(F.col("series"), k).alias(k) for k in by]
    summed = r.groupBy("t", *groups, label_value(F.col("series"), "le").alias("le")).agg(F.sum("value").alias("value"))
    out = S.bucket_quantiles(summed, qs, ["t", *by])
    for k in by:
        out = out.withColumn(k, F.when(F.col(k) != "", F.col(k)))
    return out.select("t", *by, "q", "value").orderBy("t", *by, "q")


def reduce_series(spark, root, metric="container_memory_usage_bytes", grid=None) -> DataFrame:
    """Per series: last non-NaN, mean, max and legend p95 over the range."""
    v = Context(spark, root, grid).instant(metric)
    return S.reduce_series(v).withColumnRenamed("series", "labels").orderBy("labels")


def rank_series(spark, root, metric="container_memory_usage_bytes", k: int = 5, grid=None) -> DataFrame:
    """Top k series by their peak over the range."""
    v = Context(spark, root, grid).instant(metric).filter(~F.isnan("value"))
    # One row per series after the reduction, so a global top-k is small.
    top = v.groupBy("series").agg(F.max("value").alias("max")).orderBy(F.col("max").desc(), F.col("series").asc()).limit(k)
    w = Window.orderBy(F.col("max").desc(), F.col("series").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("series").alias("labels"), "max")


def targets_up(spark, root, grid=None) -> DataFrame:
    """Sum of up over all series at each grid time."""
    v = Context(spark, root, grid).instant("up")
    return v.groupBy("t").agg(F.sum("value").alias("value")).orderBy("t")


def _latest_value(v: DataFrame) -> DataFrame:
    ok = v.filter(~F.isnan("value"))
    return ok.groupBy("series").agg(F.max_by("value", "t").alias("value"))


def target_status(spark, root, job="node", grid=None) -> DataFrame:
    """UP or DOWN per target of a job from its latest up value."""
    v = Context(spark, root, grid).instant("up", _job(job))
    return _latest_value(v).select(
        lbl("instance").alias("instance"), lbl("job").alias("job"), "value", _status_text(F.col("value")).alias("status")
    ).orderBy("instance", "job")


def probe_status(spark, root, instance_regex="https://.*", instance=None, grid=None) -> DataFrame:
    """UP or DOWN per probe chosen by an instance pattern or exact address."""
    m = [("instance", "=", instance)] if instance is not None else [("instance", "=~", instance_regex)]
    v = Context(spark, root, grid).instant("probe_success", m)
    return _latest_value(v).select(
        lbl("instance").alias("instance"), lbl("job").alias("job"), "value", _status_text(F.col("value")).alias("status")
    ).orderBy("instance", "job")


def probe_latency(spark, root, grid=None) -> DataFrame:
    """Probe duration in milliseconds per probed service over time."""
    v = Context(spark, root, grid).instant("probe_duration_seconds")
    return v.select("t", lbl("instance").alias("instance"), lbl("service").alias("service"),
                    (F.col("value") * 1000).alias("value_ms")).orderBy("t", "instance")


# --- hosts --------------------------------------------------------------------

def host_cpu(spark, root, job="node", grid=None) -> DataFrame:
    """100 - 100 * mean idle irate, overall and per CPU.

    Both groupings come from one grouping-sets aggregation over one irate
    evaluation.
    """
    r = Context(spark, root, grid).irate("node_cpu_seconds_total", [("mode", "=", "idle"), *_job(job)])
    r = r.withColumn("cpu", label_value(F.col("series"), "cpu"))
    out = r.groupingSets([["t"], ["t", "cpu"]], "t", "cpu").agg(
        (100 - 100 * F.avg("value")).alias("value"), F.grouping("cpu").alias("g")
    )
    return out.select("t", F.when(F.col("g") == 1, _null()).otherwise(F.col("cpu")).alias("cpu"), "value").orderBy(
        "t", F.col("cpu").asc_nulls_first()
    )


def host_cpu_by_instance(ctx: Context, job="node") -> DataFrame:
    r = ctx.irate("node_cpu_seconds_total", [("mode", "=", "idle"), *_job(job)])
    return r.groupBy("t", label_value(F.col("series"), "instance").alias("instance")).agg(
        (100 - 100 * F.avg("value")).alias("value")
    )


def stat_panel_levels(spark, root, job="node", steps=((70.0, "yellow"), (90.0, "red")), base="green", grid=None) -> DataFrame:
    """Colour level of each host's latest CPU use against the panel thresholds."""
    v = host_cpu_by_instance(Context(spark, root, grid), job).filter(~F.isnan("value"))
    latest = v.groupBy("instance").agg(F.max_by("value", "t").alias("value"))
    level = F.lit(base)
    for bound, name in sorted(steps):
        level = F.when(F.col("value") >= bound, F.lit(name)).otherwise(level)
    return latest.select("instance", "value", level.alias("level")).orderBy("instance")


def _ratio_pct(num: DataFrame, den: DataFrame) -> DataFrame:
    """``(1 - num / den) * 100`` on matched series."""
    return S.binary(num, "/", den).withColumn("value", (1 - F.col("value")) * 100)


def host_memory_pct(spark, root, job="node", grid=None) -> DataFrame:
    """Memory use percent: (1 - available / total) * 100."""
    ctx = Context(spark, root, grid)
    a = ctx.instant("node_memory_MemAvailable_bytes", _job(job))
    t = ctx.instant("node_memory_MemTotal_bytes", _job(job))
    return _ratio_pct(a, t).select("t", lbl("instance").alias("instance"), "value").orderBy("t", "instance")


def host_memory_bytes(spark, root, job="node", grid=None) -> DataFrame:
    """Total, used and cached memory bytes as three tagged series."""
    ctx = Context(spark, root, grid)
    total = ctx.instant("node_memory_MemTotal_bytes", _job(job))
    avail = ctx.instant("node_memory_MemAvailable_bytes", _job(job))
    cached = ctx.instant("node_memory_Cached_bytes", _job(job))
    used = S.binary(total, "-", avail)
    frames = [
        total.select("series", "t", "value").withColumn("name", F.lit("total")),
        used.withColumn("name", F.lit("used")),
        cached.select("series", "t", "value").withColumn("name", F.lit("cached")),
    ]
    return _union(frames).select("t", lbl("instance").alias("instance"), F.col("name").alias("series"), "value").orderBy(
        "t", "instance", "series"
    )


def host_disk(spark, root, job="node", grid=None) -> DataFrame:
    """Root filesystem use percent and free bytes per host."""
    ctx = Context(spark, root, grid)
    m = [("mountpoint", "=", "/"), ("fstype", "!=", "rootfs"), *_job(job)]
    avail = ctx.instant("node_filesystem_avail_bytes", m)
    size = ctx.instant("node_filesystem_size_bytes", m)
    pct = S.binary(avail, "/", size).select("series", "t", ((1 - F.col("value")) * 100).alias("used_pct"))
    out = pct.join(avail.select("series", "t", F.col("value").alias("free_bytes")), ["series", "t"])
    return out.select("t", lbl("instance").alias("instance"), lbl("fstype").alias("fstype"), "used_pct", "free_bytes").orderBy(
        "t", "instance", "fstype"
    )


def host_uptime(spark, root, job="node", grid=None) -> DataFrame:
    """Host clock minus boot time, in seconds."""
    ctx = Context(spark, root, grid)
    now = ctx.instant("node_time_seconds", _job(job))
    boot = ctx.instant("node_boot_time_seconds", _job(job))
    return S.binary(now, "-", boot).select("t", lbl("instance").alias("instance"), "value").orderBy("t", "instance")


def _two_rates(ctx: Context, pairs, matchers) -> DataFrame:
    frames = []
    for metric, direction, sign in pairs:
        r = ctx.rate(metric, matchers)
        frames.append(r.select("series", "t", (F.lit(sign) * F.col("value")).alias("value"), F.lit(direction).alias("direction")))
    return _union(frames)


def host_network(spark, root, job="node", exclude="lo|veth.*|docker.*|br-.*", grid=None) -> DataFrame:
    """Receive rate and negated transmit rate per host and device."""
    ctx = Context(spark, root, grid)
    m = [("device", "!~", exclude), *_job(job)]
    out = _two_rates(ctx, [("node_network_receive_bytes_total", "receive", 1.0),
                           ("node_network_transmit_bytes_total", "transmit", -1.0)], m)
    return out.select("t", lbl("instance").alias("instance"), lbl("device").alias("device"), "direction", "value").orderBy(
        "t", "instance", "device", "direction"
    )


def host_disk_io(spark, root, job="node", exclude="loop.*", grid=None) -> DataFrame:
    """Read rate and negated write rate per host and device."""
    ctx = Context(spark, root, grid)
    m = [("device", "!~", exclude), *_job(job)]
    out = _two_rates(ctx, [("node_disk_read_bytes_total", "read", 1.0),
                           ("node_disk_written_bytes_total", "written", -1.0)], m)
    return out.select("t", lbl("instance").alias("instance"), lbl("device").alias("device"), "direction", "value").orderBy(
        "t", "instance", "device", "direction"
    )


# --- containers ---------------------------------------------------------------

def _named_containers(job):
    return [("container", "!=", ""), ("image", "!=", ""), *_job(job)]


def container_count(spark, root, job="cadvisor", grid=None) -> DataFrame:
    """Number of running containers at each grid time."""
    v = Context(spark, root, grid).instant("container_last_seen", _named_containers(job))
    return v.groupBy("t").agg(F.count(F.lit(1)).alias("value")).orderBy("t")


def container_memory(spark, root, job="cadvisor", grid=None) -> DataFrame:
    """Memory per container with a running stack total, and the total row."""
    v = Context(spark, root, grid).instant("container_memory_usage_bytes", _named_containers(job))
    per = v.select("t", lbl("instance").alias("instance"), lbl("container").alias("container"), "value")
    w = Window.partitionBy("t").orderBy("instance", "container").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("stacked", F.sum("value").over(w))
    total = v.groupBy("t").agg(F.sum("value").alias("value")).select(
        "t", _null().alias("instance"), _null().alias("container"), "value", _null("double").alias("stacked")
    )
    return per.unionByName(total).orderBy("t", F.col("instance").asc_nulls_last(), "container")


def container_cpu(spark, root, job="cadvisor", grid=None) -> DataFrame:
    """CPU percent of one core per container, and the total."""
    r = Context(spark, root, grid).rate("container_cpu_usage_seconds_total", _named_containers(job))
    per = r.select("t", lbl("instance").alias("instance"), lbl("container").alias("container"), (F.col("value") * 100).alias("value"))
    total = r.groupBy("t").agg((F.sum("value") * 100).alias("value")).select(
        "t", _null().alias("instance"), _null().alias("container"), "value"
    )
    return per.unionByName(total).orderBy("t", F.col("instance").asc_nulls_last(), "container")


def container_network(spark, root, job="cadvisor", grid=None) -> DataFrame:
    """Receive and transmit rates per container, and the sum of both totals."""
    ctx = Context(spark, root, grid)
    both = _two_rates(ctx, [("container_network_receive_bytes_total", "receive", 1.0),
                            ("container_network_transmit_bytes_total", "transmit", 1.0)], _named_containers(job))
    per = both.select("t", lbl("instance").alias("instance"), lbl("container").alias("container"), "direction", "value")
    sums = both.groupBy("t").agg(
        F.sum(F.when(F.col("direction") == "receive", F.col("value"))).alias("rx"),
        F.sum(F.when(F.col("direction") == "transmit", F.col("value"))).alias("tx"),
    ).filter(F.col("rx").isNotNull() & F.col("tx").isNotNull())
    total = sums.select("t", _null().alias("instance"), _null().alias("container"), F.lit("total").alias("direction"),
                        (F.col("rx") + F.col("tx")).alias("value"))
    return per.unionByName(total).orderBy("t", F.col("instance").asc_nulls_last(), "container", "direction")


# --- reverse proxy --------------------------------------------------------------

def proxy_inventory(spark, root, job="proxy", grid=None) -> DataFrame:
    """Config reloads per proxy instance and the number of known backend servers."""
    ctx = Context(spark, root, grid)
    reloads = ctx.instant("traefik_config_reloads_total", _job(job)).select(
        "t", F.lit("config_reloads").alias("name"), lbl("instance").alias("instance"), "value"
    )
    servers = ctx.instant("traefik_service_server_up", _job(job)).groupBy("t").agg(
        F.count(F.lit(1)).cast("double").alias("value")
    ).select("t", F.lit("servers").alias("name"), _null().alias("instance"), "value")
    return reloads.unionByName(servers).orderBy("t", "name", "instance")


def request_rate(spark, root, job="proxy", grid=None) -> DataFrame:
    """Request rate: total, by entry point, by code and per service.

    The entry-point groupings share one rate evaluation and one
    grouping-sets aggregation.
    """
    ctx = Context(spark, root, grid)
    ep = ctx.rate("traefik_entrypoint_requests_total", _job(job)).select(
        "t", lbl("entrypoint").alias("entrypoint"), lbl("code").alias("code"), "value"
    )
    sets = ep.groupingSets([["t"], ["t", "entrypoint"], ["t", "code"]], "t", "entrypoint", "code").agg(
        F.sum("value").alias("value"), F.grouping("entrypoint").alias("ge"), F.grouping("code").alias("gc")
    )
    grouping = F.when((F.col("ge") == 1) & (F.col("gc") == 1), F.lit("total")).when(
        F.col("ge") == 0, F.lit("entrypoint")).otherwise(F.lit("code"))
    group_value = F.when(F.col("ge") == 0, F.col("entrypoint")).when(F.col("gc") == 0, F.col("code"))
    ep_rows = sets.select("t", grouping.alias("grouping"), group_value.alias("group_value"), "value")
    svc = ctx.rate("traefik_service_requests_total", _job(job))
    svc_rows = svc.groupBy("t", lbl("service").alias("group_value")).agg(F.sum("value").alias("value")).select(
        "t", F.lit("service").alias("grouping"), "group_value", "value"
    )
    return ep_rows.unionByName(svc_rows).orderBy("t", "grouping", "group_value")


def error_rate(spark, root, job="proxy", grid=None) -> DataFrame:
    """Summed rate of 5xx responses over all entry points."""
    r = Context(spark, root, grid).rate("traefik_entrypoint_requests_total", [("code", "=~", "5.."), *_job(job)])
    return r.groupBy("t").agg(F.sum("value").alias("value")).orderBy("t")


def request_latency(spark, root, job="proxy", grid=None) -> DataFrame:
    """Latency quantiles in ms: p95 overall; p50, p95, p99 per entry point.

    Bucket rates are evaluated once and summed by ``le`` overall and per
    entry point in one grouping-sets aggregation.
    """
    ctx = Context(spark, root, grid)
    r = ctx.rate("traefik_entrypoint_request_duration_seconds_bucket", _job(job)).select(
        "t", label_value(F.col("series"), "entrypoint").alias("entrypoint"),
        label_value(F.col("series"), "le").alias("le"), "value",
    )
    summed = r.groupingSets([["t", "le"], ["t", "entrypoint", "le"]], "t", "entrypoint", "le").agg(
        F.sum("value").alias("value"), F.grouping("entrypoint").alias("overall")
    ).withColumn("entrypoint", F.when(F.col("overall") == 1, F.lit("*")).otherwise(F.col("entrypoint")))
    out = S.bucket_quantiles(summed, (0.5, 0.95, 0.99), ["t", "entrypoint"])
    out = out.filter((F.col("entrypoint") != "*") | (F.col("q") == 0.95))
    ep = F.when(F.col("entrypoint").isin("*", ""), _null()).otherwise(F.col("entrypoint"))
    return out.select("t", ep.alias("entrypoint"), "q", (F.col("value") * 1000).alias("value_ms")).orderBy(
        "t", F.col("entrypoint").asc_nulls_first(), "q"
    )


# --- market-data collector -------------------------------------------------------

def ingest_throughput(spark, root, grid=None) -> DataFrame:
    """Collector events per second over one minute, overall and per channel."""
    r = Context(spark, root, grid).rate("events_total", range_="60s")
    total = r.groupBy("t").agg(F.sum("value").alias("value")).select("t", _null().alias("channel"), "value")
    per = r.groupBy("t", lbl("channel").alias("channel")).agg(F.sum("value").alias("value"))
    return total.unionByName(per).orderBy("t", F.col("channel").asc_nulls_first())


def ingest_freshness(spark, root, grid=None) -> DataFrame:
    """Event-loop lag per instance and the worst staleness across channels."""
    ctx = Context(spark, root, grid)
    lag = ctx.instant("event_loop_lag_ms").select(
        "t", F.lit("event_loop_lag").alias("name"), lbl("instance").alias("instance"), "value"
    )
    worst = S.aggregate(ctx.instant("staleness_ms_gauge"), "max").select(
        "t", F.lit("max_staleness").alias("name"), _null().alias("instance"), "value"
    )
    return lag.unionByName(worst).orderBy("t", "name", "instance")


def ingest_errors(spark, root, grid=None) -> DataFrame:
    """Reconnect rates per series, summed gap and checksum-failure rates."""
    ctx = Context(spark, root, grid)
    rec = ctx.rate("reconnects_total").select(
        "t", F.lit("reconnects").alias("name"), lbl("instance").alias("instance"), lbl("channel").alias("channel"), "value"
    )
    frames = [rec]
    for metric, name in (("gaps_total", "gaps"), ("cs_fail_total", "checksum_failures")):
        frames.append(
            ctx.rate(metric).groupBy("t").agg(F.sum("value").alias("value")).select(
                "t", F.lit(name).alias("name"), _null().alias("instance"), _null().alias("channel"), "value"
            )
        )
    return _union(frames).orderBy("t", "name", "instance", "channel")


# --- market database ------------------------------------------------------------

def db_connections(spark, root, job="market-db", grid=None) -> DataFrame:
    """Connections: total, active, and each series named by its state."""
    v = Context(spark, root, grid).instant("pg_stat_activity_count", _job(job))
    total = v.groupBy("t").agg(F.sum("value").alias("value")).select(
        "t", F.lit("total").alias("name"), _null().alias("datname"), _null().alias("state"), "value"
    )
    active = v.filter(label_value(F.col("series"), "state") == "active").groupBy("t").agg(F.sum("value").alias("value")).select(
        "t", F.lit("active").alias("name"), _null().alias("datname"), _null().alias("state"), "value"
    )
    per = v.select("t", F.lit("state").alias("name"), lbl("datname").alias("datname"), lbl("state").alias("state"), "value")
    return _union([total, active, per]).orderBy("t", "name", "datname", "state")


def db_size(spark, root, job="market-db", datname="market", grid=None) -> DataFrame:
    """One database's size over time, the total, and each database's share."""
    ctx = Context(spark, root, grid)
    v = ctx.instant("pg_database_size_bytes", _job(job))
    one = v.filter(label_value(F.col("series"), "datname") == datname).select(
        F.lit("one").alias("kind"), "t", lbl("instance").alias("instance"), lbl("datname").alias("datname"), "value",
        _null("double").alias("share"),
    )
    total = v.groupBy("t").agg(F.sum("value").alias("value")).select(
        F.lit("total").alias("kind"), "t", _null().alias("instance"), _null().alias("datname"), "value",
        _null("double").alias("share"),
    )
    user_dbs = v.filter(~label_value(F.col("series"), "datname").rlike("^(?:template.*)$")).filter(~F.isnan("value"))
    latest = user_dbs.groupBy("series").agg(F.max("t").alias("t"), F.max_by("value", "t").alias("value"))
    # The total of the latest sizes is a scalar subquery, not a
    # single-partition window.
    all_latest = latest.agg(F.sum("value")).scalar()
    share = latest.select(
        F.lit("share").alias("kind"), "t", lbl("instance").alias("instance"), lbl("datname").alias("datname"), "value",
        S.ieee_divide(100 * F.col("value"), all_latest).alias("share"),
    )
    return _union([one, total, share]).orderBy("kind", "t", "instance", "datname")


def db_uptime(spark, root, job="market-db", grid=None) -> DataFrame:
    """Evaluation time minus the server start time, in seconds."""
    v = Context(spark, root, grid).instant("pg_postmaster_start_time_seconds", _job(job))
    return v.select("t", lbl("instance").alias("instance"),
                    (F.unix_micros("t") / 1e6 - F.col("value")).alias("value")).orderBy("t", "instance")


def _db_matchers(job, datname):
    m = _job(job)
    if datname is not None:
        return m + [("datname", "=", datname)]
    return m + [("datname", "!~", TEMPLATE_OR_SYSTEM_DB)]


def _db_ops(ctx: Context, ops, job, datname) -> DataFrame:
    frames = []
    for metric, op in ops:
        r = ctx.rate(metric, _db_matchers(job, datname))
        frames.append(r.select("t", lbl("instance").alias("instance"), lbl("datname").alias("datname"),
                               F.lit(op).alias("op"), "value"))
    return _union(frames).orderBy("t", "instance", "datname", "op")


def db_writes(spark, root, job="market-db", datname=None, grid=None) -> DataFrame:
    """Rows inserted, updated and deleted per second."""
    ops = [("pg_stat_database_tup_inserted", "inserted"), ("pg_stat_database_tup_updated", "updated"),
           ("pg_stat_database_tup_deleted", "deleted")]
    return _db_ops(Context(spark, root, grid), ops, job, datname)


def db_reads(spark, root, job="market-db", datname=None, grid=None) -> DataFrame:
    """Rows fetched and returned per second."""
    ops = [("pg_stat_database_tup_fetched", "fetched"), ("pg_stat_database_tup_returned", "returned")]
    return _db_ops(Context(spark, root, grid), ops, job, datname)


def db_cache_hit(spark, root, job="market-db", datname=None, grid=None) -> DataFrame:
    """Buffer cache hit ratio: hits over hits plus reads."""
    ctx = Context(spark, root, grid)
    hit = ctx.instant("pg_stat_database_blks_hit", _db_matchers(job, datname))
    read = ctx.instant("pg_stat_database_blks_read", _db_matchers(job, datname))
    both = S.binary(hit, "+", read)
    out = S.binary(hit, "/", both)
    return out.select("t", lbl("instance").alias("instance"), lbl("datname").alias("datname"), "value").orderBy(
        "t", "instance", "datname"
    )


# --- alerting and health ---------------------------------------------------------

INSTANCE_DOWN = {
    "alertname": "InstanceDown",
    "hold": "120s",
    "severity": "warning",
    "summary": "Instance down",
}


def instance_down_description(instance: Column, job: Column) -> Column:
    return F.concat(F.coalesce(instance, F.lit("")), F.lit(" of job "), F.coalesce(job, F.lit("")),
                    F.lit(" has been down for more than 2 minutes."))


def instance_down_alert(spark, root, grid=None) -> DataFrame:
    """The instance-down rule (up == 0 held for two minutes) per series."""
    from tickmetrics.operators.alerts import evaluate_alert

    ctx = Context(spark, root, grid)
    v = ctx.instant("up")
    st = evaluate_alert(v, F.col("value") == 0, ctx.grid, INSTANCE_DOWN["hold"])
    inst, job = lbl("instance"), lbl("job")
    return st.select(
        "t", inst.alias("instance"), job.alias("job"), "state", "active_at",
        F.lit(INSTANCE_DOWN["severity"]).alias("severity"), F.lit(INSTANCE_DOWN["summary"]).alias("summary"),
        instance_down_description(inst, job).alias("description"),
    ).orderBy("t", "instance", "job")


def container_health_state(spark, root, retries: int = 3, start_period="0s") -> DataFrame:
    """Health state of each target after every up check."""
    from tickmetrics.operators.alerts import health_state

    s = S.select_series(read_table(spark, root, "samples"), "up").filter(~F.col("stale"))
    checks = s.select("series", "ts", (F.col("value") == 1).alias("ok"))
    out = health_state(checks, retries, start_period)
    return out.select(lbl("instance").alias("instance"), lbl("job").alias("job"), "ts", "state", "failing_streak").orderBy(
        "instance", "job", "ts"
    )
