"""How reliable the monitored systems are: availability, incidents, full disks, endpoints.

Outages and incidents are found from running counts, which a long series or a busy
log can compute in many tasks (see :mod:`tickmetrics.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.timefns import floor_div, time_bucket
from tickmetrics.operators.ranks import exact_quantiles, values_at
from tickmetrics.operators.sequence import count_before, ordered_neighbours, time_chunk
from tickmetrics.operators.series import SERIES_CHUNK_US
from tickmetrics.operators.storage import dealt_out
from tickmetrics.session import stored

CHUNK_US = 600_000_000


def availability(checks: DataFrame) -> DataFrame:
    """Share of successful checks and the outages of each series of ``checks(series, ts, ok)``.

    An outage is an unbroken run of failures.  All its checks have the same number of
    successes before them, which names it, however many chunks of time it spans.  It
    lasts until the next success, or until the last check if none follows.
    """
    c = checks.select("series", "ts", F.col("ok").cast("long").alias("up"))
    c = ordered_neighbours(c, ["series"], ["ts"], time_chunk(F.col("ts"), SERIES_CHUNK_US), next_=["ts"], running_sums=["up"])
    runs = c.groupBy("series", "cum_up").agg(
        F.count("*").alias("checks"), F.sum("up").alias("good"), F.min(F.when(F.col("up") == 0, F.col("ts"))).alias("from"),
        F.max(F.coalesce("next_ts", "ts")).alias("to"), F.max_by("next_ts", "ts").isNotNull().alias("repaired"),
    )
    # A success begins a run of its own count, in which the failures after it follow.
    length = (F.unix_micros("to") - F.unix_micros("from")) / 1e6
    return runs.withColumn("length", length).groupBy("series").agg(
        F.sum("checks").alias("checks"), (F.sum("checks") - F.sum("good")).alias("failed"),
        (100 * F.sum("good") / F.sum("checks")).alias("availability_pct"), F.count("from").alias("outages"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("downtime_s"), F.coalesce(F.max("length"), F.lit(0.0)).alias("longest_outage_s"),
        F.avg(F.when(F.col("repaired"), F.col("length"))).alias("mean_repair_s"),
    )


def straight_line(samples: DataFrame, now: Column) -> DataFrame:
    """Least-squares line through the values of each series: ``samples``, ``at_now`` and ``per_hour``.

    Times count from ``now``, and the moments are taken about the means, so byte
    counts of any size keep their digits.
    """
    hours = (F.unix_micros("ts") - F.unix_micros(now)) / 3.6e9
    return samples.withColumn("x", hours).groupBy("series").agg(
        F.count("*").alias("samples"), F.regr_intercept("value", "x").alias("at_now"), F.regr_slope("value", "x").alias("per_hour"),
    ).filter("samples >= 2")


def incidents(alerts: DataFrame) -> DataFrame:
    """``instance, job, started, fired_at, ended`` of every alert run that reached firing."""
    at = {s: F.when(F.col("state") == s, F.col("t")) for s in ("firing", "resolved")}
    return alerts.groupBy("instance", "job", F.col("active_at").alias("started")).agg(
        F.min(at["firing"]).alias("fired_at"), F.max(at["resolved"]).alias("ended")
    ).filter("fired_at is not null")


def beside_incidents(found: DataFrame, events: dict[str, DataFrame], end_us: int) -> DataFrame:
    """Incidents with the number of other ones that overlap each and of the ``events(ts)`` of every kind meanwhile.

    A window reaches from the start to the end, which it leaves out, or through the time ``end_us``
    if the incident still lasts.  Counts are differences of running counts at the
    windows' edges, so long and overlapping windows cost no more than short ones.
    """
    keys = ["instance", "job", "started"]
    spans = found.select(*keys, F.unix_micros("started").alias("from"), F.coalesce(F.unix_micros("ended"), F.lit(end_us + 1)).alias("to"))
    # Others that overlap: those that began before the end, less those that were over by the start, less itself.
    marks = [("starts", "to", 1), ("ends", "from", -1), *[(kind, edge, sign) for kind in events for edge, sign in (("to", 1), ("from", -1))]]
    edges = spans.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), (F.col(edge) + (1 if kind == "ends" else 0)).alias("at"), F.lit(sign).alias("sign")) for kind, edge, sign in marks
    ])).alias("e")).select(*keys, "e.*")
    times = spans.select(F.lit("starts").alias("kind"), F.col("from").alias("at")).unionByName(spans.select(F.lit("ends").alias("kind"), F.col("to").alias("at")))
    for kind, rows in events.items():
        times = times.unionByName(rows.select(F.lit(kind).alias("kind"), F.unix_micros("ts").alias("at")))
    counted = count_before(edges, times, ["kind"], "at", CHUNK_US)
    change = F.col("sign") * F.col("count_before")

    def of(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), change).otherwise(0)).cast("long")

    sums = counted.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg((of("starts", "ends") - 1).alias("other_incidents"), *[of(k).alias(k) for k in events])
    same = F.col("instance").eqNullSafe(F.col("of_instance")) & F.col("job").eqNullSafe(F.col("of_job")) & (F.col("started") == F.col("of_started"))
    return found.join(sums, same).select(*keys, "fired_at", "ended", "other_incidents", *events)


def log_patterns(entries: DataFrame) -> DataFrame:
    """Entries per container, stream and pattern: the first line with every run of digits as one ``#``."""
    pattern = F.regexp_replace(F.substring_index("line", "\n", 1), "[0-9]+", "#")
    return entries.groupBy("container_id", "stream", pattern.alias("pattern")).agg(
        F.count("*").alias("entries"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )


def endpoint_report(requests: DataFrame) -> DataFrame:
    """Requests, errors and latency quantiles per service, method and endpoint.

    An endpoint is the path without its query, with numbers between slashes as ``#``.
    """
    endpoint = F.regexp_replace(F.substring_index("path", "?", 1), "(?<![^/])[0-9]++(?![^/])", "#")
    keys = ["service", "method", "endpoint"]
    r = requests.withColumn("endpoint", endpoint).select(*keys, "status", (F.col("duration_s") * 1000).alias("ms"))
    r = r.withColumn("of", F.to_json(F.struct(*keys)))
    counts = r.groupBy("of", *keys).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )
    return counts.join(exact_quantiles(r, "of", "ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}), "of", "left").drop("of")


def sudden_changes(samples: DataFrame, width="1 minute", threshold: float = 10) -> DataFrame:
    """Buckets in which a series of ``samples(metric, labels, ts, value)`` changed far faster than it usually does.

    The speed is that since the last sample of the series' previous bucket.  What is usual
    is the median speed, and the median deviation from it tells how much it varies; of an even
    number of values the greater middle one counts.
    """
    keys = ["metric", "labels"]
    samples = stored(samples.select(*keys, "ts", "value").dropna(subset=keys), "samples")
    # Label texts take most of a row's memory but compress to almost nothing, so tasks sized by
    # compressed bytes would hold far too much.  A digest stands for them until the end.
    digest = F.unhex(F.md5(F.concat_ws("\n", *keys))).alias("series")
    rows = dealt_out(samples.select(digest, time_bucket(width, "ts").alias("bucket"), "ts", "value"), samples.count(), "series", "bucket")
    last = rows.groupBy("series", "bucket").agg(F.max(F.struct("ts", "value")).alias("last")).select("series", "bucket", "last.*")
    day = floor_div(F.unix_micros("bucket"), 86_400_000_000)
    speed = (F.col("value") - F.col("prev_value")) / ((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6)
    speeds = ordered_neighbours(last, ["series"], ["bucket"], day, prev=["ts", "value"]).filter("prev_ts is not null").select(
        "series", "bucket", speed.alias("speed")
    ).filter(~F.isnan("speed") & (F.abs("speed") < float("inf")))
    speeds = stored(speeds, "speeds")
    middle = {"middle": lambda size: F.floor(size / 2)}
    usual = values_at(speeds, "series", "speed", middle).select("series", F.col("middle").alias("usual_speed"))
    # Speeds repeat and so make small files, by which Spark would take them for a table to broadcast.
    apart = speeds.join(usual.hint("shuffle_hash"), "series").withColumn("deviation", F.abs(F.col("speed") - F.col("usual_speed")))
    spread = values_at(apart, "series", "deviation", middle).select("series", F.col("middle").alias("spread"))
    found = apart.join(spread.hint("shuffle_hash"), "series").filter(
        (F.col("deviation") > threshold * F.col("spread")) & (F.col("deviation") > F.abs("usual_speed") / 10)
    )
    return found.join(samples.select(*keys).distinct().select(*keys, digest), "series").select(
        *keys, "bucket", "speed", "usual_speed", F.try_divide("deviation", "spread").alias("score")
    )
