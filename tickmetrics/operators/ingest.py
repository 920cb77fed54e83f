"""Parsers that turn landed raw text into typed rows, all as Spark expressions.

Scrape bodies, container JSON log lines, proxy access-log lines and pinger
log lines are parsed with ``split``/``explode``, ``regexp_extract`` and
``from_json`` with explicit schemas; lines that do not parse are kept apart
(with a reason) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmetrics.functions.labels import escape, format_labels, parse_labels
from tickmetrics.operators.sequence import ordered_neighbours
from tickmetrics.functions.timefns import ceil_div
from tickmetrics.session import stored

# Scrape timeouts in seconds: the slow database exporter job and the default.
SCRAPE_TIMEOUTS = {"market-db": 55.0}
DEFAULT_SCRAPE_TIMEOUT = 10.0

_NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
_PAIR = r'[A-Za-z_][A-Za-z0-9_]*\s*=\s*"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_LABEL_BLOCK = r"\{\s*(?:" + _PAIR + r"\s*(?:,\s*" + _PAIR + r"\s*)*,?)?\s*\}"
SAMPLE_LINE = r"^(" + _NAME + r")(" + _LABEL_BLOCK + r")?[ \t]+(\S+)(?:[ \t]+(-?[0-9]+))?[ \t]*$"


#: Milliseconds from the epoch to the end of the year 9999.
MAX_MILLIS = 253_402_300_799_999


def timeout_for(job: Column, timeouts: dict | None = None, default: float = DEFAULT_SCRAPE_TIMEOUT) -> Column:
    out = F.lit(default)
    for name, seconds in (timeouts or SCRAPE_TIMEOUTS).items():
        out = F.when(job == name, F.lit(seconds)).otherwise(out)
    return out


def scrape_up(scrapes: DataFrame, timeouts: dict | None = None) -> DataFrame:
    """``job, instance, ts, value``: 1.0 for an attempt that succeeded in time."""
    ok = F.col("ok") & (F.col("duration_s") <= timeout_for(F.col("job"), timeouts))
    return scrapes.select("job", "instance", "ts", F.when(ok, 1.0).otherwise(0.0).alias("value"))


def parse_float(text: Column) -> Column:
    """Exposition-format float: decimal text, ``NaN``, ``+Inf``/``-Inf``; else NULL."""
    t = F.trim(text)
    return (
        F.when(t.isin("+Inf", "Inf", "+inf", "inf"), F.lit(float("inf")))
        .when(t.isin("-Inf", "-inf"), F.lit(float("-inf")))
        .when(t.isin("NaN", "nan"), F.lit(float("nan")))
        .when(t.rlike(r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$"), t.cast("double"))
    )


def scrape_lines(scrapes: DataFrame, timeouts: dict | None = None) -> DataFrame:
    """One row per non-comment, non-blank body line of each successful attempt.

    Output: ``job, instance, ts, line_no, line, metric, line_labels`` (map),
    ``value``, ``sample_ts`` and ``parsed`` (false for lines to quarantine).
    """
    ok = F.col("ok") & (F.col("duration_s") <= timeout_for(F.col("job"), timeouts))
    good = scrapes.filter(ok & F.col("body").isNotNull() & (F.col("body") != ""))
    lines = good.select("job", "instance", "ts", F.posexplode(F.split("body", "\n")).alias("line_no", "line"))
    lines = lines.filter((F.trim("line") != "") & ~F.trim("line").startswith("#"))
    m = F.regexp_extract("line", SAMPLE_LINE, 1)
    block = F.regexp_extract("line", SAMPLE_LINE, 2)
    raw_value = F.regexp_extract("line", SAMPLE_LINE, 3)
    raw_ms = F.regexp_extract("line", SAMPLE_LINE, 4)
    value = parse_float(raw_value)
    ms = raw_ms.try_cast("long")
    sample_ts = F.when(raw_ms == "", F.col("ts")).when(F.abs(ms) <= MAX_MILLIS, F.timestamp_millis(ms))
    return lines.select(
        "job", "instance", "ts", "line_no", "line",
        m.alias("metric"),
        parse_labels(block).alias("line_labels"),
        value.alias("value"),
        sample_ts.alias("sample_ts"),
        ((m != "") & value.isNotNull() & sample_ts.isNotNull()).alias("parsed"),
    )


def target_labels(targets: DataFrame) -> DataFrame:
    """``job, instance, static`` (map) from the configured targets; one listed twice counts once."""
    once = targets.groupBy("job", "address").agg(F.min("labels").alias("labels"))
    return once.select("job", F.col("address").alias("instance"), parse_labels(F.col("labels")).alias("static"))


def merge_missing(primary: Column, fallback: Column) -> Column:
    """``primary`` plus the entries of ``fallback`` whose keys it lacks."""
    extra = F.map_filter(fallback, lambda k, v: ~F.array_contains(F.map_keys(primary), k))
    return F.map_concat(primary, extra)


def scrapes_to_samples(scrapes: DataFrame, targets: DataFrame, timeouts: dict | None = None):
    """Landed attempts to ``(samples, quarantine)``.

    Samples carry the line's labels, then ``job`` and ``instance`` of the
    attempt, then the target's static labels, each only for keys not already
    set.  The targets table is a config-sized lookup; the planner broadcasts
    it when its size estimate is under the broadcast threshold.
    """
    tl = target_labels(targets)
    lines = scrape_lines(scrapes, timeouts)
    attempt = F.create_map(F.lit("job"), F.col("job"), F.lit("instance"), F.col("instance"))
    good = lines.filter("parsed").join(tl, ["job", "instance"], "left")
    static = F.coalesce(F.col("static"), F.create_map().cast("map<string,string>"))
    labels = merge_missing(merge_missing(F.col("line_labels"), attempt), static)
    samples = good.select(
        "metric", format_labels(labels).alias("labels"), F.col("sample_ts").alias("ts"), "value",
        F.lit(False).alias("stale"),
    )
    up = scrape_up(scrapes, timeouts).join(tl, ["job", "instance"], "left").select(
        F.lit("up").alias("metric"),
        format_labels(merge_missing(F.create_map(F.lit("job"), F.col("job"), F.lit("instance"), F.col("instance")), static)).alias("labels"),
        "ts", "value", F.lit(False).alias("stale"),
    )
    quarantine = lines.filter(~F.col("parsed")).select(
        "job", "instance", "ts", "line_no", "line", F.lit("unparseable sample line").alias("reason")
    )
    return samples.unionByName(up), quarantine


# --- container runtime JSON logs -------------------------------------------------

DOCKER_LINE = T.StructType([
    T.StructField("log", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("time", T.StringType()),
])


RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:[Zz]|[+-][0-9]{2}:[0-9]{2})\z"


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text (nanoseconds allowed) to a UTC timestamp truncated to microseconds; NULL if it is none.

    Date, time and offset must all be there: a bare year or time of day is none.
    """
    trimmed = F.regexp_replace(F.upper(text), r"(\.[0-9]{6})[0-9]+", "$1")
    return F.when(text.rlike(RFC3339), F.try_to_timestamp(trimmed))


def container_log_lines(raw: DataFrame) -> DataFrame:
    """Decode each runtime log line; ``valid`` marks lines with log, stream and time."""
    j = F.from_json(F.col("raw"), DOCKER_LINE)
    df = raw.select("path", "line_no", "raw", j.alias("j"))
    ts = parse_rfc3339(F.col("j.time"))
    valid = F.col("j.log").isNotNull() & F.col("j.stream").isNotNull() & ts.isNotNull()
    return df.select(
        "path", "line_no", "raw", F.col("j.log").alias("log"), F.col("j.stream").alias("stream"),
        ts.alias("ts"), valid.alias("valid"),
    )


# Lines per block in the per-file ordered windows.
LINE_BLOCK = 100_000


def _line_block() -> Column:
    return F.floor(F.col("line_no") / F.lit(LINE_BLOCK)).cast("long")


def log_labels(path: Column, host: str) -> Column:
    return F.concat(F.lit('{filename="'), escape(path), F.lit('",host="'), escape(F.lit(host)), F.lit('",job="docker"}'))


def join_split_entries(lines: DataFrame, host: str = "localhost") -> DataFrame:
    """Rejoin pieces of entries split over several lines (only the last piece
    ends in a newline) into one entry per first piece.

    The entry id is the number of newline-terminated pieces before a line in
    its file: a running count over each file in line order, windowed by file
    and block of lines so a large file is spread over tasks.  Pieces are then
    concatenated per entry in line order; an entry is a few pieces of one
    message, so its collected list is small.
    """
    v = lines.withColumn("_end", F.col("log").endswith("\n").cast("long"))
    v = ordered_neighbours(v, ["path"], ["line_no"], _line_block(), running_sums=["_end"])
    v = v.withColumn("entry", F.col("cum__end") - F.col("_end")).drop("_end", "cum__end")
    grouped = v.groupBy("path", "entry").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("stream", "line_no").alias("stream"),
        F.min_by("ts", "line_no").alias("ts"),
        F.array_sort(F.collect_list(F.struct("line_no", "log"))).alias("pieces"),
    )
    text = F.array_join(F.transform("pieces", lambda p: p["log"]), "")
    line = F.when(text.endswith("\n"), F.expr("substring(text_, 1, length(text_) - 1)")).otherwise(F.col("text_"))
    return grouped.withColumn("text_", text).select(
        "path",
        F.regexp_extract("path", r"([^/]+)/[^/]*$", 1).alias("container_id"),
        "line_no", "ts", "stream", line.alias("line"),
        log_labels(F.col("path"), host).alias("labels"),
    )


def container_entries(raw: DataFrame, host: str = "localhost"):
    """Raw runtime log lines to ``(entries, quarantine)``."""
    lines = container_log_lines(raw)
    entries = join_split_entries(lines.filter("valid"), host)
    quarantine = lines.filter(~F.col("valid")).select(
        "path", "line_no", "raw", F.lit("malformed runtime log line").alias("reason")
    )
    return entries, quarantine


# --- proxy access logs -------------------------------------------------------------

ACCESS_LINE = T.StructType([
    T.StructField("StartUTC", T.StringType()),
    T.StructField("entryPointName", T.StringType()),
    T.StructField("RouterName", T.StringType()),
    T.StructField("ServiceName", T.StringType()),
    T.StructField("DownstreamStatus", T.IntegerType()),
    T.StructField("Duration", T.LongType()),
    T.StructField("RequestMethod", T.StringType()),
    T.StructField("RequestPath", T.StringType()),
    T.StructField("RequestHost", T.StringType()),
])

def access_requests(raw: DataFrame):
    """Access-log lines to ``(requests, quarantine)``.

    The status and duration are declared integers in the JSON schema, so a
    quoted ``"200"`` or a fractional duration does not parse and the line is
    quarantined.
    """
    j = F.from_json(F.col("line"), ACCESS_LINE)
    df = raw.select("file", "line_no", "line", j.alias("j"))
    start = parse_rfc3339(F.col("j.StartUTC"))
    is_object = F.trim("line").startswith("{")
    valid = is_object & start.isNotNull() & F.col("j.DownstreamStatus").isNotNull() & F.col("j.Duration").isNotNull()
    df = df.withColumn("valid", F.coalesce(valid, F.lit(False)))
    requests = df.filter("valid").select(
        "file", "line_no", start.alias("start"),
        F.col("j.entryPointName").alias("entrypoint"), F.col("j.RouterName").alias("router"),
        F.col("j.ServiceName").alias("service"), F.col("j.DownstreamStatus").alias("status"),
        (F.col("j.Duration") / F.lit(1e9)).alias("duration_s"),
        F.col("j.Duration").alias("duration_ns"),
        F.col("j.RequestMethod").alias("method"), F.col("j.RequestPath").alias("path"),
        F.col("j.RequestHost").alias("host"),
    )
    quarantine = df.filter(~F.col("valid")).select("file", "line_no", "line", F.lit("not a request line").alias("reason"))
    return requests, quarantine


DURATION_BOUNDS = ["0.1", "0.3", "1.2", "5.0", "+Inf"]


def request_counters(requests: DataFrame, bounds=DURATION_BOUNDS, step_s: int = 15, by=("entrypoint",)) -> DataFrame:
    """Cumulative request counts per ``by`` columns, code and ``le`` on a 15 s grid.

    Requests without a value in ``by`` are a group of their own.

    Each request is counted at the first grid time at or after it completes
    (integer nanoseconds, exact).  The log is read once, into one row per group
    and grid time with requests; each such row then stands for the grid times up
    to the group's next one, the last for those up to the end of the log.
    """
    step_ns = step_s * 1_000_000_000
    done_ns = F.unix_micros("start") * F.lit(1000) + F.col("duration_ns")
    within = [F.lit(True) if b == "+Inf" else F.col("duration_s") <= F.lit(float(b)) for b in bounds]
    steps = stored(
        requests.groupBy(*by, F.col("status").cast("string").alias("code"), ceil_div(done_ns, step_ns).alias("k"))
        .agg(*[F.count_if(c).alias(f"n{i}") for i, c in enumerate(within)]),
        "request-counts",
    )
    w = Window.partitionBy(*by, "code").orderBy("k")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    counts = F.array(*[
        F.struct(F.lit(b).alias("le"), F.sum(f"n{i}").over(so_far).alias("count")) for i, b in enumerate(bounds)
    ])
    until = F.coalesce(F.lead("k").over(w) - 1, F.col("end"))
    return (
        steps.withColumn("end", steps.agg(F.max("k")).scalar())
        .select(*by, "code", counts.alias("counts"), F.sequence("k", until).alias("ks"))
        .select(*by, "code", "counts", F.explode("ks").alias("k"))
        .select(F.timestamp_micros(F.col("k") * F.lit(step_s * 1_000_000)).alias("t"), *by, "code", F.inline("counts"))
    )


# --- keep-alive pinger logs ----------------------------------------------------------

PINGER_HEAD = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) \[([A-Z]+)\] "
PINGER_RESULT = PINGER_HEAD + r"(✓|✗) (\S+) - (-?\d+) \((\d+)ms\)(?: - (.*))?$"
PINGER_CYCLE_START = PINGER_HEAD + r"--- Ping cycle #(\d+) started ---\s*$"


def pinger_checks(lines: DataFrame) -> DataFrame:
    """One row per URL check line with its cycle number and process run.

    Cycle and run come from running window aggregates over each file in
    line order: the last cycle-start number seen, and the count of
    ``cycle #1`` starts so far (a restart begins a new run).
    """
    cyc = F.regexp_extract("line", PINGER_CYCLE_START, 3)
    is_start = cyc != ""
    is_result = F.col("line").rlike(PINGER_RESULT)
    df = lines.select(
        "file", "line_no", "line",
        F.when(is_start, cyc.cast("long")).alias("cycle_start"),
        (is_start & (cyc.cast("long") == 1)).cast("long").alias("first_start"),
        is_result.alias("is_result"),
    )
    # Running counts (windowed by file and block of lines): the number of
    # cycle starts so far names the latest start, whose cycle number is then
    # joined on, and the number of first-cycle starts is the run.
    df = ordered_neighbours(
        df.withColumn("_start", F.col("cycle_start").isNotNull().cast("long")),
        ["file"], ["line_no"], _line_block(), running_sums=["_start", "first_start"],
    )
    starts = df.filter(F.col("_start") == 1).select(
        "file", F.col("cum__start").alias("_k"), F.col("cycle_start").alias("cycle")
    )
    res = (
        df.filter("is_result")
        .select("file", "line_no", "line", F.col("cum_first_start").alias("run"), F.col("cum__start").alias("_k"))
        .join(starts, ["file", "_k"], "left")
        .select("file", "line_no", "line", "run", "cycle")
    )
    mark = F.regexp_extract("line", PINGER_RESULT, 3)
    passed = mark == "✓"
    return res.select(
        "file", "line_no",
        F.try_to_timestamp(F.concat(F.regexp_extract("line", PINGER_RESULT, 1), F.lit("Z"))).alias("ts"),
        F.col("run").cast("long").alias("run"), F.col("cycle").cast("long").alias("cycle"),
        F.regexp_extract("line", PINGER_RESULT, 4).alias("url"),
        F.regexp_extract("line", PINGER_RESULT, 5).cast("int").alias("status"),
        F.regexp_extract("line", PINGER_RESULT, 6).cast("double").alias("response_ms"),
        passed.alias("passed"),
        F.when(~passed, F.substring_index("line", " - ", -1)).alias("error"),
    )


def cycle_summary(checks: DataFrame) -> DataFrame:
    """Successful, failed and total checks per file, run and cycle."""
    return checks.filter(F.col("cycle").isNotNull()).groupBy("file", "run", "cycle").agg(
        F.count_if("passed").alias("success"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count(F.lit(1)).alias("total"),
    )
