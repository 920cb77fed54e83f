"""Metric-series operators: selection, evaluation grid, instant vectors,
counter rates, cross-series aggregation and histogram quantiles.

Samples are ``(metric, labels, ts, value, stale)`` rows.  A series is the
metric plus its canonical label text (see :mod:`tickmetrics.functions.labels`).

Evaluation at grid times ``t = start + k*step`` is an as-of problem.  Rather
than joining every sample to every grid time whose range holds it (a blow-up
of ``range/step`` rows per sample), each sample is expanded only to the grid
times at which it is the *last* sample (``[ts, next_ts)``) or the *first*
sample (``(prev_ts + range, ts + range]``) of the trailing range.  With
samples about one step apart that is roughly one row per sample and role; the
neighbours come from ``lag``/``lead`` in time order, and a running sum of
counter-reset drops turns the reset correction of any range into the
difference of two running sums.  The windows are partitioned by series and
time chunk (with a halo of one look-back copied from the previous chunk), so
a long or busy series is spread over many tasks.  One shuffle (``groupBy``
on series and grid time) brings the two ends of each range together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.labels import canonical_label_column, keep_labels, label_value
from tickmetrics.functions.timefns import ceil_div, floor_div, to_micros
from tickmetrics.operators.ranks import values_at
from tickmetrics.operators.sequence import time_chunk
from tickmetrics.session import stored

# Width of the time chunks that split each series' windows over tasks.
SERIES_CHUNK_US = 3_600_000_000


@dataclass(frozen=True)
class Grid:
    """Evaluation times ``start + k*step`` for ``k >= 0`` while ``<= end`` (microseconds)."""

    start_us: int
    end_us: int
    step_us: int

    @property
    def last_k(self) -> int:
        return (self.end_us - self.start_us) // self.step_us

    def t_col(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k * F.lit(self.step_us))


def default_grid(samples: DataFrame, step="15s") -> Grid:
    """Grid over the table's time span: the earliest ts rounded up to a step
    multiple since the epoch, to the latest ts.

    Two scalars come back to the driver (one global aggregate), so the grid
    bounds are literals that later filters push into the scan.
    """
    step_us = to_micros(step)
    row = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return Grid(0, -1, step_us)
    lo, hi = int(row["lo"]), int(row["hi"])
    start = -((-lo) // step_us) * step_us
    return Grid(start, hi, step_us)


def _matcher(col: Column, op: str, value: str) -> Column:
    if op == "=":
        return col == value
    if op == "!=":
        return col != value
    anchored = "^(?:" + value + ")$"
    if op == "=~":
        return col.rlike(anchored)
    if op == "!~":
        return ~col.rlike(anchored)
    raise ValueError(f"unknown matcher {op!r}")


def series_rows(samples: DataFrame, metric: str | list[str] | None = None, matchers=()) -> DataFrame:
    """Samples of ``metric`` whose labels satisfy ``matchers``, with series identity.

    ``matchers`` are ``(label, op, value)`` with op ``=``, ``!=``, ``=~``,
    ``!~``; regexes are anchored, a missing label equals ``""``.  The metric
    test is an equality (or IN) on a plain column, pushed into the scan.
    Output ``metric, series, ts, value, stale``, where ``series`` is the
    canonical label text; copies of a sample are still present (the
    evaluations drop them inside their own windows).
    """
    df = samples
    if metric is not None:
        names = [metric] if isinstance(metric, str) else list(metric)
        df = df.filter(F.col("metric") == names[0]) if len(names) == 1 else df.filter(F.col("metric").isin(names))
    # Matchers read the stored label text (a regex lookup, order-free), so
    # they run before, and instead of, canonicalising rows they reject.
    for key, op, value in matchers:
        df = df.filter(_matcher(label_value(F.col("labels"), key), op, value))
    return canonical_label_column(df.select("metric", "labels", "ts", "value", "stale"), "labels", "series")


def _drop_copies(rows: DataFrame, w: Window) -> DataFrame:
    """Keep one row per ``ts`` in each window partition.  Copies of a sample
    are adjacent in time order; canonical text ignores key order, so copies
    differing only in the order of their labels collapse too."""
    prev = F.lag("ts").over(w)
    return rows.withColumn("_prev_ts", prev).filter(
        F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts"))
    ).drop("_prev_ts")


def select_series(samples: DataFrame, metric: str | list[str] | None = None, matchers=()) -> DataFrame:
    """:func:`series_rows` with copies dropped: one row per series and ts.

    The window is split by hour as well as series (copies share a ts, so
    they share an hour), so a long or busy series is spread over many tasks.
    """
    rows = series_rows(samples, metric, matchers).withColumn("_hour", time_chunk(F.col("ts"), SERIES_CHUNK_US))
    w = Window.partitionBy("metric", "series", "_hour").orderBy("ts")
    return _drop_copies(rows, w).drop("_hour")


def _in_chunks(rows: DataFrame, halo_us: int) -> tuple[DataFrame, Window, int]:
    """Rows spread over ``(series, chunk)`` window partitions, copies dropped.

    A grid time in chunk ``c`` looks back at most ``halo_us``, so it needs
    only the samples in ``[start(c) - halo, end(c))``.  Each sample goes to
    its own chunk and, when it lies within ``halo_us`` of the next chunk's
    start, to that chunk too; a chunk is at least ``halo_us`` wide, so that
    is at most one copy.  Every partition then evaluates the grid times of
    its own chunk alone, with no join between chunks, and a series of any
    length is spread over many tasks.  Returns the rows (with ``us`` and
    ``chunk``), their window and the chunk width.
    """
    width = max(SERIES_CHUNK_US, halo_us)
    us = F.unix_micros("ts")
    own = F.floor(us / F.lit(width)).cast("long")
    nxt = F.floor((us + F.lit(halo_us)) / F.lit(width)).cast("long")
    chunks = F.when(nxt != own, F.array(own, nxt)).otherwise(F.array(own))
    spread = rows.select("metric", "series", "ts", "value", "stale", us.alias("us"), F.explode(chunks).alias("chunk"))
    w = Window.partitionBy("metric", "series", "chunk").orderBy("ts")
    return _drop_copies(spread, w), w, width


def _chunk_ks(grid: Grid, lo_us: Column, hi_us: Column, width: int) -> Column:
    """:func:`_grid_ks` limited to the grid times inside the row's chunk."""
    c0 = F.col("chunk") * F.lit(width)
    return _grid_ks(grid, F.greatest(lo_us, c0), F.least(hi_us, c0 + F.lit(width - 1)))


def _grid_ks(grid: Grid, lo_us: Column, hi_us: Column) -> Column:
    """Array of grid indices ``k`` with ``lo <= t_k <= hi`` (inclusive), clipped."""
    k_lo = F.greatest(ceil_div(lo_us - F.lit(grid.start_us), grid.step_us), F.lit(0))
    k_hi = F.least(floor_div(hi_us - F.lit(grid.start_us), grid.step_us), F.lit(grid.last_k))
    return F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<long>"))


def instant(series: DataFrame, grid: Grid, lookback="300s") -> DataFrame:
    """Each series' latest sample in ``[t - lookback, t]`` at every grid time.

    ``series`` holds ``metric, series, ts, value, stale`` rows (copies
    allowed).  A stale latest sample (or none) gives no row.  Output:
    ``metric, series, t, value``.
    """
    lb = to_micros(lookback)
    s, w, width = _in_chunks(series, lb)
    s = s.withColumn("next_us", F.lead("us").over(w))
    hi = F.least(F.col("us") + F.lit(lb), F.coalesce(F.col("next_us") - F.lit(1), F.col("us") + F.lit(lb)))
    return (
        s.select("metric", "series", "value", "stale", F.explode(_chunk_ks(grid, F.col("us"), hi, width)).alias("k"))
        .filter(~F.col("stale"))
        .select("metric", "series", grid.t_col(F.col("k")).alias("t"), "value")
    )


def is_reset(before: Column, after: Column) -> Column:
    """Whether a counter fell; NaN, which sorts above all numbers, is no fall."""
    return (after < before) & ~F.isnan(before)


def _prepared_counter(series: DataFrame, range_us: int) -> tuple[DataFrame, int]:
    """Non-stale samples in their chunks with neighbours, a row index, the
    reset drop and the running drop sum (all within the chunk partition, so
    differences inside one range are exact)."""
    s, w, width = _in_chunks(series, range_us)
    live = s.filter(~F.col("stale"))
    s = live.select(
        "metric", "series", "chunk", "ts", "value", "us",
        F.lag("us").over(w).alias("prev_us"),
        F.lead("us").over(w).alias("next_us"),
        F.lag("value").over(w).alias("prev_value"),
        F.row_number().over(w).alias("idx"),
    )
    drop = F.when(is_reset(F.col("prev_value"), F.col("value")), F.col("prev_value")).otherwise(F.lit(0.0))
    s = s.withColumn("drop", drop)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return s.withColumn("cum_drop", F.sum("drop").over(running)), width


def rate(series: DataFrame, grid: Grid, range_="300s") -> DataFrame:
    """Extrapolated per-second counter growth over ``[t - range, t]``.

    Needs two samples in the range; corrects for resets and extrapolates to
    the range edges, never below zero.  Output: ``metric, series, t, value``.
    """
    r = to_micros(range_)
    s, width = _prepared_counter(series, r)
    # Grid times where this sample is the last one in the trailing range.
    last_hi = F.least(F.col("us") + F.lit(r), F.coalesce(F.col("next_us") - F.lit(1), F.col("us") + F.lit(r)))
    last_ks = _chunk_ks(grid, F.col("us"), last_hi, width)
    # Grid times where this sample is the first one in the trailing range.
    first_lo = F.greatest(F.col("us"), F.coalesce(F.col("prev_us") + F.lit(r + 1), F.col("us")))
    first_ks = _chunk_ks(grid, first_lo, F.col("us") + F.lit(r), width)
    tagged = F.concat(
        F.transform(last_ks, lambda k: F.struct(k.alias("k"), F.lit(True).alias("is_last"))),
        F.transform(first_ks, lambda k: F.struct(k.alias("k"), F.lit(False).alias("is_last"))),
    )
    # A grid time belongs to one chunk, so its two ends meet in one group.
    ends = s.select("metric", "series", "us", "value", "idx", "cum_drop", F.explode(tagged).alias("e")).select(
        "metric", "series", "us", "value", "idx", "cum_drop", F.col("e.k").alias("k"), F.col("e.is_last").alias("is_last"),
    )
    last = F.col("is_last")
    pair = ends.groupBy("metric", "series", "k").agg(
        F.max(F.when(~last, F.col("us"))).alias("t1"),
        F.max(F.when(~last, F.col("value"))).alias("v1"),
        F.max(F.when(~last, F.col("idx"))).alias("i1"),
        F.max(F.when(~last, F.col("cum_drop"))).alias("c1"),
        F.max(F.when(last, F.col("us"))).alias("tn"),
        F.max(F.when(last, F.col("value"))).alias("vn"),
        F.max(F.when(last, F.col("idx"))).alias("in_"),
        F.max(F.when(last, F.col("cum_drop"))).alias("cn"),
    )
    pair = pair.filter(F.col("i1").isNotNull() & F.col("in_").isNotNull() & (F.col("in_") - F.col("i1") >= 1))
    t_us = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    n = (F.col("in_") - F.col("i1") + 1).cast("double")
    delta = F.col("vn") - F.col("v1") + (F.col("cn") - F.col("c1"))
    span = (F.col("tn") - F.col("t1")) / F.lit(1e6)
    gap = span / (n - 1)
    head0 = (F.col("t1") - (t_us - F.lit(r))) / F.lit(1e6)
    tail0 = (t_us - F.col("tn")) / F.lit(1e6)
    head1 = F.when(head0 >= 1.1 * gap, gap / 2).otherwise(head0)
    tail1 = F.when(tail0 >= 1.1 * gap, gap / 2).otherwise(tail0)
    head = F.when((delta > 0) & (F.col("v1") >= 0), F.least(head1, span * F.col("v1") / delta)).otherwise(head1)
    value = delta * (span + head + tail1) / span / F.lit(r / 1e6)
    return pair.select("metric", "series", grid.t_col(F.col("k")).alias("t"), value.alias("value"))


def irate(series: DataFrame, grid: Grid, range_="300s") -> DataFrame:
    """Per-second growth between the last two samples in ``[t - range, t]``."""
    r = to_micros(range_)
    s, width = _prepared_counter(series, r)
    hi = F.least(F.col("us") + F.lit(r), F.coalesce(F.col("next_us") - F.lit(1), F.col("us") + F.lit(r)))
    # The previous sample must be in the range too: t <= prev_us + range.
    hi = F.least(hi, F.col("prev_us") + F.lit(r))
    ex = s.filter(F.col("prev_us").isNotNull()).select(
        "metric", "series", "us", "value", "prev_us", "prev_value",
        F.explode(_chunk_ks(grid, F.col("us"), hi, width)).alias("k"),
    )
    dt = (F.col("us") - F.col("prev_us")) / F.lit(1e6)
    v = F.when(is_reset(F.col("prev_value"), F.col("value")), F.col("value")).otherwise(F.col("value") - F.col("prev_value")) / dt
    return ex.select("metric", "series", grid.t_col(F.col("k")).alias("t"), v.alias("value"))


def _agg_expr(op: str) -> Column:
    x = F.col("value")
    nan = F.lit(float("nan"))
    if op == "sum":
        return F.sum(x)
    if op == "avg":
        return F.avg(x)
    if op == "max":
        return F.coalesce(F.max(F.when(~F.isnan(x), x)), F.when(F.count(F.lit(1)) > 0, nan))
    if op == "min":
        return F.coalesce(F.min(F.when(~F.isnan(x), x)), F.when(F.count(F.lit(1)) > 0, nan))
    if op == "count":
        return F.count(F.lit(1)).cast("double")
    raise ValueError(f"unknown aggregation {op!r}")


def aggregate_many(v: DataFrame, ops, by: list[str] | None = None) -> DataFrame:
    """Several cross-series aggregations in one grouped pass: ``t, grp, <op>...``."""
    grp = keep_labels(F.col("series"), list(by or []))
    return v.withColumn("grp", grp).groupBy("t", "grp").agg(*[_agg_expr(op).alias(op) for op in ops])


def aggregate(v: DataFrame, op: str, by: list[str] | None = None) -> DataFrame:
    """Cross-series ``sum``, ``avg``, ``max``, ``min`` or ``count`` at each ``t``.

    Groups by ``t`` and the ``by`` labels (missing label = ``""``); output
    ``t, grp, value`` where ``grp`` is the canonical text of the by labels.
    ``max``/``min`` ignore NaN unless every value is NaN.
    """
    return aggregate_many(v, [op], by).withColumnRenamed(op, "value")


def binary(left: DataFrame, op: str, right: DataFrame) -> DataFrame:
    """One-to-one ``+ - * /`` between vectors matched on series labels and ``t``."""
    l = left.select("series", "t", F.col("value").alias("lv"))
    r = right.select("series", "t", F.col("value").alias("rv"))
    j = l.join(r, ["series", "t"])
    lv, rv = F.col("lv"), F.col("rv")
    if op == "+":
        v = lv + rv
    elif op == "-":
        v = lv - rv
    elif op == "*":
        v = lv * rv
    elif op == "/":
        v = ieee_divide(lv, rv)
    else:
        raise ValueError(op)
    return j.select("series", "t", v.alias("value"))


def ieee_divide(a: Column, b: Column) -> Column:
    """Floating division with IEEE 754 results for a zero divisor (NaN, +-Inf)."""
    inf = F.lit(float("inf"))
    return (
        F.when(b != 0, a / b)
        .when(F.isnan(a) | (a == 0), F.lit(float("nan")))
        .when(a > 0, inf)
        .otherwise(-inf)
    )


def bucket_arrays(buckets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group, the ``(bound, count)`` pairs sorted numerically (``+Inf`` last).

    One small array per group: the handful of ``le`` values of a histogram.
    """
    bound = F.when(F.col("le").isin("+Inf", "Inf", "inf", "+inf"), F.lit(float("inf"))).otherwise(
        F.col("le").cast("double")
    )
    return buckets.withColumn("b", bound).filter(F.col("b").isNotNull()).groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col("b").alias("b"), F.col("value").alias("c")))).alias("bk")
    )


def bucket_quantiles(buckets: DataFrame, qs, group_cols: list[str]) -> DataFrame:
    """Several quantiles per group from one bucket aggregation: ``group_cols, q, value``."""
    arr = bucket_arrays(buckets, group_cols)
    # Monotone counts once per group (running maximum), then every q reads them.
    mono = F.transform(
        F.col("bk"),
        lambda e, i: F.struct(
            e["b"].alias("b"),
            F.array_max(F.transform(F.slice(F.col("bk"), 1, i + 1), lambda x: x["c"])).alias("c"),
        ),
    )
    arr = arr.select(*group_cols, mono.alias("bk"))
    per_q = F.array(*[F.struct(F.lit(float(q)).alias("q"), quantile_of_buckets(F.col("bk"), q, monotone=True).alias("value")) for q in qs])
    return arr.select(*group_cols, F.explode(per_q).alias("r")).select(*group_cols, "r.q", "r.value")


def bucket_quantile(buckets: DataFrame, q: float, group_cols: list[str]) -> DataFrame:
    """Quantile interpolated from cumulative buckets.

    ``buckets`` has ``group_cols``, ``le`` (string bound) and ``value``
    (bucket count or rate).  The bounds are sorted numerically, made
    monotone and searched with higher-order functions, all JVM-side.
    """
    return bucket_quantiles(buckets, [q], group_cols).drop("q")


def quantile_of_buckets(bk: Column, q: float, monotone: bool = False) -> Column:
    """The interpolated ``q`` quantile of a sorted ``array<struct<b,c>>``."""
    if q < 0:
        return F.lit(float("-inf"))
    if q > 1:
        return F.lit(float("inf"))
    n = F.size(bk)
    # Running maximum makes the cumulative counts monotone.
    mono = bk if monotone else F.transform(
        bk,
        lambda e, i: F.struct(
            e["b"].alias("b"),
            F.array_max(F.transform(F.slice(bk, 1, i + 1), lambda x: x["c"])).alias("c"),
        ),
    )
    total = F.element_at(mono, -1)["c"]
    has_inf = F.element_at(bk, -1)["b"] == F.lit(float("inf"))
    rank = F.lit(q) * total
    idx = F.array_position(F.transform(mono, lambda e: e["c"] >= rank), True)  # 1-based
    hit = F.element_at(mono, idx.cast("int"))
    prev_b = F.when(idx > 1, F.element_at(mono, (idx - 1).cast("int"))["b"]).otherwise(F.lit(0.0))
    prev_c = F.when(idx > 1, F.element_at(mono, (idx - 1).cast("int"))["c"]).otherwise(F.lit(0.0))
    highest_finite = F.when(n >= 2, F.element_at(mono, (n - 1).cast("int"))["b"])
    interp = prev_b + (hit["b"] - prev_b) * F.when(
        hit["c"] - prev_c != 0, (rank - prev_c) / (hit["c"] - prev_c)
    ).otherwise(F.lit(0.0))
    value = (
        F.when(hit["b"] == F.lit(float("inf")), highest_finite)
        .when((idx == 1) & (hit["b"] <= 0), hit["b"])
        .otherwise(interp)
    )
    nan = F.lit(float("nan"))
    return F.when(~has_inf | (n < 2) | (total == 0) | total.isNull() | F.isnan(total), nan).otherwise(value)


def reduce_series(v: DataFrame) -> DataFrame:
    """Per series over non-NaN values: n, last (greatest t), mean, max, p95.

    ``p95`` is the sorted value at zero-based index ``round(0.95*(n-1))``, found by
    running counts, so a long series is spread over tasks.
    """
    v = stored(v.select("series", "t", F.when(~F.isnan("value"), F.col("value")).alias("value")), "vector")
    reduced = v.groupBy("series").agg(
        F.count("value").alias("n"),
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("t"))).alias("last"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
    )
    p95 = values_at(v, "series", "value", {"p95": lambda n: F.floor(F.lit(0.95) * (n - 1) + F.lit(0.5))})
    return reduced.join(p95.select("series", "p95"), "series", "left")
