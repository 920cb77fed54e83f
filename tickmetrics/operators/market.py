"""Market-data operators: candles, depth, summaries, KPIs and chart inputs.

Each function maps clean DataFrames (filtered, repeats removed) to a result
DataFrame and stays lazy.  Aggregations use built-in aggregate functions
(``min_by``/``max_by`` for open and close, exact ``percentile``), so every one
gets a partial aggregate before its shuffle and the shuffled data is one row
per group and map partition, not one row per trade.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.timefns import time_bucket
from tickmetrics.operators.ranks import exact_quantiles
from tickmetrics.operators.sequence import ordered_neighbours, time_chunk
from tickmetrics.operators.storage import shares
from tickmetrics.session import stored

SIDE_BUY = "buy"
SIDE_SELL = "sell"

# Width of the time chunks that split per-symbol ordered windows over tasks.
FLOW_CHUNK_US = 3_600_000_000


def _order_key(ts: str = "timestamp", tie: str = "trade_id") -> Column:
    """Event-time order of trades with the exchange id breaking timestamp ties."""
    return F.struct(F.col(ts), F.col(tie))


def _priced(col: str = "price") -> Column:
    return F.col(col).isNotNull()


def ohlcv(trades: DataFrame, width="1 minute") -> DataFrame:
    """Candles per ``bucket, symbol``: open, high, low, close, volume, trade_count.

    Open and close are the first and last non-NULL prices by
    ``(timestamp, trade_id)``; a bucket with no priced trade has NULL OHLC.
    """
    key = F.when(_priced(), _order_key())
    return (
        trades.withColumn("bucket", time_bucket(width, "timestamp"))
        .groupBy("bucket", "symbol")
        .agg(
            F.min_by("price", key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", key).alias("close"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )


def rollup_ohlcv(candles: DataFrame, width="1 hour") -> DataFrame:
    """Coarser candles from finer ones; equals :func:`ohlcv` at ``width``.

    Open comes from the earliest finer candle that has an open, close from the
    latest one that has a close, so empty-priced minutes are skipped.
    """
    key = F.when(F.col("open").isNotNull(), F.col("bucket"))
    return (
        candles.withColumn("coarse", time_bucket(width, "bucket"))
        .groupBy("coarse", "symbol")
        .agg(
            F.min_by("open", key).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", key).alias("close"),
            F.sum("volume").cast("decimal(28,8)").alias("volume"),
            F.sum("trade_count").alias("trade_count"),
        )
        .withColumnRenamed("coarse", "bucket")
    )


def orderbook_depth(book: DataFrame, width="1 second") -> DataFrame:
    """Total quantity per ``time_bucket, price_level, side``, every row counted."""
    return (
        book.withColumn("time_bucket", time_bucket(width, "timestamp"))
        .groupBy("time_bucket", "price_level", "side")
        .agg(F.sum("quantity").alias("total_quantity"))
    )


def latency_distribution(metrics: DataFrame, metric_type: str = "order_latency") -> DataFrame:
    """Frequency of each exact ``latency_ms`` value (NULL is its own value)."""
    return (
        metrics.filter(F.col("metric_type") == metric_type)
        .groupBy("latency_ms")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def _side_sum(side: str, col: str) -> Column:
    return F.sum(F.when(F.col("side") == side, F.col(col)))


def _notional() -> Column:
    return F.col("price") * F.col("quantity")


def trading_summary(trades: DataFrame, exact_median: bool = True, accuracy: int = 10000) -> DataFrame:
    """Hourly buy/sell counts and volumes, notional, mean and median price.

    The exact median is Spark's interpolating ``percentile``; its partial
    aggregate is a value-to-count map, so it shrinks with repeated prices.
    The approximate variant uses ``percentile_approx`` (rank error about
    ``n / accuracy``) for ranges where exact medians are too costly.
    """
    price = F.col("price").cast("double")
    median = (
        F.percentile(price, F.lit(0.5)) if exact_median else F.percentile_approx(price, F.lit(0.5), F.lit(accuracy))
    )
    return (
        trades.withColumn("hour", time_bucket("1 hour", "timestamp"))
        .groupBy("hour", "symbol")
        .agg(
            F.count_if(F.col("side") == SIDE_BUY).alias("buy_count"),
            F.count_if(F.col("side") == SIDE_SELL).alias("sell_count"),
            _side_sum(SIDE_BUY, "quantity").alias("buy_volume"),
            _side_sum(SIDE_SELL, "quantity").alias("sell_volume"),
            F.sum(_notional()).alias("notional_volume"),
            F.avg(price).alias("avg_price"),
            median.cast("double").alias("median_price"),
        )
    )


def pct_2dp(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half up to 2 decimals, NULL when ``den`` is 0."""
    n = num.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    d = den.cast("decimal(20,0)")
    return F.when(den > 0, F.round(n / d, 2).cast("decimal(5,2)"))


def fill_rate(orders: DataFrame, width="5 minutes") -> DataFrame:
    """Order outcomes per ``bucket, order_type`` with fill-rate percent.

    Every status counts in the denominator; partial fills are not fills.
    """
    status = F.col("status")
    return (
        orders.withColumn("bucket", time_bucket(width, "created_at"))
        .groupBy("bucket", "order_type")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(status == "filled").alias("filled_orders"),
            F.count_if(status == "partially_filled").alias("partial_fills"),
            F.count_if(status == "cancelled").alias("cancelled_orders"),
            F.avg(F.when(status == "filled", F.col("fill_time_ms"))).alias("avg_fill_time_ms"),
        )
        .withColumn("fill_rate_pct", pct_2dp(F.col("filled_orders"), F.col("total_orders")))
        .select("bucket", "order_type", "total_orders", "filled_orders", "partial_fills",
                "cancelled_orders", "fill_rate_pct", "avg_fill_time_ms")
    )


def kpi_totals(trades: DataFrame, orders: DataFrame, latencies: DataFrame) -> DataFrame:
    """One row of headline figures from three global aggregates.

    The trade aggregate is the row; the order counts and mean latency are
    scalar subqueries evaluated once each.  The fill rate is recomputed from
    counts.
    """
    t = trades.agg(F.sum("pnl").alias("total_pnl"), F.count(F.lit(1)).alias("trade_count"))
    o = orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("status") == "filled").alias("n_filled"),
    )
    m = latencies.filter(F.col("metric_type") == "order_latency").agg(
        F.avg("latency_ms").alias("avg_latency_ms")
    )
    counts = o.select(F.struct("n_orders", "n_filled")).scalar()
    return t.select(
        "total_pnl",
        "trade_count",
        pct_2dp(counts["n_filled"], counts["n_orders"]).alias("fill_rate_pct"),
        m.scalar().alias("avg_latency_ms"),
    )


def kpi_trend(trades: DataFrame, grain="1 hour") -> DataFrame:
    """Summed PnL and trade count per time bucket."""
    return (
        trades.withColumn("bucket", time_bucket(grain, "timestamp"))
        .groupBy("bucket")
        .agg(F.sum("pnl").alias("pnl"), F.count(F.lit(1)).alias("trade_count"))
    )


def period_over_period(df: DataFrame, keys: list[str], bucket: str, value: str, offset_us: int) -> DataFrame:
    """Each bucket's value beside the value ``offset`` earlier for the same keys.

    A left self-join on ``bucket - offset`` (not ``lag``) so a missing earlier
    bucket gives NULL instead of reaching further back.  Both sides are the
    same aggregated (small) frame, hashed on the same keys.
    """
    prev = df.select(
        *keys,
        F.timestamp_micros(F.unix_micros(F.col(bucket)) + F.lit(offset_us)).alias(bucket),
        F.col(value).alias("prev_" + value),
    )
    out = df.join(prev, on=keys + [bucket], how="left")
    change = F.col(value) - F.col("prev_" + value)
    pct = F.when(
        F.col("prev_" + value).isNotNull() & (F.col("prev_" + value) != 0),
        F.lit(100.0) * change.cast("double") / F.col("prev_" + value).cast("double"),
    )
    return out.withColumn("change", change).withColumn("pct_change", pct)


def price_volume(trades: DataFrame, width="1 minute", price: str = "close") -> DataFrame:
    """A price series (mean, close or OHLC mean) beside summed volume."""
    key = F.when(_priced(), _order_key())
    p = F.col("price")
    if price == "mean":
        pv = F.avg(p.cast("double"))
    elif price == "close":
        pv = F.max_by(p, key).cast("double")
    elif price == "ohlc":
        pv = (
            F.min_by(p, key).cast("double") + F.max(p).cast("double")
            + F.min(p).cast("double") + F.max_by(p, key).cast("double")
        ) / F.lit(4.0)
    else:
        raise ValueError("price must be mean, close or ohlc")
    return (
        trades.withColumn("bucket", time_bucket(width, "timestamp"))
        .groupBy("bucket", "symbol")
        .agg(pv.alias("price_value"), F.sum("quantity").alias("volume"))
    )


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram with density and running total, empty bins kept.

    The range comes from a global aggregate used as a scalar subquery;
    counts are a grouped count on the bin index; the bin frame is
    ``range(bins)`` joined to the counts, so the output has exactly ``bins``
    rows (or one when all values are equal).
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("total"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    bounds = bounds.withColumn("nbins", F.when(F.col("w") > 0, F.lit(bins)).otherwise(F.lit(1)))
    b = bounds.select(F.struct("lo", "hi", "total", "w", "nbins")).scalar()
    idx = F.least(F.floor((F.col("x") - b["lo"]) / b["w"]).cast("int"), b["nbins"] - 1)
    counts = (
        vals.withColumn("bin", F.when(b["w"] > 0, idx).otherwise(F.lit(0)))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    frame = (
        spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        .filter((b["total"] > 0) & (F.col("bin") < b["nbins"]))
        .select("bin", b["lo"].alias("lo"), b["hi"].alias("hi"), b["total"].alias("total"),
                b["w"].alias("w"), b["nbins"].alias("nbins"))
    )
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
            F.when(F.col("w") > 0, F.col("lo") + (F.col("bin") + 1) * F.col("w")).otherwise(F.col("hi")).alias("upper"),
            "count",
            F.when(F.col("w") > 0, F.col("count") / (F.col("total") * F.col("w"))).alias("density"),
            F.sum("count").over(w).cast("long").alias("cumulative"),
        )
    )


def spreads(book: DataFrame) -> DataFrame:
    """Best bid, best ask and spread per snapshot (``symbol, timestamp``)."""
    live = F.col("quantity").isNotNull() & (F.col("quantity") != 0)
    return (
        book.groupBy("symbol", "timestamp")
        .agg(
            F.max(F.when(live & (F.col("side") == "bid"), F.col("price_level"))).alias("best_bid"),
            F.min(F.when(live & (F.col("side") == "ask"), F.col("price_level"))).alias("best_ask"),
        )
        .withColumn("spread", F.col("best_ask") - F.col("best_bid"))
    )


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of ``col`` per ``by``.

    ``by`` is never null.  Quartiles are exact and interpolated, from running counts that spread a
    frequent group over tasks; the whiskers need a second pass, a join of the
    per-group fences back onto the values.
    """
    x = F.col(col).cast("double")
    vals = df.select(by, x.alias("x")).filter(F.col("x").isNotNull())
    q = exact_quantiles(vals, by, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}).join(vals.groupBy(by).agg(F.count("*").alias("n")), by)
    q = q.withColumn("lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
    q = q.withColumn("hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    inside = (F.col("x") >= F.col("lo_fence")) & (F.col("x") <= F.col("hi_fence"))
    w = vals.join(q.select(by, "lo_fence", "hi_fence"), by).groupBy(by).agg(
        F.min(F.when(inside, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(w, by).select(by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def breakdown(trades: DataFrame) -> DataFrame:
    """Counts and notional by (strategy, symbol), by strategy, and in total."""
    out = trades.rollup("strategy", "symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(_notional()).alias("notional"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int")
    return out.select(level.alias("level"), "strategy", "symbol", "trade_count", "notional")


def price_bin(tick: Column) -> Column:
    """``floor(price / tick) * tick`` without rounding on the way; needs a column ``price``."""
    tick = tick.cast("decimal(17,12)")
    whole = F.call_function("div", F.col("price"), F.nullif(tick, F.lit(0))).cast("decimal(20,0)")
    return (whole * tick).cast("decimal(38,8)")


def volume_profile(trades: DataFrame, ticks: dict | None = None, width=None) -> DataFrame:
    """Traded volume per price bin and symbol, optionally per time bucket.

    A symbol that ``ticks`` lacks has bins of 0.01% of its first priced trade,
    a per-symbol scalar from a grouped ``min_by``.
    """
    priced = trades.filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    first = trades.filter(F.col("price").isNotNull()).groupBy("symbol").agg(
        F.min_by("price", _order_key()).alias("first_price")
    )
    tick = (F.col("first_price") * F.lit(0.0001).cast("decimal(5,4)")).cast("decimal(17,12)")
    for symbol, given in (ticks or {}).items():
        tick = F.when(F.col("symbol") == symbol, F.lit(str(given)).cast("decimal(17,12)")).otherwise(tick)
    tick_df = first.select("symbol", tick.alias("tick"))
    bucket = time_bucket(width, "timestamp") if width else F.lit(None).cast("timestamp")
    binned = priced.join(tick_df, "symbol").withColumn("price_bin", price_bin(F.col("tick"))).withColumn("bucket", bucket)
    return binned.groupBy("symbol", "bucket", "price_bin").agg(
        F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("trade_count")
    )


def pivot_volume(trades: DataFrame, bins: list, tick, width="1 minute") -> DataFrame:
    """Time by price-bin matrix of volume for one symbol; one column per bin.

    The bin values are passed in, so the pivot needs no extra distinct job
    and the column set is bounded by the caller.
    """
    binned = trades.filter(F.col("price").isNotNull()).select(
        time_bucket(width, "timestamp").alias("bucket"), price_bin(F.lit(str(tick))).cast("string").alias("price_bin"),
        "quantity",
    )
    return binned.groupBy("bucket").pivot("price_bin", [str(b) for b in bins]).agg(F.sum("quantity"))


def compare_strategies(trades: DataFrame) -> DataFrame:
    """Per-strategy measures, each also min-max scaled across strategies.

    The scaling bounds are one scalar subquery over the per-strategy rows
    (a global aggregate with map-side partials), not a single-partition
    window.
    """
    per = trades.filter(F.col("strategy").isNotNull()).groupBy("strategy").agg(
        F.sum("pnl").alias("pnl"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(_notional()).alias("notional"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
    measures = ["pnl", "trade_count", "notional", "avg_latency_ms"]
    b = per.select(F.struct(*[
        agg(F.col(m).cast("double")).alias(f"{name}_{m}") for m in measures for name, agg in [("lo", F.min), ("hi", F.max)]
    ])).scalar()
    out = per
    for m in measures:
        x = F.col(m).cast("double")
        lo, hi = b[f"lo_{m}"], b[f"hi_{m}"]
        out = out.withColumn(
            m + "_scaled",
            F.when(x.isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)),
        )
    return out


def side_flows(trades: DataFrame) -> DataFrame:
    """Counts and volume of consecutive side transitions per symbol.

    The previous side comes from a lag over each symbol in event order,
    windowed by symbol and hour so the busiest symbol is spread over tasks
    (see :func:`tickmetrics.operators.sequence.ordered_neighbours`).
    """
    hour = time_chunk(F.col("timestamp"), FLOW_CHUNK_US)
    ordered = ordered_neighbours(
        stored(trades.select("symbol", "timestamp", "trade_id", "side", "quantity"), "sides"),
        ["symbol"], ["timestamp", "trade_id"], hour, prev=["side"],
    )
    return (
        ordered.select("symbol", "side", "quantity", F.col("prev_side").alias("source"))
        .filter(F.col("source").isNotNull())
        .groupBy("symbol", "source", F.col("side").alias("target"))
        .agg(F.count(F.lit(1)).alias("transitions"), F.sum("quantity").alias("volume"))
    )


def book_changes(book: DataFrame) -> DataFrame:
    """Snapshot times where a level's summed quantity changed, with the change.

    Levels are summed per snapshot; a level missing from a snapshot counts as
    0 there.  So every row of the book counts twice: as the quantity at its own
    snapshot, and as the quantity before at the symbol's next one.  Rows are
    divided by ranges of the result's key and sorted by it, and both sums are taken from
    neighbouring rows, so that sorting the result takes no further shuffle or memory.
    """
    hour = time_chunk(F.col("timestamp"), FLOW_CHUNK_US)
    snaps = stored(ordered_neighbours(
        book.select("symbol", "timestamp").distinct(), ["symbol"], ["timestamp"], hour, prev=["timestamp"], next_=["timestamp"],
    ), "snapshots")
    # Levels without a side or price are followed within an hour only.
    unnamed = F.when(F.col("side").isNull() | F.col("price_level").isNull(), hour).alias("unnamed")
    counted = book.join(snaps, ["symbol", "timestamp"]).select(
        "symbol", "side", "price_level", "quantity", unnamed, F.explode(F.array(
            F.struct(F.when(F.col("prev_timestamp").isNotNull(), F.col("timestamp")).alias("timestamp"), F.lit(False).alias("before")),
            F.struct(F.col("next_timestamp").alias("timestamp"), F.lit(True).alias("before")),
        )).alias("at"),
    ).select("symbol", "side", "price_level", "quantity", "unnamed", "at.*").filter("timestamp is not null")
    level = ["symbol", "side", "price_level", "timestamp"]

    same = Window.partitionBy(*level, "unnamed").orderBy("before")

    def total(of: Column) -> Column:
        every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.coalesce(F.sum(F.when(of, F.col("quantity"))).over(every), F.lit(0).cast("decimal(28,8)"))

    sums = counted.repartitionByRange(shares(book.sparkSession, 2 * book.count()), *level).select(
        *level, total(F.col("before")).alias("prev_quantity"), total(~F.col("before")).alias("quantity"), F.row_number().over(same).alias("place"),
    ).filter("place = 1")
    return sums.filter(F.col("quantity") != F.col("prev_quantity")).select(
        *level, "prev_quantity", "quantity", (F.col("quantity") - F.col("prev_quantity")).alias("change"),
    )


def normalize_heatmap(cells: DataFrame, x: str, y: list[str], value: str) -> DataFrame:
    """Min-max scale ``value`` within each ``y`` row; NULL for a flat row.

    The bounds are one row for each ``y``, joined back, so a long row is spread over tasks.
    """
    cells = stored(cells, "cells")
    v = F.col(value).cast("double")
    bounds = cells.groupBy(*[F.col(c).alias(f"of_{c}") for c in y]).agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in y])
    scaled = F.when(v.isNotNull() & (F.col("hi") != F.col("lo")), (v - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return cells.join(bounds, same).select(*cells.columns, scaled.alias("scaled"))


def latest(df: DataFrame, n: int = 100, keys=("timestamp", "trade_id")) -> DataFrame:
    """The ``n`` newest rows (planned as a top-k, not a full sort)."""
    return df.orderBy(*[F.col(k).desc() for k in keys]).limit(n)


def newest_hours(trades: DataFrame, n: int) -> DataFrame:
    """The rows of the latest hours that together hold at least ``n`` distinct trades.

    Repeated rows need not be found for that: a bitmap per hour marks the hashes of
    the trade ids, and never has more marks than the hour has trades.
    """
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    marks = F.bitmap_count(F.bitmap_construct_agg(F.pmod(F.xxhash64("trade_id"), F.lit(32768))))
    # Every hour has a trade, so no more than n hours are needed.
    hours = trades.groupBy(hour.alias("hour")).agg(marks.alias("trades")).orderBy(F.desc("hour")).limit(n)
    hours = hours.withColumn("so_far", F.sum("trades").over(Window.orderBy(F.desc("hour"))))
    first = F.coalesce(F.max(F.when(F.col("so_far") >= n, F.col("hour"))), F.min("hour"))
    start = hours.agg(F.timestamp_micros(first * F.lit(3_600_000_000))).scalar()
    return trades.filter(F.col("timestamp") >= start)


def drill_to_detail(trades: DataFrame, bucket, symbol: str, width="1 minute") -> DataFrame:
    """The rows behind one candle cell: that symbol and bucket's time span."""
    from tickmetrics.functions.timefns import to_micros, to_timestamp_literal

    start = to_timestamp_literal(bucket)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(to_micros(width)))
    return trades.filter(
        (F.col("symbol") == symbol) & (F.col("timestamp") >= start) & (F.col("timestamp") < end)
    )


def drill_by(detail: DataFrame, dimension: str = "strategy") -> DataFrame:
    """Regroup the rows of one cell by another dimension."""
    return detail.groupBy(F.col(dimension).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.sum(_notional()).alias("notional"),
    )


def restrict_rows(df: DataFrame, grants: DataFrame, role: str, key: str = "symbol") -> DataFrame:
    """Rows whose ``key`` is granted to ``role``; no grant means no rows.

    A left-semi join never repeats rows for a grant listed twice.  The grants
    side is filtered to one role and de-duplicated, a small table; the
    optimizer broadcasts it when its size estimate is under the threshold
    and falls back to a shuffle join otherwise.
    """
    g = grants.filter(F.col("role") == role).select(key).distinct()
    return df.join(g, key, "left_semi")
