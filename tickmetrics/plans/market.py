"""Market dashboard jobs: read the tables under ``root`` and run one operator.

Each job takes ``(spark, root, **parameters)`` and returns a lazy DataFrame
with the documented columns.  Time and symbol filters are applied to the raw
scan before repeats are removed, so they reach Parquet as pushed filters.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.functions.timefns import filter_in, time_range, to_micros
from tickmetrics.operators import execution as X
from tickmetrics.operators import market as M
from tickmetrics.operators import price_moves as P
from tickmetrics.session import new_subdir, shared_dir, stored
from tickmetrics.sources.tables import distinct_rows, read_table

TRADE_COLUMNS = ["trade_id", "timestamp", "symbol", "side", "price", "quantity", "latency_ms", "pnl", "strategy"]
DEFAULT_SYMBOL = "BTC-USDT"
DEFAULT_CELL = "2026-03-02T10:00:00Z"


def _trades(spark, root, start=None, end=None, symbols=None) -> DataFrame:
    df = read_table(spark, root, "trades")
    df = filter_in(time_range(df, "timestamp", start, end), "symbol", symbols)
    return distinct_rows(df, "trades")


def _orders(spark, root, start=None, end=None) -> DataFrame:
    df = time_range(read_table(spark, root, "exchange_orders"), "created_at", start, end)
    return distinct_rows(df, "exchange_orders")


def ohlcv_candles(spark: SparkSession, root: str, start=None, end=None, symbols=None, width="1 minute") -> DataFrame:
    """Candles per bucket and symbol, newest first."""
    out = M.ohlcv(_trades(spark, root, start, end, symbols), width)
    return out.orderBy(F.col("bucket").desc(), "symbol")


def ohlcv_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles rolled up from one-minute candles."""
    minute = M.ohlcv(_trades(spark, root), "1 minute")
    return M.rollup_ohlcv(minute, "1 hour").orderBy(F.col("bucket").desc(), "symbol")


def orderbook_depth(spark, root, start=None, end=None, symbol=DEFAULT_SYMBOL, width="1 second") -> DataFrame:
    """Depth heatmap input for one symbol, ascending in time."""
    book = time_range(read_table(spark, root, "orderbook_snapshots"), "timestamp", start, end)
    book = book.filter(F.col("symbol") == symbol)
    return M.orderbook_depth(book, width).orderBy("time_bucket", "price_level", "side")


def latency_distribution(spark, root, start=None, end=None) -> DataFrame:
    """Frequency of each exact order latency."""
    m = read_table(spark, root, "pipeline_metrics").filter(F.col("metric_type") == "order_latency")
    m = time_range(m, "timestamp", start, end).dropDuplicates()
    return M.latency_distribution(m).orderBy(F.col("latency_ms").asc_nulls_last())


def trading_summary(spark, root, start=None, end=None) -> DataFrame:
    """Hourly trading summary per symbol with exact median."""
    return M.trading_summary(_trades(spark, root, start, end)).orderBy(F.col("hour").desc(), "symbol")


def trading_summary_approx(spark, root, start=None, end=None, accuracy: int = 10000) -> DataFrame:
    """Hourly trading summary with an approximate median price."""
    out = M.trading_summary(_trades(spark, root, start, end), exact_median=False, accuracy=accuracy)
    return out.orderBy(F.col("hour").desc(), "symbol")


def fill_rate(spark, root, start=None, end=None, width="5 minutes") -> DataFrame:
    """Order execution quality per bucket and order type."""
    return M.fill_rate(_orders(spark, root, start, end), width).orderBy(F.col("bucket").desc(), "order_type")


def kpi_totals(spark, root, start=None, end=None) -> DataFrame:
    """One row: total PnL, trade count, fill rate, mean order latency."""
    lat = read_table(spark, root, "pipeline_metrics").filter(F.col("metric_type") == "order_latency")
    lat = time_range(lat, "timestamp", start, end).dropDuplicates()
    return M.kpi_totals(_trades(spark, root, start, end), _orders(spark, root, start, end), lat)


def kpi_trend(spark, root, grain="1 hour") -> DataFrame:
    """PnL and trade count per bucket."""
    return M.kpi_trend(_trades(spark, root), grain).orderBy("bucket")


def pnl_period_over_period(spark, root, offset="1 hour") -> DataFrame:
    """Hourly PnL per symbol beside the PnL one offset earlier."""
    from tickmetrics.functions.timefns import time_bucket

    hourly = (
        _trades(spark, root)
        .withColumn("hour", time_bucket("1 hour", "timestamp"))
        .groupBy("hour", "symbol")
        .agg(F.sum("pnl").alias("pnl"))
    )
    out = M.period_over_period(hourly, ["symbol"], "hour", "pnl", to_micros(offset))
    return out.select("hour", "symbol", "pnl", "prev_pnl", "change", "pct_change").orderBy("hour", "symbol")


def price_volume(spark, root, width="1 minute", price="close") -> DataFrame:
    """Price series beside summed volume per bucket and symbol."""
    return M.price_volume(_trades(spark, root), width, price).orderBy("bucket", "symbol")


def latency_histogram(spark, root, bins: int = 50) -> DataFrame:
    """Equal-width histogram of trade latency."""
    return M.histogram(_trades(spark, root), "latency_ms", bins).orderBy("bin")


def book_spreads(spark, root) -> DataFrame:
    """Best bid, best ask and spread per snapshot."""
    return M.spreads(read_table(spark, root, "orderbook_snapshots")).orderBy("symbol", "timestamp")


def price_box_stats(spark, root) -> DataFrame:
    """Box-plot figures of trade prices per symbol."""
    return M.box_stats(_trades(spark, root), "price", "symbol").orderBy("symbol")


def strategy_breakdown(spark, root) -> DataFrame:
    """Trade counts and notional by strategy and symbol with subtotals."""
    return M.breakdown(_trades(spark, root)).orderBy(F.col("level").desc(), "strategy", "symbol")


def volume_profile(spark, root, ticks=None, width=None) -> DataFrame:
    """Traded volume per price bin per symbol (optionally per bucket)."""
    return M.volume_profile(_trades(spark, root), ticks, width).orderBy("symbol", "bucket", "price_bin")


def price_time_pivot(spark, root, symbol=DEFAULT_SYMBOL, tick=None, width="1 minute", max_bins: int = 200,
                     max_columns: int = 5000) -> DataFrame:
    """Time by price-bin matrix of volume for one symbol.

    The bin size defaults to the symbol's price range split into at most
    ``max_bins`` whole ticks.  Every bin with trades has its column; a ``tick``
    that would make more than ``max_columns`` of them is an error.
    """
    t = _trades(spark, root, symbols=[symbol])
    if tick is None:
        r = t.agg(F.min("price").alias("lo"), F.max("price").alias("hi")).first()
        if r is None or r["lo"] is None:
            return M.pivot_volume(t, [], "1", width)
        span = float(r["hi"] - r["lo"])
        tick = _nice_tick(span / max_bins) if span > 0 else 1.0
    found = t.filter(F.col("price").isNotNull()).select(M.price_bin(F.lit(str(tick))).alias("b")).distinct()
    bins = found.orderBy("b").limit(max_columns + 1).collect()
    if len(bins) > max_columns:
        raise ValueError(f"a tick of {tick} makes {found.count()} price bins; at most {max_columns} can be columns")
    return M.pivot_volume(t, [r["b"] for r in bins], tick, width).orderBy("bucket")


def _nice_tick(raw: float) -> float:
    """Round a bin size up to 1, 2 or 5 times a power of ten."""
    import math

    exp = math.floor(math.log10(raw))
    for m in (1, 2, 5, 10):
        if m * 10 ** exp >= raw:
            return round(m * 10 ** exp, 8)
    return 10 ** (exp + 1)


def compare_strategies(spark, root) -> DataFrame:
    """Per-strategy measures with 0-1 scaled copies."""
    return M.compare_strategies(_trades(spark, root)).orderBy("strategy")


def side_flows(spark, root) -> DataFrame:
    """Consecutive side transitions per symbol."""
    return M.side_flows(_trades(spark, root)).orderBy("symbol", "source", "target")


def book_changes(spark, root) -> DataFrame:
    """Snapshot times at which a level's quantity changed."""
    out = M.book_changes(read_table(spark, root, "orderbook_snapshots"))
    return out.orderBy("symbol", "side", "price_level", "timestamp")


def heatmap_normalize(spark, root, symbol=DEFAULT_SYMBOL, width="1 second") -> DataFrame:
    """Depth cells min-max scaled within each price-level row."""
    cells = orderbook_depth(spark, root, symbol=symbol, width=width)
    out = M.normalize_heatmap(cells, "time_bucket", ["price_level", "side"], "total_quantity")
    return out.orderBy("time_bucket", "price_level", "side")


def latest_trades(spark, root, n: int = 100) -> DataFrame:
    """The n most recent trades, newest first."""
    newest = M.newest_hours(read_table(spark, root, "trades"), n)
    return M.latest(distinct_rows(newest, "trades"), n).select(*TRADE_COLUMNS)


def drill_to_detail(spark, root, bucket=DEFAULT_CELL, symbol=DEFAULT_SYMBOL, width="1 minute") -> DataFrame:
    """The trades behind one candle cell."""
    raw = M.drill_to_detail(read_table(spark, root, "trades"), bucket, symbol, width)
    return distinct_rows(raw, "trades").select(*TRADE_COLUMNS).orderBy("timestamp", "trade_id")


def drill_by(spark, root, bucket=DEFAULT_CELL, symbol=DEFAULT_SYMBOL, width="1 minute", dimension="strategy") -> DataFrame:
    """One candle cell regrouped by strategy or side."""
    if dimension not in ("strategy", "side"):
        raise ValueError("dimension must be strategy or side")
    detail = distinct_rows(M.drill_to_detail(read_table(spark, root, "trades"), bucket, symbol, width), "trades")
    return M.drill_by(detail, dimension).orderBy(F.col("value").asc_nulls_first())


def restrict_rows_by_grants(spark, root, role="desk_alt") -> DataFrame:
    """Trades visible to one role under the symbol grants."""
    grants = read_table(spark, root, "symbol_grants")
    return M.restrict_rows(_trades(spark, root), grants, role).select(*TRADE_COLUMNS)


def trade_markouts(spark, root, horizons_s=(0, 1, 10, 60)) -> DataFrame:
    """How the mid price stood against the trades of each symbol and strategy at once and some seconds later."""
    quotes = X.mid_quotes(M.spreads(read_table(spark, root, "orderbook_snapshots")))
    return X.markouts(_trades(spark, root), quotes, horizons_s).orderBy("symbol", "strategy", "horizon_s")


def strategy_drawdowns(spark, root) -> DataFrame:
    """The worst fall of each strategy's running PnL from its earlier high, and when it recovered."""
    return X.drawdowns(_trades(spark, root)).orderBy("strategy")


def return_correlations(spark, root, width="1 minute") -> DataFrame:
    """Correlation of price returns between every two symbols."""
    candles = M.ohlcv(_trades(spark, root), width)
    return X.correlations(X.log_returns(candles, width)).orderBy("symbol_a", "symbol_b")


def feed_gaps(spark, root, max_silence="60s") -> DataFrame:
    """Stretches in which a symbol's trades or order book went silent."""
    trades = _trades(spark, root).select(F.lit("trades").alias("feed"), "symbol", "timestamp")
    book = read_table(spark, root, "orderbook_snapshots").select("symbol", "timestamp").distinct()
    events = trades.unionByName(book.select(F.lit("orderbook_snapshots").alias("feed"), "symbol", "timestamp"))
    return X.silent_stretches(events, max_silence).orderBy("feed", "symbol", "gap_start")


def position_pnl(spark, root) -> DataFrame:
    """Open position, realised and unrealised profit of every strategy in each symbol."""
    return X.positions(_trades(spark, root)).orderBy("strategy", "symbol")


def price_move_model(spark, root, horizon="10s", model_path=None) -> DataFrame:
    """Learn from the first four fifths of the time whether prices rise, and score the quotes of the last.

    The model is stored at ``model_path``, where ``PipelineModel.load`` finds it.
    """
    spreads = M.spreads(read_table(spark, root, "orderbook_snapshots"))
    quotes = stored(P.with_outcome(P.quote_features(spreads, _trades(spark, root)), horizon), "quotes")
    ends = X.mid_quotes(spreads).agg(F.min("at").alias("from"), F.max("at").alias("to")).first()
    if ends["from"] is None:
        return quotes.select("symbol", F.timestamp_micros("at").alias("timestamp"), "rose", F.lit(0.0).alias("probability"))
    # Rounded up, as times are whole microseconds.
    split = ends["from"] - (ends["from"] - ends["to"]) * 4 // 5
    path = model_path or new_subdir(shared_dir(spark), "price-move-model")
    known = quotes.filter(F.col("at") + to_micros(horizon) < split)
    if known.isEmpty():
        raise ValueError("no quote has a known outcome before the last fifth of the time")
    P.fit(known).write().save(path)
    scored = P.score(PipelineModel.load(path), quotes.filter(F.col("at") >= split))
    return scored.select("symbol", F.timestamp_micros("at").alias("timestamp"), "rose", "probability").orderBy("symbol", "timestamp")


def missed_fills(spark, root) -> DataFrame:
    """What waiting longer would have filled: when the market next traded at the price of each order given up."""
    return X.missed_fills(_orders(spark, root), _trades(spark, root)).orderBy("order_id")
