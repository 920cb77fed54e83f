"""Market table loading, the published dashboard datasets, shared filters and
parameterised SQL over those datasets."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.functions.timefns import floor_div, time_bucket, to_timestamp_literal
from tickmetrics.operators import market as M
from tickmetrics.operators.storage import utc_day
from tickmetrics.operators.versioned import Change, Store
from tickmetrics.plans import market as plans
from tickmetrics.session import cut_lineage, new_subdir, shared_dir, stored
from tickmetrics.sources.tables import SCHEMAS, distinct_rows, read_table

# Per market table: time column, identity columns (None = whole row, [] =
# keep every row) and the columns a usable row must have.
MARKET_TABLES = {
    "trades": ("timestamp", ["trade_id"], ["price", "quantity"]),
    "orderbook_snapshots": ("timestamp", [], ["quantity"]),
    "exchange_orders": ("created_at", None, []),
    "pipeline_metrics": ("timestamp", None, ["latency_ms"]),
}


def _one_per_key(raw: DataFrame, keys: list[str] | None) -> DataFrame:
    """Repeats removed in one shuffle, with ``n`` = copies delivered."""
    cols = raw.columns
    if keys == []:
        return raw.withColumn("n", F.lit(1).cast("long"))
    if keys is None:
        return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    rest = [c for c in cols if c not in keys]
    return raw.groupBy(*keys).agg(
        F.first(F.struct(*rest)).alias("r"), F.count(F.lit(1)).alias("n")
    ).select(*keys, *[F.col("r." + c).alias(c) for c in rest], "n").select(*cols, "n")


def load_market_table(spark: SparkSession, root: str, name: str, out: str) -> DataFrame:
    """Clean one market table into ``out/<name>`` and ``out/quarantine/<name>``.

    Returns its one-row tally.  The de-duplicated rows are checkpointed once
    to the shared folder, then both outputs and the tally read that copy.
    """
    ts, keys, required = MARKET_TABLES[name]
    one = _one_per_key(read_table(spark, root, name), keys)
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required], F.lit(False))
    reason = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")) for c in required]) if required else F.lit("")
    flagged = cut_lineage(one.withColumn("bad", bad).withColumn("reason", reason))
    cols = [f.name for f in SCHEMAS[name].fields]
    clean = flagged.filter(~F.col("bad")).select(*cols).withColumn("day", utc_day(F.col(ts)))
    clean.sortWithinPartitions("day").write.mode("errorifexists").partitionBy("day").parquet(f"{out}/{name}")
    flagged.filter("bad").select(*cols, "reason").write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
    return flagged.agg(
        F.sum("n").alias("rows_in"),
        F.sum(F.col("n") - 1).alias("duplicates"),
        F.count_if("bad").alias("quarantined"),
        F.count_if(~F.col("bad")).alias("rows_out"),
    ).select(F.lit(name).alias("table"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                           for c in ("rows_in", "duplicates", "quarantined", "rows_out")])


def load_market_tables(spark, root, out=None) -> DataFrame:
    """Typed load of the four market tables into clean day-partitioned tables."""
    path = out or new_subdir(shared_dir(spark), "market-tables")
    tallies = [load_market_table(spark, root, name, path) for name in MARKET_TABLES]
    rows = [r for t in tallies for r in t.collect()]
    return spark.createDataFrame(rows, "table string, rows_in bigint, duplicates bigint, quarantined bigint, rows_out bigint")


# --- published datasets ----------------------------------------------------------------

def market_datasets(spark, root) -> dict[str, DataFrame]:
    """The six dashboard datasets as lazy DataFrames, with no row cap."""
    book = read_table(spark, root, "orderbook_snapshots")
    depth = (
        book.withColumn("time_bucket", F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(1_000_000))))
        .groupBy("symbol", "time_bucket", "price_level", "side").agg(F.sum("quantity").alias("total_quantity"))
    )
    return {
        "trades_raw": plans._trades(spark, root),
        "ohlcv_1m": M.ohlcv(plans._trades(spark, root), "1 minute"),
        "ohlcv_1h": M.rollup_ohlcv(M.ohlcv(plans._trades(spark, root), "1 minute"), "1 hour"),
        "orderbook_depth": depth,
        "latency_metrics": read_table(spark, root, "pipeline_metrics"),
        "orders_summary": M.fill_rate(plans._orders(spark, root), "5 minutes"),
    }


def _hour(ts: str) -> Column:
    """Hours since the epoch, by which stored datasets are divided; -1 for rows without a time."""
    return F.coalesce(floor_div(F.unix_micros(ts), 3_600_000_000), F.lit(-1))


def _store_datasets(change: Change, tables: dict[str, DataFrame]) -> None:
    """Bring the hours up to date into which rows of the four market ``tables`` fall, in all datasets that come from them.

    Candles and order counts are made anew from the stored rows of those hours.
    Depth is a sum, to which that of the new rows is added.  The new rows, which may be
    costly to make, are read once.
    """
    def merge(name: str, new: DataFrame, ts: str, settle: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[int]]:
        if not change.before.get(name):
            return change.write(name, settle(new), _hour(ts)), change.parts[name]
        new = stored(new, f"new-{name}")
        hours = [r["hour"] for r in new.select(_hour(ts).alias("hour")).distinct().collect()]
        old = change.earlier(name, hours)
        return change.write(name, settle(new if old is None else old.unionByName(new)), _hour(ts), hours), hours

    trades, hours = merge("trades_raw", tables["trades"], "timestamp", lambda rows: distinct_rows(rows, "trades"))
    minutes = change.write("ohlcv_1m", M.ohlcv(trades, "1 minute"), _hour("bucket"), hours)
    change.write("ohlcv_1h", M.rollup_ohlcv(minutes, "1 hour"), _hour("bucket"), hours)
    level = ["symbol", "time_bucket", "price_level", "side"]
    depth = tables["orderbook_snapshots"].select(time_bucket("1 second", "timestamp").alias("time_bucket"), "symbol", "price_level", "side", F.col("quantity").cast("decimal(28,8)").alias("total_quantity"))
    merge("orderbook_depth", depth, "time_bucket", lambda rows: rows.groupBy(*level).agg(F.sum("total_quantity").cast("decimal(28,8)").alias("total_quantity")))
    merge("latency_metrics", tables["pipeline_metrics"], "timestamp", lambda rows: rows)
    orders, hours = merge("exchange_orders", tables["exchange_orders"], "created_at", lambda rows: distinct_rows(rows, "exchange_orders"))
    change.write("orders_summary", M.fill_rate(orders, "5 minutes"), _hour("bucket"), hours)


def refresh_datasets(spark: SparkSession, path: str, delivery: str, tables: dict[str, DataFrame]) -> None:
    """Apply one delivery of new rows of the market tables to the datasets stored at ``path``.

    Only the hours that the rows fall into are read and written.  A delivery whose id was
    applied before changes nothing, and one that stopped halfway can be made again.
    """
    store = Store(spark, path)
    if not store.is_applied(delivery):
        change = Change(store, delivery)
        _store_datasets(change, tables)
        change.commit()


def open_datasets(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The stored datasets by name, also as views of this session; all are of the same delivery."""
    store = Store(spark, path)
    folders = store.snapshot()
    found = {name: rows for name in TIME_COLUMNS if (rows := store.read(name, folders.get(name, {}))) is not None}
    for name, rows in found.items():
        rows.createOrReplaceTempView(name)
    return found


def dataset_hours(datasets: dict[str, DataFrame]) -> DataFrame:
    """Rows and summed quantity of every dataset per hour, to see whether one lacks something."""
    summed = {"trades_raw": "quantity", "ohlcv_1m": "volume", "ohlcv_1h": "volume", "orderbook_depth": "total_quantity", "orders_summary": "total_orders"}
    parts = [
        rows.groupBy(F.lit(name).alias("dataset"), time_bucket("1 hour", TIME_COLUMNS[name]).alias("hour")).agg(
            F.count("*").alias("row_count"), F.sum(F.col(summed[name]) if name in summed else F.lit(None)).cast("decimal(38,8)").alias("total")
        ) for name, rows in datasets.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_market_datasets(spark, root, out=None) -> DataFrame:
    """Store the six datasets anew at ``out``, replacing an earlier version, and report their row counts.

    Later sessions find them by name with :func:`open_datasets`.  Each call writes new
    folders and switches to them last, so readers of an earlier version are not disturbed.
    """
    path = out or new_subdir(shared_dir(spark), "datasets")
    change = Change(Store(spark, path), f"published-{uuid.uuid4().hex}", afresh=True)
    _store_datasets(change, {name: read_table(spark, root, name) for name in MARKET_TABLES})
    change.commit()
    datasets = open_datasets(spark, path)
    counts = [
        (datasets[name].agg(F.count("*").alias("row_count")) if name in datasets else spark.range(1).select(F.lit(0).cast("long").alias("row_count")))
        .select(F.lit(name).alias("dataset"), "row_count") for name in TIME_COLUMNS
    ]
    return reduce(DataFrame.unionByName, counts)


# --- shared filters ------------------------------------------------------------------------

TIME_COLUMNS = {
    "trades_raw": "timestamp",
    "ohlcv_1m": "bucket",
    "ohlcv_1h": "bucket",
    "orderbook_depth": "time_bucket",
    "latency_metrics": "timestamp",
    "orders_summary": "bucket",
}


def apply_filters(datasets: dict[str, DataFrame], symbols=None, start=None, end=None, strategies=None,
                  cross_filters: dict[str, list] | None = None,
                  exclusions: dict[str, list[str]] | None = None) -> dict[str, tuple[DataFrame, list[str]]]:
    """Apply shared selections to every dataset that has the column.

    Filters are named ``symbol``, ``time``, ``strategy`` and
    ``cross:<column>``; ``exclusions`` removes named filters from a dataset.
    An empty selection is no filter.  Returns each filtered dataset with the
    names of the filters applied to it.
    """
    out = {}
    for name, df in datasets.items():
        skip = set((exclusions or {}).get(name, []))
        applied = []
        preds: list[Column] = []
        if symbols and "symbol" in df.columns and "symbol" not in skip:
            preds.append(F.col("symbol").isin(list(symbols)))
            applied.append("symbol")
        tcol = TIME_COLUMNS.get(name)
        if (start or end) and tcol in df.columns and "time" not in skip:
            if start:
                preds.append(F.col(tcol) >= to_timestamp_literal(start))
            if end:
                preds.append(F.col(tcol) < to_timestamp_literal(end))
            applied.append("time")
        if strategies and "strategy" in df.columns and "strategy" not in skip:
            preds.append(F.col("strategy").isin(list(strategies)))
            applied.append("strategy")
        for col, values in (cross_filters or {}).items():
            key = "cross:" + col
            if values and col in df.columns and key not in skip:
                preds.append(F.col(col).isin(list(values)))
                applied.append(key)
        filtered = df.filter(reduce(lambda a, b: a & b, preds)) if preds else df
        out[name] = (filtered, applied)
    return out


def cross_filtered_datasets(spark, root, symbols=("BTC-USDT", "ETH-USDT"),
                            start="2026-03-02T08:00:00Z", end="2026-03-02T16:00:00Z",
                            strategies=("maker", "momentum"), cross_filters=None, exclusions=None) -> DataFrame:
    """Row counts of every dataset under shared filters and a chart cross-filter.

    Default: two symbols, an eight-hour window, two strategies, a chart
    cross-filter on buy trades, and the hourly candles exempt from the time
    filter.  The order book's sides are bids and asks, so the cross-filter
    leaves it out.
    """
    cross = cross_filters if cross_filters is not None else {"side": ["buy"]}
    excl = exclusions if exclusions is not None else {"ohlcv_1h": ["time"], "orderbook_depth": ["cross:side"]}
    filtered = apply_filters(market_datasets(spark, root), list(symbols), start, end, list(strategies), cross, excl)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), F.lit(",".join(applied)).alias("filters"), "row_count"
        )
        for name, (df, applied) in filtered.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- parameterised SQL ---------------------------------------------------------------------

TIME_BUCKET_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width INTERVAL DAY TO SECOND, ts TIMESTAMP) "
    "RETURNS TIMESTAMP RETURN timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), "
    "unix_micros(TIMESTAMP'1970-01-01 00:00:00Z' + width)))"
)

DEFAULT_SQL = """
SELECT time_bucket(INTERVAL '5' MINUTE, timestamp) AS bucket, symbol,
       count(*) AS trades,
       sum(quantity) AS volume,
       sum(price * quantity) / sum(quantity) AS vwap
FROM trades_raw
WHERE timestamp >= :start AND timestamp < :end AND array_contains(:symbols, symbol)
GROUP BY 1, 2
ORDER BY bucket DESC, symbol
"""


def sql_over(spark: SparkSession, datasets: dict[str, DataFrame], text: str, params: dict) -> DataFrame:
    """Run user SQL with bound parameters over the datasets as views, with a
    callable ``time_bucket(width, ts)``.  Values are bound, never spliced."""
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)
    spark.sql(TIME_BUCKET_SQL)
    return spark.sql(text, args=params)


def sql_over_datasets(spark, root, text: str = DEFAULT_SQL, params: dict | None = None) -> DataFrame:
    """Parameterised SQL over the published market datasets (default: 5-minute
    volume and VWAP per symbol over a bound time range and symbol list)."""
    import datetime as dt

    bound = params or {
        "start": dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc),
        "end": dt.datetime(2026, 3, 3, 0, 0, tzinfo=dt.timezone.utc),
        "symbols": F.array(F.lit("BTC-USDT"), F.lit("ETH-USDT"), F.lit("SOL-USDT")),
    }
    return sql_over(spark, market_datasets(spark, root), text, bound)
