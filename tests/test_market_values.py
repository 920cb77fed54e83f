"""Market aggregates on a few hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tickmetrics.operators import market as M
from tickmetrics.plans import market
from tickmetrics.sources.tables import SCHEMAS
from tests.conftest import data_dir

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def _trades(spark, rows):
    """Rows of (seconds, symbol, side, price, quantity)."""
    names = [f.name for f in SCHEMAS["trades"].fields]
    full = [
        {"trade_id": i, "timestamp": T0 + dt.timedelta(seconds=s), "symbol": symbol, "side": side,
         "price": price and D(price), "quantity": quantity and D(quantity)}
        for i, (s, symbol, side, price, quantity) in enumerate(rows)
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], SCHEMAS["trades"])


def test_trading_summary(spark):
    t = _trades(spark, [(0, "A", "buy", "10", "1"), (60, "A", "sell", "20", "2"), (70, "A", "buy", "40", "0.5"), (80, "A", "buy", None, "3")])
    row = M.trading_summary(t).first()
    assert (row["buy_count"], row["sell_count"], row["buy_volume"], row["sell_volume"]) == (3, 1, D("4.5"), D(2))
    assert (row["notional_volume"], row["avg_price"], row["median_price"]) == (D(70), pytest.approx(70 / 3), 20.0)


def test_fill_rate(spark):
    rows = [("filled", 10.0), ("filled", None), ("partially_filled", 99.0), ("cancelled", None), ("open", None), ("rejected", None)]
    orders = spark.createDataFrame([(T0, "limit", s, f) for s, f in rows], "created_at timestamp, order_type string, status string, fill_time_ms double")
    row = M.fill_rate(orders).first()
    assert tuple(row)[2:] == (6, 2, 1, 1, D("33.33"), 10.0)


def test_volume_profile_bins(spark):
    t = _trades(spark, [
        (0, "DOGE-USDT", "buy", "0.16360000", "1"), (1, "DOGE-USDT", "buy", "0.16358799", "2"),
        (2, "ETH-BTC", "buy", "0.05", "4"), (3, "ETH-BTC", "sell", "0.0500049", "8"), (4, "ETH-BTC", "sell", None, "8"),
    ])
    got = {(r["symbol"], r["price_bin"]): r["volume"] for r in M.volume_profile(t).collect()}
    # Bins of 0.00001636 and 0.000005: 10000 and 9999 of them below the prices.
    assert got == {
        ("DOGE-USDT", D("0.16360000")): 1, ("DOGE-USDT", D("0.16358364")): 2, ("ETH-BTC", D("0.05000000")): 12,
    }
    coarse = {(r["symbol"], r["price_bin"]): r["volume"] for r in M.volume_profile(t, {"DOGE-USDT": "0.1"}).collect()}
    assert coarse[("DOGE-USDT", D("0.1"))] == 3 and coarse[("ETH-BTC", D("0.05"))] == 12


def test_pivot_holds_all_volume(spark):
    root = data_dir("sf0.001")
    total = market._trades(spark, root, symbols=["BTC-USDT"]).filter("price is not null").agg({"quantity": "sum"}).first()[0]
    for tick in (None, "0.5"):
        wide = market.price_time_pivot(spark, root, tick=tick)
        assert sum(v for r in wide.collect() for v in r[1:] if v is not None) == total
    with pytest.raises(ValueError, match="price bins"):
        market.price_time_pivot(spark, root, tick="0.5", max_columns=10)


def test_hourly_volume_type(spark):
    assert dict(market.ohlcv_hourly(spark, data_dir("sf0.001")).dtypes)["volume"] == "decimal(28,8)"


def test_compare_strategies(spark):
    # Made-up trades of three strategies, and one trade without a strategy.
    rows = [("a", 10, 2, 1, 5.0), ("a", 10, 1, 3, None), ("b", 20, 1, -4, 9.0), ("c", 5, 2, None, None), (None, 9, 9, 9, 9.0)]
    trades = spark.createDataFrame(rows, "strategy string, price int, quantity int, pnl int, latency_ms double").selectExpr(
        "strategy", *[f"cast({c} as decimal(18,8)) {c}" for c in ("price", "quantity", "pnl")], "latency_ms"
    )
    got = [tuple(r) for r in M.compare_strategies(trades).orderBy("strategy").collect()]
    assert got == [
        ("a", D(4), 2, D(30), 5.0, 1.0, 1.0, 1.0, 0.0),
        ("b", D(-4), 1, D(20), 9.0, 0.0, 0.0, 0.5, 1.0),
        ("c", None, 1, D(10), None, None, 0.0, 0.0, None),
    ]


def test_drill_by(spark):
    t = _trades(spark, [(0, "A", "buy", "10", "1"), (1, "A", "buy", None, "2"), (2, "A", "sell", "3", None), (3, "A", None, "2", "2")])
    got = {tuple(r) for r in M.drill_by(t, "side").collect()}
    assert got == {("buy", 2, D(3), D(10)), ("sell", 1, None, None), (None, 1, D(2), D(4))}


def test_normalize_heatmap(spark):
    cells = spark.createDataFrame([(1, "x", 10), (2, "x", 30), (3, "x", 15), (4, "x", None), (1, "flat", 7), (2, "flat", 7)], "t int, level string, q int")
    got = {(r["level"], r["t"]): r["scaled"] for r in M.normalize_heatmap(cells, "t", ["level"], "q").collect()}
    assert got == {("x", 1): 0.0, ("x", 2): 1.0, ("x", 3): 0.25, ("x", 4): None, ("flat", 1): None, ("flat", 2): None}


@pytest.mark.parametrize("n, first", [(1, 4), (2, 4), (3, 2), (4, 2), (5, 0), (99, 0), (0, None)])
def test_newest_hours_hold_enough_distinct_trades(spark, n, first):
    t = _trades(spark, [(3600 * h, "A", "buy", "1", "1") for h in (0, 0, 2, 2, 4, 4)])
    repeated = t.unionByName(t.filter("trade_id > 3")).unionByName(t.filter("trade_id > 3"))
    got = M.newest_hours(repeated, n).select("trade_id").distinct().count()
    assert got == (0 if first is None else 6 - first)
    assert M.newest_hours(t.filter("false"), n).count() == 0
