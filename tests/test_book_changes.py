"""Order-book level changes against a brute force over every snapshot."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from tickmetrics.operators import market as M
from tickmetrics.plans import market
from tickmetrics.sources.tables import read_table
from tests.conftest import data_dir, same_rows


def _brute(pdf):
    """Each level's summed quantity at every snapshot of its symbol (0 when
    absent), compared between consecutive snapshots."""
    out = set()
    for symbol, g in pdf.groupby("symbol"):
        times = sorted(g["timestamp"].unique())
        qty = {}
        for r in g.itertuples():
            key = (r.side, r.price_level, r.timestamp)
            qty[key] = qty.get(key, Decimal(0)) + (r.quantity if r.quantity is not None else Decimal(0))
        levels = {(s, p) for s, p, _ in qty}
        for side, level in levels:
            for before, now in zip(times, times[1:]):
                a = qty.get((side, level, before), Decimal(0))
                b = qty.get((side, level, now), Decimal(0))
                if a != b:
                    out.add((symbol, side, str(level), str(now), str(a.normalize()), str(b.normalize())))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk_us", [M.FLOW_CHUNK_US, 1_000_000])
def test_book_changes_match_brute_force(spark, monkeypatch, scale, chunk_us):
    # One-second chunks put a chunk edge between most snapshots.
    monkeypatch.setattr(M, "FLOW_CHUNK_US", chunk_us)
    root = data_dir(scale)
    book = read_table(spark, root, "orderbook_snapshots").select("symbol", "timestamp", "side", "price_level", "quantity")
    want = _brute(book.toPandas())
    got = {
        (r["symbol"], r["side"], str(r["price_level"]), str(r["timestamp"]),
         str(r["prev_quantity"].normalize()), str(r["quantity"].normalize()))
        for r in market.book_changes(spark, root).collect()
    }
    assert want and got == want


BOOK = "symbol string, timestamp timestamp, side string, price_level decimal(18,8), quantity decimal(18,8)"


def _at(minute):
    return dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_book_changes_of_odd_rows(spark):
    price, one, two = Decimal(5), Decimal(1), Decimal(2)
    rows = [
        # A level given twice in a snapshot is summed, and one without any quantity counts as 0.
        ("a", _at(0), "bid", price, one), ("a", _at(0), "bid", price, one), ("a", _at(1), "bid", price, two), ("a", _at(61), "bid", price, None),
        # Without a side or price a level is followed within the hour, and begins anew in the next.
        ("a", _at(0), None, price, one), ("a", _at(1), None, price, one), ("a", _at(61), None, price, one),
        ("a", _at(0), "ask", None, one), ("a", _at(1), "ask", None, two),
        # Rows without a symbol or time belong to no snapshot.
        (None, _at(0), "bid", price, one), (None, _at(1), "bid", price, two), ("a", None, "bid", price, one),
        ("b", _at(0), "bid", price, one),
    ]
    found = M.book_changes(spark.createDataFrame(rows, BOOK)).select("symbol", "side", "price_level", "timestamp", "prev_quantity", "quantity")
    one_minute, next_hour = _at(1).replace(tzinfo=None), _at(61).replace(tzinfo=None)
    ok, why = same_rows([tuple(r) for r in found.collect()], [
        ("a", "bid", 5.0, next_hour, 2.0, 0.0),
        ("a", None, 5.0, next_hour, 1.0, 0.0), ("a", None, 5.0, next_hour, 0.0, 1.0),
        ("a", "ask", None, one_minute, 1.0, 2.0), ("a", "ask", None, next_hour, 2.0, 0.0),
    ])
    assert ok, why
    assert M.book_changes(spark.createDataFrame([], BOOK)).collect() == []


def test_sorted_book_changes_shuffle_the_book_once(spark):
    plan = market.book_changes(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange ", plan)) == 1
