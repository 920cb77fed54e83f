"""Positions against units matched one by one, and what the price move model may know."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickmetrics.operators import market as M
from tickmetrics.operators import price_moves
from tickmetrics.plans import market
from tickmetrics.sources.tables import read_table
from tests.conftest import data_dir, same_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_features_use_nothing_later(spark):
    root = data_dir("sf0.01")
    spreads, trades = M.spreads(read_table(spark, root, "orderbook_snapshots")), market._trades(spark, root)
    until = F.timestamp_micros(F.lit(int(START.timestamp() + 43_200) * 1_000_000))
    early = F.col("at") <= F.unix_micros(until)
    whole = price_moves.quote_features(spreads, trades).filter(early)
    cut = price_moves.quote_features(spreads.filter(F.col("timestamp") <= until), trades.filter(F.col("timestamp") <= until))
    ok, why = same_rows([tuple(r) for r in whole.collect()], [tuple(r) for r in cut.collect()])
    assert ok and cut.count() > 50, why


def test_price_moves_are_scored_by_a_stored_model(spark, tmp_path):
    path = str(tmp_path / "model")
    rows = market.price_move_model(spark, data_dir("sf0.1"), model_path=path).collect()
    share = sum(r["rose"] for r in rows) / len(rows)
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert sum((r["probability"] - r["rose"]) ** 2 for r in rows) / len(rows) <= share * (1 - share) + 0.02
    assert len(PipelineModel.load(path).stages) == 3
