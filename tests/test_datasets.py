"""Stored datasets after deliveries in any order, against a rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickmetrics.operators.versioned import Change, Store
from tickmetrics.plans import datasets
from tickmetrics.sources.tables import read_table
from tests.conftest import data_dir, same_rows


def contents(found):
    return {name: [tuple(r) for r in df.select(sorted(df.columns)).collect()] for name, df in found.items()}


def assert_same(got, want):
    assert set(got) == set(want)
    for name in want:
        ok, why = same_rows(got[name], want[name])
        assert ok, f"{name}: {why}"


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_deliveries_equal_a_rebuild(spark, tmp_path, order):
    root, path = data_dir("sf0.001"), str(tmp_path / "store")
    tables = {name: read_table(spark, root, name) for name in datasets.MARKET_TABLES}
    split = {n: {name: df.filter(F.pmod(F.xxhash64(*df.columns, F.lit(len(order))), F.lit(3)) == n) for name, df in tables.items()} for n in order}
    for n in order:
        if n == order[1]:
            # One that stops before it is listed leaves no trace.
            stopped = Change(Store(spark, path), str(n))
            stopped.write("trades_raw", split[n]["trades"], F.lit(1).cast("long"), [1])
        datasets.refresh_datasets(spark, path, str(n), split[n])
        datasets.refresh_datasets(spark, path, str(order[0]), split[order[0]])
    got = datasets.open_datasets(spark.newSession(), path)
    assert_same(contents(got), contents(datasets.market_datasets(spark, root)))
    hours = datasets.dataset_hours(got).groupBy("dataset").agg(F.sum("row_count").alias("n")).collect()
    assert {r["dataset"]: r["n"] for r in hours} == {name: df.count() for name, df in got.items()}


def test_repeated_rows_and_empty_deliveries(spark, tmp_path):
    root, path = data_dir("sf0.001"), str(tmp_path / "store")
    tables = {name: read_table(spark, root, name) for name in datasets.MARKET_TABLES}
    none = {name: df.limit(0) for name, df in tables.items()}
    datasets.refresh_datasets(spark, path, "none", none)
    assert datasets.open_datasets(spark, path) == {}
    datasets.refresh_datasets(spark, path, "all", tables)
    before = contents(datasets.open_datasets(spark, path))
    datasets.refresh_datasets(spark, path, "again", none | {"trades": tables["trades"].limit(500), "exchange_orders": tables["exchange_orders"].limit(500)})
    assert_same(contents(datasets.open_datasets(spark, path)), before)


def test_published_datasets_replace_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "store")
    for scale in ("sf0.01", "sf0.001"):
        counts = {r["dataset"]: r["row_count"] for r in datasets.publish_market_datasets(spark, data_dir(scale), path).collect()}
    want = datasets.market_datasets(spark, data_dir("sf0.001"))
    assert counts == {name: df.count() for name, df in want.items()}
    assert spark.table("ohlcv_1m").count() == counts["ohlcv_1m"]


def test_delivered_rows_are_read_once(spark, tmp_path):
    path, read = str(tmp_path / "store"), spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    tables = {name: read_table(spark, data_dir("sf0.001"), name) for name in datasets.MARKET_TABLES}
    rows = sum(df.count() for df in tables.values())
    for n in (1, 2):
        datasets.refresh_datasets(spark, path, str(n), {name: df.filter(counted(df.columns[0])) for name, df in tables.items()})
        assert read.value == n * rows


def test_rows_without_a_time_are_stored(spark, tmp_path):
    path = str(tmp_path / "store")
    tables = {name: read_table(spark, data_dir("sf0.001"), name).limit(0) for name in datasets.MARKET_TABLES}
    latencies = read_table(spark, data_dir("sf0.001"), "pipeline_metrics").limit(3).withColumn("timestamp", F.lit(None).cast("timestamp"))
    for n in (1, 2):
        datasets.refresh_datasets(spark, path, str(n), tables | {"pipeline_metrics": latencies})
        assert datasets.open_datasets(spark, path)["latency_metrics"].filter("timestamp is null").count() == 3 * n
