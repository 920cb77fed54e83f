"""Typed scans of the market and telemetry tables.

Every table is one Parquet dataset under a root folder.  Reads declare the
schema, so no inference job runs and column pruning and filter pushdown reach
the scan.  Repeated deliveries are removed with a keyed ``dropDuplicates``:
the key shuffle spreads evenly whatever the symbol skew, and the aggregations
that follow combine map-side before their own (small) shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D18 = T.DecimalType(18, 8)

SCHEMAS: dict[str, T.StructType] = {
    "trades": T.StructType([
        T.StructField("trade_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", D18),
        T.StructField("quantity", D18),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("pnl", D18),
        T.StructField("strategy", T.StringType()),
    ]),
    "orderbook_snapshots": T.StructType([
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("price_level", D18),
        T.StructField("quantity", D18),
    ]),
    "exchange_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("price", D18),
        T.StructField("quantity", D18),
        T.StructField("fill_time_ms", T.DoubleType()),
        T.StructField("strategy", T.StringType()),
    ]),
    "pipeline_metrics": T.StructType([
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]),
    "samples": T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("stale", T.BooleanType()),
    ]),
    "scrapes": T.StructType([
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("body", T.StringType()),
    ]),
    "scrape_targets": T.StructType([
        T.StructField("job", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("labels", T.StringType()),
    ]),
    "container_logs": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.StringType()),
    ]),
    "access_logs": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "pinger_logs": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "probe_results": T.StructType([
        T.StructField("target", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("http_version", T.StringType()),
        T.StructField("first_status", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("response_ms", T.DoubleType()),
        T.StructField("error", T.StringType()),
        T.StructField("connected", T.BooleanType()),
    ]),
    "symbol_grants": T.StructType([
        T.StructField("role", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]),
}

# Columns that identify a delivered row; rows equal on them are copies.
IDENTITY = {
    "trades": ["trade_id"],
    "exchange_orders": ["order_id"],
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated deliveries: keyed when the table has an id, else whole rows."""
    keys = IDENTITY.get(name)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades, once per ``trade_id``."""
    return distinct_rows(read_table(spark, root, "trades"), "trades")


def orders(spark: SparkSession, root: str) -> DataFrame:
    """Exchange orders, once per ``order_id``."""
    return distinct_rows(read_table(spark, root, "exchange_orders"), "exchange_orders")


def book(spark: SparkSession, root: str) -> DataFrame:
    """Order-book level rows as landed (repeats within a snapshot are data)."""
    return read_table(spark, root, "orderbook_snapshots")


def pipeline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Latency measurements with identical repeated rows removed."""
    return read_table(spark, root, "pipeline_metrics").dropDuplicates()
