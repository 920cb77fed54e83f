"""Dashboard panels on made-up series whose values follow by hand.

Every series has a sample each 15 s over ten minutes.  Counters grow by a fixed
amount a second, which is then their rate; gauges hold one value.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows
from tickmetrics.operators import series as S
from tickmetrics.plans import telemetry as T

AT_600_S = S.Grid(600_000_000, 600_000_000, 15_000_000)

GAUGES = {
    "up": {'instance="h1",job="node"': 1, 'instance="h2",job="node"': 0, 'instance="c1",job="cadvisor"': 1},
    "probe_success": {'instance="https://a",job="probe"': 1, 'instance="tcp://b",job="probe"': 0},
    "probe_duration_seconds": {'instance="https://a",service="web"': 0.25},
    "node_memory_MemAvailable_bytes": {'instance="h1",job="node"': 25},
    "node_memory_MemTotal_bytes": {'instance="h1",job="node"': 100},
    "node_memory_Cached_bytes": {'instance="h1",job="node"': 10},
    "node_filesystem_avail_bytes": {'fstype="ext4",instance="h1",job="node",mountpoint="/"': 40,
                                    'fstype="rootfs",instance="h1",job="node",mountpoint="/"': 40},
    "node_filesystem_size_bytes": {'fstype="ext4",instance="h1",job="node",mountpoint="/"': 200,
                                   'fstype="rootfs",instance="h1",job="node",mountpoint="/"': 200},
    "node_time_seconds": {'instance="h1",job="node"': 5000},
    "node_boot_time_seconds": {'instance="h1",job="node"': 2000},
    "container_last_seen": {'container="a",image="x",job="cadvisor"': 1, 'container="b",image="x",job="cadvisor"': 1,
                            'container="c",job="cadvisor"': 1},
    "container_memory_usage_bytes": {'container="a",image="x",instance="c1",job="cadvisor"': 30,
                                     'container="b",image="x",instance="c1",job="cadvisor"': 20},
    "traefik_config_reloads_total": {'instance="p",job="proxy"': 7},
    "traefik_service_server_up": {'job="proxy",url="1"': 1, 'job="proxy",url="2"': 0},
    "event_loop_lag_ms": {'instance="i"': 4},
    "staleness_ms_gauge": {'channel="a"': 100, 'channel="b"': 250},
    "pg_stat_activity_count": {'datname="market",job="market-db",state="active"': 3, 'datname="market",job="market-db",state="idle"': 5},
    "pg_database_size_bytes": {'datname="market",job="market-db"': 75, 'datname="postgres",job="market-db"': 25,
                               'datname="template1",job="market-db"': 10},
    "pg_postmaster_start_time_seconds": {'instance="d",job="market-db"': 100},
    "pg_stat_database_blks_hit": {'datname="market",instance="d",job="market-db"': 90},
    "pg_stat_database_blks_read": {'datname="market",instance="d",job="market-db"': 10},
}
COUNTERS = {
    "node_cpu_seconds_total": {'cpu="0",instance="h1",job="node",mode="idle"': 0.75, 'cpu="1",instance="h1",job="node",mode="idle"': 0.25,
                               'cpu="0",instance="h2",job="node",mode="idle"': 0.05, 'cpu="0",instance="h1",job="node",mode="user"': 0.2},
    "node_network_receive_bytes_total": {'device="eth0",instance="h1",job="node"': 8, 'device="lo",instance="h1",job="node"': 9},
    "node_network_transmit_bytes_total": {'device="eth0",instance="h1",job="node"': 2, 'device="veth1",instance="h1",job="node"': 9},
    "node_disk_read_bytes_total": {'device="sda",instance="h1",job="node"': 16, 'device="loop0",instance="h1",job="node"': 9},
    "node_disk_written_bytes_total": {'device="sda",instance="h1",job="node"': 4},
    "container_cpu_usage_seconds_total": {'container="a",image="x",instance="c1",job="cadvisor"': 0.5,
                                          'container="b",image="x",instance="c1",job="cadvisor"': 1.25},
    "container_network_receive_bytes_total": {'container="a",image="x",instance="c1",job="cadvisor"': 4},
    "container_network_transmit_bytes_total": {'container="a",image="x",instance="c1",job="cadvisor"': 1},
    "traefik_entrypoint_requests_total": {'code="200",entrypoint="web",job="proxy"': 4, 'code="500",entrypoint="web",job="proxy"': 1,
                                          'code="200",entrypoint="api",job="proxy"': 2},
    "traefik_service_requests_total": {'job="proxy",service="s"': 5},
    "traefik_entrypoint_request_duration_seconds_bucket": {
        'entrypoint="web",job="proxy",le="0.1"': 5, 'entrypoint="web",job="proxy",le="0.5"': 9, 'entrypoint="web",job="proxy",le="+Inf"': 10},
    "events_total": {'channel="a"': 3, 'channel="b"': 5},
    "reconnects_total": {'channel="a",instance="i"': 0.5},
    "gaps_total": {'channel="a"': 0.25, 'channel="b"': 0.5},
    "cs_fail_total": {'channel="a"': 0.125},
    "pg_stat_database_tup_inserted": {'datname="market",instance="d",job="market-db"': 3, 'datname="template1",instance="d",job="market-db"': 9},
    "pg_stat_database_tup_updated": {'datname="market",instance="d",job="market-db"': 2},
    "pg_stat_database_tup_deleted": {'datname="market",instance="d",job="market-db"': 1},
    "pg_stat_database_tup_fetched": {'datname="market",instance="d",job="market-db"': 4},
    "pg_stat_database_tup_returned": {'datname="market",instance="d",job="market-db"': 8},
}

# What each panel shows at 600 s, without the time.
PANELS = {
    T.aggregate_series: [("sum", "{}", 2), ("avg", "{}", 2 / 3), ("max", "{}", 1), ("count", "{}", 3)],
    T.bucket_quantiles: [("web", 0.5, 0.1), ("web", 0.95, 0.5), ("web", 0.99, 0.5)],
    T.rank_series: [(1, '{container="a",image="x",instance="c1",job="cadvisor"}', 30), (2, '{container="b",image="x",instance="c1",job="cadvisor"}', 20)],
    T.targets_up: [(2,)],
    T.target_status: [("h1", "node", 1, "UP"), ("h2", "node", 0, "DOWN")],
    T.probe_status: [("https://a", "probe", 1, "UP")],
    T.probe_latency: [("https://a", "web", 250)],
    T.host_cpu: [(None, 65), ("0", 60), ("1", 75)],
    T.stat_panel_levels: [("h1", 50, "green"), ("h2", 95, "red")],
    T.host_memory_pct: [("h1", 75)],
    T.host_memory_bytes: [("h1", "total", 100), ("h1", "used", 75), ("h1", "cached", 10)],
    T.host_disk: [("h1", "ext4", 80, 40)],
    T.host_uptime: [("h1", 3000)],
    T.host_network: [("h1", "eth0", "receive", 8), ("h1", "eth0", "transmit", -2)],
    T.host_disk_io: [("h1", "sda", "read", 16), ("h1", "sda", "written", -4)],
    T.container_count: [(2,)],
    T.container_memory: [("c1", "a", 30, 30), ("c1", "b", 20, 50), (None, None, 50, None)],
    T.container_cpu: [("c1", "a", 50), ("c1", "b", 125), (None, None, 175)],
    T.container_network: [("c1", "a", "receive", 4), ("c1", "a", "transmit", 1), (None, None, "total", 5)],
    T.proxy_inventory: [("config_reloads", "p", 7), ("servers", None, 2)],
    T.request_rate: [("total", None, 7), ("entrypoint", "web", 5), ("entrypoint", "api", 2), ("code", "200", 6), ("code", "500", 1),
                     ("service", "s", 5)],
    T.error_rate: [(1,)],
    T.request_latency: [(None, 0.95, 500), ("web", 0.5, 100), ("web", 0.95, 500), ("web", 0.99, 500)],
    T.ingest_throughput: [(None, 8), ("a", 3), ("b", 5)],
    T.ingest_freshness: [("event_loop_lag", "i", 4), ("max_staleness", None, 250)],
    T.ingest_errors: [("reconnects", "i", "a", 0.5), ("gaps", None, None, 0.75), ("checksum_failures", None, None, 0.125)],
    T.db_connections: [("total", None, None, 8), ("active", None, None, 3), ("state", "market", "active", 3), ("state", "market", "idle", 5)],
    T.db_size: [("one", None, "market", 75, None), ("total", None, None, 110, None),
                ("share", None, "market", 75, 75), ("share", None, "postgres", 25, 25)],
    T.db_uptime: [("d", 500)],
    T.db_writes: [("d", "market", "inserted", 3), ("d", "market", "updated", 2), ("d", "market", "deleted", 1)],
    T.db_reads: [("d", "market", "fetched", 4), ("d", "market", "returned", 8)],
    T.db_cache_hit: [("d", "market", 0.9)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rows = [(m, "{" + labels + "}", float(v), 0.0) for m, of in GAUGES.items() for labels, v in of.items()]
    rows += [(m, "{" + labels + "}", 1000.0, float(v)) for m, of in COUNTERS.items() for labels, v in of.items()]
    folder = str(tmp_path_factory.mktemp("panels"))
    times = F.explode(F.sequence(F.lit(0), F.lit(600), F.lit(15))).alias("s")
    spark.createDataFrame(rows, "metric string, labels string, start double, growth double").select("*", times).select(
        "metric", "labels", F.timestamp_seconds("s").alias("ts"), (F.col("start") + F.col("growth") * F.col("s")).alias("value"),
        F.lit(False).alias("stale"),
    ).coalesce(1).write.parquet(os.path.join(folder, "samples.parquet"))
    return folder


@pytest.mark.parametrize("panel", PANELS, ids=lambda p: p.__name__)
def test_panel(spark, root, panel):
    shown = panel(spark, root, grid=AT_600_S).drop("t").collect()
    same, why = same_rows(shown, [tuple(float(x) if isinstance(x, int) else x for x in row) for row in PANELS[panel]])
    assert same, why


def test_reducers(spark):
    # Made-up series: 1 to 20 in mixed order with a NaN at the end, and one of NaN alone.
    rows = [("a", i, float(i * 7 % 20 + 1)) for i in range(20)] + [("a", 20, float("nan")), ("b", 0, float("nan"))]
    v = spark.createDataFrame(rows, "series string, s long, value double").select("series", F.timestamp_seconds("s").alias("t"), "value")
    got = S.reduce_series(v).select("series", "n", "last", "mean", "max", "p95").orderBy("series").collect()
    assert [tuple(r) for r in got] == [("a", 20, 14.0, 10.5, 20.0, 19.0), ("b", 0, None, None, None, None)]
