"""Parsers, relabelling, probe verdicts and sample storage on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tickmetrics.operators import ingest as I
from tickmetrics.operators import probes as P
from tickmetrics.operators import storage as ST
from tickmetrics.sources.tables import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=UTC)


def test_scrape_body_parsing(spark):
    # Made-up exposition text: escapes, special values, a sample timestamp,
    # a torn line and an unparseable value.
    body = "\n".join([
        "# HELP m help text",
        "# TYPE m counter",
        'm{a="x\\"y",b="line\\nbreak"} 1.5',
        'm{a="z"} NaN',
        "g +Inf 1772445240258",
        'm{a="q"',
        'h{a="w"} n/a',
        "",
    ])
    scrapes = spark.createDataFrame(
        [("node", "h:1", T0, True, 1.0, body), ("node", "h:1", T0 + dt.timedelta(seconds=15), False, 1.0, None),
         ("market-db", "db:1", T0, True, 20.0, "x 1")],
        SCHEMAS["scrapes"],
    )
    targets = spark.createDataFrame([("node", "h:1", '{env="prod",a="static"}')], SCHEMAS["scrape_targets"])
    samples, quarantine = I.scrapes_to_samples(scrapes, targets)
    rows = {(r["metric"], r["labels"], r["ts"].replace(tzinfo=None)): r["value"] for r in samples.collect()}
    t0 = T0.replace(tzinfo=None)
    assert rows[("m", '{a="x\\"y",b="line\\nbreak",env="prod",instance="h:1",job="node"}', t0)] == 1.5
    assert math.isnan(rows[("m", '{a="z",env="prod",instance="h:1",job="node"}', t0)])
    g_ts = dt.datetime(2026, 3, 2, 9, 54, 0, 258000)
    assert rows[("g", '{a="static",env="prod",instance="h:1",job="node"}', g_ts)] == float("inf")
    assert rows[("up", '{a="static",env="prod",instance="h:1",job="node"}', t0)] == 1.0
    assert rows[("up", '{a="static",env="prod",instance="h:1",job="node"}', t0 + dt.timedelta(seconds=15))] == 0.0
    # 20 s is within the database job's 55 s timeout.
    assert rows[("up", '{instance="db:1",job="market-db"}', t0)] == 1.0
    assert sorted(r["line"] for r in quarantine.collect()) == ['h{a="w"} n/a', 'm{a="q"']


def test_scrape_health_timeouts(spark):
    scrapes = spark.createDataFrame(
        [("node", "a", T0, True, 10.0, ""), ("node", "b", T0, True, 10.5, "x 1"),
         ("market-db", "c", T0, True, 54.0, None), ("market-db", "d", T0, False, 1.0, "x 1")],
        SCHEMAS["scrapes"],
    )
    got = {r["instance"]: r["value"] for r in I.scrape_up(scrapes).collect()}
    assert got == {"a": 1.0, "b": 0.0, "c": 1.0, "d": 0.0}


def test_container_log_entries(spark):
    # Made-up runtime log lines: a split entry, an escaped character, a torn line.
    p = "/var/lib/docker/containers/abc/abc-json.log"
    lines = [
        (p, 1, '{"log": "one\\n", "stream": "stdout", "time": "2026-03-02T10:00:00.123456789Z"}'),
        (p, 2, '{"log": "par", "stream": "stderr", "time": "2026-03-02T10:00:01.000000001Z"}'),
        (p, 3, '{"log": "t \\u003cb\\u003e\\n", "stream": "stderr", "time": "2026-03-02T10:00:01.5Z"}'),
        (p, 4, '{"log": "torn'),
        (p, 5, '{"stream": "stdout", "time": "2026-03-02T10:00:02Z"}'),
    ]
    raw = spark.createDataFrame(lines, SCHEMAS["container_logs"])
    entries, quarantine = I.container_entries(raw, host="h")
    got = sorted((r["line_no"], r["line"], r["stream"], r["container_id"]) for r in entries.collect())
    assert got == [(1, "one", "stdout", "abc"), (2, "part <b>", "stderr", "abc")]
    first = [r for r in entries.collect() if r["line_no"] == 1][0]
    assert first["ts"].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 10, 0, 0, 123456)
    assert first["labels"] == '{filename="' + p + '",host="h",job="docker"}'
    assert sorted(r["line_no"] for r in quarantine.collect()) == [4, 5]


def test_access_log_lines(spark):
    good = ('{"StartUTC": "2026-03-02T10:00:00.5Z", "DownstreamStatus": 200, "Duration": 1500000000, '
            '"entryPointName": "web", "RequestMethod": "GET", "RequestPath": "/a%20b", "RequestHost": "h"}')
    bad_status = '{"StartUTC": "2026-03-02T10:00:00Z", "DownstreamStatus": "200", "Duration": 5}'
    raw = spark.createDataFrame(
        [("f", 1, good), ("f", 2, good), ("f", 3, 'time="x" level=warning msg="made up"'), ("f", 4, bad_status)],
        SCHEMAS["access_logs"],
    )
    req, quarantine = I.access_requests(raw)
    rows = sorted(req.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [1, 2]
    assert rows[0]["duration_s"] == 1.5 and rows[0]["path"] == "/a%20b" and rows[0]["router"] is None
    assert sorted(r["line_no"] for r in quarantine.collect()) == [3, 4]


def test_request_counters_monotone(spark):
    def line(start, dur_ns, status):
        return ('{"StartUTC": "%s", "DownstreamStatus": %d, "Duration": %d, "entryPointName": "web"}'
                % (start, status, dur_ns))
    raw = spark.createDataFrame(
        [("f", 1, line("2026-03-02T10:00:01Z", 50_000_000, 200)),
         ("f", 2, line("2026-03-02T10:00:20Z", 2_000_000_000, 200)),
         ("f", 3, line("2026-03-02T10:00:40Z", 50_000_000, 500))],
        SCHEMAS["access_logs"],
    )
    req, _ = I.access_requests(raw)
    out = {(r["t"].replace(tzinfo=None), r["code"], r["le"]): r["count"] for r in I.request_counters(req).collect()}
    t = lambda s: dt.datetime(2026, 3, 2, 10, 0, s)
    assert out[(t(15), "200", "0.1")] == 1
    assert out[(t(30), "200", "0.1")] == 1 and out[(t(30), "200", "5.0")] == 2
    assert out[(t(45), "200", "+Inf")] == 2
    assert out[(t(45), "500", "0.1")] == 1 and (t(30), "500", "0.1") not in out


def test_pinger_cycles_and_runs(spark):
    # Made-up pinger log with a restart that resets the cycle count.
    lines = [
        "2026-03-02 10:00:00 [INFO] pinger boot",
        "2026-03-02 10:00:00 [INFO] ✓ https://a/x - 200 (12ms)",
        "2026-03-02 10:00:01 [INFO] --- Ping cycle #1 started ---",
        "2026-03-02 10:00:01 [INFO] ✓ https://a/x - 200 (12ms)",
        "2026-03-02 10:00:02 [WARNING] ✗ https://b/y - 0 (10001ms) - Timeout - read",
        "2026-03-02 10:00:03 [INFO] --- Cycle #1 complete: 1/2 OK, 1 failed ---",
        "2026-03-02 10:02:01 [INFO] --- Ping cycle #2 started ---",
        "2026-03-02 10:02:01 [INFO] ✓ https://a/x - 302 (5ms)",
        "2026-03-02 10:03:00 [INFO] --- Ping cycle #1 started ---",
        "2026-03-02 10:03:00 [WARNING] ✗ https://a/x - 503 (7ms) - Service Unavailable",
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], SCHEMAS["pinger_logs"])
    checks = sorted(I.pinger_checks(df).collect(), key=lambda r: r["line_no"])
    assert [(r["line_no"], r["run"], r["cycle"], r["passed"], r["error"]) for r in checks] == [
        (2, 0, None, True, None), (4, 1, 1, True, None), (5, 1, 1, False, "read"),
        (8, 1, 2, True, None), (10, 2, 1, False, "Service Unavailable"),
    ]
    summary = {(r["run"], r["cycle"]): (r["success"], r["failed"], r["total"]) for r in I.cycle_summary(I.pinger_checks(df)).collect()}
    assert summary == {(1, 1): (1, 1, 2), (1, 2): (1, 0, 1), (2, 1): (0, 1, 1)}


def test_probe_policy_example(spark):
    rows = [(f"https://s/{c}", T0, "GET", "HTTP/1.1", c, c, 50.0, "", True) for c in (200, 204, 401, 0)]
    df = spark.createDataFrame(rows, SCHEMAS["probe_results"])
    v = {(r["target"], r["policy"]): r["probe_success"] for r in P.probe_verdicts(df).collect()}
    assert [v[(f"https://s/{c}", "pinger")] for c in (200, 204, 401, 0)] == [1.0, 1.0, 0.0, 0.0]
    assert [v[(f"https://s/{c}", "http_2xx")] for c in (200, 204, 401, 0)] == [1.0, 0.0, 1.0, 0.0]


def test_store_merge_is_idempotent(spark, scratch_dir):
    rows = [
        ("m", '{b="1",a="2"}', T0, 1.0, False),
        ("m", '{a="2",b="1"}', T0, float("nan"), False),
        ("m", '{a="2",b="1"}', T0 + dt.timedelta(days=1), 3.0, True),
        ("m", '{a="2",b="1"}', T0 + dt.timedelta(days=1), 2.0, False),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["samples"])
    path = os.path.join(scratch_dir, "store-test")
    first = sorted(tuple(r) for r in ST.store_samples(df, path).collect())
    again = sorted(tuple(r) for r in ST.store_samples(df, path).collect())
    assert first == again
    assert [(r[3], r[4]) for r in first] == [(1.0, False), (2.0, False)]
    late = spark.createDataFrame([("m", '{a="2"}', T0 - dt.timedelta(days=3), 5.0, False)], SCHEMAS["samples"])
    merged = ST.store_samples(late, path)
    assert merged.count() == 3
    assert merged.filter(F.col("day") == dt.date(2026, 2, 27)).count() == 1


def test_stopped_merge_changes_nothing(spark, scratch_dir, monkeypatch):
    df = spark.createDataFrame([("m", "{}", T0 + dt.timedelta(days=d), float(d), False) for d in (0, 1)], SCHEMAS["samples"])
    path = os.path.join(scratch_dir, "stopped-merge")
    ST.store_samples(df, path)
    more = df.withColumn("value", F.col("value") + 10)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(ST, "_list_batch", stop)
        ST.store_samples(more, path)
    assert sorted(r["value"] for r in ST.read_store(spark, path).collect()) == [0.0, 1.0]
    assert ST.unused_partitions(spark, path).count() == 2
    assert sorted(r["value"] for r in ST.store_samples(more, path).collect()) == [10.0, 11.0]


def test_expired_days_leave_the_store(spark, scratch_dir):
    df = spark.createDataFrame([("m", "{}", T0 + dt.timedelta(days=d), float(d), False) for d in range(4)], SCHEMAS["samples"])
    path = os.path.join(scratch_dir, "expired-days")
    ST.store_samples(df, path)
    now = (T0 + dt.timedelta(days=4)).isoformat()
    for _ in range(2):
        assert sorted(r["value"] for r in ST.expire_days(spark, path, now, "2 days").collect()) == [2.0, 3.0]
    assert sorted(r["value"] for r in ST.store_samples(df.filter("value = 0"), path).collect()) == [0.0, 2.0, 3.0]


def test_samples_are_dealt_out_before_they_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(ST, "MAX_TASK_ROWS", 100)
    rows = [("m", "{}", T0 + dt.timedelta(seconds=i), float(i), False) for i in range(1000)]
    one = ST.one_per_series_ts(spark.createDataFrame(rows, SCHEMAS["samples"]).coalesce(1))
    as_read = one._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1]
    assert "Sort" not in as_read and "Aggregate" not in as_read
    shares = one.groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) == 10 and sum(r["count"] for r in shares) == 1000


def _shares(spark, path) -> list[int]:
    """Rows per file."""
    return [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]


def test_merge_divides_a_day_among_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ST, "MAX_TASK_ROWS", 50)
    rows = [("m", "{}", T0 + dt.timedelta(seconds=i), float(i), False) for i in range(1000)]
    path = os.path.join(scratch_dir, "divided-merge")
    for part in (rows[:500], rows[400:]):
        stored = ST.store_samples(spark.createDataFrame(part, SCHEMAS["samples"]).coalesce(1), path)
    assert sorted(r["value"] for r in stored.collect()) == [float(i) for i in range(1000)]
    assert max(_shares(spark, path + "/data")) < 100


def test_large_merge_is_not_sorted_before_it_is_divided(spark, monkeypatch):
    monkeypatch.setattr(ST, "MAX_TASK_ROWS", 2)
    rows = [("m", "{}", T0 + dt.timedelta(seconds=i), float(i), False) for i in range(1000)]
    one = ST.one_per_series_ts(spark.createDataFrame(rows, SCHEMAS["samples"]).coalesce(1))
    assert one.rdd.getNumPartitions() == 200  # with more, the shuffle holds all rows of a task in memory
    assert sorted(r["value"] for r in one.collect()) == [float(i) for i in range(1000)]


def test_export_divides_a_day_among_tasks(spark, tmp_path, monkeypatch):
    from tickmetrics.plans import ingest

    monkeypatch.setattr(ST, "MAX_TASK_ROWS", 50)
    rows = [("m", "{}", T0 + dt.timedelta(seconds=i), float(i), False) for i in range(1000)]
    spark.createDataFrame(rows, SCHEMAS["samples"]).coalesce(1).write.parquet(f"{tmp_path}/samples.parquet")
    assert ingest.export_samples(spark, str(tmp_path), out=f"{tmp_path}/out").count() == 1000
    assert max(_shares(spark, f"{tmp_path}/out/export")) < 100


def test_export_fills_only_missing_labels(spark):
    df = spark.createDataFrame([("m", '{env="dev",job="x"}', T0, 1.0, False), ("m", '{job="y"}', T0, 1.0, True)],
                               SCHEMAS["samples"])
    got = [r["labels"] for r in ST.export_samples(df, {"cluster": "c1", "env": "production"}).collect()]
    assert got == ['{cluster="c1",env="dev",job="x"}']


def test_relabel_probe_targets(spark):
    from tickmetrics.plans import ingest
    from tests.conftest import data_dir

    out = {r["address"]: r for r in ingest.relabel_targets(spark, data_dir("sf0.01")).collect()}
    http = [r for a, r in out.items() if a.startswith("https://")][0]
    assert http["instance"] == http["address"] and http["scrape_address"] == "prober:9115"
    assert http["service"] == http["address"].split("/")[2]
    tcp = [r for r in out.values() if r["job"] == "probe-tcp"][0]
    assert tcp["service"] == tcp["address"] and tcp["scrape_address"] == "prober:9115"
    node = [r for r in out.values() if r["job"] == "node"][0]
    assert node["scrape_address"] == node["address"] and "__" not in node["labels"]


def test_only_whole_rfc3339_times_count(spark):
    texts = {
        "2026-03-02T10:00:00Z": True, "2026-03-02t10:00:00.123456789z": True, "2026-03-02T10:00:00.5+02:00": True, "2026": False, "2026-03": False,
        "10:00:00": False, "2026-03-02": False, "2026-03-02T10:00:00": False, "2026-03-02 10:00:00Z": False, "2026-02-30T10:00:00Z": False, "": False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", I.parse_rfc3339(F.col("t")).alias("ts"))
    assert {r["t"]: r["ts"] is not None for r in df.collect()} == texts
