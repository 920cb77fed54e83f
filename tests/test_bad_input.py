"""Malformed log and scrape lines are set aside; they never end a job."""

from __future__ import annotations

import datetime as dt
import json

from tickmetrics.functions.labels import label_value
from tickmetrics.operators import ingest as I
from tickmetrics.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def _request(start, **fields):
    return json.dumps({"StartUTC": start, "DownstreamStatus": 200, "Duration": 50_000_000} | fields)


def test_unparseable_times_are_quarantined(spark):
    raw = spark.createDataFrame(
        [("f", 1, _request("n/a")), ("f", 2, _request("2026-03-02T10:00:01Z"))], SCHEMAS["access_logs"]
    )
    good, bad = I.access_requests(raw)
    assert [r["line_no"] for r in good.collect()] == [2] and [r["line_no"] for r in bad.collect()] == [1]
    # Made-up runtime log lines, one with a time that is none.
    lines = [json.dumps({"log": "x\n", "stream": "stdout", "time": t}) for t in ("garbage", "2026-03-02T10:00:01.123456789Z")]
    logs = spark.createDataFrame([("p", i, line) for i, line in enumerate(lines)], SCHEMAS["container_logs"])
    assert {r["line_no"]: r["valid"] for r in I.container_log_lines(logs).fillna(False).collect()} == {0: False, 1: True}


def test_scrape_lines_with_long_labels_and_large_times(spark):
    long_value = "é" * 20_000
    body = f'a{{x="{long_value}"}} 1\nb 2 99999999999999999999\nc 3 9999999999999999\nd 4 1000'
    scrapes = spark.createDataFrame([("j", "i", T0, True, 0.1, body)], "job string, instance string, ts timestamp, ok boolean, duration_s double, body string")
    targets = spark.createDataFrame([("j", "i", '{env="a"}'), ("j", "i", '{env="a"}')], SCHEMAS["scrape_targets"])
    samples, quarantine = I.scrapes_to_samples(scrapes, targets)
    rows = {r["metric"]: r for r in samples.withColumn("x", label_value(samples["labels"], "x")).collect()}
    assert samples.count() == 3 and set(rows) == {"a", "d", "up"} and rows["a"]["x"] == long_value
    assert sorted(r["line_no"] for r in quarantine.collect()) == [1, 2]


def test_pinger_times_are_utc_in_any_session(spark):
    line = "2026-03-02 10:00:00 [INFO] ✓ http://a - 200 (12ms)"
    checks = I.pinger_checks(spark.createDataFrame([("f", 1, line)], SCHEMAS["pinger_logs"]))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert checks.selectExpr("unix_seconds(ts)").first()[0] == int(T0.timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_requests_without_a_group_are_counted(spark):
    raw = spark.createDataFrame(
        [("f", i, _request("2026-03-02T10:00:01Z", **({"ServiceName": "s"} if i else {}))) for i in range(3)], SCHEMAS["access_logs"]
    )
    requests, _ = I.access_requests(raw)
    assert {(r["entrypoint"], r["count"]) for r in I.request_counters(requests).collect()} == {(None, 3)}
    assert {(r["service"], r["count"]) for r in I.request_counters(requests, by=["service"]).collect()} == {(None, 1), ("s", 2)}
