"""Series evaluation: worked examples and a brute-force check on real tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickmetrics.functions.labels import canonical_labels
from tickmetrics.operators import series as S
from tickmetrics.plans import telemetry
from tickmetrics.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _samples(spark, points, metric="m", labels='{job="x"}', stale=()):
    rows = [(metric, labels, EPOCH + dt.timedelta(seconds=s), float(v), i in stale) for i, (s, v) in enumerate(points)]
    return spark.createDataFrame(rows, SCHEMAS["samples"])


def _at(df, t_seconds):
    t = (EPOCH + dt.timedelta(seconds=t_seconds)).replace(tzinfo=None)
    return [r["value"] for r in df.collect() if r["t"].replace(tzinfo=None) == t]


def test_rate_example(spark):
    df = _samples(spark, [(5, 100), (20, 130), (35, 10), (50, 40)])
    grid = S.Grid(60_000_000, 60_000_000, 15_000_000)
    v = S.rate(S.select_series(df, "m"), grid, "60s")
    assert _at(v, 60) == [pytest.approx(14 / 9)]


def test_irate_example(spark):
    df = _samples(spark, [(5, 100), (20, 130), (35, 10), (50, 40)])
    grid = S.Grid(60_000_000, 60_000_000, 15_000_000)
    v = S.irate(S.select_series(df, "m"), grid, "60s")
    assert _at(v, 60) == [pytest.approx(2.0)]


def test_instant_lookback_edges(spark):
    df = _samples(spark, [(0, 7)])
    grid = S.Grid(0, 600_000_000, 15_000_000)
    v = S.instant(S.select_series(df, "m"), grid, "300s")
    assert _at(v, 300) == [7.0]
    assert _at(v, 315) == []


def test_stale_sample_hides_series(spark):
    df = _samples(spark, [(0, 1), (15, float("nan"))], stale={1})
    grid = S.Grid(0, 60_000_000, 15_000_000)
    v = S.instant(S.select_series(df, "m"), grid, "300s")
    assert _at(v, 0) == [1.0]
    assert _at(v, 15) == [] and _at(v, 30) == []


def test_label_order_and_empty_values_are_one_series(spark):
    # Made-up label sets that differ only in key order and an empty label.
    rows = [
        ("m", '{b="2",a="1"}', EPOCH, 1.0, False),
        ("m", '{a="1",c="",b="2"}', EPOCH, 1.0, False),
        ("m", '{a="q\\"x",b="2"}', EPOCH, 1.0, False),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["samples"])
    got = sorted(r[0] for r in df.select(canonical_labels(F.col("labels"))).distinct().collect())
    assert got == ['{a="1",b="2"}', '{a="q\\"x",b="2"}']


@pytest.mark.parametrize("limit", [64 * 1024 * 1024, -1])
def test_label_dictionary_equals_row_by_row(spark, monkeypatch, limit):
    """The dictionary join (broadcast or shuffled) gives every row the same
    canonical text as canonicalising that row alone, repeated keys and all."""
    from tickmetrics.functions import labels as L

    monkeypatch.setattr(L, "DICTIONARY_BROADCAST_BYTES", limit)
    # Made-up label sets: repeated keys, empty values, escapes and key order.
    texts = ['{b="2",a="1"}', '{a="1",a="3"}', '{}', '{x=""}', '{a="q\\\\",b="\\"x"}', '{b="2",a="1"}']
    rows = [("m", t, EPOCH + dt.timedelta(seconds=i), float(i), False) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMAS["samples"])
    got = sorted((r["ts"], r["series"]) for r in L.canonical_label_column(df, "labels", "series").collect())
    want = sorted((r["ts"], r["c"]) for r in df.select("ts", L.canonical_labels(F.col("labels")).alias("c")).collect())
    assert got == want and len(got) == len(texts)


def test_bucket_quantile_example(spark):
    rows = [("t", le, c) for le, c in [("0.1", 50.0), ("0.3", 80.0), ("1.2", 96.0), ("5.0", 99.0), ("+Inf", 100.0)]]
    df = spark.createDataFrame(rows, "g string, le string, value double")
    p50 = S.bucket_quantile(df, 0.5, ["g"]).first()["value"]
    p95 = S.bucket_quantile(df, 0.95, ["g"]).first()["value"]
    assert p50 == pytest.approx(0.1)
    assert p95 == pytest.approx(1.14375)
    no_inf = df.filter(F.col("le") != "+Inf")
    assert math.isnan(S.bucket_quantile(no_inf, 0.5, ["g"]).first()["value"])


def _brute_rate(pts, t, rng):
    """Direct transcription of the extrapolated-rate definition."""
    inside = [(ts, v) for ts, v in pts if t - rng <= ts <= t]
    if len(inside) < 2:
        return None
    (t1, v1), (tn, vn) = inside[0], inside[-1]
    delta = vn - v1
    for (_, a), (_, b) in zip(inside, inside[1:]):
        if b < a:
            delta += a
    span = tn - t1
    gap = span / (len(inside) - 1)
    head, tail = t1 - (t - rng), t - tn
    if head >= 1.1 * gap:
        head = gap / 2
    if tail >= 1.1 * gap:
        tail = gap / 2
    if delta > 0 and v1 >= 0:
        head = min(head, span * v1 / delta)
    return delta * (span + head + tail) / span / rng


@pytest.mark.parametrize("chunk_us", [S.SERIES_CHUNK_US, 7_000_000])
@pytest.mark.parametrize("metric", ["events_total", "traefik_entrypoint_requests_total"])
def test_rate_matches_brute_force(spark, monkeypatch, metric, chunk_us):
    # Narrow chunks put many chunk edges inside every range.
    monkeypatch.setattr(S, "SERIES_CHUNK_US", chunk_us)
    root = data_dir("sf0.01")
    samples = read_table(spark, root, "samples")
    grid = S.default_grid(samples)
    got = {(r["series"], r["t"].replace(tzinfo=None)): r["value"]
           for r in S.rate(S.series_rows(samples, metric), grid, "300s").collect()}
    pdf = S.select_series(samples, metric).filter(~F.col("stale")).withColumn("us", F.unix_micros("ts")).toPandas()
    # Seconds relative to the grid start keep the brute force exact enough.
    pdf["sec"] = (pdf["us"] - grid.start_us) / 1e6
    want = {}
    for key, g in pdf.groupby("series"):
        pts = sorted(zip(g["sec"], g["value"]))
        for k in range(grid.last_k + 1):
            t = k * grid.step_us / 1e6
            r = _brute_rate(pts, t, 300.0)
            if r is not None:
                when = EPOCH + dt.timedelta(microseconds=grid.start_us + k * grid.step_us)
                want[(key, when.replace(tzinfo=None))] = r
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("chunk_us", [S.SERIES_CHUNK_US, 7_000_000])
def test_instant_matches_brute_force(spark, monkeypatch, chunk_us):
    monkeypatch.setattr(S, "SERIES_CHUNK_US", chunk_us)
    root = data_dir("sf0.01")
    samples = read_table(spark, root, "samples")
    grid = S.default_grid(samples)
    got = {(r["series"], r["t"].replace(tzinfo=None)): r["value"]
           for r in S.instant(S.series_rows(samples, "up"), grid, "300s").collect()}
    pdf = S.select_series(samples, "up").toPandas()
    pdf["sec"] = pdf["ts"].map(lambda x: x.timestamp())
    want = {}
    for key, g in pdf.groupby("series"):
        g = g.sort_values("sec")
        for k in range(grid.last_k + 1):
            t = (grid.start_us + k * grid.step_us) / 1e6
            w = g[(g["sec"] >= t - 300) & (g["sec"] <= t)]
            if len(w) and not w.iloc[-1]["stale"]:
                want[(key, dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None))] = w.iloc[-1]["value"]
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (math.isnan(v) and math.isnan(got[k])) or got[k] == v


def test_instance_down_alert_fires_on_ninth(spark):
    # Made-up up samples: down from 0 s to 200 s, then up again.
    pts = [(s, 0.0 if s <= 200 else 1.0) for s in range(0, 301, 15)]
    df = _samples(spark, pts, metric="up", labels='{instance="h:1",job="node"}')
    from tickmetrics.operators.alerts import evaluate_alert

    grid = S.Grid(0, 300_000_000, 15_000_000)
    v = S.instant(S.select_series(df, "up"), grid, "300s")
    st = {r["t"].replace(tzinfo=None): r["state"] for r in evaluate_alert(v, F.col("value") == 0, grid).collect()}
    at = lambda s: (EPOCH + dt.timedelta(seconds=s)).replace(tzinfo=None)
    assert st[at(105)] == "pending"
    assert st[at(120)] == "firing"  # ninth true evaluation
    assert st[at(195)] == "firing"
    assert st[at(210)] == "resolved"
    assert at(225) not in st


@pytest.mark.parametrize("chunk", [4096, 7])
def test_alert_runs_cross_chunks(spark, monkeypatch, chunk):
    from tickmetrics.operators import alerts

    monkeypatch.setattr(alerts, "CHUNK_STEPS", chunk)
    # Made-up evaluations: runs of 30, 1, 9 and 8 steps, the last up to the end; step 45 is absent.
    down = {"a": [*range(0, 30), 33, *range(36, 45), *range(52, 60)], "b": [*range(6, 15)]}
    grid = S.Grid(0, 59 * 15_000_000, 15_000_000)
    at = lambda k: EPOCH + dt.timedelta(seconds=15 * k)
    rows = [(s, at(k), float(k not in ks)) for s, ks in down.items() for k in range(60) if k != 45]
    v = spark.createDataFrame(rows, "series string, t timestamp, value double")
    got = {(r["series"], r["t"].replace(tzinfo=None)): (r["state"], r["active_at"].replace(tzinfo=None))
           for r in alerts.evaluate_alert(v, F.col("value") == 0, grid).collect()}
    want = {}
    for s, ks in down.items():
        begin = None
        for k in range(60):
            if k in ks:
                begin = k if begin is None else begin
                want[s, k] = ("firing" if k - begin >= 8 else "pending", begin)
            else:
                if begin is not None and k - 1 - begin >= 8:
                    want[s, k] = ("resolved", begin)
                begin = None
    naive = lambda k: at(k).replace(tzinfo=None)
    assert got == {(s, naive(k)): (state, naive(begin)) for (s, k), (state, begin) in want.items()}


@pytest.mark.parametrize("chunk_us", [S.SERIES_CHUNK_US, 7_000_000])
def test_health_state_streaks(spark, monkeypatch, chunk_us):
    from tickmetrics.operators import alerts

    monkeypatch.setattr(alerts, "SERIES_CHUNK_US", chunk_us)
    # Made-up check history: three failures, a success, then four failures.
    oks = [False, False, False, True, False, False, False, False]
    rows = [("a", EPOCH + dt.timedelta(seconds=5 * i), ok) for i, ok in enumerate(oks)]
    rows.append(("b", EPOCH, True))
    df = spark.createDataFrame(rows, "series string, ts timestamp, ok boolean")
    got = [(r["series"], r["state"], r["failing_streak"])
           for r in alerts.health_state(df, retries=3).orderBy("series", "ts").collect()]
    assert got == [
        ("a", "starting", 1), ("a", "starting", 2), ("a", "unhealthy", 3), ("a", "healthy", 0),
        ("a", "healthy", 1), ("a", "healthy", 2), ("a", "unhealthy", 3), ("a", "unhealthy", 4),
        ("b", "healthy", 0),
    ]


def test_nan_spoils_only_ranges_that_hold_it(spark):
    df = _samples(spark, [(15, 1), (30, math.nan), (45, 3), (60, 5), (75, 9), (90, 12), (105, 15), (120, 18), (135, 21)])
    grid = S.Grid(135_000_000, 135_000_000, 15_000_000)
    assert _at(S.rate(S.select_series(df, "m"), grid, "60s"), 135) == [pytest.approx(0.2)]
    first = S.Grid(45_000_000, 45_000_000, 15_000_000)
    assert math.isnan(_at(S.irate(S.select_series(df, "m"), first, "60s"), 45)[0])
