"""Outages, incidents, quantiles and summaries against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tickmetrics.operators import reliability as R, storage
from tickmetrics.operators.sequence import latest_before
from tickmetrics.operators.storage import expire_days, read_store, store_samples
from tickmetrics.operators.summaries import downsample, summarise
from tests.conftest import same_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def seconds(ts):
    return (ts.replace(tzinfo=dt.timezone.utc) - START).total_seconds()


def test_outages_over_many_chunks(spark):
    rng = random.Random(2)
    # One outage of series b lasts for many hours.
    checks = {"a": [(600 * i, rng.random() < 0.6) for i in range(200)], "b": [(900 * i, i in (3, 90)) for i in range(100)], "c": [(5, True)], "d": [(7, False)]}
    df = spark.createDataFrame([(s, at(t), ok) for s, rows in checks.items() for t, ok in rows], "series string, ts timestamp, ok boolean")
    want = []
    for series, rows in checks.items():
        outages, began = [], None
        for t, ok in rows:
            if not ok and began is None:
                began = t
            if ok and began is not None:
                outages.append((t - began, True))
                began = None
        if began is not None:
            outages.append((rows[-1][0] - began, False))
        good, lengths, repaired = sum(ok for _, ok in rows), [x for x, _ in outages], [x for x, done in outages if done]
        want.append((
            series, len(rows), len(rows) - good, 100 * good / len(rows), len(outages), float(sum(lengths)), float(max(lengths, default=0)),
            sum(repaired) / len(repaired) if repaired else None,
        ))
    ok, why = same_rows([tuple(r) for r in R.availability(df).collect()], want)
    assert ok, why


def test_counts_beside_incidents(spark):
    rng = random.Random(3)
    spans = [(f"i{n}", "job" if n % 2 else None, s := rng.randrange(0, 9000), s + 120, None if n % 7 == 0 else s + rng.randrange(121, 4000)) for n in range(40)]
    end = 12_000
    found = spark.createDataFrame(
        [(i, j, at(s), at(f), None if e is None else at(e)) for i, j, s, f, e in spans],
        "instance string, job string, started timestamp, fired_at timestamp, ended timestamp",
    )
    times = {"errors": [rng.randrange(0, end + 200) for _ in range(3000)], "nothing": []}
    events = {k: spark.createDataFrame([(at(t),) for t in v], "ts timestamp") for k, v in times.items()}
    got = {r["instance"]: (r["other_incidents"], r["errors"], r["nothing"]) for r in R.beside_incidents(found, events, end * 1_000_000 + int(START.timestamp()) * 1_000_000).collect()}

    def inside(s, e, t):
        return s <= t and (t < e if e is not None else t <= end)

    want = {
        i: (
            sum(o[0] != i and o[2] < (e if e is not None else end + 1) and s < (o[4] if o[4] is not None else end + 1) for o in spans),
            sum(inside(s, e, t) for t in times["errors"]), 0,
        ) for i, _, s, _, e in spans
    }
    assert got == want


def test_exact_quantiles_and_endpoints(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["s", None]), "GET", rng.choice(["/a/12", "/a/7?x=1", "/b/7x/", "/99/"]), rng.choice([200, 404, 500]), rng.choice([0.0, 0.1, rng.random() * 30])) for _ in range(4000)]
    df = spark.createDataFrame(rows, "service string, method string, path string, status int, duration_s double")
    plain = {"/a/12": "/a/#", "/a/7?x=1": "/a/#", "/b/7x/": "/b/7x/", "/99/": "/#/"}
    groups = {}
    for service, method, path, status, duration in rows:
        groups.setdefault((service, method, plain[path]), []).append((status, duration * 1000))

    def quantile(values, q):
        place = q * (len(values) - 1)
        low = int(place)
        return values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * (place - low)

    want = []
    for key, found in groups.items():
        times = sorted(ms for _, ms in found)
        errors = [sum(s // 100 == kind for s, _ in found) for kind in (4, 5)]
        want.append((*key, len(found), *errors, *[quantile(times, q) for q in (0.5, 0.95, 0.99)]))
    ok, why = same_rows([tuple(r) for r in R.endpoint_report(df).collect()], want)
    assert ok, why


def test_patterns(spark):
    rows = [("c", "stdout", "2026-03-02 09:46:39.002 WARNING gap seq 77->92", at(1)), ("c", "stdout", "2026-03-02 10:46:39.5 WARNING gap seq 7->9\n\tat 5", at(9)),
            ("c", "stdout", "", at(2)), ("c", "stderr", "\nx", at(3)), ("c", "stderr", "٣ Ж 5", at(4))]
    got = {(r["stream"], r["pattern"], r["entries"]) for r in R.log_patterns(spark.createDataFrame(rows, "container_id string, stream string, line string, ts timestamp")).collect()}
    assert got == {("stdout", "#-#-# #:#:#.# WARNING gap seq #->#", 2), ("stdout", "", 1), ("stderr", "", 1), ("stderr", "٣ Ж #", 1)}


def test_line_of_large_numbers(spark):
    rows = [("s", at(15 * i), 4e14 - 1000.0 * i) for i in range(1000)] + [("flat", at(i), 7e14) for i in range(3)] + [("one", at(0), 1.0)]
    got = {r["series"]: r for r in R.straight_line(spark.createDataFrame(rows, "series string, ts timestamp, value double"), F.lit(at(15_000))).collect()}
    assert set(got) == {"s", "flat"} and got["s"]["per_hour"] == pytest.approx(-240_000, rel=1e-6) and got["s"]["at_now"] == pytest.approx(4e14 - 1e6, rel=1e-15)
    assert (got["flat"]["per_hour"], got["flat"]["at_now"]) == (0.0, 7e14)


@pytest.mark.parametrize("chunk", [10, 1000])
def test_latest_before(spark, chunk):
    rng = random.Random(chunk)
    facts = sorted({(rng.choice("ab"), rng.randrange(0, 3000)) for _ in range(60)})
    probes = [(rng.choice("abc"), rng.randrange(-50, 3200), i) for i in range(500)] + [(k, t, -t) for k, t in facts]
    got = latest_before(
        spark.createDataFrame(probes, "k string, at long, id long"), spark.createDataFrame([(k, t, t * 2) for k, t in facts], "k string, at long, x long"), ["k"], "at", chunk
    )
    want = []
    for k, t, i in probes:
        before, every = [x for f, x in facts if f == k and x <= t], [x for f, x in facts if f == k]
        want.append((k, t, i, max(before) * 2 if before else None, max(every, default=None)))
    assert sorted(map(str, want)) == sorted(str((r["k"], r["at"], r["id"], r["fact"] and r["fact"]["x"], r["last_fact_at"])) for r in got.collect())


def test_samples_of_a_day_are_summarised_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(storage, "MAX_TASK_ROWS", 100)
    rows = [("m", "{}", START + dt.timedelta(seconds=i), float(i)) for i in range(3000)]
    samples = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    found = summarise(samples.coalesce(1), "10 seconds")
    assert found.select(F.spark_partition_id()).distinct().count() > 20
    assert found.agg(F.count("*"), F.sum("samples"), F.sum("growth")).first() == (300, 3000, 2700.0)


def test_summaries_outlive_their_samples(spark, tmp_path):
    rng = random.Random(6)
    # A counter that is reset now and then, over three days, and a gauge with one sample a day.
    value, rows = 0.0, []
    for i in range(3 * 288):
        value = 1.0 if rng.random() < 0.02 else value + rng.randrange(0, 5)
        rows.append(("c", "{}", at(300 * i + rng.randrange(0, 299)), value, False))
    rows += [("g", '{a="b"}', at(86_400 * d), float(d), False) for d in range(3)] + [("c", "{}", at(1e5 + 0.5), float("nan"), False), ("c", "{}", at(2e5 + 0.5), 9.0, True)]
    store, summaries = str(tmp_path / "samples"), str(tmp_path / "summaries")
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double, stale boolean")
    store_samples(df, store)
    first = sorted(map(tuple, downsample(spark, store, summaries, "1 hour").collect()))
    live = [r for r in rows if r[0] == "c" and not r[4] and r[3] == r[3]]
    grown = {}
    for before, (_, _, ts, v, _) in zip([None, *live], live):
        hour = int(seconds(ts)) // 3600
        grown[hour] = grown.get(hour, 0.0) + (0.0 if before is None else v if v < before[3] else v - before[3])
    assert {int(seconds(r[2])) // 3600: r[8] for r in first if r[0] == "c"} == grown
    assert sum(r[3] for r in first) == len(live) + 3
    expire_days(spark, store, at(86_400 * 2 + 5), "1 day")
    assert read_store(spark, store).select("day").distinct().count() == 2
    assert sorted(map(tuple, downsample(spark, store, summaries, "1 hour").collect())) == first
    # A late sample of a day that has expired changes nothing; one of a stored day does.
    store_samples(spark.createDataFrame([("c", "{}", at(10.5), 1e6, False), ("g", '{a="b"}', at(86_400 * 2 + 1), 7.0, False)], df.schema), store)
    again = sorted(map(tuple, downsample(spark, store, summaries, "1 hour").collect()))
    assert [r for r in again if r not in first] == [("g", '{a="b"}', first[-1][2], 2, 2.0, 7.0, 9.0, 7.0, 6.0)]
    with pytest.raises(ValueError):
        downsample(spark, store, summaries, "7 hours")


def test_sudden_changes(spark):
    rng = random.Random(8)
    samples = {}
    for series in range(6):
        value = 0.0
        for i in range(rng.choice([1, 2, 60, 61])):
            value += rng.choice([1.0, 1.0, 2.0]) * (1 if series % 2 else -1) + (500 if rng.random() < 0.04 else 0)
            samples[series, 60 * i + rng.randrange(0, 60)] = value
    df = spark.createDataFrame([("m", f'{{s="{s}"}}', at(t), v) for (s, t), v in samples.items()], "metric string, labels string, ts timestamp, value double")
    want = []
    for series in range(6):
        last = {t // 60: (t, v) for (s, t), v in sorted(samples.items()) if s == series}
        points = sorted(last.items())
        speeds = {b: (v - w) / (t - u) for (_, (u, w)), (b, (t, v)) in zip(points, points[1:])}
        if speeds:
            usual = sorted(speeds.values())[len(speeds) // 2]
            spread = sorted(abs(x - usual) for x in speeds.values())[len(speeds) // 2]
            want += [
                ("m", f'{{s="{series}"}}', at(60 * b).replace(tzinfo=None), x, usual, abs(x - usual) / spread if spread else None)
                for b, x in speeds.items() if abs(x - usual) > max(10 * spread, abs(usual) / 10)
            ]
    ok, why = same_rows([tuple(r) for r in R.sudden_changes(df).collect()], want)
    assert want and ok, why


def test_sudden_changes_of_odd_samples(spark):
    values = [("m", '{a="b"}', 60 * i, float(i)) for i in range(9)]
    # Of two values at one time the greater counts; without a value there is no speed, and without a name no series.
    odd = [("m", '{a="b"}', 480, 500.0), ("m", '{a="b"}', 540, None), ("m", '{a="b"}', None, 1.0)]
    unnamed = [(metric, labels, t, 9 * v) for metric, labels in ((None, "{}"), ("m", None)) for *_, t, v in values + odd[:1]]
    rows = [(metric, labels, t if t is None else at(t), v) for metric, labels, t, v in values + odd + unnamed]
    schema = "metric string, labels string, ts timestamp, value double"
    found = R.sudden_changes(spark.createDataFrame(rows, schema)).collect()
    ok, why = same_rows([tuple(r) for r in found], [("m", '{a="b"}', at(480).replace(tzinfo=None), 493 / 60, 1 / 60, None)])
    assert ok, why
    assert R.sudden_changes(spark.createDataFrame([], schema)).collect() == []


def test_sudden_changes_keep_label_texts_apart_from_speeds(spark):
    rows = [("m", f'{{s="{s}"}}', at(60 * i), float(i * i)) for s in range(3) for i in range(9)]
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    plan = R.sudden_changes(df)._jdf.queryExecution().sparkPlan().toString()
    read = re.findall("ReadSchema: struct<(.*?)>", plan)
    assert any("speed:" in columns for columns in read)
    assert not any("speed:" in columns and "labels:" in columns for columns in read)
    # No table of speeds is sent whole to every task.
    assert "ShuffledHashJoin [series" in plan
